"""Inspect layers, check them for schema drift and create verified copies."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64

from orderflow.schemas import EVENT_SCHEMA, LONG, SILVER_SCHEMA, STRING, build_schema
from orderflow.sources.batch_table import new_run_id
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_local_df

PREVIEW_ROWS = 20
DECLARED_SCHEMAS = {
    "bronze": EVENT_SCHEMA,
    "silver": SILVER_SCHEMA,
    "quarantine": EVENT_SCHEMA,
}
_SCHEMA_CHECK_RESULT_SCHEMA = build_schema(
    layer=STRING,
    column_name=STRING,
    stored_type=STRING,
    declared_type=STRING,
    status=STRING,
    value_count=LONG,
)


class CopyMismatchError(RuntimeError):
    """Raised when a copy's schema or rows do not match its source."""


@dataclass(frozen=True)
class LayerReport:
    layer: str
    row_count: int
    column_types: dict[str, str]
    preview: list[Row]

    def __str__(self) -> str:
        lines = [f"{self.layer}: {self.row_count} rows"]
        lines += [f"  {name}: {dtype}" for name, dtype in self.column_types.items()]
        lines += [
            " | ".join(map(str, row)) for row in [self.column_types, *self.preview]
        ]
        return "\n".join(lines)


def inspect_layer(layer: str, df: DataFrame) -> LayerReport:
    """Return a layer's row count, column types and a preview of its rows with untruncated values."""
    return LayerReport(layer, df.count(), dict(df.dtypes), df.take(PREVIEW_ROWS))


def check_schema(layer: str, stored_df: DataFrame) -> DataFrame:
    """Classify each stored or declared column of a layer as ``ok``, ``retyped``, ``missing`` or ``undeclared``.

    Column names must match exactly. ``value_count`` is the number of non-null stored values.
    """
    stored_types = dict(stored_df.dtypes)
    declared_types = {
        f.name: f.dataType.simpleString() for f in DECLARED_SCHEMAS[layer]
    }
    counts = stored_df.agg(
        *(count(stored_df[i]) for i in range(len(stored_types)))
    ).first()
    non_null_counts = dict(zip(stored_types, counts, strict=True))

    def get_status(name: str) -> str:
        if name in stored_types and name in declared_types:
            return "ok" if stored_types[name] == declared_types[name] else "retyped"
        return "undeclared" if name in stored_types else "missing"

    rows = [
        (
            layer,
            name,
            stored_types.get(name),
            declared_types.get(name),
            get_status(name),
            non_null_counts.get(name, 0),
        )
        for name in stored_types | declared_types
    ]
    return create_local_df(stored_df.sparkSession, rows, _SCHEMA_CHECK_RESULT_SCHEMA)


def copy_and_verify(
    source_df: DataFrame, target: Folder, replace: bool = False
) -> DataFrame:
    """Write ``source_df`` as Parquet, verify that it reads back unchanged, and return the copy.

    An existing ``target`` is an error unless ``replace`` is set. In that case it is replaced only after the copy
    is verified, and the previous data is kept at ``<target>.replaced-<id>`` for a retention policy to clean up.
    """
    if replace and target.exists():
        run_id = new_run_id()
        staging, backup = (
            Folder(target.spark, f"{target.uri}.{suffix}-{run_id}")
            for suffix in ("incoming", "replaced")
        )
        copy_and_verify(source_df, staging)
        target.move_to(backup)
        staging.move_to(target)
        return target.spark.read.parquet(target.uri)
    source_df.write.parquet(target.uri)
    copy_df = target.spark.read.parquet(target.uri)
    verify_copy(source_df, copy_df)
    return copy_df


def verify_copy(source_df: DataFrame, copy_df: DataFrame) -> None:
    """Raise ``CopyMismatchError`` unless the columns, types and rows match, including duplicate counts."""
    if source_df.dtypes != copy_df.dtypes:
        raise CopyMismatchError(
            f"the copy has columns {copy_df.dtypes}, the source {source_df.dtypes}"
        )
    expected = _compute_checksum(source_df)
    actual = _compute_checksum(copy_df)
    if actual != expected:
        raise CopyMismatchError(
            f"the rows differ: the copy has {actual}, the source {expected}"
        )


def _compute_checksum(df: DataFrame) -> Row:
    """Return the row count and two sums of 64-bit row hashes. Sums are order-independent, so rows aren't shuffled."""
    # xxhash64 skips nulls, so include null flags to detect a value shifting into an adjacent null column.
    hash_inputs = [expr for column in df.columns for expr in (isnull(column), column)]
    hash_sums = (
        F.sum(xxhash64(lit(seed), *hash_inputs).cast("decimal(38,0)")).alias(
            f"sum_{seed}"
        )
        for seed in (1, 2)
    )
    return df.agg(count("*").alias("rows"), *hash_sums).first()
