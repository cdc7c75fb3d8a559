"""Helpers for adding result columns to document DataFrames that may have arbitrary extra columns."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    get,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    zip_with,
)

# Composite document key. The checksum distinguishes rows with the same ID but different text.
DOC_KEY_COLUMNS = ["doc_id", "checksum"]
MAX_DOC_ID = 2**63 - 1


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def checksum() -> Column:
    return crc32(text_bytes()).alias("checksum")


def sortable_id() -> Column:
    """Return ``doc_id`` as a long, replacing null with ``MAX_DOC_ID`` so that it sorts last."""
    return coalesce(col("doc_id").cast("long"), lit(MAX_DOC_ID))


def get_unused_column_name(docs: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing_names = {column.lower() for column in docs.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(docs: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once and add each of its fields as a column."""
    temp_column = get_unused_column_name(docs, "result")
    with_struct = docs.withColumn(temp_column, struct_expr)
    fields = with_struct.schema[temp_column].dataType.names
    return with_struct.withColumns(
        {field: col(temp_column)[field] for field in fields}
    ).drop(temp_column)


def join_findings(
    docs: DataFrame, findings: DataFrame, rare: bool = False
) -> tuple[DataFrame, str]:
    """Left join ``findings`` to ``docs`` as a temporary struct column; return the result and the column's name.

    ``findings`` must be materialized and unique on ``DOC_KEY_COLUMNS``. It grows with the corpus, so a sort-merge
    join is used by default. With ``rare``, Spark may broadcast it if its stored size is within the threshold.
    """
    finding_column = get_unused_column_name(docs, "finding")
    join_keys = [
        get_unused_column_name(docs, f"key_{column}") for column in DOC_KEY_COLUMNS
    ]
    keyed_findings = findings.select(
        sortable_id(), "checksum", struct(*findings.columns)
    ).toDF(*join_keys, finding_column)
    keyed_docs = docs.withColumns(
        dict(zip(join_keys, [sortable_id(), checksum()], strict=True))
    )
    return (
        keyed_docs.join(
            keyed_findings if rare else keyed_findings.hint("merge"), join_keys, "left"
        ).drop(*join_keys),
        finding_column,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if a lambda references it for each array element."""
    return transform(array(value), lambda bound: body(bound))[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open ``(start, end)`` spans and return them sorted."""

    def merge_endpoints(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: struct(start.alias("start"), end.alias("end")),
        )

    return let(
        struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_endpoints,
    )


def sum_vectors(
    partial_sums: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Sum the ``vector`` arrays element-wise per group, returning one row per index (``cell``) with its ``total``."""
    cells = partial_sums.select(
        *group_columns, posexplode("vector").alias("cell", "value")
    )
    return cells.groupBy(*group_columns, "cell").agg(F.sum("value").alias("total"))
