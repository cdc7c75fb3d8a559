"""Parquet folders in Spark's bucketed layout, which can be joined on the bucket key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a folder is temporarily registered as a table while it
is written or opened. The table is external: dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.session import estimate_size_bytes
from orderflow.sources.folder import Folder

BYTES_PER_BUCKET = 128 << 20
MAX_BUCKETS = 1 << 16
_BYTES_PER_ROW = 50
_BUCKET_COUNT_PREFIX = "_buckets-"


def choose_buckets_for_size(size_in_bytes: int) -> int:
    """Return a power-of-two bucket count, so a growing table is rebucketed only when its size doubles."""
    return min(1 << (size_in_bytes // BYTES_PER_BUCKET).bit_length(), MAX_BUCKETS)


def choose_buckets_for_rows(rows: DataFrame) -> int:
    """Return a bucket count for a DataFrame. Large size estimates may be inflated, so the row count caps them."""
    estimate = estimate_size_bytes(rows)
    return choose_buckets_for_size(
        estimate
        if estimate < BYTES_PER_BUCKET
        else min(estimate, rows.count() * _BYTES_PER_ROW)
    )


def read_bucket_count(folder: Folder) -> int:
    [marker] = folder.glob(f"{_BUCKET_COUNT_PREFIX}*")
    return int(marker.rpartition("-")[2])


def write_bucketed(
    rows: DataFrame, folder: Folder, key: Sequence[str], num_buckets: int
) -> None:
    """Write a new folder, bucketed and sorted by ``key``. Each task writes one file per bucket it has rows for."""
    with _temporary_table_name(rows.sparkSession) as name:
        rows.write.bucketBy(num_buckets, *key).sortBy(*key).saveAsTable(
            name, format="parquet", path=_absolute_uri(folder)
        )
    (folder / f"{_BUCKET_COUNT_PREFIX}{num_buckets}").touch()


def read_bucketed(folder: Folder, schema: StructType, key: Sequence[str]) -> DataFrame:
    with _temporary_table_name(folder.spark) as name:
        register_bucketed_table(name, folder, schema, key)
        return folder.spark.table(name)


def register_bucketed_table(
    name: str, folder: Folder, schema: StructType, key: Sequence[str]
) -> None:
    columns = ", ".join(key)
    location = _absolute_uri(folder).replace("\\", "\\\\").replace("'", "\\'")
    folder.spark.sql(f"""
        CREATE TABLE IF NOT EXISTS {name} ({schema.toNullable().toDDL()}) USING parquet
        CLUSTERED BY ({columns}) SORTED BY ({columns}) INTO {read_bucket_count(folder)} BUCKETS LOCATION '{location}'
    """)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"orderflow_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _absolute_uri(folder: Folder) -> str:
    # The catalog would resolve a relative path against its warehouse directory.
    return folder.absolute().uri
