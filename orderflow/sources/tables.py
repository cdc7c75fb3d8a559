"""Helpers for reading exported tables and building small in-memory DataFrames.

An export folder holds one Parquet table per layer, named ``<table>.parquet``:

``order_messages``      the topic: ``msg_offset``, ``msg_partition``, ``msg_time``, ``msg_value``
``bronze_events``       ``batch_id``, ``ingest_time`` and the event columns
``silver_events``       the Silver columns and ``batch_id``
``quarantined_events``  the event columns
``gold_order_batches``  totals per batch and order, with their source ``file_path``
``order_totals``        the warehouse's running totals
``processed_batches``   the warehouse's ledger
``orders``, ``lineitem``  order history in TPC-H format, for backfills
"""

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from orderflow.schemas import (
    EVENT_SCHEMA,
    MESSAGE_SCHEMA,
    ORDER_TOTALS_SCHEMA,
    RECORDED_BRONZE_SCHEMA,
    RECORDED_SILVER_SCHEMA,
)

# ``run_id`` is optional in Gold and the ledger, so their schemas are inferred from the files.
DECLARED_SCHEMAS = {
    "order_messages": MESSAGE_SCHEMA,
    "bronze_events": RECORDED_BRONZE_SCHEMA,
    "silver_events": RECORDED_SILVER_SCHEMA,
    "quarantined_events": EVENT_SCHEMA,
    "order_totals": ORDER_TOTALS_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from an export folder, using its declared schema if it has one."""
    reader = (
        spark.read.schema(DECLARED_SCHEMAS[name])
        if name in DECLARED_SCHEMAS
        else spark.read
    )
    return reader.parquet(table_path(data_dir, name))


def read_as_stored(spark: SparkSession, *paths: str) -> DataFrame:
    """Read Parquet files with schema merging, preserving stored types. Conflicting types raise an error."""
    return spark.read.option("mergeSchema", "true").parquet(*paths)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def create_local_df(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return create_local_df(spark, [], schema.toNullable())
