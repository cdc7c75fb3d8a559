"""Build order events and publish them as messages."""

from datetime import UTC, datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, explode, lit

from orderflow.functions.json import encode_object
from orderflow.functions.timestamps import format_iso_seconds, to_utc_ntz
from orderflow.schemas import (
    EVENT_SCHEMA,
    EVENT_TYPES,
    TIMESTAMP,
    INT,
    ITEM_ADDED,
    PRICE,
)
from orderflow.sources.tables import create_local_df
from orderflow.sources.topics import Topic


def build_order_events(orders_df: DataFrame, line_items_df: DataFrame) -> DataFrame:
    """Build unvalidated lifecycle events for stored orders: four per order and one per line item.

    The inputs follow the TPC-H schema. Event IDs are derived deterministically from their keys, so
    rerunning a backfill produces duplicates that Silver can detect.
    """
    order_date = col("o_orderdate")
    is_timestamp_ltz = orders_df.schema["o_orderdate"].dataType == TIMESTAMP
    order_timestamp_ntz = (
        to_utc_ntz(order_date) if is_timestamp_ltz else order_date.cast("timestamp_ntz")
    )
    order_columns = (
        _build_id("ORD", "o_orderkey").alias("order_id"),
        _build_id("CUST", "o_custkey").alias("customer_id"),
        format_iso_seconds(order_timestamp_ntz).alias("event_timestamp"),
    )
    status_event_types = lit(
        [event_type for event_type in EVENT_TYPES if event_type != ITEM_ADDED]
    )
    status_events_df = (
        orders_df.select("o_orderkey", *order_columns)
        .withColumn("event_type", explode(status_event_types))
        .withColumn("event_id", _build_id("L", "o_orderkey", "event_type"))
    )
    order_headers_df = orders_df.select("o_orderkey", "o_custkey", "o_orderdate")
    # Both join inputs come directly from scans, so AQE can split partitions skewed by orders with many line items.
    item_events_df = (
        line_items_df.withColumnRenamed("l_orderkey", "o_orderkey")
        .join(order_headers_df, "o_orderkey")
        .select(
            _build_id(
                "I", "o_orderkey", "l_linenumber", "l_partkey", "l_suppkey"
            ).alias("event_id"),
            lit(ITEM_ADDED).alias("event_type"),
            *order_columns,
            _build_id("PROD", "l_partkey").alias("product_id"),
            col("l_quantity").try_cast(INT).alias("quantity"),
            col("l_extendedprice").try_cast(PRICE).alias("unit_price"),
        )
    )
    return item_events_df.unionByName(
        status_events_df, allowMissingColumns=True
    ).select(*EVENT_SCHEMA.names)


def build_invalid_probe_event(spark: SparkSession, event_id: str) -> DataFrame:
    """Build one item event with a negative quantity, to check that a deployment quarantines invalid events."""
    row = (
        event_id,
        ITEM_ADDED,
        "probe",
        "probe",
        "probe",
        -1,
        Decimal("1.00"),
        datetime.now(UTC).isoformat(),
    )
    return create_local_df(spark, [row], EVENT_SCHEMA)


def publish_events(events_df: DataFrame, topic: Topic) -> None:
    """Publish each row's event fields as one JSON message. Invalid events are not filtered out."""
    topic.publish(
        events_df.select(encode_object(*EVENT_SCHEMA.names).alias("msg_value"))
    )


def _build_id(prefix: str, *key_columns: str) -> Column:
    """Build an ID of the form ``<prefix>-<key>-...``, or null if any key is null."""
    return concat(
        lit(prefix), *(concat(lit("-"), col(key).cast("string")) for key in key_columns)
    )
