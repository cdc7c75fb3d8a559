"""Materialized views maintained incrementally from the event stream.

Each view is a streaming aggregation whose changed rows are upserted after every micro-batch, so cost
scales with batch size. There is deliberately no watermark: events can arrive weeks late or have timestamps
a year ahead due to clock skew, and they must neither be dropped nor cause other events to be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lag,
    lit,
    struct,
    unix_micros,
    when,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.amounts import sum_amounts, sum_amounts_or_zero
from orderflow.functions.events import has_type, is_item_event, when_event_type
from orderflow.functions.timestamps import MINUTE, to_period_index, add_duration
from orderflow.operators.ordered import top_n_per_group
from orderflow.schemas import (
    EVENT_TYPES,
    ITEM_ADDED,
    ORDER_CREATED,
    PAYMENT_COMPLETED,
    SILVER_SCHEMA,
)
from orderflow.sources.batch_table import Batch
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_empty_df
from orderflow.sources.versioned import TableSpec, VersionedTables
from orderflow.streaming.feed import select_new_events
from orderflow.streaming.sinks import for_each_batch

TRENDING_TOP_N = 5
SESSION_GAP = 30 * MINUTE


@dataclass(frozen=True)
class LiveView:
    """A materialized view. ``aggregate`` reduces events to one row per ``key``; ``present`` transforms them on read."""

    key: tuple[str, ...]
    aggregate: Callable[[DataFrame], DataFrame]
    present: Callable[[DataFrame], DataFrame] = lambda df: df

    def start(
        self, feed: DataFrame, folder: Folder, every: str | None = None
    ) -> StreamingQuery:
        changes = self.aggregate(select_new_events(feed))
        tables = self._tables(folder, changes)

        def upsert(df: DataFrame, _: Batch) -> None:
            # These are full rows, not increments, so retrying a micro-batch is idempotent.
            tables.commit(upsert={"rows": df})

        return for_each_batch(changes, upsert, folder / "checkpoint", every)

    def read(self, folder: Folder) -> DataFrame:
        schema_df = self.aggregate(create_empty_df(folder.spark, SILVER_SCHEMA))
        return self.present(self._tables(folder, schema_df).read("rows"))

    def _tables(self, folder: Folder, schema_df: DataFrame) -> VersionedTables:
        return VersionedTables(folder, {"rows": TableSpec(schema_df.schema, self.key)})


def _aggregate_order_totals(events: DataFrame) -> DataFrame:
    latest_customer_key = struct(-unix_micros("processing_timestamp"), "customer_id")
    return (
        events.filter(is_item_event())
        .groupBy("order_id")
        .agg(
            F.min(latest_customer_key)["customer_id"].alias("customer_id"),
            F.sum("quantity").alias("total_items"),
            sum_amounts("line_amount").alias("total_amount"),
            F.max("processing_timestamp").alias("updated_at"),
        )
    )


def _aggregate_order_status(events: DataFrame) -> DataFrame:
    def status_if_reached(stage: str) -> Column:
        since = F.min(when_event_type(stage, "event_timestamp"))
        return when(
            bool_or(has_type(stage)),
            struct(lit(stage).alias("status"), since.alias("status_since")),
        )

    furthest_status = coalesce(
        *(status_if_reached(stage) for stage in reversed(EVENT_TYPES))
    )
    return (
        events.filter(has_type(*EVENT_TYPES))
        .groupBy("order_id")
        .agg(furthest_status.alias("furthest"), count("*").alias("event_count"))
        .select("order_id", "furthest.*", "event_count")
    )


def _aggregate_hourly_revenue(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_item_event("event_timestamp"))
        .withColumn("window_start", window("event_timestamp", "1 hour")["start"])
        .groupBy("window_start")
        .agg(
            count("*").alias("item_events"),
            F.sum("quantity").alias("units"),
            sum_amounts("line_amount").alias("revenue"),
        )
    )


def _aggregate_product_counts(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_item_event("product_id", "event_timestamp"))
        .withColumn(
            "window_start", window("event_timestamp", "24 hours", "6 hours")["start"]
        )
        .groupBy("window_start", "product_id")
        .agg(count("*").alias("item_events"))
    )


def _rank_trending_products(counts: DataFrame) -> DataFrame:
    order_by = [desc("item_events"), "product_id"]
    return top_n_per_group(
        counts, ["window_start"], order_by, TRENDING_TOP_N, "trend_rank"
    )


def _aggregate_activity_slots(events: DataFrame) -> DataFrame:
    """Aggregate customer actions into tumbling ``SESSION_GAP`` slots. A slot can never span two sessions."""
    is_customer_action = has_type(ORDER_CREATED, ITEM_ADDED, PAYMENT_COMPLETED)
    return (
        events.filter(is_customer_action & col("event_timestamp").isNotNull())
        .groupBy(
            "customer_id", to_period_index("event_timestamp", SESSION_GAP).alias("slot")
        )
        .agg(
            F.min("event_timestamp").alias("first_at"),
            F.max("event_timestamp").alias("last_at"),
            count("*").alias("event_count"),
            sum_amounts(when_event_type(ITEM_ADDED, "line_amount")).alias("amount"),
        )
    )


def _merge_slots_into_sessions(slots: DataFrame) -> DataFrame:
    """Merge adjacent slots into sessions. Skew is bounded: even a shared account has at most 48 slots a day."""
    customer_window = Window.partitionBy("customer_id").orderBy("slot")
    is_new_session = col("first_at") > add_duration(
        lag("last_at").over(customer_window), SESSION_GAP
    )
    return (
        slots.withColumn("after_silence", is_new_session)
        .withColumn("session", count_if("after_silence").over(customer_window))
        .groupBy("customer_id", "session")
        .agg(
            F.min("first_at").alias("session_start"),
            F.max("last_at").alias("last_event_at"),
            F.sum("event_count").alias("event_count"),
            sum_amounts_or_zero("amount").alias("amount"),
        )
        .drop("session")
    )


ORDER_TOTALS = LiveView(("order_id",), _aggregate_order_totals)
ORDER_STATUS = LiveView(("order_id",), _aggregate_order_status)
HOURLY_REVENUE = LiveView(("window_start",), _aggregate_hourly_revenue)
TRENDING_PRODUCTS = LiveView(
    ("window_start", "product_id"), _aggregate_product_counts, _rank_trending_products
)
CUSTOMER_SESSIONS = LiveView(
    ("customer_id", "slot"), _aggregate_activity_slots, _merge_slots_into_sessions
)
