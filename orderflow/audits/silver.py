"""Audits of accepted Silver events: issues that are only visible across an order's events."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    bit_xor,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    inline,
    lit,
    sha2,
    struct,
    substring,
    when,
)

from orderflow.functions.amounts import sum_amounts, sum_amounts_or_zero, sum_or_zero
from orderflow.functions.events import has_type, is_item_event, when_event_type
from orderflow.functions.timestamps import (
    DAY,
    HOUR,
    MINUTE,
    to_micros,
    micros_between,
    add_duration,
    utc_date,
)
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.operators.ordered import with_lag
from orderflow.schemas import EVENT_TYPES, ITEM_ADDED
from orderflow.sources.scratch import materialize

# Upper bounds are exclusive, and each latency is assigned to the first matching bucket.
LATENCY_BUCKETS = {
    "future": timedelta(0),
    "under_2_minutes": 2 * MINUTE,
    "under_1_hour": HOUR,
    "under_1_day": DAY,
}


def compute_latency_distribution(silver: DataFrame) -> DataFrame:
    """Count events per processing date, bucketed by the latency from event time to processing time."""
    latency = micros_between("event_timestamp", "processing_timestamp")
    bucket = when(latency.isNull(), "unknown")
    for name, upper_bound in LATENCY_BUCKETS.items():
        bucket = bucket.when(latency < to_micros(upper_bound), name)
    return (
        deduplicate_events(silver, "event_timestamp", "processing_timestamp")
        .groupBy(
            utc_date("processing_timestamp").alias("processing_date"),
            bucket.otherwise("day_or_more").alias("delay_band"),
        )
        .agg(count("*").alias("event_count"))
        .withColumn(
            "day_share",
            col("event_count")
            / F.sum("event_count").over(Window.partitionBy("processing_date")),
        )
    )


def find_order_id_collisions(silver: DataFrame) -> DataFrame:
    """Return per-customer item totals for orders with item events from more than one customer."""
    customer_totals = materialize(
        deduplicate_events(
            silver, "order_id", "customer_id", "line_amount", where=is_item_event()
        )
        .groupBy("order_id", "customer_id")
        .agg(
            count("*").alias("item_events"), sum_amounts("line_amount").alias("amount")
        )
    )
    colliding_ids = (
        customer_totals.groupBy("order_id")
        .agg(count("*").alias("customer_count"))
        .filter("customer_count > 1")
    )
    collisions = lookup_join(customer_totals, colliding_ids, ["order_id"])
    return collisions.select(
        "order_id", "customer_id", "customer_count", "item_events", "amount"
    )


def find_lifecycle_violations(silver: DataFrame) -> DataFrame:
    """Find order stages that are skipped (``missing``), duplicated (``repeated``) or out of order (``too_early``)."""
    orders = (
        deduplicate_events(
            silver,
            "order_id",
            "event_type",
            "event_timestamp",
            where=has_type(*EVENT_TYPES),
        )
        .groupBy("order_id")
        .agg(
            *(
                count_if(has_type(stage)).alias(f"{stage}_events")
                for stage in EVENT_TYPES
            ),
            *(
                F.min(when_event_type(stage, "event_timestamp")).alias(f"{stage}_at")
                for stage in EVENT_TYPES
            ),
        )
    )
    violations = (
        when(
            condition,
            struct(lit(stage).alias("stage"), lit(violation).alias("violation")),
        )
        for stage in EVENT_TYPES
        for violation, condition in _build_stage_checks(stage).items()
    )
    return orders.select("order_id", inline(array_compact(array(*violations))))


def _build_stage_checks(stage: str) -> dict[str, Column]:
    stage_index = EVENT_TYPES.index(stage)
    earlier_timestamp_cols = [f"{other}_at" for other in EVENT_TYPES[:stage_index]]
    later_count_cols = [f"{other}_events" for other in EVENT_TYPES[stage_index + 1 :]]
    checks = {}
    if later_count_cols:
        checks["missing"] = (col(f"{stage}_events") == 0) & (
            array_max(array(*later_count_cols)) > 0
        )
    if stage != ITEM_ADDED:
        checks["repeated"] = col(f"{stage}_events") > 1
    if earlier_timestamp_cols:
        checks["too_early"] = col(f"{stage}_at") < array_max(
            array(*earlier_timestamp_cols)
        )
    return checks


def find_double_counted_orders(silver: DataFrame) -> DataFrame:
    """Report how much each order's totals are inflated by duplicate item events in Silver.

    The excess is the raw total minus the deduplicated total, which avoids joining each row to its first occurrence.
    """
    columns = ("order_id", "quantity", "line_amount")
    all_items = silver.filter(is_item_event()).select(*columns, lit(1).alias("sign"))
    deduplicated_items = deduplicate_events(
        silver, *columns, where=is_item_event()
    ).withColumn("sign", lit(-1))
    sign = col("sign")
    quantity = col("quantity").cast("long")
    amount = col("line_amount")
    return (
        all_items.unionByName(deduplicated_items)
        .groupBy("order_id")
        .agg(
            sum_or_zero(when(sign > 0, quantity)).alias("reported_items"),
            sum_amounts_or_zero(when(sign > 0, amount)).alias("reported_amount"),
            F.sum(sign).alias("repeat_rows"),
            sum_or_zero(sign * quantity).alias("excess_items"),
            sum_amounts_or_zero(sign * amount).alias("excess_amount"),
        )
        .filter(col("repeat_rows") > 0)
    )


def find_double_submitted_orders(
    silver: DataFrame, max_gap: timedelta = 10 * MINUTE
) -> DataFrame:
    """Find orders started within ``max_gap`` of the same customer's previous order with an identical basket."""
    is_complete_item = is_item_event("product_id", "quantity", "event_timestamp")
    orders = (
        deduplicate_events(
            silver,
            "customer_id",
            "order_id",
            "product_id",
            "quantity",
            "event_timestamp",
            where=is_complete_item,
        )
        .groupBy("customer_id", "order_id", "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            F.min("event_timestamp").alias("started_at"),
        )
        .withColumn("digest", sha2(concat_ws(" ", "units", "product_id"), 256))
        .groupBy("customer_id", "order_id")
        .agg(
            _compute_set_fingerprint("digest").alias("basket"),
            F.min("started_at").alias("started_at"),
        )
    )
    return (
        with_lag(
            orders,
            ["customer_id", "basket"],
            ["started_at", "order_id"],
            ["order_id", "started_at"],
        )
        .filter(col("started_at") <= add_duration("previous_started_at", max_gap))
        .select("customer_id", "order_id", "previous_order_id", "started_at")
    )


def _compute_set_fingerprint(hex_digest_col: str) -> Column:
    """XOR the element digests into a 240-bit set fingerprint, which avoids collecting an unbounded set."""
    chunks = (
        conv(substring(hex_digest_col, start, 15), 16, 10).cast("long")
        for start in (1, 16, 31, 46)
    )
    return array(*(bit_xor(chunk) for chunk in chunks))
