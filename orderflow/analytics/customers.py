"""Customer spend, retention and activity reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    datediff,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    try_divide,
    unix_date,
    when,
    xxhash64,
)

from orderflow.functions.amounts import sum_amounts_or_zero
from orderflow.functions.events import has_type, is_item_event
from orderflow.functions.timestamps import utc_date, utc_week_start
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.operators.ordered import with_running_sums
from orderflow.operators.series import with_rolling_aggregates
from orderflow.schemas import ORDER_CREATED, TOTAL_AMOUNT
from orderflow.sources.scratch import materialize

SCORE_LEVELS = 5
# HyperLogLog sketches with 2^14 registers have a standard error below 1%.
SKETCH_PRECISION = 14


def rank_customers_by_spend(totals: DataFrame) -> DataFrame:
    """Rank customers by spend, with the cumulative revenue share of all who spend at least as much."""
    customers = materialize(
        totals.groupBy("customer_id").agg(
            count("*").alias("order_count"),
            F.sum("total_items").alias("total_items"),
            sum_amounts_or_zero("total_amount").alias("spend"),
        )
    )
    spend_groups = customers.groupBy("spend").agg(
        count("*").alias("tied"), F.sum("spend").alias("revenue")
    )
    ranks = with_running_sums(
        spend_groups, [], [desc("spend")], ["tied", "revenue"]
    ).select(
        "spend",
        (col("running_tied") - col("tied") + 1).alias("spend_rank"),
        try_divide(col("running_revenue").cast("double"), "group_revenue").alias(
            "cumulative_share"
        ),
    )
    return lookup_join(customers, ranks, ["spend"]).select(
        *customers.columns, "spend_rank", "cumulative_share"
    )


def compute_rfm_scores(silver: DataFrame) -> DataFrame:
    """Score each customer from 1 to 5 by recency, frequency and spend quintile. Ties get the same score."""
    customers = materialize(
        deduplicate_events(
            silver,
            "customer_id",
            "order_id",
            "line_amount",
            "processing_timestamp",
            where=is_item_event(),
        )
        .groupBy("customer_id")
        .agg(
            utc_date(F.max("processing_timestamp")).alias("last_date"),
            count_distinct("order_id").alias("order_count"),
            sum_amounts_or_zero("line_amount").alias("spend"),
        )
    )
    measures = {
        "recency_score": unix_date("last_date").cast(TOTAL_AMOUNT),
        "frequency_score": col("order_count").cast(TOTAL_AMOUNT),
        "monetary_score": col("spend"),
    }
    boundaries = _compute_quintile_boundaries(
        customers.withColumns(measures).select(*measures)
    )
    return customers.withColumns(
        {
            score: sum(
                (
                    (value > boundary).cast("int")
                    for boundary in boundaries.get(score, ())
                ),
                lit(1),
            )
            for score, value in measures.items()
        }
    )


def _compute_quintile_boundaries(measures: DataFrame) -> dict[str, list]:
    """Return the exact 20th, 40th, 60th and 80th nearest-rank percentiles of each column."""
    histogram = (
        measures.unpivot([], measures.columns, "measure", "value")
        .groupBy("measure", "value")
        .count()
    )
    boundaries = (
        F.min(
            when(
                col("running_count") * SCORE_LEVELS >= col("group_count") * level,
                col("value"),
            )
        )
        for level in range(1, SCORE_LEVELS)
    )
    cumulative_counts = with_running_sums(histogram, ["measure"], ["value"], ["count"])
    return dict(cumulative_counts.groupBy("measure").agg(array(*boundaries)).collect())


def compute_cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly retention for customer cohorts defined by the week of their first order."""
    is_order_created = has_type(ORDER_CREATED) & col("event_timestamp").isNotNull()
    # distinct() leaves at most one row per customer and calendar week, regardless of order volume.
    active_weeks = (
        deduplicate_events(
            silver, "customer_id", "event_timestamp", where=is_order_created
        )
        .select("customer_id", utc_week_start("event_timestamp").alias("week"))
        .distinct()
    )
    return (
        active_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("customer_id"))
        )
        .groupBy(
            "cohort_week",
            (datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(count("*").alias("active_customers"))
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_customers") / col("cohort_size"))
    )


def estimate_active_customers(silver: DataFrame) -> DataFrame:
    """Estimate distinct customers per day and over the trailing 28 days.

    Daily HyperLogLog sketches are merged for the rolling window, so events are scanned once and no customer
    ids are shuffled.
    """
    # Hash the id first because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("customer_id"), SKETCH_PRECISION)
    daily_sketches = (
        silver.filter(col("event_timestamp").isNotNull())
        .groupBy(utc_date("event_timestamp").alias("activity_date"))
        .agg(count("*").alias("row_count"), sketch.alias("sketch"))
    )
    return with_rolling_aggregates(
        daily_sketches, "activity_date", 28, hll_union_agg("sketch").alias("merged")
    ).select(
        "activity_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("customers_day"),
        hll_sketch_estimate("merged").alias("customers_28d"),
    )
