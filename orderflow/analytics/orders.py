"""Order lifecycle reports."""

import operator
from itertools import accumulate, zip_longest

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    lit,
    percentile_approx,
    stack,
    struct,
    transform,
    when,
)

from orderflow.functions.amounts import as_total, sum_amounts
from orderflow.functions.events import has_type, when_event_type
from orderflow.functions.timestamps import (
    DAY,
    micros_between,
    to_period_index,
    utc_date,
    utc_week_start,
)
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.ordered import summarize_distribution, interpolate_percentile
from orderflow.operators.series import fill_gaps
from orderflow.schemas import (
    INT,
    ITEM_ADDED,
    LONG,
    ORDER_CREATED,
    ORDER_DELIVERED,
    ORDER_SHIPPED,
    PAYMENT_COMPLETED,
    STRING,
    TOTAL_AMOUNT,
    build_schema,
)
from orderflow.sources.tables import create_local_df

STAGE_TIMESTAMP_EVENTS = {
    "created_at": ORDER_CREATED,
    "paid_at": PAYMENT_COMPLETED,
    "shipped_at": ORDER_SHIPPED,
    "delivered_at": ORDER_DELIVERED,
}
FUNNEL_STAGES = {
    "with_items": ITEM_ADDED,
    "paid": PAYMENT_COMPLETED,
    "shipped": ORDER_SHIPPED,
    "delivered": ORDER_DELIVERED,
}
FULFILMENT_INTERVALS = {
    "payment": ("created_at", "paid_at"),
    "handling": ("paid_at", "shipped_at"),
    "transit": ("shipped_at", "delivered_at"),
}
PERCENTILES = (1, 25, 50, 75, 90, 95, 99)
# A double has 15 significant digits of precision, two of which are needed for cents.
_MAX_EXACT_AMOUNT = 10**13
_QUANTILE_SCHEMA = build_schema(
    measure=STRING, percentile=INT, value_count=LONG, estimate=TOTAL_AMOUNT
)


def build_stage_timestamp_aggs() -> list[Column]:
    """Build aggregate expressions for the earliest event time of each order stage."""
    return [
        F.min(when_event_type(stage, "event_timestamp")).alias(name)
        for name, stage in STAGE_TIMESTAMP_EVENTS.items()
    ]


def build_lifecycle_facts(silver: DataFrame) -> DataFrame:
    """Build one fact row per order with its stage timestamps and item totals."""
    events = deduplicate_events(
        silver,
        "order_id",
        "customer_id",
        "event_type",
        "event_timestamp",
        "quantity",
        "line_amount",
    )
    return events.groupBy("order_id").agg(
        F.min("customer_id").alias("customer_id"),
        *build_stage_timestamp_aggs(),
        count_if(has_type(ITEM_ADDED)).alias("item_events"),
        F.sum(when_event_type(ITEM_ADDED, "quantity")).alias("total_items"),
        sum_amounts(when_event_type(ITEM_ADDED, "line_amount")).alias("total_amount"),
    )


def compute_daily_funnel(silver: DataFrame) -> DataFrame:
    """Count the orders that reached each funnel stage without skipping one, by creation date."""
    orders = (
        deduplicate_events(silver, "order_id", "event_type", "event_timestamp")
        .groupBy("order_id")
        .agg(
            *build_stage_timestamp_aggs(),
            *(
                bool_or(has_type(stage)).alias(step)
                for step, stage in FUNNEL_STAGES.items()
            ),
        )
    )
    cumulative_conditions = accumulate(map(col, FUNNEL_STAGES), operator.and_)
    return (
        orders.filter(col("created_at").isNotNull())
        .groupBy(utc_date("created_at").alias("created_date"))
        .agg(
            F.count("*").alias("created"),
            *(
                count_if(condition).alias(step)
                for step, condition in zip(
                    FUNNEL_STAGES, cumulative_conditions, strict=True
                )
            ),
        )
        .withColumn("delivered_rate", col("delivered") / col("created"))
    )


def compute_fulfilment_durations(silver: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p95 duration of each fulfilment interval, by start week."""
    intervals = (
        struct(
            lit(interval_name).alias("leg"),
            utc_week_start(start).alias("week_start"),
            (micros_between(start, end) / 1e6).alias("seconds"),
        )
        for interval_name, (start, end) in FULFILMENT_INTERVALS.items()
    )
    durations = (
        deduplicate_events(
            silver,
            "order_id",
            "event_type",
            "event_timestamp",
            where=has_type(*STAGE_TIMESTAMP_EVENTS.values()),
        )
        .groupBy("order_id")
        .agg(*build_stage_timestamp_aggs())
        .select(inline(array(*intervals)))
        .filter(col("seconds") >= 0)
    )
    return summarize_distribution(
        durations, ["leg", "week_start"], "seconds", {"median": 50, "p95": 95}
    ).select(
        "leg",
        "week_start",
        col("count").alias("order_count"),
        col("mean").alias("mean_seconds"),
        interpolate_percentile(col("median")).alias("median_seconds"),
        interpolate_percentile(col("p95")).alias("p95_seconds"),
    )


def compute_daily_backlog(silver: DataFrame) -> DataFrame:
    """Count the orders paid, shipped and still awaiting shipment for each processing date."""
    paid_day = col("opens")
    shipped_day = col("ships")
    closed_day = when(shipped_day.isNotNull(), greatest(paid_day, shipped_day))
    daily_changes = (
        deduplicate_events(
            silver,
            "order_id",
            "event_type",
            "processing_timestamp",
            where=has_type(PAYMENT_COMPLETED, ORDER_SHIPPED),
        )
        .withColumn("day", to_period_index("processing_timestamp", DAY))
        .groupBy("order_id")
        .agg(
            F.min(when_event_type(PAYMENT_COMPLETED, "day")).alias("opens"),
            F.min(when_event_type(ORDER_SHIPPED, "day")).alias("ships"),
        )
        .filter(paid_day.isNotNull())
        .select(
            stack(lit(2), paid_day, lit(True), closed_day, lit(False)).alias(
                "day", "is_opening"
            )
        )
        .filter(col("day").isNotNull())
        .groupBy("day")
        .agg(
            count_if("is_opening").alias("opened"),
            count_if(~col("is_opening")).alias("closed"),
        )
    )
    # An unpartitioned window is safe here because there is only one row per day.
    return fill_gaps(daily_changes, "day").select(
        date_from_unix_date(col("day").cast("int")).alias("report_date"),
        "opened",
        "closed",
        F.sum(col("opened") - col("closed"))
        .over(Window.orderBy("day"))
        .alias("open_at_end"),
    )


def estimate_order_percentiles(
    totals: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate order amount and order size percentiles in a single pass using bounded-size sketches.

    Every estimate is a value from the input. Sketches store doubles, which lose cent precision for very large
    values, so a measure with an estimate that large falls back to exact percentiles.
    """
    probabilities = [percentile / 100 for percentile in PERCENTILES]

    def build_summary_agg(measure: str) -> Column:
        estimates = percentile_approx(
            col(measure).cast("double"), probabilities, round(1 / rank_error)
        )
        return struct(F.count(measure), transform(estimates, as_total)).alias(measure)

    def compute_exact_percentiles(measure: str) -> Row:
        named_percentiles = {f"p{percentile}": percentile for percentile in PERCENTILES}
        distribution = summarize_distribution(
            totals.select(as_total(col(measure)).alias("value")).dropna(),
            [],
            "value",
            named_percentiles,
        )
        return distribution.select(
            *(col(name)["lower"] for name in named_percentiles)
        ).first()

    rows = []
    summaries = totals.agg(
        build_summary_agg("total_amount"), build_summary_agg("total_items")
    ).first()
    for measure, (count, estimates) in summaries.asDict().items():
        if count and any(
            estimate is None or abs(estimate) >= _MAX_EXACT_AMOUNT
            for estimate in estimates
        ):
            estimates = compute_exact_percentiles(measure)
        rows += [
            (measure, percentile, count, value)
            for percentile, value in zip_longest(PERCENTILES, estimates or [])
        ]
    return create_local_df(totals.sparkSession, rows, _QUANTILE_SCHEMA)
