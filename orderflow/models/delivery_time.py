"""Predict the time from payment to delivery."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    floor,
    greatest,
    lit,
    pmod,
    unix_micros,
    when,
)

from orderflow.analytics.orders import build_stage_timestamp_aggs
from orderflow.functions.events import is_item_event, when_event_type
from orderflow.functions.timestamps import DAY, HOUR, to_micros, micros_between
from orderflow.models.fitting import (
    get_holdout_cutoff,
    fit_ridge_regression,
    one_hot,
    smoothed_mean,
)
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import PAYMENT_COMPLETED
from orderflow.sources.scratch import materialize

MIN_PREDICTED_HOURS = 1.0
MAX_PLAUSIBLE_HOURS = 720.0
DEFAULT_DELIVERY_HOURS = 72.0


def delivery_predictions(
    silver: DataFrame, held_out: timedelta = 28 * DAY
) -> DataFrame:
    """Return the actual and predicted hours to delivery for each delivered order paid after the cutoff.

    Handling time depends on the slowest product and transit time on the customer's location. Both are
    estimated from orders delivered by the cutoff. A ridge regression combines them with the time of week at
    which the parcel is expected to be ready, which captures non-shipping days.
    """
    cutoff = get_holdout_cutoff(silver, held_out)
    events = materialize(
        deduplicate_events(
            silver,
            "order_id",
            "customer_id",
            "event_type",
            "event_timestamp",
            "product_id",
        )
    )
    orders = materialize(_build_delivery_dataset(events, cutoff))
    mean_handling, mean_transit = (
        hours or 0.0 for hours in orders.agg(avg("handling"), avg("transit")).first()
    )
    baskets = materialize(
        lookup_join(
            events.filter(is_item_event("product_id")),
            orders.select("order_id", "paid_at", "handling"),
            ["order_id"],
        )
        .filter("event_timestamp IS NULL OR event_timestamp <= paid_at")
        .select("order_id", "product_id", "handling")
        .distinct()
    )
    handling_features = (
        _with_target_encoding(baskets, "product_id", "handling", mean_handling)
        .groupBy("order_id")
        .agg(
            F.max("expected_handling").alias("slowest"),
            avg("expected_handling").alias("typical"),
        )
    )
    order_features = materialize(
        _with_target_encoding(orders, "customer_id", "transit", mean_transit)
        .join(handling_features, "order_id", "left")
        .fillna(mean_handling, ["slowest", "typical"])
    )
    ready_hour = unix_micros("paid_at") / to_micros(HOUR) + col("slowest")
    half_day_of_week = pmod(floor(ready_hour / 12), lit(14))
    features = [
        col("slowest"),
        col("typical"),
        col("expected_transit"),
        *one_hot(half_day_of_week, 14),
    ]
    prediction = fit_ridge_regression(
        order_features.filter("is_example"),
        features,
        col("actual_hours"),
        DEFAULT_DELIVERY_HOURS,
    )
    return order_features.filter(~col("is_example")).select(
        "order_id",
        "actual_hours",
        greatest(prediction, lit(MIN_PREDICTED_HOURS)).alias("predicted_hours"),
    )


def _build_delivery_dataset(events: DataFrame, cutoff: Column) -> DataFrame:
    """Return training and holdout orders. ``handling`` and ``transit`` hours are null for holdout orders."""

    def hours_between(start: str, end: str) -> Column:
        return micros_between(start, end) / to_micros(HOUR)

    is_training = col("delivered_at") <= cutoff
    has_stage_durations = is_training & col("shipped_at").between(
        col("paid_at"), col("delivered_at")
    )
    actual_hours = hours_between("paid_at", "delivered_at")
    return (
        events.groupBy("order_id")
        .agg(
            F.min(when_event_type(PAYMENT_COMPLETED, "customer_id")).alias(
                "customer_id"
            ),
            *build_stage_timestamp_aggs(),
        )
        .filter(
            (actual_hours > 0)
            & (actual_hours <= MAX_PLAUSIBLE_HOURS)
            & (is_training | (col("paid_at") > cutoff))
        )
        .select(
            "order_id",
            "customer_id",
            "paid_at",
            actual_hours.alias("actual_hours"),
            is_training.alias("is_example"),
            when(has_stage_durations, hours_between("paid_at", "shipped_at")).alias(
                "handling"
            ),
            when(
                has_stage_durations, hours_between("shipped_at", "delivered_at")
            ).alias("transit"),
        )
    )


def _with_target_encoding(
    df: DataFrame, key: str, target_col: str, prior: float
) -> DataFrame:
    """Add ``expected_<target_col>``, a smoothed mean per key, computed leave-one-out to avoid target leakage."""
    key_stats = df.groupBy(key).agg(
        F.sum(target_col).alias("total"), count(target_col).alias("count")
    )
    loo_total = col("total") - coalesce(target_col, lit(0))
    loo_count = col("count") - col(target_col).isNotNull().cast("int")
    encoding = smoothed_mean(loo_total, loo_count, prior, prior_weight=1)
    return lookup_join(df, key_stats, [key]).select(
        *df.columns, encoding.alias(f"expected_{target_col}")
    )
