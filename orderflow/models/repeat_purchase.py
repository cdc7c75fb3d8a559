"""Predict which customers will order again soon."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, log, log1p, when

from orderflow.functions.events import has_type
from orderflow.functions.timestamps import DAY, to_micros, micros_between, add_duration
from orderflow.models.fitting import get_holdout_cutoff, fit_logistic_regression
from orderflow.operators.dedup import deduplicate_events
from orderflow.schemas import ORDER_CREATED
from orderflow.sources.scratch import materialize


def repeat_purchase_probabilities(
    silver: DataFrame, horizon: timedelta = 21 * DAY
) -> DataFrame:
    """Return the reorder probability and actual outcome in the last ``horizon`` for each customer seen by the cutoff.

    The model is trained on a snapshot from one horizon earlier, whose labels are known by the cutoff.
    """
    cutoff = get_holdout_cutoff(silver, horizon)
    orders = materialize(
        deduplicate_events(
            silver, "customer_id", "processing_timestamp", where=has_type(ORDER_CREATED)
        )
    )
    train_orders = orders.filter(col("processing_timestamp") <= cutoff)
    # Use rates rather than totals, because the history is one horizon longer at scoring time than at training time.
    order_rate = col("past_orders") / (col("days_known") + horizon.days)
    active_order_rate = col("past_orders") / (
        col("days_known") - col("days_silent") + horizon.days
    )
    expected_missed_orders = col("days_silent") * active_order_rate
    features = [log(order_rate), log1p("recent_orders"), expected_missed_orders]
    train_df = _build_customer_features(
        train_orders, add_duration(cutoff, -horizon), horizon
    )
    probability = fit_logistic_regression(train_df, features, col("reordered"))
    customers = _build_customer_features(orders, cutoff, horizon)
    return customers.select(
        "customer_id", "past_orders", "reordered", probability.alias("probability")
    )


def _build_customer_features(
    orders: DataFrame, as_of: Column, horizon: timedelta
) -> DataFrame:
    days_ago = micros_between("processing_timestamp", as_of) / to_micros(DAY)
    past_order_age = when(days_ago >= 0, days_ago)
    return (
        orders.groupBy("customer_id")
        .agg(
            count(past_order_age).alias("past_orders"),
            count_if(past_order_age < horizon.days).alias("recent_orders"),
            F.min(past_order_age).alias("days_silent"),
            F.max(past_order_age).alias("days_known"),
            bool_or(days_ago < 0).alias("reordered"),
        )
        .filter(col("past_orders") > 0)
    )
