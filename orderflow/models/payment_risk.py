"""Predict the risk of non-payment for new orders."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    log1p,
    pmod,
)

from orderflow.functions.events import has_type, when_event_type
from orderflow.functions.timestamps import DAY, HOUR, to_period_index, add_duration
from orderflow.models.fitting import (
    get_holdout_cutoff,
    fit_logistic_regression,
    one_hot,
    smoothed_mean,
)
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import ITEM_ADDED, ORDER_CREATED, PAYMENT_COMPLETED
from orderflow.sources.scratch import materialize

# Orders newer than this at the cutoff may still be paid, so they are excluded from training.
PAYMENT_WINDOW = DAY
CUSTOMER_PRIOR_ORDERS = 20


def payment_risks(
    silver: DataFrame, held_out: timedelta = 28 * DAY, scored: timedelta = 21 * DAY
) -> DataFrame:
    """Return the non-payment risk and actual outcome of each order created in the ``scored`` period after the cutoff.

    A logistic regression is trained on data up to the cutoff. Its features cover the basket, the
    time of day and the customer's payment history before the cutoff.
    """
    cutoff = get_holdout_cutoff(silver, held_out)
    events = materialize(
        deduplicate_events(
            silver,
            *(
                "order_id",
                "customer_id",
                "event_type",
                "line_amount",
                "processing_timestamp",
            ),
            where=has_type(ORDER_CREATED, ITEM_ADDED, PAYMENT_COMPLETED),
        )
    )
    started_at = col("started")
    unpaid = col("unpaid").cast("int")
    past_orders = _aggregate_orders(
        events.filter(col("processing_timestamp") <= cutoff)
    )
    mature_orders = materialize(
        past_orders.filter(started_at <= add_duration(cutoff, -PAYMENT_WINDOW))
    )
    base_rate = mature_orders.agg(avg(unpaid)).first()[0] or 0.0
    customer_stats = mature_orders.groupBy("customer_id").agg(
        count("*").alias("orders"), F.sum(unpaid).alias("unpaid_orders")
    )
    # Exclude each training order from its own customer's statistics to avoid target leakage.
    train_df = lookup_join(mature_orders, customer_stats, ["customer_id"]).withColumns(
        {"orders": col("orders") - 1, "unpaid_orders": col("unpaid_orders") - unpaid}
    )
    risk = fit_logistic_regression(train_df, _build_features(base_rate), col("unpaid"))
    new_orders = materialize(
        _aggregate_orders(events).filter(
            (started_at > cutoff) & (started_at <= add_duration(cutoff, scored))
        )
    )
    return lookup_join(new_orders, customer_stats, ["customer_id"], "left").select(
        "order_id", "unpaid", risk.alias("risk")
    )


def _aggregate_orders(events: DataFrame) -> DataFrame:
    return events.groupBy("order_id").agg(
        F.min(when_event_type(ORDER_CREATED, "processing_timestamp")).alias("started"),
        F.min(when_event_type(ORDER_CREATED, "customer_id")).alias("customer_id"),
        count_if(has_type(ITEM_ADDED)).alias("item_events"),
        greatest(F.sum(when_event_type(ITEM_ADDED, "line_amount")), lit(0)).alias(
            "amount"
        ),
        (~bool_or(has_type(PAYMENT_COMPLETED))).alias("unpaid"),
    )


def _build_features(base_rate: float) -> list[Column]:
    return [
        log1p("amount"),
        col("amount") == 0,
        log1p("item_events"),
        smoothed_mean(
            col("unpaid_orders"), col("orders"), base_rate, CUSTOMER_PRIOR_ORDERS
        ),
        log1p(coalesce("orders", lit(0))),
        *one_hot(pmod(to_period_index("started", 3 * HOUR), lit(8)), 8),
    ]
