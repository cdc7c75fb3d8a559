"""Detect anomalous orders that pass every quality rule and rank them for fraud and error review."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count_if,
    desc,
    floor,
    get,
    greatest,
    lit,
    log,
    log2,
    sqrt,
    struct,
    try_divide,
)

from orderflow.analytics.sales import compute_median_prices
from orderflow.functions.amounts import sum_amounts
from orderflow.functions.events import has_type, is_item_event, when_event_type
from orderflow.functions.quality import TYPED_RULES, is_valid
from orderflow.functions.timestamps import DAY, to_micros, micros_between
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.operators.ordered import with_row_numbers
from orderflow.schemas import ITEM_ADDED, PAYMENT_COMPLETED
from orderflow.sources.scratch import materialize

# Log-scale bins, two per doubling, so even the largest amount falls within the first 200 bins.
BINS_PER_DOUBLING = 2


def compute_anomaly_scores(silver: DataFrame) -> DataFrame:
    """Return the ``anomaly_score``, rank and most anomalous feature of each order whose events are all valid.

    The baseline is each feature's empirical distribution over all orders (Li et al., "ECOD", 2022). A
    feature's surprisal is the negative log of the fraction of orders that are at least as extreme. The
    score is the L2 norm of the surprisals, so one extreme feature outranks several mildly unusual ones.
    """
    feature_aggs = _build_feature_aggs()
    orders = materialize(_aggregate_valid_orders(silver, feature_aggs))
    bins = {
        name: floor(BINS_PER_DOUBLING * log2(1 + greatest(name, lit(0)))).cast("int")
        for name in feature_aggs
    }
    bin_surprisals = _fit_bin_surprisal(orders.withColumns(bins).select(*feature_aggs))
    surprisals = {
        name: get(lit(bin_surprisals[name]), bins[name]) for name in feature_aggs
    }
    named_surprisals = (
        struct(value.alias("surprise"), lit(name).alias("trait"))
        for name, value in surprisals.items()
    )
    scored_orders = orders.select(
        "order_id",
        "customer_id",
        "item_events",
        "total_amount",
        sqrt(sum(value**2 for value in surprisals.values())).alias("anomaly_score"),
        greatest(*named_surprisals)["trait"].alias("main_reason"),
    )
    return with_row_numbers(
        scored_orders, [desc("anomaly_score"), "order_id"], "anomaly_rank"
    )


def _build_feature_aggs() -> dict[str, Column]:
    """Build the per-order feature aggregations. For every feature, higher values are more suspicious."""
    price_ratio = when_event_type(ITEM_ADDED, "price_ratio")
    return {
        "item_events": count_if(is_item_event()),
        "largest_quantity": F.max(when_event_type(ITEM_ADDED, "quantity")),
        "total_amount": sum_amounts(when_event_type(ITEM_ADDED, "line_amount")),
        "overflowed_lines": count_if(is_item_event() & col("line_amount").isNull()),
        "price_off_usual": F.max(
            greatest(price_ratio, try_divide(lit(1), price_ratio))
        ),
        "payments": count_if(has_type(PAYMENT_COMPLETED)),
        "mixed_customers": (F.min("customer_id") != F.max("customer_id")).cast("int"),
        "days_clock_is_off": F.max("days_off"),
    }


def _aggregate_valid_orders(
    silver: DataFrame, feature_aggs: dict[str, Column]
) -> DataFrame:
    derived_columns = {
        "valid": is_valid(TYPED_RULES),
        "product_id": when_event_type(ITEM_ADDED, "product_id"),
        "days_off": F.abs(micros_between("event_timestamp", "processing_timestamp"))
        / to_micros(DAY),
    }
    columns = [
        "order_id",
        "customer_id",
        "event_type",
        "quantity",
        "unit_price",
        "line_amount",
        *derived_columns,
    ]
    events = materialize(
        deduplicate_events(silver.withColumns(derived_columns), *columns)
    )
    median_prices = materialize(compute_median_prices(silver))
    items = lookup_join(
        events.filter("product_id IS NOT NULL"),
        median_prices,
        ["product_id"],
        "left",
        key_counts=median_prices,
    )
    return (
        items.withColumn(
            "price_ratio", col("unit_price").cast("double") / col("usual_price")
        )
        .unionByName(events.filter("product_id IS NULL"), allowMissingColumns=True)
        .groupBy("order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            bool_and("valid").alias("valid"),
            *(agg.alias(name) for name, agg in feature_aggs.items()),
        )
        .filter("valid")
    )


def _fit_bin_surprisal(binned_df: DataFrame) -> dict[str, list[float]]:
    """Return each column's surprisal values as a list indexed by bin."""
    feature_window = Window.partitionBy("trait")
    tail_prob = F.sum("count").over(feature_window.orderBy(desc("bin"))) / F.sum(
        "count"
    ).over(feature_window)
    histogram = (
        binned_df.unpivot([], binned_df.columns, "trait", "bin")
        .groupBy("trait", "bin")
        .count()
    )
    surprisals = {
        (feature, idx): value
        for feature, idx, value in histogram.select(
            "trait", "bin", -log(tail_prob)
        ).collect()
    }
    bin_indices = range(max((idx for _, idx in surprisals), default=0) + 1)
    return {
        feature: [surprisals.get((feature, idx), 0.0) for idx in bin_indices]
        for feature in binned_df.columns
    }
