"""Forecast daily demand for each product over the next week."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, ceil, col, count, inline, lit, struct, when

from orderflow.functions.amounts import sum_or_zero
from orderflow.functions.events import is_item_event
from orderflow.functions.timestamps import DAY, to_micros, micros_between
from orderflow.models.fitting import get_holdout_cutoff
from orderflow.operators.dedup import deduplicate_events
from orderflow.sources.scratch import materialize

DAYS_PER_WEEK = 7
# Daily exponential decay factors, with half-lives of about 1, 2, 5 and 14 weeks.
DECAY_CANDIDATES = (0.9, 0.95, 0.98, 0.993)


def demand_forecast(silver: DataFrame) -> DataFrame:
    """Return daily actual and forecast item events over the last seven days for each product seen by the cutoff.

    Most products sell too rarely to estimate their own weekly seasonality, so the forecast is top-down:
    shop-wide demand is forecast per weekday, then allocated by each product's recent share of sales. The
    decay factor for that share is selected by backtesting on the week before the cutoff.
    """
    cutoff = get_holdout_cutoff(silver, DAYS_PER_WEEK * DAY)
    # Days are relative to the cutoff: 0 is the last observed day and 1 is the first forecast day.
    day_offset = ceil(micros_between(cutoff, "processing_timestamp") / to_micros(DAY))
    sales = materialize(
        deduplicate_events(
            silver,
            "product_id",
            "processing_timestamp",
            where=is_item_event("product_id"),
        )
        .groupBy("product_id", day_offset.alias("day"))
        .agg(count("*").alias("events"))
    )
    train_sales = sales.filter(col("day") <= 0)
    shop_sales_per_day = dict(train_sales.groupBy("day").agg(F.sum("events")).collect())
    decay = _select_best_decay(train_sales, shop_sales_per_day)
    share = _weighted_sales_share(shop_sales_per_day, decay, last_day=0)
    daily_forecasts = (
        struct(
            lit(days_ahead).alias("day_ahead"),
            sum_or_zero(when(col("day") == days_ahead, col("events"))).alias(
                "actual_events"
            ),
            (share * _forecast_shop_sales(shop_sales_per_day, decay, days_ahead)).alias(
                "forecast_events"
            ),
        )
        for days_ahead in range(1, DAYS_PER_WEEK + 1)
    )
    return (
        sales.groupBy("product_id")
        .agg(F.min("day").alias("first_day"), array(*daily_forecasts).alias("days"))
        .filter(col("first_day") <= 0)
        .select("product_id", inline("days"))
    )


def _weighted_sales_share(
    shop_sales: dict[int, int], decay: float, last_day: int
) -> Column:
    """Build an aggregate for a product's share of exponentially weighted shop sales up to ``last_day``."""
    age = last_day - col("day")
    product_total = sum_or_zero(when(age >= 0, col("events") * F.pow(decay, age)))
    shop_total = sum(
        events * decay ** (last_day - day)
        for day, events in shop_sales.items()
        if day <= last_day
    )
    return product_total / (shop_total or 1.0)


def _select_best_decay(train_sales: DataFrame, shop_sales: dict[int, int]) -> float:
    shop_last_week = sum(
        events for day, events in shop_sales.items() if day > -DAYS_PER_WEEK
    )
    product_last_week = sum_or_zero(when(col("day") > -DAYS_PER_WEEK, col("events")))
    residuals = array(
        *(
            _weighted_sales_share(shop_sales, decay, -DAYS_PER_WEEK) * shop_last_week
            - product_last_week
            for decay in DECAY_CANDIDATES
        )
    )
    product_residuals = train_sales.groupBy("product_id").agg(residuals.alias("misses"))
    squared_errors = product_residuals.agg(
        *(sum_or_zero(col("misses")[idx] ** 2) for idx in range(len(DECAY_CANDIDATES)))
    ).first()
    return min(zip(squared_errors, DECAY_CANDIDATES, strict=True))[1]


def _forecast_shop_sales(
    shop_sales: dict[int, int], decay: float, days_ahead: int
) -> float:
    """Return exponentially weighted mean sales for the same weekday, or for all days if it has no history."""
    history = range(min(shop_sales, default=0), 1)
    days = [
        day for day in history if (days_ahead - day) % DAYS_PER_WEEK == 0
    ] or history
    return sum(shop_sales.get(day, 0) * decay**-day for day in days) / sum(
        decay**-day for day in days
    )
