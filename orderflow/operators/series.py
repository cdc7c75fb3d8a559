"""Time series operators over discrete periods, such as hours or days."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    col,
    date_add,
    explode,
    lit,
    sequence,
    struct,
    when,
)

from orderflow.sources.scratch import materialize


def fill_gaps(counts: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing period between the minimum and maximum of ``period_col``."""
    counts = materialize(counts)
    min_period, max_period = counts.agg(F.min(period_col), F.max(period_col)).first()
    if min_period is None:
        return counts
    periods = counts.sparkSession.range(min_period, max_period + 1).toDF(period_col)
    return periods.join(counts, period_col, "left").fillna(0)


def with_rolling_aggregates(
    daily_df: DataFrame, date_col: str, window_days: int, *aggregates: Column
) -> DataFrame:
    """Add aggregates over each row's date and the preceding ``window_days - 1`` calendar days.

    ``daily_df`` must have one row per date. Each row is exploded to the dates it contributes to. This avoids
    the single task of an unpartitioned window and supports any aggregate, including sketches.
    """
    current_row = any_value(when(col("_age") == 0, struct(*daily_df.columns)), True)
    return (
        daily_df.withColumn("_age", explode(sequence(lit(0), lit(window_days - 1))))
        .groupBy(date_add(date_col, "_age").alias("_date"))
        .agg(current_row.alias("_own"), *aggregates)
        .filter(col("_own").isNotNull())
        .select("_own.*", "*")
        .drop("_own", "_date")
    )
