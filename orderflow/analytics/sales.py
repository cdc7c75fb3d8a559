"""Daily revenue, product ranking and price history reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    date_add,
    desc,
    struct,
    trunc,
)

from orderflow.functions.amounts import as_total, sum_amounts
from orderflow.functions.events import is_item_event
from orderflow.functions.timestamps import utc_date, utc_week_start
from orderflow.operators.dedup import deduplicate_events
from orderflow.operators.lookup import lookup_join
from orderflow.operators.ordered import (
    summarize_distribution,
    top_n_per_group,
    with_run_numbers,
)
from orderflow.operators.series import with_rolling_aggregates
from orderflow.sources.scratch import materialize


def compute_daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate orders, units and revenue by event date, with trailing 7-day and month-to-date revenue."""
    is_sale = is_item_event("event_timestamp", "quantity", "line_amount")
    daily_sales = (
        deduplicate_events(
            silver,
            "order_id",
            "event_timestamp",
            "quantity",
            "line_amount",
            where=is_sale,
        )
        .groupBy(utc_date("event_timestamp").alias("sales_date"))
        .agg(
            count_distinct("order_id").alias("order_count"),
            F.sum("quantity").alias("units"),
            sum_amounts("line_amount").alias("revenue"),
        )
    )
    month_to_date_window = Window.partitionBy(trunc("sales_date", "month")).orderBy(
        "sales_date"
    )
    rolling_sales = with_rolling_aggregates(
        daily_sales, "sales_date", 7, sum_amounts("revenue").alias("revenue_7d")
    )
    return rolling_sales.withColumn(
        "revenue_month_to_date", as_total(F.sum("revenue").over(month_to_date_window))
    )


def rank_weekly_top_products(silver: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each week's ``top_n`` products by revenue, with their overall rank in the previous week.

    To avoid ranking every product, the previous rank is computed by counting the products that sorted at or
    ahead of each top product in that week.
    """
    is_sale = is_item_event("product_id", "event_timestamp", "quantity", "line_amount")
    weekly_sales = materialize(
        deduplicate_events(
            silver,
            "product_id",
            "event_timestamp",
            "quantity",
            "line_amount",
            where=is_sale,
        )
        .groupBy(utc_week_start("event_timestamp").alias("week_start"), "product_id")
        .agg(
            F.sum("quantity").alias("units"),
            sum_amounts("line_amount").alias("revenue"),
        )
    )
    join_keys = ["week_start", "product_id"]
    top_products = top_n_per_group(
        weekly_sales,
        ["week_start"],
        [desc("revenue"), "product_id"],
        top_n,
        "sales_rank",
    )
    sort_key = struct((-col("revenue")).alias("shortfall"), "product_id")
    previous_week = weekly_sales.select(
        date_add("week_start", 7).alias("week_start"),
        "product_id",
        sort_key.alias("standing"),
    )
    top_product_history = previous_week.join(
        top_products, join_keys, "left_semi"
    ).withColumnRenamed("standing", "own")
    previous_ranks = (
        lookup_join(
            previous_week.drop("product_id"), top_product_history, ["week_start"]
        )
        .filter(col("standing") <= col("own"))
        .groupBy(*join_keys)
        .agg(count("*").cast("int").alias("previous_rank"))
    )
    return top_products.join(previous_ranks, join_keys, "left").select(
        *join_keys, "sales_rank", "units", "revenue", "previous_rank"
    )


def compute_median_prices(silver: DataFrame) -> DataFrame:
    """Compute the lower median and ``count`` of each product's positive unit prices."""
    priced_items = silver.filter(is_item_event("product_id") & (col("unit_price") > 0))
    medians = summarize_distribution(
        priced_items, ["product_id"], "unit_price", {"median": 50}
    )
    return medians.select(
        "product_id", col("median.lower").alias("usual_price"), "count"
    )


def build_price_history(silver: DataFrame) -> DataFrame:
    """Build an SCD Type 2 price history, with one version per product and run of consecutive equal prices."""
    is_priced_item = is_item_event("product_id", "unit_price", "event_timestamp")
    items = deduplicate_events(
        silver,
        "product_id",
        "event_timestamp",
        "event_id",
        "unit_price",
        where=is_priced_item,
    )
    price_versions = materialize(
        with_run_numbers(
            items,
            ["product_id"],
            ["event_timestamp", "event_id"],
            "unit_price",
            "version",
        )
        .groupBy("product_id", col("version").cast("int").alias("version"))
        .agg(
            F.min("unit_price").alias("unit_price"),
            F.min("event_timestamp").alias("valid_from"),
            count("*").alias("item_events"),
        )
    )
    end_times = price_versions.select(
        "product_id",
        (col("version") - 1).alias("version"),
        col("valid_from").alias("valid_to"),
    )
    return price_versions.join(end_times, ["product_id", "version"], "left").select(
        "product_id", "version", "unit_price", "valid_from", "valid_to", "item_events"
    )
