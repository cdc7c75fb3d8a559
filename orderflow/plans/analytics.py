"""Plans that build business reports from Silver events or warehouse order totals."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.analytics import baskets, customers, orders, sales
from orderflow.sources.tables import read_table


def order_lifecycle_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one wide row per order with its stage timestamps and totals."""
    return orders.build_lifecycle_facts(read_table(spark, data_dir, "silver_events"))


def order_funnel_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each day's new orders had items added and were paid, shipped and delivered."""
    return orders.compute_daily_funnel(read_table(spark, data_dir, "silver_events"))


def fulfilment_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly service levels for time to payment, shipment and delivery."""
    return orders.compute_fulfilment_durations(
        read_table(spark, data_dir, "silver_events")
    )


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily backlog of paid orders awaiting shipment."""
    return orders.compute_daily_backlog(read_table(spark, data_dir, "silver_events"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of order amount and order size."""
    return orders.estimate_order_percentiles(
        read_table(spark, data_dir, "order_totals")
    )


def daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily orders, units and revenue, with trailing 7-day and month-to-date aggregates."""
    return sales.compute_daily_revenue(read_table(spark, data_dir, "silver_events"))


def top_products_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each week's top ten products by revenue, with their rank in the previous week."""
    return sales.rank_weekly_top_products(read_table(spark, data_dir, "silver_events"))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals."""
    return sales.build_price_history(read_table(spark, data_dir, "silver_events"))


def customer_value_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all customers by spend to show revenue concentration."""
    return customers.rank_customers_by_spend(
        read_table(spark, data_dir, "order_totals")
    )


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(read_table(spark, data_dir, "silver_events"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly customer retention, with cohorts defined by the week of the first order."""
    return customers.compute_cohort_retention(
        read_table(spark, data_dir, "silver_events")
    )


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers per day and over the trailing 28 days."""
    return customers.estimate_active_customers(
        read_table(spark, data_dir, "silver_events")
    )


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products that are bought together."""
    return baskets.compute_pair_affinity(read_table(spark, data_dir, "silver_events"))


def product_graph_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank in the co-purchase graph."""
    return baskets.compute_product_pagerank(
        read_table(spark, data_dir, "silver_events")
    )


def product_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster products connected by strong co-purchase edges."""
    return baskets.cluster_products(read_table(spark, data_dir, "silver_events"))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product itemsets of any size that are frequently ordered together."""
    return baskets.find_frequent_itemsets(read_table(spark, data_dir, "silver_events"))
