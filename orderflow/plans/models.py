"""Plans that train a model and run inference in a single job."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.models import (
    anomalies,
    delivery_time,
    demand,
    payment_risk,
    recommendations,
    repeat_purchase,
    segments,
)
from orderflow.sources.tables import read_table


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten new products per customer, holding out the last two weeks from training."""
    return recommendations.recommend_products(
        read_table(spark, data_dir, "silver_events")
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into five segments by order count, order size and price level."""
    return segments.segment_customers(read_table(spark, data_dir, "order_totals"))


def repeat_purchase_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's probability of a repeat purchase within three weeks, with the actual outcome."""
    return repeat_purchase.repeat_purchase_probabilities(
        read_table(spark, data_dir, "silver_events")
    )


def payment_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each recent order's non-payment risk, with the actual outcome."""
    return payment_risk.payment_risks(read_table(spark, data_dir, "silver_events"))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual hours from payment to delivery for each recent order."""
    return delivery_time.delivery_predictions(
        read_table(spark, data_dir, "silver_events")
    )


def product_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily item event counts per product for the last seven days."""
    return demand.demand_forecast(read_table(spark, data_dir, "silver_events"))


def order_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid orders ranked by anomaly score, each with its most anomalous feature."""
    return anomalies.compute_anomaly_scores(
        read_table(spark, data_dir, "silver_events")
    )
