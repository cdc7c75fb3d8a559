"""Segment customers by order frequency, basket size and average item price."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, log, stddev_pop

from orderflow.functions.amounts import sum_amounts
from orderflow.sources.scratch import materialize

# A standard deviation below this is rounding noise, so the feature is treated as constant.
MIN_STDDEV = 1e-12


def segment_customers(
    order_totals: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each paying customer's totals and k-means ``segment``, numbered from 0.

    The features are order count, items per order and amount per item, log-transformed and standardised.
    """
    customers = materialize(
        order_totals.filter((col("total_items") > 0) & (col("total_amount") > 0))
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("total_items").alias("total_items"),
            sum_amounts("total_amount").alias("total_amount"),
        )
    )
    orders, items, amount = (
        col(name).cast("double")
        for name in ("order_count", "total_items", "total_amount")
    )
    features = [log(orders), log(items / orders), log(amount / items)]
    moments = array(*(array(avg(feature), stddev_pop(feature)) for feature in features))
    scaled_features = [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(
            features, customers.agg(moments).first()[0], strict=True
        )
        if stddev and stddev > MIN_STDDEV
    ]
    if not scaled_features:
        return customers.withColumn("segment", lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    model = KMeans(k=num_segments, seed=seed, predictionCol="segment").fit(features_df)
    return model.transform(features_df).drop("features")
