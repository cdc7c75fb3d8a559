"""Gold layer: aggregate quantities and amounts per order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, struct, when

from orderflow.functions.amounts import sum_amounts
from orderflow.functions.events import is_item_event


def summarise_orders(silver_df: DataFrame, *group_columns: str) -> DataFrame:
    """Aggregate item events by order and any additional ``group_columns``.

    Rows are not deduplicated. If an order ID has several customers, the lowest customer ID is reported so
    that the result does not depend on row order. If the input includes corrections, an order with a reversal
    uses the customer from its latest row, which has not been reversed.
    """
    customer_id = F.min("customer_id")
    if "is_reversal" in silver_df.columns:
        latest_customer_id = F.max(struct("processing_timestamp", "customer_id"))[
            "customer_id"
        ]
        customer_id = when(bool_or("is_reversal"), latest_customer_id).otherwise(
            customer_id
        )
    return (
        silver_df.filter(is_item_event())
        .groupBy("order_id", *group_columns)
        .agg(
            customer_id.alias("customer_id"),
            F.sum("quantity").alias("total_items"),
            sum_amounts("line_amount").alias("total_amount"),
        )
    )
