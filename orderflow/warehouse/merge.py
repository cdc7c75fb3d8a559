"""Transformations that select the Gold rows to load and compute their effect on the running totals.

Gold rows and ledger entries have ``run_id`` and ``batch_id`` columns, which together define the merge order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    max_by,
    struct,
    when,
)

from orderflow.functions.amounts import as_total, sum_amounts
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import BATCH_SCHEMA, ORDER_TOTALS_SCHEMA


def is_finished_file() -> Column:
    """Check whether ``file_path``, relative to the Gold folder, refers to a fully written file."""
    path = col("file_path")
    return (
        path.endswith(".parquet")
        & ~path.contains("/_temporary/")
        & ~path.startswith("_")
    )


def filter_finished_rows(gold: DataFrame) -> DataFrame:
    return gold.filter(is_finished_file())


def filter_pending_rows(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows of batches not in the ledger, even if higher batch IDs have already been merged."""
    return lookup_join(gold, ledger, BATCH_SCHEMA.names, "left_anti")


def find_pending_batches(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    return filter_pending_rows(gold.select(*BATCH_SCHEMA.names).distinct(), ledger)


def aggregate_batch_totals(gold: DataFrame) -> DataFrame:
    """Aggregate to one row per batch and order, even if a batch was written more than once."""
    return gold.groupBy(*BATCH_SCHEMA.names, "order_id").agg(
        F.min("customer_id").alias("customer_id"),
        F.sum("total_items").alias("total_items"),
        sum_amounts("total_amount").alias("total_amount"),
    )


def compute_merge_changes(totals: DataFrame, pending: DataFrame) -> DataFrame:
    """Return the insert or update for each pending batch and order, with the totals before and after.

    Rows are pre-aggregated, so the window has one row per pending batch regardless of an order's Gold row count.
    """
    order_window = Window.partitionBy("order_id").orderBy(*BATCH_SCHEMA.names)
    cumulative_window = order_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    row_number = F.row_number().over(order_window)

    def running_total(column: str) -> Column:
        return when(
            count(column).over(cumulative_window) == row_number,
            F.sum(column).over(cumulative_window),
        )

    cumulative_df = _with_opening_balances(totals, pending).withColumns(
        {
            "items_after": running_total("total_items"),
            "amount_after": as_total(running_total("total_amount")),
        }
    )
    return cumulative_df.select(
        *BATCH_SCHEMA.names,
        "order_id",
        when(row_number == 1, "insert").otherwise("update").alias("action"),
        lag("items_after").over(order_window).alias("items_before"),
        lag("amount_after").over(order_window).alias("amount_before"),
        "items_after",
        "amount_after",
    ).filter(col("batch_id").isNotNull())


def build_merge_queue(pending: DataFrame) -> DataFrame:
    """Return the pending batches with their row and order counts, numbered in merge order."""
    batch_sizes = pending.groupBy(*BATCH_SCHEMA.names).agg(
        count("*").alias("row_count"), count_distinct("order_id").alias("order_count")
    )
    # An unpartitioned window is safe here because there is only one row per batch.
    queue = batch_sizes.withColumn(
        "merge_order",
        F.row_number().over(Window.orderBy(*BATCH_SCHEMA.names)).cast("long"),
    )
    return queue.select(*BATCH_SCHEMA.names, "merge_order", "row_count", "order_count")


def rebuild_totals(gold: DataFrame) -> DataFrame:
    """Recompute totals from Gold alone, deduplicating rows that were written more than once.

    Null amounts do not propagate here: they are excluded from the sum and counted in ``unknown_amounts``.
    """
    batch_totals = (
        gold.select(*BATCH_SCHEMA.names, *ORDER_TOTALS_SCHEMA.names)
        .distinct()
        .groupBy(*BATCH_SCHEMA.names, "order_id")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.sum("total_items").alias("total_items"),
            F.sum("total_amount").alias("total_amount"),
            count_if(col("total_amount").isNull()).alias("unknown_amounts"),
        )
    )
    return batch_totals.groupBy("order_id").agg(
        max_by("customer_id", struct(*BATCH_SCHEMA.names)).alias("customer_id"),
        F.sum("total_items").alias("total_items"),
        sum_amounts("total_amount").alias("total_amount"),
        F.sum("unknown_amounts").alias("unknown_amounts"),
    )


def _with_opening_balances(totals: DataFrame, pending: DataFrame) -> DataFrame:
    """Union the pending batch totals with the same orders' stored totals, which get null batch columns."""
    affected_totals = totals.join(
        pending.select("order_id").distinct(), "order_id", "left_semi"
    )
    return aggregate_batch_totals(pending).unionByName(
        affected_totals, allowMissingColumns=True
    )
