"""Audits of Gold and the warehouse: replayed, unfinished or incorrectly merged batches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, struct, when

from orderflow.functions.amounts import sum_amounts_or_zero, sum_or_zero
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import BATCH_SCHEMA, ORDER_TOTALS_SCHEMA
from orderflow.warehouse import merge
from orderflow.warehouse.totals import TOTALS_SPEC


def audit_batch_replays(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Report finished, unfinished and duplicate row counts and merge status for each batch in Gold or the ledger."""
    row_counts = gold.groupBy(*BATCH_SCHEMA.names, *ORDER_TOTALS_SCHEMA.names).agg(
        count_if(merge.is_finished_file()).alias("finished"),
        count_if(~merge.is_finished_file()).alias("unfinished"),
    )
    duplicate_count = greatest(col("finished") - 1, lit(0))
    return (
        row_counts.unionByName(
            ledger.withColumn("in_ledger", lit(True)), allowMissingColumns=True
        )
        .groupBy(*BATCH_SCHEMA.names)
        .agg(
            sum_or_zero("finished").alias("final_rows"),
            sum_or_zero("unfinished").alias("unfinished_rows"),
            F.sum(duplicate_count).alias("surplus_rows"),
            sum_amounts_or_zero(duplicate_count * col("total_amount")).alias(
                "surplus_amount"
            ),
            (count("in_ledger") > 0).alias("registered"),
        )
    )


def find_mismatched_order_totals(
    gold: DataFrame, totals: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Find orders whose stored totals differ from the sum of the Gold batches recorded in the ledger."""
    merged_rows = lookup_join(
        merge.filter_finished_rows(gold), ledger, BATCH_SCHEMA.names, "left_semi"
    )
    expected = _nest_totals(TOTALS_SPEC.increments(merged_rows), "expected")
    status = (
        when(col("stored").isNull(), "not_in_target")
        .when(col("expected").isNull(), "not_in_gold")
        .when(col("expected") != col("stored"), "differs")
    )
    return (
        expected.join(_nest_totals(totals, "stored"), "order_id", "full")
        .select(
            "order_id",
            status.alias("status"),
            col("expected.total_items").alias("expected_items"),
            col("expected.total_amount").alias("expected_amount"),
            col("stored.total_items").alias("stored_items"),
            col("stored.total_amount").alias("stored_amount"),
        )
        .filter(col("status").isNotNull())
    )


def _nest_totals(totals: DataFrame, struct_name: str) -> DataFrame:
    # Struct fields are compared null-safely, and the struct itself is null only if the join finds no matching order.
    return totals.select(
        "order_id", struct("total_items", "total_amount").alias(struct_name)
    )
