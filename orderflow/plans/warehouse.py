"""Plans that load, rebuild and query the warehouse."""

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from orderflow.functions.amounts import sum_amounts
from orderflow.plans.inputs import (
    create_empty_warehouse,
    read_gold,
    read_ledger,
    restore_warehouse,
)
from orderflow.schemas import BATCH_SCHEMA, ORDER_TOTALS_SCHEMA
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.sources.scratch import materialize, create_scratch_folder
from orderflow.sources.tables import read_table
from orderflow.warehouse import merge
from orderflow.warehouse.cleanup import ARCHIVED, DELETED, KEPT, GoldFiles
from orderflow.warehouse.loader import export_totals
from orderflow.warehouse.totals import TOTALS_VIEW


def warehouse_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all completed Gold batches into a new warehouse and return its totals."""
    warehouse = create_empty_warehouse(spark)
    warehouse.load(read_gold(spark, data_dir))
    return warehouse.totals()


def warehouse_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending Gold batches into the exported totals and return the result. The second load is a no-op."""
    warehouse = restore_warehouse(spark, data_dir)
    gold_df = read_gold(spark, data_dir)
    for _ in range(2):
        warehouse.load(gold_df)
    return warehouse.totals()


def warehouse_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending batches to Gold one at a time, load after each, and return the totals.

    Each load logs its batch, order count and duration, none of which depend on the size of the totals table.
    """
    warehouse = restore_warehouse(spark, data_dir)
    gold = BatchTable(create_scratch_folder(spark, "gold"), ORDER_TOTALS_SCHEMA)
    # Sort by batch so that filtering on one batch can skip the other batches' row groups.
    pending_df = materialize(
        _read_pending_rows(spark, data_dir).orderBy(*BATCH_SCHEMA.names)
    )
    for run_id, batch_id in sorted(
        pending_df.select(*BATCH_SCHEMA.names).distinct().collect()
    ):
        batch_filter = (col("run_id") == run_id) & (col("batch_id") == batch_id)
        gold.append(pending_df.filter(batch_filter), Batch(run_id, batch_id))
        warehouse.load_new(gold)
    warehouse.load_new(gold)
    return warehouse.totals()


def warehouse_sql_access(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the warehouse in a temporary namespace and query its totals with SQL before and after a load."""
    warehouse = restore_warehouse(spark, data_dir)
    namespace = f"orderflow_{uuid.uuid4().hex}"

    def query_totals(label: str) -> DataFrame:
        return spark.sql(
            f"SELECT '{label}' AS reading, * FROM {namespace}.{TOTALS_VIEW}"
        )

    spark.sql(
        f"CREATE NAMESPACE {namespace} LOCATION {{place}}",
        place=create_scratch_folder(spark, "namespace").uri,
    )
    try:
        for _ in range(2):
            warehouse.name_in_sql(namespace)
        before_df = query_totals("before")
        warehouse.load(read_gold(spark, data_dir))
        # Input files are resolved when a query is created, so both DataFrames stay valid after the namespace is dropped.
        return before_df.union(query_totals("after"))
    finally:
        spark.sql(f"DROP NAMESPACE {namespace} CASCADE")


def warehouse_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the totals and ledger from Gold and return each order's totals with its count of missing amounts."""
    warehouse = create_empty_warehouse(spark)
    warehouse.rebuild(read_gold(spark, data_dir))
    snapshot = warehouse.tables.snapshot()
    return (
        snapshot.read("totals")
        .join(snapshot.read("incomplete"), "order_id", "left")
        .fillna({"unknown_amounts": 0})
    )


def staging_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite staging with the completed Gold files and return summary statistics per source file."""
    staged_df = create_empty_warehouse(spark).stage(read_gold(spark, data_dir))
    return staged_df.groupBy("file_path").agg(
        count("*").alias("row_count"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        F.sum("total_items").alias("total_items"),
        sum_amounts("total_amount").alias("total_amount"),
    )


def gold_file_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean up merged files in a copy of Gold twice and return the action taken for each file."""
    gold_files = GoldFiles(create_scratch_folder(spark, "gold"))
    ledger_df = materialize(read_ledger(spark, data_dir))
    gold_files.add(read_gold(spark, data_dir))
    deleted_df = gold_files.clean(ledger_df).union(gold_files.clean(ledger_df))
    dfs_by_action = {
        KEPT: gold_files.gold(),
        ARCHIVED: gold_files.archive(),
        DELETED: deleted_df,
    }
    labelled_df = reduce(
        DataFrame.union,
        (df.withColumn("action", lit(action)) for action, df in dfs_by_action.items()),
    )
    agg_exprs = (
        count("*").alias("row_count"),
        F.sum("total_items").alias("total_items"),
    )
    return labelled_df.groupBy("file_path", "action").agg(*agg_exprs)


def ledger_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all completed batches twice and return each batch's ledger entry count and whether it is new."""
    warehouse = create_empty_warehouse(spark)
    gold_df = read_gold(spark, data_dir)
    warehouse.restore(ledger=read_ledger(spark, data_dir))
    existing_batches_df = (
        warehouse.ledger()
        .select("batch_id")
        .distinct()
        .withColumn("is_new", lit(False))
    )
    for _ in range(2):
        warehouse.register(gold_df)
    entry_counts_df = (
        warehouse.ledger().groupBy("batch_id").agg(count("*").alias("entries"))
    )
    return entry_counts_df.join(existing_batches_df, "batch_id", "left").fillna(
        {"is_new": True}
    )


def pending_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Gold batches not yet loaded into the warehouse, with their sizes, in merge order."""
    return merge.build_merge_queue(_read_pending_rows(spark, data_dir)).drop("run_id")


def warehouse_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the next load and return each pending batch's inserts and updates, with before and after totals."""
    totals_df = read_table(spark, data_dir, "order_totals")
    return merge.compute_merge_changes(
        totals_df, _read_pending_rows(spark, data_dir)
    ).drop("run_id")


def order_totals_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all order totals with row numbers, sorted by ascending order ID."""
    return export_totals(read_table(spark, data_dir, "order_totals"))


def _read_pending_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge.filter_pending_rows(
        merge.filter_finished_rows(read_gold(spark, data_dir)),
        read_ledger(spark, data_dir),
    )
