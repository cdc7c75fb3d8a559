"""Read exported Gold and warehouse tables in the format expected by the loader and its audits."""

from pyspark.sql import DataFrame, SparkSession

from orderflow.sources.batch_table import with_run_id
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import read_table
from orderflow.warehouse.loader import Warehouse


def read_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_run_id(read_table(spark, data_dir, "gold_order_batches"))


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_run_id(read_table(spark, data_dir, "processed_batches"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    return Warehouse.at(create_scratch_folder(spark, "warehouse"))


def restore_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a scratch warehouse initialized from the exported totals and ledger."""
    warehouse = create_empty_warehouse(spark)
    warehouse.restore(
        totals=read_table(spark, data_dir, "order_totals"),
        ledger=read_ledger(spark, data_dir),
    )
    return warehouse
