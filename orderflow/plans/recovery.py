"""Recovery drills: interrupt a job at a critical point, restart it, and return the stored output.

The jobs run unmodified. Faults are injected by passing in a table whose storage fails once.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderflow.functions.amounts import sum_amounts
from orderflow.lakehouse import Lakehouse
from orderflow.plans.inputs import read_gold, restore_warehouse
from orderflow.schemas import ORDER_TOTALS_SCHEMA, SILVER_SCHEMA
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import read_table
from orderflow.sources.topics import ArchivedTopic
from orderflow.sources.versioned import VersionedTables
from orderflow.streaming import jobs
from orderflow.streaming.replay import Job, Replay
from orderflow.warehouse import merge
from orderflow.warehouse.loader import TABLE_SPECS, Warehouse

log = logging.getLogger(__name__)


class DrillFailure(RuntimeError):
    """A failure injected by a recovery drill."""


@dataclass
class FailsBeforePublishing(BatchTable):
    """Fails once, before publishing the first batch that ``other`` has already stored."""

    other: BatchTable
    failed: bool = False

    def publish(self, batch: Batch) -> None:
        if not self.failed and self.other.batches():
            self.failed = True
            raise DrillFailure(f"before storing {batch}")
        super().publish(batch)


@dataclass
class FailsAfterPublishing(BatchTable):
    """Fails once, after publishing its first batch but before the stream commits it."""

    failed: bool = False

    def publish(self, batch: Batch) -> None:
        super().publish(batch)
        if not self.failed and self.batches():
            self.failed = True
            raise DrillFailure(f"after storing {batch}")


class FailsAtLedger(VersionedTables):
    """Writes the merged totals but fails on the ledger write."""

    def _write(
        self, name: str, version: int, kind: str, rows: DataFrame, num_buckets: int
    ) -> None:
        if name == "ledger":
            raise DrillFailure("between a merge and its ledger entry")
        super()._write(name, version, kind, rows, num_buckets)


def bronze_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop the Bronze job halfway, deliver the remaining messages, restart twice, and return one row per message."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "drill"))
    replay = Replay.in_order(
        read_table(spark, data_dir, "order_messages"), "msg_time", deliveries=2
    )
    start = partial(lakehouse.start_bronze, ArchivedTopic(replay.arrived))
    replay.run_with_restart(start)
    replay.catch_up(start)
    return lakehouse.read_bronze().select(
        "msg_partition", "msg_offset", "event_id", "order_id"
    )


def silver_restart_between_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the Silver job between its two writes, restart it, and return each event's destination table."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "drill"))
    quarantine = lakehouse.quarantine
    checkpoint = lakehouse.checkpoint("silver")
    silver = FailsBeforePublishing(
        lakehouse.silver.folder, SILVER_SCHEMA, other=quarantine
    )
    replay = Replay.by_batch(read_table(spark, data_dir, "bronze_events"))
    _run_with_expected_failure(
        replay,
        partial(jobs.start_silver, replay.stream(), silver, quarantine, checkpoint),
    )
    silver_df, quarantined_df = (
        lakehouse.read(layer).select(
            lit(layer).alias("destination"), "batch_id", "event_id"
        )
        for layer in ("silver", "quarantine")
    )
    return silver_df.unionByName(quarantined_df)


def gold_restart_after_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the Gold job between a write and its commit, restart it, and return each stored batch's totals."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "drill"))
    gold = FailsAfterPublishing(lakehouse.gold.folder, ORDER_TOTALS_SCHEMA)
    replay = Replay.by_batch(read_table(spark, data_dir, "silver_events"))
    _run_with_expected_failure(
        replay,
        partial(jobs.start_gold, replay.stream(), gold, lakehouse.checkpoint("gold")),
    )
    return (
        gold.read()
        .groupBy("batch_id")
        .agg(
            count("*").alias("order_rows"),
            F.sum("total_items").alias("total_items"),
            sum_amounts("total_amount").alias("total_amount"),
        )
    )


def gold_checkpoint_reset_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job with a new checkpoint, load its batches twice, and return the warehouse totals.

    The batch IDs are already in the ledger, but under an earlier run ID, so the new batches are not skipped.
    """
    lakehouse = Lakehouse(create_scratch_folder(spark, "drill"))
    warehouse = restore_warehouse(spark, data_dir)
    replay = Replay.by_batch(read_table(spark, data_dir, "silver_events"))
    replay.run(
        partial(
            jobs.start_gold,
            replay.stream(),
            lakehouse.gold,
            lakehouse.checkpoint("gold"),
        )
    )
    for _ in range(2):
        warehouse.load_new(lakehouse.gold)
    return warehouse.totals()


def warehouse_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail a load between the merge and the ledger write, retry it, and return the affected orders' totals."""
    warehouse = restore_warehouse(spark, data_dir)
    gold_df = read_gold(spark, data_dir)
    changed_ids_df = (
        merge.filter_pending_rows(
            merge.filter_finished_rows(gold_df), warehouse.ledger()
        )
        .select("order_id")
        .distinct()
    )
    try:
        Warehouse(FailsAtLedger(warehouse.tables.folder, TABLE_SPECS)).load(gold_df)
    except DrillFailure as error:
        log.info("the load failed %s; running it again", error)
    warehouse.load(gold_df)
    return warehouse.totals().join(changed_ids_df, "order_id", "left_semi")


def _run_with_expected_failure(replay: Replay, start: Job) -> None:
    try:
        replay.run(start)
    except StreamingQueryException as error:
        if DrillFailure.__name__ not in str(error):
            raise
        log.info("the stream failed as planned; restarting it from its checkpoint")
        replay.run(start)
