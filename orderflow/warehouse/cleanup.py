"""Remove merged data from Gold, so that listing and staging costs do not grow with history.

Data that has not been loaded yet is left untouched, and rows from finished files remain available in an archive.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, when

from orderflow.operators.lookup import lookup_join
from orderflow.schemas import BATCH_SCHEMA, STAGING_SCHEMA
from orderflow.sources.batch_table import Batch, BatchTable, with_run_id
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import create_local_df
from orderflow.sources.versioned import TableSpec, VersionedTables
from orderflow.warehouse.merge import is_finished_file

KEPT = "kept"
ARCHIVED = "archived"
DELETED = "deleted"


def archive_merged_batches(
    gold: BatchTable, archive: BatchTable, ledger: DataFrame
) -> int:
    """Move the Gold job's merged batches to ``archive`` and return the number moved. This is idempotent.

    The latest batch of each run is kept, because the job would otherwise rewrite it on retry.
    """
    batches = gold.batches()
    latest_by_run = dict(batches)
    older_batches = create_local_df(
        gold.folder.spark,
        (batch for batch in batches if batch.batch_id < latest_by_run[batch.run_id]),
        BATCH_SCHEMA,
    )
    # Safe to collect: one row per micro-batch, bounded by the folder listing rather than the data volume.
    merged_batches = older_batches.join(
        ledger, BATCH_SCHEMA.names, "left_semi"
    ).collect()
    for batch in merged_batches:
        gold.move_batch(Batch(*batch), archive)
    return len(merged_batches)


@dataclass(frozen=True)
class _AppendOnlySpec(TableSpec):
    def fold(self, changes: DataFrame) -> DataFrame:
        return changes

    def apply(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        return rows.union(changes.select(*rows.columns))


class GoldFiles:
    """Gold rows from an external writer, tagged with their ``file_path``. Files may mix batches or be unfinished."""

    def __init__(self, folder: Folder):
        self.tables = VersionedTables(
            folder, dict.fromkeys(["gold", "archive"], _AppendOnlySpec(STAGING_SCHEMA))
        )

    def add(self, rows: DataFrame) -> None:
        self.tables.commit(upsert={"gold": with_run_id(rows)})

    def gold(self) -> DataFrame:
        return self.tables.read("gold")

    def archive(self) -> DataFrame:
        return self.tables.read("archive")

    def clean(self, ledger: DataFrame) -> DataFrame:
        """Remove files whose batches are all in the ledger, and return the rows deleted without archiving.

        Finished files are archived and unfinished files are deleted. Gold and the archive are committed
        atomically, so an interrupted run has no effect. ``tables.superseded()`` then lists the space to reclaim.
        """
        snapshot = self.tables.snapshot()
        gold = snapshot.read("gold")
        actions = materialize(plan_file_actions(gold, ledger))
        tagged_df = lookup_join(gold, actions, ["file_path"], key_counts=actions)
        kept, archived, deleted = (
            tagged_df.filter(col("action") == action)
            for action in (KEPT, ARCHIVED, DELETED)
        )
        if not actions.filter(col("action") != KEPT).isEmpty():
            self.tables.commit(
                replace={"gold": kept}, upsert={"archive": archived}, based_on=snapshot
            )
        return deleted.select(*STAGING_SCHEMA.names)


def plan_file_actions(gold: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return each file's row ``count`` and cleanup ``action``. Files with any batch not in the ledger are kept."""
    merged_batches = (
        ledger.select(*BATCH_SCHEMA.names).distinct().withColumn("merged", lit(True))
    )
    action = (
        when(bool_or(col("merged").isNull()), KEPT)
        .when(is_finished_file(), ARCHIVED)
        .otherwise(DELETED)
    )
    return (
        gold.groupBy("file_path", *BATCH_SCHEMA.names)
        .count()
        .join(merged_batches, BATCH_SCHEMA.names, "left")
        .groupBy("file_path")
        .agg(F.sum("count").alias("count"), action.alias("action"))
    )
