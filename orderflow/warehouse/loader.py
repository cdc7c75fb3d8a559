"""Warehouse tables and the jobs that load and maintain them."""

import logging
import time
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    nullifzero,
    raise_error,
    regexp_replace,
)

from orderflow.operators.ordered import sort_with_row_numbers
from orderflow.schemas import (
    BATCH_SCHEMA,
    LONG,
    ORDER_TOTALS_SCHEMA,
    STAGING_SCHEMA,
    STRING,
    build_schema,
)
from orderflow.sources.batch_table import Batch, BatchTable, with_run_id
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import materialize, release
from orderflow.sources.tables import create_empty_df, create_local_df
from orderflow.sources.versioned import TableSpec, VersionedTables
from orderflow.warehouse import merge
from orderflow.warehouse.totals import (
    TOTALS_SPEC,
    RunningTotals,
    register_snapshot_views,
)

log = logging.getLogger(__name__)

TABLE_SPECS = {
    "totals": TOTALS_SPEC,
    "ledger": TableSpec(BATCH_SCHEMA),
    "staging": TableSpec(STAGING_SCHEMA),
    # Orders whose total from the last rebuild is partial because some amounts were null.
    "incomplete": TableSpec(build_schema(order_id=STRING, unknown_amounts=LONG)),
}


class Warehouse:
    """Running totals per order, with a ledger of the Gold batches merged into them.

    The totals and ledger are committed atomically. A failure at any point leaves both unchanged, so a batch
    is never merged twice and readers always see a consistent state.
    """

    def __init__(self, tables: VersionedTables):
        self.tables = tables

    @classmethod
    def at(cls, folder: Folder, netting: bool = False) -> "Warehouse":
        """Open the warehouse in ``folder``. ``netting`` (see ``RunningTotals``) must be the same on every open."""
        return cls(
            VersionedTables(
                folder, TABLE_SPECS | {"totals": replace(TOTALS_SPEC, netting=netting)}
            )
        )

    def totals(self) -> DataFrame:
        return self.tables.read("totals")

    def ledger(self) -> DataFrame:
        return self.tables.read("ledger")

    def create_if_missing(self) -> None:
        snapshot = self.tables.snapshot()
        missing = [
            name for name in ("totals", "ledger") if not any(snapshot.parts(name))
        ]
        if missing:
            spark = self.tables.folder.spark
            empty_tables = {
                name: create_empty_df(spark, TABLE_SPECS[name].schema)
                for name in missing
            }
            self.tables.commit(replace=empty_tables, based_on=snapshot)

    def restore(self, **exports: DataFrame) -> None:
        """Overwrite the named tables, for example ``totals`` and ``ledger``, with exported rows."""
        self.tables.commit(
            replace={name: with_run_id(df) for name, df in exports.items()}
        )
        self._refresh_names()

    def name_in_sql(self, namespace: str) -> None:
        """Register the totals and ledger as views in the session catalog. Subsequent loads refresh the views."""
        self.create_if_missing()
        register_snapshot_views(self.tables.snapshot(), namespace)
        (self._namespaces / namespace).touch()

    def stage(self, gold: DataFrame) -> DataFrame:
        """Overwrite staging with the rows from finished Gold files. A null ``batch_id`` fails the job."""
        required_batch_id = coalesce(
            "batch_id", raise_error(concat(lit("no batch_id in "), "file_path"))
        )
        staging_df = with_run_id(merge.filter_finished_rows(gold)).withColumn(
            "batch_id", required_batch_id
        )
        self.tables.commit(replace={"staging": staging_df})
        return self.tables.read("staging")

    def load(self, gold: DataFrame) -> int:
        """Stage Gold rows, merge batches not yet in the ledger into the totals, and return the batch count."""
        start_time = time.perf_counter()
        self.create_if_missing()
        staging_df = self.stage(gold)
        snapshot = self.tables.snapshot()
        ledger = snapshot.read("ledger")
        new_batches = merge.find_pending_batches(staging_df, ledger)
        count, max_batch_id = new_batches.agg(F.count("*"), F.max("batch_id")).first()
        if not count:
            return self._nothing_new()
        increments = self._totals.increments(
            merge.filter_pending_rows(staging_df, ledger)
        )
        observation = Observation()
        increments = increments.observe(observation, F.count("*").alias("orders"))
        self.tables.commit(
            upsert={"totals": increments},
            replace={"ledger": _extend_ledger(ledger, new_batches)},
            based_on=snapshot,
        )
        self._refresh_names()
        order_count = observation.get["orders"]
        elapsed = time.perf_counter() - start_time
        log.info(
            "merged %d batches, up to number %d, into %d orders in %.1f s",
            count,
            max_batch_id,
            order_count,
            elapsed,
        )
        return count

    def load_new(self, gold: BatchTable) -> int:
        """Load incrementally from the Gold job's table, reading only complete batches not yet in the ledger."""
        batches_df = create_local_df(gold.folder.spark, gold.batches(), BATCH_SCHEMA)
        # Safe to collect: one row per pending micro-batch, bounded by the folder listing rather than the data volume.
        pending = list(
            map(
                Batch._make,
                merge.filter_pending_rows(batches_df, self.ledger()).collect(),
            )
        )
        return (
            self.load(read_gold_batches(gold, pending))
            if pending
            else self._nothing_new()
        )

    def register(self, gold: DataFrame) -> int:
        """Record finished batches in the ledger without merging them, and return the number added."""
        snapshot = self.tables.snapshot()
        ledger = snapshot.read("ledger")
        new_batches = merge.find_pending_batches(
            with_run_id(merge.filter_finished_rows(gold)), ledger
        )
        count = new_batches.count()
        if count:
            self.tables.commit(
                replace={"ledger": _extend_ledger(ledger, new_batches)},
                based_on=snapshot,
            )
        self._refresh_names()
        return count

    def rebuild(self, gold: DataFrame) -> None:
        """Rebuild the totals and ledger from finished Gold files, deduplicating replayed rows."""
        finished_df = with_run_id(merge.filter_finished_rows(gold))
        totals = merge.rebuild_totals(finished_df)
        if self._totals.netting:
            totals = totals.filter("total_items != 0").withColumn(
                "total_amount", nullifzero("total_amount")
            )
        totals = materialize(totals)
        self.tables.commit(
            replace={
                "totals": totals,
                "incomplete": totals.filter(col("unknown_amounts") > 0),
                "ledger": finished_df.select(*BATCH_SCHEMA.names).distinct(),
            }
        )
        release(totals)
        self._refresh_names()

    @property
    def _totals(self) -> RunningTotals:
        return self.tables.tables["totals"]

    @property
    def _namespaces(self) -> Folder:
        return self.tables.folder / "_namespaces"

    def _nothing_new(self) -> int:
        self.create_if_missing()
        # The previous load may have failed after committing but before refreshing the views.
        self._refresh_names()
        log.info("no new batches")
        return 0

    def _refresh_names(self) -> None:
        for namespace in self._namespaces.names():
            register_snapshot_views(self.tables.snapshot(), namespace)


def read_gold_batches(gold: BatchTable, batches: Sequence[Batch]) -> DataFrame:
    """Read the given batches from the Gold job's table for loading."""
    if not batches:
        return create_empty_df(gold.folder.spark, STAGING_SCHEMA)
    return gold.read(batches).withColumn("file_path", _relative_file_path(gold.folder))


def read_gold_files(folder: Folder) -> DataFrame:
    """Read a plain folder of Gold files for loading. The files must store ``batch_id`` as a column."""
    if not folder.exists():
        return create_empty_df(folder.spark, STAGING_SCHEMA)
    reader = folder.spark.read.schema(build_schema(ORDER_TOTALS_SCHEMA, batch_id=LONG))
    df = reader.options(recursiveFileLookup="true", pathGlobFilter="*.parquet").parquet(
        folder.uri
    )
    return df.withColumn("file_path", _relative_file_path(folder))


def export_totals(totals: DataFrame) -> DataFrame:
    """Return all totals sorted by ascending ``order_id``, with row numbers starting at 1."""
    return sort_with_row_numbers(totals, "order_id", "row_no").select(
        "row_no", *ORDER_TOTALS_SCHEMA.names
    )


def _extend_ledger(ledger: DataFrame, new_batches: DataFrame) -> DataFrame:
    # Rebalance so the ledger does not gain a small file with every load.
    return ledger.unionByName(new_batches).hint("rebalance")


def _relative_file_path(folder: Folder) -> Column:
    """Return each row's source file path, relative to ``folder``."""
    depth = folder.qualified().path.rstrip("/").count("/")
    scheme_and_host = r"\A[^/]*(//[^/]*)?+"
    return regexp_replace(
        "_metadata.file_path", rf"{scheme_and_host}(/[^/]+){{{depth}}}/", ""
    )
