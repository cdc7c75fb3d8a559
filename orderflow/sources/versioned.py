"""Versioned Parquet tables with atomic multi-table overwrites and upserts.

Plain Parquet has no ``MERGE``, and Spark cannot overwrite a folder that it is reading. Each commit therefore
writes new folders, ``<table>/<version>.full`` or ``<table>/<version>.delta``, followed by a commit marker that
makes them all visible. Upserts are merge-on-read: only the changes are written, and readers apply them to
the latest full copy.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, max_by, struct
from pyspark.sql.types import StructType

from orderflow.schemas import LONG, build_schema
from orderflow.session import run_concurrently
from orderflow.sources.bucketed import (
    read_bucket_count,
    choose_buckets_for_size,
    choose_buckets_for_rows,
    read_bucketed,
    write_bucketed,
)
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_empty_df

# Compaction rewrites the full table only when its deltas reach this fraction of its size.
REWRITE_THRESHOLD_RATIO = 0.25


class ConcurrentCommitError(RuntimeError):
    """Another writer committed since the snapshot that the changes were computed from."""


@dataclass(frozen=True)
class TableSpec:
    """A table's schema and, if it supports upserts, its non-null primary key columns.

    Full copies of a ``bucketed`` table are bucketed by that key, so merging changes does not shuffle them.
    """

    schema: StructType
    key: Sequence[str] = ()
    bucketed: bool = False

    def fold(self, changes_df: DataFrame) -> DataFrame:
        """Compact changes to one row per key, equivalent to applying them in ``_version`` order."""
        value_columns = [
            column for column in self.schema.names if column not in self.key
        ]
        latest = max_by(struct(*value_columns), "_version").alias("latest")
        return changes_df.groupBy(*self.key).agg(latest).select(*self.key, "latest.*")

    def apply(self, target_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        return apply_upsert(target_df, changes_df, self.key)


@dataclass(frozen=True)
class Snapshot:
    """A view of the tables as of one commit, isolated from later commits."""

    store: VersionedTables
    commits: frozenset[int]

    def read(self, name: str) -> DataFrame:
        """Read a table at this snapshot, with one row per key. A table that was never written is empty."""
        spec, (full_uris, delta_uris) = self.store.tables[name], self.parts(name)
        base_df = self.store.read_full(name, full_uris)
        if not delta_uris:
            return base_df
        changes_df = self.store.read_deltas(name, delta_uris)
        return spec.apply(
            base_df, spec.fold(changes_df) if len(delta_uris) > 1 else changes_df
        )

    def parts(self, name: str) -> tuple[list[str], list[str]]:
        """Return the URIs of a table's latest full copy, if any, and of the subsequent deltas."""
        full_uris, delta_uris = [], []
        for uri in (
            uri for version, uri in self.store.written(name) if version in self.commits
        ):
            if uri.endswith(".full"):
                full_uris, delta_uris = [uri], []
            else:
                delta_uris = [uri] if uri.endswith(".folded") else [*delta_uris, uri]
        return full_uris, delta_uris


@dataclass
class VersionedTables:
    """A group of tables with one writer at a time and any number of readers.

    After ``max_deltas`` upserts, the deltas are compacted into one, or into a new full copy if they are large.
    This bounds read amplification and keeps write cost proportional to the size of the changes.
    """

    folder: Folder
    tables: Mapping[str, TableSpec]
    max_deltas: int = 64

    def snapshot(self) -> Snapshot:
        return Snapshot(
            self, frozenset(int(name) for name in (self.folder / "_commits").names())
        )

    def read(self, name: str) -> DataFrame:
        return self.snapshot().read(name)

    def commit(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, DataFrame] | None = None,
        based_on: Snapshot | None = None,
    ) -> None:
        """Atomically upsert into some tables and overwrite others. Upserts must have at most one row per key."""
        snapshot = based_on or self.snapshot()
        # Never reuse the version of a failed commit, so its orphaned folders stay invisible.
        used_versions = [
            version for name in self.tables for version, _ in self.written(name)
        ]
        version = max([*used_versions, *snapshot.commits], default=0) + 1
        plans = {
            name: self._full_copy(name, df) for name, df in (replace or {}).items()
        }
        plans |= {
            name: self._change(name, df, version, *snapshot.parts(name))
            for name, df in (upsert or {}).items()
        }
        run_concurrently(
            self.folder.spark,
            [
                partial(self._write, name, version, *plan)
                for name, plan in plans.items()
            ],
        )
        if self.snapshot().commits != snapshot.commits:
            raise ConcurrentCommitError(
                f"{self.folder.uri} changed while version {version} was written"
            )
        self._marker(version).touch()

    def read_full(self, name: str, uris: list[str]) -> DataFrame:
        spark, spec = self.folder.spark, self.tables[name]
        if uris and spec.bucketed:
            return read_bucketed(Folder(spark, *uris), spec.schema, spec.key)
        return (
            spark.read.schema(spec.schema).parquet(*uris)
            if uris
            else create_empty_df(spark, spec.schema)
        )

    def read_deltas(self, name: str, uris: list[str]) -> DataFrame:
        return self.folder.spark.read.schema(
            build_schema(self.tables[name].schema, _version=LONG)
        ).parquet(*uris)

    def written(self, name: str) -> list[tuple[int, str]]:
        """List the version and URI of every folder of a table, committed or not, oldest first."""
        table_folder = self.folder / name
        return [
            (int(entry.partition(".")[0]), (table_folder / entry).uri)
            for entry in table_folder.names()
        ]

    def superseded(self) -> list[str]:
        """List the folders and commit markers that new readers do not need. Deletion is left to a retention policy."""
        snapshot = self.snapshot()
        active_uris = {
            uri for name in self.tables for uris in snapshot.parts(name) for uri in uris
        }
        folders = [entry for name in self.tables for entry in self.written(name)]
        unused_commits = snapshot.commits - {
            version for version, uri in folders if uri in active_uris
        }
        markers = [
            (version, self._marker(version).uri) for version in sorted(unused_commits)
        ]
        latest_version = max(snapshot.commits, default=0)
        return [
            uri
            for version, uri in folders + markers
            if version < latest_version and uri not in active_uris
        ]

    def _marker(self, version: int) -> Folder:
        return self.folder / "_commits" / f"{version:012d}"

    def _full_copy(self, name: str, df: DataFrame) -> tuple[str, DataFrame, int]:
        """Return the write plan for an overwrite: folder suffix, DataFrame and bucket count (0 if unbucketed)."""
        spec = self.tables[name]
        num_buckets = choose_buckets_for_rows(df) if spec.bucketed else 0
        return (
            "full",
            df.repartition(num_buckets, *spec.key) if num_buckets else df,
            num_buckets,
        )

    def _change(
        self,
        name: str,
        df: DataFrame,
        version: int,
        full_uris: list[str],
        delta_uris: list[str],
    ) -> tuple[str, DataFrame, int]:
        if len(delta_uris) < self.max_deltas:
            return "delta", df, 0
        spark, spec = self.folder.spark, self.tables[name]
        incoming_df = df.select(*spec.schema.names, lit(version).alias("_version"))
        changes_df = spec.fold(
            incoming_df.unionByName(self.read_deltas(name, delta_uris))
        )
        full_bytes, delta_bytes = (
            sum(Folder(spark, uri).size_in_bytes() for uri in uris)
            for uris in (full_uris, delta_uris)
        )
        if delta_bytes < REWRITE_THRESHOLD_RATIO * full_bytes:
            return "folded", changes_df, 0
        merged_df = spec.apply(self.read_full(name, full_uris), changes_df)
        num_buckets = (
            choose_buckets_for_size(full_bytes + delta_bytes) if spec.bucketed else 0
        )
        if num_buckets and not (
            full_uris and num_buckets == read_bucket_count(Folder(spark, *full_uris))
        ):
            merged_df = merged_df.repartition(num_buckets, *spec.key)
        return "full", merged_df, num_buckets

    def _write(
        self, name: str, version: int, suffix: str, df: DataFrame, num_buckets: int
    ) -> None:
        spec = self.tables[name]
        target = self.folder / name / f"{version:012d}.{suffix}"
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in spec.schema)
        )
        if suffix != "full":
            typed_df = typed_df.withColumn("_version", lit(version).cast(LONG)).hint(
                "rebalance"
            )
        if num_buckets:
            write_bucketed(typed_df, target, spec.key, num_buckets)
        else:
            typed_df.write.parquet(target.uri)


def apply_upsert(
    target_df: DataFrame, changes_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` with ``changes_df`` upserted: matching keys are replaced and new keys are inserted."""
    unchanged_df = target_df.join(changes_df.select(*key), list(key), "left_anti")
    return unchanged_df.select(*target_df.columns).unionByName(
        changes_df.select(*target_df.columns)
    )
