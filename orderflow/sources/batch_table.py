"""An append-only Parquet table with exactly-once micro-batch writes."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderflow.schemas import BATCH_SCHEMA, build_schema
from orderflow.session import run_concurrently
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_empty_df, read_as_stored

log = logging.getLogger(__name__)

# Default run ID for batches recorded without one. It sorts before all other run IDs.
INITIAL_RUN_ID = "0"
# Run ID suffix for merge runs, which add rows outside the stream that normally writes the table.
MERGE_RUN_ID = "-merge"

_SUCCESS_MARKER = "_SUCCESS"
_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
_PUBLISHED = "_published"


class Batch(NamedTuple):
    run_id: str
    batch_id: int


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column if it is missing. Replayed data keeps its recorded batch IDs."""
    return (
        df
        if "batch_id" in df.columns
        else df.withColumn("batch_id", lit(batch_id).cast("long"))
    )


def with_run_id(df: DataFrame) -> DataFrame:
    """Add a ``run_id`` column set to ``INITIAL_RUN_ID`` if the column is missing."""
    return (
        df if "run_id" in df.columns else df.withColumn("run_id", lit(INITIAL_RUN_ID))
    )


@dataclass
class BatchTable:
    """A Parquet table partitioned as ``run_id=<run>/batch_id=<number>/``.

    ``foreachBatch`` retries a micro-batch after a failure. Appending it again would duplicate its rows, and
    overwriting it would change its file names, which a downstream stream would treat as new data. Each
    batch is therefore staged, and only the first successful attempt is moved to its final location. A
    commit marker in ``_published`` then records that all of its files are present.
    """

    folder: Folder
    schema: StructType
    _own_attempts: dict[Batch, list[Folder]] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Idempotently write ``df`` as ``batch``. An empty DataFrame leaves no files behind."""
        self.write_aside(df, batch)
        self.publish(batch)

    def write_aside(self, df: DataFrame, batch: Batch) -> None:
        """Stage a new attempt even if one succeeded, since a stateful stream only commits state when consumed."""
        attempt_number = max(
            (
                int(previous.uri.rpartition("@")[2]) + 1
                for previous in self._attempts(batch)
            ),
            default=0,
        )
        attempt = (
            self.folder / f"_attempt-{_format_batch_name(batch)}@{attempt_number:06d}"
        )
        batch_df = with_batch_id(df, batch.batch_id).selectExpr(
            *self.schema.names, "batch_id"
        )
        batch_df.write.options(**_SUCCESS_MARKER_CONF).partitionBy("batch_id").parquet(
            attempt.uri
        )
        self._own_attempts.setdefault(batch, []).append(attempt)

    def publish(self, batch: Batch) -> None:
        """Move the first successful attempt to its final location, resuming any interrupted publish."""
        attempt_listings = [
            (attempt, attempt.names()) for attempt in self._attempts(batch)
        ]
        successful_attempts = [
            (attempt, names)
            for attempt, names in attempt_listings
            if _SUCCESS_MARKER in names
        ]
        # The first attempt's partitions may already have been moved, so take the partition list from the latest.
        (first_attempt, _), (_, names) = successful_attempts[0], successful_attempts[-1]
        for name in (name for name in names if name.startswith("batch_id=")):
            partition = Batch(batch.run_id, int(name.removeprefix("batch_id=")))
            if not self._marker(partition).exists():
                _move_folder(first_attempt / name, self._place(partition))
                self._marker(partition).touch()
                log.info("stored %s", self._place(partition).uri)
        for attempt in self._own_attempts.pop(batch, []):
            attempt.remove_own()

    def move_batch(self, batch: Batch, target: BatchTable) -> None:
        """Move a published batch to another table. Retrying resumes an interrupted move."""
        _move_folder(self._place(batch), target._place(batch))
        self._marker(batch).move_to(target._marker(batch))

    def batches(self) -> list[Batch]:
        """Return the published batches, oldest first, using a single directory listing."""
        markers = (name.rpartition("@") for name in (self.folder / _PUBLISHED).names())
        return sorted(Batch(run_id, int(batch_id)) for run_id, _, batch_id in markers)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches, or all published batches by default, including ``run_id`` and ``batch_id``."""
        selected_batches = self.batches() if batches is None else batches
        schema = build_schema(self.schema, BATCH_SCHEMA)
        if not selected_batches:
            return create_empty_df(self.folder.spark, schema)
        paths = [self._place(batch).uri for batch in selected_batches]
        return (
            self.folder.spark.read.schema(schema)
            .option("basePath", self.folder.uri)
            .parquet(*paths)
        )

    def read_as_stored(self) -> DataFrame:
        """Read all published batches using the files' schema instead of the declared schema."""
        paths = [self._place(batch).uri for batch in self.batches()]
        return (
            read_as_stored(self.folder.spark, *paths)
            if paths
            else create_empty_df(self.folder.spark, self.schema)
        )

    def read_stream(self, **options: str) -> DataFrame:
        """Read the table as a stream with the declared schema. ``options`` are passed to Spark's file source."""
        return self._files(
            self.folder.spark.readStream.options(**options), self.folder.create()
        )

    def read_merged_stream(self) -> DataFrame:
        """Like ``read_stream``, but read only the rows written by merge runs."""
        return self._files(
            self.folder.spark.readStream,
            self.folder.create() / f"run_id=*{MERGE_RUN_ID}",
        )

    def read_files(self) -> DataFrame:
        """Read all files currently visible to a stream, including those of partially published batches."""
        return self._files(self.folder.spark.read, self.folder.create())

    def _files(self, reader, folder: Folder) -> DataFrame:
        return (
            reader.schema(self.schema)
            .option("recursiveFileLookup", "true")
            .parquet(folder.uri)
        )

    def _place(self, batch: Batch) -> Folder:
        return self.folder / f"run_id={batch.run_id}" / f"batch_id={batch.batch_id}"

    def _marker(self, batch: Batch) -> Folder:
        return self.folder / _PUBLISHED / _format_batch_name(batch)

    def _attempts(self, batch: Batch) -> list[Folder]:
        return [
            self.folder / name
            for name in self.folder.names()
            if name.startswith(f"_attempt-{_format_batch_name(batch)}@")
        ]


def append_to_tables(batch: Batch, *outputs: tuple[BatchTable, DataFrame]) -> None:
    """Append one batch to several tables, staging the writes concurrently and publishing in the given order."""
    spark = outputs[0][0].folder.spark
    run_concurrently(
        spark, [partial(table.write_aside, df, batch) for table, df in outputs]
    )
    for table, _ in outputs:
        table.publish(batch)


def _format_batch_name(batch: Batch) -> str:
    return f"{batch.run_id}@{batch.batch_id}"


def _move_folder(source: Folder, target: Folder) -> None:
    if not target.exists():
        source.move_to(target)
        return
    # Directory moves are not atomic on object stores, so resume an interrupted move file by file.
    for name in set(source.names()) - set(target.names()):
        (source / name).move_to(target / name)
