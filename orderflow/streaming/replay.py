"""Replay a stored table through streaming jobs, to backfill them or test a change against historical data."""

from __future__ import annotations

import math
from collections import deque
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from orderflow.session import default_settings
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import create_scratch_folder

_BYTES_PER_PARTITION = 32 * 2**20
# Small row groups let several tasks read a single-file delivery in parallel.
_ROW_GROUP_BYTES = 4 * 2**20
_MOVES_FOLDERS_ATOMICALLY = ("file", "hdfs")
# By default Spark spawns a shell for every rename and a job for every large listing. POSIX needs neither.
_POSIX_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
}


class Job(Protocol):
    """Starts a query with ``every`` as its trigger interval, or with an available-now trigger if it is None."""

    def __call__(self, *, every: str | None) -> StreamingQuery: ...


class Replay:
    """Splits a table into deliveries and moves them into the ``arrived`` folder one at a time.

    A delivery may span several files, depending on its size, and is processed as exactly one micro-batch.
    """

    def __init__(self, rows: DataFrame, delivery_id: Column):
        """Partition ``rows`` by ``delivery_id``, a non-null integer. Deliveries are replayed in ascending order."""
        self._spark = rows.sparkSession
        self._schema = rows.schema
        self._folder = create_scratch_folder(self._spark, "replay")
        self._waiting = self._folder / "waiting"
        self.arrived = (self._folder / "arrived").create()
        writer = rows.withColumn("delivery", delivery_id).write.option(
            "parquet.block.size", _ROW_GROUP_BYTES
        )
        writer.partitionBy("delivery").parquet(self._waiting.uri)
        partition_dirs = (
            name for name in self._waiting.names() if name.startswith("delivery=")
        )
        self._queue = deque(
            sorted(int(name.removeprefix("delivery=")) for name in partition_dirs)
        )

    @classmethod
    def by_batch(cls, rows: DataFrame) -> Replay:
        """Create a replay with one delivery per ``batch_id``."""
        return cls(rows, col("batch_id"))

    @classmethod
    def in_order(cls, rows: DataFrame, column: str, deliveries: int = 3) -> Replay:
        """Range-partition rows into similarly sized deliveries by a timestamp or integer column. Ties stay together."""
        sort_key = col(column).cast("long")
        quantiles = [i / deliveries for i in range(1, deliveries + 1)]
        upper_bounds = (
            rows.agg(percentile_approx(sort_key, quantiles, 100)).first()[0] or []
        )
        return cls(
            rows,
            sum(
                ((sort_key > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
            ),
        )

    @property
    def remaining(self) -> int:
        return len(self._queue)

    def stream(self) -> DataFrame:
        reader = self._spark.readStream.schema(self._schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(self.arrived.uri)

    def deliver(self) -> None:
        """Move the next delivery, if any, into the ``arrived`` folder."""
        if self._queue:
            delivery_id = self._queue.popleft()
            (self._waiting / f"delivery={delivery_id}").move_to(
                self.arrived / f"delivery-{delivery_id}"
            )

    def deliver_through(self, delivery_id: int) -> None:
        while self._queue and self._queue[0] <= delivery_id:
            self.deliver()

    def run(self, *jobs: Job) -> None:
        """Replay the remaining deliveries through a chain of jobs. The first job reads the deliveries."""
        if self._folder.qualified().scheme not in _MOVES_FOLDERS_ATOMICALLY:
            # Without atomic renames a running job could read a partial delivery, so run only between deliveries.
            self.catch_up(*jobs)
            while self.remaining:
                self.deliver()
                self.catch_up(*jobs)
            return
        with ExitStack() as stack:
            upstream, *downstream = (
                stack.enter_context(self.running(job)) for job in jobs
            )
            upstream.processAllAvailable()
            while self.remaining:
                self.deliver()
                upstream.processAllAvailable()
            for query in downstream:
                query.processAllAvailable()

    def run_with_restart(self, *jobs: Job) -> None:
        """Like ``run``, but the jobs stop after the first delivery and resume from their checkpoints."""
        self.deliver()
        self.catch_up(*jobs)
        self.run(*jobs)

    def catch_up(self, *jobs: Job) -> None:
        """Run each job in turn until it has processed all available data."""
        with tune_streams_for(self._folder):
            for job in jobs:
                job(every=None).awaitTermination()

    @contextmanager
    def running(self, job: Job) -> Iterator[StreamingQuery]:
        """Start a job, yield its query, and stop it on exit."""
        with tune_streams_for(self._folder):
            query = job(every="0 seconds")
            try:
                yield query
            finally:
                query.stop()


def tune_streams_for(table: Folder) -> AbstractContextManager[None]:
    """Return a context manager that applies streaming settings tuned for a table, unless already set in the session.

    AQE cannot repartition streaming state, so the shuffle partition count is derived from the table's size.
    """
    partitions_for_size = math.ceil(table.size_in_bytes() / _BYTES_PER_PARTITION)
    num_partitions = max(
        partitions_for_size, table.spark.sparkContext.defaultParallelism
    )
    posix_settings = _POSIX_SETTINGS if table.qualified().scheme == "file" else {}
    return default_settings(
        table.spark,
        {"spark.sql.shuffle.partitions": str(num_partitions), **posix_settings},
    )
