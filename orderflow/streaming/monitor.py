"""Monitor the Bronze, Silver and Gold streams for backlog, low throughput and stalls.

The monitor compares each stream's checkpoint with its sources. It does not depend on the streaming
process, so it can run anywhere and also detects jobs that have crashed.
"""

import json
import logging
from dataclasses import astuple, dataclass, replace
from datetime import UTC, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    timestamp_millis,
    unix_millis,
    when,
)
from pyspark.sql.types import BooleanType, DoubleType

from orderflow.functions.amounts import sum_or_zero
from orderflow.functions.timestamps import MINUTE
from orderflow.lakehouse import Lakehouse
from orderflow.schemas import TIMESTAMP, LONG, STRING, build_schema
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_local_df
from orderflow.sources.topics import KafkaTopic, Topic
from orderflow.streaming.checkpoint import Checkpoint

log = logging.getLogger(__name__)

HEALTH_SCHEMA = build_schema(
    checked_at=TIMESTAMP,
    stream=STRING,
    batches_done=LONG,
    last_batch_rows=LONG,
    rows_per_second=DoubleType(),
    seconds_since_batch=DoubleType(),
    backlog_rows=LONG,
    backlog_seconds=DoubleType(),
    status=STRING,
    alert=BooleanType(),
)


class SourceProgress(NamedTuple):
    """A source's last-batch row count, pending row count and oldest pending timestamp (Unix milliseconds)."""

    handled: int = 0
    waiting: int = 0
    waiting_since: int | None = None


@dataclass(frozen=True)
class StreamMetrics:
    """Point-in-time metrics for a stream. Throughput and time since the last batch are None until a batch commits."""

    batches_done: int
    last_batch_rows: int
    rows_per_second: float | None
    seconds_since_batch: float | None
    backlog_rows: int
    backlog_seconds: float


@dataclass(frozen=True)
class HealthThresholds:
    stall_after: timedelta = 10 * MINUTE
    max_backlog_rows: int = 10_000_000
    max_time_to_catch_up: timedelta = 30 * MINUTE

    def status(self, metrics: StreamMetrics) -> str:
        """Return ``stalled``, ``backlog``, ``slow`` or ``ok``. A stream with no backlog is always ``ok``."""
        stall_seconds = self.stall_after.total_seconds()
        is_inactive = (
            metrics.seconds_since_batch is None
            or metrics.seconds_since_batch > stall_seconds
        )
        if is_inactive and metrics.backlog_seconds > stall_seconds:
            return "stalled"
        if metrics.backlog_rows > self.max_backlog_rows:
            return "backlog"
        throughput = metrics.rows_per_second
        if (
            throughput
            and metrics.backlog_rows / throughput
            > self.max_time_to_catch_up.total_seconds()
        ):
            return "slow"
        return "ok"


@dataclass(frozen=True)
class LagMonitor:
    lakehouse: Lakehouse
    topic: Topic
    limits: HealthThresholds = HealthThresholds()

    def check(self) -> list[str]:
        """Measure all three streams, append the metrics to the history, and return the unhealthy streams' names."""
        rows, unhealthy_streams = [], []
        for stream in ("bronze", "silver", "gold"):
            now = datetime.now(UTC)
            metrics = self._measure(stream, now)
            status = self.limits.status(metrics)
            rows.append((now, stream, *astuple(metrics), status, status != "ok"))
            if status != "ok":
                log.warning("%s stream, %s: %s", stream, status, metrics)
                unhealthy_streams.append(stream)
        metrics_df = create_local_df(self._history.spark, rows, HEALTH_SCHEMA)
        metrics_df.hint("rebalance").write.mode("append").parquet(self._history.uri)
        return unhealthy_streams

    def history(self) -> DataFrame:
        return self._history.spark.read.schema(HEALTH_SCHEMA).parquet(
            self._history.create().uri
        )

    @property
    def _history(self) -> Folder:
        return self.lakehouse.root / "stream_health"

    def _measure(self, stream: str, now: datetime) -> StreamMetrics:
        checkpoint = Checkpoint.read(self.lakehouse.checkpoint(stream))
        sources = self._progress(stream, checkpoint)
        processed = sum(source.handled for source in sources)
        backlog = sum(source.waiting for source in sources)
        ages = (
            now.timestamp() - source.waiting_since / 1000
            for source in sources
            if source.waiting_since is not None
        )
        backlog_seconds = max(ages, default=0.0)
        if checkpoint.last_batch < 0:
            return StreamMetrics(0, 0, None, None, backlog, backlog_seconds)
        batch_start, batch_end = checkpoint.last_batch_times()
        throughput = processed / max((batch_end - batch_start).total_seconds(), 0.001)
        batch_age = (now - batch_end).total_seconds()
        return StreamMetrics(
            checkpoint.last_batch + 1,
            processed,
            throughput,
            batch_age,
            backlog,
            backlog_seconds,
        )

    def _progress(self, stream: str, checkpoint: Checkpoint) -> list[SourceProgress]:
        """Return the progress of each of a stream's sources, in the order the lakehouse query defines them."""
        lake = self.lakehouse
        if stream == "gold":
            sources = [
                (table.folder, table.read_files())
                for table in (lake.silver, lake.corrections)
            ]
        elif stream == "silver":
            sources = [
                (lake.bronze, lake.read_bronze()),
                (lake.released.folder, lake.released.read_files()),
            ]
        elif isinstance(self.topic, KafkaTopic):
            return [_get_broker_progress(self.topic, checkpoint)]
        else:
            sources = [(self.topic.folder, self.topic.read())]
        return [
            _get_file_progress(folder, df, checkpoint, index)
            for index, (folder, df) in enumerate(sources)
        ]


def _get_file_progress(
    folder: Folder, df: DataFrame, checkpoint: Checkpoint, source_index: int
) -> SourceProgress:
    """Join the file listing to the source log in Spark, then count rows in last-batch and pending files only."""
    end_offsets = (
        checkpoint.offsets_after(checkpoint.last_batch - lookback, source_index)
        for lookback in (1, 0)
    )
    previous, committed = (
        json.loads(offsets)["logOffset"] if offsets else -1 for offsets in end_offsets
    )
    offset = coalesce("log_offset", lit(committed + 1))
    modified_at = col("_metadata.file_modification_time")
    file_cols = (
        col("_metadata.file_path").alias("file"),
        unix_millis(modified_at).alias("arrived"),
    )

    def filter_recent(files: DataFrame) -> DataFrame:
        return checkpoint.with_log_offset(files, "file", source_index).filter(
            offset > previous
        )

    listing = folder.spark.read.load(
        folder.uri, format="binaryFile", recursiveFileLookup=True
    ).select(*file_cols)
    earliest_ms = filter_recent(listing).agg(F.min("arrived")).first()[0]
    if earliest_ms is None:
        return SourceProgress()
    row_counts = (
        df.filter(modified_at >= timestamp_millis(lit(earliest_ms)))
        .groupBy(*file_cols)
        .count()
    )
    is_pending = offset > committed
    totals = (
        sum_or_zero(when(condition, col("count")))
        for condition in (~is_pending, is_pending)
    )
    return SourceProgress(
        *filter_recent(row_counts)
        .agg(*totals, F.min(when(is_pending, col("arrived"))))
        .first()
    )


def _get_broker_progress(topic: KafkaTopic, checkpoint: Checkpoint) -> SourceProgress:
    """Compute progress from Kafka offset differences, reading only each partition's oldest pending message.

    Before the first commit the checkpoint has no offsets, so the backlog has to be read and counted.
    """

    def get_range_stats(start: str | None, end: str) -> tuple[int, int | None]:
        bounds = {
            "startingOffsets": start
            or topic.options.get("startingOffsets", "earliest"),
            "endingOffsets": end,
        }
        messages = replace(topic, options={**topic.options, **bounds}).read()
        return messages.agg(count("*"), F.min(unix_millis("msg_time"))).first()

    def parse_offsets(offsets_json: str) -> dict[str, int]:
        return json.loads(offsets_json)[topic.name]

    start_json, end_json = (
        checkpoint.offsets_after(checkpoint.last_batch - lookback)
        for lookback in (1, 0)
    )
    if not end_json:
        return SourceProgress(0, *get_range_stats(None, "latest"))
    latest = parse_offsets(topic.latest_offsets())
    committed = dict.fromkeys(latest, 0) | parse_offsets(end_json)
    processed = (
        sum(committed.values()) - sum(parse_offsets(start_json).values())
        if start_json
        else get_range_stats(None, end_json)[0]
    )
    next_offsets = {
        partition: min(committed[partition] + 1, end)
        for partition, end in latest.items()
    }
    _, oldest_pending_ms = get_range_stats(
        json.dumps({topic.name: committed}), json.dumps({topic.name: next_offsets})
    )
    return SourceProgress(
        processed, sum(latest.values()) - sum(committed.values()), oldest_pending_ms
    )
