"""Route late events to a separate table instead of dropping them with a watermark."""

from datetime import timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.timestamps import HOUR, to_micros
from orderflow.schemas import TIMESTAMP, LONG, SILVER_SCHEMA, build_schema
from orderflow.sources.batch_table import Batch, BatchTable, append_to_tables
from orderflow.sources.folder import Folder
from orderflow.streaming.sinks import for_each_batch


class LateEventRouter:
    """Writes every Silver row to exactly one of the tables ``on_time`` and ``late``.

    A micro-batch's cutoff is the maximum event time of all earlier batches minus ``tolerance``. Event times
    later than their row's processing time are ignored, so one skewed clock cannot make all other events late.
    """

    def __init__(self, folder: Folder, tolerance: timedelta = HOUR):
        self.on_time = BatchTable(folder / "on_time", SILVER_SCHEMA)
        self.late = BatchTable(
            folder / "late", build_schema(SILVER_SCHEMA, cutoff=TIMESTAMP)
        )
        self._checkpoint = folder / "checkpoint"
        self._tolerance = tolerance

    def start(self, silver_df: DataFrame, every: str | None = None) -> StreamingQuery:
        return for_each_batch(silver_df, self._route, self._checkpoint, every)

    def _route(self, batch_df: DataFrame, batch: Batch) -> None:
        previous_max_time = self._progress_after(batch.batch_id - 1)
        cutoff = timestamp_micros(
            lit(previous_max_time).cast(LONG) - to_micros(self._tolerance)
        )
        event_time = col("event_timestamp")
        is_late = (event_time < cutoff).eqNullSafe(True)
        valid_event_micros = when(
            event_time <= col("processing_timestamp"), unix_micros(event_time)
        )
        # Late rows cannot advance the maximum event time, so only the on-time write needs to be observed.
        observation = Observation()
        on_time_df = batch_df.filter(~is_late).observe(
            observation, F.max(valid_event_micros).alias("newest")
        )
        late_df = batch_df.filter(is_late).withColumn("cutoff", cutoff)
        append_to_tables(batch, (self.on_time, on_time_df), (self.late, late_df))
        max_times = [
            time
            for time in (previous_max_time, observation.get["newest"])
            if time is not None
        ]
        if max_times:
            (self._checkpoint / "progress" / batch.batch_id / max(max_times)).touch()

    def _progress_after(self, batch_id: int) -> int | None:
        """Return the maximum event time as of a batch. It is stored per batch so retries use the same cutoff."""
        return max(
            map(int, (self._checkpoint / "progress" / batch_id).names()), default=None
        )
