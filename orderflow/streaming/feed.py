"""The shared input of all live views: Silver rows, with each event flagged as new exactly once.

Spark allows one aggregation per stream in update mode. Running deduplication as a separate job leaves
that aggregation available to each view, and all views share a single copy of the deduplication state.
"""

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from orderflow.schemas import TIMESTAMP, SILVER_SCHEMA, TYPED_EVENT_SCHEMA, build_schema
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.sources.folder import Folder
from orderflow.streaming import history
from orderflow.streaming.sinks import for_each_batch

# Duplicates stay in the feed, with ``is_new`` false, because their ``last_processed`` still advances processing time.
FEED_SCHEMA = build_schema(
    SILVER_SCHEMA, is_new=BooleanType(), last_processed=TIMESTAMP
)


@dataclass(frozen=True)
class EventFeed:
    """A feed holding the earliest processed row for each event id in each micro-batch."""

    folder: Folder

    def start(self, silver_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Populate the feed from a stream of Silver rows in processing order."""

        def write_batch(batch_df: DataFrame, batch: Batch) -> None:
            last_processed = F.max("processing_timestamp").alias("last_processed")
            self._table.append(
                history.deduplicate_with_history(batch_df, last_processed), batch
            )

        events_df = silver_df.select("processing_timestamp", *TYPED_EVENT_SCHEMA.names)
        return for_each_batch(
            history.with_history(events_df),
            write_batch,
            self.folder / "checkpoint",
            every,
        )

    def stream(self) -> DataFrame:
        return self._table.read_stream()

    @property
    def _table(self) -> BatchTable:
        return BatchTable(self.folder / "events", FEED_SCHEMA)


class FeedView(Protocol):
    """A materialized view of the feed, maintained in a folder by a streaming job."""

    def start(
        self, feed_df: DataFrame, folder: Folder, every: str | None = None
    ) -> StreamingQuery: ...

    def read(self, folder: Folder) -> DataFrame: ...


def select_new_events(feed_df: DataFrame) -> DataFrame:
    """Return the feed's Silver rows, deduplicated by event id."""
    return feed_df.filter("is_new").select(*SILVER_SCHEMA.names)
