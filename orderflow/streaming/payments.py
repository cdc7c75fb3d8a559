"""Match new orders to their payments with a stream-stream join."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, sequence
from pyspark.sql.streaming import StreamingQuery

from orderflow.functions.events import has_type
from orderflow.functions.timestamps import HOUR, to_period_index, add_duration
from orderflow.schemas import (
    TIMESTAMP,
    ORDER_CREATED,
    PAYMENT_COMPLETED,
    STRING,
    build_schema,
)
from orderflow.sources.folder import Folder
from orderflow.streaming.feed import select_new_events
from orderflow.streaming.sinks import append_to_folder

PAYMENT_MATCH_SCHEMA = build_schema(
    order_id=STRING,
    created_event_id=STRING,
    payment_event_id=STRING,
    created_at=TIMESTAMP,
    paid_at=TIMESTAMP,
)


@dataclass(frozen=True)
class PaymentMatcher:
    """Joins each order-created event to the order's payments in the following ``within`` interval (inclusive).

    A streaming outer join would emit an order as unpaid at the watermark, which a late payment would
    invalidate. Instead, the stream writes both creations and matches, and unpaid means "no match yet".
    """

    within: timedelta = HOUR

    def start(
        self, feed: DataFrame, folder: Folder, every: str | None = None
    ) -> StreamingQuery:
        events = select_new_events(feed).filter(col("event_timestamp").isNotNull())
        # Periods are longer than the match interval, so few payments are duplicated across two periods.
        period_length = 4 * self.within
        period = to_period_index("event_timestamp", period_length)
        earliest_order_period = to_period_index(
            add_duration("event_timestamp", -self.within), period_length
        )
        created = events.filter(has_type(ORDER_CREATED)).select(
            "order_id",
            col("event_id").alias("created_event_id"),
            col("event_timestamp").alias("created_at"),
            period.alias("period"),
        )
        payments = events.filter(has_type(PAYMENT_COMPLETED)).select(
            "order_id",
            col("event_id").alias("payment_event_id"),
            col("event_timestamp").alias("paid_at"),
            explode(sequence(earliest_order_period, period)).alias("period"),
        )
        # Including the period in the join key spreads a skewed order ID across tasks and joins only nearby events.
        matches = created.join(payments, ["order_id", "period"]).filter(
            col("paid_at").between(
                col("created_at"), add_duration("created_at", self.within)
            )
        )
        records = matches.unionByName(created, allowMissingColumns=True).select(
            *PAYMENT_MATCH_SCHEMA.names
        )
        return append_to_folder(
            records, folder / "records", folder / "checkpoint", every
        )

    def read(self, folder: Folder) -> DataFrame:
        """Return one row per match, plus one with null payment columns per unmatched order-created event."""
        records = folder.spark.read.schema(PAYMENT_MATCH_SCHEMA).parquet(
            (folder / "records").uri
        )
        is_match = col("payment_event_id").isNotNull()
        matches = records.filter(is_match)
        matched_ids = matches.select("created_event_id").distinct()
        return matches.unionByName(
            records.filter(~is_match).join(matched_ids, "created_event_id", "left_anti")
        )
