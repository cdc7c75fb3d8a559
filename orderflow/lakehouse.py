"""Storage layout for the layers, checkpoints and warehouse under one root, with entry points for their jobs."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.analytics.sales import compute_median_prices
from orderflow.schemas import (
    BRONZE_SCHEMA,
    CORRECTION_SCHEMA,
    EVENT_SCHEMA,
    ORDER_TOTALS_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    SILVER_SCHEMA,
    build_schema,
)
from orderflow.sources.batch_table import BatchTable
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import materialize
from orderflow.sources.tables import read_as_stored
from orderflow.sources.topics import Topic
from orderflow.streaming import jobs, views
from orderflow.streaming.checkpoint import Checkpoint
from orderflow.streaming.checks import (
    PRICE_VERDICT_SCHEMA,
    QualityMonitor,
    start_price_check,
)
from orderflow.streaming.feed import EventFeed, FeedView
from orderflow.streaming.late_events import LateEventRouter
from orderflow.streaming.payments import PaymentMatcher
from orderflow.streaming.shipping import OverdueShipments
from orderflow.warehouse.cleanup import GoldFiles, archive_merged_batches
from orderflow.warehouse.loader import Warehouse, read_gold_batches

_FLAGGED_BRONZE_SCHEMA = build_schema(BRONZE_SCHEMA, PRICE_VERDICT_SCHEMA)
STORED_TABLES: dict[str, Callable[[Lakehouse], DataFrame]] = {
    "bronze": lambda lakehouse: read_as_stored(
        lakehouse.root.spark, lakehouse.bronze.uri
    ),
    "silver": lambda lakehouse: lakehouse.silver.read(),
    "quarantine": lambda lakehouse: lakehouse.quarantine.read(),
    "corrections": lambda lakehouse: lakehouse.corrections.read(),
    "gold": lambda lakehouse: lakehouse.gold.read(),
    "totals": lambda lakehouse: lakehouse.warehouse.totals(),
    "ledger": lambda lakehouse: lakehouse.warehouse.ledger(),
    "quality_alerts": lambda lakehouse: lakehouse.quality_watch.alerts(),
    "price_review": lambda lakehouse: lakehouse.root.spark.read.schema(
        _FLAGGED_BRONZE_SCHEMA
    ).parquet(lakehouse.price_review.uri),
    "late_events": lambda lakehouse: lakehouse.late_router.late.read(),
}
LIVE_VIEWS: dict[str, FeedView] = {
    "order_totals": views.ORDER_TOTALS,
    "order_status": views.ORDER_STATUS,
    "hourly_revenue": views.HOURLY_REVENUE,
    "trending_products": views.TRENDING_PRODUCTS,
    "customer_sessions": views.CUSTOMER_SESSIONS,
    "payment_match": PaymentMatcher(),
    "overdue_shipments": OverdueShipments(),
}


@dataclass(frozen=True)
class Lakehouse:
    """The standard lakehouse layout. ``root`` is a local path or any URI that Spark can write to.

    ``source_options`` are passed to the file stream sources between layers, for example ``maxBytesPerTrigger``.
    ``locations`` overrides the URIs of individual folders, such as ``gold`` or ``checkpoints``.
    """

    root: Folder
    source_options: Mapping[str, str] = field(default_factory=dict)
    locations: Mapping[str, str] = field(default_factory=dict)

    @property
    def bronze(self) -> Folder:
        return self._place("bronze")

    @property
    def silver(self) -> BatchTable:
        return BatchTable(self._place("silver"), SILVER_SCHEMA)

    @property
    def quarantine(self) -> BatchTable:
        return BatchTable(self._place("quarantine"), EVENT_SCHEMA)

    @property
    def released(self) -> BatchTable:
        """Repaired events released from the quarantine for reprocessing by the Silver job."""
        return BatchTable(self._place("released"), EVENT_SCHEMA)

    @property
    def corrections(self) -> BatchTable:
        """Gold adjustments for events whose earliest version arrived after Silver had stored a different one."""
        return BatchTable(self._place("corrections"), CORRECTION_SCHEMA)

    @property
    def gold(self) -> BatchTable:
        return BatchTable(self._place("gold"), ORDER_TOTALS_SCHEMA)

    @property
    def gold_archive(self) -> BatchTable:
        """Older Gold batches already merged into the warehouse. Read only by rebuilds and exports."""
        return BatchTable(self._place("gold_archive"), ORDER_TOTALS_SCHEMA)

    @property
    def gold_files(self) -> GoldFiles:
        return GoldFiles(self._place("gold_files"))

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse.at(self._place("warehouse"), netting=True)

    @property
    def feed(self) -> EventFeed:
        return EventFeed(self._place("feed"))

    @property
    def quality_watch(self) -> QualityMonitor:
        return QualityMonitor(self._place("quality"))

    @property
    def late_router(self) -> LateEventRouter:
        return LateEventRouter(self._place("routed"))

    @property
    def price_review(self) -> Folder:
        return self._place("price_review")

    def checkpoint(self, job: str) -> Folder:
        return self._place("checkpoints") / job

    def read_bronze(self, schema: StructType = EVENT_SCHEMA) -> DataFrame:
        """Read Bronze with the given event schema. Fields missing from older files are null."""
        return self.root.spark.read.schema(
            build_schema(MESSAGE_POSITION_SCHEMA, schema)
        ).parquet(self.bronze.create().uri)

    def read(self, name: str) -> DataFrame:
        """Read one of ``STORED_TABLES`` or ``LIVE_VIEWS``. Bronze includes every field stored in its files."""
        if name in LIVE_VIEWS:
            return LIVE_VIEWS[name].read(self._place("views") / name)
        return STORED_TABLES[name](self)

    def read_as_stored(self, name: str) -> DataFrame:
        """Like ``read``, but also use the stored schema for Silver and the quarantine to expose schema drift."""
        layers = {"silver": self.silver, "quarantine": self.quarantine}
        return layers[name].read_as_stored() if name in layers else self.read(name)

    def all_gold(self) -> DataFrame:
        """Return all active and archived Gold rows with their ``file_path``."""
        batch_dfs = [
            read_gold_batches(table, table.batches())
            for table in (self.gold, self.gold_archive)
        ]
        return reduce(
            DataFrame.unionByName,
            [*batch_dfs, self.gold_files.gold(), self.gold_files.archive()],
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the layers as inputs for audits and reports. ``batch_id`` is the downstream job's micro-batch."""

        def with_consumer_batch_id(job: str, df: DataFrame) -> DataFrame:
            return Checkpoint.read(self.checkpoint(job)).with_source_batch(
                df, "_metadata.file_path"
            )

        bronze_df = self.read_bronze().withColumn(
            "ingest_time", col("_metadata.file_modification_time")
        )
        snapshot = self.warehouse.tables.snapshot()
        return {
            "bronze_events": with_consumer_batch_id("silver", bronze_df).select(
                "batch_id", "ingest_time", *EVENT_SCHEMA.names
            ),
            "silver_events": with_consumer_batch_id("gold", self.silver.read_files()),
            "quarantined_events": self.quarantine.read_files(),
            "gold_order_batches": self.all_gold(),
            "order_totals": snapshot.read("totals"),
            "processed_batches": snapshot.read("ledger"),
        }

    def start_bronze(
        self,
        topic: Topic,
        trigger_interval: str | None = None,
        schema: StructType = EVENT_SCHEMA,
    ) -> StreamingQuery:
        return jobs.start_bronze(
            topic.read_stream(),
            self.bronze,
            self.checkpoint("bronze"),
            trigger_interval,
            schema,
        )

    def start_silver(
        self,
        trigger_interval: str | None = None,
        unique: bool = True,
        keep_unidentified: bool = False,
    ) -> StreamingQuery:
        """Start the Silver job on Bronze and the released events. See ``jobs.start_silver`` for the options."""
        return jobs.start_silver(
            self._bronze_stream().unionByName(
                self.released.read_stream(), allowMissingColumns=True
            ),
            self.silver,
            self.quarantine,
            self.checkpoint("silver"),
            trigger_interval,
            unique=unique,
            keep_unidentified=keep_unidentified,
            corrections=self.corrections,
        )

    def start_gold(self, trigger_interval: str | None = None) -> StreamingQuery:
        silver_df = self.silver.read_stream(**self.source_options)
        corrected_df = silver_df.unionByName(
            self.corrections.read_stream(), allowMissingColumns=True
        )
        return jobs.start_gold(
            corrected_df, self.gold, self.checkpoint("gold"), trigger_interval
        )

    def start_feed(self, trigger_interval: str | None = None) -> StreamingQuery:
        return self.feed.start(
            self.silver.read_stream(**self.source_options), trigger_interval
        )

    def start_view(
        self, name: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that updates one of ``LIVE_VIEWS`` from the event feed."""
        return LIVE_VIEWS[name].start(
            self.feed.stream(), self._place("views") / name, trigger_interval
        )

    def start_quality_watch(
        self, trigger_interval: str | None = None
    ) -> StreamingQuery:
        return self.quality_watch.start(
            self._bronze_stream(), "msg_time", trigger_interval
        )

    def start_price_check(self, trigger_interval: str | None = None) -> StreamingQuery:
        """Check new Bronze rows against median prices computed from Silver at query startup."""
        median_prices_df = materialize(compute_median_prices(self.silver.read()))
        return start_price_check(
            self._bronze_stream(),
            median_prices_df,
            self.price_review,
            self.checkpoint("prices"),
            trigger_interval,
        )

    def start_late_routing(self, trigger_interval: str | None = None) -> StreamingQuery:
        return self.late_router.start(
            self.silver.read_stream(**self.source_options), trigger_interval
        )

    def load(self) -> int:
        """Load new Gold batches into the warehouse and return the number loaded."""
        return self.warehouse.load_new(self.gold)

    def clean_gold(self) -> None:
        """Archive batches already merged into the warehouse, from both the Gold job and external writers."""
        ledger_df = self.warehouse.ledger()
        archive_merged_batches(self.gold, self.gold_archive, ledger_df)
        self.gold_files.clean(ledger_df)

    def catch_up(self, topic: Topic, unique: bool = True) -> int:
        """Run the Bronze, Silver, Gold and load jobs on all new messages and return the number of batches loaded."""
        self.start_bronze(topic).awaitTermination()
        self.start_silver(unique=unique).awaitTermination()
        self.start_gold().awaitTermination()
        return self.load()

    def _place(self, name: str) -> Folder:
        return (
            Folder(self.root.spark, self.locations[name])
            if name in self.locations
            else self.root / name
        )

    def _bronze_stream(self) -> DataFrame:
        reader = self.root.spark.readStream.schema(BRONZE_SCHEMA).options(
            **self.source_options
        )
        return reader.parquet(self.bronze.create().uri)
