"""Streaming views and checks, run by replaying historical data."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderflow.analytics.sales import compute_median_prices
from orderflow.lakehouse import Lakehouse
from orderflow.schemas import RECORDED_BRONZE_SCHEMA, build_schema
from orderflow.sources.scratch import materialize, create_scratch_folder
from orderflow.sources.tables import read_table
from orderflow.sources.topics import ArchivedTopic
from orderflow.streaming import views
from orderflow.streaming.checks import (
    PRICE_VERDICT_SCHEMA,
    QualityMonitor,
    start_price_check,
)
from orderflow.streaming.feed import EventFeed, FeedView
from orderflow.streaming.late_events import LateEventRouter
from orderflow.streaming.monitor import LagMonitor, HealthThresholds
from orderflow.streaming.payments import PaymentMatcher
from orderflow.streaming.replay import Replay
from orderflow.streaming.shipping import OverdueShipments


def stream_order_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order totals upserted directly from deduplicated Silver events."""
    return _replay_view(spark, data_dir, views.ORDER_TOTALS)


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the furthest lifecycle stage of each order. Late events never revert its status."""
    return _replay_view(spark, data_dir, views.ORDER_STATUS)


def stream_hourly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item event counts, units and revenue per event-time hour, updated as late events arrive."""
    return _replay_view(spark, data_dir, views.HOURLY_REVENUE)


def stream_trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most added products per 24-hour window, sliding every six hours."""
    return _replay_view(spark, data_dir, views.TRENDING_PRODUCTS)


def stream_customer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each customer's events, starting a new session after more than 30 minutes of inactivity."""
    return _replay_view(spark, data_dir, views.CUSTOMER_SESSIONS)


def stream_payment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new order to the payments made within an hour of it, keeping unmatched orders."""
    return _replay_view(spark, data_dir, PaymentMatcher())


def stream_shipping_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per order with no shipment seen within 72 hours of payment."""
    return _replay_view(spark, data_dir, OverdueShipments())


def stream_late_event_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the recorded Silver micro-batches and return the late events with the cutoff they missed."""
    router = LateEventRouter(create_scratch_folder(spark, "routing"))
    replay = Replay.by_batch(read_table(spark, data_dir, "silver_events"))
    replay.run(partial(router.start, replay.stream()))
    late_df = router.late.read()
    return late_df.select(
        "event_id",
        "processing_timestamp",
        "batch_id",
        "order_id",
        "event_timestamp",
        "cutoff",
    )


def stream_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid Bronze row rate and alert status per six-hour ingestion-time window."""
    monitor = QualityMonitor(create_scratch_folder(spark, "quality"))
    replay = Replay.in_order(read_table(spark, data_dir, "bronze_events"), "batch_id")
    replay.run_with_restart(partial(monitor.start, replay.stream(), "ingest_time"))
    return monitor.windows()


def stream_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Bronze item events whose price is an outlier relative to the product's median price in Silver."""
    folder = create_scratch_folder(spark, "prices")
    review_folder = folder / "review"
    median_prices_df = materialize(
        compute_median_prices(read_table(spark, data_dir, "silver_events"))
    )
    replay = Replay.in_order(read_table(spark, data_dir, "bronze_events"), "batch_id")
    replay.run(
        partial(
            start_price_check,
            replay.stream(),
            median_prices_df,
            review_folder,
            folder / "checkpoint",
        )
    )
    flagged_df = spark.read.schema(
        build_schema(RECORDED_BRONZE_SCHEMA, PRICE_VERDICT_SCHEMA)
    ).parquet(review_folder.uri)
    return flagged_df.select(
        "batch_id", "event_id", "product_id", "unit_price", "usual_price", "verdict"
    )


def stream_lag_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all messages and return lag metrics for the Bronze, Silver and Gold streams.

    Silver is stopped for the second of three deliveries, so the metrics show a stall and the recovery.
    """
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    replay = Replay.in_order(
        read_table(spark, data_dir, "order_messages"), "msg_time", deliveries=3
    )
    topic = ArchivedTopic(replay.arrived)
    # Active streams process all available data before each check, so any backlog indicates a stall.
    monitor = LagMonitor(lakehouse, topic, HealthThresholds(stall_after=timedelta(0)))

    def deliver_and_check(*active_queries: StreamingQuery) -> None:
        replay.deliver()
        for query in active_queries:
            query.processAllAvailable()
        monitor.check()

    start_silver = partial(lakehouse.start_silver, unique=False)
    with (
        replay.running(partial(lakehouse.start_bronze, topic)) as bronze_query,
        replay.running(lakehouse.start_gold) as gold_query,
    ):
        with replay.running(start_silver) as silver_query:
            deliver_and_check(bronze_query, silver_query, gold_query)
        deliver_and_check(bronze_query, gold_query)
        with replay.running(start_silver) as silver_query:
            deliver_and_check(bronze_query, silver_query, gold_query)
    return monitor.history().orderBy("checked_at")


def _replay_view(spark: SparkSession, data_dir: str, view: FeedView) -> DataFrame:
    """Replay Silver through ``view`` in processing-time order, with one restart, and return the result."""
    folder = create_scratch_folder(spark, "live")
    feed = EventFeed(folder / "feed")
    replay = Replay.in_order(
        read_table(spark, data_dir, "silver_events"), "processing_timestamp"
    )
    replay.run_with_restart(
        partial(feed.start, replay.stream()),
        partial(view.start, feed.stream(), folder / "view"),
    )
    return view.read(folder / "view")
