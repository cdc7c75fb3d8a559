"""Integration tests for file-based streaming jobs, including output after failures and restarts."""

import json
from dataclasses import replace
from datetime import timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from orderflow.lakehouse import Lakehouse
from orderflow.plans.live import stream_lag_monitor
from orderflow.plans.recovery import FailsAfterPublishing, FailsBeforePublishing
from orderflow.schemas import (
    EVENT_SCHEMA,
    ORDER_SHIPPED,
    ORDER_TOTALS_SCHEMA,
    PAYMENT_COMPLETED,
    SILVER_SCHEMA,
)
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.sources.folder import Folder
from orderflow.sources.topics import JsonLinesTopic, KafkaTopic
from orderflow.streaming import history, jobs, replay
from orderflow.streaming.checks import QualityMonitor
from orderflow.streaming.feed import FEED_SCHEMA
from orderflow.streaming.late_events import LateEventRouter
from orderflow.streaming.monitor import LagMonitor, HealthThresholds, StreamMetrics
from orderflow.streaming.shipping import OverdueShipments
from orderflow.streaming.sinks import for_each_batch
from tests.rows import at, make_event, send, silver_event, table, values


def append(target: BatchTable, *rows: dict) -> None:
    target.append(
        table(target.folder.spark, target.schema, *rows),
        Batch("run", len(target.batches())),
    )


def fail_and_restart(start_query) -> None:
    with pytest.raises(StreamingQueryException, match="DrillFailure"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def test_silver_and_quarantine_skip_empty_batches(folder, lakehouse):
    bronze = BatchTable(folder / "input", EVENT_SCHEMA)
    silver = lakehouse.silver
    quarantine = lakehouse.quarantine
    for rows in (
        [make_event(), make_event()],
        [make_event(quantity=0), make_event(quantity=-1)],
        [make_event(), make_event(None)],
    ):
        append(bronze, *rows)
        jobs.start_silver(
            bronze.read_stream(), silver, quarantine, folder / "checkpoint"
        ).awaitTermination()
    assert (
        values(silver.read(), "batch_id")
        == [batch.batch_id for batch in silver.batches()]
        == [0, 2]
    )
    assert (
        values(quarantine.read(), "batch_id")
        == [batch.batch_id for batch in quarantine.batches()]
        == [1, 2]
    )


def test_stateful_job_writes_small_batch_as_single_file(folder, lakehouse):
    bronze = BatchTable(folder / "input", EVENT_SCHEMA)
    silver = lakehouse.silver
    append(bronze, *(make_event(f"e{i}") for i in range(50)))
    checkpoint = folder / "checkpoint"
    jobs.start_silver(
        bronze.read_stream(), silver, lakehouse.quarantine, checkpoint, unique=True
    ).awaitTermination()
    assert len(silver.read().inputFiles()) == 1


def test_keep_unidentified_skips_deduplication_of_null_event_ids(lakehouse):
    append(
        lakehouse.released,
        make_event(None),
        make_event(None, order_id="o2"),
        make_event(quantity=0),
        make_event(quantity=0),
    )
    lakehouse.start_silver(unique=False, keep_unidentified=True).awaitTermination()
    assert values(lakehouse.read("quarantine"), "event_id") == [None, None, "e1"]


def test_gold_skips_batch_without_items(lakehouse):
    append(lakehouse.silver, silver_event(event_type=ORDER_SHIPPED))
    lakehouse.start_gold().awaitTermination()
    assert lakehouse.gold.batches() == []
    assert lakehouse.load() == 0


@pytest.mark.parametrize("unique", [False, True])
def test_silver_recovers_from_failure_between_table_writes(folder, lakehouse, unique):
    bronze = BatchTable(folder / "input", EVENT_SCHEMA)
    quarantine = lakehouse.quarantine
    silver = FailsBeforePublishing(
        lakehouse.silver.folder, SILVER_SCHEMA, other=quarantine
    )
    append(bronze, make_event(), make_event("bad", quantity=0))
    checkpoint = folder / "checkpoint"
    fail_and_restart(
        partial(
            jobs.start_silver,
            bronze.read_stream(),
            silver,
            quarantine,
            checkpoint,
            unique=unique,
        )
    )
    assert (
        values(silver.read(), "event_id"),
        values(quarantine.read(), "event_id"),
    ) == (["e1"], ["bad"])


def test_downstream_query_does_not_reprocess_retried_silver_batch(folder, lakehouse):
    bronze = BatchTable(folder / "input", EVENT_SCHEMA)
    silver = FailsAfterPublishing(lakehouse.silver.folder, SILVER_SCHEMA)
    start_query = partial(
        jobs.start_silver,
        bronze.read_stream(),
        silver,
        lakehouse.quarantine,
        folder / "checkpoint",
    )
    append(bronze, make_event())
    with pytest.raises(StreamingQueryException):
        start_query().awaitTermination()
    lakehouse.start_gold().awaitTermination()
    start_query().awaitTermination()
    lakehouse.start_gold().awaitTermination()
    assert values(lakehouse.read("gold"), "total_items") == [3]


def test_recomputing_micro_batch_does_not_mark_new_events_as_duplicates(folder):
    events = BatchTable(folder / "input", EVENT_SCHEMA)
    new_event_ids = []

    def compute_twice(df, _) -> None:
        new_event_ids.extend(
            values(history.deduplicate_with_history(df).filter("is_new"), "event_id")
            for _ in range(2)
        )

    for rows in ([make_event(), make_event()], [make_event(), make_event("e2")]):
        append(events, *rows)
        stream = history.with_history(events.read_stream())
        for_each_batch(
            stream, compute_twice, folder / "checkpoint", None
        ).awaitTermination()
    assert new_event_ids == [["e1"], ["e1"], ["e2"], ["e2"]]


def test_pipeline_supports_non_file_uri_with_host(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.bucket.link./shop"
    spark.sparkContext._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    root = Folder(spark, "viewfs://bucket/shop")
    lakehouse = Lakehouse(root)
    topic = JsonLinesTopic(root / "topic")
    send(
        Folder(spark, str(tmp_path / "topic")),
        make_event(),
        make_event("e2"),
        make_event(None),
    )
    assert [lakehouse.catch_up(topic, unique=False) for _ in range(2)] == [1, 0]
    assert values(lakehouse.read("totals"), "total_items") == [6]
    assert (
        LagMonitor(lakehouse, topic, HealthThresholds(stall_after=timedelta(0))).check()
        == []
    )


def test_restart_resumes_run_and_new_checkpoint_starts_new_run(folder, lakehouse):
    append(lakehouse.silver, silver_event())
    gold = FailsAfterPublishing(lakehouse.gold.folder, ORDER_TOTALS_SCHEMA)
    fail_and_restart(
        lambda: jobs.start_gold(lakehouse.silver.read_stream(), gold, folder / "old")
    )
    assert lakehouse.load() == 1
    new_silver = BatchTable(folder / "newer", SILVER_SCHEMA)
    append(new_silver, silver_event("e2", customer_id="c0"))
    jobs.start_gold(new_silver.read_stream(), gold, folder / "new").awaitTermination()
    assert lakehouse.load() == 1
    assert values(lakehouse.read("ledger"), "batch_id") == [0, 0]
    assert values(lakehouse.read("totals"), "customer_id", "total_items") == [("c0", 6)]


def test_retried_batch_uses_same_late_event_cutoff(folder, lakehouse):
    router = LateEventRouter(folder / "routing")
    append(
        lakehouse.silver,
        silver_event(),
        silver_event("ahead", event_timestamp=at(days=365)),
    )
    router.start(lakehouse.silver.read_stream()).awaitTermination()
    event_times = {
        "late": at(minutes=-61),
        "on the limit": at(minutes=-60),
        "untimed": None,
        "newest": at(days=1),
    }
    append(
        lakehouse.silver,
        *(
            silver_event(event_id, event_timestamp=ts, processing_timestamp=at(days=1))
            for event_id, ts in event_times.items()
        ),
    )
    router = LateEventRouter(folder / "routing")
    router.late = FailsAfterPublishing(router.late.folder, router.late.schema)
    fail_and_restart(lambda: router.start(lakehouse.silver.read_stream()))
    assert values(router.late.read(), "event_id", "cutoff") == [("late", at(hours=-1))]
    assert values(router.on_time.read(), "event_id") == [
        "ahead",
        "e1",
        "newest",
        "on the limit",
        "untimed",
    ]


def test_overdue_alert_fires_for_idle_order_and_is_not_duplicated(lakehouse):
    def process_and_get_alerts(*rows: dict) -> list:
        append(lakehouse.silver, *rows)
        lakehouse.start_feed().awaitTermination()
        lakehouse.start_view("overdue_shipments").awaitTermination()
        return values(lakehouse.read("overdue_shipments"), "order_id", "shipped_seen")

    make_unrelated_event = partial(silver_event, "other", order_id="o2")
    assert (
        process_and_get_alerts(
            silver_event(event_type=PAYMENT_COMPLETED),
            make_unrelated_event(processing_timestamp=at(hours=72)),
        )
        == []
    )
    assert process_and_get_alerts(
        make_unrelated_event(processing_timestamp=at(hours=72, microseconds=1))
    ) == [("o1", None)]
    shipment = silver_event(
        "e2", event_type=ORDER_SHIPPED, processing_timestamp=at(days=5)
    )
    assert process_and_get_alerts(shipment) == [("o1", at(days=5))]


def test_overdue_alerts_converge_when_feed_batch_is_split(folder):
    def make_feed_event(order_id: str, event_type: str, hours: int) -> dict:
        timestamps = dict.fromkeys(
            ["processing_timestamp", "last_processed"], at(hours=hours)
        )
        return silver_event(
            order_id=order_id, event_type=event_type, is_new=True, **timestamps
        )

    def process_and_get_alerts(*rows: dict) -> list:
        append(feed, *rows)
        view.start(feed.read_stream(), folder / "view").awaitTermination()
        return values(view.read(folder / "view"), "order_id")

    feed = BatchTable(folder / "feed", FEED_SCHEMA)
    view = OverdueShipments()
    assert process_and_get_alerts(
        make_feed_event("prompt", PAYMENT_COMPLETED, 0),
        make_feed_event("newest", PAYMENT_COMPLETED, 100),
    ) == ["prompt"]
    assert process_and_get_alerts(
        make_feed_event("prompt", ORDER_SHIPPED, 1),
        make_feed_event("forgotten", PAYMENT_COMPLETED, 2),
    ) == ["forgotten"]


def test_quality_alert_is_not_duplicated_and_clears_when_window_recovers(
    folder, lakehouse
):
    def process_and_get_alerts(*rows: dict) -> list:
        append(lakehouse.silver, *rows)
        monitor = QualityMonitor(folder / "quality")
        monitor.start(
            lakehouse.silver.read_stream(), "processing_timestamp"
        ).awaitTermination()
        return values(monitor.alerts(), "invalid_rows")

    assert process_and_get_alerts(*[silver_event(quantity=0)] * 5) == [5]
    assert process_and_get_alerts(silver_event(quantity=0)) == [6]
    assert process_and_get_alerts(*[silver_event()] * 34) == []


@pytest.mark.parametrize("atomic_schemes", [("file",), ()])
def test_multi_file_batch_is_replayed_as_single_micro_batch(
    spark, folder, monkeypatch, atomic_schemes
):
    monkeypatch.setattr(replay, "_MOVES_FOLDERS_ATOMICALLY", atomic_schemes)
    batch_replay = replay.Replay.by_batch(
        spark.range(0, 30, numPartitions=4).selectExpr("id", "id % 3 * 5 AS batch_id")
    )
    collected_batches = []

    def collect_batch(df, _) -> None:
        collected_batches.append(values(df, "batch_id"))

    batch_replay.run(
        partial(for_each_batch, batch_replay.stream(), collect_batch, folder)
    )
    assert collected_batches == [[0] * 10, [5] * 10, [10] * 10]


def test_lag_monitor_reports_backlog_per_stream(folder, lakehouse):
    topic = JsonLinesTopic(folder / "topic")
    send(topic.folder, make_event(), make_event("e2"))
    lakehouse.start_bronze(topic).awaitTermination()
    send(topic.folder, make_event("e3"))
    monitor = LagMonitor(lakehouse, topic, HealthThresholds(stall_after=timedelta(0)))
    assert monitor.check() == ["bronze", "silver"]
    assert values(
        monitor.history(),
        "stream",
        "batches_done",
        "last_batch_rows",
        "backlog_rows",
        "status",
    ) == [
        ("bronze", 1, 2, 1, "stalled"),
        ("gold", 0, 0, 0, "ok"),
        ("silver", 0, 0, 2, "stalled"),
    ]


def test_lag_monitor_and_export_handle_silver_batch_with_only_released_events(
    folder, lakehouse
):
    topic = JsonLinesTopic(folder / "topic")
    for publish_events in (
        partial(send, topic.folder, make_event()),
        partial(append, lakehouse.released, make_event("repaired")),
        partial(
            send, topic.folder, make_event("e2"), make_event("e3"), make_event("e4")
        ),
    ):
        publish_events()
        lakehouse.start_bronze(topic).awaitTermination()
        lakehouse.start_silver(unique=False).awaitTermination()
    append(lakehouse.released, make_event("waits"), make_event("waits too"))
    monitor = LagMonitor(lakehouse, topic)
    monitor.check()
    [silver_metrics] = monitor.history().filter("stream = 'silver'").collect()
    assert (
        silver_metrics.batches_done,
        silver_metrics.last_batch_rows,
        silver_metrics.backlog_rows,
    ) == (3, 3, 2)
    assert silver_metrics.rows_per_second > 0
    assert values(lakehouse.tables()["bronze_events"], "batch_id") == [0, 2, 2, 2]


def test_lag_monitor_plan_detects_stall_and_recovery(spark, samples):
    metrics = stream_lag_monitor(spark, str(samples / "sf0.001")).collect()
    assert [row.status for row in metrics if row.stream == "silver"] == [
        "ok",
        "stalled",
        "ok",
    ]
    assert [row.backlog_rows for row in metrics if row.alert] == [
        metrics[3].last_batch_rows
    ]


class FakeBroker(KafkaTopic):
    """Fake Kafka broker with a single partition containing offsets 0 to 9."""

    def latest_offsets(self) -> str:
        return json.dumps({self.name: {"0": 10}})

    def read(self):
        def parse_offset(spec: str) -> int:
            return (
                {"earliest": 0, "latest": 10}[spec]
                if spec.isalpha()
                else json.loads(spec)[self.name]["0"]
            )

        start, end = (
            parse_offset(self.options[option])
            for option in ("startingOffsets", "endingOffsets")
        )
        assert end - start <= 1, "only the oldest waiting message is needed"
        return self.spark.range(start, end).selectExpr(
            "timestamp_seconds(id) AS msg_time"
        )


def test_kafka_backlog_starts_at_last_committed_offset(spark, lakehouse):
    # Simulate a checkpoint in which the third batch was planned but not committed.
    offsets_dir, commits_dir = (
        Path((lakehouse.checkpoint("bronze") / log).create().uri)
        for log in ("offsets", "commits")
    )
    for batch_id, end_offset in enumerate([4, 7, 9]):
        (offsets_dir / str(batch_id)).write_text(
            "v1\n{}\n" + json.dumps({"orders": {"0": end_offset}})
        )
    for batch_id in (0, 1):
        (commits_dir / str(batch_id)).touch()
    monitor = LagMonitor(lakehouse, FakeBroker(spark, "nowhere:9092", "orders"))
    monitor.check()
    assert values(monitor.history(), "stream", "last_batch_rows", "backlog_rows")[
        0
    ] == ("bronze", 3, 3)


@pytest.mark.parametrize(
    ("changes", "status"),
    [
        ({}, "ok"),
        (
            {"seconds_since_batch": 9999.0, "backlog_rows": 0, "backlog_seconds": 0.0},
            "ok",
        ),
        ({"backlog_seconds": 9999.0}, "ok"),
        ({"seconds_since_batch": 9999.0, "backlog_seconds": 9999.0}, "stalled"),
        ({"backlog_rows": 10**9}, "backlog"),
        ({"rows_per_second": 0.01}, "slow"),
    ],
)
def test_health_thresholds_classify_stream_metrics(changes, status):
    assert (
        HealthThresholds().status(
            replace(StreamMetrics(1, 100, 50.0, 1.0, 100, 1.0), **changes)
        )
        == status
    )
