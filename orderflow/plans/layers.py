"""Per-layer and end-to-end medallion jobs, plus batch jobs for table maintenance."""

import logging
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from orderflow.lakehouse import Lakehouse
from orderflow.layers import maintenance
from orderflow.layers.bronze import parse_messages
from orderflow.layers.events import build_order_events, publish_events
from orderflow.layers.gold import summarise_orders
from orderflow.layers.inspection import check_schema, copy_and_verify, inspect_layer
from orderflow.layers.silver import (
    filter_invalid_events,
    transform_bronze_to_silver,
    with_failure_reasons,
)
from orderflow.schemas import (
    EVENT_SCHEMA,
    EVENT_V2_SCHEMA,
    LONG,
    ORDER_TOTALS_SCHEMA,
    SILVER_SCHEMA,
    STRING,
    TYPED_EVENT_SCHEMA,
    build_schema,
)
from orderflow.sources.batch_table import INITIAL_RUN_ID, Batch, BatchTable
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import (
    create_local_df,
    read_as_stored,
    read_table,
    table_path,
)
from orderflow.sources.topics import ArchivedTopic, JsonLinesTopic
from orderflow.streaming import jobs
from orderflow.streaming.replay import Replay, tune_streams_for

log = logging.getLogger(__name__)

# When Bronze was switched to the event schema with ``channel`` and ``schema_version``.
SCHEMA_V2_START = "2025-06-23T00:00:00Z"
LAYER_TABLES = {
    "bronze": "bronze_events",
    "silver": "silver_events",
    "quarantine": "quarantined_events",
}


def order_event_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored orders and line items as lifecycle messages and return the parsed events."""
    events = build_order_events(
        read_table(spark, data_dir, "orders"), read_table(spark, data_dir, "lineitem")
    )
    return _published(events).select(*EVENT_SCHEMA.names)


def event_json_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish every Bronze row and return each JSON payload with its parsed event."""
    messages_df = _published(read_table(spark, data_dir, "bronze_events"))
    return messages_df.select(*EVENT_SCHEMA.names, col("msg_value").cast(STRING))


def bronze_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all messages into an empty Bronze layer and return its events, one per message."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    lakehouse.start_bronze(_open_exported_topic(spark, data_dir)).awaitTermination()
    return lakehouse.read_bronze().select(*EVENT_SCHEMA.names)


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest with the v1 schema, resume into the same Bronze table with v2, and return rows of both versions."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    is_after_cutover = col("msg_time") >= lit(SCHEMA_V2_START).cast("timestamp")
    replay = Replay(
        read_table(spark, data_dir, "order_messages"), is_after_cutover.cast("int")
    )
    topic = ArchivedTopic(replay.arrived)
    replay.deliver_through(0)
    replay.catch_up(partial(lakehouse.start_bronze, topic))
    replay.run(partial(lakehouse.start_bronze, topic, schema=EVENT_V2_SCHEMA))
    bronze_df = lakehouse.read_bronze(EVENT_V2_SCHEMA)
    return bronze_df.select(
        "msg_partition", "msg_offset", "event_id", "channel", "schema_version"
    )


def silver_refine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the recorded Bronze micro-batches and return the Silver rows."""
    return (
        _replay_silver_job(spark, data_dir)
        .silver.read()
        .select("batch_id", *TYPED_EVENT_SCHEMA.names)
    )


def silver_quarantine_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job on the recorded Bronze micro-batches and return the quarantined rows."""
    return (
        _replay_silver_job(spark, data_dir)
        .quarantine.read()
        .select("batch_id", *EVENT_SCHEMA.names)
    )


def stream_dedup_across_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Silver job with stateful deduplication by event ID and return the Silver rows."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    silver = lakehouse.silver
    quarantine = lakehouse.quarantine
    checkpoint = lakehouse.checkpoint("silver")
    replay = Replay.in_order(read_table(spark, data_dir, "bronze_events"), "batch_id")
    replay.run_with_restart(
        partial(
            jobs.start_silver,
            replay.stream(),
            silver,
            quarantine,
            checkpoint,
            unique=True,
        )
    )
    return silver.read().select(*TYPED_EVENT_SCHEMA.names)


def gold_summary_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the Gold job on the recorded Silver micro-batches and return the totals per batch and order."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    replay = Replay.by_batch(read_table(spark, data_dir, "silver_events"))
    replay.run(
        partial(
            jobs.start_gold,
            replay.stream(),
            lakehouse.gold,
            lakehouse.checkpoint("gold"),
        )
    )
    return lakehouse.gold.read().select(*ORDER_TOTALS_SCHEMA.names, "batch_id")


def medallion_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process messages through Bronze, Silver and Gold into the warehouse and return its order totals.

    Messages are split into two micro-batches by offset, which may not match send-time order.
    """
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    replay = Replay.in_order(
        read_table(spark, data_dir, "order_messages"), "msg_offset", deliveries=2
    )
    with tune_streams_for(_open_exported_topic(spark, data_dir).folder):
        # The last iteration has no new data, as is common for scheduled runs.
        for _ in range(replay.remaining + 1):
            replay.deliver()
            lakehouse.catch_up(ArchivedTopic(replay.arrived))
    return lakehouse.warehouse.totals()


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer, total units and total amount for each order in Silver."""
    return summarise_orders(read_table(spark, data_dir, "silver_events"))


def bronze_quality_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split Bronze into valid, invalid and undecided folders and return each row with its validation result."""
    bronze_df = read_table(spark, data_dir, "bronze_events").select(
        "batch_id", *EVENT_SCHEMA.names
    )
    return maintenance.split_by_quality(
        bronze_df, create_scratch_folder(spark, "split") / "events"
    )


def silver_refine_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated Silver events, recomputed from all of Bronze in a single batch."""
    return transform_bronze_to_silver(
        read_table(spark, data_dir, "bronze_events")
    ).select(*TYPED_EVENT_SCHEMA.names)


def order_summary_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all order totals from Bronze in one batch run and return the stored summary."""
    bronze_df = read_table(spark, data_dir, "bronze_events")
    return maintenance.backfill_summary(
        bronze_df, create_scratch_folder(spark, "backfill")
    ).read("summary")


def silver_merge_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge Bronze into a copy of Silver twice and return all inserted rows. The second merge inserts nothing."""
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    existing_df = read_table(spark, data_dir, "silver_events").select(
        *SILVER_SCHEMA.names
    )
    lakehouse.silver.append(existing_df, Batch(INITIAL_RUN_ID, 0))
    bronze_df = read_table(spark, data_dir, "bronze_events")
    for _ in range(2):
        maintenance.merge_new_events(bronze_df, lakehouse.silver, lakehouse.quarantine)
    return (
        lakehouse.silver.read()
        .filter(col("run_id") != INITIAL_RUN_ID)
        .select(*TYPED_EVENT_SCHEMA.names)
    )


def silver_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and compact Silver by event date and return the before and after row counts per date."""
    silver_df = read_table(spark, data_dir, "silver_events")
    compacted_df = maintenance.compact_silver(
        silver_df, create_scratch_folder(spark, "compaction") / "silver"
    )
    return maintenance.build_compaction_report(silver_df, compacted_df)


def quarantine_with_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid Bronze rows with their failure reasons and return the stored rows."""
    invalid_df = with_failure_reasons(
        filter_invalid_events(read_table(spark, data_dir, "bronze_events"))
    )
    quarantine_folder = create_scratch_folder(spark, "quarantine") / "events"
    invalid_df.select("batch_id", *EVENT_SCHEMA.names, "reasons").write.parquet(
        quarantine_folder.uri
    )
    return spark.read.parquet(quarantine_folder.uri)


def quarantine_reprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair quarantined events where it is safe to do so and return those released to the Silver job."""
    folder = create_scratch_folder(spark, "reprocess")
    released_table = BatchTable(folder / "released", EVENT_SCHEMA)
    quarantined_df, silver_df = (
        read_table(spark, data_dir, name)
        for name in ("quarantined_events", "silver_events")
    )
    maintenance.reprocess_quarantine(
        quarantined_df, silver_df, released_table, folder / "remaining"
    )
    return released_table.read().select(*EVENT_SCHEMA.names)


def layer_inspection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and column names for Bronze, Silver and the quarantine, and log types and sample rows."""
    summaries = []
    for layer, df in _read_stored_layers(spark, data_dir).items():
        report = inspect_layer(layer, df)
        log.info("%s", report)
        summaries.append((layer, report.row_count, ",".join(report.column_types)))
    return create_local_df(
        spark,
        summaries,
        build_schema(layer=STRING, row_count=LONG, column_names=STRING),
    )


def layer_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between the Bronze, Silver and quarantine files and their declared schemas."""
    check_dfs = (
        check_schema(layer, df)
        for layer, df in _read_stored_layers(spark, data_dir).items()
    )
    return reduce(DataFrame.union, check_dfs)


def storage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the quarantine, overwrite the copy with Silver, and return the result. Both writes are verified."""
    target = create_scratch_folder(spark, "roundtrip") / "copy"
    copy_and_verify(read_table(spark, data_dir, "quarantined_events"), target)
    return copy_and_verify(
        read_table(spark, data_dir, "silver_events"), target, replace=True
    )


def _read_stored_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        layer: read_as_stored(spark, table_path(data_dir, table))
        for layer, table in LAYER_TABLES.items()
    }


def _open_exported_topic(spark: SparkSession, data_dir: str) -> ArchivedTopic:
    return ArchivedTopic(Folder(spark, table_path(data_dir, "order_messages")))


def _published(events: DataFrame) -> DataFrame:
    topic = JsonLinesTopic(create_scratch_folder(events.sparkSession, "topic"))
    publish_events(events, topic)
    return parse_messages(topic.read())


def _replay_silver_job(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = Lakehouse(create_scratch_folder(spark, "lakehouse"))
    silver = lakehouse.silver
    quarantine = lakehouse.quarantine
    checkpoint = lakehouse.checkpoint("silver")
    replay = Replay.by_batch(read_table(spark, data_dir, "bronze_events"))
    replay.run(
        partial(jobs.start_silver, replay.stream(), silver, quarantine, checkpoint)
    )
    return lakehouse
