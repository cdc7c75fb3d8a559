"""Plans that run each audit against the layers it checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderflow.audits import bronze, quarantine, silver, topic, warehouse
from orderflow.operators.bloom import BloomFilter
from orderflow.plans.inputs import read_gold, read_ledger
from orderflow.sources.scratch import create_scratch_folder
from orderflow.sources.tables import read_table


def message_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw bytes of dead-letter messages and return their partition, offset, reason and size."""
    output_dir = create_scratch_folder(spark, "dead-letters") / "messages"
    topic.dead_letters(read_table(spark, data_dir, "order_messages")).write.parquet(
        output_dir.uri
    )
    dead_letters = spark.read.parquet(output_dir.uri)
    return dead_letters.select(
        "msg_partition",
        "msg_offset",
        "reason",
        length("msg_value").alias("value_bytes"),
    )


def message_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the keys and JSON types sent by producers with the expected event schema."""
    return topic.detect_schema_drift(read_table(spark, data_dir, "order_messages"))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each partition's offsets that may indicate lost messages."""
    return topic.find_offset_gaps(read_table(spark, data_dir, "order_messages"))


def topic_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages and spikes by comparing hourly volume with the same hour of the previous seven days."""
    return topic.detect_volume_anomalies(read_table(spark, data_dir, "order_messages"))


def quality_undecided_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Bronze rows whose only quality issue is a null event type."""
    return bronze.find_null_type_events(read_table(spark, data_dir, "bronze_events"))


def quality_rule_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count checked and failed rows per quality rule and Bronze micro-batch."""
    return bronze.compute_rule_metrics(read_table(spark, data_dir, "bronze_events"))


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile Bronze row counts with the rows accepted, quarantined or dropped as duplicates."""
    return bronze.reconcile_row_counts(read_table(spark, data_dir, "bronze_events"))


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the event columns to find issues that the quality rules miss."""
    return bronze.profile_columns(read_table(spark, data_dir, "bronze_events"))


def duplicate_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids and report whether the duplicates span batches or conflict."""
    return bronze.find_duplicate_events(read_table(spark, data_dir, "bronze_events"))


def quarantine_collapsed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct invalid rows per batch that are lost to deduplication on a shared or null id."""
    return bronze.count_quarantine_dedup_losses(
        read_table(spark, data_dir, "bronze_events")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event, order, customer and product keys that account for at least 0.25% of Bronze rows."""
    return bronze.find_hot_keys(read_table(spark, data_dir, "bronze_events"))


def approx_seen_event_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a Bloom filter of Silver event ids and check Bronze event ids against it."""
    bloom_filter = BloomFilter(create_scratch_folder(spark, "seen-events"))
    bloom_filter.build(read_table(spark, data_dir, "silver_events"), "event_id")
    return bronze.flag_possibly_seen_event_ids(
        read_table(spark, data_dir, "bronze_events"), bloom_filter
    )


def event_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily distribution of event latency from producer to Silver."""
    return silver.compute_latency_distribution(
        read_table(spark, data_dir, "silver_events")
    )


def order_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids whose items belong to multiple customers, with a breakdown by customer."""
    return silver.find_order_id_collisions(read_table(spark, data_dir, "silver_events"))


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders with skipped, repeated or out-of-order stages."""
    return silver.find_lifecycle_violations(
        read_table(spark, data_dir, "silver_events")
    )


def double_counted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose totals are inflated by duplicate events and report the excess."""
    return silver.find_double_counted_orders(
        read_table(spark, data_dir, "silver_events")
    )


def double_submitted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that duplicate the same customer's basket within ten minutes under a different id."""
    return silver.find_double_submitted_orders(
        read_table(spark, data_dir, "silver_events")
    )


def quarantine_order_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that are incomplete in Silver because they have quarantined events."""
    quarantined = read_table(spark, data_dir, "quarantined_events")
    return quarantine.compute_order_impact(
        quarantined, read_table(spark, data_dir, "silver_events")
    )


def quarantine_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of 25 quarantined events per failure type."""
    return quarantine.sample_for_review(
        read_table(spark, data_dir, "quarantined_events")
    )


def gold_replay_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, incomplete rows and merge status for each Gold batch."""
    return warehouse.audit_batch_replays(
        read_gold(spark, data_dir), read_ledger(spark, data_dir)
    ).drop("run_id")


def warehouse_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders whose stored totals do not match the Gold batches recorded in the ledger."""
    totals = read_table(spark, data_dir, "order_totals")
    return warehouse.find_mismatched_order_totals(
        read_gold(spark, data_dir), totals, read_ledger(spark, data_dir)
    )
