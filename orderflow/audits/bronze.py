"""Audits of parsed Bronze events: quality rule results and issues the rules do not cover."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    inline,
    length,
    lit,
    pmod,
    sha2,
    struct,
    trim,
    try_divide,
    unhex,
    when,
    xxhash64,
)

from orderflow.functions.amounts import sum_or_zero
from orderflow.functions.json import encode_object
from orderflow.functions.quality import RULES, has_only_null_type_violation, is_valid
from orderflow.operators.bloom import BloomFilter
from orderflow.schemas import EVENT_SCHEMA, LONG, STRING, build_schema
from orderflow.sources.tables import create_local_df

KEY_COLUMNS = ("event_id", "order_id", "customer_id", "product_id")
HOT_KEY_MIN_SHARE = 0.0025


def find_null_type_events(bronze: DataFrame) -> DataFrame:
    """Return rows whose only violation is a null event type.

    A valid/invalid split that is not null-safe would silently drop them under three-valued logic.
    """
    return bronze.filter(has_only_null_type_violation()).select(
        "batch_id", *EVENT_SCHEMA.names
    )


def compute_rule_metrics(bronze: DataFrame) -> DataFrame:
    """Count checked and failed rows per batch and rule, evaluating all rules in a single pass."""
    rule_aggs = (
        struct(
            lit(rule.name).alias("rule_name"),
            count_if(rule.applies()).alias("checked_rows"),
            count_if(rule.is_broken()).alias("failed_rows"),
        )
        for rule in RULES
    )
    return (
        bronze.groupBy("batch_id")
        .agg(array(*rule_aggs).alias("rules"))
        .select("batch_id", inline("rules"))
        .withColumn("fail_rate", try_divide("failed_rows", "checked_rows"))
    )


def reconcile_row_counts(bronze: DataFrame) -> DataFrame:
    """Count the rows per batch that go to Silver, go to quarantine or are dropped from either as duplicates."""
    counts_by_id = bronze.groupBy("batch_id", "event_id").agg(
        count("*").alias("copies"), count_if(is_valid()).alias("valid")
    )
    valid_count = col("valid")
    invalid_count = col("copies") - col("valid")
    silver_count = count_if(valid_count > 0)
    quarantine_count = count_if(invalid_count > 0)
    return counts_by_id.groupBy("batch_id").agg(
        F.sum("copies").alias("rows_in"),
        silver_count.alias("silver_rows"),
        (F.sum(valid_count) - silver_count).alias("valid_dropped"),
        quarantine_count.alias("quarantine_rows"),
        (F.sum(invalid_count) - quarantine_count).alias("invalid_dropped"),
        count_if((valid_count > 0) & (invalid_count > 0)).alias("ids_on_both_sides"),
    )


def profile_columns(bronze: DataFrame) -> DataFrame:
    """Profile each event column: null, distinct and blank counts, top value frequency and maximum length."""
    stringified = bronze.select(
        *(col(name).cast(STRING) for name in EVENT_SCHEMA.names)
    )
    value_counts = (
        stringified.unpivot([], EVENT_SCHEMA.names, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so every column is reported even when the table is empty.
    zero_counts = create_local_df(
        bronze.sparkSession,
        [(name, None, 0) for name in EVENT_SCHEMA.names],
        build_schema(column_name=STRING, value=STRING, count=LONG),
    )
    value, row_count = col("value"), col("count")
    is_string_column = col("column_name").isin(
        [field.name for field in EVENT_SCHEMA if field.dataType == STRING]
    )
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            F.sum(when(value.isNull(), row_count)).alias("null_count"),
            count(value).alias("distinct_count"),
            F.max(when(value.isNotNull(), row_count).otherwise(0)).alias("top_count"),
            when(
                is_string_column, sum_or_zero(when(trim(value) == "", row_count))
            ).alias("blank_count"),
            when(is_string_column, F.max(length(value))).alias("max_length"),
        )
    )


def find_duplicate_events(bronze: DataFrame) -> DataFrame:
    """Find duplicate event ids, with the number of batches and distinct payloads for each."""
    # Compare payloads by SHA-256 hash to scan only once and avoid shuffling wide rows.
    payload_hash = unhex(sha2(encode_object(*EVENT_SCHEMA.names), 256))
    return (
        bronze.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(
            count("*").alias("copies"),
            count_distinct("batch_id").alias("batch_count"),
            count_distinct(payload_hash).alias("versions"),
            F.min("ingest_time").alias("first_ingest"),
            F.max("ingest_time").alias("last_ingest"),
        )
        .filter(col("copies") > 1)
    )


def count_quarantine_dedup_losses(bronze: DataFrame) -> DataFrame:
    """Count the distinct invalid rows per batch that are lost when the quarantine deduplicates by event id.

    Valid rows are nulled out before the shuffle, so they collapse to one row that keeps their batch in the report.
    """
    versions = bronze.groupBy(
        "batch_id", when(~is_valid(), struct(*EVENT_SCHEMA.names)).alias("invalid")
    ).count()
    is_invalid = col("invalid").isNotNull()
    has_id = col("event_id").isNotNull()
    counts_by_id = versions.groupBy(
        "batch_id", col("invalid.event_id").alias("event_id")
    ).agg(
        F.sum(when(is_invalid, col("count"))).alias("copies"),
        count_if(is_invalid).alias("versions"),
    )
    lost_count = greatest(col("versions") - 1, lit(0))
    return counts_by_id.groupBy("batch_id").agg(
        sum_or_zero("copies").alias("invalid_rows"),
        F.sum("versions").alias("distinct_rows"),
        count("copies").alias("kept_rows"),
        sum_or_zero(when(~has_id, lost_count)).alias("lost_null_id"),
        sum_or_zero(when(has_id, lost_count)).alias("lost_shared_id"),
    )


def find_hot_keys(bronze: DataFrame, min_share: float = HOT_KEY_MIN_SHARE) -> DataFrame:
    """Find values that account for at least ``min_share`` of a key column's non-null rows, with their row counts.

    Two passes avoid shuffling every distinct id to find a few hundred. The first counts rows in a fixed
    number of hash buckets. A hot key always makes its bucket hot, so the second pass counts only the values
    in hot buckets. There are no false negatives, and the counts are exact.
    """
    bucket_count = round(100 / min_share)
    keys = (
        bronze.unpivot([], list(KEY_COLUMNS), "column_name", "key_value")
        .filter(col("key_value").isNotNull())
        .withColumn("bucket", pmod(xxhash64("key_value"), lit(bucket_count)))
    )
    threshold = F.sum("count").over(Window.partitionBy("column_name")) * lit(
        Decimal(str(min_share))
    )
    # Each column has at most 1 / min_share hot buckets, which bounds the broadcast size.
    hot_buckets = (
        keys.groupBy("column_name", "bucket")
        .count()
        .withColumn("needed", threshold)
        .filter(col("count") >= col("needed"))
    )
    return (
        keys.join(broadcast(hot_buckets), ["column_name", "bucket"])
        .groupBy("column_name", "key_value", "needed")
        .agg(count("*").alias("estimated_rows"))
        .filter(col("estimated_rows") >= col("needed"))
        .drop("needed")
    )


def flag_possibly_seen_event_ids(
    bronze: DataFrame, seen_ids_filter: BloomFilter
) -> DataFrame:
    """Count rows per incoming event id and flag ids that may be in the Bloom filter of previously seen ids."""
    counts_by_id = (
        bronze.filter(col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(count("*").alias("copies"))
    )
    return seen_ids_filter.probe(counts_by_id, "event_id", "maybe_seen")
