"""Audits of raw topic messages: dead letters, schema drift, offset gaps and volume anomalies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    explode,
    expr,
    get,
    lag,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    when,
)
from pyspark.sql.types import StructType

from orderflow.functions.json import (
    try_cast_field,
    is_json,
    explode_key_types,
    with_raw_fields,
)
from orderflow.functions.timestamps import HOUR, to_period_index, period_start
from orderflow.operators.series import fill_gaps
from orderflow.schemas import EVENT_SCHEMA, STRING

OFFSETS_PER_BLOCK = 2**16
BASELINE_DAYS = 7
MIN_BASELINE = 5
OUTAGE_FACTOR = 4
BURST_FACTOR = 3


def dead_letters(messages: DataFrame, schema: StructType = EVENT_SCHEMA) -> DataFrame:
    """Return messages that cannot be fully parsed, with their original bytes and the first failure ``reason``."""
    value = col("msg_value")
    reason = when(value.isNull() | (length(value) == 0), "no_value").when(
        col("sent").isNull(), when(is_json(value), "not_object").otherwise("malformed")
    )
    for field in schema:
        if field.dataType != STRING:
            raw_field = col("sent")[field.name]
            reason = reason.when(
                raw_field.isNotNull()
                & try_cast_field(raw_field, field.dataType).isNull(),
                f"bad_{field.name}",
            )
    # Use explode to drop valid rows: a filter would be pushed below the JSON parsing and repeat it in every branch.
    exploded_reason = explode(array_compact(array(reason)))
    return with_raw_fields(messages, value, schema).select(
        *messages.columns, exploded_reason.alias("reason")
    )


def detect_schema_drift(
    messages: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Report each observed top-level key and JSON type, when it was seen and whether ``schema`` allows it."""
    status = lit("unknown_field")
    for field in schema:
        allowed_types = [
            "string" if field.dataType == STRING else "number",
            *(["null"] if field.nullable else []),
        ]
        field_status = when(col("json_type").isin(allowed_types), "ok").otherwise(
            "wrong_type"
        )
        status = when(col("field_name") == field.name, field_status).otherwise(status)
    return (
        explode_key_types(messages, col("msg_value"))
        .groupBy(col("key").alias("field_name"), "json_type")
        .agg(
            F.count("*").alias("message_count"),
            F.min("msg_time").alias("first_seen"),
            F.max("msg_time").alias("last_seen"),
        )
        .withColumn("status", status)
    )


def find_offset_gaps(
    messages: DataFrame, offsets_per_block: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Find offset gaps in each partition, with the timestamps of the messages before and after each gap.

    A topic has few partitions, so each is split into offset blocks for parallelism. Gaps are detected within
    each block and then between blocks, using one summary row per block.
    """
    message = struct("msg_offset", "msg_time")
    block = expr(f"msg_offset div {offsets_per_block}")
    message_ranges = messages.select(
        "msg_partition",
        block.alias("block"),
        message.alias("first"),
        message.alias("last"),
    )
    block_ranges = message_ranges.groupBy("msg_partition", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    )
    return _find_gaps_between_ranges(
        message_ranges, "msg_partition", "block"
    ).unionByName(_find_gaps_between_ranges(block_ranges, "msg_partition"))


def _find_gaps_between_ranges(ranges: DataFrame, *partition_cols: str) -> DataFrame:
    previous_message = lag("last").over(
        Window.partitionBy(*partition_cols).orderBy("first.msg_offset")
    )
    lower = col("before.msg_offset")
    upper = col("first.msg_offset")
    return (
        ranges.withColumn("before", previous_message)
        .filter(upper > lower + 1)
        .select(
            "msg_partition",
            (lower + 1).alias("first_missing"),
            (upper - 1).alias("last_missing"),
            (upper - lower - 1).alias("missing_count"),
            col("before.msg_time").alias("time_before"),
            col("first.msg_time").alias("time_after"),
        )
    )


def detect_volume_anomalies(messages: DataFrame) -> DataFrame:
    """Compare each hour's message count with the median for the same hour on the preceding days.

    Hours without messages are included so that outages are detected.
    """
    hourly_counts = messages.groupBy(
        to_period_index("msg_time", HOUR).alias("hour")
    ).agg(F.count("*").alias("message_count"))
    baseline_window = (
        Window.partitionBy(pmod("hour", lit(24)))
        .orderBy("hour")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    previous_counts = col("earlier")
    count = col("message_count")
    baseline = col("baseline")
    status = (
        when(baseline.isNull() | (baseline < MIN_BASELINE), "unknown")
        .when(count * OUTAGE_FACTOR < baseline, "low")
        .when(count > baseline * BURST_FACTOR, "high")
        .otherwise("normal")
    )
    return (
        fill_gaps(hourly_counts, "hour")
        .withColumn("earlier", sort_array(collect_list(count).over(baseline_window)))
        .withColumn(
            "baseline",
            when(
                size(previous_counts) == BASELINE_DAYS,
                get(previous_counts, BASELINE_DAYS // 2),
            ),
        )
        .select(
            period_start(col("hour"), HOUR).alias("hour_start"),
            count,
            baseline,
            status.alias("status"),
        )
    )
