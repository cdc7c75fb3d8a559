"""Deterministic deduplication.

These operators use aggregations rather than window functions. Partial aggregation removes each task's
duplicates before the shuffle, so a heavily duplicated key costs no more than any other.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by, struct, when


def deduplicate_by_key(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by all columns from left to right with nulls first.

    Unlike ``dropDuplicates``, this picks the same row when a task is retried. Null keys are treated as equal.
    """
    value_columns = [column for column in df.columns if column not in key_columns]
    first_rows = df.groupBy(*key_columns).agg(
        F.min(struct(*value_columns)).alias("first")
    )
    return first_rows.select(*key_columns, "first.*").select(*df.columns)


def deduplicate_events(
    silver: DataFrame, *columns: str, where: Column | None = None
) -> DataFrame:
    """Keep each event's earliest processed Silver row, then filter by ``where`` and select ``columns``.

    The filter cannot run before deduplication, or a later duplicate could replace an earlier row that fails
    it. Rows that fail the filter are still shuffled, but carry only their ID and timestamp.
    """
    payload = struct(*(column for column in columns if column != "event_id"))
    if where is not None:
        payload = when(where, payload)
    earliest_events = (
        silver.select("event_id", "processing_timestamp", payload.alias("event"))
        .groupBy("event_id")
        .agg(min_by("event", "processing_timestamp").alias("event"))
    )
    return (
        earliest_events.filter(col("event").isNotNull())
        .select("event_id", "event.*")
        .select(*columns)
    )
