"""Stateful event deduplication across the entire history of a stream.

Spark's streaming ``dropDuplicates`` keeps an arbitrary row within a micro-batch and shuffles all duplicates
of an id to one task. Here the state is only a few aggregates per id, which benefit from partial aggregation
before the shuffle. An id is new if all of its occurrences so far are in the current micro-batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

HISTORY_COLUMN = "_so_far"


def with_history(
    stream_df: DataFrame, *state_aggs: Column, tracked: Column | None = None
) -> DataFrame:
    """Add one summary row to each micro-batch for every event id among its ``tracked`` rows.

    A summary holds the id's row count (``copies``) and ``state_aggs`` across all micro-batches. Write the result
    in update mode, and process each micro-batch with ``drop_summary_rows`` and ``deduplicate_with_history``.
    """
    tracked_df = stream_df if tracked is None else stream_df.filter(tracked)
    summary_df = tracked_df.groupBy("event_id").agg(
        struct(count("*").alias("copies"), *state_aggs).alias(HISTORY_COLUMN)
    )
    return stream_df.unionByName(summary_df, allowMissingColumns=True)


def drop_summary_rows(batch_df: DataFrame) -> DataFrame:
    """Return the original micro-batch without the summary rows."""
    return batch_df.filter(col(HISTORY_COLUMN).isNull()).drop(HISTORY_COLUMN)


def deduplicate_with_history(
    batch_df: DataFrame, *extra_aggs: Column, tracked: Column | None = None
) -> DataFrame:
    """Return the first row per tracked event id in the micro-batch, with its summary and an ``is_new`` flag.

    ``is_new`` is true if no earlier batch contained the id. Rows are ordered by all columns, left to right.
    ``extra_aggs`` are additional aggregates to compute per id.
    """
    is_event = col(HISTORY_COLUMN).isNull()
    tracked_df = batch_df if tracked is None else batch_df.filter(~is_event | tracked)
    deduped_df = tracked_df.groupBy("event_id").agg(
        F.min(
            when(is_event, struct(*batch_df.drop("event_id", HISTORY_COLUMN).columns))
        ).alias("first"),
        F.max(HISTORY_COLUMN).alias(HISTORY_COLUMN),
        (count_if(is_event) == F.max(HISTORY_COLUMN)["copies"]).alias("is_new"),
        *extra_aggs,
    )
    return deduped_df.select("*", "first.*").drop("first")
