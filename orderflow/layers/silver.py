"""Silver: events that pass the quality rules, typed and priced. The rest go to the quarantine."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_join, current_timestamp

from orderflow.functions.amounts import line_amount
from orderflow.functions.quality import (
    get_failed_rules,
    has_only_null_type_violation,
    is_valid,
)
from orderflow.functions.timestamps import parse_iso_timestamp
from orderflow.operators.dedup import deduplicate_by_key


def filter_valid_events(bronze: DataFrame) -> DataFrame:
    return bronze.filter(is_valid())


def filter_invalid_events(bronze: DataFrame, keep_undecided: bool = True) -> DataFrame:
    """Every event that is not valid, unchanged.

    Without ``keep_undecided``, events whose only fault is a null type are left out, as they are by a
    split on a three-valued condition.
    """
    invalid = bronze.filter(~is_valid())
    return (
        invalid if keep_undecided else invalid.filter(~has_only_null_type_violation())
    )


def with_failure_reasons(invalid: DataFrame) -> DataFrame:
    """Add ``reasons``: the names of the broken rules, joined by commas."""
    return invalid.withColumn("reasons", array_join(get_failed_rules(), ","))


def conform_to_silver(
    events: DataFrame, processed_at: Column | None = None
) -> DataFrame:
    """Give valid events their Silver form. An unreadable time or an overflowing amount becomes null."""
    return events.withColumns(
        {
            "event_timestamp": parse_iso_timestamp("event_timestamp"),
            "line_amount": line_amount(),
            "processing_timestamp": (
                current_timestamp() if processed_at is None else processed_at
            ),
        }
    )


def transform_bronze_to_silver(
    bronze: DataFrame, processed_at: Column | None = None
) -> DataFrame:
    """The Silver rows for some Bronze rows: the first valid copy of each event.

    Validation comes first, so that an invalid copy never displaces a valid one.
    """
    return conform_to_silver(
        deduplicate_by_key(filter_valid_events(bronze), ["event_id"]), processed_at
    )


def filter_new_events(events: DataFrame, *histories: DataFrame) -> DataFrame:
    """The events whose id occurs in none of ``histories``."""
    for history in histories:
        # Made distinct because a skewed right side of an anti join cannot be split.
        events = events.join(
            history.select("event_id").distinct(), "event_id", "left_anti"
        )
    return events
