"""Column expressions based on event type."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from orderflow.schemas import ITEM_ADDED


def has_type(*event_types: str) -> Column:
    return col("event_type").isin(*event_types)


def is_item_event(*required_columns: str) -> Column:
    """Return whether the event is an item-added event with no nulls in ``required_columns``."""
    condition = col("event_type") == ITEM_ADDED
    for column in required_columns:
        condition &= col(column).isNotNull()
    return condition


def when_event_type(event_type: str, column: str) -> Column:
    """Return ``column`` for events of ``event_type`` and null otherwise, for conditional aggregation."""
    return when(col("event_type") == event_type, col(column))
