"""Signed corrections for events whose earliest version arrived after a later, different one had been stored.

Stored Silver rows are immutable. A correction is a pair of rows in the Silver format: a reversal, which negates
the previously counted version's quantity and amount, and the version that replaces it.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from orderflow.functions.events import is_item_event
from orderflow.schemas import CORRECTION_SCHEMA, TYPED_EVENT_SCHEMA
from orderflow.sources.scratch import materialize, release


def build_corrections(
    earlier_versions_df: DataFrame, stored_df: DataFrame
) -> DataFrame:
    """Return a scratch table of corrections that replace stored events with those in ``earlier_versions_df``.

    ``stored_df`` contains Silver and all previous corrections. Each earlier version carries the ``first_seen``
    time of its event ID, so the lookup only covers rows processed since the earliest of those times.
    """
    min_first_seen = timestamp_micros(
        lit(earlier_versions_df.agg(F.min(unix_micros("first_seen"))).first()[0])
    )
    event_struct = struct(*TYPED_EVENT_SCHEMA.names)
    replacements_df = earlier_versions_df.select(
        "event_id", event_struct.alias("new"), col("processing_timestamp").alias("now")
    )
    changes_df = materialize(
        stored_df.filter(
            (col("processing_timestamp") >= min_first_seen)
            & ~col("is_reversal").eqNullSafe(True)
        )
        .join(replacements_df, "event_id")
        .groupBy("new", "now")
        .agg(max_by(event_struct, "processing_timestamp").alias("old"))
        .filter("old != new")
    )
    processing_timestamp = col("now").alias("processing_timestamp")
    negated_columns = {
        "quantity": -col("quantity").cast("long"),
        "line_amount": -col("line_amount"),
    }
    reversals_df = changes_df.select(
        "old.*", processing_timestamp, lit(True).alias("is_reversal")
    ).withColumns(negated_columns)
    adjustments_df = reversals_df.unionByName(
        changes_df.select(
            "new.*", processing_timestamp, lit(False).alias("is_reversal")
        )
    )

    key_changed_condition = "old.order_id != new.order_id OR old.customer_id != new.customer_id OR old.event_type != new.event_type"
    affected_orders_df = (
        changes_df.filter(key_changed_condition).select("old.order_id").distinct()
    )
    if not affected_orders_df.isEmpty():
        adjustments_df = _reassign_reversal_customers(
            adjustments_df, stored_df, affected_orders_df
        )
    corrections_df = materialize(
        adjustments_df.select(
            *(col(field.name).try_cast(field.dataType) for field in CORRECTION_SCHEMA)
        )
    )
    release(changes_df)
    return corrections_df


def _reassign_reversal_customers(
    adjustments_df: DataFrame, stored_df: DataFrame, affected_orders_df: DataFrame
) -> DataFrame:
    """Assign each affected order's reversals to the lowest customer ID that still has items in it, if any.

    A correction may remove the only item of the customer that the order is currently attributed to.
    """
    remaining_customers_df = (
        stored_df.unionByName(adjustments_df)
        .filter(is_item_event())
        .join(affected_orders_df, "order_id", "left_semi")
        .groupBy("order_id", "customer_id")
        .agg(F.sum("quantity").alias("units"))
        .filter("units > 0")
        .groupBy("order_id")
        .agg(F.min("customer_id").alias("remaining"))
    )
    customer_id = coalesce(when(col("is_reversal"), col("remaining")), "customer_id")
    return adjustments_df.join(remaining_customers_df, "order_id", "left").withColumn(
        "customer_id", customer_id
    )
