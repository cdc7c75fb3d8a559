"""Batch jobs that backfill, merge, compact and repair the layers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    lit,
    lower,
    struct,
    trim,
    when,
)

from orderflow.functions.amounts import sum_amounts_or_zero
from orderflow.functions.events import when_event_type
from orderflow.functions.quality import has_only_null_type_violation, is_valid
from orderflow.functions.timestamps import utc_date
from orderflow.layers.gold import summarise_orders
from orderflow.layers.silver import (
    filter_invalid_events,
    transform_bronze_to_silver,
    filter_new_events,
)
from orderflow.operators.dedup import deduplicate_by_key
from orderflow.operators.lookup import lookup_join
from orderflow.schemas import EVENT_SCHEMA, ITEM_ADDED, ORDER_TOTALS_SCHEMA
from orderflow.sources.batch_table import MERGE_RUN_ID, Batch, BatchTable, new_run_id
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import materialize
from orderflow.sources.versioned import TableSpec, VersionedTables


def split_by_quality(bronze: DataFrame, target: Folder) -> DataFrame:
    """Write all rows to the new folder ``target``, partitioned by ``verdict``, in one pass without a shuffle.

    The verdict is ``valid``, ``invalid``, or ``undecided`` if the only violation is a null event type.
    """
    verdict = (
        when(is_valid(), "valid")
        .when(has_only_null_type_violation(), "undecided")
        .otherwise("invalid")
    )
    classified = bronze.withColumn("verdict", verdict)
    classified.write.partitionBy("verdict").parquet(target.uri)
    return target.spark.read.schema(classified.schema).parquet(target.uri)


def backfill_summary(bronze: DataFrame, target: Folder) -> VersionedTables:
    """Recompute all order totals from deduplicated Bronze events.

    The ``summary`` and ``quarantine`` tables under ``target`` are overwritten in a single commit.
    """
    results = VersionedTables(
        target,
        {
            "summary": TableSpec(ORDER_TOTALS_SCHEMA),
            "quarantine": TableSpec(EVENT_SCHEMA),
        },
    )
    results.commit(
        replace={
            "quarantine": filter_invalid_events(bronze),
            "summary": summarise_orders(transform_bronze_to_silver(bronze)),
        }
    )
    return results


def merge_new_events(
    bronze: DataFrame, silver: BatchTable, quarantine: BatchTable
) -> None:
    """Append new valid events to Silver and new invalid rows to the quarantine.

    The merge is insert-only and idempotent for both tables. The Silver job should not run concurrently; it
    detects the merged events afterwards and does not write them again.
    """
    batch = Batch(new_run_id() + MERGE_RUN_ID, 0)
    invalid = filter_invalid_events(bronze).select(*EVENT_SCHEMA.names)
    quarantine.append(
        invalid.exceptAll(quarantine.read().select(*EVENT_SCHEMA.names)), batch
    )
    silver.append(
        filter_new_events(transform_bronze_to_silver(bronze), silver.read()).select(
            *silver.schema.names
        ),
        batch,
    )


def compact_silver(silver: DataFrame, target: Folder) -> DataFrame:
    """Write each event's earliest processed row to a new table partitioned by ``event_date``.

    The rebalance hint produces one file per small partition and splits large partitions across tasks.
    """
    ordering_columns = [
        "processing_timestamp",
        *silver.drop("processing_timestamp").columns,
    ]
    deduplicated = deduplicate_by_key(silver.select(*ordering_columns), ["event_id"])
    compacted = deduplicated.select(
        *silver.columns, utc_date("event_timestamp").alias("event_date")
    )
    compacted.hint("rebalance", "event_date").write.partitionBy("event_date").parquet(
        target.uri
    )
    return target.spark.read.schema(compacted.schema).parquet(target.uri)


def build_compaction_report(silver: DataFrame, compacted: DataFrame) -> DataFrame:
    """Return row counts before and after compaction, and the retained item amount, per event date."""
    before = silver.select(
        utc_date("event_timestamp").alias("event_date"), lit(False).alias("kept")
    )
    after = compacted.select(
        "event_date",
        lit(True).alias("kept"),
        when_event_type(ITEM_ADDED, "line_amount").alias("amount"),
    )
    return (
        before.unionByName(after, allowMissingColumns=True)
        .groupBy("event_date")
        .agg(
            count_if(~col("kept")).alias("rows_before"),
            count_if("kept").alias("rows_after"),
            sum_amounts_or_zero("amount").alias("item_amount"),
        )
    )


def repair_events(quarantined: DataFrame, silver: DataFrame) -> DataFrame:
    """Apply two unambiguous repairs, preserving the input row in ``original``.

    ``event_type`` is trimmed and lowercased. A null ``customer_id`` is filled in if all of the order's Silver
    rows have the same customer.
    """
    orders_missing_customer = (
        quarantined.filter(col("customer_id").isNull()).select("order_id").distinct()
    )
    customer_lookup = (
        silver.groupBy("order_id")
        .agg(
            F.min("customer_id").alias("owner"), F.max("customer_id").alias("greatest")
        )
        .filter(col("owner") == col("greatest"))
        .join(orders_missing_customer, "order_id", "left_semi")
    )
    return (
        lookup_join(
            quarantined.withColumn("original", struct(*EVENT_SCHEMA.names)),
            customer_lookup,
            ["order_id"],
            "left",
        )
        .withColumns(
            {
                "event_type": lower(trim("event_type")),
                "customer_id": coalesce("customer_id", "owner"),
            }
        )
        .select(*EVENT_SCHEMA.names, "original")
    )


def reprocess_quarantine(
    quarantined: DataFrame,
    silver: DataFrame,
    released: BatchTable,
    remaining_folder: Folder,
) -> VersionedTables:
    """Repair quarantined events and idempotently append the valid ones missing from Silver to ``released``.

    ``released`` uses the event schema, so the Silver job can read it as a stream. Rows that are still invalid
    overwrite the ``quarantine`` table under ``remaining_folder`` with their original values.
    """
    repaired = materialize(repair_events(quarantined, silver))
    valid = deduplicate_by_key(
        repaired.filter(is_valid()).drop("original"), ["event_id"]
    )
    released.append(
        filter_new_events(valid, silver, released.read()), Batch(new_run_id(), 0)
    )
    still_invalid = VersionedTables(
        remaining_folder, {"quarantine": TableSpec(EVENT_SCHEMA)}
    )
    still_invalid.commit(
        replace={"quarantine": filter_invalid_events(repaired).select("original.*")}
    )
    return still_invalid
