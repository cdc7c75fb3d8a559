from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, current_timestamp, lit

from orderflow.layers import maintenance
from orderflow.layers.gold import summarise_orders
from orderflow.layers.inspection import (
    CopyMismatchError,
    check_schema,
    copy_and_verify,
    inspect_layer,
    verify_copy,
)
from orderflow.layers.silver import (
    filter_invalid_events,
    transform_bronze_to_silver,
    filter_valid_events,
    with_failure_reasons,
)
from orderflow.schemas import (
    EVENT_SCHEMA,
    ORDER_CREATED,
    PAYMENT_COMPLETED,
    SILVER_SCHEMA,
)
from orderflow.sources.batch_table import Batch, BatchTable
from orderflow.streaming import jobs
from tests.rows import BASE_TIME, at, make_event, silver_event, table, values


def test_validation_splits_events_and_reports_failure_reasons(spark):
    events = table(
        spark,
        EVENT_SCHEMA,
        make_event("sound"),
        make_event("blank", order_id="", event_timestamp=""),
        make_event(
            "payment", event_type=PAYMENT_COMPLETED, product_id=None, quantity=-1
        ),
        make_event("negative", quantity=-1, unit_price=Decimal(0)),
        make_event("untyped", event_type=None, quantity=None),
        make_event(None, event_type="ORDER_CREATED", customer_id=None),
    )
    assert values(filter_valid_events(events), "event_id") == [
        "blank",
        "payment",
        "sound",
    ]
    assert values(
        with_failure_reasons(filter_invalid_events(events)), "event_id", "reasons"
    ) == [
        (None, "missing_event_id,bad_event_type,missing_customer_id"),
        ("negative", "bad_quantity,bad_unit_price"),
        ("untyped", "bad_event_type"),
    ]
    assert values(filter_invalid_events(events, keep_undecided=False), "event_id") == [
        None,
        "negative",
    ]


def test_silver_keeps_first_valid_duplicate_and_nulls_overflowing_amount(spark):
    duplicates = [
        make_event(quantity=-1),
        make_event(quantity=5),
        make_event(quantity=2),
    ]
    overflow_event = make_event("big", quantity=2**31 - 1, unit_price=Decimal(100))
    silver = transform_bronze_to_silver(
        table(spark, EVENT_SCHEMA, *duplicates, overflow_event),
        processed_at=lit(BASE_TIME),
    )
    assert values(silver, "event_id", "line_amount", "processing_timestamp") == [
        ("big", None, BASE_TIME),
        ("e1", Decimal("8.50"), BASE_TIME),
    ]


def test_timestamp_parsing_accepts_only_iso_8601_and_defaults_to_utc(spark):
    expected_timestamp = datetime(2025, 3, 9, 2, 30, tzinfo=UTC)
    standard_inputs = [
        "2025-03-09T02:30:00",
        " 2025-03-09 02:30:00.0000001Z ",
        "2025-03-09T08:00:00+05:30",
    ]
    variant_inputs = [
        "2025-03-09T02:30",
        "2025-03-09T04:30+0200",
        "2025-03-08T19:30:00-07",
    ]
    variant_inputs += [
        "2025-03-09T02:30:00,000Z",
        "20250309T023000Z",
        "20250309T0230",
        "2025-03-09T08+05:30",
    ]
    invalid_inputs = [
        "",
        "n/a",
        "12:30",
        "2025",
        "09/03/2025 02:30",
        "1741487400000",
        "2025-02-30T00:00:00Z",
    ]
    expected = dict.fromkeys(
        standard_inputs + variant_inputs, expected_timestamp
    ) | dict.fromkeys(invalid_inputs)
    expected |= {
        "2025-03-03": BASE_TIME,
        "2025-03-03T02": at(hours=2),
        "2025-03-03T00:00:00,25": at(seconds=0.25),
    }
    events = table(
        spark,
        EVENT_SCHEMA,
        *(make_event(text, event_timestamp=text) for text in expected)
    )
    assert (
        dict(values(transform_bronze_to_silver(events), "event_id", "event_timestamp"))
        == expected
    )


def test_summary_aggregates_only_item_events(spark):
    events = table(
        spark,
        SILVER_SCHEMA,
        silver_event(),
        silver_event("e2", quantity=1, line_amount=None),
        silver_event("e3", event_type=PAYMENT_COMPLETED),
        silver_event("e4", event_type=ORDER_CREATED, order_id="empty"),
    )
    assert values(summarise_orders(events)) == [("o1", "c1", 4, Decimal("12.75"))]


def test_backfill_overwrites_previous_results(spark, folder):
    maintenance.backfill_summary(
        table(
            spark,
            EVENT_SCHEMA,
            make_event(order_id="old"),
            make_event("bad", quantity=0),
        ),
        folder,
    )
    results = maintenance.backfill_summary(
        table(spark, EVENT_SCHEMA, make_event(), make_event(), make_event(None)), folder
    )
    assert values(results.read("summary"), "order_id", "total_items") == [("o1", 3)]
    assert values(results.read("quarantine"), "event_id") == [None]


def test_merge_is_idempotent_for_silver_and_quarantine(spark, lakehouse):
    bronze = table(
        spark,
        EVENT_SCHEMA,
        make_event(),
        make_event(None),
        make_event(None),
        dict.fromkeys(EVENT_SCHEMA.names),
    )
    for _ in range(2):
        maintenance.merge_new_events(bronze, lakehouse.silver, lakehouse.quarantine)
    assert values(lakehouse.read("silver"), "event_id") == ["e1"]
    assert values(lakehouse.read("quarantine"), "order_id") == [None, "o1", "o1"]


def test_quarantine_reprocessing_releases_repaired_event_to_silver_once(
    spark, folder, lakehouse
):
    unrepairable_event = make_event(
        "hopeless", event_type=" Nonsense ", customer_id=None
    )
    quarantined = table(
        spark,
        EVENT_SCHEMA,
        make_event("e2", event_type=" ORDER_CREATED", customer_id=None),
        unrepairable_event,
    )
    silver = table(spark, SILVER_SCHEMA, silver_event())
    released = BatchTable(folder / "released", EVENT_SCHEMA)
    for _ in range(2):
        remaining = maintenance.reprocess_quarantine(
            quarantined, silver, released, folder / "remaining"
        )
    assert values(released.read(), "event_id") == ["e2"]
    assert values(remaining.read("quarantine")) == [tuple(unrepairable_event.values())]
    checkpoint = lakehouse.checkpoint("released")
    jobs.start_silver(
        released.read_stream(), lakehouse.silver, lakehouse.quarantine, checkpoint
    ).awaitTermination()
    assert values(lakehouse.read("silver"), "event_type", "customer_id") == [
        (ORDER_CREATED, "c1")
    ]


def test_compaction_deduplicates_and_writes_one_file_per_small_date_partition(
    spark, folder
):
    unique_events = [
        silver_event(),
        silver_event("e2"),
        silver_event("e3", event_timestamp=None),
    ]
    later_duplicate = silver_event(quantity=1, processing_timestamp=at(hours=1))
    compacted = maintenance.compact_silver(
        table(spark, SILVER_SCHEMA, later_duplicate, *unique_events).repartition(4),
        folder,
    )
    assert values(compacted, *SILVER_SCHEMA.names) == values(
        table(spark, SILVER_SCHEMA, *unique_events)
    )
    assert len(list(Path(folder.uri).glob("*/*.parquet"))) == 2


def test_inspection_reports_row_count_types_and_twenty_untruncated_rows(spark):
    report = inspect_layer(
        "bronze", table(spark, EVENT_SCHEMA, *[make_event(product_id="p" * 500)] * 25)
    )
    assert (report.row_count, len(report.preview), report.column_types["quantity"]) == (
        25,
        20,
        "int",
    )
    assert "p" * 500 in str(report)


def test_schema_check_detects_drift_in_stored_files(spark, lakehouse):
    df = table(spark, SILVER_SCHEMA, silver_event()).withColumnRenamed(
        "product_id", "sku"
    )
    drifted = df.withColumn("quantity", col("quantity").cast("long"))
    BatchTable(lakehouse.silver.folder, drifted.schema).append(drifted, Batch("run", 0))
    mismatches = check_schema("silver", lakehouse.read_as_stored("silver")).filter(
        "status != 'ok'"
    )
    assert values(mismatches.drop("layer")) == [
        ("product_id", None, "string", "missing", 0),
        ("quantity", "bigint", "int", "retyped", 1),
        ("sku", "string", None, "undeclared", 1),
    ]
    assert set(
        values(
            check_schema("quarantine", lakehouse.read_as_stored("quarantine")), "status"
        )
    ) == {"ok"}


def test_copy_overwrites_existing_data_only_when_replace_is_set(spark, folder):
    df = table(
        spark,
        SILVER_SCHEMA,
        silver_event(),
        silver_event(),
        silver_event("", product_id=None),
    )
    copy_and_verify(spark.range(3), folder)
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        copy_and_verify(df, folder)
    assert values(copy_and_verify(df, folder, replace=True)) == values(df)


def test_copy_can_overwrite_its_source_and_keeps_backup(spark, folder):
    original = copy_and_verify(spark.range(3), folder / "copy")
    assert values(
        copy_and_verify(original.filter("id > 0"), folder / "copy", replace=True)
    ) == values(spark.range(1, 3))
    _, backup_name = folder.names()
    assert values(spark.read.parquet((folder / backup_name).uri)) == values(
        spark.range(3)
    )


def test_failed_copy_verification_preserves_existing_data(spark, folder):
    copy_and_verify(spark.range(3), folder / "copy")
    nondeterministic_df = spark.range(1).select(current_timestamp().alias("read_at"))
    with pytest.raises(CopyMismatchError):
        copy_and_verify(nondeterministic_df, folder / "copy", replace=True)
    assert values(spark.read.parquet((folder / "copy").uri)) == values(spark.range(3))


def test_verify_copy_rejects_row_or_type_mismatches(spark):
    df = table(
        spark, EVENT_SCHEMA, make_event(product_id=None), make_event(product_id=None)
    )
    swapped = df.withColumns(
        {"customer_id": col("product_id"), "product_id": col("customer_id")}
    )
    retyped = df.withColumn("quantity", col("quantity").cast("long"))
    for mismatched_copy in (df.distinct(), df.fillna(""), swapped, retyped):
        with pytest.raises(CopyMismatchError):
            verify_copy(df, mismatched_copy)
