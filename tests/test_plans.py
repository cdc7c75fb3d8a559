"""Test plan results against reference SQL and check the structure of the physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from orderflow.layers.events import build_order_events
from orderflow.plans.catalog import discover_plans
from orderflow.plans.statements import load_statement
from orderflow.sources.folder import Folder
from orderflow.sources.tables import read_table, table_path
from orderflow.sources.topics import ArchivedTopic
from orderflow.streaming.replay import Replay
from tests.comparison import assert_matches_sql, connect
from tests.rows import values

PLANS = discover_plans()
DAILY_JOBS = [
    "order_event_replay",
    "bronze_ingest_stream",
    "silver_refine_stream",
    "order_summary",
    "warehouse_incremental_load",
]
MESSAGE_TOTALS_SQL = load_statement("shared/message_totals")
_STREAMING_PLAN_KEYWORDS = (
    "stream",
    "restart",
    "evolution",
    "end_to_end",
    "checkpoint_reset",
)
BATCH_PLANS = [
    name
    for name in PLANS
    if not any(keyword in name for keyword in _STREAMING_PLAN_KEYWORDS)
]


def collect_failures(check, plan_names: list[str]) -> dict[str, BaseException]:
    """Return check failures by plan name. Checks run concurrently because each leaves most cores idle."""
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(check, name) for name in plan_names}
    return {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }


def test_backfill_and_duplicate_audit_scan_their_large_table_once(
    spark, awkward, as_if_large, capsys
):
    build_order_events(
        *(read_table(spark, awkward, name) for name in ("orders", "lineitem"))
    ).explain("formatted")
    PLANS["duplicate_event_audit"](spark, awkward).explain("formatted")
    scans = [
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("ReadSchema")
    ]
    assert [
        sum(column in scan for scan in scans) for column in ("l_orderkey", "event_id")
    ] == [1, 1]


def test_anomaly_scores_scan_silver_only_for_events_and_prices(
    spark, awkward, as_if_large, monkeypatch
):
    def write_spy(
        writer, *args, original_write=DataFrameWriter.parquet, **options
    ) -> None:
        scan_counts.append(
            writer._df._jdf.queryExecution()
            .optimizedPlan()
            .toString()
            .count("Relation [event_id")
        )
        original_write(writer, *args, **options)

    scan_counts = []
    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    result = PLANS["order_anomaly_scores"](spark, awkward)
    assert sum(scan_counts) == 2 and not any(
        "silver_events" in file for file in result.inputFiles()
    )


def assert_totals_match_messages(totals, data_dir: str) -> None:
    """Assert that order totals match the reference SQL over the raw messages.

    An order with multiple customers takes one from its latest batch, so any of its customers is accepted.
    """
    totals_sql = (
        f"SELECT * EXCLUDE (customer_id, customers) FROM ({MESSAGE_TOTALS_SQL})"
    )
    assert assert_matches_sql(totals.drop("customer_id"), totals_sql, data_dir) > 0
    with connect(data_dir) as connection:
        allowed_pairs = connection.sql(
            f"SELECT order_id, unnest(customers) FROM ({MESSAGE_TOTALS_SQL})"
        ).fetchall()
    assert set(values(totals, "order_id", "customer_id")) <= set(allowed_pairs)


def test_end_to_end_pipeline_totals_match_messages(spark, awkward, samples):
    for data_dir in (awkward, str(samples / "sf0.001")):
        assert_totals_match_messages(
            PLANS["medallion_end_to_end"](spark, data_dir), data_dir
        )


def test_pipeline_selects_min_customer_id_within_single_micro_batch(
    spark, awkward, lakehouse
):
    lakehouse.catch_up(
        ArchivedTopic(Folder(spark, table_path(awkward, "order_messages")))
    )
    assert_matches_sql(
        lakehouse.read("totals"),
        f"SELECT * EXCLUDE (customers) FROM ({MESSAGE_TOTALS_SQL})",
        awkward,
    )


def test_totals_are_independent_of_micro_batch_boundaries(spark, awkward, lakehouse):
    newest_first = read_table(spark, awkward, "order_messages").selectExpr(
        "*", "-unix_micros(msg_time) AS age"
    )
    replay = Replay.in_order(newest_first, "age", deliveries=2)
    while replay.remaining:
        replay.deliver()
        assert lakehouse.catch_up(ArchivedTopic(replay.arrived)) == 1
    assert not lakehouse.read("corrections").isEmpty()
    assert_totals_match_messages(lakehouse.read("totals"), awkward)


def test_order_summary_pushes_down_filter_prunes_columns_and_shuffles_once(
    spark, awkward, capsys
):
    PLANS["order_summary"](spark, awkward).explain("formatted")
    physical_plan = capsys.readouterr().out
    assert "EqualTo(event_type,order_item_added)" in physical_plan
    assert "event_id" not in physical_plan
    assert physical_plan.count("hashpartitioning") == 1


def test_top_rows_are_limited_before_the_shuffle(spark, awkward, capsys):
    PLANS["quarantine_review_sample"](spark, awkward).explain()
    assert "row_number(), 25, Partial" in capsys.readouterr().out
