import re
from decimal import Decimal

import pytest

from orderflow.cli import main
from orderflow.plans.recovery import DrillFailure, FailsAtLedger
from orderflow.schemas import LONG, ORDER_TOTALS_SCHEMA, STRING, build_schema
from orderflow.sources import bucketed
from orderflow.sources.batch_table import Batch
from orderflow.sources.tables import create_local_df
from orderflow.sources.versioned import VersionedTables
from orderflow.warehouse.loader import (
    TABLE_SPECS,
    Warehouse,
    export_totals,
    read_gold_files,
)
from tests.rows import table, values

ONE = Decimal(1)


@pytest.fixture
def warehouse(folder):
    return Warehouse.at(folder / "warehouse")


@pytest.fixture
def gold(spark):
    defaults = {
        "order_id": "o1",
        "customer_id": "c1",
        "total_items": 1,
        "total_amount": ONE,
        "file_path": "a.parquet",
    }
    schema = build_schema(ORDER_TOTALS_SCHEMA, batch_id=LONG, file_path=STRING)
    return lambda *rows: table(
        spark, schema, *({"batch_id": 0} | defaults | row for row in rows)
    )


def test_load_with_only_temporary_files_creates_empty_tables(warehouse, gold):
    assert warehouse.load(gold({"file_path": "a.parquet.tmp"})) == 0
    assert values(warehouse.totals()) == values(warehouse.ledger()) == []
    assert warehouse.tables.written("totals") and warehouse.tables.written("ledger")


def test_incremental_loads_match_bulk_load(folder, warehouse, gold):
    rows = [
        {},
        {"order_id": "o2"},
        {"batch_id": 1, "total_amount": None},
        {"batch_id": 2, "customer_id": "c2"},
        {"batch_id": 2, "order_id": "o2", "total_amount": None},
        {"batch_id": 2, "order_id": "o2"},
    ]
    assert [warehouse.load(gold(*rows[:count])) for count in (2, 3, 6, 6)] == [
        1,
        1,
        1,
        0,
    ]
    bulk_warehouse = Warehouse.at(folder / "together")
    assert bulk_warehouse.load(gold(*rows)) == 3
    assert (
        values(warehouse.totals())
        == values(bulk_warehouse.totals())
        == [("o1", "c2", 3, None), ("o2", "c1", 3, 2)]
    )
    assert values(warehouse.ledger(), "batch_id") == [0, 1, 2]


def test_incremental_loads_match_bulk_load_across_compactions(
    spark, folder, warehouse, gold, monkeypatch
):
    monkeypatch.setattr(bucketed, "BYTES_PER_BUCKET", 30_000)
    initial_totals = (
        spark.range(1000)
        .selectExpr("'o' || id", "md5('' || id)", "1", "1")
        .toDF(*ORDER_TOTALS_SCHEMA.names)
    )
    batches = [
        [{"batch_id": batch_id, "order_id": f"o{i}"} for i in (1, 999 + batch_id)]
        for batch_id in range(7)
    ]
    batches[3].append({"batch_id": 3, "order_id": "o2", "total_amount": None})
    batches[5] += [
        {"batch_id": 5, "order_id": f"o{i}", "customer_id": str(7**i)[-30:]}
        for i in range(900)
    ]
    incremental_warehouse = Warehouse(
        VersionedTables(folder / "stepwise", TABLE_SPECS, max_deltas=2)
    )
    for target, loads in (
        (incremental_warehouse, batches),
        (warehouse, [sum(batches, [])]),
    ):
        target.restore(totals=initial_totals)
        for rows in loads:
            target.load(gold(*rows))
    version_types = [
        uri.rpartition(".")[2]
        for _, uri in incremental_warehouse.tables.written("totals")
    ]
    assert version_types == [
        "full",
        "delta",
        "delta",
        "folded",
        "delta",
        "folded",
        "delta",
        "full",
    ]
    assert values(incremental_warehouse.totals()) == values(warehouse.totals())


def test_base_totals_are_not_scanned_on_load_or_shuffled_on_read(
    warehouse, gold, monkeypatch, as_if_large
):
    warehouse.restore(totals=gold({}, {"order_id": "o2"}))
    with monkeypatch.context() as patch:
        patch.delattr("orderflow.sources.versioned.read_bucketed")
        warehouse.load(gold({}))
    plan = warehouse.totals()._jdf.queryExecution().executedPlan().toString()
    assert re.findall("Exchange|Bucketed: true", plan) == ["Bucketed: true", "Exchange"]


def test_small_table_with_overestimated_size_uses_one_bucket(spark):
    assert (
        bucketed.choose_buckets_for_rows(
            spark.range(10**5).join(spark.range(10**5), "id")
        )
        == 1
    )


def test_sql_catalog_exposes_only_committed_loads(spark, folder, warehouse, gold):
    def query_totals_and_ledger() -> tuple:
        session = spark.newSession()
        totals = session.sql("SELECT total_items FROM shop.order_summary")
        return values(totals), values(
            session.sql("SELECT batch_id FROM shop.order_summary_processed_batches")
        )

    for _ in range(2):
        warehouse.name_in_sql("shop")
    assert query_totals_and_ledger() == ([], [])
    for batch_id in (0, 1):
        Warehouse.at(warehouse.tables.folder).load(gold({"batch_id": batch_id}))
    with pytest.raises(DrillFailure):
        Warehouse(FailsAtLedger(warehouse.tables.folder, TABLE_SPECS)).load(
            gold({"batch_id": 2})
        )
    assert query_totals_and_ledger() == ([2], [0, 1])


def test_failed_load_leaves_totals_and_ledger_unchanged(warehouse, gold):
    warehouse.load(gold({}))
    with pytest.raises(DrillFailure):
        Warehouse(FailsAtLedger(warehouse.tables.folder, TABLE_SPECS)).load(
            gold({"batch_id": 1})
        )
    assert (
        values(warehouse.totals(), "total_items"),
        values(warehouse.ledger(), "batch_id"),
    ) == ([1], [0])
    warehouse.load(gold({"batch_id": 1}))
    assert (
        values(warehouse.totals(), "total_items"),
        values(warehouse.ledger(), "batch_id"),
    ) == ([2], [0, 1])


def test_rebuild_overwrites_tables_and_marks_batches_as_loaded(warehouse, gold):
    warehouse.load(gold({"batch_id": 9, "order_id": "gone"}))
    duplicated_batch = gold({}, {"file_path": "b.parquet"})
    warehouse.rebuild(duplicated_batch)
    assert warehouse.load(duplicated_batch) == 0
    assert (values(warehouse.totals()), values(warehouse.ledger(), "batch_id")) == (
        [("o1", "c1", 1, ONE)],
        [0],
    )


def test_stage_overwrites_staging_table_and_requires_batch_id(warehouse, gold):
    warehouse.stage(gold({}))
    assert values(warehouse.stage(gold({"file_path": "b.parquet"})), "file_path") == [
        "b.parquet"
    ]
    with pytest.raises(Exception, match="no batch_id in a.parquet"):
        warehouse.stage(gold({"batch_id": None}))


def test_load_from_plain_gold_folder_skips_uncommitted_files(folder, warehouse, gold):
    assert warehouse.load(read_gold_files(folder / "_gold")) == 0
    for subdir in ("done", "done/_temporary/0", "_staging"):
        gold({}).drop("file_path").write.parquet((folder / "_gold" / subdir).uri)
    assert warehouse.load(read_gold_files(folder / "_gold")) == 1
    [path] = values(warehouse.tables.read("staging"), "file_path")
    assert path.startswith("done/part-")


def test_interrupted_gold_cleanup_does_not_lose_or_duplicate_data(
    folder, lakehouse, gold, monkeypatch
):
    def run_cli(*args: str) -> None:
        main([*args, "--root", folder.uri])

    gold({}, {"file_path": "a.parquet.tmp"}).write.parquet((folder / "foreign").uri)
    run_cli("import_gold", (folder / "foreign").uri)
    for batch_id in range(4):
        lakehouse.gold.append(gold({"batch_id": batch_id}), Batch("run", batch_id))
        if batch_id == 1:
            run_cli("load")
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(VersionedTables, "_marker")
        run_cli("clean_gold")
    for _ in range(2):
        run_cli("clean_gold")
    assert [batch.batch_id for batch in lakehouse.gold.batches()] == [2, 3]
    assert values(lakehouse.gold_files.gold()) == []
    assert values(lakehouse.gold_files.archive(), "file_path") == ["a.parquet"]
    for command in ("load", "rebuild"):
        run_cli(command)
        assert values(lakehouse.read("totals"), "total_items") == [5]


def test_export_totals_sorts_in_code_point_order(spark, as_if_large):
    order_ids = ["", "ORD-10", "ORD-9", "ord-1", "Ａ", "\U0001f600"]
    totals = create_local_df(
        spark,
        [(order_id, "c1", 1, None) for order_id in reversed(order_ids)],
        ORDER_TOTALS_SCHEMA,
    )
    assert [
        (row.row_no, row.order_id) for row in export_totals(totals).collect()
    ] == list(enumerate(order_ids, 1))


def test_export_totals_orders_large_input_with_one_shuffle_and_one_sort(
    spark, as_if_large
):
    exported = export_totals(
        spark.range(3000)
        .selectExpr("'o' || id", "'c'", "1", "1")
        .toDF(*ORDER_TOTALS_SCHEMA.names)
    )
    plan = exported._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange|Sort\b", plan) == ["Sort", "Exchange"]
    expected = list(enumerate(sorted(f"o{i}" for i in range(3000)), 1))
    assert [(row.row_no, row.order_id) for row in exported.collect()] == expected
