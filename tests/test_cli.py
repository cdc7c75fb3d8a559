from decimal import Decimal
from pathlib import Path

import pytest

from orderflow.cli import main
from orderflow.lakehouse import Lakehouse
from tests.rows import make_event, send, values


def test_messages_are_loaded_exactly_once_and_can_be_audited(
    spark, folder, lakehouse, capsys
):
    root = ["--root", folder.uri]
    topic = ["--topic", f"jsonl:{folder.uri}/topic"]
    send(folder / "topic", make_event(), make_event(), "a made-up line that is no JSON")
    main(["probe", *topic, "probe-1"])
    for command in (["bronze", *topic], ["silver"], ["gold"], ["load"]):
        assert main([*command, *root]) == 0
    send(folder / "topic", make_event(quantity=9), make_event("e2", quantity=1))
    for _ in range(2):
        main(["run", *root, *topic])
    assert capsys.readouterr().out.splitlines() == [
        "batches loaded: 1",
        "batches loaded: 1",
        "batches loaded: 0",
    ]
    assert values(lakehouse.read("totals")) == [("o1", "c1", 4, Decimal("17.00"))]
    assert values(lakehouse.read("quarantine"), "event_id") == [None, "probe-1"]
    assert main(["monitor", *root, *topic]) == 0

    main(["inspect", *root, "bronze"])
    assert capsys.readouterr().out.startswith("bronze: 6 rows")

    main(["rebuild", *root])
    main(["totals", *root, "--output", (folder / "report").uri])
    assert values(spark.read.parquet((folder / "report").uri)) == [
        (1, "o1", "c1", 4, Decimal("17.00"))
    ]

    main(["export", *root, *topic, (folder / "export").uri])
    main(
        [
            "plan",
            "duplicate_event_audit",
            (folder / "export").uri,
            "--output",
            (folder / "audit").uri,
        ]
    )
    audit_df = spark.read.parquet((folder / "audit").uri)
    assert values(audit_df, "event_id", "copies", "batch_count", "versions") == [
        ("e1", 3, 2, 2)
    ]


def test_reprocessed_event_reaches_silver_and_quality_checks(spark, folder, lakehouse):
    root = ["--root", folder.uri]
    topic = ["--topic", f"jsonl:{folder.uri}/topic"]
    send(
        folder / "topic",
        make_event(),
        make_event("e2", customer_id=None),
        make_event("dear", unit_price=425),
        "{made up",
    )
    main(["bronze", *root, *topic])
    for command in (
        ["silver", "--per-batch"],
        ["reprocess", (folder / "rest").uri],
        ["silver", "--per-batch"],
    ):
        main([*command, *root])
    assert values(lakehouse.read("silver"), "event_id") == ["dear", "e1", "e2"]

    for name, row_count in {
        "quality_alerts": 0,
        "price_review": 1,
        "late_events": 0,
    }.items():
        main(["watch", *root, name])
        assert lakehouse.read(name).count() == row_count

    main(["merge", *root, lakehouse.bronze.uri])
    for command, row_count in (
        (["compact", *root], 3),
        (["copy", *root, "silver"], 3),
        (["dead_letters", *topic], 1),
    ):
        main([*command, (folder / command[0]).uri])
        assert spark.read.parquet((folder / command[0]).uri).count() == row_count


def test_backfilled_order_totals_match_across_warehouse_view_and_recompute(
    spark, folder, lakehouse
):
    root = ["--root", folder.uri]
    topic = ["--topic", f"jsonl:{folder.uri}/topic"]
    orders_uri = (folder / "orders").uri
    line_items_uri = (folder / "lines").uri
    spark.sql(
        "SELECT 7 o_orderkey, 1 o_custkey, TIMESTAMP'2025-03-09 02:30:00.9Z' o_orderdate"
    ).write.parquet(orders_uri)
    line_item_sql = "7 l_orderkey, 1 l_linenumber, 5 l_partkey, 6 l_suppkey, 2.9D l_quantity, 1.005D l_extendedprice"
    spark.sql(f"SELECT {line_item_sql}").write.parquet(line_items_uri)
    main(["backfill", *topic, orders_uri, line_items_uri])
    main(["bronze", *root, *topic])
    main(["publish", *topic, lakehouse.bronze.uri])
    for command in (
        ["run", *topic],
        ["feed"],
        ["view", "order_totals"],
        ["recompute", (folder / "again").uri],
    ):
        main([*command, *root])
    assert (
        values(lakehouse.read("bronze"), "event_timestamp")
        == ["2025-03-09T02:30:00+00:00"] * 10
    )
    recomputed_df = spark.read.parquet((folder / "again" / "summary" / "*").uri)
    for totals_df in (
        lakehouse.read("totals"),
        lakehouse.read("order_totals").drop("updated_at"),
        recomputed_df,
    ):
        assert values(totals_df) == [("ORD-7", "CUST-1", 2, Decimal("2.02"))]


def test_bronze_supports_custom_location_and_schema_evolution_without_rewrite(folder):
    bronze_uri = (folder / "elsewhere").uri
    lakehouse = Lakehouse(folder, locations={"bronze": bronze_uri})
    command = [
        "bronze",
        "--root",
        folder.uri,
        "--location",
        f"bronze={bronze_uri}",
        "--topic",
        f"jsonl:{folder.uri}/in",
    ]
    send(folder / "in", make_event(channel="web"))
    main(command)
    original_mtimes = {
        file: file.stat().st_mtime_ns for file in Path(bronze_uri).glob("*.parquet")
    }
    send(folder / "in", make_event("e2", channel="app"))
    main([*command, "--wide-schema"])
    assert values(lakehouse.read("bronze"), "event_id", "channel") == [
        ("e1", None),
        ("e2", "app"),
    ]
    assert original_mtimes and original_mtimes == {
        file: file.stat().st_mtime_ns for file in original_mtimes
    }


def test_rejects_unknown_layer(capsys):
    with pytest.raises(SystemExit):
        main(["inspect", "--root", "somewhere", "platinum"])
    assert "invalid choice" in capsys.readouterr().err
