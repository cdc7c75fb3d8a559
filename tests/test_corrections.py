"""Test that deduplication keeps the earliest-sent version of an event, regardless of its micro-batch."""

import json
import random
from decimal import Decimal

from pyspark.sql.functions import col

from orderflow.layers.maintenance import merge_new_events
from orderflow.schemas import EVENT_SCHEMA, ITEM_ADDED, MESSAGE_SCHEMA, ORDER_CREATED
from orderflow.sources.tables import create_local_df
from orderflow.sources.topics import ArchivedTopic, JsonLinesTopic
from orderflow.streaming.replay import Replay
from orderflow.warehouse.loader import read_gold_batches
from tests.rows import at, make_event, send, table, values

OVERFLOW_FIELDS = {"quantity": 2**31 - 1, "unit_price": Decimal(100)}


def process_deliveries(lakehouse, *batches: dict[int, dict]) -> None:
    """Run the pipeline after delivering each batch. A batch maps send time in minutes to an event."""
    messages = [
        (
            at(minutes=minute),
            batch_id,
            minute,
            json.dumps(event, default=float).encode(),
        )
        for batch_id, batch in enumerate(batches)
        for minute, event in batch.items()
    ]
    replay = Replay(
        create_local_df(lakehouse.root.spark, messages, MESSAGE_SCHEMA).coalesce(1),
        col("msg_partition"),
    )
    while replay.remaining:
        replay.deliver()
        lakehouse.catch_up(ArchivedTopic(replay.arrived))


def test_late_arriving_earlier_version_corrects_totals(lakehouse):
    later_events = [
        make_event("changed", order_id="changed", quantity=9),
        make_event("moved", order_id="wrong"),
        make_event("no item", order_id="shared", customer_id="a"),
        make_event("other", order_id="shared", customer_id="b"),
        make_event("priced", order_id="overflow"),
        make_event("same", order_id="same"),
    ]
    earlier_events = [
        make_event("changed", order_id="changed", quantity=2),
        make_event("moved", order_id="right"),
        make_event("no item", order_id="shared", event_type=ORDER_CREATED),
        make_event("priced", order_id="overflow", **OVERFLOW_FIELDS),
        make_event("same", order_id="same"),
        make_event("unpriced", order_id="same", **OVERFLOW_FIELDS),
    ]
    process_deliveries(
        lakehouse, dict(enumerate(later_events, 100)), dict(enumerate(earlier_events))
    )
    expected = [
        ("changed", "c1", 2, Decimal("8.50")),
        ("overflow", "c1", 2**31 - 1, None),
        ("right", "c1", 3, Decimal("12.75")),
        ("same", "c1", 2**31 + 2, Decimal("12.75")),
        ("shared", "b", 3, Decimal("12.75")),
    ]
    assert values(lakehouse.read("totals")) == expected
    assert (
        lakehouse.read("silver").count(),
        lakehouse.read("corrections").count(),
    ) == (7, 8)
    lakehouse.warehouse.rebuild(
        read_gold_batches(lakehouse.gold, lakehouse.gold.batches())
    )
    assert values(lakehouse.read("totals")) == expected


def test_totals_use_earliest_version_of_out_of_order_duplicates(lakehouse):
    rng = random.Random(11)
    events = [
        make_event(
            f"e{rng.randrange(60)}",
            event_type=rng.choice([ITEM_ADDED, ITEM_ADDED, ORDER_CREATED]),
            order_id=f"o{rng.randrange(25)}",
            customer_id=f"c{rng.randrange(9)}",
            quantity=rng.randint(1, 4),
        )
        for _ in range(240)
    ]
    shuffled_events = rng.sample(list(enumerate(events)), len(events))
    process_deliveries(
        lakehouse,
        *(dict(shuffled_events[start : start + 80]) for start in (0, 80, 160)),
    )

    earliest_by_id = {event["event_id"]: event for event in reversed(events)}
    items = [
        event for event in earliest_by_id.values() if event["event_type"] == ITEM_ADDED
    ]
    totals = values(lakehouse.read("totals"))
    assert [row[0] for row in totals] == sorted({item["order_id"] for item in items})
    for order_id, customer_id, units, amount in totals:
        order_items = [item for item in items if item["order_id"] == order_id]
        assert (units, amount) == (
            sum(item["quantity"] for item in order_items),
            units * Decimal("4.25"),
        )
        assert customer_id in {item["customer_id"] for item in order_items}


def test_stream_deduplicates_against_merged_events(spark, folder, lakehouse):
    topic = JsonLinesTopic(folder / "topic")
    merge_new_events(
        table(spark, EVENT_SCHEMA, make_event(), make_event("e2", order_id="o2")),
        lakehouse.silver,
        lakehouse.quarantine,
    )
    for duplicate in (make_event(), make_event("e2", order_id="o2", quantity=5)):
        send(topic.folder, duplicate)
        lakehouse.catch_up(topic)
    assert values(lakehouse.read("totals"), "order_id", "total_items") == [
        ("o1", 3),
        ("o2", 3),
    ]
    assert (lakehouse.read("silver").count(), lakehouse.read("quarantine").count()) == (
        2,
        0,
    )
