"""A small synthetic export dominated by edge cases: ties, nulls, duplicates and boundary values."""

import json
import random
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, TimestampNTZType

from orderflow.schemas import (
    EVENT_SCHEMA,
    EVENT_TYPES,
    INT,
    ITEM_ADDED,
    LONG,
    MESSAGE_SCHEMA,
    ORDER_TOTALS_SCHEMA,
    RECORDED_BRONZE_SCHEMA,
    RECORDED_SILVER_SCHEMA,
    STRING,
    build_schema,
)
from tests.rows import at, silver_event

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_IDS = ["", " ", "a", "A", "a ", "é", "Ａ", "\U0001f600"]
ORDER_IDS = EDGE_CASE_IDS + [f"o{i}" for i in range(70)] + ["hot"] * 35
CUSTOMER_IDS = EDGE_CASE_IDS + ["guest"] * 4
PRODUCT_IDS = EDGE_CASE_IDS + [f"p{i}" for i in range(12)] + ["hot"] * 8
BATCH_IDS = [-1, 2, 7, 2**40]
PRICES = [
    Decimal(text)
    for text in (
        "0.01",
        "1.00",
        "5.00",
        "5.00",
        "5.00",
        "25.00",
        "25.01",
        "99999999.99",
        "0.00",
    )
]
MICROSECOND = timedelta(microseconds=1)
TIME_BOUNDARIES = [
    timedelta(minutes=minutes) for minutes in (0, 0, 2, 10, 30, 60, 24 * 60, 72 * 60)
]
GOLD_FILES = [
    "a.parquet",
    "b.parquet",
    "x/_y/c.parquet",
    "_x/d.parquet",
    "x/_temporary/e.parquet",
    "f.PARQUET",
]


def write_edge_case_tables(
    output_dir: Path, seed: int = 7, with_rows: bool = True
) -> str:
    rng = random.Random(seed)
    tables = {
        "order_messages": (MESSAGE_SCHEMA, _messages(rng)),
        "bronze_events": (RECORDED_BRONZE_SCHEMA, _generate_bronze_rows(rng)),
        "silver_events": (
            RECORDED_SILVER_SCHEMA,
            _generate_silver_rows(rng) + _generate_similar_baskets(rng),
        ),
        "quarantined_events": (
            build_schema(EVENT_SCHEMA),
            [_generate_raw_event(rng, dirt=0.2) for _ in range(400)],
        ),
        "gold_order_batches": (
            build_schema(ORDER_TOTALS_SCHEMA, batch_id=LONG, file_path=STRING),
            _gold(rng),
        ),
        "order_totals": (
            ORDER_TOTALS_SCHEMA,
            [_totals(rng, order_id) for order_id in dict.fromkeys(ORDER_IDS[::2])],
        ),
        "processed_batches": (
            build_schema(batch_id=LONG),
            [{"batch_id": batch_id} for batch_id in (2, 2, 99)],
        ),
        **_generate_order_history(rng),
    }
    for name, (schema, rows) in tables.items():
        arrow_table = pa.Table.from_pylist(
            rows if with_rows else [], to_arrow_schema(schema)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_boundary_offset(rng: random.Random) -> timedelta:
    return rng.choice(TIME_BOUNDARIES) + rng.choice(
        [-MICROSECOND, MICROSECOND, 0 * MICROSECOND, 0 * MICROSECOND]
    )


def _inject_nulls(rng: random.Random, row: dict, null_rate: float) -> dict:
    return {
        name: None if rng.random() < null_rate else value for name, value in row.items()
    }


def _generate_raw_event(rng: random.Random, dirt: float = 0.06) -> dict:
    timestamps = [
        "2025-03-09T02:30:00",
        " 2025-03-09 02:30:00.5 ",
        "2025-03-01T23:59:59.999999-07:00",
        "2025-03-01",
    ]
    row = {
        "event_id": (
            rng.choice([*EDGE_CASE_IDS, "hot"])
            if rng.random() < 0.3
            else f"e{rng.randrange(450, 650)}"
        ),
        "event_type": rng.choice(
            [*EVENT_TYPES, *[ITEM_ADDED] * 4, " Order_Created ", ""]
        ),
        "order_id": rng.choice(ORDER_IDS),
        "customer_id": rng.choice(CUSTOMER_IDS),
        "product_id": rng.choice([*PRODUCT_IDS, 'new\n"one"']),
        "quantity": rng.choice([1, 1, 2, 2**31 - 1, 0, -(2**31)]),
        "unit_price": rng.choice(PRICES),
        "event_timestamp": rng.choice(
            [*timestamps, "2025-02-30T00:00:00Z", "12:30", "1741000000000", ""]
        ),
    }
    return _inject_nulls(rng, row, dirt)


def _messages(rng: random.Random) -> list[dict]:
    # Synthetic payloads, deliberately corrupted for the tests.
    corrupt_payloads = [
        None,
        b"",
        b" ",
        b"\xff\x00",
        b'{"event_id": "\xc3"}',
        b"[{}]",
        b"null",
        b"7",
        b'{"a": 1} x',
        b'{"a":',
    ]
    field_overrides = [{}] * 8 + [
        {"quantity": "2"},
        {"quantity": 2.0},
        {"quantity": 2**31},
        {"unit_price": "3.555"},
        {"unit_price": True},
        {"unit_price": 99999999.995},
        {"order_id": 17, "Event_ID": "x"},
        {"customer_id": [1, {"b": None}], "channel": "app", "schema_version": 2},
        {"channel": 5, "schema_version": "2", "context": {"event_id": "inner"}},
    ]

    def generate_payload() -> bytes | None:
        if rng.random() < 0.1:
            return rng.choice(corrupt_payloads)
        return json.dumps(
            _generate_raw_event(rng) | rng.choice(field_overrides), default=float
        ).encode()

    return [
        {
            "msg_time": at(days=rng.choice([*range(104, 113), 114, 114, 114, 114]))
            + rng.choice([-MICROSECOND, 0 * MICROSECOND]),
            "msg_partition": partition,
            "msg_offset": offset,
            "msg_value": generate_payload(),
        }
        for partition in (0, 5)
        for offset in rng.sample([*range(2**20 - 120, 2**20 + 120), 2**50], 200)
    ]


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = [
        {
            "batch_id": rng.choice(BATCH_IDS),
            "ingest_time": at(hours=6) + _random_boundary_offset(rng),
            **_generate_raw_event(rng),
        }
        for _ in range(500)
    ]
    return rows + rows[:40]


def _generate_silver_rows(rng: random.Random) -> list[dict]:
    start_by_order = {
        order_id: at(days=rng.choice([0, 0, 6, 7, 28])) for order_id in ORDER_IDS
    }
    customer_by_order = {order_id: rng.choice(CUSTOMER_IDS) for order_id in ORDER_IDS}
    rows_by_key = {}
    for _ in range(700):
        order_id, quantity, price = (
            rng.choice(ORDER_IDS),
            rng.choice([1, 1, 1, 2, -(2**31)]),
            rng.choice(PRICES),
        )
        nullable_fields = {
            "product_id": rng.choice(PRODUCT_IDS),
            "quantity": quantity,
            "unit_price": price,
            "event_timestamp": rng.choice(
                [start_by_order[order_id]] * 15 + [at(days=-30_000)]
            )
            + _random_boundary_offset(rng),
            "line_amount": quantity * price if quantity > 0 else None,
        }
        row = {
            "event_id": (
                rng.choice(EDGE_CASE_IDS)
                if rng.random() < 0.1
                else f"e{rng.randrange(550)}"
            ),
            "event_type": rng.choice(
                [*EVENT_TYPES, *EVENT_TYPES[:3], ITEM_ADDED, "unknown"]
            ),
            "order_id": order_id,
            "customer_id": (
                customer_by_order[order_id]
                if rng.random() < 0.9
                else rng.choice(CUSTOMER_IDS)
            ),
            "processing_timestamp": start_by_order[order_id]
            + _random_boundary_offset(rng),
            "batch_id": rng.choice(BATCH_IDS),
            **_inject_nulls(rng, nullable_fields, 0.06),
        }
        rows_by_key[row["event_id"], row["processing_timestamp"]] = row
    return list(rows_by_key.values())


def _generate_similar_baskets(rng: random.Random) -> list[dict]:
    """Generate one customer's orders from four baskets: the first two are equivalent, the rest near-duplicates."""
    baskets = [
        [("a", 2), ("1 a", 1)],
        [("1 a", 1), ("a", 1), ("a", 1)],
        [("a", 1), ("1 a", 2)],
        [("a", 2)],
    ]
    return [
        silver_event(
            f"s{order_idx}-{line_idx}",
            order_id=f"s{order_idx}",
            product_id=product_id,
            quantity=quantity,
            batch_id=2,
        )
        | {
            "event_timestamp": at(minutes=10 * (order_idx // 3))
            + order_idx % 2 * MICROSECOND
        }
        for order_idx in range(30)
        for line_idx, (product_id, quantity) in enumerate(rng.choice(baskets))
    ]


def _totals(rng: random.Random, order_id: str) -> dict:
    amount = rng.choice(
        [None, Decimal("-1.00"), Decimal("2.50"), Decimal("2.50"), Decimal(10**17)]
    )
    return {
        "order_id": order_id,
        "customer_id": rng.choice(CUSTOMER_IDS),
        "total_items": 1,
        "total_amount": amount,
    }


def _gold(rng: random.Random) -> list[dict]:
    rows = [
        _totals(rng, rng.choice(ORDER_IDS)) | {"batch_id": rng.choice(BATCH_IDS)}
        for _ in range(300)
    ]
    return [row | {"file_path": rng.choice(GOLD_FILES)} for row in rows + rows[:100]]


def _generate_order_history(rng: random.Random) -> dict:
    order_keys, double = range(20), DoubleType()
    dst_gap_timestamp = at(days=6, hours=2.5, seconds=0.9).replace(tzinfo=None)
    order_fields = {"o_custkey": 1, "o_orderdate": dst_gap_timestamp}
    orders = [
        {"o_orderkey": key, **_inject_nulls(rng, order_fields, 0.2)}
        for key in order_keys
    ]
    numeric_edge_cases = [
        2.9,
        -2.9,
        1.005,
        0.125,
        1e8,
        3e9,
        float("nan"),
        float("inf"),
        None,
    ]
    line_items = [
        {
            "l_orderkey": rng.choice([*order_keys, 99]),
            **_inject_nulls(
                rng, {"l_partkey": 1, "l_suppkey": 2, "l_linenumber": 3}, 0.1
            ),
            "l_quantity": rng.choice(numeric_edge_cases),
            "l_extendedprice": rng.choice(numeric_edge_cases),
        }
        for _ in range(100)
    ]
    line_item_schema = build_schema(
        l_orderkey=LONG,
        l_partkey=LONG,
        l_suppkey=LONG,
        l_linenumber=INT,
        l_quantity=double,
        l_extendedprice=double,
    )
    order_schema = build_schema(
        o_orderkey=LONG, o_custkey=LONG, o_orderdate=TimestampNTZType()
    )
    return {
        "orders": (order_schema, orders),
        "lineitem": (line_item_schema, line_items),
    }
