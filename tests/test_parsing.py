"""Test message parsing with synthetic payloads, many of them deliberately corrupted."""

from decimal import Decimal

import pytest

from orderflow.audits.topic import dead_letters, detect_schema_drift
from orderflow.layers.bronze import parse_messages
from orderflow.layers.events import publish_events
from orderflow.schemas import EVENT_SCHEMA, MESSAGE_SCHEMA
from orderflow.sources.tables import create_local_df
from orderflow.sources.topics import JsonLinesTopic
from tests.rows import BASE_TIME, make_event, table, values

MALFORMED_PAYLOADS = [
    b"plain text",
    b" ",
    b'{"event_id": "e1"',
    b'{"event_id": "e1", "order_id": "cut',
    b'{"event_id": "e1",}',
    b'{"event_id": "e1"} trailing',
    b'{"event_id": "e1"}{"event_id": "e2"}',
    b'{"event_id": "e1"},{"event_id": "e2"}',
    b'{"event_id": "e1"},{"event_id": "e2"}]}',
    b'{"event_id": "e1"}]',
    b'{"event_id":"e1"},null],"closed":true} junk',
    b'{"event_id": "e1", 12: 3}',
    b'{"event_id": "e1", "quantity": 1.}',
    b"{'event_id': 'e1'}",
    b'{"event_id": "e1", "unit_price": NaN}',
    b'{"event_id": "e1", "quantity": 01}',
    b'{"event_id": "e1", "order_id": "\\x", "quantity": 1}',
    b'{"event_id": "e1", "note": "raw\nbreak"}',
    b'{"event_id": "e1", "note": "\xff"}',
]
NON_OBJECT_PAYLOADS = [b'[{"event_id": "e1"}]', b'"text"', b"12", b"true", b" null "]


def make_messages_df(spark, payloads):
    return create_local_df(
        spark,
        [(BASE_TIME, 0, offset, value) for offset, value in enumerate(payloads)],
        MESSAGE_SCHEMA,
    )


def test_event_schema_declares_the_required_fields():
    assert [field.name for field in EVENT_SCHEMA if not field.nullable] == [
        "event_id",
        "event_type",
        "order_id",
        "event_timestamp",
    ]
    assert EVENT_SCHEMA["quantity"].dataType.simpleString() == "int"
    assert EVENT_SCHEMA["unit_price"].dataType.simpleString() == "decimal(10,2)"


def test_malformed_or_non_object_payload_parses_to_null_row(spark):
    payloads = [None, b"", *MALFORMED_PAYLOADS, *NON_OBJECT_PAYLOADS]
    assert values(
        parse_messages(make_messages_df(spark, payloads)), *EVENT_SCHEMA.names
    ) == [(None,) * 8] * len(payloads)


@pytest.mark.parametrize(
    ("field", "cases"),
    [
        (
            "quantity",
            {
                "2": 2,
                "-2147483648": -(2**31),
                "2147483648": None,
                "2.0": None,
                "2e0": None,
                '"2"': None,
            },
        ),
        (
            "quantity",
            {
                '1, "quantity": 5': 5,
                '1, "quantity": "x"': None,
                '{"k": 1, "k": 2}': None,
                "true": None,
            },
        ),
        (
            "unit_price",
            {
                "10.555": Decimal("10.56"),
                "-0.005": Decimal("-0.01"),
                '"3.5"': Decimal("3.50"),
                "1e2": 100,
            },
        ),
        (
            "unit_price",
            {
                "99999999.995": None,
                '"1,5"': None,
                '""': None,
                '"NaN"': None,
                "1e400": None,
                "[1]": None,
            },
        ),
        (
            "quantity",
            {
                '5, "quantity": {"k": 1, "k": 2}': None,
                '5, "quantity": null': None,
                '"5|"': None,
            },
        ),
        (
            "unit_price",
            {'{"a": {"k": 1, "k": 2}, "event_id": "inner"}': None, "0." + "9" * 60: 1},
        ),
        (
            "order_id",
            {
                number: number
                for number in (
                    "1748246400.123",
                    "12345678.5",
                    "1e400",
                    "-0." + "1" * 40,
                )
            },
        ),
        (
            "order_id",
            {
                '"|"': "|",
                '""': "",
                '["1|", 1.50, {"|": "\\""}]': '["1|",1.50,{"|":"\\""}]',
            },
        ),
        (
            "order_id",
            {
                "17": "17",
                "false": "false",
                '[1, {"b": 2, "a": null}]': '[1,{"b":2,"a":null}]',
                '" x"': " x",
            },
        ),
    ],
)
def test_invalid_field_parses_to_null_without_affecting_other_fields(
    spark, field, cases
):
    payloads = [
        f'{{"{field}": {raw_value},\n "event_id": "e1", "EVENT_ID": "other"}}'.encode()
        for raw_value in cases
    ]
    parsed = values(
        parse_messages(make_messages_df(spark, payloads)),
        "msg_offset",
        field,
        "event_id",
    )
    assert parsed == [
        (offset, expected, "e1") for offset, expected in enumerate(cases.values())
    ]


def test_dead_letters_preserve_payload_and_report_first_failure_reason(spark):
    reasons = {
        None: "no_value",
        b"": "no_value",
        **dict.fromkeys(MALFORMED_PAYLOADS, "malformed"),
        **dict.fromkeys(NON_OBJECT_PAYLOADS, "not_object"),
        b'{"quantity": 2.5, "unit_price": "x"}': "bad_quantity",
        b'{"quantity": -1, "unit_price": "x"}': "bad_unit_price",
        b'{"quantity":5,"quantity":{"k":1,"k":2}}': "bad_quantity",
        b'{"event_id":"e","unit_price":{"a":{"k":1,"k":2},"order_id":"inner"},"customer_id":"c"}': "bad_unit_price",
    }
    valid_payloads = [
        b"{}",
        b' {"quantity": null, "unit_price": null, "extra": 1}\n',
        b'{"customer_id": 1e400}',
    ]
    assert (
        dict(
            values(
                dead_letters(make_messages_df(spark, [*reasons, *valid_payloads])),
                "msg_value",
                "reason",
            )
        )
        == reasons
    )


def test_schema_drift_uses_last_duplicate_key_and_ignores_nested_keys(spark):
    payload = b'{"quantity": "1", "event_id": null, "quantity": 1e400, "context": {"k": 1, "k": 2}}'
    assert values(
        detect_schema_drift(make_messages_df(spark, [payload, *MALFORMED_PAYLOADS])),
        "field_name",
        "json_type",
        "status",
    ) == [
        ("context", "object", "unknown_field"),
        ("event_id", "null", "wrong_type"),
        ("quantity", "number", "ok"),
    ]


def test_published_events_round_trip(spark, folder):
    edge_case_text = 'a\r\n"b"\\\x00 \U0001f600' + "x" * 50_000
    events = table(
        spark,
        EVENT_SCHEMA,
        make_event(),
        make_event(),
        make_event("", product_id=edge_case_text),
        dict.fromkeys(EVENT_SCHEMA.names),
    )
    topic = JsonLinesTopic(folder)
    publish_events(events, topic)
    assert values(parse_messages(topic.read()), *EVENT_SCHEMA.names) == values(events)
    assert any(
        value.count(b":null") == 8 for value in values(topic.read(), "msg_value")
    )
