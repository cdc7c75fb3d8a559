"""Helpers for building small synthetic test datasets."""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderflow.schemas import ITEM_ADDED
from orderflow.sources.folder import Folder
from orderflow.sources.tables import create_local_df

BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def at(**elapsed: float) -> datetime:
    return BASE_TIME + timedelta(**elapsed)


def make_event(event_id: str | None = "e1", **changes) -> dict:
    """Build a valid Bronze item event with optional field overrides."""
    return {
        "event_id": event_id,
        "event_type": ITEM_ADDED,
        "order_id": "o1",
        "customer_id": "c1",
        "product_id": "p1",
        "quantity": 3,
        "unit_price": Decimal("4.25"),
        "event_timestamp": BASE_TIME.isoformat(),
        **changes,
    }


def silver_event(event_id: str = "e1", **changes) -> dict:
    defaults = {
        "event_timestamp": BASE_TIME,
        "line_amount": Decimal("12.75"),
        "processing_timestamp": BASE_TIME,
    }
    return make_event(event_id, **defaults | changes)


def table(spark: SparkSession, schema: StructType, *rows: dict) -> DataFrame:
    return create_local_df(
        spark,
        [tuple(row[name] for name in schema.names) for row in rows],
        schema.toNullable(),
    )


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars for a single column. Timestamps are returned in UTC."""
    selected_df = df.select(*columns) if columns else df
    tuples = [tuple(row.values()) for row in selected_df.toArrow().to_pylist()]
    sorted_rows = sorted(
        tuples, key=lambda row: [(value is not None, value) for value in row]
    )
    return (
        [row[0] for row in sorted_rows]
        if len(selected_df.columns) == 1
        else sorted_rows
    )


def send(topic_folder: Folder, *messages: dict | str) -> None:
    """Write the messages to a new JSON Lines file in a local topic folder."""
    path = Path(topic_folder.create().uri)
    lines = (
        message if isinstance(message, str) else json.dumps(message, default=float)
        for message in messages
    )
    (path / f"{len(list(path.iterdir()))}.jsonl").write_text("\n".join(lines))
