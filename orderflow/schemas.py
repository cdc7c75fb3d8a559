"""Schema definitions for every layer, and event type constants."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Event types emitted by producers, in lifecycle order.
ORDER_CREATED = "order_created"
ITEM_ADDED = "order_item_added"
PAYMENT_COMPLETED = "payment_completed"
ORDER_SHIPPED = "order_shipped"
ORDER_DELIVERED = "order_delivered"
EVENT_TYPES = (
    ORDER_CREATED,
    ITEM_ADDED,
    PAYMENT_COMPLETED,
    ORDER_SHIPPED,
    ORDER_DELIVERED,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
TIMESTAMP = TimestampType()
PRICE = DecimalType(10, 2)
LINE_AMOUNT = DecimalType(12, 2)
TOTAL_AMOUNT = DecimalType(22, 2)


def build_schema(
    *schemas: StructType, required: tuple[str, ...] = (), **columns: DataType
) -> StructType:
    """Merge the fields of ``schemas`` and ``columns`` in order. Fields are nullable unless listed in ``required``."""
    field_types = {
        field.name: field.dataType for schema in schemas for field in schema
    } | columns
    return StructType(
        [
            StructField(name, data_type, name not in required)
            for name, data_type in field_types.items()
        ]
    )


# The producer data contract. Required fields are enforced by the data quality rules, not during parsing.
EVENT_SCHEMA = build_schema(
    event_id=STRING,
    event_type=STRING,
    order_id=STRING,
    customer_id=STRING,
    product_id=STRING,
    quantity=INT,
    unit_price=PRICE,
    event_timestamp=STRING,
    required=("event_id", "event_type", "order_id", "event_timestamp"),
)
EVENT_V2_SCHEMA = build_schema(EVENT_SCHEMA, channel=STRING, schema_version=INT)

# A message's position in the topic. These columns come first in Bronze so that rows sort in send order.
MESSAGE_POSITION_SCHEMA = build_schema(
    msg_time=TIMESTAMP, msg_partition=INT, msg_offset=LONG
)
MESSAGE_SCHEMA = build_schema(MESSAGE_POSITION_SCHEMA, msg_value=BinaryType())
BRONZE_SCHEMA = build_schema(MESSAGE_POSITION_SCHEMA, EVENT_SCHEMA)

TYPED_EVENT_SCHEMA = build_schema(
    EVENT_SCHEMA, event_timestamp=TIMESTAMP, line_amount=LINE_AMOUNT
)
SILVER_SCHEMA = build_schema(TYPED_EVENT_SCHEMA, processing_timestamp=TIMESTAMP)
CORRECTION_SCHEMA = build_schema(SILVER_SCHEMA, is_reversal=BooleanType())

# Bronze and Silver exports, which record the micro-batch in which the downstream job consumed each row.
RECORDED_BRONZE_SCHEMA = build_schema(
    build_schema(batch_id=LONG, ingest_time=TIMESTAMP), EVENT_SCHEMA
)
RECORDED_SILVER_SCHEMA = build_schema(SILVER_SCHEMA, batch_id=LONG)

# Batch IDs restart at 0 with every new checkpoint, so batches are keyed by both run ID and batch ID.
BATCH_SCHEMA = build_schema(
    run_id=STRING, batch_id=LONG, required=("run_id", "batch_id")
)
ORDER_TOTALS_SCHEMA = build_schema(
    order_id=STRING, customer_id=STRING, total_items=LONG, total_amount=TOTAL_AMOUNT
)
STAGING_SCHEMA = build_schema(
    ORDER_TOTALS_SCHEMA, BATCH_SCHEMA, file_path=STRING, required=("run_id", "batch_id")
)
