"""Bronze layer: parse messages into event columns without validation or filtering."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from orderflow.functions.json import try_cast_field, with_raw_fields
from orderflow.schemas import EVENT_SCHEMA


def parse_messages(
    messages_df: DataFrame, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Parse each message's ``msg_value`` and add the fields of ``schema`` as columns.

    All fields are null if the value is not a well-formed UTF-8 JSON object. A field that is missing or cannot
    be cast is null without affecting the others. Keys must match exactly, duplicate keys use the last value,
    and unknown keys are ignored.
    """
    decoded_df = with_raw_fields(messages_df, col("msg_value"), schema)
    fields = (
        try_cast_field(col("sent")[field.name], field.dataType).alias(field.name)
        for field in schema
    )
    return decoded_df.select(*messages_df.columns, *fields)
