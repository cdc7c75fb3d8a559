"""Bronze, Silver and Gold streaming jobs. Each has its own checkpoint, and they communicate only through files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, current_timestamp, lit, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderflow.functions.events import is_item_event
from orderflow.functions.json import encode_object
from orderflow.functions.quality import is_valid
from orderflow.layers.bronze import parse_messages
from orderflow.layers.corrections import build_corrections
from orderflow.layers.gold import summarise_orders
from orderflow.layers.silver import (
    filter_invalid_events,
    conform_to_silver,
    filter_valid_events,
)
from orderflow.operators.dedup import deduplicate_by_key
from orderflow.schemas import (
    CORRECTION_SCHEMA,
    EVENT_SCHEMA,
    MESSAGE_POSITION_SCHEMA,
    SILVER_SCHEMA,
)
from orderflow.sources.batch_table import (
    Batch,
    BatchTable,
    append_to_tables,
    with_batch_id,
)
from orderflow.sources.folder import Folder
from orderflow.sources.scratch import release
from orderflow.streaming import history
from orderflow.streaming.sinks import append_to_folder, for_each_batch, read_once

_BATCH_EVENT_KEY = ["batch_id", "event_id"]


def start_bronze(
    messages_df: DataFrame,
    bronze: Folder,
    checkpoint: Folder,
    every: str | None = None,
    schema: StructType = EVENT_SCHEMA,
) -> StreamingQuery:
    """Append one parsed row per message to Bronze, including the message's position in the topic.

    The job can be restarted with additional fields in ``schema``; these are read as null from older files.
    """
    events_df = parse_messages(messages_df, schema).select(
        *MESSAGE_POSITION_SCHEMA.names, *schema.names
    )
    return append_to_folder(events_df, bronze, checkpoint, every)


def start_silver(
    bronze: DataFrame,
    silver: BatchTable,
    quarantine: BatchTable,
    checkpoint: Folder,
    every: str | None = None,
    *,
    unique: bool = False,
    keep_unidentified: bool = False,
    corrections: BatchTable | None = None,
) -> StreamingQuery:
    """Split each micro-batch between Silver and the quarantine, deduplicating each output by event id.

    An event resent in a later batch is written again unless ``unique`` is set, which keeps state per
    event id and cannot be changed for an existing checkpoint. Within a batch, rows with a null id are
    treated as one event unless ``keep_unidentified`` is set. With ``unique`` and ``corrections``, the
    earliest sent duplicate takes precedence even if it arrives last.
    """

    def write_outputs(batch: Batch, batch_df: DataFrame, valid_df: DataFrame) -> None:
        invalid_df = with_batch_id(filter_invalid_events(batch_df), batch.batch_id)
        skip_dedup = col("event_id").isNull() & keep_unidentified
        quarantine_df = deduplicate_by_key(
            invalid_df.filter(~skip_dedup), _BATCH_EVENT_KEY
        ).unionByName(invalid_df.filter(skip_dedup))
        append_to_tables(batch, (quarantine, quarantine_df), (silver, valid_df))

    def write_with_batch_dedup(batch_df: DataFrame, batch: Batch) -> None:
        with read_once(batch_df, eagerly=False):
            deduped_df = deduplicate_by_key(
                with_batch_id(filter_valid_events(batch_df), batch.batch_id),
                _BATCH_EVENT_KEY,
            )
            write_outputs(batch, batch_df, conform_to_silver(deduped_df))

    if not unique:
        return for_each_batch(bronze, write_with_batch_dedup, checkpoint, every)

    # Events merged into Silver are streamed once, only to register their ids in the deduplication state.
    merged_df = silver.read_merged_stream().select(
        "event_id", lit(True).alias("merged")
    )
    events_df = bronze.unionByName(merged_df, allowMissingColumns=True).withColumn(
        "arrived_at", current_timestamp()
    )
    is_from_bronze = col("merged").isNull()
    is_tracked = is_valid() | ~is_from_bronze

    def write_with_stateful_dedup(batch_df: DataFrame, batch: Batch) -> None:
        with read_once(batch_df, eagerly=False):
            # This action also evaluates the micro-batch, which updates the state before the writes.
            has_conflicts = batch_df.agg(
                bool_or(_needs_correction() if corrections else lit(False))
            ).first()[0]
            deduped_df = conform_to_silver(
                history.deduplicate_with_history(batch_df, tracked=is_tracked).filter(
                    is_from_bronze
                ),
                col("arrived_at"),
            )
            write_outputs(
                batch,
                history.drop_summary_rows(batch_df).filter(is_from_bronze),
                deduped_df.filter("is_new"),
            )
            if has_conflicts:
                _write_corrections(
                    deduped_df.filter(_needs_correction()), silver, corrections, batch
                )

    state_aggs = _duplicate_tracking_aggregates() if corrections else []
    stream_df = history.with_history(events_df, *state_aggs, tracked=is_tracked)
    return for_each_batch(stream_df, write_with_stateful_dedup, checkpoint, every)


def start_gold(
    silver: DataFrame, gold: BatchTable, checkpoint: Folder, every: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's per-order totals to Gold. An order that spans batches has a row in each.

    ``silver`` may include corrections, whose totals can be negative.
    """

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        gold.append(
            summarise_orders(with_batch_id(batch_df, batch.batch_id), "batch_id"), batch
        )

    # Nothing inside ``foreachBatch`` is pushed down to the scan, so filter rows and prune columns here.
    items_df = silver.filter(is_item_event()).drop(
        "event_id", "product_id", "unit_price", "event_timestamp"
    )
    if "is_reversal" not in items_df.columns:
        items_df = items_df.drop("processing_timestamp")
    return for_each_batch(items_df, write_batch, checkpoint, every)


def _duplicate_tracking_aggregates() -> list[Column]:
    """Return the state aggregates, kept per event id, that detect when the wrong duplicate was stored."""
    content_hash = xxhash64(encode_object(*EVENT_SCHEMA.names))
    return [
        F.min(struct(*MESSAGE_POSITION_SCHEMA.names, "arrived_at"))["arrived_at"].alias(
            "first_sent_seen"
        ),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
        (F.min(content_hash) != F.max(content_hash)).alias("copies_differ"),
    ]


def _needs_correction() -> Column:
    """Check whether a previously seen id has conflicting duplicates and the earliest sent one is in this batch."""
    state = col(history.HISTORY_COLUMN)
    seen_before = state["first_seen"] < state["last_seen"]
    return (
        seen_before
        & state["copies_differ"]
        & (state["first_sent_seen"] == state["last_seen"])
    )


def _write_corrections(
    replacements_df: DataFrame,
    silver: BatchTable,
    corrections: BatchTable,
    batch: Batch,
) -> None:
    prior_corrections_df = corrections.read(
        [other for other in corrections.batches() if other != batch]
    )
    existing_df = (
        silver.read()
        .unionByName(prior_corrections_df, allowMissingColumns=True)
        .select(*CORRECTION_SCHEMA.names)
    )
    corrections_df = build_corrections(
        replacements_df.select(
            *SILVER_SCHEMA.names, f"{history.HISTORY_COLUMN}.first_seen"
        ),
        existing_df,
    )
    corrections.append(corrections_df, batch)
    release(corrections_df)
