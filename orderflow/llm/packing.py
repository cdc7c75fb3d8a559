"""Pack documents into training sequences using best-fit decreasing (Ding et al., 2024).

Only documents longer than the context window are split, into full-length chunks and a remainder. Chunks are
then assigned, longest first, to the open sequence with the smallest remaining capacity that fits them. Token
ids are stored as little-endian unsigned 32-bit integers in the binary column ``ids``.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    desc,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from orderflow.llm.blocks import (
    to_binary_array,
    split_into_blocks,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
)
from orderflow.llm.documents import text_or_empty
from orderflow.llm.tokenization import Encoder
from orderflow.sources.scratch import materialize

CONTEXT_LENGTH = 4096
# Each shard may leave a few sequences partially filled, which is negligible at this shard size.
CHUNKS_PER_SHARD = 25_000
_BYTES_PER_TOKEN_ID = 4
_TEXT_BYTES_PER_BLOCK = 2 << 20


def tokenize_and_chunk(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it into chunks of ``window`` tokens plus a remainder.

    ``tokenizer`` is a definition from ``read_tokenizer``. Each chunk has its ``doc_id``, its ``start`` offset in
    the document, its ``length``, the document's ``doc_tokens`` and its ``ids``. Null or empty text yields one chunk
    containing only ``end_id``. Rows are not deduplicated, and only ``doc_id`` and ``text`` are read.
    """

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokenizer)
        for batch in batches:
            for block in split_into_blocks(batch["text"], _TEXT_BYTES_PER_BLOCK):
                ids, offsets = encoder.encode(batch["text"][block])
                ids = np.insert(ids, offsets[1:], end_id).astype("<u4")
                doc_tokens = np.diff(offsets) + 1
                n_chunks = -(-doc_tokens // window)
                doc_indices = lengths_to_segment_ids(n_chunks)
                starts = concat_ranges(np.zeros_like(n_chunks), n_chunks) * window
                lengths = np.minimum(doc_tokens[doc_indices] - starts, window)
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][block].take(doc_indices),
                        "start": starts,
                        "length": lengths,
                        "doc_tokens": doc_tokens[doc_indices],
                        "ids": to_binary_array(
                            ids, lengths_to_offsets(lengths) * _BYTES_PER_TOKEN_ID
                        ).cast(pa.binary()),
                    }
                )

    text_df = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return text_df.mapInArrow(
        chunk_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_chunks(
    chunks_df: DataFrame,
    window: int = CONTEXT_LENGTH,
    pieces_per_shard: int = CHUNKS_PER_SHARD,
) -> DataFrame:
    """Assign each chunk a ``sequence_id`` and an ``offset`` within it. Sequences are contiguous and fit ``window``.

    Chunks are hash-partitioned into shards so that each has a similar length distribution, and every shard is
    packed independently in one streaming pass over its sorted rows. Ties are broken by ``doc_id`` and ``start``,
    which keeps assignments deterministic across task retries. Sequence ids are unique but not consecutive.
    """
    materialized_df = materialize(chunks_df.drop("sequence_id", "offset"))
    n_shards = max(1, math.ceil(materialized_df.count() / pieces_per_shard))

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(window)
        base_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            assignments = np.array(
                [sequences.place(length) for length in batch["length"].to_pylist()],
                np.int64,
            )
            local_ids, offsets = assignments.reshape(-1, 2).T
            packed_batch = batch.append_column(
                "sequence_id", pa.array(base_id + local_ids)
            )
            yield packed_batch.append_column("offset", pa.array(offsets))

    row_hash = xxhash64(
        *(materialized_df[i] for i in range(len(materialized_df.columns)))
    )
    sorted_df = materialized_df.repartition(n_shards, row_hash).sortWithinPartitions(
        desc("length"), "doc_id", "start", row_hash
    )
    return sorted_df.mapInArrow(
        pack_partition,
        StructType(list(materialized_df.schema))
        .add("sequence_id", "long")
        .add("offset", "long"),
    )


def assemble_sequences(
    packed_df: DataFrame, pad_id: int, window: int = CONTEXT_LENGTH
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, unpadded length ``n_tokens`` and chunk metadata ``pieces``.

    A sequence is padded to ``window`` with ``pad_id``, unless its length is a power of two.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences_df = packed_df.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("n_tokens")
    )
    ids = aggregate(
        col("pieces")["ids"], lit(b""), lambda acc, chunk_ids: concat(acc, chunk_ids)
    )
    padded_ids = rpad(
        ids,
        window * _BYTES_PER_TOKEN_ID,
        lit(pad_id.to_bytes(_BYTES_PER_TOKEN_ID, "little")),
    )
    return sequences_df.select(
        "sequence_id",
        when(bit_count("n_tokens") == 1, ids).otherwise(padded_ids).alias("ids"),
        "n_tokens",
        transform("pieces", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


class OpenSequences:
    """Partially filled sequences, indexed by a segment tree with one leaf per remaining capacity.

    Each node stores the maximum remaining capacity in its subtree, so one root-to-leaf traversal finds the best fit.
    """

    def __init__(self, window: int):
        self._window = window
        self._leaves = 1 << window.bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: list[list[int]] = [[] for _ in range(window)]
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence, or a new one if none fits. Return the sequence id and offset."""
        if not 0 < length <= self._window:
            raise ValueError(
                f"a piece of {length} tokens does not fit a window of {self._window}"
            )
        if self._most_room[1] < length:
            capacity, sequence_id = self._window, self._opened
            self._opened += 1
        else:
            capacity = self._least_room_for(length)
            sequence_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        if capacity > length:
            self._with_room[capacity - length].append(sequence_id)
            self._refresh(capacity - length)
        return sequence_id, self._window - capacity

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        node = self._leaves + capacity
        max_capacity = capacity if self._with_room[capacity] else 0
        while node and self._most_room[node] != max_capacity:
            self._most_room[node] = max_capacity
            node, max_capacity = node // 2, max(max_capacity, self._most_room[node ^ 1])
