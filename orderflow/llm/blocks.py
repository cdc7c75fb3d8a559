"""Arrow and NumPy helpers for processing text in size-limited blocks within a task."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from orderflow.llm.documents import text_bytes

BLOCK_BYTES = 1 << 20
BLOCK_ROWS = 10_000
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Slightly under two blocks, because a batch includes the row that pushes it over the limit.
ARROW_BATCH_BYTES = 2_000_000

# Lowercases A-Z and maps non-alphanumeric ASCII bytes to zero.
_WORD_TRANSLATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()


class Words(NamedTuple):
    """The words of a block, in order. The words of text ``i`` are ``values[offsets[i]:offsets[i + 1]]``."""

    values: pa.LargeBinaryArray
    offsets: np.ndarray
    start_bytes: np.ndarray


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about ``ARROW_BATCH_BYTES``, unless the session already sets a limit.

    Spark's 64 MB default is no faster, and each task holds several copies of a batch off-heap.
    The setting is not restored, because a plan only reads it at execution time.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, ARROW_BATCH_BYTES)


def map_text_blocks(
    block_fn: Callable[[pa.Array], Sequence],
    schema: str,
    max_bytes: int = BLOCK_BYTES,
    max_rows: int = BLOCK_ROWS,
) -> Column:
    """Compute a struct per document. ``block_fn`` takes a block of UTF-8 texts and returns one column per field."""
    result_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(result_type))

    def process_block(texts: pa.Array) -> pa.StructArray:
        columns = [
            pa.array(column, field.type)
            for column, field in zip(block_fn(texts), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from (
                process_block(texts[block])
                for block in split_into_blocks(texts, max_bytes, max_rows)
            )

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter on its result.
    return arrow_udf(evaluate, result_type).asNondeterministic()(text_bytes())


def split_into_blocks(
    texts: pa.Array, max_bytes: int = BLOCK_BYTES, max_rows: int = BLOCK_ROWS
) -> Iterator[slice]:
    """Yield consecutive slices within the byte and row limits. A text over ``max_bytes`` gets its own block."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    start = 0
    while start < len(texts):
        byte_limit_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        stop = max(start + 1, min(byte_limit_stop, start + max_rows))
        yield slice(start, stop)
        start = stop
    # Python workers are reused across tasks, so Arrow would otherwise hold this memory until the worker exits.
    pa.default_memory_pool().release_unused()


def get_data_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes and their offsets. ``texts`` must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_words(texts: pa.Array) -> Words:
    """Tokenize texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    raw, text_offsets = get_data_and_offsets(texts)
    data = np.frombuffer(raw.tobytes().translate(_WORD_TRANSLATION_TABLE), np.uint8)
    in_word = data != 0
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[:-1] & in_word[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    inclusive_ends = np.flatnonzero(in_word & ~continues_word[1:])
    offsets = np.searchsorted(starts, text_offsets)
    values = to_binary_array(
        data[in_word], lengths_to_offsets(inclusive_ends + 1 - starts)
    )
    return Words(
        values, offsets, starts - np.repeat(text_offsets[:-1], np.diff(offsets))
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, which mixes each input bit into all 64 output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
