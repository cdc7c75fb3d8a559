"""Detect and remove training documents that contain verbatim benchmark text.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every suffix of
every benchmark item is binary-searched in every shard to find its longest exact matches and their
positions. The corpus is never shuffled. The benchmark is broadcast in fixed-size blocks, one at a time.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_set,
    flatten,
    lit,
    sort_array,
)

from orderflow.llm.blocks import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    map_text_blocks,
    split_words,
)
from orderflow.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    checksum,
    merge_spans,
    text_bytes,
)
from orderflow.llm.suffix_array import END_SENTINEL, SuffixArray
from orderflow.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20
_NO_WORD_ID = -1
_CONTAMINATION_SCHEMA = "n_words long, spans array<struct<start: long, end: long>>, longest_match long, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Report each document's overlap with ``benchmark``, a table of ``item_id`` and ``text``.

    A match is at least ``window_words`` consecutive words of an item, or all of a shorter item, ignoring case
    and ASCII punctuation. Duplicate rows are collapsed, giving one row per document:

    ``n_words``, ``n_hit``  total and matched word counts; zero for null text
    ``spans``               match positions, as half-open ranges of word indices
    ``longest_match``       length of the longest match, in words
    ``item_ids``            distinct matched item IDs, as sorted strings; a null ID becomes the empty string
    ``contaminated``        whether there is any match; items with no words never match
    """
    blocks = _iter_benchmark_blocks(benchmark, block_bytes)
    findings = [
        _search_corpus(
            docs, _build_benchmark_suffixes(items, window_words), shard_bytes
        )
        for items in blocks
    ]
    report = (
        reduce(DataFrame.unionByName, findings)
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(
            F.max("n_words").alias("n_words"),
            flatten(collect_set("spans")).alias("spans"),
            F.max("longest_match").alias("longest_match"),
            sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
                "item_ids"
            ),
        )
        .withColumn("spans", merge_spans(col("spans")))
    )
    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return report.withColumns(
        {"n_hit": n_hit, "contaminated": col("longest_match") > 0}
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Return the rows of ``docs`` with no ``benchmark`` match, unchanged. An empty benchmark removes nothing."""
    contaminated_keys = (
        find_contamination(docs, benchmark, window_words)
        .filter("contaminated")
        .select(*DOC_KEY_COLUMNS)
    )
    joined, finding_column = join_findings(
        docs, materialize(contaminated_keys), rare=True
    )
    return joined.filter(col(finding_column).isNull()).drop(finding_column)


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield at least one block of benchmark items. Only single-item blocks can exceed ``block_bytes``."""
    items = benchmark.select(
        coalesce(col("item_id").cast("string"), lit("")), text_bytes()
    )
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        item_size = len(item_id) + len(text) + 1
        if block and size + item_size > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += item_size
    yield block


def _build_benchmark_suffixes(
    items: list[tuple[str, bytes]], window_words: int
) -> dict:
    """Encode items as one delimited array of word IDs, with each position's item index and minimum match length."""
    words = split_words(pa.array([text for _, text in items], pa.large_binary()))
    encoded = words.values.dictionary_encode()
    lengths = np.diff(words.offsets)
    item_indices = lengths_to_segment_ids(lengths + 1)
    suffix_lengths = (
        lengths_to_offsets(lengths + 1)[1:][item_indices]
        - 1
        - np.arange(len(item_indices))
    )
    min_match_lengths = lengths.clip(1, window_words)[item_indices]
    return {
        "item_ids": [item_id for item_id, _ in items],
        "vocabulary": encoded.dictionary,
        "words": np.insert(encoded.indices.to_numpy(), words.offsets[1:], _NO_WORD_ID),
        "item_of": item_indices,
        "window_words": window_words,
        "needed": min_match_lengths,
        "starts": np.flatnonzero(suffix_lengths >= min_match_lengths),
    }


def _search_corpus(docs: DataFrame, suffixes: dict, shard_bytes: int) -> DataFrame:
    broadcast_suffixes = docs.sparkSession.sparkContext.broadcast(suffixes)
    matches = map_text_blocks(
        lambda shard: _search_shard(shard, broadcast_suffixes.value),
        _CONTAMINATION_SCHEMA,
        shard_bytes,
    )
    findings = materialize(
        docs.select("doc_id", checksum(), matches.alias("found")).select(
            *DOC_KEY_COLUMNS, "found.*"
        )
    )
    broadcast_suffixes.destroy()
    return findings


def _search_shard(texts: pa.Array, suffixes: dict) -> tuple:
    words = split_words(texts)
    encoded = words.values.dictionary_encode()
    n_words = np.diff(words.offsets)
    suffix_array = SuffixArray(
        np.insert(
            encoded.indices.to_numpy().astype(np.int64) + 1,
            words.offsets[1:],
            END_SENTINEL,
        )
    )
    doc_indices = lengths_to_segment_ids(n_words + 1)
    doc_offsets = lengths_to_offsets(n_words + 1)[:-1]
    shard_word_ids = (
        pc.add(pc.index_in(suffixes["vocabulary"], encoded.dictionary), 1)
        .fill_null(_NO_WORD_ID)
        .to_numpy()
    )
    patterns = np.append(shard_word_ids, _NO_WORD_ID)[suffixes["words"]]

    match_lengths = np.zeros(len(doc_indices), np.int64)
    matched_item_ids = [set() for _ in range(len(texts))]
    for length, starts, low, high in suffix_array.search(
        patterns, suffixes["starts"], follow_all_to=suffixes["window_words"]
    ):
        is_match = suffixes["needed"][starts] <= length
        is_new_match = suffixes["needed"][starts] == length
        match_lengths[suffix_array.locations(low[is_match], high[is_match])] = length
        item_ids_by_range = {}
        for item_index, *bounds in zip(
            suffixes["item_of"][starts[is_new_match]],
            low[is_new_match],
            high[is_new_match],
            strict=True,
        ):
            item_ids_by_range.setdefault(tuple(bounds), set()).add(
                suffixes["item_ids"][item_index]
            )
        for (range_start, range_end), item_ids in item_ids_by_range.items():
            for doc_index, item_id in product(
                set(doc_indices[suffix_array.order[range_start:range_end]].tolist()),
                item_ids,
            ):
                matched_item_ids[doc_index].add(item_id)

    spans = [[] for _ in range(len(texts))]
    for start, end in _find_matched_spans(match_lengths):
        doc_offset = doc_offsets[doc_indices[start]]
        spans[doc_indices[start]].append((start - doc_offset, end - doc_offset))
    return (
        n_words,
        spans,
        np.maximum.reduceat(match_lengths, doc_offsets),
        [sorted(ids) for ids in matched_item_ids],
    )


def _find_matched_spans(match_lengths: np.ndarray) -> np.ndarray:
    """Return the ``(start, end)`` of each maximal run of positions covered by a match."""
    positions = np.arange(len(match_lengths))
    covered = np.maximum.accumulate(positions + match_lengths) > positions
    return np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(-1, 2)
