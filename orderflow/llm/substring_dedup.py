"""Exact substring deduplication across documents, using a distributed merge sort of suffixes.

1. Each task sorts the suffixes of its documents (see ``sparse_suffixes``) into runs of bounded size.
2. Runs are split by bucket, front-coded and shuffled. Suffixes that could match share a bucket.
3. Each bucket merges its runs with LCP-aware loser trees (see ``string_runs``). This produces its part of the
   suffix array and the LCP array, which are used to find the repeated spans.

A run is split into at most ``fan_out`` parts, so large bucket counts need several levels of shuffle and merge.
Duplicates are resolved as soon as they are in the same run, so each run sends only one copy of a passage,
however common it is.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    count_distinct,
    desc,
    inline,
    length,
    lit,
    struct,
    substring,
    zip_with,
)

from orderflow.llm.blocks import split_into_blocks
from orderflow.llm.documents import (
    DOC_KEY_COLUMNS,
    join_findings,
    checksum,
    let,
    merge_spans,
    sortable_id,
    text_bytes,
    with_struct_fields,
)
from orderflow.llm.sparse_suffixes import SPAN_DTYPE, SuffixLayout, SeedPartition
from orderflow.llm.string_runs import (
    Run,
    front_code,
    front_decode,
    merge_runs,
    build_run,
    argsort_strings,
)
from orderflow.sources.scratch import materialize, release

MIN_LENGTH = 50
MAX_HOT_SEEDS = 10_000
_SAMPLED_PER_HOT_SEED = 20
_MESSAGE_SCHEMA = "bucket int, run array<binary>, settled binary"


@dataclass(frozen=True)
class SortSettings:
    """Tuning options for the sort. They do not affect its result.

    A task holds about ``run_size`` suffixes at a time. ``passes`` sets the number of sort passes; each one
    scans the whole corpus but needs only its share of the shuffle space.
    """

    run_size: int = 250_000
    fan_out: int = 256
    passes: int = 2


def remove_repeated_substrings(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs under a smaller ``doc_id``.

    Adds ``n_bytes``, the ``removed`` spans and the ``kept`` bytes. A span may split a multi-byte character, so
    ``kept`` is binary. Matches are computed on the original input and never cross document boundaries.
    Repeats within one ``doc_id``, including duplicate rows, are preserved. Null text is treated as empty.
    """
    annotated, finding_col = join_findings(
        docs, find_repeated_spans(docs, min_length, settings)
    )
    return with_struct_fields(
        annotated, _remove_spans(coalesce(col(finding_col)["spans"], array()))
    ).drop(finding_col)


def find_repeated_spans(
    docs: DataFrame,
    min_length: int = MIN_LENGTH,
    settings: SortSettings = SortSettings(),
) -> DataFrame:
    """Return one row per document with text to remove, with the maximal half-open byte ranges as ``spans``."""
    layout = SuffixLayout(min_length)
    texts = docs.select(sortable_id(), checksum(), text_bytes()).toDF(
        *DOC_KEY_COLUMNS, "text"
    )
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 0
    # The expected minimizer density is 2 / (w + 1), where w is the number of seeds per window.
    n_buckets = (
        2 * total_bytes / (layout.reach + 2) / settings.run_size / settings.passes
    )
    levels = max(1, math.ceil(math.log(max(n_buckets, 1), settings.fan_out)))
    fan_out = max(1, math.ceil(n_buckets ** (1 / levels)))
    merge_sort = MergeSort(
        layout,
        settings,
        levels,
        fan_out,
        _find_hot_seeds(texts, layout, settings.run_size // 4),
    )

    spans_by_pass = [
        materialize(_merge_spans_per_document(merge_sort.repeats(texts, pass_index)))
        for pass_index in range(settings.passes)
    ]
    spans = materialize(
        _merge_spans_per_document(
            reduce(DataFrame.union, spans_by_pass).select(
                *DOC_KEY_COLUMNS, inline("spans")
            )
        )
    )
    release(*spans_by_pass)
    return spans


@dataclass(frozen=True)
class MergeSort:
    """Distributed merge sort over a butterfly network of ``fan_out ** levels`` buckets.

    Each level determines one more base-``fan_out`` digit of a suffix's bucket ID.
    """

    layout: SuffixLayout
    settings: SortSettings
    levels: int
    fan_out: int
    hot_seeds: np.ndarray

    def repeats(self, texts: DataFrame, turn: int) -> DataFrame:
        """Return one row per repeated span found in pass number ``turn``."""
        n_buckets = self.fan_out**self.levels
        # Sort first so that a retried task builds the same runs and emits the same messages.
        messages = texts.sortWithinPartitions(*DOC_KEY_COLUMNS).mapInArrow(
            partial(self._sort_runs, turn), _MESSAGE_SCHEMA
        )
        for level in range(1, self.levels):
            messages = messages.repartitionById(n_buckets, "bucket").mapInArrow(
                partial(self._relay, level), _MESSAGE_SCHEMA
            )
        shuffled = messages.repartitionById(n_buckets, "bucket")
        return shuffled.mapInArrow(
            self._finish, "doc_id long, checksum long, start long, end long"
        )

    def _sort_runs(
        self, turn: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        suffix_batches = _iter_suffixes(
            batches,
            self.layout,
            self.hot_seeds,
            SeedPartition(turn, self.settings.passes),
        )
        for sender_id, strings in enumerate(
            _rebatch(suffix_batches, self.settings.run_size),
            TaskContext.get().partitionId(),
        ):
            yield from self._send(
                build_run(strings[argsort_strings(strings)]), sender_id, level=0
            )

    def _relay(
        self, level: int, messages: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        run, resolved_spans = self._receive(messages)
        bucket = TaskContext.get().partitionId()
        yield _build_message(bucket, [], resolved_spans)
        if run:
            yield from self._send(run, bucket, level)

    def _finish(self, messages: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        run, spans = self._receive(messages)
        if run:
            is_duplicate = self.layout.later_copies(run)
            partial_spans = self.layout.repeated_spans(
                run.select(np.flatnonzero(~is_duplicate))
            )
            spans = np.concatenate(
                [
                    spans,
                    self.layout.whole_spans(run.strings[is_duplicate]),
                    partial_spans,
                ]
            )
        yield pa.record_batch(
            {name: pa.array(spans[name]) for name in SPAN_DTYPE.names}
        )

    def _send(self, run: Run, sender_id: int, level: int) -> Iterator[pa.RecordBatch]:
        """Deduplicate the run and split it by bucket. Bucket digits not yet determined come from ``sender_id``.

        The spans of duplicates need no further matching, so they go to an arbitrary bucket. This avoids skew:
        the bucket of a common passage would otherwise receive one span per occurrence.
        """
        is_duplicate = self.layout.later_copies(run)
        n_buckets = self.fan_out**self.levels
        resolved_spans = self.layout.whole_spans(run.strings[is_duplicate])
        if len(resolved_spans):
            yield _build_message(
                zlib.crc32(resolved_spans[:1].tobytes()) % n_buckets, [], resolved_spans
            )

        stride = self.fan_out ** (self.levels - 1 - level)
        pending_rows = np.flatnonzero(~is_duplicate)
        final_buckets = (self.layout.routes(run.strings)[pending_rows] >> 32).astype(
            np.int64
        ) % n_buckets
        buckets = final_buckets - final_buckets % stride + sender_id % stride
        bucket_order = np.argsort(buckets, kind="stable")
        for indices in np.split(
            bucket_order, np.flatnonzero(np.diff(buckets[bucket_order])) + 1
        ):
            encoded_run = front_code(
                build_run(run.strings[pending_rows[indices]]), self.layout.text_width
            )
            yield _build_message(buckets[indices[0]], encoded_run, resolved_spans[:0])

    def _receive(
        self, messages: Iterator[pa.RecordBatch]
    ) -> tuple[Run | None, np.ndarray]:
        runs = []
        resolved_spans = [np.empty(0, SPAN_DTYPE)]
        for batch in messages:
            runs += [
                front_decode(parts.as_py(), self.layout.text_width)
                for parts in batch["run"]
                if len(parts)
            ]
            resolved_spans += [
                np.frombuffer(zstandard.decompress(spans.as_py()), SPAN_DTYPE)
                for spans in batch["settled"]
            ]
        return merge_runs(runs) if runs else None, np.concatenate(resolved_spans)


def _build_message(
    bucket: int, encoded_run: list[bytes], resolved_spans: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "bucket": pa.array([int(bucket)], pa.int32()),
            "run": pa.array([encoded_run], pa.list_(pa.binary())),
            "settled": pa.array(
                [zstandard.compress(resolved_spans.tobytes(), 1)], pa.binary()
            ),
        }
    )


def _iter_suffixes(
    batches: Iterator[pa.RecordBatch],
    layout: SuffixLayout,
    hot_seeds: np.ndarray,
    turn: SeedPartition = SeedPartition(),
) -> Iterator[np.ndarray]:
    for batch in batches:
        for block in split_into_blocks(batch["text"]):
            doc_ids, checksums = (
                batch[name][block].to_numpy() for name in DOC_KEY_COLUMNS
            )
            yield from layout.sample(
                batch["text"][block], doc_ids, checksums, hot_seeds, turn
            )


def _rebatch(chunks: Iterator[np.ndarray], target_size: int) -> Iterator[np.ndarray]:
    buffer, n_rows = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        n_rows += len(chunk)
        if n_rows >= target_size:
            batch = np.concatenate(buffer)
            buffer = []
            n_rows = 0
            yield batch
    if n_rows:
        yield np.concatenate(buffer)


def _find_hot_seeds(
    texts: DataFrame, layout: SuffixLayout, threshold: int
) -> np.ndarray:
    """Find seeds that anchor more than about ``threshold`` distinct texts, such as the last words of a common line.

    These seeds would skew their buckets. Sampling is sufficient because they only affect load balancing.
    """

    def hash_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for suffixes in _iter_suffixes(batches, layout, np.empty(0, np.uint64)):
            yield pa.record_batch(
                {
                    "seed": layout.routes(suffixes).view("i8"),
                    "text": layout.text_hashes(suffixes).view("i8"),
                }
            )

    fraction = min(1.0, _SAMPLED_PER_HOT_SEED / max(threshold, 1))
    sampled = texts.sample(fraction, seed=0).mapInArrow(
        hash_suffixes, "seed long, text long"
    )
    counts = sampled.groupBy("seed").agg(count_distinct("text").alias("texts"))
    hot_seeds = (
        counts.filter(col("texts") >= fraction * threshold)
        .orderBy(desc("texts"))
        .limit(MAX_HOT_SEEDS)
    )
    return np.array([seed for seed, _ in hot_seeds.collect()], np.int64).view(np.uint64)


def _merge_spans_per_document(spans: DataFrame) -> DataFrame:
    spans_by_doc = spans.groupBy(*DOC_KEY_COLUMNS).agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    return spans_by_doc.withColumn("spans", merge_spans(col("spans")))


def _remove_spans(spans: Column) -> Column:
    def build_result(content: Column) -> Column:
        starts = concat(array(lit(0).cast("long")), spans["end"])
        ends = concat(spans["start"], array(length(content).cast("long")))
        segments = zip_with(
            starts, ends, lambda start, end: substring(content, start + 1, end - start)
        )
        return struct(
            length(content).cast("long").alias("n_bytes"),
            spans.alias("removed"),
            # array_join only accepts strings; casting to string and back preserves the bytes.
            array_join(segments.cast("array<string>"), "").cast("binary").alias("kept"),
        )

    return let(text_bytes(), build_result)
