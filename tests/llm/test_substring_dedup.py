import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, spark_partition_id

from orderflow.llm.plans import substring_removal
from orderflow.llm.sparse_suffixes import SuffixLayout
from orderflow.llm.string_runs import (
    front_code,
    front_decode,
    merge_runs,
    build_run,
    argsort_strings,
)
from orderflow.llm.substring_dedup import (
    MergeSort,
    SortSettings,
    remove_repeated_substrings,
)
from orderflow.session import default_settings
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    doc_id_sort_key,
    sorted_rows,
    generate_text,
)


def brute_force(rows: list[tuple], length: int = 50) -> list[tuple]:
    texts = [(doc_id, (text or "").encode()) for doc_id, text, *_ in rows]
    first_doc_by_substring = {}
    for doc_id, text in sorted(texts, key=lambda row: doc_id_sort_key(row[0])):
        for start in range(len(text) - length + 1):
            first_doc_by_substring.setdefault(text[start : start + length], doc_id)
    expected = []
    for doc_id, text in texts:
        is_removed = np.zeros(len(text), bool)
        for start in range(len(text) - length + 1):
            if first_doc_by_substring[text[start : start + length]] != doc_id:
                is_removed[start : start + length] = True
        spans = (
            np.flatnonzero(np.diff(is_removed, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        )
        expected.append(
            (
                doc_id,
                len(text),
                spans,
                np.frombuffer(text, np.uint8)[~is_removed].tobytes(),
            )
        )
    return sorted_rows(expected)


def collect_results(result_df) -> list[tuple]:
    return sorted_rows(
        (r.doc_id, r.n_bytes, list(map(list, r.removed)), bytes(r.kept))
        for r in result_df.collect()
    )


def make_sorted_run(strings: np.ndarray):
    return build_run(strings[argsort_strings(strings)])


@pytest.mark.parametrize("sizes", [[1], [1, 1], [700, 1, 40], [300] * 13])
def test_merge_runs_returns_sorted_strings_and_lcp_array(sizes):
    rng = np.random.default_rng(1)
    runs = [
        make_sorted_run(rng.choice(np.uint8([0, 7, 255]), (size, 7), p=[0.7, 0.2, 0.1]))
        for size in sizes
    ]
    merged = merge_runs([front_decode(front_code(run, 5), 5) for run in runs])
    expected = sorted(row.tobytes() for run in runs for row in run.strings)
    assert [row.tobytes() for row in merged.strings] == expected
    assert merged.lcp.tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *expected], expected)
    ]


def test_duplicates_require_fifty_bytes_and_never_span_document_boundaries(spark):
    passage = generate_text(1, 30).encode("ascii", "ignore").decode()
    rows = list(
        enumerate(
            [
                passage[:60],
                passage[60:],
                f"({passage[:49]})",
                f"<{passage[:50]}>",
                passage[30:90],
            ],
            1,
        )
    )
    removed = {
        doc_id: spans
        for doc_id, _, spans, _ in collect_results(
            remove_repeated_substrings(make_documents(spark, rows))
        )
    }
    assert removed == {1: [], 2: [], 3: [], 4: [[1, 51]], 5: []}


@pytest.mark.parametrize(
    ("length", "settings"),
    [
        (50, SortSettings(run_size=200, fan_out=3, passes=1)),
        (20, SortSettings(run_size=2000)),
    ],
)
def test_spliced_and_periodic_texts_match_brute_force_across_sort_settings(
    spark, length, settings
):
    rng = random.Random(length)
    source_texts = [
        generate_text(1, 40),
        "ab" * 60,
        "é" * 70,
        "\0" * 90,
        "".join(rng.choices("ab", k=300)),
    ]

    def sample_excerpt() -> str:
        start = rng.randrange(60)
        return rng.choice(source_texts)[
            start : start + rng.randrange(10, 90)
        ] + rng.choice(["", "x", "y"])

    rows = [
        (doc_id, "".join(sample_excerpt() for _ in range(4)))
        for doc_id in rng.sample(range(-50, 500), 60)
    ]
    rows += [
        (
            1000 + n,
            f"{generate_text(n, 6)} a line that is common to all of these {generate_text(n // 2, 6)}",
        )
        for n in range(90)
    ]
    result_df = remove_repeated_substrings(
        make_documents(spark, rows), length, settings
    )
    assert collect_results(result_df) == brute_force(rows, length)


def test_hot_seed_windows_are_distributed_across_buckets():
    texts = [
        f"{generate_text(n, 9)} a line that is common to all of these {generate_text(-n - 999, 9)}".encode()
        for n in range(500)
    ]
    layout, ids = SuffixLayout(50), np.arange(500)

    def count_texts_by_partition_key(hot_seeds: list) -> Counter:
        suffixes = np.concatenate(
            list(layout.sample(pa.array(texts), ids, ids, np.uint64(hot_seeds)))
        )
        return Counter(
            key
            for key, _ in set(
                zip(layout.routes(suffixes), layout.text_hashes(suffixes))
            )
        )

    hot_keys = [
        key for key, count in count_texts_by_partition_key([]).items() if count > 20
    ]
    assert hot_keys and max(count_texts_by_partition_key(hot_keys).values()) <= 20


def test_common_passage_does_not_cause_partition_skew(spark):
    passage = lit(generate_text(1, 30)[:52].encode())
    settings = SortSettings(run_size=1, passes=1)
    texts_df = (
        spark.range(0, 4000, numPartitions=4)
        .select("id", lit(0), passage)
        .toDF("doc_id", "checksum", "text")
    )
    merge_sort = MergeSort(
        SuffixLayout(50), settings, levels=1, fan_out=12, hot_seeds=np.uint64([])
    )
    with default_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}
    ):
        rows_per_partition = Counter(
            merge_sort.repeats(texts_df, turn=0).select(spark_partition_id()).collect()
        )
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 5


def test_edge_case_documents_match_brute_force(odd_docs):
    result_df = remove_repeated_substrings(odd_docs)
    assert collect_results(result_df) == brute_force(EDGE_CASE_DOCUMENTS)
    assert_columns_preserved(result_df, replaced=("kept",))


def test_empty_input_returns_no_rows(no_docs):
    assert collect_results(remove_repeated_substrings(no_docs)) == []


def test_plan_matches_brute_force(spark, samples):
    rows = [
        tuple(row.values())
        for row in pq.read_table(samples / "sf0.001/documents.parquet").to_pylist()
    ]
    assert sorted_rows(
        substring_removal(spark, str(samples / "sf0.001"))
    ) == sorted_rows(
        (
            doc_id,
            size,
            size - len(deduped_text),
            len(spans),
            hashlib.sha256(deduped_text).hexdigest(),
        )
        for doc_id, size, spans, deduped_text in brute_force(rows)
    )
