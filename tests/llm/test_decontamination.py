import hashlib
import random
import re
from collections import defaultdict
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from orderflow.llm.decontamination import decontaminate, find_contamination
from orderflow.llm.plans import benchmark_contamination
from orderflow.llm.suffix_array import END_SENTINEL, SuffixArray
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    sorted_rows,
    generate_text,
    table,
)

EDGE_CASE_ITEMS = [
    (1, None),
    (2, "?!"),
    (None, "ONE"),
    *[(10, generate_text(4, 12))] * 2,
    (9, "ab " * 40 + generate_text(4, 10)),
]


def items(spark, rows: list[tuple]):
    return table(spark, rows, item_id=pa.int64(), text=pa.string())


def split_words(text: str | None) -> tuple:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(
    rows: list[tuple], benchmark: list[tuple], window: int = 10
) -> list[tuple]:
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in benchmark:
        words = split_words(text)
        for start in range(max(len(words) - window + 1, 1) if words else 0):
            item_ids_by_ngram[words[start : start + window]].add(
                "" if item_id is None else str(item_id)
            )
    expected = []
    for doc_id, text in {row[:2] for row in rows}:
        words = split_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - size + 1):
                if words[start : start + size] in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_item_ids |= item_ids_by_ngram[words[start : start + size]]
        expected.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids),
                bool(matched_positions),
            )
        )
    return sorted_rows(expected)


def collect_results(report_df) -> list[tuple]:
    return sorted_rows(
        report_df.select("doc_id", "n_words", "n_hit", "item_ids", "contaminated")
    )


def test_suffixes_are_sorted_up_to_document_boundary():
    symbols = [
        *random.Random(1).choices([END_SENTINEL, 1, 2], [1, 30, 5], k=2000),
        END_SENTINEL,
    ]
    order = SuffixArray(np.array(symbols)).order.tolist()
    suffixes = [symbols[start : symbols.index(END_SENTINEL, start)] for start in order]
    assert sorted(order) == list(range(len(symbols))) and suffixes == sorted(suffixes)


def test_reports_longest_match_and_spans(spark):
    item_words = [f"w{i}" for i in range(30)]
    text = f"Intro: {', '.join(item_words[3:17]).upper()}! Then {' '.join(item_words[20:])} and {' '.join(item_words[:9])}"
    result = find_contamination(
        make_documents(spark, [(1, text)]), items(spark, [(7, " ".join(item_words))])
    ).first()
    assert (result.longest_match, list(map(tuple, result.spans)), result.n_hit) == (
        14,
        [(1, 15), (16, 26)],
        24,
    )


def test_reports_longest_of_overlapping_matches_for_repetitive_items(spark):
    rng = random.Random(3)
    item_words = [
        rng.choices("abc", weights, k=60)
        for weights in ([1, 1, 1], [1, 1, 0], [9, 1, 0], [1, 0, 0])
    ]
    doc_words = [
        [
            word
            for item in rng.choices(item_words, k=3)
            for word in item[rng.randrange(60) :][: rng.randrange(40)]
        ]
        for _ in range(120)
    ]
    rows, benchmark = (
        list(enumerate(map(" ".join, word_lists)))
        for word_lists in (doc_words, item_words)
    )
    report_df = find_contamination(
        make_documents(spark, rows), items(spark, benchmark), 6, shard_bytes=400
    )
    assert collect_results(report_df) == brute_force(rows, benchmark, window=6)
    for row in report_df.collect():
        longest = max(
            SequenceMatcher(None, doc_words[row.doc_id], item).find_longest_match().size
            for item in item_words
        )
        assert row.longest_match == (longest if longest >= 6 else 0)


def test_long_match_is_extended_once_not_from_every_position():
    tokens = np.random.default_rng(4).integers(1, 500, 3000)
    index = SuffixArray(
        np.concatenate([tokens, [END_SENTINEL], tokens[1000:], [END_SENTINEL]])
    )
    steps = index.search(
        np.append(tokens, -1), np.arange(len(tokens)), follow_all_to=10
    )
    starts_by_length = {length: starts.tolist() for length, starts, _, _ in steps}
    assert (
        len(starts_by_length[10]),
        starts_by_length[11],
        starts_by_length[2000],
        starts_by_length[3000],
    ) == (2991, [0, 1000], [0, 1000], [0])


def test_multiple_shards_and_benchmark_blocks_match_brute_force(spark):
    rng = random.Random(2)
    rows = [
        (doc_id, " ".join(rng.choices("abcde", k=rng.randrange(40))))
        for doc_id in range(80)
    ]
    benchmark = [
        (item_id, "-".join(rng.choices("ABCDE", k=rng.randrange(3, 12))))
        for item_id in range(12)
    ]
    report_df = find_contamination(
        make_documents(spark, rows),
        items(spark, benchmark),
        4,
        shard_bytes=300,
        block_bytes=80,
    )
    assert collect_results(report_df) == brute_force(rows, benchmark, window=4)


def test_edge_case_documents_and_items_match_brute_force(spark, odd_docs):
    assert collect_results(
        find_contamination(odd_docs, items(spark, EDGE_CASE_ITEMS))
    ) == brute_force(EDGE_CASE_DOCUMENTS, EDGE_CASE_ITEMS)


def test_removes_only_contaminated_rows(spark, odd_docs, as_if_large):
    cleaned_df = decontaminate(odd_docs, items(spark, [(1, generate_text(6, 30))]))
    assert sorted_rows(cleaned_df.select("doc_id", "text")) == sorted_rows(
        row[:2] for row in EDGE_CASE_DOCUMENTS if row[1] != generate_text(6, 30)
    )
    assert_columns_preserved(cleaned_df)


def test_empty_tables(spark, no_docs):
    assert decontaminate(no_docs, items(spark, EDGE_CASE_ITEMS)).count() == 0
    assert (
        decontaminate(
            make_documents(spark, [(1, "some text"), (2, None)]), items(spark, [])
        ).count()
        == 2
    )


def test_plan_matches_brute_force(spark, sample):
    rows, benchmark = (
        [
            tuple(row.values())
            for row in pq.read_table(f"{sample}/{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = [
        (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
            contaminated,
        )
        for doc_id, n_words, n_hit, item_ids, contaminated in brute_force(
            rows, benchmark
        )
    ]
    assert any(row[-1] for row in expected)
    assert sorted_rows(
        row[:6] for row in benchmark_contamination(spark, sample).collect()
    ) == sorted_rows(expected)
