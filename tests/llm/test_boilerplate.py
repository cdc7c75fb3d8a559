from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, hll_sketch_estimate

from orderflow.llm.boilerplate import (
    explode_lines,
    merge_sketches,
    remove_boilerplate,
    build_site_sketches,
    find_boilerplate_lines,
)
from orderflow.llm.plans import boilerplate_removal
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    doc_id_sort_key,
    sorted_rows,
)

COLUMNS = ["doc_id", "n_lines", "n_removed_lines", "text"]


def brute_force(
    rows: list[tuple], min_sites: int, keep_first: bool = False
) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc_id, text, _, site, *_ in rows:
        for line in filter(None, map(bytes.strip, (text or "").encode().split(b"\n"))):
            occurrences_by_line[line].append((doc_id_sort_key(doc_id), site))
    first_doc_by_line = {
        line: min(doc_key for doc_key, _ in occurrences) if keep_first else None
        for line, occurrences in occurrences_by_line.items()
        if len({site for _, site in occurrences}) >= min_sites
    }
    expected = []
    for doc_id, text, *_ in rows:
        lines, doc_key = text.split("\n") if text else [], doc_id_sort_key(doc_id)
        retained_lines = [
            line
            for line in lines
            if first_doc_by_line.get(line.encode().strip(), doc_key) == doc_key
        ]
        expected.append(
            (
                doc_id,
                len(lines),
                len(lines) - len(retained_lines),
                text and "\n".join(retained_lines),
            )
        )
    return sorted_rows(expected)


def test_threshold_counts_distinct_sites_not_occurrences(spark, as_if_large):
    hot_site_rows = [
        (doc_id, f"Our menu\nOn two sites\nStory {doc_id}", None, "hot")
        for doc_id in range(40)
    ]
    other_rows = [
        (40, "On two sites\n Accept cookies\r\n\nA\nAccept cookies", None, "b")
    ]
    other_rows += [
        (41, "Accept cookies", None, None),
        (42, "\nAccept cookies\nB\n", None, "c"),
    ]
    cleaned = dict(
        remove_boilerplate(
            make_documents(spark, hot_site_rows + other_rows), min_sites=3
        )
        .select("doc_id", "text")
        .collect()
    )
    assert cleaned == {row[0]: row[1] for row in hot_site_rows} | {
        40: "On two sites\n\nA",
        41: "",
        42: "\nB\n",
    }


def test_uses_exact_counts_near_threshold(spark):
    texts = [
        "\n".join(f"on {n} sites" for n in range(90, 111) if site < n)
        for site in range(110)
    ]
    rows = [(site, text, None, str(site)) for site, text in enumerate(texts)]
    lines_df = explode_lines(make_documents(spark, rows))
    coarse_sketches_df = merge_sketches(
        *(
            build_site_sketches(lines_df.filter(f"doc_id % 2 = {crawl}"), 5)
            for crawl in (0, 1)
        )
    )
    assert not coarse_sketches_df.filter(
        hll_sketch_estimate("sketch") != col("count")
    ).isEmpty()
    boilerplate_df = find_boilerplate_lines(
        lines_df, coarse_sketches_df, min_sites=100, margin=0.6
    )
    assert sorted(boilerplate_df.select("count", "sites").collect()) == [
        (n_sites, n_sites) for n_sites in range(100, 111)
    ]


@pytest.mark.parametrize("keep_first", [False, True])
def test_edge_case_documents_match_brute_force(odd_docs, keep_first):
    cleaned_df = remove_boilerplate(odd_docs, min_sites=2, keep_first=keep_first)
    assert sorted_rows(cleaned_df.select(*COLUMNS)) == brute_force(
        EDGE_CASE_DOCUMENTS, 2, keep_first
    )
    assert_columns_preserved(cleaned_df)


def test_empty_input_returns_no_rows(no_docs):
    assert remove_boilerplate(no_docs).collect() == []


def test_plan_matches_brute_force(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    expected = brute_force(rows, min_sites=10)
    assert (
        any(row[2] for row in expected)
        and sorted_rows(boilerplate_removal(spark, sample)) == expected
    )
