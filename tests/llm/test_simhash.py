import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql.functions import spark_partition_id

from orderflow.llm.plans import near_duplicates
from orderflow.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    doc_id_sort_key,
    sorted_rows,
    generate_text,
    table,
)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def brute_force(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    component_ids = {}
    for doc_id, start in sorted(fingerprints, key=lambda row: doc_id_sort_key(row[0])):
        stack = [start]
        while stack:
            if (bits := stack.pop()) not in component_ids:
                component_ids[bits] = doc_id
                stack += [
                    other
                    for _, other in fingerprints
                    if (bits ^ other).bit_count() <= 2
                ]
    return sorted_rows(
        (doc_id, f"{bits:016x}", component_ids[bits]) for doc_id, bits in fingerprints
    )


def collect_results(clusters_df) -> list[tuple]:
    return sorted_rows(
        (r.doc_id, f"{r.fingerprint % 2**64:016x}", r.component_id)
        for r in clusters_df.collect()
    )


@pytest.mark.parametrize("distance", [0, 1, 2, 3])
def test_grid_join_finds_exactly_the_pairs_within_hamming_distance(spark, distance):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, 0x5555555555555555, rng.getrandbits(64)]
    bit_flips = [
        rng.sample([0, 1, 2, 3, 31, 32, 62, 63], rng.randrange(4)) for _ in range(40)
    ]
    unsigned = {
        centre ^ sum(1 << bit for bit in bits)
        for centre in centres
        for bits in bit_flips
    }
    values = sorted(np.array(list(unsigned), np.uint64).view(np.int64).tolist())
    pairs_df = find_near_duplicate_pairs(
        table(spark, [(value,) for value in values], fingerprint=pa.int64()), distance
    )
    expected = (
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
    assert sorted_rows(pairs_df) == sorted_rows(expected)


def test_transitive_clusters_of_overlapping_texts_match_brute_force(spark, as_if_large):
    words = generate_text(1, 2200).split()
    rows = [
        (step * 37 % 61, " ".join(words[step * 3 : step * 3 + 2000]))
        for step in range(60)
    ]
    expected = brute_force(rows)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected}) / 2
    assert (
        collect_results(cluster_near_duplicates(make_documents(spark, rows)))
        == expected
    )


def test_edge_case_documents_match_brute_force(odd_docs):
    assert collect_results(cluster_near_duplicates(odd_docs)) == brute_force(
        EDGE_CASE_DOCUMENTS
    )


def test_deduplication_keeps_one_row_per_cluster(odd_docs):
    deduped_df = drop_near_duplicates(odd_docs)
    assert sorted_rows(deduped_df.select("doc_id")) == sorted_rows(
        {row[2:] for row in brute_force(EDGE_CASE_DOCUMENTS)}
    )
    assert deduped_df.filter("doc_id = 6").first().text == generate_text(6, 30)
    assert_columns_preserved(deduped_df)


def test_empty_input_returns_no_rows(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_plan_matches_brute_force(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    assert sorted_rows(
        row[:3] for row in near_duplicates(spark, sample).collect()
    ) == brute_force(rows)


def test_skewed_duplicates_form_one_cluster_spread_across_partitions(
    spark, as_if_large
):
    text_expr = "if(id % 3 = 0, 'one and the same text', concat_ws(' ', id, md5(string(id)), -id)) AS text"
    clusters_df = cluster_near_duplicates(
        spark.range(0, 24_000, numPartitions=8).selectExpr("id AS doc_id", text_expr)
    )
    assert sorted_rows(
        clusters_df.filter("component_size > 1").groupBy("component_id").count()
    ) == [(0, 8000)]
    assert (
        len(
            set(
                clusters_df.filter("component_id = 0")
                .select(spark_partition_id())
                .collect()
            )
        )
        > 2
    )
