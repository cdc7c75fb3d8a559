import random
import re

import pyarrow.parquet as pq

from orderflow.llm.license_templates import TEMPLATES, LicenseTemplate
from orderflow.llm.licenses import ROWS_PER_BAND, build_indexes, scan_licenses
from orderflow.llm.plans import license_scan
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    generate_text,
)


def shingles(text: str) -> list[tuple]:
    words = text.split()
    return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]


def max_containment(text: str, template: str) -> float:
    text_shingles = shingles(text)
    template_shingles = shingles(template)
    span = len(template_shingles) * 5 // 4
    return max(
        len(set(text_shingles[i : i + span]) & set(template_shingles))
        for i in range(len(text_shingles))
    ) / len(set(template_shingles))


def test_lsh_band_settings_bound_false_negative_rate():
    for index in build_indexes(
        TEMPLATES, min_containment=0.8, shingle_words=5, max_miss_chance=0.001
    ):
        assert (1 - index.least_similarity**ROWS_PER_BAND) ** index.bands <= 0.001
        assert all(
            pattern.span + index.stride - 1 <= index.window
            for pattern in index.patterns
        )


def test_uniquely_identifies_each_template_in_reflowed_comment(spark):
    comments = [
        re.sub(r"(\S+\s+\S+\s+\S+)\s+", "\\1\n * ", template.text).upper()
        for template in TEMPLATES
    ]
    rows = [
        (
            i,
            f"{generate_text(i, i * 7)}\n/* {comment} */\n{generate_text(-i, i % 3 * 50)}",
        )
        for i, comment in enumerate(comments)
    ]
    for row in scan_licenses(make_documents(spark, rows)).collect():
        (match,) = row.license_matches
        assert (row.licenses, match.containment) == ([TEMPLATES[row.doc_id].license], 1)
        assert row.text.encode()[
            match.start_byte : match.end_byte
        ].decode() == comments[row.doc_id].rstrip(".")


def test_containment_of_edited_licenses_matches_brute_force(spark):
    rng = random.Random(4)
    template_text = " ".join(f"clause{i}" for i in range(64))
    rows = []
    for doc_id in range(150):
        words = template_text.split()
        for position in rng.sample(range(55), rng.randrange(5)):
            words[position : position + rng.randrange(2)] = ["changed"] * rng.choice(
                [0, 1, 12]
            )
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id, rng.randrange(90)),
                        *words,
                        generate_text(1, rng.randrange(90)),
                    ]
                ),
            )
        )
    scanned_rows = scan_licenses(
        make_documents(spark, rows), [LicenseTemplate("Own", template_text)]
    ).collect()
    actual = {
        row.doc_id: row.license_matches[0].containment
        for row in scanned_rows
        if row.licenses
    }
    assert actual == {
        doc_id: containment
        for doc_id, text in rows
        if (containment := max_containment(text, template_text)) >= 0.8
    }
    assert 50 < len(actual) < 140


def test_detects_notice_at_end_of_long_document_but_not_across_documents(spark):
    rows = [
        (1, "Released under"),
        (2, "the MIT License"),
        (3, generate_text(3, 200_000) + " All rights reserved"),
    ]
    scanned_df = scan_licenses(make_documents(spark, rows, partitions=1))
    assert dict(scanned_df.select("doc_id", "licenses").collect()) == {
        1: [],
        2: [],
        3: ["All-Rights-Reserved"],
    }


def test_edge_case_documents_have_no_license(odd_docs, no_docs):
    scanned_df = scan_licenses(odd_docs)
    assert scanned_df.select("licenses", "license_matches").collect() == [
        ([], [])
    ] * len(EDGE_CASE_DOCUMENTS)
    assert_columns_preserved(scanned_df, replaced=("licenses",))
    assert scan_licenses(no_docs).collect() == []


def test_plan_matches_substring_search(spark, sample):
    notices = {
        "All-Rights-Reserved": "all rights reserved",
        "Apache-2.0": "apache license version 2 0",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
        "GPL-3.0": "gnu general public license version 3",
        "MIT": "released under the mit license",
    }
    expected = {}
    for row in pq.read_table(f"{sample}/documents.parquet").to_pylist():
        normalized_text = " ".join(re.findall(r"\w+", row["text"].lower()))
        expected[row["doc_id"]] = [
            name
            for name, notice in notices.items()
            if f" {notice} " in f" {normalized_text} "
        ]
    assert any(expected.values())
    assert (
        dict(license_scan(spark, sample).select("doc_id", "licenses").collect())
        == expected
    )
