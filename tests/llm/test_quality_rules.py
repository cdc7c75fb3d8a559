import re
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from orderflow.llm.plans import quality_verdicts
from orderflow.llm.quality_rules import (
    expectation_maximisation,
    fit_label_model,
    with_text_metrics,
    with_quality_labels,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    assert_columns_preserved,
    make_documents,
    sorted_rows,
    generate_text,
)

COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def brute_force(rows: list[tuple]) -> list[tuple]:
    expected = []
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        lines = [line for line in (text or "").split("\n") if line.encode().strip()]
        trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        counts = Counter(trigrams)
        n_repeat_words = len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        )
        metrics = (
            len(words),
            sum(map(len, words)),
            len(re.findall("[#*$%&|<>]", text or "")),
        )
        base_failed = len(words) < 50 or 2 * n_repeat_words > len(words)
        expected.append(
            (
                doc_id,
                *metrics,
                len(lines) - len(set(lines)),
                n_repeat_words,
                base_failed,
            )
        )
    return sorted_rows(expected)


def classify_documents(docs_df):
    metrics_df = with_text_metrics(docs_df)
    return with_quality_labels(metrics_df, fit_label_model(metrics_df))


def test_em_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(1)
    accuracies = np.array([0.95, 0.85, 0.7, 0.55, 0.3])
    labels = np.where(rng.random((40_000, 1)) < 0.75, 1, -1)
    votes = np.where(rng.random((40_000, 5)) < accuracies, labels, -labels) * (
        rng.random((40_000, 5)) < 0.7
    )
    prior, estimated_accuracies = expectation_maximisation(
        list(Counter(map(tuple, votes.tolist())).items()), 5
    )
    assert [prior, *estimated_accuracies] == pytest.approx(
        [0.75, *accuracies], abs=0.02
    )


def test_tolerates_one_rule_violation_but_rejects_multiple(spark):
    texts = [
        f"the story of {generate_text(seed, 80)} and how to end in peace."
        for seed in range(40)
    ]
    texts[0] = texts[0].rstrip(".")
    texts[1] = texts[1].upper().replace(" ", "!! ")
    texts[2] = texts[2].replace(" ", "### ")
    texts[3] = "the story of a text that is in order and to the point, but short."
    results = sorted(
        classify_documents(make_documents(spark, list(enumerate(texts)))).collect()
    )
    assert [row.doc_id for row in results if not row.kept] == [1, 2, 3]
    assert (
        results[0].objections == ["finished_lines"]
        and results[3].quality_probability > 0.5
    )


def test_edge_case_documents_match_brute_force_without_python_workers(odd_docs):
    result_df = classify_documents(odd_docs)
    assert sorted_rows(result_df.select(*COLUMNS)) == brute_force(EDGE_CASE_DOCUMENTS)
    assert result_df.where("kept AND base_failed").isEmpty()
    assert not re.search(
        "Python|Arrow|Pandas|Exchange",
        result_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert_columns_preserved(result_df, replaced=("n_words", "kept"))


def test_empty_input_returns_no_rows(no_docs):
    assert classify_documents(no_docs).collect() == []


def test_plan_matches_brute_force_metrics_and_agrees_with_labels(spark, sample):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample}/documents.parquet").to_pylist()
    ]
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{sample}/labels.parquet").to_pylist()
    }
    results = quality_verdicts(spark, sample).collect()
    assert sorted_rows(row[:7] for row in results) == brute_force(rows)
    for quality in (0, 1):
        predictions = [
            row.kept
            for row in results
            if labels.get(row.doc_id) == quality and not row.base_failed
        ]
        assert np.mean(predictions) == pytest.approx(quality, abs=0.05)
