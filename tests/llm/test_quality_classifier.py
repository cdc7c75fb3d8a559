import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from orderflow.llm import quality_classifier
from orderflow.llm.plans import quality_scores
from orderflow.llm.quality_classifier import (
    STATISTICS,
    FourierFeatures,
    fit_quality_model,
    fit_isotonic_regression,
    score_quality,
    with_statistics,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, assert_columns_preserved, table


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(20, 3))
    features = FourierFeatures.draw(np.zeros(3), np.full(3, 2.0), 20_000, seed=0).of(
        pa.array(list(points))
    )[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / (2 * 2.0**2))
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_calibration_pools_non_monotonic_bins():
    bins = [(0.1, 1, 10), (0.2, 6, 10), (0.3, 5, 10), (0.4, 1, 20), (0.5, 5, 5)]
    assert fit_isotonic_regression(bins) == [
        (0.1, 0.1),
        (0.2, 0.3),
        (0.3, 0.3),
        (0.4, 0.3),
        (0.5, 1),
    ]


def test_distributed_fit_matches_ridge_solution_and_learns_nonlinear_boundary(
    spark, monkeypatch
):
    monkeypatch.setattr(quality_classifier, "_EXAMPLES_PER_TASK", 100)
    points = np.pad(
        np.random.default_rng(2).normal(size=(900, 2)),
        [(0, 0), (0, len(STATISTICS) - 2)],
    )
    in_circle = (np.linalg.norm(points, axis=1) < 1.2).astype(int)
    rows = list(zip(range(900), points.tolist(), in_circle.tolist(), strict=True))
    examples_df = table(
        spark,
        rows,
        id=pa.int64(),
        statistics=pa.list_(pa.float64()),
        quality=pa.int32(),
    )
    model = fit_quality_model(examples_df.filter("id < 600"))

    features = model.features.of(pa.array(list(points[:600])))
    expected_weights = np.linalg.lstsq(
        features.T @ features + 0.1 * np.eye(257), features.T @ in_circle[:600]
    )[0]
    assert model.weights == pytest.approx(expected_weights, abs=1e-6)
    held_out_df = score_quality(examples_df.filter("id >= 600"), model)
    scores, labels = np.transpose(held_out_df.select("score", "quality").collect())
    assert np.mean((scores >= 0.5) == labels) > 0.93 and scores.mean() == pytest.approx(
        labels.mean(), abs=0.04
    )


def test_scores_depend_only_on_text_with_edge_case_documents_and_null_labels(odd_docs):
    stats_df = with_statistics(odd_docs)
    scored_df = score_quality(
        stats_df, fit_quality_model(stats_df.withColumn("quality", col("doc_id") > 3))
    )
    rows = scored_df.select(coalesce("text", lit("")), F.round("score", 9)).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in rows
    )
    assert len(set(rows)) == len({text for text, _ in rows})
    assert_columns_preserved(scored_df, replaced=("score",))


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (0, 0), (1, 1)])
def test_score_is_constant_with_fewer_than_two_classes(odd_docs, no_docs, label, score):
    stats_df = with_statistics(odd_docs.filter("doc_id = 5"))
    model = fit_quality_model(stats_df.withColumn("quality", lit(label)))
    assert score_quality(stats_df, model).first().score == score
    assert score_quality(with_statistics(no_docs), model).collect() == []


def test_plan_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample, tmp_path
):
    labels = pq.read_table(f"{sample}/labels.parquet").to_pylist()
    held_out = {
        row["doc_id"]: row["quality"]
        for row in labels
        if zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1
    }
    flipped_labels = [
        row | {"quality": row["quality"] ^ (row["doc_id"] in held_out)}
        for row in labels
    ]
    pq.write_table(pa.Table.from_pylist(flipped_labels), tmp_path / "labels.parquet")
    pq.write_table(
        pq.read_table(f"{sample}/documents.parquet"), tmp_path / "documents.parquet"
    )

    rows, flipped_rows = (
        sorted(quality_scores(spark, data_dir).collect())
        for data_dir in (sample, str(tmp_path))
    )
    assert [row.score for row in rows] == pytest.approx(
        [row.score for row in flipped_rows]
    )
    is_correct = [
        row.held_out and row.predicted == held_out[row.doc_id]
        for row in rows
        if row.doc_id in held_out
    ]
    assert np.mean(is_correct) > 0.95
