"""Score document quality with kernel ridge regression on text statistics, calibrated to a probability.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear problem.
Each partition computes a partial sum of the normal equations, so training uses every labeled row without
collecting any to the driver.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from orderflow.llm.blocks import map_text_blocks
from orderflow.llm.documents import sum_vectors, with_struct_fields
from orderflow.sources.scratch import materialize, release

NUM_FEATURES = 256
RIDGE_PENALTY = 0.1
CALIBRATION_STEP = 0.002
_EXAMPLES_PER_TASK = 20_000

# Each byte class contributes one statistic: the fraction of the text's bytes in that class.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "white_space": string.whitespace.encode(),
    "stops": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#*$%&|<>",
    "non_ascii": bytes(range(128, 256)),
}
_SIZE_STATISTICS = ["words", "bytes_per_word", "words_per_line"]
_RATIO_STATISTICS = [
    "distinct_words",
    "doubled_words",
    "distinct_lines",
    "finished_lines",
    *_BYTE_CLASSES,
]
STATISTICS = [*_SIZE_STATISTICS, *_RATIO_STATISTICS]


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel on standardized statistics."""

    mean: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, bandwidths: np.ndarray, count: int, seed: int
    ) -> "FourierFeatures":
        rng = np.random.default_rng(seed)
        return cls(
            mean,
            rng.normal(size=(len(mean), count)) / bandwidths[:, None],
            rng.uniform(0, 2 * np.pi, count),
        )

    def of(self, statistics: pa.Array) -> np.ndarray:
        """Return the feature matrix, one row per document. The last column is the intercept term."""
        centered = (
            statistics.flatten().to_numpy().reshape(-1, len(self.mean)) - self.mean
        )
        features = np.cos(centered @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.hstack([features, np.ones((len(features), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` on the features, and a monotonic calibration curve from ``raw_scores`` to ``probabilities``."""

    features: FourierFeatures
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add a ``statistics`` column with the ``STATISTICS`` of the full text. All are zero for null or empty text."""
    class_masks = np.array(
        [np.isin(np.arange(256), list(members)) for members in _BYTE_CLASSES.values()],
        float,
    )

    def compute_block_statistics(block: pa.Array) -> tuple:
        return (
            [_compute_text_statistics(text, class_masks) for text in block.to_pylist()],
        )

    return with_struct_fields(
        docs, map_text_blocks(compute_block_statistics, "statistics array<double>")
    )


def fit_quality_model(
    examples_df: DataFrame,
    label: str = "quality",
    n_features: int = NUM_FEATURES,
    penalty: float = RIDGE_PENALTY,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to rows with ``statistics`` and a ``label`` of 0 or 1. Rows with a null label are ignored.

    Rows are not deduplicated. With no training examples every score is 0.5, and with a single class
    every score equals that class's label.
    """
    labeled_df = materialize(
        examples_df.select(
            "statistics", col(label).cast("double").alias("label")
        ).dropna()
    )
    stat_cols = [col("statistics")[i] for i in range(len(STATISTICS))]
    count, *moments = labeled_df.agg(
        F.count("*"), *map(avg, stat_cols), *map(stddev_pop, stat_cols)
    ).first()
    mean, stddev = np.nan_to_num(np.array(moments, float)).reshape(2, -1)
    # Scale the bandwidth to the typical distance between standardized rows so the kernel stays discriminative.
    bandwidths = math.sqrt(len(stat_cols)) * np.where(stddev > 1e-9, stddev, 1)
    feature_map = FourierFeatures.draw(mean, bandwidths, n_features, seed)

    train_df = labeled_df.coalesce(max(1, math.ceil(count / _EXAMPLES_PER_TASK)))
    gram, rhs = _compute_normal_equations(train_df, feature_map)
    # Avoid ``inv``: its multithreaded factorization can deadlock in a process that has forked, as PySpark's has.
    gram_inv = np.linalg.pinv(gram + penalty * np.eye(len(gram)), hermitian=True)
    weights = gram_inv @ rhs
    calibration_curve = (
        fit_isotonic_regression(
            _compute_leave_one_out_histogram(train_df, feature_map, weights, gram_inv)
        )
        if count
        else [(0.0, 0.5)]
    )
    release(labeled_df)
    return QualityModel(feature_map, weights, *np.transpose(calibration_curve))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1, using only each row's ``statistics`` column."""

    @arrow_udf("double")
    def predict_probability(statistics: pa.Array) -> pa.Array:
        return pa.array(
            np.interp(
                model.features.of(statistics) @ model.weights,
                model.raw_scores,
                model.probabilities,
            )
        )

    return docs.withColumn("score", predict_probability("statistics"))


def fit_isotonic_regression(
    bins: list[tuple[float, float, int]],
) -> list[tuple[float, float]]:
    """Fit a monotonic ``(score, rate)`` curve to sorted ``(score, positives, count)`` bins (pool adjacent violators)."""
    pools: list[tuple[float, int, int]] = []
    for _, positives, count in bins:
        n_bins = 1
        while pools and pools[-1][0] / pools[-1][1] > positives / count:
            prev_pool = pools.pop()
            positives, count, n_bins = (
                positives + prev_pool[0],
                count + prev_pool[1],
                n_bins + prev_pool[2],
            )
        pools.append((positives, count, n_bins))
    positive_rates = [
        positives / count for positives, count, n_bins in pools for _ in range(n_bins)
    ]
    return [
        (score, rate) for (score, _, _), rate in zip(bins, positive_rates, strict=True)
    ]


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Return Z'Z and Z'y for the feature matrix Z and label vector y."""
    dim = len(feature_map.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dim, dim + 1))
        for batch in batches:
            features = feature_map.of(batch["statistics"])
            total += features.T @ np.column_stack([features, batch["label"].to_numpy()])
        yield pa.record_batch({"vector": [total.ravel()]})

    cells = sum_vectors(
        train_df.mapInArrow(sum_partition, "vector array<double>")
    ).toArrow()
    sums = np.zeros((dim, dim + 1))
    sums.flat[cells["cell"].to_numpy()] = cells["total"].to_numpy()
    return sums[:, :-1], sums[:, -1]


def _compute_leave_one_out_histogram(
    train_df: DataFrame,
    feature_map: FourierFeatures,
    weights: np.ndarray,
    gram_inv: np.ndarray,
) -> list:
    """Return a histogram of raw leave-one-out scores as sorted ``(score, positives, count)`` bins.

    These scores have a closed form for ridge regression, so no separate calibration set is needed.
    """

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = feature_map.of(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = ((features @ gram_inv) * features).sum(axis=1)
            scores = ((features @ weights - leverage * labels) / (1 - leverage)).clip(
                -1, 2
            )
            yield pa.record_batch(
                {
                    "score": np.round(scores / CALIBRATION_STEP) * CALIBRATION_STEP,
                    "label": labels,
                }
            )

    scored_df = train_df.mapInArrow(score_leave_one_out, "score double, label double")
    return sorted(
        map(
            tuple,
            scored_df.groupBy("score").agg(F.sum("label"), F.count("*")).collect(),
        )
    )


def _compute_text_statistics(text: bytes, class_masks: np.ndarray) -> np.ndarray:
    """Compute the text's statistics, applying log1p to sizes and square roots to ratios to stabilize variance."""
    words = text.split()
    lines = list(filter(None, map(bytes.strip, text.split(b"\n"))))
    n_bytes, n_words, n_lines = (max(len(parts), 1) for parts in (text, words, lines))
    ratios = [
        len(set(words)) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / n_lines,
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / n_lines,
        *class_masks
        @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
        / n_bytes,
    ]
    return np.concatenate(
        [
            np.log1p([len(words), len(text) / n_words, len(words) / n_lines]),
            np.sqrt(ratios),
        ]
    )
