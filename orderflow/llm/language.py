"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar vector. A trigram binds its letters by multiplying their vectors, each
rotated by its position. Trigram vectors are bundled (summed) into text vectors, and text vectors into language
prototypes. Texts are classified by highest cosine similarity. Model size is independent of corpus size.
"""

import hashlib
import unicodedata
from collections import defaultdict
from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from orderflow.llm.blocks import split_into_blocks, map_text_blocks
from orderflow.llm.documents import (
    get_unused_column_name,
    sum_vectors,
    text_bytes,
    with_struct_fields,
)

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000
# Three times the typical cosine similarity of unrelated vectors, which is about 1 / sqrt(DIMENSIONS).
MIN_SCORE = 0.066
_MAX_TEXTS_PER_BLOCK = 128
_CHARACTERS_PER_STEP = 1 << 21
_TRIGRAMS_PER_STEP = 2048


@dataclass(frozen=True)
class LanguageProfiles:
    """The fitted ``languages`` in sorted order, each with one unit-norm row in ``prototypes``."""

    languages: list[str]
    prototypes: np.ndarray


def fit_language_profiles(
    labelled_docs: DataFrame, dimensions: int = DIMENSIONS
) -> LanguageProfiles:
    """Fit one prototype vector per ``lang`` label, weighting all texts equally.

    Rows with a null ``lang`` or no letters are ignored, so the result may contain no languages.
    ``dimensions`` must be a multiple of eight.
    """

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(lambda: np.zeros(dimensions))
        for batch in batches:
            for block in split_into_blocks(
                batch["text"], max_rows=_MAX_TEXTS_PER_BLOCK
            ):
                labels = batch["lang"][block].dictionary_encode()
                vectors = _sum_text_vectors(
                    _decode_and_normalize(batch["text"][block]),
                    labels.indices.to_numpy(),
                    dimensions,
                )
                for language, vector in zip(
                    labels.dictionary.to_pylist(), vectors, strict=True
                ):
                    sums[language] += vector
        for language, total in sums.items():
            if total.any():
                yield pa.record_batch({"lang": [language], "vector": [total]})

    texts = (
        labelled_docs.select(make_valid_utf8(col("lang").cast("string")), text_bytes())
        .toDF("lang", "text")
        .dropna()
    )
    totals = sum_vectors(
        texts.mapInArrow(compute_partial_sums, "lang string, vector array<double>"),
        ["lang"],
    )
    cells = totals.limit(MAX_LANGUAGES * dimensions + 1).toArrow()
    if cells.num_rows > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    # Sort on the driver: for a sort with a limit, Spark would allocate a buffer for that many rows in every task.
    cells = cells.sort_by([("lang", "ascending"), ("cell", "ascending")])
    prototypes = _l2_normalize(cells["total"].to_numpy().reshape(-1, dimensions))
    return LanguageProfiles(cells["lang"].unique().to_pylist(), prototypes)


def identify_language(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add the predicted language as ``lang_pred`` and its cosine similarity, from 0 to 1, as ``score``.

    Ties go to the language that sorts first. Texts that are null or have no letters get ``und`` with score 0,
    as do all texts if ``profiles`` has no languages. Prediction uses the full text and no other columns.
    """
    return with_struct_fields(docs, _predict_language(profiles))


def filter_by_language(
    docs: DataFrame,
    profiles: LanguageProfiles,
    wanted: Collection[str] | None = None,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep documents in a ``wanted`` language (default: any fitted language) that score at least ``min_score``.

    Texts with no letters or in an unknown script are dropped. If ``profiles`` has no languages, all rows are kept.
    """
    if not profiles.languages:
        return docs
    prediction_column = get_unused_column_name(docs, "prediction")
    languages = list(profiles.languages if wanted is None else wanted)
    is_accepted = col(prediction_column)["lang_pred"].isin(languages) & (
        col(prediction_column)["score"] >= min_score
    )
    return (
        docs.withColumn(prediction_column, _predict_language(profiles))
        .filter(is_accepted)
        .drop(prediction_column)
    )


def _predict_language(profiles: LanguageProfiles) -> Column:
    def predict(block: pa.Array) -> tuple:
        if not profiles.languages:
            return [UNDETERMINED] * len(block), np.zeros(len(block))
        texts = _decode_and_normalize(block)
        vectors = _sum_text_vectors(
            texts, np.arange(len(texts)), profiles.prototypes.shape[1]
        )
        similarities = _l2_normalize(vectors) @ profiles.prototypes.T
        best_matches = zip(texts, similarities.argmax(axis=1), strict=True)
        predictions = [
            profiles.languages[best_index] if text else UNDETERMINED
            for text, best_index in best_matches
        ]
        return predictions, similarities.max(axis=1).clip(0, 1)

    return map_text_blocks(
        predict, "lang_pred string, score double", max_rows=_MAX_TEXTS_PER_BLOCK
    )


def _decode_and_normalize(block: pa.Array) -> list[str]:
    """Decode and lowercase the texts, replacing any that have no letters with an empty string."""
    texts = (text.decode(errors="replace") for text in block.to_pylist())
    return [text.lower() if any(map(str.isalpha, text)) else "" for text in texts]


def _sum_text_vectors(
    texts: list[str], group_ids: np.ndarray, dimensions: int
) -> np.ndarray:
    """Encode each text as an approximately unit-norm vector and sum the vectors per group.

    Trigrams are weighted by the square root of their count so that heavily repeated words do not dominate.
    """
    alphabet, text_indices, trigrams, counts = _count_trigrams(texts)
    weights = np.sqrt(counts / np.bincount(text_indices, counts)[text_indices])
    unique_trigrams, offsets, trigram_indices = np.unique(
        trigrams, return_index=True, return_inverse=True
    )
    offsets = np.append(offsets, len(trigrams))
    letter_bits = np.array(
        [_hash_letter_to_bits(letter, dimensions) for letter in alphabet]
    )
    rotated = [np.roll(letter_bits, shift, axis=1) for shift in range(3)]

    group_vectors = np.zeros((group_ids.max() + 1, dimensions))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_STEP):
        chunk = unique_trigrams[start : start + _TRIGRAMS_PER_STEP]
        first, middle, last = np.unravel_index(chunk, (len(alphabet),) * 3)
        # A set bit encodes -1, so multiplying signs is equivalent to XOR.
        trigram_bits = np.unpackbits(
            rotated[2][first] ^ rotated[1][middle] ^ rotated[0][last], axis=1
        )
        chunk_slice = slice(offsets[start], offsets[start + len(chunk)])
        flat_indices = (
            group_ids[text_indices[chunk_slice]] * len(chunk)
            + trigram_indices[chunk_slice]
            - start
        )
        weight_matrix = np.bincount(
            flat_indices, weights[chunk_slice], len(group_vectors) * len(chunk)
        ).reshape(len(group_vectors), -1)
        group_vectors += weight_matrix.sum(axis=1, keepdims=True) - 2 * (
            weight_matrix.astype(np.float32) @ trigram_bits.astype(np.float32)
        )
    return group_vectors


def _count_trigrams(
    texts: list[str],
) -> tuple[list[str], np.ndarray, np.ndarray, np.ndarray]:
    """Return the alphabet and parallel arrays of text indices, trigram codes and counts, sorted by trigram.

    Characters other than letters and marks are treated as spaces. Trigrams centered on a space are skipped.
    """
    code_points = np.frombuffer(f" {' '.join(texts)} ".encode("utf-32-le"), np.uint32)
    letter_id_lookup = np.zeros(code_points.max() + 1, np.int64)
    letter_id_lookup[code_points] = 1
    letters = [
        code_point
        for code_point in np.flatnonzero(letter_id_lookup)
        if unicodedata.category(chr(code_point))[0] in "LM"
    ]
    alphabet_size = len(letters) + 1
    letter_id_lookup[:] = 0
    letter_id_lookup[letters] = np.arange(1, alphabet_size)
    text_indices = np.repeat(
        np.arange(len(texts), dtype=np.uint8), [len(text) + 1 for text in texts]
    )
    key_dtype = np.uint32 if alphabet_size**3 * len(texts) < 2**32 else np.int64
    partial_counts = []
    for start in range(0, len(text_indices), _CHARACTERS_PER_STEP):
        letter_ids = letter_id_lookup[
            code_points[start : start + _CHARACTERS_PER_STEP + 2]
        ]
        codes = (
            letter_ids[:-2] * alphabet_size + letter_ids[1:-1]
        ) * alphabet_size + letter_ids[2:]
        keys = codes * len(texts) + text_indices[start : start + len(codes)]
        partial_counts.append(
            np.unique(keys.astype(key_dtype)[letter_ids[1:-1] > 0], return_counts=True)
        )
    unique_keys, counts = map(np.concatenate, zip(*partial_counts, strict=True))
    if len(partial_counts) > 1:
        unique_keys, inverse_indices = np.unique(unique_keys, return_inverse=True)
        counts = np.bincount(inverse_indices, counts)
    trigrams, text_indices = np.divmod(unique_keys.astype(np.int64), len(texts))
    return [" ", *map(chr, letters)], text_indices, trigrams, counts


def _hash_letter_to_bits(letter: str, dimensions: int) -> np.ndarray:
    """Hash a letter of any script to a packed bit vector, so tasks get identical vectors without a lookup table."""
    return np.frombuffer(
        hashlib.shake_128(letter.encode()).digest(dimensions // 8), np.uint8
    )


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
