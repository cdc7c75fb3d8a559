"""Detect license text anywhere in a document, including reflowed or lightly edited copies.

A license notice is a small fraction of a page, so whole-page similarity is low, while a window of about the
notice's size scores high. Templates are therefore grouped by size, and each group slides overlapping windows
over the text. Templates that share a MinHash band with a window become candidates and are verified word by word.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from orderflow.llm.blocks import (
    Words,
    get_data_and_offsets,
    sliding_uint64,
    lengths_to_segment_ids,
    map_text_blocks,
    concat_ranges,
    splitmix64_finalize,
    split_words,
)
from orderflow.llm.documents import with_struct_fields
from orderflow.llm.license_templates import TEMPLATES, LicenseTemplate

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
MAX_FALSE_NEGATIVE_RATE = 0.001
ROWS_PER_BAND = 2
MAX_TEMPLATE_BYTES = 16 << 20
_STRIDES_PER_WINDOW = 3
_RESULT_SCHEMA = """licenses array<string>,
    license_matches array<struct<license: string, containment: double, start_byte: long, end_byte: long>>"""


class LicenseMatch(NamedTuple):
    license: str
    containment: float
    start_byte: int
    end_byte: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    shingle_words: int = SHINGLE_WORDS,
    max_miss_chance: float = MAX_FALSE_NEGATIVE_RATE,
) -> DataFrame:
    """Add each document's sorted ``licenses`` and its ``license_matches`` in one pass without a shuffle.

    A template of n shingles matches where n / ``min_containment`` consecutive shingles of the text contain
    at least ``min_containment`` of its distinct shingles. A template shorter than ``shingle_words`` is a single
    shingle. Case and ASCII punctuation are ignored. Every reported match is verified, and the worst-case false
    negative rate is at most ``max_miss_chance``. Overlapping matches are resolved by containment, then length,
    then license name. Null or empty text yields empty arrays.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_BYTES:
        raise ValueError(
            "too many templates to send to every task; scan for them in turns"
        )
    indexes = build_indexes(templates, min_containment, shingle_words, max_miss_chance)

    def scan_block(texts: pa.Array) -> tuple:
        words = split_words(texts)
        hashes = _hash_shingles(words, {index.width for index in indexes})
        matches_by_doc = [[] for _ in range(len(texts))]
        for index in indexes:
            for doc_idx, pattern, start, end in index.candidates(
                hashes[index.width], words.offsets
            ):
                matches_by_doc[doc_idx] += pattern.matches(words, start, end)
        matches = [
            _select_non_overlapping_matches(doc_matches)
            for doc_matches in matches_by_doc
        ]
        return [
            sorted({match.license for match in doc_matches}) for doc_matches in matches
        ], matches

    return with_struct_fields(docs, map_text_blocks(scan_block, _RESULT_SCHEMA))


class ShingledTemplate:
    """A template's shingle set. A match requires ``needed`` of its shingles within ``span`` consecutive shingles."""

    def __init__(
        self, template: LicenseTemplate, min_containment: float, shingle_words: int
    ):
        words = split_words(pa.array([template.text]))
        if not len(words.values):
            raise ValueError(f"a template of {template.license} has no words")
        self.license = template.license
        self.width = min(shingle_words, len(words.values))
        self.hashes = _hash_shingles(words, {self.width})[self.width]
        self.shingles = set(_iter_shingles(words.values.to_pylist(), self.width))
        self.needed = math.ceil(round(min_containment * len(self.shingles), 9))
        self.span = math.floor(round(len(self.hashes) / min_containment, 9))

    def matches(self, words: Words, start: int, end: int) -> Iterator[LicenseMatch]:
        """Yield verified matches among the shingles starting at word positions ``[start, end)``."""
        tokens = words.values[start : end + self.width - 1].to_pylist()
        hits = [
            (pos, shingle)
            for pos, shingle in enumerate(_iter_shingles(tokens, self.width))
            if shingle in self.shingles
        ]
        window_counts, left = Counter(), 0
        for pos, shingle in hits:
            window_counts[shingle] += 1
            while hits[left][0] <= pos - self.span or window_counts[hits[left][1]] > 1:
                window_counts -= Counter([hits[left][1]])
                left += 1
            if len(window_counts) >= self.needed:
                last_word_idx = pos + self.width - 1
                start_byte, last_word_start = words.start_bytes[
                    [start + hits[left][0], start + last_word_idx]
                ].tolist()
                end_byte = last_word_start + len(tokens[last_word_idx])
                yield LicenseMatch(
                    self.license,
                    len(window_counts) / len(self.shingles),
                    start_byte,
                    end_byte,
                )


class BandIndex:
    """MinHash LSH index over similarly sized patterns, with a sliding window sized to fit them.

    Windows overlap enough that every possible match lies entirely within one. That window shares ``needed``
    shingles with the pattern, giving a lower bound on Jaccard similarity that determines the number of bands.
    """

    def __init__(self, patterns: list[ShingledTemplate], max_miss_chance: float):
        self.patterns = patterns
        self.width = patterns[0].width
        span = max(pattern.span for pattern in patterns)
        self.strides = min(_STRIDES_PER_WINDOW, span)
        self.stride = math.ceil((span - 1) / (self.strides - 1)) if span > 1 else 1
        self.window = self.strides * self.stride
        self.least_similarity = min(
            p.needed / (self.window + len(p.shingles) - p.needed) for p in patterns
        )
        band_miss_prob = 1 - self.least_similarity**ROWS_PER_BAND
        self.bands = (
            math.ceil(math.log(max_miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )
        # Multiplying by an odd number permutes the 32-bit hashes.
        self._permutations = (
            np.random.default_rng(0).integers(
                2**32, size=(self.bands, ROWS_PER_BAND), dtype="u4"
            )
            | 1
        )
        signatures = [
            (self._permutations[..., None] * pattern.hashes).min(axis=2)
            for pattern in patterns
        ]
        self._keys = _compute_band_keys(np.transpose(signatures, (2, 1, 0)))

    def candidates(
        self, hashes: np.ndarray, word_offsets: np.ndarray
    ) -> Iterator[tuple[int, ShingledTemplate, int, int]]:
        """Yield the document index, pattern and shingle range of each run of windows sharing a band with a pattern."""
        doc_indices, starts, ends = self._stride_starts(word_offsets)
        if not len(doc_indices):
            return
        stride_hashes = hashes[
            np.minimum(starts + np.arange(self.stride)[:, None], ends - 1)
        ]
        candidate_pairs = []
        for permutations, pattern_keys in zip(
            self._permutations, self._keys, strict=True
        ):
            keys = _compute_band_keys(
                [
                    self._window_minima(stride_hashes * permutation)
                    for permutation in permutations
                ]
            )
            window_ids = np.flatnonzero(np.isin(keys, pattern_keys, kind="sort"))
            pattern_ids, positions = np.nonzero(
                keys[window_ids] == pattern_keys[:, None]
            )
            candidate_pairs.append(pattern_ids * len(starts) + window_ids[positions])

        pattern_ids, window_ids = np.divmod(
            np.unique(np.concatenate(candidate_pairs)), len(starts)
        )
        doc_indices = doc_indices[window_ids]
        starts = starts[window_ids]
        ends = ends[window_ids]
        ends = np.minimum(starts + self.window, ends)
        is_boundary = (
            (np.diff(pattern_ids) != 0)
            | (np.diff(doc_indices) != 0)
            | (starts[1:] > ends[:-1])
        )
        for run in filter(
            len, np.split(np.arange(len(window_ids)), np.flatnonzero(is_boundary) + 1)
        ):
            yield doc_indices[run[0]], self.patterns[pattern_ids[run[0]]], starts[
                run[0]
            ], ends[run[-1]]

    def _stride_starts(
        self, word_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each stride's document index, start offset and document end offset, with offsets in shingles.

        Documents are padded to at least one full window of strides, so their windows do not depend on adjacent rows.
        """
        n_shingles = np.maximum(np.diff(word_offsets) - self.width + 1, 0)
        n_strides = np.where(
            n_shingles > 0, np.maximum(-(-n_shingles // self.stride), self.strides), 0
        )
        doc_indices = lengths_to_segment_ids(n_strides)
        starts = (
            word_offsets[doc_indices]
            + concat_ranges(np.zeros_like(n_strides), n_strides) * self.stride
        )
        return doc_indices, starts, (word_offsets[:-1] + n_shingles)[doc_indices]

    def _window_minima(self, stride_hashes: np.ndarray) -> np.ndarray:
        min_hashes = stride_hashes.min(axis=0) if self.stride > 1 else stride_hashes[0]
        for _ in range(self.strides - 1):
            min_hashes = np.minimum(min_hashes[:-1], min_hashes[1:])
        return min_hashes


def build_indexes(
    templates: Sequence[LicenseTemplate],
    min_containment: float,
    shingle_words: int,
    max_miss_chance: float,
) -> list[BandIndex]:
    """Build one index per shingle width and power-of-two size bucket."""
    groups = defaultdict(list)
    for template in templates:
        pattern = ShingledTemplate(template, min_containment, shingle_words)
        groups[pattern.width, pattern.span.bit_length()].append(pattern)
    return [BandIndex(patterns, max_miss_chance) for patterns in groups.values()]


def _compute_band_keys(rows: Sequence[np.ndarray]) -> np.ndarray:
    keys = rows[0]
    for row in rows[1:]:
        keys = keys * np.uint32(0x9E3779B1) ^ row
    return keys


def _iter_shingles(words: list[bytes], width: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(width)), strict=False)


def _hash_shingles(words: Words, widths: set[int]) -> dict[int, np.ndarray]:
    """For each width, hash the shingle at every word position, using only each word's length and first eight bytes.

    Collisions can add candidates but never drop them, and verification compares whole words.
    """
    data, offsets = get_data_and_offsets(words.values)
    lengths = np.diff(offsets).astype(np.uint64)
    word_hashes = (
        splitmix64_finalize(
            sliding_uint64(data)[offsets[:-1]] << (8 * (8 - np.minimum(lengths, 8)))
        )
        + lengths
    )
    rolling_hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    hashes_by_width = {}
    for width in range(1, max(widths, default=0) + 1):
        rolling_hashes = (
            rolling_hashes[:-1] * np.uint64(0x9E3779B97F4A7C15)
            + word_hashes[width - 1 :]
        )
        if width in widths:
            hashes_by_width[width] = splitmix64_finalize(rolling_hashes).astype(
                np.uint32
            )
    return hashes_by_width


def _select_non_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    selected = []
    covered_mask = bytearray(max((match.end_byte for match in matches), default=0))
    for match in sorted(
        matches,
        key=lambda m: (
            -m.containment,
            m.start_byte - m.end_byte,
            m.license,
            m.start_byte,
        ),
    ):
        if covered_mask.find(1, match.start_byte, match.end_byte) < 0:
            covered_mask[match.start_byte : match.end_byte] = b"\x01" * (
                match.end_byte - match.start_byte
            )
            selected.append(match)
    return sorted(selected, key=lambda match: match.start_byte)
