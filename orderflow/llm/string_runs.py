"""Sorted runs of fixed-width byte strings: front coding, and merging with LCP-aware loser trees.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). A run stores the length
of each string's longest common prefix (LCP) with its predecessor, so that prefix is neither sent nor compared again.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.blocks import lengths_to_offsets, lengths_to_segment_ids

MAX_WIDTH = 255
# A tree entry is one integer: the string's LCP with the last output string in the high bits, its row in the low bits.
_ROW_BITS = 32
_ROW_MASK = (1 << _ROW_BITS) - 1
_EXHAUSTED = -1
# Comparing two equal strings reads eight bytes plus one string width past their ends.
_PADDING_ROWS = 9
_MIN_STRINGS_PER_TREE = 128
_SAMPLES_PER_SPLITTER = 16


class Run(NamedTuple):
    """A sorted run. ``strings`` has one row of bytes per string, in ascending order. The first ``lcp`` is zero."""

    strings: np.ndarray
    lcp: np.ndarray

    def select(self, rows: np.ndarray) -> "Run":
        """Select ``rows``, which must be ascending. The LCP of two strings is the minimum LCP between their rows."""
        lcp = np.zeros(len(rows), np.uint8)
        if len(rows) > 1:
            lcp[1:] = np.minimum.reduceat(self.lcp[: rows[-1] + 1], rows[:-1] + 1)
        return Run(self.strings[rows], lcp)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    return np.argsort(_to_sort_keys(strings), kind="stable")


def build_run(sorted_strings: np.ndarray) -> Run:
    is_mismatch = np.ones((len(sorted_strings), sorted_strings.shape[1] + 1), bool)
    np.not_equal(sorted_strings[1:], sorted_strings[:-1], out=is_mismatch[1:, :-1])
    return Run(sorted_strings, is_mismatch.argmax(axis=1).astype(np.uint8))


def front_code(run: Run, text_width: int) -> list[bytes]:
    """Front-code a run into three compressed buffers.

    They hold the LCP array, the first ``text_width`` bytes of each string without the common prefix, and the
    remaining bytes in column-major order.
    """
    tails = run.strings[:, :text_width][_mask_after_lcp(run.lcp, text_width)]
    return [
        zstandard.compress(part.tobytes(), 1)
        for part in (run.lcp, tails, run.strings[:, text_width:].T)
    ]


def front_decode(parts: Sequence[bytes], text_width: int) -> Run:
    lcp, tails, metadata = (
        np.frombuffer(zstandard.decompress(part), np.uint8) for part in parts
    )
    text = np.empty((len(lcp), text_width), np.uint8)
    text[_mask_after_lcp(lcp, text_width)] = tails
    pending_rows, n_filled = np.flatnonzero(lcp), 0
    for length in np.flatnonzero(
        np.bincount(np.minimum(lcp[pending_rows], text_width))
    ):
        pending_rows = pending_rows[lcp[pending_rows] >= length]
        # Each group of consecutive rows sharing this prefix copies it from the row just before the group.
        source_rows = np.maximum.accumulate(
            np.where(lcp[pending_rows - 1] >= length, 0, pending_rows - 1)
        )
        text[pending_rows, n_filled:length], n_filled = (
            text[source_rows, n_filled:length],
            length,
        )
    return Run(np.hstack([text, metadata.reshape(-1, len(lcp)).T]), lcp)


def merge_runs(runs: Sequence[Run]) -> Run:
    """Merge non-empty sorted runs into one.

    Splitters divide the strings into range partitions, each with its own loser tree. The trees advance in
    lockstep, so each NumPy operation is vectorized across all of them.
    """
    if len(runs) == 1:
        return runs[0]
    trees = _LoserTrees(runs)
    entries = np.empty(len(trees.strings), np.int64)
    for step in range(trees.sizes.max()):
        active_trees = np.flatnonzero(trees.sizes > step)
        entries[trees.first_places[active_trees] + step] = trees.pop(active_trees)
    strings = trees.strings[entries & _ROW_MASK]
    lcp = (entries >> _ROW_BITS).astype(np.uint8)
    boundaries = trees.first_places[(trees.sizes > 0) & (trees.first_places > 0)]
    lcp[boundaries] = build_run(
        strings[np.stack([boundaries - 1, boundaries], axis=1).ravel()]
    ).lcp[1::2]
    return Run(strings, lcp)


class _LoserTrees:
    """One loser tree per range partition, with a leaf per run. Each inner node stores the loser of its comparison."""

    def __init__(self, runs: Sequence[Run]):
        lengths = [len(run.lcp) for run in runs]
        self._width = runs[0].strings.shape[1]
        padded = np.concatenate(
            [
                *(run.strings for run in runs),
                np.zeros((_PADDING_ROWS, self._width), np.uint8),
            ]
        )
        self.strings = padded[:-_PADDING_ROWS]
        self._bytes = padded.ravel()
        self._word_from = np.ndarray(
            len(self._bytes) - 7, "<u8", self._bytes, strides=(1,)
        )
        self._bytes_from = sliding_window_view(self._bytes, self._width)
        self._height = (len(runs) - 1).bit_length()
        self._leaf_of = lengths_to_segment_ids(lengths) + (1 << self._height)

        boundaries = _compute_partition_boundaries(
            self.strings, lengths_to_offsets(lengths)
        )
        self.sizes = np.diff(boundaries, axis=0).sum(axis=1)
        self.first_places = lengths_to_offsets(self.sizes)[:-1]
        lcp = np.concatenate([run.lcp for run in runs]).astype(np.int64)
        self._player_at = np.append(lcp << _ROW_BITS | np.arange(len(lcp)), _EXHAUSTED)
        self._player_at[boundaries] = _EXHAUSTED

        entries = np.full((len(self.sizes), 1 << self._height), _EXHAUSTED)
        entries[:, : len(runs)] = np.where(
            boundaries[:-1] < boundaries[1:], boundaries[:-1], _EXHAUSTED
        )
        losers = np.empty_like(entries)
        while (n_pairs := entries.shape[1] // 2) > 0:
            level_winners, level_losers = self._play(
                entries[:, 0::2].ravel(), entries[:, 1::2].ravel()
            )
            entries, losers[:, n_pairs : 2 * n_pairs] = level_winners.reshape(
                -1, n_pairs
            ), level_losers.reshape(-1, n_pairs)
        self._winners = entries.ravel()
        self._losers = losers.ravel()

    def pop(self, tree_ids: np.ndarray) -> np.ndarray:
        """Pop each given tree's winner and replay the leaf-to-root comparisons with the next string from its run."""
        popped = self._winners[tree_ids]
        rows = popped & _ROW_MASK
        tree_offsets = tree_ids << self._height
        entries = self._player_at[rows + 1]
        leaves = self._leaf_of[rows]
        for level in range(1, self._height + 1):
            nodes = tree_offsets + (leaves >> level)
            entries, self._losers[nodes] = self._play(entries, self._losers[nodes])
        self._winners[tree_ids] = entries
        return popped

    def _play(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compare entries pairwise and return the winners and losers, with each loser's LCP relative to its winner.

        The entry with the longer LCP with the last output string sorts first, so no bytes need to be read.
        On a tie, the byte comparison starts after the known common prefix.
        """
        winners = np.maximum(left, right)
        losers = np.minimum(left, right)
        tied = np.flatnonzero((losers >= 0) & (winners ^ losers <= _ROW_MASK))
        tied_losers = losers[tied]
        known_lcp = tied_losers >> _ROW_BITS
        rows_a = winners[tied] & _ROW_MASK
        rows_b = tied_losers & _ROW_MASK
        offsets_a = rows_a * self._width + known_lcp
        offsets_b = rows_b * self._width + known_lcp
        extra_lcp = self._equal_bytes(offsets_a, offsets_b)
        bytes_a = self._bytes[offsets_a + extra_lcp]
        bytes_b = self._bytes[offsets_b + extra_lcp]
        lcp = np.where(
            bytes_a == bytes_b,
            self._width,
            np.minimum(known_lcp + extra_lcp, self._width),
        )
        winner_rows = np.where(bytes_a < bytes_b, rows_a, rows_b)
        winners[tied], losers[tied] = (
            known_lcp << _ROW_BITS | winner_rows,
            lcp << _ROW_BITS | rows_a + rows_b - winner_rows,
        )
        return winners, losers

    def _equal_bytes(self, offsets_a: np.ndarray, offsets_b: np.ndarray) -> np.ndarray:
        """Count the bytes from each pair of offsets to the first mismatch, which is usually in the first eight."""
        diff_bits = self._word_from[offsets_a] ^ self._word_from[offsets_b]
        counts = np.bitwise_count(~diff_bits & diff_bits - 1).astype(np.int64) >> 3
        if len(long_matches := np.flatnonzero(counts == 8)):
            counts[long_matches] += (
                self._bytes_from[offsets_a[long_matches] + 8]
                != self._bytes_from[offsets_b[long_matches] + 8]
            ).argmax(axis=1)
        return counts


def _compute_partition_boundaries(
    strings: np.ndarray, run_offsets: np.ndarray
) -> np.ndarray:
    """Return the row at which each range partition boundary splits each run."""
    keys = _to_sort_keys(strings)
    starts = run_offsets[:-1]
    ends = run_offsets[1:]
    n_partitions = len(keys) // max(_MIN_STRINGS_PER_TREE, len(starts))
    sample = np.random.default_rng(0).integers(
        len(keys), size=n_partitions * _SAMPLES_PER_SPLITTER
    )
    splitters = np.sort(keys[sample])[_SAMPLES_PER_SPLITTER::_SAMPLES_PER_SPLITTER]
    split_rows = [
        start + np.searchsorted(keys[start:end], splitters)
        for start, end in zip(starts, ends, strict=True)
    ]
    return np.vstack([starts, np.transpose(split_rows), ends])


def _to_sort_keys(strings: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()


def _mask_after_lcp(lcp: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width, dtype=np.uint8) >= lcp[:, None]
