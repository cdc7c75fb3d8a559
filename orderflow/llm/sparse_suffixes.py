"""Sparse suffix sampling for finding every repeated fixed-length byte window.

A window is anchored at its minimizer (Roberts et al., 2004): the seed (16-byte substring) with the smallest
hash. Equal windows have equal anchors, so only suffixes that start at anchors need to be sorted, about one
in eighteen for 50-byte windows. Each suffix also stores the preceding bytes that its windows cover.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from orderflow.llm.blocks import (
    get_data_and_offsets,
    sliding_uint64,
    lengths_to_segment_ids,
    concat_ranges,
    splitmix64_finalize,
)
from orderflow.llm.string_runs import MAX_WIDTH, Run, build_run, argsort_strings

SEED_BYTES = 16
SPAN_DTYPE = np.dtype(
    [("doc_id", "i8"), ("checksum", "i8"), ("start", "i8"), ("end", "i8")]
)
_WINDOWS_PER_STEP = 1 << 16
_POSITION_MASK = np.uint64((1 << 17) - 1)
# Odd multipliers for the two halves of a seed.
_HASH_MULTIPLIERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


class SeedPartition(NamedTuple):
    """One of several equally sized hash partitions of the seeds."""

    number: int = 0
    of: int = 1


class SuffixLayout:
    """Record layout that encodes suffixes as fixed-width byte strings that sort by their text.

    ``after`` holds the text starting at the anchor and ``before`` holds the preceding text, reversed.
    ``n_after`` and ``n_before`` count the bytes covered by the anchor's windows; the rest is zero padding.
    An ``unanchored`` suffix represents only the window that starts at its position.
    """

    def __init__(self, window: int):
        self.window = window
        self.reach = window - SEED_BYTES
        self.text_width = window + self.reach
        if self.reach < 1 or self.text_width + 19 > MAX_WIDTH:
            raise ValueError("the window must be between 17 and 126 bytes")
        text_fields = [("after", "u1", (window,)), ("before", "u1", (self.reach,))]
        extent_fields = [("n_after", "u1"), ("n_before", "u1"), ("unanchored", "?")]
        self.dtype = np.dtype(
            [
                *text_fields,
                *extent_fields,
                ("doc_id", ">i8"),
                ("checksum", ">u4"),
                ("position", ">u4"),
            ]
        )

    def fields(self, strings: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(strings).view(self.dtype).ravel()

    def sample(
        self,
        texts: pa.Array,
        doc_ids: np.ndarray,
        checksums: np.ndarray,
        hot_seeds: np.ndarray,
        partition: SeedPartition = SeedPartition(),
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes of ``texts`` whose seeds belong to ``partition``, in batches of bounded size.

        Windows anchored at one of ``hot_seeds`` are emitted unanchored so they can be spread across buckets.
        """
        data, offsets = get_data_and_offsets(texts)
        padded = np.pad(data, self.window)
        for start in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            *positions, seeds = self._anchors(data, offsets, start)
            selected = np.flatnonzero(seeds % partition.of == partition.number)
            (anchors, first_starts, last_starts), is_hot = (
                pos[selected] for pos in positions
            ), np.isin(seeds[selected], hot_seeds)
            unanchored = concat_ranges(
                first_starts[is_hot], (last_starts + 1 - first_starts)[is_hot]
            )
            anchors, first_starts, last_starts = (
                np.concatenate([pos[~is_hot], unanchored])
                for pos in (anchors, first_starts, last_starts)
            )
            doc_indices = np.searchsorted(offsets, anchors, side="right") - 1
            n_after = (last_starts + self.window - anchors).astype("u1")
            n_before = (anchors - first_starts).astype("u1")
            context = sliding_window_view(padded, self.text_width)[anchors + SEED_BYTES]
            byte_indices = np.arange(self.window, dtype="u1")

            suffixes = np.empty(len(anchors), self.dtype)
            suffixes["after"] = context[:, self.reach :] * (
                byte_indices < n_after[:, None]
            )
            suffixes["before"] = context[:, self.reach - 1 :: -1] * (
                byte_indices[: self.reach] < n_before[:, None]
            )
            suffixes["n_after"], suffixes["n_before"] = n_after, n_before
            suffixes["unanchored"] = np.arange(len(anchors)) >= len(anchors) - len(
                unanchored
            )
            suffixes["doc_id"], suffixes["checksum"] = (
                doc_ids[doc_indices],
                checksums[doc_indices],
            )
            suffixes["position"] = anchors - offsets[doc_indices]
            yield suffixes.view(np.uint8).reshape(-1, self.dtype.itemsize)

    def routes(self, strings: np.ndarray) -> np.ndarray:
        """Return the partitioning hash of each suffix, computed from its seed or, if unanchored, its window.

        Suffixes that share a window get the same hash.
        """
        hashes = _hash_rows(strings[:, :SEED_BYTES])
        is_unanchored = self.fields(strings)["unanchored"]
        hashes[is_unanchored] = _hash_rows(strings[is_unanchored, : self.window])
        return hashes

    def text_hashes(self, strings: np.ndarray) -> np.ndarray:
        return _hash_rows(strings[:, : self.text_width])

    def later_copies(self, run: Run) -> np.ndarray:
        """Flag suffixes with exactly the same windows as one from a smaller ``doc_id``; these need no more sorting."""
        doc_ids = self.fields(run.strings)["doc_id"].astype(np.int64)
        group_starts = np.flatnonzero(run.lcp < self.dtype.fields["doc_id"][1])
        return (
            doc_ids
            > np.minimum.reduceat(doc_ids, group_starts)[
                lengths_to_segment_ids(np.diff(group_starts, append=len(doc_ids)))
            ]
        )

    def whole_spans(self, strings: np.ndarray) -> np.ndarray:
        """Return the full byte span covered by each suffix's windows."""
        suffixes = self.fields(strings)
        return _build_spans(suffixes, suffixes["n_before"], suffixes["n_after"])

    def repeated_spans(self, run: Run) -> np.ndarray:
        """Return the byte span of each suffix's windows that also occur under a smaller ``doc_id`` in the run.

        Two windows that start ``lookback`` bytes before their anchors are equal if the suffixes match for
        ``window - lookback`` bytes forwards and ``lookback`` bytes backwards. Both lengths come from LCP arrays.
        """
        max_forward_lcp = _max_neighbour_lcp(run.lcp)
        n_before = self.fields(run.strings)["n_before"]
        candidates = np.flatnonzero(
            (max_forward_lcp >= SEED_BYTES)
            & (max_forward_lcp + n_before >= self.window)
        )
        run = run.select(candidates)
        max_forward_lcp = max_forward_lcp[candidates]
        rank, backward_lcp = self._sorted_backwards(run)
        run = run.select(
            np.flatnonzero(
                max_forward_lcp + _max_neighbour_lcp(backward_lcp)[rank] - SEED_BYTES
                >= self.window
            )
        )
        rank, backward_lcp = self._sorted_backwards(run)

        suffixes = self.fields(run.strings)
        doc_ids, n_before, n_after = (
            suffixes[name].astype(np.int64)
            for name in ("doc_id", "n_before", "n_after")
        )
        covered_before = np.zeros_like(doc_ids)
        covered_after = np.zeros_like(doc_ids)
        for lookback in range(self.reach + 1):
            rows = np.flatnonzero(
                (n_before >= lookback) & (n_after >= self.window - lookback)
            )
            forward_groups = np.cumsum(run.lcp < self.window - lookback)
            backward_groups = np.cumsum(backward_lcp < SEED_BYTES + lookback)
            group_keys, group_ids = np.unique(
                forward_groups[rows] << 32 | backward_groups[rank[rows]],
                return_inverse=True,
            )
            min_doc_ids = np.full(len(group_keys), np.iinfo(np.int64).max)
            np.minimum.at(min_doc_ids, group_ids, doc_ids[rows])
            repeated = rows[doc_ids[rows] > min_doc_ids[group_ids]]
            covered_before[repeated] = lookback
            covered_after[repeated] = np.maximum(
                covered_after[repeated], self.window - lookback
            )
        return _build_spans(suffixes, covered_before, covered_after)[covered_after > 0]

    def _sorted_backwards(self, run: Run) -> tuple[np.ndarray, np.ndarray]:
        """Return each suffix's rank by seed and reversed preceding text, and the LCP array for that order."""
        strings = np.hstack(
            [run.strings[:, :SEED_BYTES], run.strings[:, self.window : self.text_width]]
        )
        order = argsort_strings(strings)
        rank = np.empty_like(order)
        rank[order] = np.arange(len(order))
        return rank, build_run(strings[order]).lcp

    def _anchors(
        self, data: np.ndarray, offsets: np.ndarray, start: int
    ) -> tuple[np.ndarray, ...]:
        """Find the anchors for one batch of windows.

        Returns each anchor's position, the starts of its first and last window within a document, and its seed hash.
        """
        words = sliding_uint64(
            data[start : start + _WINDOWS_PER_STEP + self.window - 1]
        )
        # Pack the position into the low bits so the minimum also locates the leftmost smallest hash.
        minimizers = (
            words[:-15] * _HASH_MULTIPLIERS[0] ^ words[8:-7] * _HASH_MULTIPLIERS[1]
        ) & ~_POSITION_MASK
        minimizers |= np.arange(len(minimizers), dtype=np.uint64)
        covered = 1
        while covered <= self.reach:
            shift = min(covered, self.reach + 1 - covered)
            minimizers = np.minimum(minimizers[:-shift], minimizers[shift:])
            covered = covered + shift

        is_group_start = np.concatenate([[True], minimizers[1:] != minimizers[:-1]])
        is_group_start[
            offsets[(offsets >= start) & (offsets < start + len(minimizers))] - start
        ] = True
        first_starts = np.flatnonzero(is_group_start)
        doc_ends = (
            offsets[np.searchsorted(offsets, start + first_starts, side="right")]
            - start
        )
        last_starts = np.minimum(
            np.append(first_starts[1:], len(minimizers)) - 1, doc_ends - self.window
        )
        first_starts, last_starts = (
            first_starts[first_starts <= last_starts],
            last_starts[first_starts <= last_starts],
        )
        anchors = (minimizers[first_starts] & _POSITION_MASK).astype(np.int64)
        seeds = splitmix64_finalize(
            splitmix64_finalize(words[anchors]) ^ words[anchors + 8]
        )
        return start + anchors, start + first_starts, start + last_starts, seeds


def _max_neighbour_lcp(lcp: np.ndarray) -> np.ndarray:
    """Return each string's maximum LCP with any other, which is always found at a neighbour in sort order."""
    max_lcp = lcp.astype(np.int64)
    max_lcp[:-1] = np.maximum(lcp[:-1], lcp[1:])
    return max_lcp


def _build_spans(
    suffixes: np.ndarray, n_before: np.ndarray, n_after: np.ndarray
) -> np.ndarray:
    spans = np.empty(len(suffixes), SPAN_DTYPE)
    positions = suffixes["position"].astype(np.int64)
    spans["doc_id"], spans["checksum"] = suffixes["doc_id"], suffixes["checksum"]
    spans["start"], spans["end"] = positions - n_before, positions + n_after
    return spans


def _hash_rows(strings: np.ndarray) -> np.ndarray:
    hashes = np.zeros(len(strings), np.uint64)
    for words in (
        np.ascontiguousarray(np.pad(strings, [(0, 0), (0, -strings.shape[1] % 8)]))
        .view("<u8")
        .T
    ):
        hashes = splitmix64_finalize(hashes ^ words)
    return hashes
