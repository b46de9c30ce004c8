"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). For any two positions
there is a shift below ``COVER_PERIOD`` that maps both into the difference cover sample. Once the
sampled suffixes are ranked, two suffixes that share their first ``COVER_PERIOD`` bytes can be
ordered with one rank comparison, however long their common prefix is. Each bucket of suffixes is
therefore sorted independently, and the full suffix array is never held in memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rosterlake.llm.arrays import uint64_windows, concat_ranges, run_start_mask

COVER_PERIOD = 64
# Every residue modulo 64 is the difference of two of these values.
DIFFERENCE_COVER = np.array([1, 2, 3, 6, 15, 17, 35, 43, 60])
SUFFIXES_PER_BUCKET = 16_384


def _build_sample_offsets() -> np.ndarray:
    """Map each pair of residues to the sample index the first reaches under their common shift.

    Indices are relative to the start of the period that contains the position.
    """
    shifted = np.arange(COVER_PERIOD)[:, None] + np.arange(COVER_PERIOD)
    in_cover = np.isin(shifted % COVER_PERIOD, DIFFERENCE_COVER)
    shifts = (in_cover[:, None] & in_cover[None]).argmax(axis=2)
    return np.searchsorted(
        np.append(DIFFERENCE_COVER, DIFFERENCE_COVER + COVER_PERIOD),
        np.arange(COVER_PERIOD)[:, None] + shifts,
    )


_SAMPLE_OFFSETS = _build_sample_offsets()


def _find_tied_groups(is_group_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and size of every group with more than one member."""
    group_starts = np.flatnonzero(is_group_start)
    sizes = np.diff(group_starts, append=len(is_group_start))
    return group_starts[sizes > 1], sizes[sizes > 1]


def _differs_from_previous(prefixes: np.ndarray) -> np.ndarray:
    """Return a mask of the byte rows that differ from the previous row; the first is always set."""
    rows = prefixes if prefixes.shape[1] % 8 else prefixes.view(np.uint64)
    differs = np.ones(len(rows), bool)
    differs[1:] = (rows[1:] != rows[:-1]).any(axis=1)
    return differs


class SuffixSorter:
    """Sorts any subset of a byte string's suffixes. The cover sample is ranked on construction."""

    def __init__(self, text: np.ndarray) -> None:
        self._text = text
        self._prefixes = sliding_window_view(
            np.pad(text, (0, 3 * COVER_PERIOD)), COVER_PERIOD
        )
        self._ranks = self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given start positions, one bucket at a time.

        Suffixes with the same first eight bytes share a bucket.
        """
        prefix_keys = uint64_windows(self._text, ">")[suffixes].astype(np.uint64)
        step = max(bucket_size // 32, 1)
        splitters = np.sort(prefix_keys[::step])[:: bucket_size // step]
        bucket_ids = np.searchsorted(splitters, prefix_keys, "right").astype(np.int32)
        for bucket_id in np.flatnonzero(np.bincount(bucket_ids)):
            bucket = suffixes[bucket_ids == int(bucket_id)]
            order, is_group_start = self._order_by_prefix(bucket)
            yield self._break_ties(bucket[order], *_find_tied_groups(is_group_start))

    def repeated(self, suffixes: np.ndarray, prefix_length: int) -> np.ndarray:
        """Return a mask of the suffixes that share their first ``prefix_length`` bytes with another.

        Such suffixes are adjacent in the suffix array. ``prefix_length`` must be at least eight,
        and no suffix may be shorter than it.
        """
        is_repeated = np.zeros(len(self._text), bool)
        for bucket, is_group_start in self._grouped_buckets(suffixes, prefix_length):
            duplicate_indices = np.flatnonzero(~is_group_start)
            is_repeated[bucket[duplicate_indices]] = is_repeated[
                bucket[duplicate_indices - 1]
            ] = True
        return is_repeated[suffixes]

    def first_places(self, suffixes: np.ndarray, prefix_length: int) -> np.ndarray:
        """Map each suffix to the earliest in ``suffixes`` with the same ``prefix_length`` bytes.

        The arguments have the same constraints as in ``repeated``.
        """
        first_positions = np.empty(len(self._text), np.int64)
        for bucket, is_group_start in self._grouped_buckets(suffixes, prefix_length):
            min_positions = np.minimum.reduceat(bucket, np.flatnonzero(is_group_start))
            first_positions[bucket] = min_positions[np.cumsum(is_group_start) - 1]
        return first_positions[suffixes]

    def _grouped_buckets(
        self, suffixes: np.ndarray, prefix_length: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each sorted bucket and a mask of where its first ``prefix_length`` bytes change."""
        prefixes = sliding_window_view(self._text, prefix_length)
        for bucket in self.sorted_buckets(suffixes):
            is_group_start = np.ones(len(bucket), bool)
            for start in range(1, len(bucket), SUFFIXES_PER_BUCKET):
                end = start + SUFFIXES_PER_BUCKET
                batch = bucket[start - 1 : end]
                is_group_start[start:end] = _differs_from_previous(prefixes[batch])[1:]
            yield bucket, is_group_start

    def _order_by_prefix(self, suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the sort order by the first ``COVER_PERIOD`` bytes, and a mask of group starts."""
        prefixes = self._prefixes[suffixes]
        order = np.argsort(prefixes.view(f"S{COVER_PERIOD}").ravel(), kind="stable")
        return order, _differs_from_previous(prefixes.take(order, axis=0))

    def _rank_sample(self) -> np.ndarray:
        """Rank the sampled suffixes by prefix doubling.

        The sample is closed under shifts by whole periods and extends past the end of the text.
        Indices beyond the sample get decreasing negative ranks, so shorter suffixes sort first.
        """
        periods = np.arange(len(self._text) // COVER_PERIOD + 2)
        order, is_group_start = self._order_by_prefix(
            (periods[:, None] * COVER_PERIOD + DIFFERENCE_COVER).ravel()
        )
        sample_size = len(order)
        stride = len(DIFFERENCE_COVER)
        ranks = np.empty(sample_size, np.int64)
        indices = np.arange(sample_size)
        while len(indices):
            ranks[order] = np.maximum.accumulate(np.where(is_group_start, indices, 0))
            tied = concat_ranges(*_find_tied_groups(is_group_start))
            order, indices = order[tied], indices[tied]
            next_indices = order + stride
            next_ranks = np.where(
                next_indices < sample_size,
                ranks.take(next_indices, mode="clip"),
                -next_indices,
            )
            keys = ranks[order] * (4 * sample_size) + next_ranks
            key_order = np.argsort(keys, kind="stable")
            order = order[key_order]
            is_group_start = run_start_mask(keys[key_order])
            stride = 2 * stride
        return ranks

    def _break_ties(
        self, bucket: np.ndarray, group_starts: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        """Sort all equal-prefix groups at once with a vectorised quicksort on sample ranks."""
        rng = np.random.default_rng(0)
        while len(group_starts):
            indices = concat_ranges(group_starts, sizes)
            suffixes = bucket[indices]
            pivots = np.repeat(bucket[group_starts + rng.integers(sizes)], sizes)
            rank_diffs = self._rank_beside(suffixes, pivots) - self._rank_beside(
                pivots, suffixes
            )
            keys = np.repeat(3 * group_starts, sizes) + np.sign(rank_diffs)
            key_order = np.argsort(keys, kind="stable")
            bucket[indices] = suffixes[key_order]
            group_starts, sizes = _find_tied_groups(run_start_mask(keys[key_order]))
            group_starts = indices[group_starts]
        return bucket

    def _rank_beside(self, suffixes: np.ndarray, others: np.ndarray) -> np.ndarray:
        """Return the sample rank used to compare each suffix with its counterpart in ``others``."""
        offsets = _SAMPLE_OFFSETS.take(
            (suffixes & (COVER_PERIOD - 1)) * COVER_PERIOD
            + (others & (COVER_PERIOD - 1))
        )
        return self._ranks.take(
            suffixes // COVER_PERIOD * len(DIFFERENCE_COVER) + offsets
        )
