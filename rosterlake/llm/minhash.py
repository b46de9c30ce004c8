"""MinHash signatures, LSH band keys and odd sketches for set similarity.

See Mitzenmacher, Pagh and Pham, "Efficient estimation for high similarities using odd sketches"
(2014). Each MinHash value flips one bit of a short bitmap. Values shared by two sets cancel in the
XOR of their bitmaps, so its popcount estimates the number of differing values. The fewer values
differ, the more precise the estimate.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from rosterlake.llm.arrays import RaggedArray, hash_pairs, mix64, shingles, split_words

NUM_PERMUTATIONS = 256
SKETCH_BITS = 512

_SEEDS = mix64(np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64))


def compute_minhashes(sets: RaggedArray) -> np.ndarray:
    """Return each set's minimum under each permutation, hashed with that permutation's seed."""
    is_nonempty = sets.lengths > 0
    elements = sets.values.astype(np.uint32) | 1
    starts = sets.starts[is_nonempty]
    multipliers = _SEEDS.astype(np.uint32) | 1
    minima = np.zeros((len(sets), NUM_PERMUTATIONS), np.uint64)
    minima[is_nonempty] = np.transpose(
        [np.minimum.reduceat(elements * m, starts) for m in multipliers]
    )
    return hash_pairs(minima, _SEEDS)


def compute_odd_sketches(minhashes: np.ndarray) -> np.ndarray:
    """Return a packed bitmap per row, with a bit set if an odd number of values map to it."""
    bits = (minhashes % SKETCH_BITS).view(np.int64) + SKETCH_BITS * np.arange(
        len(minhashes)
    )[:, None]
    parities = np.bincount(bits.ravel(), minlength=len(minhashes) * SKETCH_BITS) & 1
    return np.packbits(parities.reshape(len(minhashes), SKETCH_BITS), axis=1)


def hamming_distances(sketches: np.ndarray, sketch: np.ndarray) -> np.ndarray:
    """Return the Hamming distance between ``sketch`` and each of ``sketches``."""
    return np.bitwise_count(sketches.view(np.uint64) ^ sketch.view(np.uint64)).sum(
        axis=-1
    )


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria: word shingle sets with Jaccard similarity of at least ``percent``.

    ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold, separately for
    LSH banding and for the sketch filter. More similar pairs are missed far less often.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 10 <= self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the similarity must be 10 to 100 percent"
            )

    def sets(self, texts: RaggedArray) -> RaggedArray:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        return shingles(split_words(texts).hashes, self.shingle_words).distinct()

    def is_reached(
        self, intersection_size: np.ndarray, union_size: np.ndarray
    ) -> np.ndarray:
        """Return whether these intersection and union sizes meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * union_size

    def band_keys(self, minhashes: np.ndarray) -> np.ndarray:
        """Return one key per LSH band for each row of MinHash values."""
        bands, rows = self.banding
        return (
            minhashes[:, : bands * rows]
            .reshape(len(minhashes), bands, rows)
            .sum(axis=2)
        )

    @cached_property
    def banding(self) -> tuple[int, int]:
        """The LSH ``(bands, rows)`` with the most rows per band that still meets the miss rate."""
        for rows in range(NUM_PERMUTATIONS, 0, -1):
            for bands in range(1, NUM_PERMUTATIONS // rows + 1):
                if (1 - (self.percent / 100) ** rows) ** bands <= self.miss_rate:
                    return bands, rows
        raise ValueError(
            f"{NUM_PERMUTATIONS} samples cannot meet a miss rate of {self.miss_rate}"
        )

    @cached_property
    def max_differing_bits(self) -> int:
        """The maximum Hamming distance between two sketches for the pair to remain a candidate.

        Each MinHash value differs with probability 1 - J, and then flips two random bits.
        Propagating the distance distribution through all permutations gives the exact error
        probability at the threshold.
        """
        distances = np.arange(SKETCH_BITS + 1)
        threshold = self.percent / 100
        pmf = (distances == 0).astype(float)
        for _ in range(NUM_PERMUTATIONS):
            flipped_pmf = pmf
            for _ in range(2):
                clear_probs = flipped_pmf * distances / SKETCH_BITS
                flipped_pmf = np.roll(clear_probs, -1) + np.roll(
                    flipped_pmf - clear_probs, 1
                )
            pmf = threshold * pmf + (1 - threshold) * flipped_pmf
        tail_probs = np.cumsum(pmf[::-1])[::-1]
        return int(distances[tail_probs > self.miss_rate].max())
