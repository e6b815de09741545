"""Banded MinHash signatures for locality-sensitive hashing (LSH)."""

import math
from dataclasses import dataclass

import numpy as np

from lakemarts.llm.arrays import mix64
from lakemarts.llm.words import ngram_hashes

HASH_BUDGET = 64


@dataclass(frozen=True)
class Banding:
    """LSH banding parameters. Two sets collide when all ``rows`` MinHashes match in any band."""

    bands: int
    rows: int

    @classmethod
    def tuned(
        cls, similarity: float, recall: float, max_hashes: int = HASH_BUDGET
    ) -> "Banding":
        """Return the most selective banding that achieves ``recall`` for pairs at ``similarity``.

        More rows per band give fewer false positives, so use as many as ``max_hashes`` allows.
        """
        if not 0 < recall < 1:
            raise ValueError("the recall must lie between 0 and 1")

        def build_banding(rows: int) -> Banding:
            miss_prob = 1 - similarity**rows
            return cls(
                (
                    math.ceil(math.log(1 - recall) / math.log(miss_prob))
                    if miss_prob
                    else 1
                ),
                rows,
            )

        best = build_banding(1)
        while (
            candidate := build_banding(best.rows + 1)
        ).bands * candidate.rows <= max_hashes:
            best = candidate
        return best

    def collision_probability(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return a row of 64-bit band keys per set. ``offsets`` must delimit non-empty sets."""
        hashes = mix64(elements).astype(np.uint32)
        seeds = mix64(np.arange(1, self.bands * self.rows + 1, dtype=np.uint64))
        keys = np.empty((len(offsets) - 1, self.bands), np.uint64)
        for band, band_seeds in enumerate(seeds.reshape(self.bands, self.rows)):
            key = np.full(len(keys), band_seeds[0])
            for multiplier in band_seeds.astype(np.uint32) | 1:
                key = mix64(
                    key + np.minimum.reduceat(hashes * multiplier, offsets[:-1])
                )
            keys[:, band] = key
        return keys


def window_minima(
    hashes: np.ndarray, window_words: int, shingle_words: int
) -> np.ndarray:
    """Return the minimum shingle hash of each sliding word window, indexed by start position."""
    minima = ngram_hashes(hashes, shingle_words)
    covered = 1
    while (step := min(covered, window_words - shingle_words + 1 - covered)) > 0:
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima
