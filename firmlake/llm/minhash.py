"""b-bit MinHash (Li and König, 2010) over word shingles.

The full MinHash values are hashed into LSH bands, and bucket collisions produce candidate pairs.
Only the low bits of each value are retained, packed into a signature so that a pair's similarity
can be estimated with a few popcounts.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from firmlake.llm.words import Words, generate_odd_constants, window_hashes

_SHINGLES_PER_BATCH = 256
# Prune candidates whose estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH sketch for near-duplicate detection.

    Two texts are near duplicates if their sets of shingles (``shingle_words`` consecutive words,
    ASCII-lowercased) have a Jaccard similarity of at least ``percent``. A shorter text forms a
    single shingle, and a text with no words matches nothing. With the defaults, the false negative
    rate is four in a million at the threshold and three in a billion at 85 percent similarity.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 42
    rows_per_band: int = 6
    bits: int = 2

    @property
    def minima(self) -> int:
        """The number of hash functions."""
        return self.bands * self.rows_per_band

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes."""
        words = Words(pc.ascii_lower(texts))
        word_hashes = words.hashes()[0]
        shingle_hashes = window_hashes(word_hashes, self.shingle_words)
        shingle_sets = []
        for start, count in zip(words.first.tolist(), words.counts.tolist()):
            if count < self.shingle_words:
                shingle_sets.append(
                    window_hashes(word_hashes[start : start + count], count)[:1]
                )
            else:
                shingles = np.sort(
                    shingle_hashes[start : start + count - self.shingle_words + 1]
                )
                shingle_sets.append(
                    shingles[np.append(True, shingles[1:] != shingles[:-1])]
                )
        return shingle_sets

    def sketch(self, shingle_sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the per-band LSH buckets and packed signatures, with one row per shingle set."""
        multipliers = generate_odd_constants(self.minima, "minhash").astype(np.uint32)
        minhashes = np.full(
            (len(shingle_sets), self.minima), np.iinfo(np.uint32).max, np.uint32
        )
        for running_min, shingles in zip(minhashes, shingle_sets):
            values = (shingles >> 32).astype(np.uint32)[:, None]
            for start in range(0, len(values), _SHINGLES_PER_BATCH):
                permuted = values[start : start + _SHINGLES_PER_BATCH] * multipliers
                np.minimum(running_min, permuted.min(axis=0), out=running_min)
        # Mix the values first, as the low bits of a product depend on only a few shingle bits.
        mixed = minhashes * generate_odd_constants(self.minima, "band")
        buckets = mixed.reshape(len(shingle_sets), self.bands, self.rows_per_band).sum(
            axis=2
        )
        low_bits = (mixed >> 32)[:, None, :] >> np.arange(self.bits, dtype=np.uint64)[
            :, None
        ] & 1
        bit_planes = np.pad(
            low_bits.astype(bool), [(0, 0), (0, 0), (0, -self.minima % 64)]
        )
        return buckets.view(np.int64), np.packbits(bit_planes).view(np.int64).reshape(
            len(shingle_sets), -1
        )

    def estimate(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Estimate Jaccard similarities from packed signatures, correcting for random collisions."""
        diff_bits = (signatures ^ other_signatures).view(np.uint64)
        bit_planes = diff_bits.reshape(
            *diff_bits.shape[:-1], self.bits, -(-self.minima // 64)
        )
        mismatches = np.bitwise_count(np.bitwise_or.reduce(bit_planes, axis=-2)).sum(
            axis=-1
        )
        collision_prob = 0.5**self.bits
        return (1 - mismatches / self.minima - collision_prob) / (1 - collision_prob)

    @property
    def least_estimate(self) -> float:
        """The minimum estimated similarity at which a candidate pair is verified exactly."""
        threshold = self.percent / 100
        collision_prob = 0.5**self.bits
        match_prob = threshold + (1 - threshold) * collision_prob
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return threshold - _STANDARD_ERRORS * std_error

    def confirms(self, shingles: np.ndarray, other_shingles: np.ndarray) -> bool:
        """Check whether the exact Jaccard similarity of two shingle sets meets the threshold."""
        nearest = other_shingles.take(
            other_shingles.searchsorted(shingles), mode="clip"
        )
        intersection = np.count_nonzero(nearest == shingles)
        return 100 * intersection >= self.percent * (
            len(shingles) + len(other_shingles) - intersection
        )
