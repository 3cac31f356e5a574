"""Word shingling, MinHash signatures and similarity checks for near-duplicate detection."""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from paylake.llm.expressions import total

# Each LSH band is packed into a long: one byte from each of six minima, with the band index in the
# high bits.
MINIMA_PER_BAND = 6

_BAND_SHIFT = 8 * MINIMA_PER_BAND
_LOW_BITS = int.from_bytes(b"\x7f" * MINIMA_PER_BAND, "little")
_HIGH_BITS = int.from_bytes(b"\x80" * MINIMA_PER_BAND, "little")
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SHINGLES_PER_STEP = 512
# Signature similarity may fall at most this many standard deviations below the threshold.
_SIGMAS = 5


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH with the signature length derived from a similarity threshold and miss rate.

    A text is represented by its set of ``shingle_words``-word shingles, with ASCII letters
    lower-cased; a shorter text becomes a single shingle. Two sets are similar if their Jaccard index
    is at least ``threshold``. ``miss_rate`` is the probability that a pair exactly at the threshold
    shares no band. It drops quickly with similarity: to one in 10^8 at 0.85 for a threshold of 0.8.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 6e-6
    seed: int = 0

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold < 1:
            raise ValueError(
                "shingles need a word, and the threshold must lie between 0 and 1"
            )

    @cached_property
    def bands(self) -> int:
        """The number of bands in a signature."""
        return math.ceil(
            math.log(self.miss_rate) / math.log1p(-(self.threshold**MINIMA_PER_BAND))
        )

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as an exact fraction, without floating-point error."""
        return Fraction(self.threshold).limit_denominator()

    def shingles(self, text: bytes) -> set[tuple[bytes, ...]]:
        """Return the set of word shingles in a UTF-8 encoded text."""
        words = text.lower().split()
        return set(
            zip(
                *[
                    words[offset:]
                    for offset in range(min(self.shingle_words, len(words)))
                ]
            )
        )

    def shingle_hashes(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 encoded text."""
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, text.lower().split()), np.uint64
        )
        if not len(word_hashes):
            return word_hashes
        shingle_size = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - shingle_size + 1, np.uint64)
        for offset in range(shingle_size):
            hashes = (
                hashes ^ word_hashes[offset : offset + len(hashes)]
            ) * _HASH_MULTIPLIER
            hashes ^= hashes >> 32
        hashes.sort()
        return hashes[np.append(True, hashes[1:] != hashes[:-1])]

    def signature(self, hashes: np.ndarray) -> np.ndarray:
        """Compute the banded signature of a non-empty shingle set using multiply-shift hashing."""
        batch_starts = range(0, len(hashes), _SHINGLES_PER_STEP)
        minima = np.minimum.reduce(
            [
                (self._multipliers * hashes[i : i + _SHINGLES_PER_STEP]).min(axis=1)
                for i in batch_starts
            ]
        )
        bands = np.zeros((self.bands, 8), np.uint8)
        bands[:, :MINIMA_PER_BAND] = (minima >> 24).reshape(self.bands, MINIMA_PER_BAND)
        return bands.view("<i8").ravel() | np.arange(self.bands) << _BAND_SHIFT

    def are_similar(self, left: set, right: set) -> bool:
        """Check whether two shingle sets meet the Jaccard threshold, using exact arithmetic."""
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        return (
            intersection * self.exact_threshold.denominator
            >= union * self.exact_threshold.numerator
        )

    def signatures_agree(self, left: Column, right: Column) -> Column:
        """Check whether two signatures share enough minima to justify an exact comparison."""

        def count_nonzero_bytes(band: Column) -> Column:
            carry_bits = band.bitwiseAND(_LOW_BITS) + _LOW_BITS
            return F.bit_count(carry_bits.bitwiseOR(band).bitwiseAND(_HIGH_BITS))

        mismatch_counts = F.zip_with(
            left, right, lambda a, b: count_nonzero_bytes(a.bitwiseXOR(b))
        )
        return total(mismatch_counts) <= self._max_differing

    def agreeing_rows(
        self, signature: np.ndarray, candidates: np.ndarray, bucket: int
    ) -> np.ndarray:
        """Return indices of candidates that match ``signature`` and share no band before ``bucket``.

        A pair can collide in many buckets, so it is only reported for the first one.
        """
        mismatches = candidates.view(np.uint8) != signature.view(np.uint8)
        mismatch_counts = np.bitwise_count(mismatches.view(np.uint64)).sum(
            axis=1, dtype=np.uint32
        )
        indices = np.flatnonzero(mismatch_counts <= self._max_differing)
        band_index = bucket >> _BAND_SHIFT
        return indices[
            (candidates[indices, :band_index] != signature[:band_index]).all(axis=1)
        ]

    @cached_property
    def _multipliers(self) -> np.ndarray:
        shape = (self.bands * MINIMA_PER_BAND, 1)
        return np.random.default_rng(self.seed).integers(0, 2**64, shape, np.uint64) | 1

    @cached_property
    def _max_differing(self) -> int:
        expected = self.bands * MINIMA_PER_BAND * (1 - self.threshold)
        return math.ceil(expected + _SIGMAS * math.sqrt(expected * self.threshold))
