"""MinHash signatures (Broder, 1997) and two LSH schemes that derive join keys from them."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations

import numpy as np

from leasemill.llm.words import RaggedArray, mix64, odd_constants, lengths_to_offsets

_FACTORS, _ADDENDS, _POSITIONS = 11, 12, 13


def signatures(shingles: RaggedArray, n_hashes: int, bits: int) -> np.ndarray:
    """Return one row per text: a ``bits``-bit hash of its minimum shingle under each of ``n_hashes`` permutations.

    The permutations are ``a * x + b`` modulo 2**64 with odd ``a``, whose high bits form a universal hash family
    (Dietzfelbinger et al., 1997). A text with no shingles gets an all-zero signature.
    """
    has_shingles = shingles.lengths > 0
    starts = shingles.offsets[:-1][has_shingles]
    permuted = np.empty_like(shingles.values)
    min_hashes = np.empty((n_hashes, len(starts)), np.uint64)
    for row, a, b in zip(
        min_hashes,
        odd_constants(n_hashes, _FACTORS),
        odd_constants(n_hashes, _ADDENDS),
        strict=True,
    ):
        np.multiply(shingles.values, a, out=permuted)
        permuted += b
        np.minimum.reduceat(permuted, starts, out=row)
    result = np.zeros((len(shingles), n_hashes), np.min_scalar_type(2**bits - 1))
    result[has_shingles] = mix64(min_hashes.T) >> np.uint64(64 - bits)
    return result


def _hash_column_subsets(
    rows: np.ndarray, subsets: Sequence[Sequence[int]]
) -> np.ndarray:
    """Hash each column subset to one key per row. Rows with equal values in those columns get the same key."""
    terms = mix64(rows + odd_constants(rows.shape[1], _POSITIONS))
    starts = lengths_to_offsets([len(subset) for subset in subsets])[:-1]
    columns = [column for subset in subsets for column in subset]
    return np.add.reduceat(terms[:, columns], starts, axis=1).astype(
        np.int64, order="C"
    )


@dataclass(frozen=True)
class LSHScheme:
    """Base class for finding texts whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Two texts are a candidate pair if their sketches differ in at most ``max_distance`` positions. Every
    candidate pair must share a join key.
    """

    threshold: float = 0.8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and a shingle needs a word"
            )

    def exact_threshold(self) -> Fraction:
        """Return the decimal threshold as an exact fraction, so pairs exactly at the threshold are included."""
        return Fraction(self.threshold).limit_denominator(10**6)

    def sketches(self, shingles: RaggedArray) -> np.ndarray:
        """Return one sketch row per text."""
        raise NotImplementedError

    def max_distance(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair."""
        raise NotImplementedError

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return one row of 64-bit join keys per sketch."""
        raise NotImplementedError


@dataclass(frozen=True)
class BandedLSH(LSHScheme):
    """Banded LSH: two texts are a candidate pair if their signatures match in at least one full band.

    Uses the longest, and therefore most selective, bands that fit in ``max_hashes`` while keeping the false
    negative rate at the threshold at or below ``miss_rate``.
    """

    max_hashes: int = 128
    miss_rate: float = 1e-4

    def shape(self) -> tuple[int, int]:
        """Return the number of bands and the number of hashes per band."""
        for band_size in range(self.max_hashes, 0, -1):
            for n_bands in range(1, self.max_hashes // band_size + 1):
                if (1 - self.threshold**band_size) ** n_bands <= self.miss_rate:
                    return n_bands, band_size
        raise ValueError(
            f"{self.max_hashes} hashes are too few for this threshold and miss rate"
        )

    def signatures(self, shingles: RaggedArray) -> np.ndarray:
        """Return one row of 32-bit hashes per text, ordered by band."""
        return signatures(shingles, math.prod(self.shape()), 32)

    def sketches(self, shingles: RaggedArray) -> np.ndarray:
        n_bands, band_size = self.shape()
        bands = [
            range(band * band_size, (band + 1) * band_size) for band in range(n_bands)
        ]
        return _hash_column_subsets(self.signatures(shingles), bands)

    def max_distance(self) -> int:
        return self.shape()[0] - 1

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        return sketches


@dataclass(frozen=True)
class MultiIndexLSH(LSHScheme):
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) of b-bit signatures (Li and König, 2010).

    Two texts are a candidate pair if their signatures are within a maximum Hamming distance, measured in hashes
    and chosen so the false negative rate at the threshold is at most ``miss_rate``. The signature is split into
    enough chunks that, by the pigeonhole principle, one has at most ``chunk_errors`` mismatches. Each combination
    of mismatch positions in a chunk produces a key, so every pair within the distance shares at least one key.
    """

    n_hashes: int = 128
    bits: int = 16
    chunk_errors: int = 1
    miss_rate: float = 1e-6

    def sketches(self, shingles: RaggedArray) -> np.ndarray:
        return signatures(shingles, self.n_hashes, self.bits)

    def max_distance(self) -> int:
        n = self.n_hashes
        p_mismatch = (1 - self.threshold) * (1 - 0.5**self.bits)
        p_tail = 1.0
        for distance in range(n):
            p_tail -= (
                math.comb(n, distance)
                * p_mismatch**distance
                * (1 - p_mismatch) ** (n - distance)
            )
            if p_tail <= self.miss_rate:
                return distance
        return n

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        n_chunks = self.max_distance() // (self.chunk_errors + 1) + 1
        if self.n_hashes // n_chunks <= self.chunk_errors:
            raise ValueError(
                f"{self.n_hashes} hashes are too few for this threshold and miss rate"
            )
        chunks = [range(start, self.n_hashes, n_chunks) for start in range(n_chunks)]
        subsets = [
            subset
            for chunk in chunks
            for subset in combinations(chunk, len(chunk) - self.chunk_errors)
        ]
        return _hash_column_subsets(sketches, subsets)
