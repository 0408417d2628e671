"""Vectorized word tokenization and shingling, with results stored as 64-bit hashes in flat NumPy arrays."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\x0b\x0c\r"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTES = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer (Steele, Lea and Flood, 2014) to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_constants(n: int, stream: int) -> np.ndarray:
    """Return the first ``n`` values of a deterministic pseudo-random stream of odd 64-bit integers."""
    return mix64(
        (np.arange(1, n + 1, dtype=np.uint64) + np.uint64(stream << 32)) * _GOLDEN_RATIO
    ) | np.uint64(1)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list per text, stored contiguously: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def padded(self, n: int, fill_value: int) -> RaggedArray:
        """Return a copy with each list right-padded by ``n`` copies of ``fill_value``."""
        offsets = self.offsets + n * np.arange(len(self.offsets))
        values = np.full(offsets[-1], fill_value, self.values.dtype)
        values[concat_ranges(offsets[:-1], self.lengths)] = self.values
        return RaggedArray(values, offsets)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


@dataclass(frozen=True)
class HashedWords(RaggedArray):
    """Word hashes per text. Subtract a text's ``origins`` entry from ``starts`` and ``ends`` for byte offsets within it."""

    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray


def split_words(
    texts: Sequence[bytes], lower: bool = False, separators: bytes = WHITESPACE
) -> HashedWords:
    """Split texts on ``separators``, which must include the space character, and hash each word.

    If ``lower`` is set, ASCII letters are lowercased first; other letters are unchanged.
    """
    joined = b" ".join([b"", *texts, b" " * 8])
    joined = joined.lower() if lower else joined
    is_word_byte = np.ones(256, bool)
    is_word_byte[list(separators)] = False
    in_word = np.frombuffer(joined.translate(is_word_byte.tobytes()), bool)
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    origins = lengths_to_offsets([len(text) + 1 for text in texts]) + 1
    return HashedWords(
        _hash_spans(joined, starts, ends),
        np.searchsorted(starts, origins),
        starts,
        ends,
        origins,
    )


def _hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each span in eight-byte blocks. ``data`` must have eight bytes of padding after the last span."""
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))

    def hash_block(offset: np.ndarray, end: np.ndarray) -> np.ndarray:
        remaining = end - offset
        return mix64(
            (uint64_view[offset] & _LOW_BYTES[np.minimum(remaining, 8)])
            + remaining.view(np.uint64) * _GOLDEN_RATIO
        )

    hashes = hash_block(starts, ends)
    long_spans = np.flatnonzero(ends - starts > 8)
    n_extra_blocks = (ends[long_spans] - starts[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_extra_blocks)
    np.add.at(
        hashes,
        span,
        hash_block(
            starts[span]
            + 8 * concat_ranges(np.ones_like(n_extra_blocks), n_extra_blocks),
            ends[span],
        ),
    )
    return hashes


def ngram_hashes(words: np.ndarray, n: int, stream: int = 1) -> np.ndarray:
    """Hash every complete sliding window of ``n`` words."""
    total = np.zeros(max(len(words) - n + 1, 0), np.uint64)
    for offset, multiplier in enumerate(odd_constants(n, stream)):
        total += words[offset : offset + len(total)] * multiplier
    return mix64(total)


def ngram_starts(words: RaggedArray, n: int) -> RaggedArray:
    """Return the start positions in ``words.values`` of the n-grams that do not cross a text boundary."""
    counts = np.maximum(words.lengths - n + 1, 0)
    return RaggedArray(
        concat_ranges(words.offsets[:-1], counts), lengths_to_offsets(counts)
    )


def shingle_hashes(texts: Sequence[bytes], n: int) -> RaggedArray:
    """Hash every shingle of ``n`` lowercased words, including duplicates.

    A text with fewer than ``n`` words produces one shingle, and a text with no words produces none.
    """
    words = split_words(texts, lower=True)
    counts = np.maximum(words.lengths - n + 1, words.lengths > 0)
    padded = words.padded(n - 1, 0)
    return RaggedArray(
        ngram_hashes(padded.values, n)[concat_ranges(padded.offsets[:-1], counts)],
        lengths_to_offsets(counts),
    )


def shingle_sets(texts: Sequence[bytes], n: int) -> RaggedArray:
    """Return each text's distinct ``shingle_hashes`` in ascending order."""
    shingles = shingle_hashes(texts, n)
    values = shingles.values
    for start, end in pairwise(shingles.offsets.tolist()):
        values[start:end].sort()
    is_first_occurrence = np.ones(len(values) + 1, bool)
    is_first_occurrence[1:-1] = values[1:] != values[:-1]
    is_first_occurrence[shingles.offsets] = True
    unique_indices = np.flatnonzero(is_first_occurrence[:-1])
    return RaggedArray(
        values[unique_indices], unique_indices.searchsorted(shingles.offsets)
    )
