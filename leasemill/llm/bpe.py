"""Byte-level BPE encoding and decoding from a precomputed rank table.

Text is pre-tokenized with a regex, and each piece is merged independently: the lowest-ranked adjacent pair goes
first, with ties going to the leftmost. A segment tree over the piece's byte positions keeps that pair at its root.
A merge updates only the leaves of the two tokens and their active left neighbour, so it takes logarithmic time.

Pieces are deduplicated within each slice of texts. Pieces of similar length are merged as a vectorized NumPy
batch, with one tree per piece and one merge per step. Small batches fall back to a plain Python loop.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructType

from leasemill.functions.columns import ColumnOrName, as_column, quoted
from leasemill.llm.batches import as_bytes, byte_lengths, slice_by_bytes
from leasemill.llm.words import RaggedArray, lengths_to_offsets, concat_ranges

RANK_FILE = "byte_bpe_50k.tiktoken"
# Matches English contractions, then runs of letters, digits or symbols with an optional leading space, then whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Cap the vocabulary size, because it is shipped to every task.
MAX_TOKENS = 2**20

# Leaves pack rank into the high bits and position into the low bits, so the minimum is the leftmost lowest-ranked pair.
_SHIFT, _POSITION_MASK = 32, 2**32 - 1
_NO_RANK, _NO_TOKEN = MAX_TOKENS, -1

_SLICE_BYTES = 2**21
_FOREST_LEAVES, _FEWEST_IN_FOREST = 2**17, 16


class Tokenizer:
    """A byte-level BPE tokenizer with a vocabulary and a split pattern. A token's rank is also its id."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        tokens_by_id = {rank: token for token, rank in ranks.items()}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        if (
            len(tokens_by_id) < len(ranks)
            or not 0 <= min(tokens_by_id) <= max(tokens_by_id) < MAX_TOKENS
        ):
            raise ValueError(
                f"ranks must be distinct, and from 0 to below {MAX_TOKENS}"
            )
        self._pattern = regex.compile(pattern)
        self._tokens = pa.array(
            [tokens_by_id.get(rank) for rank in range(max(tokens_by_id) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._merges = {
            ranks[token[:split_at]] << _SHIFT | ranks[token[split_at:]]: rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pairs = pd.Index(list(self._merges), dtype=np.int64)
        self._pair_ranks = np.array([*self._merges.values(), _NO_RANK])

    @classmethod
    def load(
        cls,
        directory: str | None = None,
        filename: str = RANK_FILE,
        pattern: str = SPLIT_PATTERN,
    ) -> Tokenizer:
        """Load a file with one base64 token and its rank per line, from ``TOKENIZER_DIR`` by default."""
        lines = (
            Path(directory or os.environ["TOKENIZER_DIR"], filename)
            .read_bytes()
            .splitlines()
        )
        entries = (line.split() for line in lines if line)
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, texts: Sequence[bytes]) -> pa.ListArray:
        """Encode each UTF-8 text as token ids. No string is treated as a special token."""
        pieces = [
            self._pattern.findall(text.decode(errors="replace"), concurrent=False)
            for text in texts
        ]
        dict_encoded = (
            pa.array(list(chain.from_iterable(pieces)), pa.string())
            .cast(pa.binary())
            .dictionary_encode()
        )
        ids_by_piece = self._encode_pieces(dict_encoded.dictionary).take(
            dict_encoded.indices
        )
        text_offsets = lengths_to_offsets([len(text_pieces) for text_pieces in pieces])
        return pa.ListArray.from_arrays(
            ids_by_piece.offsets.take(text_offsets), ids_by_piece.values
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. A null list, or one with a null or unknown id, decodes to null."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        offsets = pa.array(
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy()), pa.int32()
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        lengths = byte_lengths(pieces)
        offsets = lengths_to_offsets(lengths)
        ids = self._byte_ids[
            np.frombuffer(pieces.buffers()[2] or b"", np.uint8, offsets[-1])
        ]
        # A piece found in the vocabulary becomes a single token, even if merging would not produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(_NO_TOKEN).to_numpy()
        in_vocab = np.flatnonzero(vocab_ids != _NO_TOKEN)
        ids[concat_ranges(offsets[in_vocab], lengths[in_vocab])] = _NO_TOKEN
        ids[offsets[in_vocab]] = vocab_ids[in_vocab]

        heights = np.frexp(lengths)[1]
        heights[in_vocab] = 0
        for height in np.unique(heights[heights > 0]).tolist():
            indices = np.flatnonzero(heights == height)
            for batch in np.array_split(
                indices,
                min((len(indices) << height) // _FOREST_LEAVES + 1, len(indices)),
            ):
                positions = concat_ranges(offsets[batch], lengths[batch])
                mask = np.arange(1 << height) < lengths[batch, None]
                tokens = np.full(mask.shape, _NO_TOKEN)
                tokens[mask] = ids[positions]
                ids[positions] = self._merge(tokens)[mask]
        token_positions = np.flatnonzero(ids != _NO_TOKEN)
        return RaggedArray(
            ids[token_positions].astype(np.int32), token_positions.searchsorted(offsets)
        ).to_arrow()

    def _merge(self, tokens: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each row, setting consumed positions to ``_NO_TOKEN``.

        Rows must have a power-of-two length and end in ``_NO_TOKEN``.
        """
        if len(tokens) < _FEWEST_IN_FOREST:
            return np.array(
                [_merge_sequence(row, self._merges) for row in tokens.tolist()]
            )
        return _merge_batch(
            tokens, lambda pairs: self._pair_ranks[self._pairs.get_indexer(pairs)]
        )


def _merge_sequence(tokens: list[int], merges: Mapping[int, int]) -> list[int]:
    size = len(tokens)
    next_pos = [*range(1, size), 0]
    prev_pos = [size - 1, *range(size - 1)]

    def compute_leaf(pos: int) -> int:
        return (
            merges.get(tokens[pos] << _SHIFT | tokens[next_pos[pos]], _NO_RANK)
            << _SHIFT
            | pos
        )

    tree = [0] * size + [compute_leaf(pos) for pos in range(size)]
    for node in range(size - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])
    while (rank := tree[1] >> _SHIFT) != _NO_RANK:
        left = tree[1] & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = rank, _NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for pos in (right, prev_pos[left], left):
            node, min_value = pos + size, compute_leaf(pos)
            while node and tree[node] != min_value:
                tree[node] = min_value
                node, min_value = node >> 1, min(min_value, tree[node ^ 1])
    return tokens


def _merge_batch(
    rows: np.ndarray, lookup_ranks: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Vectorized ``_merge_sequence``. The rows' trees form the lowest levels of one array-backed tree, roots first."""
    tokens = rows.ravel()
    size = rows.size
    height = rows.shape[1].bit_length() - 1
    positions = np.arange(size)
    next_pos = np.roll(positions, -1)
    prev_pos = np.roll(positions, 1)

    def compute_leaves(pos: np.ndarray) -> np.ndarray:
        return (
            lookup_ranks(tokens[pos] << _SHIFT | tokens[next_pos[pos]]) << _SHIFT | pos
        )

    levels = [compute_leaves(positions)]
    for _ in range(height):
        levels.append(np.minimum(levels[-1][::2], levels[-1][1::2]))
    tree = np.concatenate([np.zeros(len(rows), np.int64), *reversed(levels)])
    roots = np.arange(len(rows), 2 * len(rows))
    while len(roots := roots[tree[roots] >> _SHIFT != _NO_RANK]):
        left = tree[roots] & _POSITION_MASK
        right = next_pos[left]
        tokens[left], tokens[right] = tree[roots] >> _SHIFT, _NO_TOKEN
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        changed = np.concatenate([right, prev_pos[left], left])
        node = changed + size
        min_value = compute_leaves(changed)
        for _ in range(height):
            tree[node] = min_value
            node, min_value = node >> 1, np.minimum(min_value, tree[node ^ 1])
        tree[node] = min_value
    return tokens.reshape(rows.shape)


def encode_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    keep: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Return each row's ``keep`` columns and the ``token_ids`` of its full ``text``, without a shuffle.

    With ``round_trip``, the same pass adds a ``decoded`` column with the ids decoded back to bytes. Null or empty
    text has no tokens. Duplicate rows and null ids pass through, and empty input gives an empty result. Other
    columns are ignored regardless of name, and a ``keep`` column that collides with an output column is replaced.
    """
    output_types = {"token_ids": ArrayType(IntegerType())} | (
        {"decoded": BinaryType()} if round_trip else {}
    )
    inputs = documents.select(
        *[quoted(name) for name in keep if name.lower() not in output_types], "text"
    )
    schema = StructType(inputs.schema.fields[:-1])
    for name, data_type in output_types.items():
        schema.add(name, data_type)
    names = schema.names

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(byte_lengths(batch.columns[-1]), _SLICE_BYTES):
                *passthrough, texts = batch[rows].columns
                ids = tokenizer.encode(as_bytes(texts))
                yield pa.record_batch(
                    (
                        [*passthrough, ids, tokenizer.decode(ids)]
                        if round_trip
                        else [*passthrough, ids]
                    ),
                    names,
                )

    return inputs.toDF(
        *[f"column_{index}" for index in range(len(inputs.columns))]
    ).mapInArrow(encode, schema)


def decode_tokens(token_ids: ColumnOrName, tokenizer: Tokenizer) -> Column:
    """Decode a column of token ids to bytes, which may contain partial characters. See ``Tokenizer.decode``."""

    def decode(ids: pa.Array) -> pa.Array:
        n_ids = ids.value_lengths().fill_null(0).to_numpy()
        return pa.concat_arrays(
            [tokenizer.decode(ids[rows]) for rows in slice_by_bytes(n_ids)]
        )

    return F.arrow_udf(decode, "binary")(as_column(token_ids).cast("array<int>"))
