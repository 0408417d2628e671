"""Helpers for running NumPy code over a text column in cache-sized slices."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName

SLICE_BYTES = 2**18

_BYTES_PER_ROW = 64


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def slice_by_bytes(
    row_bytes: np.ndarray, target_bytes: int = SLICE_BYTES
) -> list[slice]:
    """Split rows into contiguous slices of about ``target_bytes``, not counting each slice's first row."""
    slice_ids = np.cumsum(row_bytes + _BYTES_PER_ROW) // target_bytes
    boundaries = np.flatnonzero(np.diff(slice_ids)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(row_bytes)])
    ]


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert texts to UTF-8 bytes, treating null as empty."""
    return [
        text or b""
        for text in texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    ]


def map_texts(
    text: ColumnOrName, func: Callable[[list[bytes]], pa.Array], data_type: str
) -> Column:
    """Apply ``func`` to batches of complete UTF-8 texts in an Arrow UDF, treating null as empty."""

    def process_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(as_bytes(texts[rows]))
                for rows in slice_by_bytes(byte_lengths(texts))
            ]
        )

    return F.arrow_udf(process_batch, data_type)(text)


def sort_for_deterministic_batches(df: DataFrame) -> DataFrame:
    """Sort within partitions, for code whose output depends on how rows are batched.

    Row order after a shuffle is nondeterministic. If a retried task formed different batches, downstream tasks
    would mix output from two different attempts.
    """
    return df.sortWithinPartitions(*df.columns)
