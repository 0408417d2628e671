"""Sort set elements by their exact frequency across all sets.

Exploding the sets would repeat a frequent element once per set. Instead, the sets are hashed into partitions of
bounded size and pre-aggregated. Each partition sends its counts, packed in arrays, to the partitions that sum those
elements, and receives the totals greater than one. However frequent an element is, it is shuffled once per partition.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.llm.words import RaggedArray, lengths_to_offsets

_ELEMENTS_PER_PARTITION = 1_000_000
_SHUFFLE_BLOCK_SCHEMA = (
    "part long, sender long, elements array<long>, counts array<long>"
)


def sort_shared_by_frequency(
    sets: DataFrame, key: str, column: str, n_elements: int
) -> DataFrame:
    """Filter each set in ``column`` to the elements shared with another set, sorted by descending frequency.

    Ties are broken by value, so all sets use the same order. ``key`` must be unique, and ``n_elements`` is the
    total size of all sets.
    """
    n_partitions = max(
        n_elements // _ELEMENTS_PER_PARTITION + 1,
        sets.sparkSession.sparkContext.defaultParallelism,
    )

    def count_elements(partition: pa.Table) -> pa.Table:
        elements, counts = np.unique(
            _flatten_lists(partition[column]), return_counts=True
        )
        return _build_shuffle_blocks(
            elements % n_partitions, partition["part"][0].as_py(), elements, counts
        )

    def merge_counts(blocks: pa.Table) -> pa.Table:
        elements = _flatten_lists(blocks["elements"])
        codes = pd.factorize(elements)[0]
        totals = np.bincount(codes, _flatten_lists(blocks["counts"])).astype(np.int64)[
            codes
        ]
        senders = blocks["sender"].to_numpy()[_parent_row_indices(blocks["elements"])]
        is_shared = totals > 1
        return _build_shuffle_blocks(
            senders[is_shared],
            blocks["part"][0].as_py(),
            elements[is_shared],
            totals[is_shared],
        )

    def filter_and_sort(partition: pa.Table, blocks: pa.Table) -> pa.Table:
        elements = _flatten_lists(partition[column])
        rows = _parent_row_indices(partition[column])
        totals = np.append(_flatten_lists(blocks["counts"]), 0)[
            pd.Index(_flatten_lists(blocks["elements"])).get_indexer(elements)
        ]
        order = np.lexsort((elements, -totals, rows))
        order = order[totals[order] > 0]
        sorted_sets = RaggedArray(
            elements[order],
            lengths_to_offsets(np.bincount(rows[order], minlength=len(partition))),
        )
        return partition.set_column(
            partition.column_names.index(column), column, sorted_sets.to_arrow()
        ).drop_columns("part")

    partitioned = sets.withColumn("part", F.pmod(F.xxhash64(key), F.lit(n_partitions)))
    frequencies = (
        partitioned.groupBy("part")
        .applyInArrow(count_elements, _SHUFFLE_BLOCK_SCHEMA)
        .groupBy("part")
        .applyInArrow(merge_counts, _SHUFFLE_BLOCK_SCHEMA)
    )
    return (
        partitioned.groupBy("part")
        .cogroup(frequencies.groupBy("part"))
        .applyInArrow(filter_and_sort, sets.schema)
    )


def _flatten_lists(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy()


def _parent_row_indices(lists: pa.ChunkedArray) -> np.ndarray:
    """Return the parent row index of each flattened list value."""
    return np.repeat(np.arange(len(lists)), pc.list_value_length(lists).to_numpy())


def _build_shuffle_blocks(
    receivers: np.ndarray, sender: int, elements: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Pack elements and their counts into one row per destination partition."""
    order, (partition_ids, sizes) = receivers.argsort(), np.unique(
        receivers, return_counts=True
    )
    packed = [
        RaggedArray(values[order], lengths_to_offsets(sizes)).to_arrow()
        for values in (elements, counts)
    ]
    return pa.table(
        [partition_ids, np.full(len(partition_ids), sender), *packed],
        ["part", "sender", "elements", "counts"],
    )
