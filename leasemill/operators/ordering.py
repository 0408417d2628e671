"""Order-dependent calculations that scale to heavily skewed groups and global orderings.

A plain window sorts each group in a single task. Here a large group is range-partitioned into slices. The
window runs within each slice, and a second, small window over one summary row per slice computes the carry-over
from the other slices. Results are exact: the slice boundaries only determine where a row is processed.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from leasemill.functions.columns import (
    JSON_TIMESTAMP_OPTIONS,
    ColumnOrName,
    as_column,
    optimization_barrier,
    quoted,
)
from leasemill.sources.workspace import materialize

# Bounds the cut points and the broadcast summaries, which both have about one row per slice.
MAX_SLICES = 50_000

_SLICES_PER_TASK = 16
_FEWEST_ROWS_PER_SLICE = 16
_MOST_ROWS_PER_SLICE = 1_000_000
_SLICE_COLUMN = "_slice"


@dataclass(frozen=True)
class WindowScan:
    """A window calculation that can be computed per slice and then combined.

    ``over`` builds the window expression. ``summarize`` aggregates a slice's values, given their sort keys,
    into one summary value. ``combine`` merges a row's result within its slice with the slice's result
    within its group.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column] = F.coalesce


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def last_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the last non-null value in the preceding rows."""
    return WindowScan(
        as_column(value),
        over=lambda values, window: F.last(values, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        summarize=lambda values, sort_key: F.max_by(
            values, F.when(values.isNotNull(), sort_key)
        ),
    )


def next_row(*columns: ColumnOrName) -> WindowScan:
    """Build a scan for the next row's ``columns`` as a struct; null for a group's last row."""
    return WindowScan(
        F.struct(*columns),
        over=lambda rows, window: F.lead(rows).over(window),
        summarize=F.min_by,
    )


def max_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the maximum over the preceding rows."""
    return WindowScan(
        as_column(value),
        over=lambda values, window: F.max(values).over(_preceding_frame(window)),
        summarize=lambda values, _: F.max(values),
        combine=F.greatest,
    )


def sum_before(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over the preceding rows; 0 for a group's first row."""
    return WindowScan(
        as_column(value),
        over=lambda values, window: F.sum(values).over(_preceding_frame(window)),
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, carry_over: F.zeroifnull(local_sum)
        + F.zeroifnull(carry_over),
    )


def rows_before() -> WindowScan:
    """Build a scan for the zero-based row index within each group."""
    return sum_before(F.lit(1))


def group_sum(value: ColumnOrName) -> WindowScan:
    """Build a scan for the sum over the whole group."""
    return WindowScan(
        as_column(value),
        over=lambda values, window: F.sum(values).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        ),
        summarize=lambda values, _: F.sum(values),
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


class SlicedOrder:
    """A range-partitioned ordering of each ``keys`` group by ``order_by``, ascending with nulls first.

    ``order_by`` must be unique within a group. Without ``keys`` the whole table is one group. The constructor
    reads these columns of ``df`` twice, and each ``scan`` reads its input twice, so both should be file
    scans or materialized. An instance can be reused for any table derived from the rows of ``df``.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[str],
        keys: Sequence[str] = (),
        n_slices: int | None = None,
    ):
        self._keys = list(keys)
        self._order_by = list(order_by)
        group_hash = f"xxhash64({', '.join(map(quoted, keys))})" if keys else "0L"
        sort_key = F.struct(F.expr(f"{group_hash} AS _group"), *order_by)
        sort_keys = df.select(sort_key.alias("position"))
        large_groups, cut_points = _choose_cut_points(sort_keys, n_slices)
        boundaries = F.sort_array(
            _json_array(cut_points, ArrayType(sort_keys.schema[0].dataType))
        )
        slice_index = _bisect_right(boundaries, len(cut_points), sort_key)
        self._is_cut = F.expr(
            f"{group_hash} IN ({', '.join(map(str, large_groups))})"
            if large_groups
            else "false"
        )
        self._slice = optimization_barrier(F.when(self._is_cut, slice_index))

    def scan(self, df: DataFrame, **scans: WindowScan) -> DataFrame:
        """Add one column per named scan, in a single shuffle of ``df``."""
        sliced = df.withColumn(_SLICE_COLUMN, self._slice)
        slice_key = F.struct(*self._keys, _SLICE_COLUMN)
        sort_key = F.struct(*self._order_by)
        within_slice = Window.partitionBy(*self._keys, _SLICE_COLUMN).orderBy(
            *self._order_by
        )
        # The null check is always false. Without keys, it avoids Spark's no-partition warning for this small window.
        across_slices = Window.partitionBy(
            *self._keys, F.isnull(_SLICE_COLUMN)
        ).orderBy(_SLICE_COLUMN)

        summaries = (
            sliced.filter(self._is_cut)
            .groupBy(*self._keys, _SLICE_COLUMN)
            .agg(
                *[
                    scan.summarize(scan.value, sort_key).alias(name)
                    for name, scan in scans.items()
                ]
            )
        )
        per_slice = [
            scan.over(summaries[name], across_slices).alias(name)
            for name, scan in scans.items()
        ]
        carry_over = summaries.select(
            slice_key.alias("_slice_key"), F.struct(*per_slice).alias("_inherited")
        )

        per_row = [
            scan.over(scan.value, within_slice).alias(name)
            for name, scan in scans.items()
        ]
        scanned = sliced.withColumn("_own", F.struct(*per_row))
        # Safe to broadcast: the summaries are bounded by MAX_SLICES regardless of table size.
        joined = scanned.join(
            F.broadcast(carry_over), slice_key == F.col("_slice_key"), "left"
        )
        results = {
            name: scan.combine(joined["_own"][name], joined["_inherited"][name])
            for name, scan in scans.items()
        }
        return joined.withColumns(results).drop(
            _SLICE_COLUMN, "_slice_key", "_own", "_inherited"
        )


def _choose_cut_points(
    sort_keys: DataFrame, n_slices: int | None
) -> tuple[list[int], list[str]]:
    """Return the hashes of groups large enough to split, and about ``n_slices`` sampled cut points as JSON."""
    n_rows = sort_keys.count()
    if n_slices is None:
        n_partitions = int(
            sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_slices = max(n_partitions * _SLICES_PER_TASK, n_rows // _MOST_ROWS_PER_SLICE)
        n_slices = min(n_slices, n_rows // _FEWEST_ROWS_PER_SLICE)
    if n_rows == 0 or n_slices < 2:
        return [], []
    sampled = sort_keys.sample(min(n_slices, n_rows, MAX_SLICES) / n_rows, seed=0)
    points = sampled.select(
        "position._group", F.to_json("position", JSON_TIMESTAMP_OPTIONS)
    ).collect()
    # A group sampled at most once already fits in about one slice.
    counts = Counter(group for group, _ in points)
    return [group for group in counts if counts[group] > 1], [
        point for group, point in points if counts[group] > 1
    ]


def _json_array(items: Sequence[object], array_type: ArrayType | str) -> Column:
    """Build an array literal from JSON, which takes one JVM call instead of one per value."""
    return F.from_json(F.lit(f"[{','.join(map(str, items))}]"), array_type)


def _bisect_right(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements of a sorted array that are at most ``value``, using binary search."""
    strides = _json_array(
        [1 << bit for bit in reversed(range(length.bit_length()))], "array<int>"
    )

    def advance(index: Column, stride: Column) -> Column:
        next_index = index + stride
        return F.when(
            F.try_element_at(sorted_array, next_index) <= value, next_index
        ).otherwise(index)

    return F.aggregate(strides, F.lit(0), advance)


def scan_in_order(
    df: DataFrame,
    order_by: Sequence[str],
    keys: Sequence[str] = (),
    **scans: WindowScan,
) -> DataFrame:
    """Add one column per named scan; see ``SlicedOrder`` for the requirements on ``df`` and ``order_by``."""
    return SlicedOrder(df, order_by, keys).scan(df, **scans)


def forward_fill(
    df: DataFrame,
    columns: Sequence[str],
    order_by: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value. Leading nulls are unchanged."""
    fill_cols = {name: f"_earlier_{name}" for name in columns}
    scanned = scan_in_order(
        df, order_by, keys, **{fill_cols[name]: last_before(name) for name in columns}
    )
    return scanned.withColumns(
        {name: F.coalesce(name, fill_cols[name]) for name in columns}
    ).drop(*fill_cols.values())


def number_rows(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based global row index. ``order_by`` must be unique across the table.

    The table is range-partitioned, sorted and written once. Each partition's indices are then offset by the
    row count of the preceding partitions.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _run",
            "monotonically_increasing_id() AS _in_run",
        )
    )
    # Collects only one row per shuffle partition.
    partition_stats = sorted(
        sorted_df.groupBy("_run").agg(F.min("_in_run"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 0)
    n_preceding = 0
    for partition_id, first_id, n_rows in partition_stats:
        offsets[partition_id] = n_preceding - first_id
        n_preceding += n_rows
    row_index = (
        sorted_df["_in_run"] + _json_array(offsets, "array<bigint>")[sorted_df["_run"]]
    )
    return sorted_df.withColumn(output_col, row_index).drop("_run", "_in_run")


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``k`` rows of each group, numbered from 1 in ``rank_col``.

    For ``k`` up to 1,000, Spark also applies the limit in each task before the shuffle, so a skewed
    group shuffles only ``k`` rows per task.
    """
    ranked = df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.filter(ranked[rank_col] <= k)


def build_batch_predicates(df: DataFrame, seq_col: str, n_batches: int) -> list[Column]:
    """Build predicates that split ``df`` into batches of similar size on the non-null numeric ``seq_col``.

    These are plain range predicates, so scanning one batch can skip the files of the others.
    """
    quantiles = [batch / n_batches for batch in range(1, n_batches)]
    bounds = (
        df.agg(F.percentile_approx(seq_col, quantiles, 100)).first()[0]
        if quantiles
        else None
    )
    above_bounds = [
        F.lit(True),
        *[F.col(seq_col) > bound for bound in bounds or ()],
        F.lit(False),
    ]
    return [
        above_lower & ~above_upper
        for above_lower, above_upper in pairwise(above_bounds)
    ]
