"""Exact statistics whose memory use doesn't grow with the size of a group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, as_column
from leasemill.operators.ordering import group_sum, scan_in_order, sum_before
from leasemill.sources.workspace import materialize


def exact_median(
    df: DataFrame, keys: Sequence[str], value: ColumnOrName, weight: str | None = None
) -> DataFrame:
    """Return ``n_values`` and the exact ``median`` for each group with non-null values.

    Spark's built-in ``median`` holds all of a group's distinct values in one task's memory. This counts each
    value, then locates the median with a distributed cumulative sum, averaging the two middle values for even
    counts. ``weight`` optionally names a column of frequency weights.
    """
    values = df.withColumn("_value", as_column(value).cast("double")).filter(
        "_value IS NOT NULL"
    )
    frequency = F.sum(weight) if weight else F.count("*")
    counts = materialize(
        values.groupBy(*keys, "_value").agg(frequency.alias("_n")).filter("_n > 0")
    )
    cumulative = scan_in_order(
        counts, ["_value"], keys, _below=sum_before("_n"), _total=group_sum("_n")
    )
    middle_values = cumulative.filter(
        "2 * _below <= _total AND _total <= 2 * (_below + _n)"
    )
    return middle_values.groupBy(*keys).agg(
        F.max("_total").alias("n_values"), F.avg("_value").alias("median")
    )
