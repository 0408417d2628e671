"""Build dimension tables and join fact tables to them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leasemill.functions.cleaning import format_id
from leasemill.operators.ordering import number_rows
from leasemill.operators.relational import join_null_safe, select_fields


def build_dimension(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct combinations of the key columns, treating nulls as equal."""
    return select_fields(df, keys).distinct()


def add_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], id_column: str, prefix: str, start: int
) -> DataFrame:
    """Prepend a surrogate key column: ``prefix`` plus a gapless sequence number from ``start`` in ``order_by`` order.

    The ids depend only on the rows, not on their partitioning. ``order_by`` must be unique.
    """
    numbered = number_rows(df, order_by, "_position")
    return numbered.select(
        format_id("_position", prefix, start).alias(id_column), *df.columns
    )


def attach_dimension_key(
    fact: DataFrame,
    dimension: DataFrame,
    join_keys: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Left join the dimension's other columns onto the fact table. Null keys match only if ``null_safe`` is set.

    No join hint is used. Spark broadcasts the dimension if its measured size is small, and otherwise
    splits the fact rows of a skewed key across tasks.
    """
    if null_safe:
        return join_null_safe(fact, dimension, join_keys, "left")
    return fact.join(dimension, list(join_keys), "left")
