"""Projections, filters and counts shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasemill.functions.columns import any_null, quoted


def select_fields(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` case-insensitively, returning them in the requested order and case."""
    name_lookup = {name.lower(): name for name in df.columns}
    return df.selectExpr(
        *[
            f"{quoted(name_lookup.get(name.lower(), name))} AS {quoted(name)}"
            for name in columns
        ]
    )


def rename_fields(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename all columns at once, so that two may swap names. Names missing from ``df`` are ignored."""
    return df.toDF(*[mapping.get(name, name) for name in df.columns])


def cast_fields(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``. Values that cannot be cast become null."""
    return df.select(
        [df[field.name].try_cast(field.dataType).alias(field.name) for field in schema]
    )


def drop_null_rows(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this is pushed down to the file scan."""
    return df.filter(~any_null(columns))


def drop_incomplete(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return drop_null_rows(df, df.columns)


def count_rows(df: DataFrame) -> DataFrame:
    """Return one row with the counts of all rows (``n_rows``) and rows containing a null (``n_incomplete``)."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.count_if(any_null(df.columns)).alias("n_incomplete"),
    )


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, keeping duplicates."""
    return reduce(DataFrame.unionByName, tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union the tables, prepending ``label_col`` with the name of each row's source table."""
    return union_all(
        table.select(F.lit(name).alias(label_col), "*")
        for name, table in tables.items()
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti equi-join. The join keys appear once in the result."""
    renamed = rename_fields(right, {key: f"_right_{key}" for key in keys})
    condition = " AND ".join(
        f"{quoted(key)} <=> {quoted(f'_right_{key}')}" for key in keys
    )
    return left.join(renamed, F.expr(condition), how).drop(
        *[f"_right_{key}" for key in keys]
    )
