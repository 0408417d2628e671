"""Deduplication and upserts by key.

These use aggregations instead of windows: map-side partial aggregation reduces each task's rows to one per
key, so a hot key costs no more to shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import quoted
from leasemill.operators.membership import split_by_keys
from leasemill.sources.workspace import materialize, hint_shuffle_hash

FIRST_SEQ, LAST_SEQ = "first_seq", "last_seq"


def latest_value_aggs(columns: Sequence[str], seq_col: str) -> list[Column]:
    """Build aggregates for each column's value at the highest ``seq_col``, kept separate to allow column pruning."""
    return [
        F.expr(f"max_by({quoted(name)}, {quoted(seq_col)}) AS {quoted(name)}")
        for name in columns
    ]


def with_seq_range(df: DataFrame, seq_col: str) -> DataFrame:
    """Replace ``seq_col`` with ``first_seq`` and ``last_seq``, both set to its value, to prepare for merging."""
    return df.withColumns(
        dict.fromkeys((FIRST_SEQ, LAST_SEQ), df[seq_col].cast("long"))
    ).drop(seq_col)


def _seq_range_aggs() -> tuple[Column, Column]:
    return F.min(FIRST_SEQ).alias(FIRST_SEQ), F.max(LAST_SEQ).alias(LAST_SEQ)


def merge_latest(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge rows with ``first_seq`` and ``last_seq`` into the latest record per key. Null keys group together."""
    value_cols = [
        name for name in df.columns if name not in (*keys, FIRST_SEQ, LAST_SEQ)
    ]
    merged = df.groupBy(*keys).agg(
        *latest_value_aggs(value_cols, LAST_SEQ), *_seq_range_aggs()
    )
    return merged.selectExpr(*map(quoted, df.columns))


def _merge_latest_as_struct(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``merge_latest`` when all columns are needed, packing them in a struct to share one shuffled ``last_seq``."""
    value_cols = [
        quoted(name) for name in df.columns if name not in (*keys, FIRST_SEQ, LAST_SEQ)
    ]
    if len(value_cols) < 2:
        return merge_latest(df, keys)
    merged = merge_latest(
        df.select(*keys, FIRST_SEQ, LAST_SEQ, F.struct(*value_cols).alias("_record")),
        keys,
    )
    return merged.select("*", "_record.*").selectExpr(*map(quoted, df.columns))


def merge_latest_materialized(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run ``merge_latest`` on a scan of wide rows, shuffling only the latest full row of each duplicate key."""
    duplicate_keys = materialize(
        df.groupBy(*keys)
        .agg(*_seq_range_aggs(), F.count("*").alias("_rows"))
        .filter("_rows > 1")
    )
    unique_rows, _ = split_by_keys(df, hint_shuffle_hash(duplicate_keys.select(*keys)))
    _, latest_rows = split_by_keys(
        df, hint_shuffle_hash(duplicate_keys.select(*keys, LAST_SEQ))
    )
    # Rows with a null ``last_seq`` contribute only their ``first_seq`` to the merge.
    with_first_seq = latest_rows.unionByName(
        duplicate_keys.select(*keys, FIRST_SEQ), allowMissingColumns=True
    )
    return unique_rows.unionByName(_merge_latest_as_struct(with_first_seq, keys))


def latest_by_key(df: DataFrame, keys: Sequence[str], seq_col: str) -> DataFrame:
    """Return the latest record per key by ``seq_col``, nulls included, with the key's min and max ``seq_col``.

    Records with the same key and ``seq_col`` must be exact duplicates.
    """
    return merge_latest(with_seq_range(df, seq_col), keys)


def upsert_by_key(
    current: DataFrame, updates: DataFrame, keys: Sequence[str], seq_col: str
) -> DataFrame:
    """Upsert ``updates`` into a previous result of this function or of ``latest_by_key``.

    The upsert is idempotent, and the result doesn't depend on how updates are batched or ordered.
    """
    return _merge_latest_as_struct(
        current.unionByName(with_seq_range(updates, seq_col)), keys
    )


def merge_tables(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert ``source`` into ``target`` by key, adding an ``action`` of 'inserted', 'updated' or 'kept'.

    Within each table, rows that share a key must be exact duplicates. Key matching is null-safe.
    """
    tagged = [
        table.select(*target.columns, F.lit(side).alias("_side"))
        for side, table in enumerate((target, source))
    ]
    merged = latest_by_key(tagged[0].unionByName(tagged[1]), keys, "_side")
    action = (
        F.when(merged[FIRST_SEQ] == 1, "inserted")
        .when(merged[LAST_SEQ] == 1, "updated")
        .otherwise("kept")
    )
    return merged.withColumn("action", action).drop(FIRST_SEQ, LAST_SEQ)
