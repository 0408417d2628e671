"""Corpus table schemas and readers, with helpers for document keys, temporary columns and skew joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.schemas import LONG, TEXT, build_schema
from leasemill.sources.tables import read_table

DOCUMENT_SCHEMA = build_schema(
    doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG
)
MESSAGE_SCHEMA = build_schema(conv_id=LONG, turn=LONG, role=TEXT, text=TEXT)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table from a data directory."""
    return read_table(spark, data_dir, "documents", spread=True, schema=DOCUMENT_SCHEMA)


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``conversations`` table from a data directory."""
    return read_table(spark, data_dir, "conversations", schema=MESSAGE_SCHEMA)


def document_key() -> Column:
    """Return a composite key of id and text hash that identifies a document even if ids are null or duplicated.

    Keys are never null, and sort by ``doc_id`` with nulls last. Rows with the same id and text share a key.
    """
    return F.expr(
        "struct(doc_id IS NULL AS no_id, doc_id, xxhash64(text) AS text_hash)"
    )


def make_temp_column_names(df: DataFrame, *labels: str) -> list[str]:
    """Return a temporary column name per label that does not collide with any column of ``df``, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    prefix = "_"
    while any(prefix + label in existing_names for label in labels):
        prefix += "_"
    return [prefix + label for label in labels]


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: str) -> DataFrame:
    """Aggregate by ``key`` so that Spark can still split a hot key when the result is joined back to ``df``.

    Skew join optimization requires a fresh shuffle on both sides. The key is therefore returned as an aggregate,
    which hides from the optimizer that the rows are already partitioned by it.
    """
    grouped = df.groupBy(F.col(key).alias("_group"))
    return grouped.agg(F.max(key).alias(key), *map(F.expr, aggregates)).drop("_group")
