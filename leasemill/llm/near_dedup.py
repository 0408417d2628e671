"""Near-duplicate detection using a multi-index Hamming join on b-bit MinHash signatures.

Two documents are linked if the Jaccard similarity of their shingle sets meets the index's threshold. The join
generates all candidate pairs within the signature distance (see ``MultiIndexLSH``), and each link is verified
on the full shingle sets.

Null texts and texts with no words are never linked. Long texts are not truncated. Rows that share an id are each
compared by their own text, and null ids sort last. Empty input gives an empty result. Only ``doc_id`` and ``text``
are read; other columns can have any name.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.llm.batches import map_texts
from leasemill.llm.linking import cluster_documents
from leasemill.llm.minhash import MultiIndexLSH
from leasemill.llm.tables import document_key, make_temp_column_names
from leasemill.llm.words import shingle_sets
from leasemill.sources.workspace import hint_shuffle_hash

NEAR_DUPLICATE_INDEX = MultiIndexLSH(threshold=0.8, shingle_words=5)


def _count_distinct_shingles(shingle_words: int) -> Column:
    return map_texts(
        "text",
        lambda texts: pa.array(shingle_sets(texts, shingle_words).lengths),
        "long",
    )


def near_duplicate_components(
    documents: DataFrame, index: MultiIndexLSH = NEAR_DUPLICATE_INDEX
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row, including duplicates.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is marked as kept.
    """
    clusters = cluster_documents(documents, index).distinct()
    shingle_counts = documents.select(
        document_key().alias("unit"),
        _count_distinct_shingles(index.shingle_words).alias("n_shingles"),
    )
    return (
        shingle_counts.join(hint_shuffle_hash(clusters), "unit", "left")
        .selectExpr(
            "unit.doc_id", "n_shingles", "coalesce(first, unit).doc_id AS component_id"
        )
        .withColumn("kept", F.expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    documents: DataFrame, index: MultiIndexLSH = NEAR_DUPLICATE_INDEX
) -> DataFrame:
    """Keep one row per near-duplicate cluster, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with ties broken by text hash. Remaining ties are broken arbitrarily.
    """
    (key_col,) = make_temp_column_names(documents, "key")
    keyed = documents.withColumn(key_col, document_key())
    key_stats = (
        cluster_documents(documents, index)
        .groupBy("unit")
        .agg(F.expr("max(unit = first) AS stays"), F.count("*"))
    )
    key_stats = key_stats.toDF(key_col, "stays", "n_rows")
    deduplicated = keyed.join(
        hint_shuffle_hash(key_stats.filter("NOT stays OR n_rows > 1").select(key_col)),
        key_col,
        "left_anti",
    )
    duplicate_keys = key_stats.filter("stays AND n_rows > 1").select(key_col)
    if not duplicate_keys.isEmpty():
        deduplicated = deduplicated.union(
            keyed.join(duplicate_keys, key_col, "left_semi").dropDuplicates([key_col])
        )
    return deduplicated.drop(key_col)
