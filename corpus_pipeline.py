"""Corpus pipeline that filters, deduplicates, redacts, mixes and encodes raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns. See each operator's docstring for how it handles nulls, empty and long texts, ties,
duplicate rows and extra columns. A corpus that is empty at any stage produces an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.llm.bpe import Tokenizer, encode_documents
from leasemill.llm.credentials import redact_credentials
from leasemill.llm.mixing import mix_sources
from leasemill.llm.near_dedup import drop_near_duplicates
from leasemill.llm.quality import drop_low_quality_documents
from leasemill.llm.tables import read_documents
from leasemill.sources.workspace import drop_materialized, materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, short, repetitive, or outliers for their language and source."""
    return drop_low_quality_documents(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster (five-word shingle similarity >= 0.8)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars`` for rows with non-null text."""
    return redact_credentials(docs).withColumn(
        "n_chars", F.coalesce(F.length("text").cast("long"), "n_chars")
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Resample and shuffle documents, weighting each source (including null) by the square root of its size."""
    return mix_sources(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null text has no tokens."""
    encoded = encode_documents(
        docs, Tokenizer.load(), keep=["doc_id", "lang", "source"]
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("near_dedup", remove_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_to_target_weights),
    ("bpe_encode", encode_tokens),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the encoded tokens.

    Each stage's output is materialized as Parquet in the shared directory and deleted once the next stage finishes.
    """
    (_, first_stage), *remaining_stages = STAGES
    docs = materialize(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir))
        drop_materialized(previous_docs)
    return docs
