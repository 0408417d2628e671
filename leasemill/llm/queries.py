"""Entry points that each apply one operator to the tables or files in a data directory."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.llm.bpe import Tokenizer, encode_documents
from leasemill.llm.chat_threads import render_chat, build_reply_threads
from leasemill.llm.credentials import STRONG_KINDS, find_credentials
from leasemill.llm.fingerprints import compute_fingerprint
from leasemill.llm.license_templates import BASE_TEMPLATES
from leasemill.llm.licenses import find_licenses
from leasemill.llm.minhash import MultiIndexLSH
from leasemill.llm.mixing import mix_sources, compute_sampling_rates
from leasemill.llm.near_dedup import near_duplicate_components
from leasemill.llm.quality import evaluate_document_quality
from leasemill.llm.substring_dedup import remove_repeated_passages
from leasemill.llm.tables import read_documents, read_messages
from leasemill.llm.warc import convert_arc, read_warc
from leasemill.sources.workspace import new_output_path


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = encode_documents(
        read_documents(spark, data_dir), Tokenizer.load(tokenizer_dir), round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the paragraphs and passages that occur earlier in the corpus."""
    return remove_repeated_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "size(removed_spans) > 0 AS has_repeats",
        "aggregate(removed_spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "removed_spans",
        "text",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and check them against thresholds adapted to its language and source."""
    evaluated = evaluate_document_quality(read_documents(spark, data_dir))
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return evaluated.select(
        "doc_id", *metric_columns, "base_failed", "kept", failed_rules
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, threshold: float = 0.85
) -> DataFrame:
    """Cluster near-duplicate documents by five-word shingle similarity, and flag the one to keep per cluster."""
    return near_duplicate_components(
        read_documents(spark, data_dir), MultiIndexLSH(threshold)
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licenses, base template match positions and highest match score."""

    def format_labels(matches_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{matches_column}.label")), ","
        )

    scanned = find_licenses(read_documents(spark, data_dir)).select(
        "doc_id", "licenses.*"
    )
    base_matches = F.filter(
        "matches",
        lambda match: match["label"].isin(
            [template.label for template in BASE_TEMPLATES]
        ),
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.zeroifnull(F.array_max("matches.score")).alias("score"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's credential spans, with counts and a digest of the high-confidence ones."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("credentials", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_credentials(read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in STRONG_KINDS
        ],
        F.sha2(format_spans(filter_by_kind(*STRONG_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("credentials")).alias("spans"),
    )


def source_mix(
    spark: SparkSession,
    data_dir: str,
    weights: Mapping[str, float] | None = None,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Resample and shuffle documents to match each source's weight, by default the square root of its size."""
    documents = read_documents(spark, data_dir)
    mixed = mix_sources(
        documents,
        compute_sampling_rates(documents, weights, epochs=epochs),
        seed,
        column="draw",
    )
    return mixed.select(*documents.columns, "draw.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document, for estimating its similarity to any other text later."""
    return read_documents(spark, data_dir).select(
        "doc_id", compute_fingerprint("text").alias("fingerprint")
    )


def dialogues(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the messages in the ``conversations`` table as reply-ordered chats with quoted text removed."""
    threads = build_reply_threads(read_messages(spark, data_dir))
    return threads.withColumn("chat", render_chat("messages")).drop("messages")


def converted_archives(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Convert the directory's ARC files to WARC, and count the written records by ``record_type`` and ``damage``."""
    output_dir = target or new_output_path(spark, "warc")
    convert_arc(spark, data_dir, output_dir)
    return (
        read_warc(spark, output_dir, payloads=False)
        .groupBy("record_type", "damage")
        .count()
    )
