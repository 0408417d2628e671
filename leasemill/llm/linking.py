"""Text similarity clustering: join on LSH keys, verify on full shingle sets, and find connected components.

A single lightweight shuffle of the keys filters the input to texts that share a key with another text. Identical
texts are then deduplicated into one node, regardless of their count. The ``buckets`` module links the nodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.llm.batches import (
    as_bytes,
    byte_lengths,
    sort_for_deterministic_batches,
    map_texts,
    slice_by_bytes,
)
from leasemill.llm.buckets import BLOCK_TEXTS, find_bucket_components, with_component
from leasemill.llm.minhash import LSHScheme
from leasemill.llm.tables import document_key, aggregate_for_skew_join
from leasemill.llm.words import RaggedArray, mix64, shingle_hashes, shingle_sets
from leasemill.sources.workspace import (
    materialize,
    materialize_steps,
    hint_shuffle_hash,
)


def cluster_documents(
    documents: DataFrame, scheme: LSHScheme, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Run ``cluster_by_similarity`` on whole documents. ``unit`` and ``first`` hold ``document_key`` values."""
    surrogate_id = F.coalesce(F.col("doc_id").try_cast("long"), F.xxhash64("text"))
    units = documents.select(
        document_key().alias("unit"), surrogate_id.alias("place"), "text"
    )
    return cluster_by_similarity(units, scheme, block_texts)


def cluster_by_similarity(
    units: DataFrame, scheme: LSHScheme, block_texts: int = BLOCK_TEXTS
) -> DataFrame:
    """Map each ``unit`` to ``first``, the smallest unit in its connected component of verified candidate pairs.

    ``units`` is scanned twice. It must have ``text``, an orderable ``unit``, and a non-null numeric ``place``
    used as a surrogate id in the key shuffle; collisions on ``place`` only affect performance. The result includes
    every input row linked to another row, and may include unlinked rows. Texts with no words are never linked.
    """

    def build_clusters() -> DataFrame:
        colliding_units = units.join(
            hint_shuffle_hash(materialize(_find_key_collisions(units, scheme))), "place"
        )
        candidates = materialize(
            colliding_units.selectExpr(
                "unit", "text", "company", "unhex(sha1(text)) AS digest"
            )
        )
        nodes = materialize(_build_distinct_text_nodes(candidates, scheme)).where(
            "size > 0"
        )
        labeled_nodes = with_component(
            nodes.select("node", "digest", "unit"),
            find_bucket_components(nodes, scheme, block_texts),
        )
        representatives = aggregate_for_skew_join(
            labeled_nodes, "component", "min(unit) AS first"
        )
        by_digest = labeled_nodes.join(representatives, "component").select(
            "digest", "first"
        )
        return (
            candidates.select("unit", "digest")
            .join(hint_shuffle_hash(by_digest), "digest")
            .select("unit", "first")
        )

    return materialize_steps(units.sparkSession, build_clusters)


def _find_key_collisions(units: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Return each ``place`` that shares a key with another unit, with an approximate collision count in ``company``."""

    def generate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, has_words = [], []
            for rows in slice_by_bytes(byte_lengths(batch["text"])):
                shingles = shingle_hashes(
                    as_bytes(batch["text"][rows]), scheme.shingle_words
                )
                has_words.append(shingles.lengths > 0)
                keys.append(scheme.keys(scheme.sketches(shingles))[has_words[-1]])
            yield from _deduplicate_batch_keys(
                np.concatenate(keys),
                batch["place"].to_numpy()[np.concatenate(has_words)],
            )

    return (
        sort_for_deterministic_batches(units.select("place", "text"))
        .mapInArrow(generate_keys, "key long, place long, company long")
        .selectExpr(
            "place",
            "company + least(count(*) OVER (PARTITION BY key) - 1, 1) AS company",
        )
        .where("company > 0")
        .groupBy("place")
        .agg(F.sum("company").alias("company"))
    )


def _deduplicate_batch_keys(
    keys: np.ndarray, surrogate_ids: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield each key once per batch to avoid hot keys, then the rows with in-batch collisions under salted keys."""
    codes, unique_keys = pd.factorize(keys.ravel())
    representative_ids = np.empty_like(unique_keys)
    representative_ids[codes] = np.repeat(surrogate_ids, keys.shape[1])
    yield pa.record_batch(
        {
            "key": unique_keys,
            "place": representative_ids,
            "company": np.zeros_like(unique_keys),
        }
    )
    collision_counts = (np.bincount(codes)[codes] - 1).reshape(keys.shape).sum(axis=1)
    colliding_rows = np.flatnonzero(collision_counts)
    salts = (
        mix64(surrogate_ids[colliding_rows].view(np.uint64)).view(np.int64)
        ^ colliding_rows
    )
    yield pa.record_batch(
        {
            "key": salts,
            "place": surrogate_ids[colliding_rows],
            "company": collision_counts[colliding_rows],
        }
    )


def _build_distinct_text_nodes(candidates: DataFrame, scheme: LSHScheme) -> DataFrame:
    """Build one ``node`` per distinct text, with its smallest ``unit``, shingle set ``size`` and LSH ``keys``."""

    def compute_size_and_keys(texts: list[bytes]) -> pa.Array:
        shingles = shingle_sets(texts, scheme.shingle_words)
        keys = scheme.keys(scheme.sketches(shingles))
        key_lists = RaggedArray(keys.ravel(), np.arange(len(keys) + 1) * keys.shape[1])
        return pa.StructArray.from_arrays(
            [pa.array(shingles.lengths), key_lists.to_arrow()], ["size", "keys"]
        )

    # A hash-based fraction breaks centrality ties consistently, so all buckets pick the same leader.
    centrality = "max(company) + xxhash64(digest) / pow(2, 64) AS centrality"
    distinct_texts = candidates.groupBy("digest").agg(
        *map(F.expr, ["min(unit) AS unit", "first(text) AS text", centrality])
    )
    with_keys = distinct_texts.withColumn(
        "set", map_texts("text", compute_size_and_keys, "size long, keys array<long>")
    )
    return with_keys.select(
        F.monotonically_increasing_id().alias("node"), *distinct_texts.columns, "set.*"
    )
