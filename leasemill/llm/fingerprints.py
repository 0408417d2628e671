"""MinHash document fingerprints: compact, storable signatures for estimating similarity.

Fingerprints are deterministic across machines and runs. Null text is treated as empty, and all texts
without words share one fingerprint. Texts are never truncated.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName
from leasemill.llm.batches import map_texts
from leasemill.llm.linking import cluster_documents
from leasemill.llm.minhash import BandedLSH
from leasemill.llm.words import shingle_hashes

# 24 bands of 5 hashes.
FINGERPRINT_BANDS = BandedLSH(
    threshold=0.8, shingle_words=5, max_hashes=128, miss_rate=1e-4
)

_HASH_BYTES = 4


def compute_fingerprint(
    text: ColumnOrName, scheme: BandedLSH = FINGERPRINT_BANDS
) -> Column:
    """Compute the text's MinHash signature as binary, with four bytes per hash."""

    def compute_signatures(texts: list[bytes]) -> pa.Array:
        signatures = scheme.signatures(shingle_hashes(texts, scheme.shingle_words))
        return pa.array(
            [row.tobytes() for row in signatures.astype(f">u{_HASH_BYTES}")],
            pa.binary(),
        )

    return map_texts(text, compute_signatures, "binary")


def estimate_jaccard(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Estimate Jaccard similarity as the fraction of hashes that match between two fingerprints."""

    def compare(first: Column, second: Column) -> Column:
        def hashes_match(start: Column) -> Column:
            return F.substring(first, start, _HASH_BYTES) == F.substring(
                second, start, _HASH_BYTES
            )

        starts = F.sequence(F.lit(1), F.length(first), F.lit(_HASH_BYTES))
        return F.size(F.filter(starts, hashes_match)) * _HASH_BYTES / F.length(second)

    return F.zip_with(F.array(left), F.array(right), compare)[0]


def find_matching_documents(
    documents: DataFrame, scheme: BandedLSH = FINGERPRINT_BANDS
) -> DataFrame:
    """Return ``doc_id`` and ``class_id`` for each document that transitively matches one with a smaller id.

    Two documents match if their fingerprints share a band and the similarity of their full shingle sets meets the
    threshold. ``class_id`` is the smallest id in the cluster. Texts without words never match. A duplicate id is
    returned once, with the smallest ``class_id`` of its rows, and rows with a null id are omitted. Empty input
    gives an empty result. Only ``doc_id`` and ``text`` are read, regardless of other column names.
    """
    clusters = cluster_documents(documents, scheme).selectExpr(
        "unit.doc_id", "first.doc_id AS class_id"
    )
    return (
        clusters.filter("class_id < doc_id")
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
    )
