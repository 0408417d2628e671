"""A similarity self-join that finds texts within edit distance 2 without comparing all pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.relational import drop_incomplete
from leasemill.sources.workspace import materialize

MAX_EDITS = 2

_BAND_WIDTH = 16


def find_similar_texts(
    df: DataFrame, blocking_keys: Sequence[str], text_col: str
) -> DataFrame:
    """Return the blocking keys, ``text_a`` < ``text_b`` and ``distance`` for distinct texts within two edits.

    Only texts with equal, non-null ``blocking_keys`` and similar lengths can match, so texts are first
    bucketed by blocking key and length. In large buckets they are joined on deletion signatures: the strings
    left after deleting up to two characters, at least one of which every matching pair shares (Bocek, Hunt
    and Stiller, 2007). A text of length n has about n^2 / 2 signatures, so buckets with far fewer texts are
    compared pairwise. Both strategies find every pair, and the work per text doesn't grow with block size.
    """
    bucket_keys = [*blocking_keys, "band"]
    texts = drop_incomplete(
        df.select(*blocking_keys, F.col(text_col).alias("text"))
    ).distinct()
    bands = F.expr(
        f"sequence(length(text) div {_BAND_WIDTH}, (length(text) + {MAX_EDITS}) div {_BAND_WIDTH})"
    )
    banded = materialize(texts.withColumn("band", F.explode(bands)))
    bucket_sizes = materialize(
        banded.groupBy(*bucket_keys)
        .agg(F.count("*").alias("n_texts"))
        .filter("n_texts > 1")
    )
    # Signatures far outnumber texts, so they are shuffled as two integers and the texts are joined back later.
    id_cols = {
        "cell_hash": F.xxhash64(*bucket_keys),
        "id": F.monotonically_increasing_id(),
    }
    bucketed = materialize(banded.join(bucket_sizes, bucket_keys).withColumns(id_cols))

    is_large_bucket = F.expr(f"n_texts > pow((band + 1) * {_BAND_WIDTH}, 2) / 8")
    bucket_signatures = bucketed.filter(~is_large_bucket).selectExpr(
        "id", "cell_hash AS signature"
    )
    # Spark underestimates the size of exploded tables, so hint a sort-merge join to prevent a broadcast.
    signatures = (
        _deletion_signatures(bucketed.filter(is_large_bucket))
        .unionByName(bucket_signatures)
        .hint("merge")
    )
    matches = signatures.toDF("id_a", "signature").join(
        signatures.toDF("id_b", "signature"), "signature"
    )
    candidates = matches.filter("id_a < id_b").select("id_a", "id_b").distinct()

    left, right = (
        bucketed.selectExpr(f"id AS id_{side}", *blocking_keys, f"text AS {side}")
        for side in "ab"
    )
    pairs = candidates.join(left, "id_a").join(right, ["id_b", *blocking_keys])
    distances = pairs.selectExpr(
        *blocking_keys,
        "least(a, b) AS text_a",
        "greatest(a, b) AS text_b",
        f"levenshtein(a, b, {MAX_EDITS}) AS distance",
    )
    return distances.filter("distance >= 0").distinct()


def _deletion_signatures(texts: DataFrame) -> DataFrame:
    """Return ``id`` and ``signature`` rows, hashing the bucket with each deletion of up to two characters."""
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Deleting just past the end is a no-op, which covers the zero- and one-deletion variants.
    return (
        texts.repartition(n_partitions, "id")
        .selectExpr(
            "id",
            "cell_hash",
            "text",
            "explode(sequence(1, length(text) + 1)) AS first_cut",
        )
        .selectExpr(
            "id",
            "cell_hash",
            "first_cut",
            "overlay(text PLACING '' FROM first_cut FOR 1) AS rest",
        )
        .selectExpr(
            "id",
            "cell_hash",
            "rest",
            "explode(sequence(first_cut, length(rest) + 1)) AS second_cut",
        )
        .selectExpr(
            "id",
            "xxhash64(cell_hash, overlay(rest PLACING '' FROM second_cut FOR 1)) AS signature",
        )
    )
