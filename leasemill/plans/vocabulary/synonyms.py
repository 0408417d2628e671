"""Synonym suggestions for amenity keywords.

Synonyms are identified by two signals. Context similarity is high, as the same words precede and follow both
terms. Co-occurrence is low, as a synonym replaces the keyword in a posting, unlike a merely related amenity.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import optimization_barrier
from leasemill.functions.text import (
    CLAUSE_BREAK,
    tokenize_clauses,
    ngrams,
    token_windows,
)
from leasemill.operators.ordering import top_k_per_group
from leasemill.presets import AMENITY_NAMES
from leasemill.sources.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_count,
)

MAX_PHRASE_WORDS = 3

# Additive smoothing for observed and expected co-occurrence counts, so rare phrases are treated as independent.
_PRIOR_MENTIONS = 3

# Maximum penalty for co-occurring with the keyword, as a fraction of the phrase's similarity.
_MAX_DISCOUNT = 0.25


def _count_neighbours(documents: DataFrame) -> DataFrame:
    """Count occurrences of each ``phrase`` with each preceding (``side`` 0) and following (1) ``neighbour`` word.

    An n-gram represents both a phrase with its next word and a phrase with its previous word, and is a prefix of
    the longer n-grams at that position. Each token therefore emits only its longest n-gram, and the remaining
    counts are derived from those aggregates.
    """
    word_cols = [f"word_{position}" for position in range(MAX_PHRASE_WORDS + 1)]
    padded = F.array_append(F.array_prepend("words", CLAUSE_BREAK), CLAUSE_BREAK)
    windows = documents.select(token_windows(padded, *word_cols))
    for prev_col, word_col in pairwise(word_cols[1:]):
        windows = windows.withColumn(
            word_col, F.when(F.col(prev_col) != CLAUSE_BREAK, F.col(word_col))
        )
    middle_exprs = [
        "NULL",
        *(
            f"concat_ws(' ', {', '.join(word_cols[1:end])})"
            for end in range(2, len(word_cols))
        ),
    ]
    suffix_args = ", ".join(
        f"{middle}, {tail}"
        for middle, tail in zip(middle_exprs, word_cols[1:], strict=True)
    )
    context_args = (
        "concat_ws(' ', middle, tail), 0, head, concat_ws(' ', head, middle), 1, tail"
    )
    return (
        windows.groupBy(*word_cols)
        .count()
        .selectExpr(
            f"{word_cols[0]} AS head",
            f"stack({MAX_PHRASE_WORDS}, {suffix_args}) AS (middle, tail)",
            "count",
        )
        .filter("tail IS NOT NULL")
        .groupBy("head", "middle", "tail")
        .agg(F.sum("count").alias("count"))
        .selectExpr(f"stack(2, {context_args}) AS (phrase, side, neighbour)", "count")
        .filter(~F.col("phrase").contains(CLAUSE_BREAK))
    )


def _compute_neighbour_shares(documents: DataFrame, min_count: int) -> DataFrame:
    """Compute the relative frequency (``share``) of each ``neighbour`` word per ``phrase`` and ``side``."""
    counts = materialize(_count_neighbours(documents))
    totals = (
        counts.filter("side = 0").groupBy("phrase").agg(F.sum("count").alias("n_uses"))
    )
    frequent = totals.filter(totals.n_uses >= min_count)
    return counts.join(frequent, "phrase").selectExpr(
        "phrase", "side", "neighbour", "count / n_uses AS share"
    )


def _compute_context_similarity(
    shares: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Compute phrase-keyword ``similarity`` (0 to 1): neighbour distribution overlap, averaged over both sides."""
    keyword_shares = shares.filter(shares.phrase.isin(*keywords)).toDF(
        "keyword", "side", "neighbour", "keyword_share"
    )
    return (
        shares.join(keyword_shares, ["side", "neighbour"])
        .groupBy("keyword", "phrase")
        .agg(F.expr("round(sum(sqrt(share * keyword_share)) / 2, 9) AS similarity"))
    )


def _prune_candidates(candidates: DataFrame, k: int) -> DataFrame:
    """Drop candidates that cannot reach their keyword's top ``k``, regardless of co-occurrence counts.

    Similarity is an upper bound on score, so pruned phrases rank below the ``k`` most similar even when those
    receive the maximum discount.
    """
    top_k = top_k_per_group(candidates, ["keyword"], [F.desc("similarity")], k, "place")
    thresholds = top_k.groupBy("keyword").agg(
        (F.min("similarity") * (1 - _MAX_DISCOUNT)).alias("bar")
    )
    return (
        candidates.join(F.broadcast(thresholds), "keyword")
        .filter("similarity >= bar")
        .drop("bar")
    )


def _count_cooccurrences(
    documents: DataFrame, phrases: DataFrame, keywords: Sequence[str]
) -> DataFrame:
    """Count the postings containing each phrase-keyword pair. Rows with a null ``keyword`` hold phrase totals."""
    all_ngrams = F.array_distinct(
        F.concat(*[ngrams("words", n) for n in range(1, MAX_PHRASE_WORDS + 1)])
    )
    flags = {
        f"has_{index}": F.array_contains("grams", keyword)
        for index, keyword in enumerate(keywords)
    }
    # One counter per keyword in each phrase's row is far cheaper than exploding to a row per mention and keyword.
    counters = F.array(F.count("*"), *map(F.count_if, flags))
    return (
        documents.select(optimization_barrier(all_ngrams).alias("grams"))
        .withColumns(flags)
        .selectExpr(*flags, "explode(grams) AS phrase")
        .join(materialize_lookup(phrases), "phrase", "left_semi")
        .groupBy("phrase")
        .agg(F.arrays_zip(F.lit([None, *keywords]), counters).alias("counts"))
        .selectExpr("phrase", "inline(counts) AS (keyword, n_postings)")
    )


def suggest_synonyms(
    postings: DataFrame,
    keywords: Sequence[str] = AMENITY_NAMES,
    k: int = 10,
    min_count: int = 5,
    min_similarity: float = 0.25,
) -> DataFrame:
    """Return the top ``k`` synonyms of up to three words per keyword, excluding phrases that contain a keyword.

    ``similarity`` measures context similarity, and ``co_mention_lift`` is the smoothed ratio of observed to
    expected co-occurrences. ``score`` is the similarity, discounted by up to 25% as the lift rises to 1.
    """
    documents, n_documents = materialize_with_count(
        postings.select(tokenize_clauses("description").alias("words"))
    )
    shares = materialize(_compute_neighbour_shares(documents, min_count))
    similar = materialize(
        _compute_context_similarity(shares, keywords).filter(
            F.col("similarity") >= min_similarity
        )
    )
    unmatched = similar.filter(
        ~F.exists(
            F.lit(list(keywords)), lambda keyword: similar.phrase.contains(keyword)
        )
    )
    candidates = materialize(_prune_candidates(unmatched, k))
    phrases = candidates.selectExpr(
        "explode(array(keyword, phrase)) AS phrase"
    ).distinct()
    cooccurrences = materialize(_count_cooccurrences(documents, phrases, keywords))
    totals = cooccurrences.filter("keyword IS NULL").select("phrase", "n_postings")

    expected = f"n_postings / {max(n_documents, 1)} * n_with_keyword"
    lift = F.expr(
        f"(coalesce(n_both, 0) + {_PRIOR_MENTIONS}) / ({expected} + {_PRIOR_MENTIONS})"
    )
    scored = (
        candidates.join(
            cooccurrences.withColumnRenamed("n_postings", "n_both"),
            ["keyword", "phrase"],
            "left",
        )
        .join(totals, "phrase")
        .join(totals.toDF("keyword", "n_with_keyword"), "keyword")
        .withColumn("co_mention_lift", lift)
        .withColumn(
            "score",
            F.expr(f"similarity * (1 - least(co_mention_lift, 1) * {_MAX_DISCOUNT})"),
        )
    )
    return top_k_per_group(
        scored, ["keyword"], [F.desc("score"), "phrase"], k, "suggestion_rank"
    ).selectExpr(
        "keyword AS amenity_name",
        "suggestion_rank",
        "phrase",
        "n_postings",
        "similarity",
        "co_mention_lift",
        "score",
    )
