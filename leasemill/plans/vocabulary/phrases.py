"""Count and match words and phrases in descriptions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leasemill.functions.cleaning import join_fragments
from leasemill.functions.columns import any_of, bind_once
from leasemill.functions.text import (
    LETTERS_PATTERN,
    ngrams,
    remove_stop_words,
    tokenize,
    tokenize_words,
)
from leasemill.operators.ordering import top_k_per_group
from leasemill.operators.tagging import find_phrases
from leasemill.plans.market.posts import DISTRICT_KEYS, HAS_DISTRICT, housed_posts
from leasemill.plans.warehouse.tables import extract_description_tokens
from leasemill.presets import AMENITY_NAMES, STOP_WORDS
from leasemill.sources.workspace import materialize


def tokenize_descriptions(
    records: DataFrame, stop_words: Iterable[str] = STOP_WORDS
) -> DataFrame:
    """Tokenize each description into ``words``, and add ``filtered_words`` with stop words removed."""
    tokenized = records.withColumn("words", tokenize(join_fragments("description")))
    return tokenized.withColumn(
        "filtered_words", remove_stop_words("words", stop_words, lower_cased=True)
    )


def count_ngrams(postings: DataFrame, sizes: Sequence[int] = (1, 2, 3)) -> DataFrame:
    """Count the total occurrences and document frequency of each n-gram in the descriptions.

    For document frequency, n-grams are deduplicated within each row. Both counts are therefore plain sums
    that support partial aggregation, and posting ids are never shuffled.
    """

    def build_ngram_map(tokens: Column) -> Column:
        return F.create_map(
            *[part for n in sizes for part in (F.lit(n), ngrams(tokens, n))]
        )

    return (
        postings.select(
            F.explode(
                bind_once(extract_description_tokens("description"), build_ngram_map)
            ).alias("n", "grams")
        )
        .selectExpr(
            "n",
            "stack(2, false, grams, true, array_distinct(grams)) AS (once_each, grams)",
        )
        .selectExpr("n", "once_each", "explode(grams) AS gram")
        .groupBy("n", "gram")
        .agg(
            F.expr("count_if(NOT once_each) AS n_occurrences"),
            F.expr("count_if(once_each) AS n_postings"),
        )
    )


def find_collocations(
    postings: DataFrame,
    known_keywords: Iterable[str] = AMENITY_NAMES,
    min_postings: int = 5,
    min_lift: float = 10.0,
) -> DataFrame:
    """Find bigrams at least ``min_lift`` times as frequent as chance that contain none of ``known_keywords``."""
    counts = materialize(count_ngrams(postings, sizes=(1, 2)))
    unigrams = counts.filter("n = 1")
    bigrams = counts.filter("n = 2")
    n_unigrams, n_bigrams = (
        df.agg(F.sum("n_occurrences")).scalar() for df in (unigrams, bigrams)
    )
    ngram = F.col("gram")
    occurrences = F.col("n_occurrences")

    has_known_keyword = any_of(ngram.contains(keyword) for keyword in known_keywords)
    candidates = bigrams.filter(
        (F.col("n_postings") >= min_postings)
        & ngram.rlike(rf"\A{LETTERS_PATTERN} {LETTERS_PATTERN}\z")
        & ~has_known_keyword
    )
    unigram_probs = unigrams.select(ngram, occurrences / n_unigrams)
    scored = (
        candidates.withColumn("share", occurrences / n_bigrams)
        .join(
            unigram_probs.toDF("first_word", "first_share"),
            F.expr("first_word = substring_index(gram, ' ', 1)"),
        )
        .join(
            unigram_probs.toDF("last_word", "last_share"),
            F.expr("last_word = substring_index(gram, ' ', -1)"),
        )
        .selectExpr(
            "gram AS phrase", "n_postings", "share / (first_share * last_share) AS lift"
        )
    )
    return scored.filter(scored.lift >= min_lift)


def tag_with_lexicon(postings: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Return one row per posting and matching lexicon entry, with its ``category`` and lowercased ``phrase``."""
    entries = lexicon.selectExpr("category", "explode(phrases) AS phrase").withColumn(
        "phrase", F.lower("phrase")
    )
    matches = find_phrases(
        postings, "posting_id", extract_description_tokens("description"), entries
    )
    return matches.join(entries.distinct(), "phrase").select(
        "posting_id", "category", "phrase"
    )


def find_distinctive_terms(
    posts: DataFrame, houses: DataFrame, k: int = 10, min_posts: int = 3
) -> DataFrame:
    """Return each district's top ``k`` terms by ``concentration``: its share of the posts containing the term."""
    district_posts = housed_posts(posts, houses, ["content"], DISTRICT_KEYS).filter(
        HAS_DISTRICT
    )
    post_terms = district_posts.select(
        *DISTRICT_KEYS,
        F.explode(F.array_distinct(tokenize_words("content"))).alias("term"),
    )
    counts = post_terms.groupBy(*DISTRICT_KEYS, "term").agg(
        F.count("*").alias("n_posts")
    )
    # Each window partition has at most one row per district, so frequent terms don't cause skew.
    shares = counts.withColumn(
        "concentration",
        counts.n_posts / F.sum("n_posts").over(Window.partitionBy("term")),
    )
    order = [F.desc("concentration"), F.desc("n_posts"), "term"]
    top_terms = top_k_per_group(
        shares.filter(shares.n_posts >= min_posts), DISTRICT_KEYS, order, k, "term_rank"
    )
    return top_terms.select(
        *DISTRICT_KEYS, "term_rank", "term", "n_posts", "concentration"
    )
