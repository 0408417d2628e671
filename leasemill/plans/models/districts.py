"""Predict a listing's district from the place names in its address and title.

The model is a decision list (Yarowsky, 1994): each feature seen in training yields a rule, and a listing is
classified by its highest-confidence matching rule. Rules are stored in a DataFrame, so the model can scale
to the street names of an entire country.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.text import fold_accents
from leasemill.plans.models.splits import IS_TRAIN, assign_data_split
from leasemill.plans.store.listings import get_latest_postings
from leasemill.sources.workspace import materialize, materialize_with_count

_MAX_HOT_FEATURES = 20_000
_CLAUSE_SUFFIX_PATTERNS = [
    rf"(?<![^ ,]){' '.join(['[^ ,]++'] * n_words)}(?= ?(?:,|\z))" for n_words in (2, 3)
]


def _with_suffix_features(postings: DataFrame) -> DataFrame:
    """Add ``clues``: hashes of the last two and last three words of each clause, with and without the city.

    Street, ward and district names appear at the end of a clause. Every listing also gets an empty-string
    feature, whose rules fall back to the most frequent district in its city and the most frequent overall.
    """
    text = F.regexp_replace(
        fold_accents(F.concat_ws(",", "address", "title")), r"(?U)\s+", " "
    )
    suffixes = [
        F.regexp_extract_all("text", F.lit(pattern), 0)
        for pattern in _CLAUSE_SUFFIX_PATTERNS
    ]
    names = F.array_distinct(F.concat(F.array(F.lit("")), *suffixes))
    features = F.flatten(
        F.transform(
            names, lambda name: F.array(F.xxhash64(name), F.xxhash64(name, "city"))
        )
    )
    return postings.withColumn("text", text).withColumn("clues", features)


def learn_rules(df: DataFrame) -> DataFrame:
    """Learn a ``rule`` for each feature (``clue``) and count its occurrences across all rows as ``n_uses``.

    A rule holds the feature's most frequent training district (``answer``) and a smoothed ``confidence`` that
    increases with support. It is null if the feature appears in no training row.
    """
    label = F.when(F.expr(IS_TRAIN), F.col("district")).alias("label")
    counts = (
        df.select(label, F.explode("clues").alias("clue"))
        .groupBy("clue", "label")
        .count()
    )
    votes = counts.withColumn("votes", F.expr("nvl2(label, count, 0)"))
    rule_expr = "struct(max(votes) / (sum(votes) + 0.5D) AS confidence, min_by(label, struct(-votes, label)) AS answer)"
    agg_exprs = [
        f"if(sum(votes) > 0, {rule_expr}, NULL) AS rule",
        "sum(count) AS n_uses",
    ]
    return votes.groupBy("clue").agg(*map(F.expr, agg_exprs))


def join_postings_to_rules(df: DataFrame) -> DataFrame:
    """Return one row per posting and feature, with the feature's ``rule``.

    Hot keys such as city names would skew a shuffle join, so the rules for features above a threshold share
    of all occurrences are broadcast instead. There are at most ``_MAX_HOT_FEATURES`` such features.
    """
    rules, n_occurrences = materialize_with_count(learn_rules(df), "sum(n_uses)")
    hot_rules = F.broadcast(
        rules.filter(F.col("n_uses") > n_occurrences / _MAX_HOT_FEATURES)
    )
    exploded = df.withColumn("clue", F.explode("clues")).drop("clues")
    return exploded.join(hot_rules, "clue").unionByName(
        exploded.join(hot_rules, "clue", "left_anti").join(rules, "clue")
    )


def predict_districts(raw: DataFrame) -> DataFrame:
    """Return each posting's scraped and predicted district. The prediction is null without training data."""
    postings = _with_suffix_features(
        get_latest_postings(raw, "district", "city", "address", "title")
    )
    split = assign_data_split("posting_id", postings.district.isNotNull())
    dataset = materialize(postings.select("posting_id", split, "district", "clues"))
    by_posting = join_postings_to_rules(dataset).groupBy(
        "posting_id", "data_split", "district"
    )
    return by_posting.agg(F.max("rule")["answer"].alias("predicted_district"))
