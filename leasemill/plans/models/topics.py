"""Topic modelling of descriptions with latent Dirichlet allocation (Asuncion et al., 2009)."""

from __future__ import annotations

import re

from pyspark.ml.clustering import LDAModel
from pyspark.ml.feature import IDF, HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import optimization_barrier
from leasemill.functions.text import LETTERS_PATTERN, tokenize_clauses, fold_accents
from leasemill.operators.lda import fit_topics
from leasemill.presets import STOP_WORDS
from leasemill.sources.workspace import materialize_with_count

_TERMS_PER_LABEL = 8


def _extract_terms(description: str) -> Column:
    """Extract distinct syllable bigrams, excluding stop words. Most Vietnamese words have two syllables."""
    syllable = rf"(?!(?:{'|'.join(map(re.escape, STOP_WORDS))}) ){LETTERS_PATTERN}+"
    padded = F.concat_ws(" ", F.lit(""), tokenize_clauses(description), F.lit(""))
    # Matching inside a lookahead lets the bigrams overlap.
    return F.array_distinct(
        F.regexp_extract_all(padded, F.lit(f" (?=({syllable} {syllable}) )"), 1)
    )


def _build_topic_labels(
    model: LDAModel, n_topics: int, hashing_tf: HashingTF, documents: DataFrame
) -> list[str]:
    """Label each topic with its top features, using the most frequent spelling in each hash bucket."""
    top_features = model.describeTopics(_TERMS_PER_LABEL).selectExpr(
        "topic", "posexplode(termIndices) AS (rank, feature)"
    )
    spelling_counts = (
        documents.selectExpr("explode(spellings) AS spelling")
        .groupBy("spelling")
        .count()
    )
    hashed_counts = hashing_tf.transform(
        spelling_counts.withColumn(
            "terms", optimization_barrier(F.array(fold_accents("spelling")))
        )
    )
    top_spellings = (
        hashed_counts.withColumn("feature", F.unwrap_udt("presence")["indices"][0])
        .join(F.broadcast(top_features), "feature")
        .groupBy("topic", "rank")
        .agg(F.expr("max_by(spelling, struct(count, spelling))"))
    )
    terms = sorted(top_spellings.collect())
    return [
        ", ".join(term for term_topic, _, term in terms if term_topic == topic)
        for topic in range(n_topics)
    ]


def infer_topic_distributions(
    postings: DataFrame,
    n_topics: int = 8,
    n_features: int = 2**18,
    passes: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return one row per posting and topic, with ``topic_id``, its top ``topic_terms`` and its ``weight``.

    Each training pass scans every term of every posting. Terms are hashed into ``n_features`` buckets, which
    bounds the model size without a vocabulary, and scaled by inverse document frequency to downweight boilerplate.
    Accents are folded so that ads typed without them don't form a separate topic. A posting's weights sum to 1,
    and are uniform if it has no terms.
    """
    terms = F.array_remove(
        F.split(fold_accents(F.array_join("spellings", ",")), ","), ""
    )
    tokenized = postings.select(
        "posting_id", _extract_terms("description").alias("spellings")
    ).withColumn("terms", terms)
    hashing_tf = HashingTF(
        inputCol="terms", outputCol="presence", numFeatures=n_features, binary=True
    )
    documents, n_terms = materialize_with_count(
        hashing_tf.transform(tokenized).drop("terms"), "sum(size(spellings))"
    )
    if not n_terms:
        return documents.selectExpr(
            "posting_id", "0 AS topic_id", "'' AS topic_terms", "1D AS weight"
        )
    # Add an empty document so that a term present in every posting still has a nonzero IDF.
    empty_document = hashing_tf.transform(
        postings.sparkSession.sql("SELECT CAST(array() AS array<string>) AS terms")
    )
    idf_corpus = documents.select("presence").union(empty_document.select("presence"))
    idf_model = IDF(inputCol="presence", outputCol="features").fit(idf_corpus)
    vectors = idf_model.transform(documents)

    # Ads are short and cover one or two topics, so the priors apply minimal smoothing.
    model = fit_topics(
        vectors,
        idf_model,
        n_topics,
        passes,
        doc_prior=1.1,
        term_prior=1.0001,
        seed=seed,
    )
    labels = _build_topic_labels(model, n_topics, hashing_tf, documents)

    topic_weights = optimization_barrier(vector_to_array("topicDistribution"))
    distributions = model.transform(vectors).select(
        "posting_id", topic_weights.alias("mix")
    )
    return distributions.select(
        "posting_id",
        "mix",
        F.posexplode(F.lit(labels)).alias("topic_id", "topic_terms"),
    ).selectExpr(
        "posting_id",
        "topic_id",
        "topic_terms",
        f"if(array_max(mix) > 0, mix[topic_id], 1D / {n_topics}) AS weight",
    )
