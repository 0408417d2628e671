"""Tests that LDA fitting reproduces Spark ML's model without shuffling the documents."""

from random import Random

import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import IDF, HashingTF

from leasemill.operators import lda
from leasemill.plans.models.topics import infer_topic_distributions
from leasemill.sources.workspace import materialize
from tests.helpers import measure_shuffle_bytes, table

TERMS = [
    "sân vườn",
    "cây xanh",
    "hồ cá",
    "ban công",
    "văn phòng",
    "thang máy",
    "mặt tiền",
    "bãi xe",
]


@pytest.mark.parametrize("seed", [0, -7])
def test_model_matches_spark_ml(spark, monkeypatch, seed):
    monkeypatch.setattr(lda, "_PASSES_PER_CHECKPOINT", 2)
    rng = Random(1)
    documents = table(
        spark,
        "terms array<string>",
        [(rng.sample(TERMS, i % 4),) for i in range(2_500)],
    )
    hashed = materialize(
        HashingTF(
            inputCol="terms", outputCol="has", numFeatures=64, binary=True
        ).transform(documents)
    )
    idf_model = IDF(inputCol="has", outputCol="features").fit(hashed)
    spark_lda = LDA(
        k=3,
        optimizer="em",
        maxIter=3,
        docConcentration=[1.1],
        topicConcentration=1.01,
        seed=seed,
    )
    expected = spark_lda.fit(idf_model.transform(hashed))
    actual = lda.fit_topics(
        hashed, idf_model, 3, passes=3, doc_prior=1.1, term_prior=1.01, seed=seed
    )
    assert actual.topicsMatrix().toArray() == pytest.approx(
        expected.topicsMatrix().toArray(), rel=1e-9
    )


def test_extra_passes_do_not_shuffle_postings(spark):
    rng, n_postings = Random(2), 5_000
    descriptions = [rng.sample(TERMS, 3) for _ in range(n_postings)]
    postings = table(
        spark, "posting_id int, description array<string>", enumerate(descriptions)
    )

    def get_shuffle_bytes(passes):
        return measure_shuffle_bytes(
            spark,
            lambda: infer_topic_distributions(
                postings, n_topics=2, n_features=64, passes=passes
            ),
        )

    assert get_shuffle_bytes(4) - get_shuffle_bytes(1) < n_postings
