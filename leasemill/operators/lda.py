"""Latent Dirichlet allocation (LDA) fitted by expectation maximisation (Asuncion et al., 2009).

Spark ML's ``LDA(optimizer="em")`` shuffles the document-topic counts on every pass. Here they stay co-located
with the document's terms. Only the term-topic counts are transferred, and their size is bounded by the number
of features. Initialisation and updates match Spark ML, so the model is the same up to rounding.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, islice
from operator import add
from uuid import uuid4

import numpy as np
from pyspark import RDD, Broadcast, StorageLevel
from pyspark.ml.clustering import LocalLDAModel
from pyspark.ml.feature import IDFModel
from pyspark.mllib.common import callJavaFunc
from pyspark.mllib.linalg import DenseMatrix, DenseVector
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leasemill.sources.workspace import get_shared_folder

# A batch of documents: concatenated term indices, document lengths, and a matrix with one row per topic.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

_DOCUMENTS_PER_BLOCK = 512
_PASSES_PER_CHECKPOINT = 50
_GAMMA_SHAPE = 100.0


def fit_topics(
    documents: DataFrame,
    idf_model: IDFModel,
    n_topics: int,
    passes: int,
    doc_prior: float,
    term_prior: float,
    seed: int,
) -> LocalLDAModel:
    """Fit an LDA model to the binary vectors in the input column of ``idf_model``, weighting terms by IDF.

    Every pass reads every term of every document. Both priors must exceed 1.
    """
    spark = documents.sparkSession
    idf = idf_model.idf.toArray()
    get_shared_folder(spark)
    active_features = np.flatnonzero(idf_model.docFreq)
    term_index = np.zeros(len(idf), np.min_scalar_type(len(active_features)))
    term_index[active_features] = np.arange(len(active_features))
    broadcast = spark.sparkContext.broadcast
    weights = broadcast(idf[active_features])

    rows = documents.select(F.unwrap_udt(idf_model.getInputCol())["indices"]).rdd
    state = _count_topics_per_partition(
        _init_topic_assignments(rows, broadcast(term_index), n_topics, seed),
        weights,
        n_topics,
    )
    try:
        counts = _aggregate_term_counts(state)
        for iteration in range(1, passes + 1):
            totals = counts.sum(axis=1, keepdims=True) + len(idf) * (term_prior - 1)
            term_probs = broadcast((counts + (term_prior - 1)) / totals)
            prev_state, state = state, _count_topics_per_partition(
                _update_topic_assignments(state, term_probs, doc_prior),
                weights,
                n_topics,
            )
            if iteration % _PASSES_PER_CHECKPOINT == 0:
                state.checkpoint()
            try:
                counts = _aggregate_term_counts(state)
            finally:
                prev_state.unpersist()
                term_probs.unpersist()
    finally:
        state.unpersist()

    topics = np.zeros((n_topics, len(idf)))
    topics[:, active_features] = counts
    return _build_lda_model(spark, topics, doc_prior, term_prior)


def _init_topic_assignments(
    rows: RDD, term_index: Broadcast, n_topics: int, seed: int
) -> RDD:
    """Batch non-empty documents into blocks and assign random topic weights to each term occurrence."""

    def make_java_rng(rng_seed: int) -> Callable[[int], np.ndarray]:
        """Return a uniform sampler that matches ``java.util.Random``, so seeds behave as they do in Spark ML."""
        multiplier, increment, mask = 0x5DEECE66D, np.uint64(11), 2**48 - 1
        rng_state = np.uint64((rng_seed ^ multiplier) & mask)

        def sample(n: int) -> np.ndarray:
            nonlocal rng_state
            powers = np.full(2 * n, multiplier, np.uint64).cumprod()
            states = (
                powers * rng_state + (powers.cumsum() - powers + 1) * increment
            ) & mask
            rng_state = states[-1]
            return ((states[::2] >> 22 << 27) + (states[1::2] >> 21)) / 2**53

        return sample

    def init_partition(partition_id: int, documents: Iterable[Row]) -> Iterator[Block]:
        sample = make_java_rng(seed + partition_id)
        non_empty_docs = (features for (features,) in documents if features)
        while block := list(islice(non_empty_docs, _DOCUMENTS_PER_BLOCK)):
            terms = term_index.value[np.fromiter(chain.from_iterable(block), np.intp)]
            topic_weights = sample(len(terms) * n_topics).reshape(-1, n_topics).T.copy()
            yield terms, np.fromiter(map(len, block), np.int32), topic_weights

    return rows.mapPartitionsWithIndex(init_partition)


def _update_topic_assignments(
    state: RDD, term_probs: Broadcast, doc_prior: float
) -> RDD:
    """Recompute the unnormalised topic weights as P(term | topic) times the smoothed document-topic count."""

    def update_block(block: Block) -> Block:
        terms, doc_lengths, doc_topic_counts = block
        topic_weights = np.repeat(
            doc_topic_counts + (doc_prior - 1), doc_lengths, axis=1
        )
        topic_weights *= term_probs.value.take(terms, axis=1)
        return terms, doc_lengths, topic_weights

    return state.filter(lambda item: isinstance(item, tuple)).map(update_block)


def _count_topics_per_partition(
    assignments: RDD, weights: Broadcast, n_topics: int
) -> RDD:
    """Emit each partition's blocks with their document-topic counts, followed by one term-topic count matrix."""

    def count_topics(blocks: Iterable[Block]) -> Iterator[Block | np.ndarray]:
        term_topic_counts = np.zeros((n_topics, len(weights.value)))
        for terms, doc_lengths, topic_weights in blocks:
            term_ids = terms.astype(np.intp)
            topic_weights *= weights.value[term_ids] / topic_weights.sum(axis=0)
            # Unpickled arrays carry a copy of their dtype, which makes add.at many times slower without the view.
            for counts, increments in zip(
                term_topic_counts, topic_weights.view(np.float64), strict=True
            ):
                np.add.at(counts, term_ids, increments)
            yield terms, doc_lengths, np.add.reduceat(
                topic_weights, doc_lengths.cumsum() - doc_lengths, axis=1
            )
        yield term_topic_counts

    return assignments.mapPartitions(count_topics).persist(StorageLevel.MEMORY_AND_DISK)


def _aggregate_term_counts(state: RDD) -> np.ndarray:
    return state.filter(lambda item: not isinstance(item, tuple)).treeReduce(add)


def _build_lda_model(
    spark: SparkSession, topics: np.ndarray, doc_prior: float, term_prior: float
) -> LocalLDAModel:
    """Build a Spark ML model from per-topic term counts via the JVM, as the Python API has no such constructor."""
    (n_topics, n_features), jvm_spark = topics.shape, spark._jvm.org.apache.spark
    model_args = (
        DenseMatrix(n_features, n_topics, topics.ravel()),
        DenseVector([doc_prior] * n_topics),
        float(term_prior),
    )
    mllib_model = callJavaFunc(
        spark.sparkContext,
        jvm_spark.mllib.clustering.LocalLDAModel,
        *model_args,
        _GAMMA_SHAPE,
    )
    uid = f"LDA_{uuid4().hex}"
    return LocalLDAModel(
        jvm_spark.ml.clustering.LocalLDAModel(
            uid, n_features, mllib_model, spark._jsparkSession
        )
    )
