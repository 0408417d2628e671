"""Mix sources to target weights using Poisson resampling.

A source's sampling rate is the expected number of copies per document needed to reach its target weight. Each
document's copy count is sampled from a Poisson distribution with that mean. Sampling is seeded by a hash of the
document, so it needs no coordination and is deterministic across task retries.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.columns import map_lookup
from leasemill.llm.tables import make_temp_column_names
from leasemill.sources.workspace import materialize_lookup, materialize

_COPIES_PER_RUN = 64
_TAIL_DEVIATIONS = 12


def compute_sampling_rates(
    documents: DataFrame,
    weights: Mapping[str, float] | None = None,
    exponent: float = 0.5,
    epochs: float = 1.0,
) -> DataFrame:
    """Return the ``size``, target ``weight`` and sampling ``rate`` for each ``source``.

    Size is the character count plus one per document, and the target mix is ``epochs`` times the corpus size.
    ``weights`` sets the proportions of some or all sources. If they sum to less than 1, the remainder is split
    among the other sources, including null, in proportion to ``size ** exponent``. Weights are normalized to sum
    to 1 over the sources present.
    """
    weights = {source: float(weight) for source, weight in (weights or {}).items()}
    if not all(0 <= value < math.inf for value in (epochs, *weights.values())):
        raise ValueError("weights and epochs must be finite and not negative")
    sizes = materialize(
        documents.groupBy("source").agg(
            F.expr("sum(coalesce(length(text), 0) + 1) AS size")
        )
    )
    explicit_weight = (
        map_lookup(weights, "source") if weights else F.lit(None).cast("double")
    )
    default_weight = F.when(explicit_weight.isNull(), F.pow("size", float(exponent)))
    total_size, total_explicit, total_default = (
        n or 0
        for n in sizes.agg(
            *map(F.sum, ("size", explicit_weight, default_weight))
        ).first()
    )
    remainder = max(1 - sum(weights.values()), 0) if total_default else 0
    weight = F.coalesce(
        explicit_weight, default_weight * remainder / (total_default or 1)
    ) / (total_explicit + remainder or 1)
    return sizes.withColumns(
        {"weight": weight, "rate": weight * (epochs * total_size) / F.col("size")}
    )


def poisson_quantiles(probabilities: np.ndarray, means: np.ndarray) -> np.ndarray:
    """For each probability in [0, 1) and its mean, return the smallest count whose Poisson CDF exceeds the probability.

    Only counts within about ``_TAIL_DEVIATIONS`` standard deviations of the mean are evaluated, as the remaining
    mass is negligible in floating point. The PMF is built from successive ratios in log space, so means in the
    millions stay fast and do not underflow.
    """
    counts = np.zeros(len(probabilities), np.int64)
    order = np.argsort(means)
    for rows in np.split(order, np.flatnonzero(np.diff(means[order])) + 1):
        if len(rows) and (mean := means[rows[0]]) > 0:
            half_width = _TAIL_DEVIATIONS * (math.sqrt(mean) + 1)
            min_count = max(int(mean - half_width), 0)
            log_ratios = np.log(
                mean / np.arange(min_count + 1, int(mean + half_width) + 1)
            )
            log_weights = np.concatenate([[0], np.cumsum(log_ratios)])
            cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
            counts[rows] = min_count + np.searchsorted(
                cumulative / cumulative[-1], probabilities[rows], "right"
            )
    return counts


def mix_sources(
    documents: DataFrame,
    rates: DataFrame | None = None,
    seed: int = 0,
    column: str | None = None,
) -> DataFrame:
    """Replicate each document by its sampled copy count and shuffle the rows randomly across all partitions.

    ``rates`` defaults to ``compute_sampling_rates(documents)``; sources missing from it are dropped. ``column``
    names a struct column to add or replace, holding the source's ``rate``, the document's ``n_copies``, the
    zero-based ``copy_no``, and the ``shuffle_key`` used to partition and sort rows. Other columns are unchanged.

    Null ids, texts and sources are treated as regular values, and long texts are not truncated. Rows with the
    same id and text get the same random draw. Empty input gives an empty result.
    """
    temp_cols = make_temp_column_names(
        documents, "source", "rate", "count", "first", "copy", "key"
    )
    source_col, rate_col, count_col, start_col, copy_col, key_col = temp_cols
    rates = compute_sampling_rates(documents) if rates is None else rates
    rates = materialize_lookup(
        rates.select(F.struct("source"), F.col("rate").cast("double")).toDF(
            source_col, rate_col
        )
    )

    def sample_counts(probabilities: pa.Array, means: pa.Array) -> pa.Array:
        return pa.array(
            poisson_quantiles(probabilities.to_numpy(), means.fill_null(0).to_numpy())
        )

    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform_draw = F.shiftrightunsigned(doc_hash, 11) / float(2**53)
    chunks = (
        documents.withColumn(source_col, F.struct("source"))
        .join(rates, source_col)
        .withColumns(
            {
                key_col: doc_hash,
                count_col: F.arrow_udf(sample_counts, "long")(uniform_draw, rate_col),
            }
        )
        .withColumn(
            start_col,
            F.expr(
                f"explode(if({count_col} > 0, sequence(0, {count_col} - 1, {_COPIES_PER_RUN}), NULL))"
            ),
        )
    )
    # Repartition the chunks of small, heavily upsampled sources first, so one task doesn't write all their copies.
    is_high_rate = F.col(rate_col) > _COPIES_PER_RUN
    if not rates.filter(is_high_rate).isEmpty():
        n_partitions = int(
            documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        chunks = chunks.filter(~is_high_rate).union(
            chunks.filter(is_high_rate).repartition(n_partitions, key_col, start_col)
        )
    copy_numbers = F.expr(
        f"sequence({start_col}, least({start_col} + {_COPIES_PER_RUN}, {count_col}) - 1)"
    )
    copies = chunks.withColumn(copy_col, F.explode(copy_numbers)).withColumn(
        key_col, F.xxhash64(key_col, copy_col)
    )
    mixed = copies.repartition(key_col).sortWithinPartitions(key_col)
    if column:
        metadata_expr = f"struct({rate_col} AS rate, {count_col} AS n_copies, {copy_col} AS copy_no, {key_col} AS shuffle_key)"
        mixed = mixed.withColumn(column, F.expr(metadata_expr))
    return mixed.drop(*temp_cols)
