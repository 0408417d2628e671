"""Tests that Poisson resampling reaches the target source weights and is reproducible."""

import math
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from leasemill.llm.mixing import mix_sources, poisson_quantiles, compute_sampling_rates
from leasemill.llm.queries import source_mix
from tests.helpers import assert_rows, collect_sorted_rows, table
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, write_documents


@pytest.mark.parametrize("mean", [0.0, 0.01, 1.0, 7.5, 60.0])
def test_poisson_quantiles_invert_cdf(mean):
    probabilities = np.random.default_rng(0).random(2_000)
    cdf = list(
        accumulate(
            math.exp(-mean) * mean**count / math.factorial(count)
            for count in range(150)
        )
    )
    assert (
        poisson_quantiles(probabilities, np.full(2_000, mean)).tolist()
        == np.searchsorted(cdf, probabilities).tolist()
    )


def test_poisson_quantiles_handle_large_mean():
    counts = poisson_quantiles(np.array([0.5, 0.5, 0.841345]), np.array([1e6, 3, 1e6]))
    assert counts.tolist() == [1_000_000, 3, 1_001_000]


def test_computes_sampling_rates(spark):
    sizes = {"named": 500, "large": 400, None: 100}
    rows = [(1, "x" * (size - 1), None, source, None) for source, size in sizes.items()]
    # The absent source's 0.2 is redistributed, and sources without an explicit weight split 0.6 in a 20:10 ratio.
    rates_df = compute_sampling_rates(
        make_documents_df(spark, rows), {"named": 0.2, "absent": 0.2}, epochs=2
    )
    assert_rows(
        rates_df,
        [("named", 500, 0.25, 1.0), ("large", 400, 0.5, 2.5), (None, 100, 0.25, 5.0)],
    )


def test_mix_matches_target_weights_and_is_shuffled(spark, tmp_path):
    counts = {"hot": 12_000, "small": 1_000, "tiny": 3, "banned": 500}
    sources = [source for source, count in counts.items() for _ in range(count)]
    input_dir = write_documents(
        tmp_path,
        [(doc_id, "text", "en", source, 4) for doc_id, source in enumerate(sources)],
    )
    weights = {"hot": 0.3, "small": 0.5, "tiny": 0.2}
    mixed = source_mix(spark, input_dir, weights | {"banned": 0}).collect()
    proportions = {
        source: count / len(sources)
        for source, count in Counter(row.source for row in mixed).items()
    }
    assert proportions == pytest.approx(weights, abs=0.02)
    assert len(
        {(row.doc_id, row.copy_no) for row in mixed if row.copy_no < row.n_copies}
    ) == len(mixed)
    assert Counter(row.doc_id for row in mixed) == {
        row.doc_id: row.n_copies for row in mixed
    }
    assert (
        abs(np.corrcoef([row.doc_id for row in mixed], range(len(mixed)))[0, 1]) < 0.05
    )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    corpus_df = make_documents_df(spark, EDGE_CASE_ROWS)
    rates_df = table(spark, "source string, rate double", [("web", 9.0), (None, 9.0)])
    mixed_df = mix_sources(corpus_df, rates_df)
    assert mixed_df.columns == corpus_df.columns
    rows = collect_sorted_rows(mixed_df)
    assert set(rows) == set(collect_sorted_rows(corpus_df))
    assert rows == collect_sorted_rows(mix_sources(corpus_df.coalesce(1), rates_df))
    assert rows != collect_sorted_rows(mix_sources(corpus_df, rates_df, seed=1))


def test_empty_table(spark):
    assert_rows(mix_sources(make_documents_df(spark, [])), [])
