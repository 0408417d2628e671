"""Tests that approximate results stay within their error bounds of the exact results."""

import pytest

from leasemill.expected_sql import build_expected_sql
from leasemill.plans.estimates import queries, sketches
from tests.helpers import data_dir, run_duckdb


@pytest.fixture(params=["odd", "sample"])
def folder(request, odd_dir):
    return odd_dir if request.param == "odd" else data_dir("sf0.01")


def test_market_size(spark, folder):
    exact = run_duckdb(
        folder,
        """SELECT city, date_trunc('month', scraped_at)::DATE AS month, count(*), count(DISTINCT posting_id),
                  count(DISTINCT poster)
           FROM raw_listings WHERE city IS NOT NULL GROUP BY city, ROLLUP (month)""",
    ).fetchall()
    estimates = {
        tuple(row[:2]): row[2:]
        for row in queries.approx_market_size(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for city, month, n_rows, *distinct_counts in exact:
        assert estimates[city, month][0] == n_rows
        assert list(estimates[city, month][1:]) == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )


def test_rent_quantiles(spark, folder):
    exact = run_duckdb(
        folder,
        f"""SELECT city, num_bedrooms, list(rental_price ORDER BY rental_price)
            FROM ({build_expected_sql("housed_posts")}) WHERE rental_price > 0 GROUP BY ALL""",
    ).fetchall()
    estimates = {
        tuple(row[:2]): row
        for row in queries.approx_rent_quantiles(spark, folder).collect()
    }
    assert len(estimates) == len(exact)
    for city, bedrooms, rents in exact:
        row = estimates[city, bedrooms]
        assert row.n_posts == len(rents)
        for name, quantile in sketches.RENT_QUANTILES.items():
            rank_errors = [
                abs(rank - quantile * len(rents))
                for rank, rent in enumerate(rents, 1)
                if rent == row[name]
            ]
            assert min(rank_errors) <= 0.01 * len(rents) + 1


def assert_frequent(estimates, exact, total):
    assert {row.trigram for row in estimates} >= {
        gram for gram, count in exact.items() if count >= 0.001 * total
    }
    for trigram, estimate, n_total in estimates:
        assert n_total == total
        assert exact[trigram] >= 0.0005 * total
        assert abs(estimate - exact[trigram]) <= 0.0005 * total


def test_frequent_trigrams(spark, folder):
    count_sql = f"SELECT gram, count(*) FROM ({build_expected_sql('description_grams')}) WHERE n = 3 GROUP BY gram"
    exact = dict(run_duckdb(folder, count_sql).fetchall())
    assert_frequent(
        queries.approx_frequent_trigrams(spark, folder).collect(),
        exact,
        sum(exact.values()),
    )


def test_trigram_at_support_threshold_is_found_among_many_rare_trigrams(spark):
    text_expr = "CASE WHEN id < 300 THEN 'a b c' WHEN id < 440 THEN 'd e f' ELSE concat('x y ', id) END"
    records = spark.range(0, 300_000, numPartitions=5).selectExpr(
        f"array({text_expr}) AS description"
    )
    assert_frequent(
        sketches.find_frequent_trigrams(records).collect(),
        {"a b c": 300, "d e f": 140},
        300_000,
    )
