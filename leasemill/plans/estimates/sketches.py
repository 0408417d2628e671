"""Approximate distinct counts, quantiles, frequent items and set membership with known error bounds."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.text import token_windows
from leasemill.operators.bloom import build_bloom_filter, probe_bloom_filter
from leasemill.operators.links import with_url_key
from leasemill.plans.crawl.site import FETCH_SUCCEEDED, extract_allowed_links
from leasemill.plans.market.posts import housed_posts
from leasemill.plans.warehouse.tables import extract_description_tokens
from leasemill.presets import RENTAL_SITE, SiteConfig

RENT_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2 ** 14 registers give distinct counts a standard error of 0.8%.
_HLL_LG_CONFIG_K = 14
_DISTINCT_COUNT_COLUMNS = {"postings": "posting_id", "posters": "poster"}

# The count error of a frequent-items sketch tracking m items is less than this factor times N / m.
_SKETCH_ERROR_FACTOR = 3.5
_SKETCH_MERGE_GROUPS = 256


def build_market_sketches(raw_listings: DataFrame) -> DataFrame:
    """Compute row counts and HyperLogLog sketches of ``postings`` and ``posters`` per city and month."""
    # Hash the values first because sketches ignore empty strings.
    sketches = [
        F.expr(
            f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_HLL_LG_CONFIG_K}) AS {name}"
        )
        for name, column in _DISTINCT_COUNT_COLUMNS.items()
    ]
    month = F.trunc(F.col("scraped_at").cast("date"), "month").alias("month_start")
    return (
        raw_listings.filter("city IS NOT NULL")
        .groupBy("city", month)
        .agg(F.count("*").alias("n_rows"), *sketches)
    )


def estimate_market_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postings and posters per city and month, and per city across all input months."""
    unions = [F.hll_union_agg(name).alias(name) for name in _DISTINCT_COUNT_COLUMNS]
    all_months = sketches.groupBy("city").agg(F.sum("n_rows").alias("n_rows"), *unions)
    estimates = [
        F.hll_sketch_estimate(name).alias(f"est_{name}")
        for name in _DISTINCT_COUNT_COLUMNS
    ]
    periods = sketches.unionByName(all_months, allowMissingColumns=True)
    return periods.select("city", "month_start", "n_rows", *estimates)


def estimate_rent_quantiles(
    posts: DataFrame, houses: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate rent quantiles per city and bedroom count.

    Each estimate is an observed rent whose relative rank is within ``rank_error`` of the requested quantile.
    """
    group_keys = ["city", "num_bedrooms"]
    priced_posts = housed_posts(posts, houses, ["rental_price"], group_keys).filter(
        "rental_price > 0"
    )
    quantiles = F.percentile_approx(
        "rental_price", list(RENT_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    rent_stats = priced_posts.groupBy(*group_keys).agg(
        F.count("*").alias("n_posts"), quantiles.alias("rents")
    )
    return rent_stats.selectExpr(
        *group_keys,
        "n_posts",
        *[f"rents[{i}] AS {name}" for i, name in enumerate(RENT_QUANTILES)],
    )


def find_frequent_trigrams(records: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find all description trigrams with a relative frequency of at least ``min_share``, and none below half of it.

    Each task keeps a fixed-size frequent-items sketch to avoid shuffling every rare trigram. The sketches
    are sized to bound the count error at ``min_share / 4`` of the total for any input. They are merged in
    two stages so that no single task receives a sketch from every partition.
    """
    max_items_tracked = math.ceil(_SKETCH_ERROR_FACTOR / (min_share / 4))
    windows = records.select(
        token_windows(
            extract_description_tokens("description"), "first", "second", "third"
        )
    )
    trigrams = windows.filter("third IS NOT NULL").selectExpr(
        "concat_ws(' ', first, second, third) AS trigram"
    )
    merge_group = F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS))
    partial_sketches = (
        trigrams.withColumn("merge_group", merge_group)
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(trigram, {max_items_tracked}) AS sketch"),
            F.count("*").alias("n"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of failing when sketches are combined.
    merged_sketch = partial_sketches.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("n_total"),
    )
    top_k_expr = f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / min_share)})) AS (trigram, est_count)"
    estimates = merged_sketch.selectExpr(top_k_expr, "n_total")
    return estimates.filter(
        estimates.est_count >= estimates.n_total * (0.75 * min_share)
    )


def build_seen_url_filter(pages: DataFrame) -> DataFrame:
    """Build a Bloom filter of successfully fetched URLs, using about two bytes per URL."""
    return build_bloom_filter(
        with_url_key(pages.filter(FETCH_SUCCEEDED), "url"), "url_key"
    )


def flag_maybe_seen_links(
    pages: DataFrame, bloom_filter: DataFrame, site: SiteConfig = RENTAL_SITE
) -> DataFrame:
    """Check each URL linked from the index pages against the Bloom filter. ``maybe_seen`` has no false negatives."""
    return probe_bloom_filter(
        extract_allowed_links(pages, site).select("url_key").distinct(),
        "url_key",
        bloom_filter,
        "maybe_seen",
    )
