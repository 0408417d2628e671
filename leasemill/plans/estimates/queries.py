"""Entry points for the approximate queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.plans.estimates import sketches
from leasemill.sources.tables import read_loaded_tables, read_table
from leasemill.sources.versions import publish_table
from leasemill.sources.workspace import new_output_path


def approx_market_size(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write monthly sketches per city, and estimate distinct postings and posters from them."""
    market_sketches = sketches.build_market_sketches(
        read_table(spark, data_dir, "raw_listings")
    )
    return sketches.estimate_market_sizes(
        publish_table(
            market_sketches,
            "market_summaries",
            target or new_output_path(spark, "market"),
        )
    )


def approx_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rent quantiles per city and bedroom count."""
    return sketches.estimate_rent_quantiles(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def approx_frequent_trigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent word trigrams in the full scrape log using bounded memory."""
    return sketches.find_frequent_trigrams(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def approx_unseen_links(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a Bloom filter of URLs fetched by earlier crawls, and check the latest crawl's links against it."""
    fetches = read_table(spark, data_dir, "site_pages")
    latest_crawl_no = fetches.agg(F.max("crawl_no")).first()[0]
    bloom_filter = sketches.build_seen_url_filter(
        fetches.filter(fetches.crawl_no < latest_crawl_no)
    )
    published_filter = publish_table(
        bloom_filter, "seen_urls", target or new_output_path(spark, "seen_urls")
    )
    pages = read_table(spark, data_dir, "site_pages", spread=True)
    return sketches.flag_maybe_seen_links(
        pages.filter(pages.crawl_no == latest_crawl_no), published_filter
    )
