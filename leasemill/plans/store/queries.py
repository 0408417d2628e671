"""Entry points for the jobs that store, import and export scraped records."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.plans.store import listings
from leasemill.sources.feeds import read_daily_feed, write_daily_feed
from leasemill.sources.tables import read_table
from leasemill.sources.versions import publish_table
from leasemill.sources.workspace import new_output_path

_FILE_FORMATS = ("json", "parquet", "orc", "avro")


def listing_store_upsert(
    spark: SparkSession, data_dir: str, target: str | None = None, n_batches: int = 2
) -> DataFrame:
    """Upsert the scrape log into the listing store, which keeps each posting's latest record."""
    raw = read_table(spark, data_dir, "raw_listings")
    return listings.load_in_batches(
        raw, target or new_output_path(spark, "listing_store"), n_batches
    )


def listing_store_patch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each posting's latest non-missing value per field, so that failed scrapes don't overwrite data."""
    return listings.coalesce_listing_fields(read_table(spark, data_dir, "raw_listings"))


def listing_version_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every version of each posting with its validity period (SCD Type 2)."""
    history = listings.build_version_history(
        read_table(spark, data_dir, "raw_listings")
    )
    return publish_table(
        history,
        "listing_versions",
        target or new_output_path(spark, "listing_versions"),
    )


def listing_feed_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the scrape log as JSON Lines partitioned by scrape date, then read the feed back and return it."""
    output_path = target or new_output_path(spark, "listing_feed")
    records = read_table(spark, data_dir, "raw_listings").withColumn(
        "scrape_date", F.col("scraped_at").cast("date")
    )
    write_daily_feed(records, output_path, "scrape_date")
    return read_daily_feed(spark, output_path, records.schema)
