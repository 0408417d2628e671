"""Streaming market analytics: amenity mentions, time on market and underpriced listings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leasemill.operators.tagging import explode_tags
from leasemill.plans.market.posts import DISTRICT_KEYS
from leasemill.plans.warehouse.cleaning import parse_fields
from leasemill.plans.warehouse.tables import extract_amenities
from leasemill.streaming.state import (
    deduplicate_within_batches,
    with_period_watermark,
    period_end,
)

MAX_ABSENCE = timedelta(days=14)
OFFER_FIELDS = ("posting_id", *DISTRICT_KEYS, "rental_price", "room_area")


def _deduplicate_stream(
    stream: DataFrame, period: timedelta, max_lateness: timedelta | None
) -> DataFrame:
    """Drop duplicate rows from a stream that has a ``period`` column."""
    batch_deduped = deduplicate_within_batches(stream, stream.columns)
    return with_period_watermark(
        batch_deduped, "period", period, max_lateness
    ).dropDuplicates()


def count_daily_amenity_mentions(
    records: DataFrame, max_lateness: timedelta | None = None
) -> DataFrame:
    """Return the exact count of distinct postings that mention each amenity per day."""
    day = timedelta(days=1)
    dated_records = records.filter("posting_id IS NOT NULL").withColumns(
        {
            "scrape_date": F.col("scraped_at").cast("date"),
            "period": period_end("scraped_at", day),
        }
    )
    keys = ["period", "scrape_date"]
    tags = explode_tags(
        dated_records,
        [*keys, "posting_id"],
        extract_amenities("description"),
        "amenity_name",
    )
    groups = _deduplicate_stream(tags, day, max_lateness).groupBy(*keys, "amenity_name")
    return groups.agg(F.count("*").alias("n_postings")).drop("period")


def aggregate_sightings_by_period(
    records: DataFrame,
    session_gap: timedelta = MAX_ABSENCE,
    max_lateness: timedelta | None = None,
) -> DataFrame:
    """Aggregate each posting's distinct sightings per tumbling ``period`` of length ``session_gap``.

    No gap within a period can exceed ``session_gap``, so each period belongs to one session regardless of late data.
    The state is thus a plain aggregation which, unlike a session window, needs no watermark for incremental output.
    """
    sightings = records.filter("posting_id IS NOT NULL").select(
        "posting_id",
        "scraped_at",
        period_end("scraped_at", session_gap).alias("period"),
    )
    return (
        _deduplicate_stream(sightings, session_gap, max_lateness)
        .groupBy("posting_id", "period")
        .agg(
            F.min("scraped_at").alias("first_seen"),
            F.max("scraped_at").alias("last_seen"),
            F.count("*").alias("n_sightings"),
        )
    )


def sessionize_periods(
    periods: DataFrame, session_gap: timedelta = MAX_ABSENCE
) -> DataFrame:
    """Merge stored ``aggregate_sightings_by_period`` output into sessions.

    Window partitions stay small because even the most active posting has few periods per year.
    """
    posting_window = Window.partitionBy("posting_id").orderBy("period")
    gap = F.col("first_seen") - F.lag("last_seen").over(posting_window)
    return (
        periods.withColumn("came_back", gap > session_gap)
        .withColumn("spell", F.count_if("came_back").over(posting_window))
        .groupBy("posting_id", "spell")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
            F.sum("n_sightings").alias("n_sightings"),
        )
        .drop("spell")
    )


def find_underpriced_listings(
    records: DataFrame, benchmarks: DataFrame, max_ratio: float = 0.5
) -> DataFrame:
    """Return records whose rent per square metre is below ``max_ratio`` times their ``district_median``."""
    listings = (
        parse_fields(records)
        .filter("post_id IS NOT NULL AND rental_price > 0 AND room_area > 0")
        .withColumn("rent_per_m2", F.try_divide("rental_price", "room_area"))
    )
    underpriced = listings.join(benchmarks, DISTRICT_KEYS).filter(
        F.col("rent_per_m2") < F.col("district_median") * max_ratio
    )
    return underpriced.selectExpr(
        "ingest_seq",
        "post_id AS posting_id",
        *DISTRICT_KEYS,
        "rent_per_m2",
        "district_median",
    )
