"""Entry points for the market reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasemill.operators.dimensions import attach_dimension_key
from leasemill.plans.market import activity, advertisers, amenities, comparables, rents
from leasemill.plans.warehouse.queries import clean_listings
from leasemill.plans.warehouse.tables import build_house_table
from leasemill.schemas import HOUSE_ATTRIBUTES
from leasemill.sources.tables import read_loaded_tables, read_table


def rent_by_location_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise supply and rent for every ward, district and city, and for the whole market."""
    return rents.aggregate_rents_by_location(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def rent_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers in rent per square metre within each district, often caused by a misparsed unit or area."""
    return rents.find_rent_outliers(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def comparable_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each post's three nearest priced comparables in its ward to benchmark its rent."""
    return comparables.find_nearest_comparables(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def district_amenity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each district's posts that offer each amenity."""
    return amenities.compute_amenity_shares(
        *read_loaded_tables(spark, data_dir, "post", "house", "post_amenity", "amenity")
    )


def amenity_rent_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's rent per square metre with and without each amenity."""
    return amenities.compute_rent_premiums(
        *read_loaded_tables(spark, data_dir, "post", "house", "post_amenity", "amenity")
    )


def amenity_frequent_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent amenity itemsets and their lift."""
    return amenities.find_frequent_amenity_sets(
        *read_loaded_tables(spark, data_dir, "post_amenity")
    )


def poster_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each poster's portfolio to help distinguish agencies from owners."""
    return advertisers.summarize_poster_portfolios(
        *read_loaded_tables(spark, data_dir, "post", "house")
    )


def top_viewed_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each district's ten most viewed posts with their rent and amenities."""
    return advertisers.get_most_viewed_posts(
        *read_loaded_tables(spark, data_dir, "post", "house", "post_amenity")
    )


def relisted_houses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find houses with multiple current posts, with their poster count and rent range."""
    listings = clean_listings(
        spark, data_dir, ["post_id", "poster", "rental_price", *HOUSE_ATTRIBUTES]
    )
    return advertisers.find_relisted_houses(
        attach_dimension_key(listings, build_house_table(listings), HOUSE_ATTRIBUTES)
    )


def monthly_rent_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's monthly median asking rent and its month-over-month ratio."""
    return activity.compute_monthly_median_rents(
        read_table(spark, data_dir, "raw_listings")
    )


def daily_active_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, first-seen and last-seen postings per city and day."""
    return activity.count_daily_active_postings(
        read_table(spark, data_dir, "raw_listings")
    )


def weekly_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert cumulative view counts into views gained per week and paid tier."""
    return activity.compute_weekly_view_gains(
        read_table(spark, data_dir, "raw_listings")
    )
