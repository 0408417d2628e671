"""Entry points for the models. Each trains on the input tables and returns a prediction for every row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.models import bedrooms, districts, rents, topics
from leasemill.plans.store.listings import get_latest_postings
from leasemill.sources.tables import read_loaded_tables, read_table


def rent_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each post's fair rent from location, size and amenities, even if it has no valid price."""
    return rents.estimate_rents(
        *read_loaded_tables(spark, data_dir, "post", "house", "post_amenity")
    )


def house_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster houses into six market segments by size and rent."""
    return rents.segment_houses(*read_loaded_tables(spark, data_dir, "post", "house"))


def bedroom_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict bedroom counts from each listing's own fields, improving on a forward fill from unrelated rows."""
    return bedrooms.predict_bedrooms(read_table(spark, data_dir, "raw_listings"))


def district_recovery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listing's district from its text, to recover listings dropped for a missing breadcrumb."""
    return districts.predict_districts(read_table(spark, data_dir, "raw_listings"))


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on the latest descriptions and return each posting's topic distribution."""
    return topics.infer_topic_distributions(
        get_latest_postings(read_table(spark, data_dir, "raw_listings"), "description")
    )
