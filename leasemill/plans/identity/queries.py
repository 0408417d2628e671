"""Entry points for the jobs that match houses, postings and posters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.identity import matching
from leasemill.sources.tables import read_table


def house_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster postings for the same property, accounting for address changes between scrapes."""
    return matching.cluster_postings_by_address(
        read_table(spark, data_dir, "raw_listings")
    )


def poster_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks of posters that are connected by advertising the same houses."""
    return matching.cluster_posters_by_shared_houses(
        read_table(spark, data_dir, "loaded_posts")
    )


def similar_house_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate houses that have separate ids because of minor address spelling differences."""
    return matching.find_near_duplicate_houses(
        read_table(spark, data_dir, "loaded_houses")
    )
