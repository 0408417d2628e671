"""Entry points for the jobs that build, update and load the warehouse."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.crawl.site import crawl_into_store
from leasemill.plans.store.listings import listing_store, build_listing_snapshot
from leasemill.plans.warehouse import archive, incremental, tables
from leasemill.plans.warehouse.cleaning import (
    CLEAN_COLUMNS,
    clean_stored_listings,
    extract_house_attributes,
    get_valid_listings,
)
from leasemill.presets import AMENITY_KEYWORDS, RENTAL_SITE, SiteConfig
from leasemill.schemas import HOUSE_ATTRIBUTES
from leasemill.sources.tables import (
    read_loaded_tables,
    read_loaded_warehouse,
    read_table,
)
from leasemill.sources.versions import VersionedFolder, publish_table
from leasemill.sources.workspace import (
    materialize,
    new_output_path,
    create_scratch_folder,
)


def _read_listing_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_listing_snapshot(read_table(spark, data_dir, "raw_listings"))


def _build_wide_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    store = materialize(_read_listing_snapshot(spark, data_dir))
    house_attrs = extract_house_attributes(store)
    return tables.build_wide_post_table(
        store, house_attrs, tables.build_house_table(house_attrs)
    )


def clean_listings(
    spark: SparkSession, data_dir: str, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Clean each posting's latest record: drop incomplete rows, normalize places, parse numbers, fill room counts."""
    return clean_stored_listings(_read_listing_snapshot(spark, data_dir), columns)


def house_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the house dimension: one row per distinct house, with deterministic, consecutive surrogate keys."""
    house = tables.build_house_table(clean_listings(spark, data_dir, HOUSE_ATTRIBUTES))
    return publish_table(house, "house", target or new_output_path(spark, "house"))


def post_wide_table(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the post table with all cleaned columns, the house id and the concatenated description."""
    return publish_table(
        _build_wide_posts(spark, data_dir),
        "post",
        target or new_output_path(spark, "post"),
    )


def post_declared_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the post table with its declared eight-column schema."""
    return tables.conform_to_post_schema(_build_wide_posts(spark, data_dir))


def post_house_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join every post to its house, including posts with a null house attribute."""
    listings = clean_listings(spark, data_dir, ["post_id", *HOUSE_ATTRIBUTES])
    return tables.join_house_ids_null_safe(listings, tables.build_house_table(listings))


def amenity_dimension(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the amenity dimension, and return it with the number of posts that mention each amenity."""
    amenity = publish_table(
        tables.build_amenity_table(spark),
        "amenity",
        target or new_output_path(spark, "amenity"),
    )
    return tables.with_post_counts(
        amenity,
        tables.build_post_amenity_table(
            get_valid_listings(_read_listing_snapshot(spark, data_dir))
        ),
    )


def post_amenity_bridge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the bridge table linking each post to the amenities in its description."""
    bridge = tables.build_post_amenity_table(
        get_valid_listings(_read_listing_snapshot(spark, data_dir))
    )
    return publish_table(
        bridge, "post_amenity", target or new_output_path(spark, "post_amenity")
    )


def house_dimension_append(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append new houses to the loaded house dimension, preserving existing ids."""
    listings = clean_listings(spark, data_dir, HOUSE_ATTRIBUTES)
    loaded_houses = read_table(spark, data_dir, "loaded_houses")
    return incremental.append_houses(
        listings, loaded_houses, target or new_output_path(spark, "houses")
    )


def post_table_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert cleaned posts into the loaded post table, marking each row as inserted, updated or kept."""
    posts, houses = read_loaded_tables(spark, data_dir, "post", "house")
    store = materialize(_read_listing_snapshot(spark, data_dir))
    return incremental.merge_posts(
        store, posts, houses, target or new_output_path(spark, "post")
    )


def post_amenity_retag(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tags to add, keep and remove to sync the loaded posts with the current keywords."""
    return incremental.compute_tag_changes(
        *read_loaded_tables(spark, data_dir, "post", "post_amenity")
    )
