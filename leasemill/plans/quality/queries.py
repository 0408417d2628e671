"""Entry points for the data quality reports."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from leasemill.plans.quality import audits, constraints, wording
from leasemill.plans.store.listings import build_listing_snapshot
from leasemill.sources.tables import LOADED_TABLES, read_loaded_warehouse, read_table
from leasemill.sources.versions import publish_table
from leasemill.sources.workspace import new_output_path


def _check_loaded(
    spark: SparkSession,
    data_dir: str,
    check: Callable[[constraints.Warehouse], DataFrame],
) -> DataFrame:
    """Run a check on the loaded warehouse and map table names to those used in the data directory."""
    return check(read_loaded_warehouse(spark, data_dir)).replace(
        LOADED_TABLES, subset=["table_name"]
    )


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every column of the loaded warehouse, all of which are declared required."""
    return _check_loaded(spark, data_dir, constraints.null_counts)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate and null primary keys in the loaded warehouse."""
    return _check_loaded(spark, data_dir, constraints.bad_primary_keys)


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys in the loaded warehouse that have no parent row."""
    return _check_loaded(spark, data_dir, constraints.missing_parents)


def raw_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each scraped text field: missing values, cardinality, length and most frequent value."""
    return audits.profile_text_fields(
        read_table(spark, data_dir, "raw_listings", spread=True)
    )


def rejected_listings(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine the postings that cleaning drops, and report their missing fields and last complete scrape."""
    rejected = audits.find_rejected_records(read_table(spark, data_dir, "raw_listings"))
    published = publish_table(
        rejected, "rejected_listings", target or new_output_path(spark, "quarantine")
    )
    return published.select(
        "posting_id", "last_seq", "missing_fields", "last_complete_seq"
    )


def room_fill_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each forward-filled bedroom or toilet count back to its source posting."""
    return audits.trace_fill_sources(
        build_listing_snapshot(read_table(spark, data_dir, "raw_listings"))
    )


def rent_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rents where parsing the fractional part and unit gives a different amount than cleaning does."""
    return audits.compare_rent_parsers(read_table(spark, data_dir, "raw_listings"))


def publish_date_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each record's posting date, whether absolute or relative to the scrape time."""
    return audits.resolve_publish_dates(read_table(spark, data_dir, "raw_listings"))


def tag_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per keyword, where substring tagging and whole-word matching disagree."""
    return audits.compare_tag_rules(
        build_listing_snapshot(read_table(spark, data_dir, "raw_listings"))
    )


def negated_amenity_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """List false-positive tags where the description only says that the amenity is absent."""
    return wording.find_negated_tags(
        build_listing_snapshot(read_table(spark, data_dir, "raw_listings"))
    )


def place_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map place name variants, which duplicate houses and split report groups, to their canonical spelling."""
    return wording.find_place_spelling_variants(
        read_table(spark, data_dir, "raw_listings")
    )
