"""Incremental warehouse updates that keep existing ids stable for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.operators.dimensions import build_dimension
from leasemill.operators.relational import join_null_safe
from leasemill.operators.tagging import explode_tags
from leasemill.operators.upsert import merge_tables
from leasemill.plans.warehouse import tables
from leasemill.plans.warehouse.cleaning import extract_house_attributes
from leasemill.schemas import HOUSE_ATTRIBUTES, POST_SCHEMA
from leasemill.sources.tables import create_tables
from leasemill.sources.versions import publish_if_missing, publish_tables
from leasemill.sources.workspace import materialize

_NUMBERED_HOUSE_ID = rf"(?<=\A{tables.HOUSE_ID_PREFIX})[0-9]{{1,18}}\z"
_TAG_ACTIONS = {"inserted": "add", "updated": "keep", "kept": "remove"}


def find_new_houses(listings: DataFrame, existing_houses: DataFrame) -> DataFrame:
    """Return the houses in ``listings`` missing from ``existing_houses``, with ids starting after its maximum."""
    max_id = existing_houses.agg(
        F.max(F.regexp_substr("house_id", F.lit(_NUMBERED_HOUSE_ID)).cast("long"))
    ).first()[0]
    incoming, existing = (
        build_dimension(table, HOUSE_ATTRIBUTES)
        for table in (listings, existing_houses)
    )
    new_houses = join_null_safe(incoming, existing, HOUSE_ATTRIBUTES, "left_anti")
    return tables.assign_house_ids(
        new_houses, tables.FIRST_HOUSE_NUMBER if max_id is None else max_id + 1
    )


def append_houses(
    listings: DataFrame, loaded_houses: DataFrame, folder: str
) -> DataFrame:
    """Append the loaded houses, then the new ones, to the ``house`` table in ``folder``, and return it.

    ``is_new`` flags houses that did not come from ``loaded_houses``. Both steps insert only missing rows, so
    the operation is idempotent and a rerun completes an interrupted load.
    """
    spark = listings.sparkSession
    existing = loaded_houses.distinct().withColumn("is_new", F.lit(False))
    path = create_tables(spark, {"house": existing.schema}, folder)["house"]
    reader = spark.read.schema(existing.schema)
    existing.join(reader.parquet(path), "house_id", "left_anti").write.mode(
        "append"
    ).parquet(path)
    find_new_houses(listings, reader.parquet(path)).withColumn(
        "is_new", F.lit(True)
    ).write.mode("append").parquet(path)
    return reader.parquet(path)


def merge_posts(
    store: DataFrame, loaded_posts: DataFrame, loaded_houses: DataFrame, folder: str
) -> DataFrame:
    """Upsert a materialized store into the tables in ``folder`` and return the posts.

    The first run initializes the tables from the loaded ones. The new version also includes the extended ``house``
    table and a ``quarantine`` table of posts with a null id. If a house has several ids, listings use the lowest.
    """
    existing = publish_if_missing(
        {"house": loaded_houses.distinct(), "post": loaded_posts}, folder
    )
    target = existing["post"].select(*POST_SCHEMA.names)
    house_attrs = extract_house_attributes(store)
    house = existing["house"].unionByName(
        find_new_houses(house_attrs, existing["house"])
    )
    min_ids = house.groupBy(*HOUSE_ATTRIBUTES).agg(F.min("house_id").alias("house_id"))
    source = materialize(
        tables.conform_to_post_schema(
            tables.build_wide_post_table(store, house_attrs, materialize(min_ids))
        )
    )
    merged = merge_tables(target, source, ["post_id"]).filter("post_id IS NOT NULL")
    # The first merge quarantines loaded posts with a null id; later merges carry the quarantine forward.
    quarantined = (
        existing.get("quarantine", target)
        .unionByName(source)
        .filter("post_id IS NULL")
        .distinct()
    )
    return publish_tables(
        {"house": house, "post": merged, "quarantine": quarantined}, folder
    )["post"]


def compute_tag_changes(posts: DataFrame, post_amenity: DataFrame) -> DataFrame:
    """Diff the loaded tags against those from the current keywords, labelling each 'add', 'keep' or 'remove'."""
    posts_with_id = posts.filter("post_id IS NOT NULL")
    expected_tags = explode_tags(
        posts_with_id, ["post_id"], tables.extract_amenities("content"), "amenity_name"
    )
    diff = merge_tables(
        post_amenity.select(*expected_tags.columns),
        expected_tags,
        expected_tags.columns,
    )
    return diff.replace(_TAG_ACTIONS, subset=["action"])
