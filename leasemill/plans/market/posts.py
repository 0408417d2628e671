"""Deduplicated views of the warehouse tables, shared by the reports.

A load may write duplicate rows. Rows with the same key are identical, so ``distinct`` on the key and the
required columns deduplicates them while still allowing column pruning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DISTRICT_KEYS = ["city", "district"]
HAS_DISTRICT = "city IS NOT NULL AND district IS NOT NULL"
HAS_POST_ID = "post_id IS NOT NULL"


def deduplicate_posts(posts: DataFrame, *columns: str) -> DataFrame:
    """Return ``post_id`` and ``columns`` for each distinct post. Posts with a null id are deduplicated on the full row."""
    with_id = posts.filter(HAS_POST_ID).select("post_id", *columns).distinct()
    without_id = (
        posts.filter("post_id IS NULL")
        .distinct()
        .selectExpr("string(NULL) AS post_id", *columns)
    )
    return with_id.unionByName(without_id)


def deduplicate_houses(houses: DataFrame, *columns: str) -> DataFrame:
    """Return ``house_id`` and ``columns`` for each distinct house."""
    return houses.select("house_id", *columns).distinct()


def deduplicate_tags(post_amenity: DataFrame, column: str = "amenity_id") -> DataFrame:
    """Return the distinct pairs of ``post_id`` and amenity."""
    return post_amenity.select("post_id", column).distinct()


def housed_posts(
    posts: DataFrame,
    houses: DataFrame,
    post_columns: Sequence[str],
    house_columns: Sequence[str],
) -> DataFrame:
    """Inner join deduplicated posts and houses on ``house_id``, keeping both ids and the requested columns."""
    return deduplicate_posts(posts, "house_id", *post_columns).join(
        deduplicate_houses(houses, *house_columns), "house_id"
    )


def compute_rents_per_m2(posts: DataFrame, houses: DataFrame) -> DataFrame:
    """Return ``post_id``, ``city``, ``district`` and ``rent_per_m2`` for posts with an id and a positive rent and area."""
    joined = housed_posts(
        posts, houses, ["rental_price"], [*DISTRICT_KEYS, "room_area"]
    )
    valid_posts = joined.filter(f"{HAS_POST_ID} AND rental_price > 0 AND room_area > 0")
    return valid_posts.select(
        "post_id",
        *DISTRICT_KEYS,
        F.try_divide("rental_price", "room_area").alias("rent_per_m2"),
    )
