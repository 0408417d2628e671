"""Transformations that build the four warehouse tables from cleaned listings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.functions.cleaning import join_fragments, strict_integer
from leasemill.functions.columns import ColumnOrName, any_null
from leasemill.functions.text import content_tokens, keywords_in_ngrams
from leasemill.operators.constraints import enforce_not_null
from leasemill.operators.dimensions import (
    attach_dimension_key,
    build_dimension,
    add_surrogate_keys,
)
from leasemill.operators.relational import drop_incomplete, select_fields
from leasemill.operators.tagging import explode_tags, build_keyword_table
from leasemill.operators.upsert import FIRST_SEQ
from leasemill.plans.warehouse.cleaning import AD_COLUMNS, get_valid_listings
from leasemill.presets import AMENITY_KEYWORDS, AMENITY_NAMES, STOP_WORDS
from leasemill.schemas import (
    AMENITY_SCHEMA,
    HOUSE_ATTRIBUTES,
    POST_SCHEMA,
    POST_AMENITY_SCHEMA,
)
from leasemill.sources.workspace import hint_shuffle_hash

HOUSE_ID_PREFIX, FIRST_HOUSE_NUMBER = "H", 100
AMENITY_ID_PREFIX = "AM"
FIRST_AMENITY_NUMBER = 1000
HOUSE_ORDER = (
    "city",
    "district",
    "ward",
    "street",
    "address",
    "num_bedrooms",
    "num_toilets",
    "room_area",
)

Keywords = Mapping[str, Iterable[str]]


def assign_house_ids(houses: DataFrame, start: int = FIRST_HOUSE_NUMBER) -> DataFrame:
    """Assign consecutive surrogate keys to distinct houses, ordered by location so the keys are deterministic."""
    return add_surrogate_keys(houses, HOUSE_ORDER, "house_id", HOUSE_ID_PREFIX, start)


def build_house_table(listings: DataFrame) -> DataFrame:
    """Build the house dimension, with one ``house_id`` per distinct combination of house attributes."""
    return assign_house_ids(build_dimension(listings, HOUSE_ATTRIBUTES))


def build_wide_post_table(
    store: DataFrame, house_attrs: DataFrame, house: DataFrame
) -> DataFrame:
    """Return cleaned listings with ``house_id`` (null if any house attribute is) and concatenated ``content_str``.

    ``house_attrs`` is the result of ``extract_house_attributes(store)``. These narrow rows are joined to the house
    dimension first, so the large text columns are shuffled only once, on a unique key, and are never sorted.
    """
    with_house_id = hint_shuffle_hash(
        attach_dimension_key(house_attrs, hint_shuffle_hash(house), HOUSE_ATTRIBUTES)
    )
    posts = with_house_id.join(
        select_fields(get_valid_listings(store), [FIRST_SEQ, *AD_COLUMNS]), FIRST_SEQ
    )
    return posts.select(
        *HOUSE_ATTRIBUTES,
        *AD_COLUMNS,
        "house_id",
        join_fragments("content").alias("content_str"),
    )


def conform_to_post_schema(wide_post: DataFrame) -> DataFrame:
    """Project the wide table to the declared post schema, with integer views and string content."""
    typed = wide_post.withColumns(
        {"views": strict_integer("views"), "content": F.col("content_str")}
    )
    return select_fields(typed, POST_SCHEMA.names)


def join_house_ids_null_safe(listings: DataFrame, house: DataFrame) -> DataFrame:
    """Look up ``house_id`` with a null-safe join. ``has_null_attribute`` flags posts a regular join would miss."""
    with_house_id = attach_dimension_key(
        listings, house, HOUSE_ATTRIBUTES, null_safe=True
    )
    return with_house_id.select(
        "post_id", "house_id", any_null(HOUSE_ATTRIBUTES).alias("has_null_attribute")
    )


def build_amenity_table(
    spark: SparkSession, keywords: Keywords = AMENITY_KEYWORDS
) -> DataFrame:
    """Build the amenity dimension, with one row per keyword and ids assigned in name order."""
    return build_keyword_table(
        spark, keywords, AMENITY_ID_PREFIX, FIRST_AMENITY_NUMBER
    ).toDF(*AMENITY_SCHEMA.names)


def extract_description_tokens(
    description: ColumnOrName, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Tokenize a description for tagging. Accepts an array of fragments or a single string."""
    return content_tokens(join_fragments(description), stop_words)


def extract_amenities(
    description: ColumnOrName,
    names: Iterable[str] = AMENITY_NAMES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return the keywords found within any trigram of a description after stop word removal."""
    return keywords_in_ngrams(
        extract_description_tokens(description, stop_words), names
    )


def build_post_amenity_table(
    posts: DataFrame,
    keywords: Keywords = AMENITY_KEYWORDS,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Build the bridge table, with one row per post and amenity found in its ``content``.

    Posts with a null id are dropped. Any null in the output fails the job at execution time.
    """
    amenities = extract_amenities(
        "content", [name for names in keywords.values() for name in names], stop_words
    )
    tags = drop_incomplete(explode_tags(posts, ["post_id"], amenities, "amenity_name"))
    bridge = attach_dimension_key(
        tags, build_amenity_table(posts.sparkSession, keywords), ["amenity_name"]
    )
    return enforce_not_null(
        select_fields(bridge, POST_AMENITY_SCHEMA.names), POST_AMENITY_SCHEMA.names
    )


def with_post_counts(amenity: DataFrame, post_amenity: DataFrame) -> DataFrame:
    """Add ``n_posts``, the number of posts tagged with each amenity, to the amenity table."""
    counts = post_amenity.groupBy("amenity_id").agg(F.count("*").alias("n_posts"))
    return amenity.join(counts, "amenity_id", "left").fillna(0, ["n_posts"])


def with_amenity_ids(posts: DataFrame, post_amenity: DataFrame) -> DataFrame:
    """Add each post's ``amenity_ids`` as a sorted, comma-separated string."""
    amenity_ids = F.array_join(F.sort_array(F.collect_set("amenity_id")), ",")
    tags = hint_shuffle_hash(
        post_amenity.groupBy("post_id").agg(amenity_ids.alias("amenity_ids"))
    )
    return (
        posts.join(tags, "post_id", "left")
        .select(*posts.columns, "amenity_ids")
        .fillna("", ["amenity_ids"])
    )
