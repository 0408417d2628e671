"""Schema definitions for the input and warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
TIME = TimestampNTZType()
TEXT_LIST = ArrayType(TEXT)


def build_schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


LISTING_TEXT_FIELDS = (
    "posting_id",
    "title",
    "address",
    "city",
    "district",
    "ward",
    "street",
    "rental_price",
    "room_area",
    "bedrooms",
    "toilets",
    "poster",
    "posting_date",
    "type_of_listing",
    "view_count",
)
LISTING_FIELDS = (*LISTING_TEXT_FIELDS, "description")
_LISTING_TYPES = {**dict.fromkeys(LISTING_TEXT_FIELDS, TEXT), "description": TEXT_LIST}

LISTING_SCHEMA = build_schema(**_LISTING_TYPES)
RAW_LISTING_SCHEMA = build_schema(ingest_seq=LONG, scraped_at=TIME, **_LISTING_TYPES)
SITE_PAGE_SCHEMA = build_schema(
    page_id=LONG, url=TEXT, crawl_no=INT, fetched_at=TIME, http_status=INT, html=TEXT
)

HOUSE_SCHEMA = build_schema(
    house_id=TEXT,
    address=TEXT,
    num_bedrooms=INT,
    num_toilets=INT,
    room_area=INT,
    city=TEXT,
    district=TEXT,
    ward=TEXT,
    street=TEXT,
)
HOUSE_ATTRIBUTES = tuple(HOUSE_SCHEMA.names[1:])
AMENITY_SCHEMA = build_schema(amenity_id=TEXT, amenity_name=TEXT, amenity_category=TEXT)
POST_AMENITY_SCHEMA = build_schema(post_id=TEXT, amenity_id=TEXT, amenity_name=TEXT)


def _build_post_schema(price_type: DataType) -> StructType:
    return build_schema(
        post_id=TEXT,
        views=INT,
        type_listing=TEXT,
        rental_price=price_type,
        title=TEXT,
        poster=TEXT,
        content=TEXT,
        house_id=TEXT,
    )


POST_SCHEMA = _build_post_schema(LONG)

INPUT_SCHEMAS = {
    "raw_listings": RAW_LISTING_SCHEMA,
    "site_pages": SITE_PAGE_SCHEMA,
    "pages": build_schema(page_id=LONG, url=TEXT, html=TEXT),
    "listing_docs": build_schema(line_no=LONG, doc=TEXT),
    "keyword_lexicon": build_schema(category=TEXT, phrases=TEXT_LIST),
    "loaded_houses": HOUSE_SCHEMA,
    "loaded_posts": POST_SCHEMA,
    "loaded_amenities": AMENITY_SCHEMA,
    "loaded_post_amenities": POST_AMENITY_SCHEMA,
}


@dataclass(frozen=True)
class TableSpec:
    """Schema and key constraints for a table whose columns are all NOT NULL.

    ``foreign_keys`` maps a column to the parent table whose key column has the same name.
    """

    schema: StructType
    primary_key: tuple[str, ...]
    foreign_keys: Mapping[str, str] = field(default_factory=dict)


# Parent tables precede their child tables. rental_price is declared as INT, narrower than the LONG from cleaning.
WAREHOUSE_SPECS = {
    "house": TableSpec(HOUSE_SCHEMA, ("house_id",)),
    "amenity": TableSpec(AMENITY_SCHEMA, ("amenity_id",)),
    "post": TableSpec(_build_post_schema(INT), ("post_id",), {"house_id": "house"}),
    "post_amenity": TableSpec(
        POST_AMENITY_SCHEMA,
        ("post_id", "amenity_id"),
        {"post_id": "post", "amenity_id": "amenity"},
    ),
}
