"""Cleaning transformations for stored listings.

Parsing is a narrow transformation with no shuffle; only forward-filling room counts depends on other rows. The
steps are separate so that jobs can skip the forward fill or process only the columns they need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from leasemill.functions.cleaning import (
    fallback_first_segment,
    first_integer,
    scaled_amount,
    strip_terms,
    title_case,
)
from leasemill.functions.columns import any_null
from leasemill.operators.ordering import forward_fill
from leasemill.operators.relational import rename_fields, drop_null_rows, select_fields
from leasemill.operators.upsert import FIRST_SEQ
from leasemill.presets import PLACE_TERMS
from leasemill.schemas import HOUSE_ATTRIBUTES
from leasemill.sources.workspace import materialize, hint_shuffle_hash

REQUIRED_FIELDS = ("district", "ward", "poster")
ROOM_COUNTS = ("num_bedrooms", "num_toilets")
WAREHOUSE_COLUMN_MAPPING = {
    "posting_id": "post_id",
    "bedrooms": "num_bedrooms",
    "toilets": "num_toilets",
    "posting_date": "publish_date",
    "type_of_listing": "type_listing",
    "view_count": "views",
    "description": "content",
}
CLEAN_COLUMNS = (
    "post_id",
    "title",
    "address",
    "street",
    "ward",
    "district",
    "city",
    "rental_price",
    "room_area",
    "num_bedrooms",
    "num_toilets",
    "poster",
    "publish_date",
    "type_listing",
    "views",
    "content",
)
AD_COLUMNS = tuple(name for name in CLEAN_COLUMNS if name not in HOUSE_ATTRIBUTES)


def parse_fields(listings: DataFrame) -> DataFrame:
    """Normalize the street, strip place prefixes, parse numeric fields, and apply the warehouse column names.

    The space after a prefix is preserved, so 'Quận 1' becomes ' 1', matching existing warehouse values.
    Columns missing from ``listings`` are not added.
    """
    street = strip_terms(
        fallback_first_segment("street", "address"), PLACE_TERMS["street"]
    )
    rules = {
        "street": title_case(street),
        "ward": strip_terms("ward", PLACE_TERMS["ward"]),
        "district": strip_terms("district", PLACE_TERMS["district"]),
        "rental_price": scaled_amount("rental_price"),
        **{name: first_integer(name) for name in ("room_area", "bedrooms", "toilets")},
    }
    parsed = listings.withColumns(
        {name: rule for name, rule in rules.items() if name in listings.columns}
    )
    return rename_fields(parsed, WAREHOUSE_COLUMN_MAPPING)


def get_valid_listings(store: DataFrame) -> DataFrame:
    """Return parsed listings with a non-null district, ward and poster. Room counts may still be null."""
    return parse_fields(drop_null_rows(store, REQUIRED_FIELDS))


def fill_room_counts(listings: DataFrame) -> DataFrame:
    """Forward-fill null room counts in store insertion order.

    ``listings`` is scanned more than once, so it should come directly from a materialized table.
    """
    return forward_fill(listings, ROOM_COUNTS, [FIRST_SEQ])


def _select_with_filled_counts(
    listings: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Select ``columns`` with room counts forward-filled.

    The fill processes only three numeric columns, and only listings with a null count are joined to its result.
    """
    has_null = any_null(ROOM_COUNTS)
    fill_values = fill_room_counts(
        listings.select(FIRST_SEQ, *ROOM_COUNTS, has_null.alias("had_gap"))
    ).filter("had_gap")
    filled = (
        listings.filter(has_null)
        .drop(*ROOM_COUNTS)
        .join(hint_shuffle_hash(fill_values), FIRST_SEQ)
    )
    return select_fields(listings.filter(~has_null), columns).union(
        select_fields(filled, columns)
    )


def clean_stored_listings(
    store: DataFrame, columns: Sequence[str] = CLEAN_COLUMNS
) -> DataFrame:
    """Return the given columns of the store's valid listings, parsed and forward-filled."""
    required_cols = list(dict.fromkeys([*columns, *ROOM_COUNTS, FIRST_SEQ]))
    return _select_with_filled_counts(
        materialize(select_fields(get_valid_listings(store), required_cols)), columns
    )


def extract_house_attributes(store: DataFrame) -> DataFrame:
    """Return ``first_seq`` and the cleaned house attributes of each valid listing in a materialized store."""
    return materialize(
        _select_with_filled_counts(
            get_valid_listings(store), [FIRST_SEQ, *HOUSE_ATTRIBUTES]
        )
    )
