"""Audits of the scraped fields and of the cleaning and tagging results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.functions.cleaning import join_fragments, scaled_amount
from leasemill.functions.columns import any_null, bind_once, trim_ascii
from leasemill.functions.text import ALPHANUMERIC_PATTERN, tokenize_words
from leasemill.functions.values import absolute_date, days_ago, stated_rent
from leasemill.operators.ordering import last_before, number_rows, scan_in_order
from leasemill.operators.upsert import FIRST_SEQ, latest_value_aggs
from leasemill.plans.store.listings import get_latest_postings
from leasemill.plans.warehouse.cleaning import (
    REQUIRED_FIELDS,
    ROOM_COUNTS,
    get_valid_listings,
)
from leasemill.plans.warehouse.tables import build_amenity_table, extract_amenities
from leasemill.presets import AMENITY_NAMES
from leasemill.schemas import LISTING_FIELDS, LISTING_TEXT_FIELDS
from leasemill.sources.tables import create_literal_df


def profile_text_fields(
    records: DataFrame, fields: Sequence[str] = LISTING_TEXT_FIELDS
) -> DataFrame:
    """Compute each field's exact null, blank and distinct counts, maximum length and most frequent value.

    All metrics are derived from value counts computed in a single pass.
    """
    counts = (
        records.unpivot([], list(fields), "field", "value")
        .groupBy("field", "value")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = create_literal_df(
        records.sparkSession, [(field, None, 0) for field in fields], counts.schema
    )
    return (
        counts.unionByName(zero_counts)
        .withColumn("is_blank", trim_ascii("value") == "")
        .groupBy("field")
        .agg(
            F.expr("sum(if(value IS NULL, n, 0)) AS n_nulls"),
            F.expr("sum(if(is_blank, n, 0)) AS n_blank"),
            F.expr("count(value) AS n_distinct"),
            F.expr("max(length(value)) AS max_length"),
            F.expr(
                "min_by(value, struct(-n, value)) FILTER (WHERE value IS NOT NULL) AS top_value"
            ),
            F.expr("max(if(value IS NULL, 0, n)) AS top_count"),
        )
    )


def find_rejected_records(raw: DataFrame) -> DataFrame:
    """Return the latest records that cleaning drops, with all listing fields and their ``missing_fields``.

    ``last_complete_seq`` identifies the posting's last scrape that had all required fields, if any.
    """
    is_incomplete = any_null(REQUIRED_FIELDS)
    latest = raw.groupBy("posting_id").agg(
        *latest_value_aggs(LISTING_FIELDS[1:], "ingest_seq"),
        F.max("ingest_seq").alias("last_seq"),
        F.max(F.when(~is_incomplete, F.col("ingest_seq"))).alias("last_complete_seq"),
    )
    missing_fields = F.concat_ws(
        ",", *[F.when(F.isnull(name), name) for name in REQUIRED_FIELDS]
    )
    return latest.filter(is_incomplete).withColumn("missing_fields", missing_fields)


def trace_fill_sources(store: DataFrame) -> DataFrame:
    """Return each forward-filled room count with its source post and the distance to it in rows."""
    numbered = number_rows(
        get_valid_listings(store).select("post_id", FIRST_SEQ, *ROOM_COUNTS),
        [FIRST_SEQ],
        "position",
    )
    fill_sources = {
        f"{name}_donor": last_before(
            F.expr(
                f"if({name} IS NULL, NULL, struct({name} AS value, post_id, position))"
            )
        )
        for name in ROOM_COUNTS
    }
    stack_args = ", ".join(f"'{name}', {name}, {name}_donor" for name in ROOM_COUNTS)
    return (
        scan_in_order(numbered, ["position"], **fill_sources)
        .selectExpr(
            "post_id",
            "position",
            f"stack({len(ROOM_COUNTS)}, {stack_args}) AS (field, stated, donor)",
        )
        .filter("stated IS NULL")
        .selectExpr(
            "post_id",
            "field",
            "donor.value AS filled_value",
            "donor.post_id AS source_post_id",
            "position - donor.position AS distance",
        )
    )


def compare_rent_parsers(raw: DataFrame) -> DataFrame:
    """Compare each posting's rent as parsed by cleaning with the rent stated in the ad, and flag mismatches."""
    parsed = get_latest_postings(raw, "rental_price").select(
        "posting_id",
        F.col("rental_price").alias("price_text"),
        scaled_amount("rental_price").alias("simple_rent"),
        stated_rent("rental_price").alias("stated_rent"),
    )
    return parsed.withColumn(
        "differs", F.expr("simple_rent IS DISTINCT FROM stated_rent")
    )


def resolve_publish_dates(raw: DataFrame) -> DataFrame:
    """Parse each record's ``publish_date`` and classify its text as absolute, relative, missing or invalid."""
    date_text = F.trim("posting_date")
    relative_date = F.date_sub(F.col("scraped_at").cast("date"), days_ago(date_text))
    parsed = raw.withColumns(
        {"absolute": absolute_date(date_text), "relative": relative_date}
    )
    date_kind = (
        F.when(parsed.absolute.isNotNull(), "absolute")
        .when(parsed.relative.isNotNull(), "relative")
        .when(date_text != "", "invalid")
        .otherwise("missing")
    )
    return parsed.select(
        "ingest_seq",
        "posting_id",
        F.coalesce("absolute", "relative").alias("publish_date"),
        date_kind.alias("date_kind"),
    )


def _pad_with_spaces(text: Column) -> Column:
    return F.concat(F.lit(" "), text, F.lit(" "))


def compare_tag_rules(store: DataFrame) -> DataFrame:
    """Count the posts per keyword matched by the tagging rule only, by whole-word matching only, or by both."""
    posts = get_valid_listings(store).filter("post_id IS NOT NULL")
    # Pad both the text and the keyword with spaces so that only whole words match.
    padded_words = F.concat_ws(
        " ",
        F.lit(""),
        tokenize_words(join_fragments("content"), ALPHANUMERIC_PATTERN),
        F.lit(""),
    )
    keywords = F.lit(list(AMENITY_NAMES))
    word_matches = bind_once(
        padded_words,
        lambda text: F.filter(
            keywords, lambda keyword: text.contains(_pad_with_spaces(keyword))
        ),
    )
    matches = posts.select(
        extract_amenities("content").alias("by_rule"), word_matches.alias("by_words")
    )
    exploded = matches.withColumn(
        "amenity_name", F.explode(F.array_union("by_rule", "by_words"))
    )
    is_rule_match, is_word_match = (
        F.array_contains(name, F.col("amenity_name"))
        for name in ("by_rule", "by_words")
    )
    counts = exploded.groupBy("amenity_name").agg(
        F.count_if(is_rule_match & is_word_match).alias("n_both"),
        F.count_if(~is_word_match).alias("n_rule_only"),
        F.count_if(~is_rule_match).alias("n_words_only"),
    )
    return (
        build_amenity_table(store.sparkSession)
        .select("amenity_name")
        .join(counts, "amenity_name", "left")
        .fillna(0)
    )
