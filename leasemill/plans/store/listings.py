"""Derive the state of each posting from the scrape log, which has one row per scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leasemill.operators.ordering import (
    SlicedOrder,
    build_batch_predicates,
    group_sum,
    last_before,
    next_row,
    rows_before,
)
from leasemill.operators.upsert import latest_by_key
from leasemill.schemas import LISTING_SCHEMA, LISTING_FIELDS
from leasemill.sources.store import KeyedStore
from leasemill.sources.workspace import materialize

VERSIONED_FIELDS = ("title", "address", "rental_price", "room_area", "type_of_listing")
VISIT_ORDER = ("scraped_at", "ingest_seq")


def listing_store(spark: SparkSession, path: str) -> KeyedStore:
    """Open the store holding the latest record per ``posting_id``. All records with a null id share one row."""
    return KeyedStore(spark, path, LISTING_SCHEMA, ["posting_id"])


def build_listing_snapshot(
    records: DataFrame, seq_column: str = "ingest_seq"
) -> DataFrame:
    """Return what the listing store would contain after upserting ``records``, without writing it."""
    return latest_by_key(
        records.select(*LISTING_FIELDS, seq_column), ["posting_id"], seq_column
    )


def get_latest_postings(raw: DataFrame, *fields: str) -> DataFrame:
    """Return the latest ``fields`` of every posting with a non-null id."""
    scrapes = raw.filter("posting_id IS NOT NULL").select(
        "posting_id", *fields, "ingest_seq"
    )
    return latest_by_key(scrapes, ["posting_id"], "ingest_seq").select(
        "posting_id", *fields
    )


def load_in_batches(raw: DataFrame, store_path: str, n_batches: int) -> DataFrame:
    """Upsert a scrape log in batches, so that a failure loses at most one batch, and return the store's contents."""
    store = listing_store(raw.sparkSession, store_path)
    store.create()
    for batch_predicate in build_batch_predicates(raw, "ingest_seq", n_batches):
        store.upsert(raw.filter(batch_predicate), "ingest_seq")
    return store.read()


def coalesce_listing_fields(raw: DataFrame) -> DataFrame:
    """Return each posting with the latest non-missing value of each field across all scrapes.

    A null, or an empty description, means that extraction failed, and doesn't overwrite an earlier value.
    ``n_recovered`` counts the fields missing from the last scrape and filled from an earlier one.
    """
    presence_conditions = {
        name: f"{name} IS NOT NULL" for name in LISTING_FIELDS[1:]
    } | {"description": "size(description) > 0"}
    seq_exprs = {
        name: f"if({condition}, ingest_seq, NULL)"
        for name, condition in presence_conditions.items()
    }
    latest_values = [
        F.expr(f"max_by({name}, {seq}) AS {name}") for name, seq in seq_exprs.items()
    ]
    n_recovered = F.expr(
        " + ".join(
            f"if(max({seq}) < max(ingest_seq), 1, 0)" for seq in seq_exprs.values()
        )
    )
    return (
        raw.filter("posting_id IS NOT NULL")
        .groupBy("posting_id")
        .agg(*latest_values, n_recovered.alias("n_recovered"))
    )


def build_version_history(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per run of consecutive scrapes with the same ``VERSIONED_FIELDS``.

    Scrapes are ordered by event time, so validity periods account for late-arriving records.
    """
    scrapes = raw.filter("posting_id IS NOT NULL").select(
        "posting_id", *VISIT_ORDER, F.struct(*VERSIONED_FIELDS).alias("seen")
    )
    order = SlicedOrder(scrapes, VISIT_ORDER, ["posting_id"])
    with_previous = order.scan(
        scrapes,
        seen_before=last_before("seen"),
        visit=rows_before(),
        n_visits=group_sum(F.lit(1)),
    )
    version_starts = materialize(
        with_previous.filter("seen IS DISTINCT FROM seen_before").drop("seen_before")
    )
    versions = order.scan(
        version_starts, n_earlier=rows_before(), next=next_row("scraped_at", "visit")
    )
    return versions.selectExpr(
        "posting_id",
        "int(n_earlier + 1) AS version_no",
        "seen.*",
        "scraped_at AS valid_from",
        "next.scraped_at AS valid_to",
        "coalesce(next.visit, n_visits) - visit AS n_scrapes",
    )
