"""Archive stale postings from the listing store and the warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leasemill.operators.membership import split_by_keys
from leasemill.operators.relational import count_rows, union_with_label
from leasemill.schemas import HOUSE_ATTRIBUTES
from leasemill.sources.store import KeyedStore
from leasemill.sources.versions import VersionedFolder, publish_tables, read_published
from leasemill.sources.workspace import materialize, hint_shuffle_hash, scratch_scope

log = logging.getLogger(__name__)

MAX_AGE = timedelta(days=60)

# Key expressions that identify each table's rows in the archive report.
_ROW_KEYS = {
    "store": ("posting_id", "string(NULL)"),
    "house": ("house_id", "string(NULL)"),
    "post": ("post_id", "string(NULL)"),
    "post_amenity": ("post_id", "amenity_id"),
}


def find_stale_postings(raw: DataFrame, max_age: timedelta) -> DataFrame:
    """Return each ``posting_id``, including null, last scraped more than ``max_age`` before the latest record."""
    last_seen = materialize(
        raw.groupBy("posting_id").agg(F.max("scraped_at").alias("last_seen"))
    )
    max_scraped_at = last_seen.agg(F.max("last_seen")).scalar()
    return last_seen.filter(F.col("last_seen") + max_age < max_scraped_at).select(
        "posting_id"
    )


def _row_digest(df: DataFrame) -> Column:
    return F.unhex(F.sha2(F.to_json(F.struct(*df.columns)), 256))


def read_archive(
    archive: VersionedFolder, templates: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Read each table in ``templates``, with its ``row_digest``, across all archive versions (one per run)."""
    versions = list(archive.newest_first())
    tables = {}
    for name, table in templates.items():
        empty_df = table.withColumn("row_digest", _row_digest(table)).filter("false")
        paths = [f"{version.location}/{name}" for version in versions]
        tables[name] = (
            archive.spark.read.schema(empty_df.schema).parquet(*paths)
            if paths
            else empty_df
        )
    return tables


def archive_stale(
    raw: DataFrame,
    store: KeyedStore,
    warehouse_folder: str,
    archive_folder: str,
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Move stale postings, their tags and orphaned houses to the archive, unchanged.

    The archive, warehouse and store are each committed atomically, in that order. A failure between commits
    loses no data, and the next run skips rows that are already archived. The tables are then read back to report
    every row's ``table_name``, ``key_1``, ``key_2`` and ``outcome`` ('kept' or 'archived').
    """
    spark = raw.sparkSession
    archive = VersionedFolder(spark, archive_folder)

    def read_tables() -> dict[str, DataFrame]:
        published = read_published(
            spark, warehouse_folder, "house", "post", "post_amenity"
        )
        return {"store": store.read(), **published}

    with scratch_scope():
        tables, stale_ids = read_tables(), materialize(
            find_stale_postings(raw, max_age)
        )
        retained, to_archive = {}, {}
        for name in ("store", "post", "post_amenity"):
            key = _ROW_KEYS[name][0]
            retained[name], to_archive[name] = split_by_keys(
                tables[name], hint_shuffle_hash(stale_ids.toDF(key))
            )
        referenced_houses = materialize(
            retained["post"].select(*HOUSE_ATTRIBUTES).distinct()
        )
        to_archive["house"], retained["house"] = split_by_keys(
            tables["house"], hint_shuffle_hash(referenced_houses)
        )

        counts = union_with_label(
            {name: count_rows(df) for name, df in to_archive.items()}, "table_name"
        )
        counts_by_table = dict(counts.select("table_name", "n_rows").collect())
        log.info("rows to archive: %s", counts_by_table)
        if any(counts_by_table.values()):
            _append_to_archive(archive, to_archive)
            retained_listings = retained.pop("store")
            publish_tables(
                retained | read_published(spark, warehouse_folder, "amenity"),
                warehouse_folder,
            )
            store.replace(retained_listings)

    tables = read_tables()
    outcomes = {
        "kept": _list_row_keys(tables),
        "archived": _list_row_keys(read_archive(archive, tables)),
    }
    return union_with_label(outcomes, "outcome").select(
        "table_name", "key_1", "key_2", "outcome"
    )


def _append_to_archive(
    archive: VersionedFolder, tables: Mapping[str, DataFrame]
) -> None:
    archived = read_archive(archive, tables)
    new_rows = {}
    for name, table in tables.items():
        hashed = table.withColumn("row_digest", _row_digest(table))
        new_rows[name] = hashed.join(
            archived[name].select("row_digest"), "row_digest", "left_anti"
        )
    with archive.new_version() as version:
        version.write(**new_rows)


def _list_row_keys(tables: Mapping[str, DataFrame]) -> DataFrame:
    keys = {
        name: table.selectExpr(*_ROW_KEYS[name]).toDF("key_1", "key_2")
        for name, table in tables.items()
    }
    return union_with_label(keys, "table_name")
