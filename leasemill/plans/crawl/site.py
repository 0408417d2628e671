"""Crawl stored HTTP responses: extract links from index pages and parse the linked pages."""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leasemill.operators.extraction import extract_links, extract_records
from leasemill.operators.links import (
    dedup_links,
    filter_domains,
    follow_links,
    with_url_key,
)
from leasemill.operators.upsert import FIRST_SEQ, LAST_SEQ
from leasemill.plans.store.listings import listing_store
from leasemill.presets import RENTAL_SITE, SiteConfig
from leasemill.schemas import LISTING_SCHEMA, LISTING_FIELDS, TEXT, build_schema
from leasemill.session import run_concurrently
from leasemill.sources.store import KeyedStore
from leasemill.sources.workspace import materialize

FETCH_SUCCEEDED = "http_status = 200"


def extract_index_page_number(site: SiteConfig) -> Column:
    """Extract the page number from ``url`` as a string, or null if it is not an exact index page URL."""
    return F.regexp_substr(
        "url", F.lit(rf"(?<=\A{re.escape(site.index_url_prefix)})[1-9][0-9]*\z")
    )


def filter_index_fetches(pages: DataFrame, site: SiteConfig = RENTAL_SITE) -> DataFrame:
    """Return index page fetches, regardless of HTTP status."""
    # The prefix filter is redundant, but can be pushed down to the file scan for data skipping.
    return pages.filter(
        F.col("url").startswith(site.index_url_prefix)
        & extract_index_page_number(site).isNotNull()
    )


def extract_index_links(pages: DataFrame, site: SiteConfig = RENTAL_SITE) -> DataFrame:
    """Extract listing links from successful index page fetches, with the page id, crawl number and fetch time."""
    index_pages = filter_index_fetches(pages, site).filter(FETCH_SUCCEEDED)
    return extract_links(
        index_pages.select("page_id", "crawl_no", "fetched_at", "url", "html"),
        site.link_selector,
    )


def extract_allowed_links(
    pages: DataFrame, site: SiteConfig = RENTAL_SITE
) -> DataFrame:
    """Extract index page links within the site's allowed domains and add ``url_key``."""
    return with_url_key(
        filter_domains(extract_index_links(pages, site), site.allowed_domains),
        "target_url",
    )


def filter_detail_pages(pages: DataFrame, site: SiteConfig = RENTAL_SITE) -> DataFrame:
    """Return successful detail page fetches, whether or not an index page links to them."""
    return pages.filter(FETCH_SUCCEEDED).filter(
        F.col("url").contains(site.detail_url_marker)
    )


def extract_listing_records(
    pages: DataFrame,
    site: SiteConfig = RENTAL_SITE,
    keep: Sequence[str] = ("page_id",),
    fields: Sequence[str] = LISTING_FIELDS,
) -> DataFrame:
    """Return one row per page with the ``keep`` columns and listing ``fields``, even if no selector matches."""
    text_selectors = {
        name: path for name, path in site.text_selectors.items() if name in fields
    }
    list_selectors = {
        name: path for name, path in site.list_selectors.items() if name in fields
    }
    return extract_records(pages.select(*keep, "html"), text_selectors, list_selectors)


def listings_from_pages(
    pages: DataFrame,
    site: SiteConfig = RENTAL_SITE,
    start_page: int = 1,
    end_page: int | None = None,
) -> DataFrame:
    """Extract a record for each successful fetch of a page linked from the given range of index pages.

    ``start_page`` is always included, even if it exceeds ``end_page``. Missing or failed index pages are skipped.
    """
    page_number = extract_index_page_number(site).cast("double")
    in_range = (
        page_number >= start_page
        if end_page is None
        else page_number.between(start_page, max(start_page, end_page))
    )
    links = filter_domains(
        extract_index_links(pages.filter(in_range), site), site.allowed_domains
    )
    return extract_listing_records(
        follow_links(links, pages.filter(FETCH_SUCCEEDED)), site
    )


def crawl_into_store(
    pages: DataFrame,
    store_dir: str,
    site: SiteConfig = RENTAL_SITE,
    start_page: int = 1,
    end_page: int | None = None,
) -> DataFrame:
    """Upsert crawled records into the listing store and return its contents. Later fetches take precedence."""
    store = listing_store(pages.sparkSession, store_dir)
    store.upsert(listings_from_pages(pages, site, start_page, end_page), "page_id")
    return store.read()


class ResumableCrawl:
    """Incremental crawl over batches of pages, where a page may arrive before or after the link to it.

    ``state_dir`` stores the URLs linked so far and the pending records of pages that arrived before their link.
    """

    def __init__(
        self, spark: SparkSession, state_dir: str, site: SiteConfig = RENTAL_SITE
    ):
        url_schema = build_schema(url_key=TEXT)
        self._site = site
        self._linked = KeyedStore(spark, f"{state_dir}/linked", url_schema, ["url_key"])
        self._early = KeyedStore(
            spark,
            f"{state_dir}/early",
            StructType([*url_schema, *LISTING_SCHEMA]),
            ["url_key", "posting_id"],
        )

    def receive(self, pages: DataFrame) -> DataFrame:
        """Process a batch and return its linked records plus any pending records it links to, with ``page_id``.

        Replaying a batch returns at least the same records.
        """
        site = self._site
        fetched = with_url_key(pages.filter(FETCH_SUCCEEDED), "url")
        batch_links = materialize(
            dedup_links(
                filter_domains(extract_index_links(pages, site), site.allowed_domains)
            )
        )
        linked_urls = (
            self._linked.read()
            .select("url_key")
            .union(batch_links)
            .distinct()
            .withColumn("is_linked", F.lit(True))
        )
        records = extract_listing_records(fetched, site, keep=["page_id", "url_key"])
        records = materialize(records.join(materialize(linked_urls), "url_key", "left"))
        # A pending record merges several fetches. Emitting it with the first and last id is equivalent to replaying them all.
        matched_pending = self._early.read().join(batch_links, "url_key", "left_semi")
        matched_pending = materialize(
            matched_pending.withColumn(
                "page_id", F.explode(F.array(FIRST_SEQ, LAST_SEQ))
            )
        )
        upserts = [
            partial(
                self._linked.upsert, batch_links.withColumn("seq", F.lit(0)), "seq"
            ),
            partial(self._early.upsert, records.filter("is_linked IS NULL"), "page_id"),
        ]
        run_concurrently(pages.sparkSession, upserts)
        columns = ["page_id", *LISTING_FIELDS]
        return (
            records.filter("is_linked")
            .select(*columns)
            .union(matched_pending.select(*columns))
        )
