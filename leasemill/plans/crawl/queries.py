"""Entry points for jobs that process stored web pages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from leasemill.operators.extraction import extract_records
from leasemill.plans.crawl import link_graph
from leasemill.plans.crawl.site import (
    crawl_into_store,
    filter_detail_pages,
    extract_index_links,
    extract_listing_records,
)
from leasemill.presets import CRAWLER_AGENT, RENTAL_SITE, ROBOTS_FILES, SiteConfig
from leasemill.sources.tables import read_table
from leasemill.sources.versions import publish_table
from leasemill.sources.workspace import new_output_path

ARTICLE_FIELDS = {
    "lang": "/html/@lang",
    "title": "/html/head/title/text()",
    "headline": "//article/h1/text()",
    "ad_text": "//div[@class='ad']/text()",
}
ARTICLE_LISTS = {
    "nav_labels": "//nav/ul/li/a/text()",
    "nav_hrefs": "//nav/ul/li/a/@href",
}


def _read_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_pages", spread=True)


def crawl_to_listing_store(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    site: SiteConfig = RENTAL_SITE,
    start_page: int = 1,
    end_page: int | None = None,
) -> DataFrame:
    """Crawl the stored site from its index pages and store the latest record for each posting."""
    store_path = target or new_output_path(spark, "listing_store")
    return crawl_into_store(
        _read_site_pages(spark, data_dir), store_path, site, start_page, end_page
    )


def detail_page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing fields from every fetched detail page."""
    return extract_listing_records(
        filter_detail_pages(_read_site_pages(spark, data_dir))
    )


def page_fields_by_selector(
    spark: SparkSession,
    data_dir: str,
    first: Mapping[str, str] = ARTICLE_FIELDS,
    every: Mapping[str, str] = ARTICLE_LISTS,
) -> DataFrame:
    """Extract custom fields from web pages: the first match for selectors in ``first``, all matches for ``every``."""
    return extract_records(
        read_table(spark, data_dir, "pages", spread=True).select("page_id", "html"),
        first,
        every,
    )


def index_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the listing links from every index page, as raw hrefs and as absolute URLs."""
    return extract_index_links(_read_site_pages(spark, data_dir)).select(
        "page_id", "pos", "href", "target_url"
    )


def page_link_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored page's click depth from the index pages."""
    return link_graph.compute_page_depths(_read_site_pages(spark, data_dir))


def page_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the stored pages by PageRank to determine recrawl priority."""
    return link_graph.compute_page_scores(_read_site_pages(spark, data_dir))
