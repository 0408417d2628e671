"""Link graph analysis of the stored site: click depth and PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leasemill.functions.urls import url_key
from leasemill.operators.extraction import extract_links
from leasemill.operators.graph import page_rank, shortest_depths
from leasemill.operators.links import with_url_key
from leasemill.plans.crawl.site import FETCH_SUCCEEDED, extract_index_page_number
from leasemill.presets import RENTAL_SITE, SiteConfig
from leasemill.sources.workspace import materialize, materialize_steps

_LINK_SELECTOR = "//a/@href"


def build_link_graph(
    pages: DataFrame, site: SiteConfig = RENTAL_SITE
) -> tuple[DataFrame, DataFrame]:
    """Return fetched pages as nodes (``node``, ``url_key``, ``is_index``) and their distinct edges, without self-loops.

    Pages get integer IDs up front, so graph iterations shuffle integers instead of URLs.
    """
    fetched = pages.filter(FETCH_SUCCEEDED).select(
        url_key("url").alias("source_key"), "url", "html"
    )
    nodes = materialize(
        fetched.groupBy(F.col("source_key").alias("url_key"))
        .agg(F.bool_or(extract_index_page_number(site).isNotNull()).alias("is_index"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    links = with_url_key(extract_links(fetched, _LINK_SELECTOR), "target_url")
    edges = (
        links.join(nodes.selectExpr("url_key", "node AS dst"), "url_key")
        .join(nodes.selectExpr("url_key AS source_key", "node AS src"), "source_key")
        .select("src", "dst")
    )
    return nodes, materialize(edges.filter("src <> dst").distinct())


def compute_page_depths(pages: DataFrame, site: SiteConfig = RENTAL_SITE) -> DataFrame:
    """Compute each page's minimum click depth from an index page; null for unreachable pages."""

    def build_depths() -> DataFrame:
        nodes, edges = build_link_graph(pages, site)
        return nodes.join(
            shortest_depths(edges, nodes.filter("is_index")), "node", "left"
        ).select("url_key", "depth")

    return materialize_steps(pages.sparkSession, build_depths)


def compute_page_scores(
    pages: DataFrame, site: SiteConfig = RENTAL_SITE, iterations: int = 20
) -> DataFrame:
    """Compute each page's PageRank and the number of pages that link to it."""

    def build_scores() -> DataFrame:
        nodes, edges = build_link_graph(pages, site)
        inlinks = edges.groupBy(F.col("dst").alias("node")).agg(
            F.count("*").alias("n_inlinks")
        )
        ranked = page_rank(nodes, edges, iterations).join(inlinks, "node", "left")
        return ranked.selectExpr(
            "url_key", "coalesce(n_inlinks, 0) AS n_inlinks", "score"
        )

    return materialize_steps(pages.sparkSession, build_scores)
