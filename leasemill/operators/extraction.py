"""Extract records and links from a DataFrame of fetched pages."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from leasemill.functions.columns import optimization_barrier
from leasemill.functions.markup import ParsedPage, parse_selector
from leasemill.functions.urls import resolve_links
from leasemill.schemas import TEXT, TEXT_LIST, build_schema


def extract_records(
    pages: DataFrame,
    first: Mapping[str, str] | None = None,
    every: Mapping[str, str] | None = None,
    html_column: str = "html",
) -> DataFrame:
    """Replace ``html_column`` with one column per selector. Each page is parsed once and produces one row.

    Columns in ``first`` hold the selector's first match or null, and columns in ``every`` hold an array of all matches.
    An unsupported selector raises ``ValueError`` before any page is read. The other columns pass through the
    Python worker with the page, so select only those you need. Streaming DataFrames are supported.
    """
    scalar_selectors = {
        name: parse_selector(path) for name, path in (first or {}).items()
    }
    list_selectors = {
        name: parse_selector(path) for name, path in (every or {}).items()
    }
    selectors = {**scalar_selectors, **list_selectors}
    arrow_types = {
        name: pa.list_(pa.string()) if name in list_selectors else pa.string()
        for name in selectors
    }

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = {name: [] for name in selectors}
            for html in batch.column(html_column):
                page = ParsedPage(html.as_py())
                for name, selector in selectors.items():
                    matches = page.select(selector)
                    values[name].append(
                        matches if name in list_selectors else next(iter(matches), None)
                    )
            records = batch.drop_columns([html_column])
            for name, arrow_type in arrow_types.items():
                records = records.append_column(
                    name, pa.array(values[name], arrow_type)
                )
            yield records

    extracted_schema = build_schema(
        **{name: TEXT_LIST if name in list_selectors else TEXT for name in selectors}
    )
    return pages.mapInArrow(
        extract,
        StructType(
            [*(f for f in pages.schema if f.name != html_column), *extracted_schema]
        ),
    )


def extract_links(pages: DataFrame, path: str) -> DataFrame:
    """Return one row per match of the selector ``path``. ``pages`` must have ``url`` and ``html`` columns.

    ``html`` is replaced by the match's zero-based ``pos``, its raw ``href``, and the absolute ``target_url``.
    """
    links = extract_records(pages, every={"_hrefs": path}).selectExpr(
        "*", "posexplode(_hrefs) AS (pos, href)"
    )
    return links.drop("_hrefs").withColumn(
        "target_url", optimization_barrier(resolve_links("url", "href"))
    )
