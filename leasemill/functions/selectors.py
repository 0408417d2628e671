"""Column expressions that apply a single selector to possibly malformed HTML.

To extract multiple fields, use ``operators.extraction.extract_records``, which parses each page only once.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName
from leasemill.functions.markup import ParsedPage, parse_selector


def extract_all(html: ColumnOrName, path: str) -> Column:
    """Extract all matching text nodes or attribute values in document order. Null HTML returns an empty array."""
    selector = parse_selector(path)
    return F.pandas_udf(
        lambda pages: pages.map(lambda page: ParsedPage(page).select(selector)),
        "array<string>",
    )(html)


def extract_first(html: ColumnOrName, path: str) -> Column:
    """Extract the first matching text node or attribute value, or null if nothing matches."""
    return F.get(extract_all(html, path), 0)
