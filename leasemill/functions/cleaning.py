"""Column expressions for cleaning scraped text. They never fail on malformed input, regardless of ANSI mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, as_column, trim_ascii

# Unicode whitespace, non-breaking spaces and the four ASCII separator control characters.
_WHITESPACE_PATTERN = r"(?U)[\s\x1c-\x1f]+"


def fallback_first_segment(
    value: ColumnOrName, source: ColumnOrName, sep: str = ","
) -> Column:
    """Return ``value``, falling back to the part of ``source`` before the first ``sep`` when it is null."""
    return F.coalesce(value, F.substring_index(source, sep, 1))


def strip_terms(text: ColumnOrName, terms: Sequence[str], trim: bool = False) -> Column:
    """Remove all occurrences of each term, in order. Matching is case-sensitive."""
    stripped = as_column(text)
    for term in terms:
        stripped = F.replace(stripped, F.lit(term))
    return F.trim(stripped) if trim else stripped


def first_integer(text: ColumnOrName) -> Column:
    """Extract the first sequence of ASCII digits as an integer, or null if there is none or it overflows 32 bits."""
    return F.regexp_substr(text, F.lit("[0-9]+")).try_cast("int")


def strict_integer(text: ColumnOrName) -> Column:
    """Parse a 32-bit integer, returning null unless the trimmed text is only digits with an optional sign."""
    return F.regexp_substr(trim_ascii(text), F.lit(r"\A[+-]?[0-9]+\z")).try_cast("int")


def scaled_amount(text: ColumnOrName, factor: int = 1_000_000) -> Column:
    """Multiply the first integer by ``factor``. Fractions and units are ignored; use ``stated_rent`` to parse them."""
    return first_integer(text).cast("long") * factor


def title_case(text: ColumnOrName) -> Column:
    """Collapse and trim whitespace, then capitalize each word."""
    return F.initcap(F.trim(F.regexp_replace(text, _WHITESPACE_PATTERN, " ")))


def join_fragments(fragments: ColumnOrName, sep: str = " ") -> Column:
    """Concatenate the non-null fragments with ``sep``. A null or empty array returns ''."""
    return F.concat_ws(sep, fragments)


def format_id(number: ColumnOrName, prefix: str, offset: int = 0) -> Column:
    """Format an ID as ``prefix`` followed by ``number + offset``, without padding."""
    return F.concat(
        F.lit(prefix), (as_column(number).cast("long") + offset).cast("string")
    )
