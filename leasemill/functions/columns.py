"""Helpers for writing column expressions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

ASCII_WHITESPACE = " \t\n\x0b\f\r"

# JSON options that preserve microseconds, which Spark's default formats truncate.
JSON_TIMESTAMP_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``. An existing ``Column`` is returned unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks for use in SQL."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating it once per row even if referenced repeatedly or inside lambdas."""
    return F.transform(F.array(value), func)[0]


def optimization_barrier(value: Column) -> Column:
    """Wrap ``value`` as a top-level column that is evaluated on the executors at this point in the plan.

    The optimizer inlines a regular expression into every filter on its result, and evaluates it during planning
    if the input is a local relation. Wrapping it in a single-row generator prevents both.
    """
    return F.explode(F.array(value))


def map_lookup(mapping: Mapping[str, object], key: ColumnOrName) -> Column:
    """Look up ``key`` in ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for entry in mapping.items() for part in entry]), key
    )


def trim_ascii(text: ColumnOrName) -> Column:
    """Trim leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(ASCII_WHITESPACE))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return F.expr(
        " OR ".join(f"{quoted(name)} IS NULL" for name in column_names) or "false"
    )
