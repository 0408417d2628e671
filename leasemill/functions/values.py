"""Column expressions for parsing rents, counters and dates in Vietnamese listings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leasemill.functions.columns import ColumnOrName, map_lookup

# VND multiplier for each unit: thousand, million and billion.
RENT_UNITS = {"nghìn": 10**3, "triệu": 10**6, "tỷ": 10**9}

_PER_MONTH_PATTERN = r" *(?:/tháng *)?\z"
_RENT_IN_UNITS_PATTERN = rf"\A *([0-9]{{1,6}}(?:[.,][0-9]{{1,3}})?) *({'|'.join(RENT_UNITS)}){_PER_MONTH_PATTERN}"
_RENT_IN_DONG_PATTERN = rf"\A *(\.*(?:[0-9]\.*){{1,12}}) *đ{_PER_MONTH_PATTERN}"

# "Today", "yesterday" and "N days ago".
_RELATIVE_DAY_OFFSETS = {"Hôm nay": 0, "Hôm qua": 1}
_DAYS_AGO_PATTERN = r"\A[0-9]{1,3}(?= ngày trước\z)"

_DAY_MONTH_YEAR_PATTERN = (
    r"\A(0?[1-9]|[12][0-9]|3[01])/(0?[1-9]|1[0-2])/((?:19|20)[0-9]{2})\z"
)


def stated_rent(text: ColumnOrName) -> Column:
    """The exact rent in dong of texts like '3,5 Triệu/tháng' or '4.500.000 đ'; null for any other text."""
    price = F.lower(text)
    amount = F.translate(
        F.regexp_extract(price, _RENT_IN_UNITS_PATTERN, 1), ",", "."
    ).try_cast("decimal(9,3)")
    scaled_rent = amount * map_lookup(
        RENT_UNITS, F.regexp_extract(price, _RENT_IN_UNITS_PATTERN, 2)
    )
    dong_digits = F.translate(
        F.regexp_extract(price, _RENT_IN_DONG_PATTERN, 1), ".", ""
    )
    return F.when(price.rlike(_RENT_IN_UNITS_PATTERN), scaled_rent.cast("long")).when(
        price.rlike(_RENT_IN_DONG_PATTERN), dong_digits.try_cast("long")
    )


def counter_value(text: ColumnOrName) -> Column:
    """Parse a counter of up to nine digits with optional dot or space separators, such as '1.234'."""
    return F.regexp_substr(F.translate(text, ". ", ""), F.lit(r"\A[0-9]{1,9}\z")).cast(
        "long"
    )


def absolute_date(text: ColumnOrName) -> Column:
    """Parse a day/month/year date from 1900 to 2099, returning null if it is invalid."""
    day, month, year = (
        F.nullif(
            F.regexp_extract(text, _DAY_MONTH_YEAR_PATTERN, group), F.lit("")
        ).cast("int")
        for group in (1, 2, 3)
    )
    date = F.date_add(F.make_date(year, month, F.lit(1)), day - 1)
    return F.when(F.month(date) == month, date)


def days_ago(text: ColumnOrName) -> Column:
    """Parse a relative date into the number of days ago, returning null for any other text."""
    return F.coalesce(
        map_lookup(_RELATIVE_DAY_OFFSETS, text),
        F.regexp_substr(text, F.lit(_DAYS_AGO_PATTERN)).cast("int"),
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds between two TIMESTAMP_NTZ values, rounded down, independent of the session time zone."""
    return F.floor((end - start).cast("decimal(20,6)")).cast("long")
