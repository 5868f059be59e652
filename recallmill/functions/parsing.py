"""Strict parsers for string fields from the API. Malformed values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_eight_digits(text: Column) -> Column:
    """Return whether ``text`` is exactly eight ASCII digits."""
    return text.rlike(r"\A[0-9]{8}\z")


def compact_date(text: Column) -> Column:
    """Parse eight ASCII digits as a yyyyMMdd date in the years 1 to 9999; null if invalid."""
    dash = F.lit("-")
    iso_date = F.overlay(F.overlay(text, dash, pos=7, len=0), dash, pos=5, len=0)
    return F.when(text.rlike(r"\A(?!0000)[0-9]{8}\z"), iso_date.try_cast("date"))


def whole_number(text: Column) -> Column:
    """Parse 1 to 18 ASCII digits as a bigint, allowing leading zeros; null if invalid."""
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint"))


def within_years(date_col: Column, years: range) -> Column:
    """Return whether ``date_col`` falls within ``years``; false for a null date."""
    return F.coalesce(F.year(date_col).between(years[0], years[-1]), F.lit(False))
