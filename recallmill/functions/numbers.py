"""Percentages, totals and the two rounding methods used for published figures."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio as an unrounded percentage, or null if ``denominator`` is zero."""
    return F.try_divide(numerator, denominator) * 100


def round_to_tenth(value: Column) -> Column:
    """Round the exact binary value to one decimal, ties to even, as Python's ``round`` does.

    Spark's ``round`` and ``bround`` use the shortest decimal representation of a double instead, so
    they treat 0.15 (actually 0.1499...) as a tie.
    """
    return F.call_function("format_number", value, F.lit("0.0")).cast("double")


def round_scaled_to_tenth(value: Column) -> Column:
    """Round to one decimal via ``value * 10``, ties to even, as NumPy's ``round`` does."""
    return F.rint(value * 10) / 10


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
