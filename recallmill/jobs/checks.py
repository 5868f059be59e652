"""Consistency checks that fail a job before it publishes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.operators.shaping import union_all


class ConsistencyCheckError(RuntimeError):
    """A job's outputs are inconsistent with each other or with its input and were not published."""


def check_equal(description: str, expected: int, actual: int) -> None:
    """Raise ``ConsistencyCheckError`` if the expected and actual counts differ."""
    if expected != actual:
        raise ConsistencyCheckError(
            f"Expected {expected} {description}, but found {actual}"
        )


def check_each_key_has_one_row(keys: DataFrame, lookup: DataFrame) -> None:
    """Raise unless every row of ``keys`` matches exactly one ``lookup`` row on the key columns."""
    violations = (
        union_all([keys, lookup.select(*keys.columns, F.lit(1).alias("found"))])
        .groupBy(*keys.columns)
        .agg(
            F.count("found").alias("found"),
            F.bool_or(F.isnull("found")).alias("wanted"),
        )
        .where(F.col("wanted") & (F.col("found") != 1))
    )
    if examples := violations.drop("wanted").take(5):
        raise ConsistencyCheckError(
            f"Keys without exactly one lookup row, among them {examples}"
        )
