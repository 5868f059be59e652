"""Column-level profiling for any DataFrame. Each function scans its input once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.literals import quoted
from recallmill.operators.shaping import fill_missing_groups, domain_df


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``(column_name, value, n)`` for each value in the string columns, including null."""
    values = df.unpivot([], list(columns), "column_name", "value")
    return values.groupBy("column_name", "value").agg(F.count("*").alias("n"))


def repeated_key_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count duplicates per column as ``(column_name, n)``.

    The first occurrence of each value is not counted, and nulls compare equal.
    """
    counts = value_counts(df, columns)
    duplicates = counts.groupBy("column_name").agg(F.sum(F.col("n") - 1).alias("n"))
    return fill_missing_groups(
        duplicates, domain_df(df.sparkSession, "column_name", columns), ["n"]
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Profile each column's position, type, row and null counts, total text length and date range."""

    def build_profile_sql(position: int, name: str, dtype: str) -> str:
        date_sql = f"`{name}`" if dtype == "date" else "date(NULL)"
        total_chars_sql = (
            f"coalesce(sum(length(`{name}`)), 0)"
            if dtype == "string"
            else "bigint(NULL)"
        )
        return f"""struct(
            {quoted(name)} AS column_name, {position} AS column_order, {quoted(dtype)} AS data_type,
            count(*) AS row_count, count(*) - count(`{name}`) AS null_count,
            {total_chars_sql} AS total_chars, min({date_sql}) AS min_date, max({date_sql}) AS max_date)"""

    profile_exprs = [
        build_profile_sql(position, *column)
        for position, column in enumerate(df.dtypes, start=1)
    ]
    return df.selectExpr(f"array({', '.join(profile_exprs)}) AS columns").select(
        F.inline("columns")
    )
