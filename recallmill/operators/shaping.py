"""Reshape small summaries: fill fixed domains, and build and flatten single-row documents."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, NumericType, StructType


def single_row_df(spark: SparkSession) -> DataFrame:
    """Create a single-row DataFrame with no columns, for selecting literals."""
    return spark.range(1, numPartitions=1).select()


def empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return single_row_df(spark).select(*null_cols).limit(0)


def domain_df(
    spark: SparkSession, output_col: str, values: Iterable[object]
) -> DataFrame:
    """Create a single-column DataFrame of the values that a report must always include."""
    return single_row_df(spark).select(F.explode(F.lit(list(values))).alias(output_col))


def fill_missing_groups(
    summary: DataFrame, full_domain: DataFrame, count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per ``full_domain`` row, filling ``count_cols`` with 0 for missing groups."""
    return full_domain.join(summary, full_domain.columns, "left").fillna(
        0, list(count_cols)
    )


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that expands each input row into the given rows of columns and literals."""
    return F.inline(F.array(*(named_struct(**row) for row in rows)))


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that a later filter does not re-evaluate it.

    Spark would otherwise inline the expression into the predicate and push it down below any
    aggregation meant to reduce the row count first.
    """
    return F.explode(F.array(expr))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null and keeping duplicates."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_summaries(*summaries: DataFrame) -> DataFrame:
    """Merge single-row summaries with different columns into one row."""
    combined = union_all(summaries)
    return combined.agg(
        *(F.first(name, ignorenulls=True).alias(name) for name in combined.columns)
    )


def collect_ordered_list(
    summary: DataFrame, output_col: str, order: Column | str, fields: Sequence[str]
) -> DataFrame:
    """Collect the ``fields`` of a bounded-size summary into one row with an ordered struct array."""
    entries = F.sort_array(
        F.collect_list(F.struct(order, F.struct(*fields).alias("entry")))
    )
    return summary.agg(entries["entry"].alias(output_col))


def flatten_document(document: DataFrame) -> DataFrame:
    """Flatten a nested row into one ``(path, number_value, text_value)`` row per leaf.

    Paths consist of dot-separated field names and 0-based array indices.
    """
    leaves_sql = _leaves_sql("CAST(NULL AS STRING)", "document", document.schema)
    return document.select(F.struct("*").alias("document")).selectExpr(
        f"inline({leaves_sql})"
    )


def _leaves_sql(path: str, value: str, dtype: DataType) -> str:
    """Build SQL for the array of leaves in ``value``; ``path`` and ``value`` are SQL expressions."""
    if isinstance(dtype, StructType):
        field_exprs = (
            _leaves_sql(
                f"concat_ws('.', {path}, '{name}')",
                f"{value}.`{name}`",
                dtype[name].dataType,
            )
            for name in dtype.names
        )
        return f"concat({', '.join(field_exprs)})"
    if isinstance(dtype, ArrayType):
        depth = path.count("concat_ws")
        element = f"entry_{depth}"
        index = f"place_{depth}"
        element_sql = _leaves_sql(
            f"concat_ws('.', {path}, {index})", element, dtype.elementType
        )
        return f"flatten(transform({value}, ({element}, {index}) -> {element_sql}))"
    number, text = (
        (value, "NULL") if isinstance(dtype, NumericType) else ("NULL", value)
    )
    leaf_sql = f"{path} AS path, double({number}) AS number_value, string({text}) AS text_value"
    return f"array(struct({leaf_sql}))"
