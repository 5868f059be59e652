"""Mergeable, fixed-size sketches of string columns for distinct counts and frequent values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 2**14 registers give a standard error of about 0.8%.
DISTINCT_PRECISION = 14

# The count error of a frequent-items sketch is at most this factor * rows / counters.
FREQUENT_ERROR_FACTOR = 3.5

# Per-task sketches are merged in this many groups first, so no single task merges them all.
MERGE_GROUPS = 256


def _merge_group() -> Column:
    return (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group")


def build_distinct_sketches(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Build a HyperLogLog ``sketch`` and non-null count (``filled``) per group and column."""

    def build_sketch_agg(name: str) -> Column:
        # Hash the values first because the sketch ignores empty strings.
        value_hash = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        sketch = F.hll_sketch_agg(value_hash, DISTINCT_PRECISION)
        return F.struct(F.count(name).alias("filled"), sketch.alias("sketch")).alias(
            name
        )

    wide_df = df.groupBy(*keys, _merge_group()).agg(*map(build_sketch_agg, columns))
    long_df = wide_df.unpivot(list(keys), list(columns), "column_name", "part")
    return _merge_sketches(long_df.select(*keys, "column_name", "part.*"), keys)


def estimate_distinct_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge the output of ``build_distinct_sketches`` by ``keys`` and estimate distinct counts."""
    merged = _merge_sketches(sketches, keys)
    return merged.withColumn("approx_distinct", F.hll_sketch_estimate("sketch")).drop(
        "sketch"
    )


def _merge_sketches(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    grouped = sketches.groupBy(*keys, "column_name")
    return grouped.agg(
        F.sum("filled").alias("filled"), F.hll_union_agg("sketch").alias("sketch")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_share: float, tolerance: float
) -> DataFrame:
    """Find each column's non-null values that occur in at least ``min_share`` of rows, in one pass.

    The count error is at most ``tolerance`` times the row count. There are no false negatives, and
    any false positive has a share within ``tolerance`` of ``min_share``.
    """
    # Use half of the tolerance for sketch error and half to lower the frequency threshold.
    num_counters = F.lit(math.ceil(FREQUENT_ERROR_FACTOR / (tolerance / 2)))
    max_items = F.lit(math.ceil(1 / (min_share - tolerance)) + 1)
    sketch = F.call_function("approx_top_k_accumulate", F.col("value"), num_counters)
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), num_counters)
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), max_items)
    return (
        df.select(*columns, _merge_group())
        .unpivot("merge_group", list(columns), "column_name", "value")
        .groupBy("column_name", "merge_group")
        .agg(sketch.alias("sketch"), F.count("*").alias("rows"))
        .groupBy("column_name")
        .agg(merged.alias("sketch"), F.sum("rows").alias("rows"))
        .select("column_name", "rows", F.inline(top_items))
        .where(F.col("item").isNotNull())
        .where(F.col("count") >= (min_share - tolerance / 2) * F.col("rows"))
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("approx_rows"),
        )
    )
