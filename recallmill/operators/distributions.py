"""Exact order statistics for integer values with a limited range, such as days.

Statistics are computed from a histogram ``(keys..., value, n)``. Its size scales with the number
of distinct values rather than the row count, so each group fits in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.numbers import total
from recallmill.operators.shaping import explode_rows

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5


def histogram(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Count the occurrences of each non-null ``value`` per group."""
    values = df.select(*keys, value.alias("value"))
    # Filter out nulls by their zero count so Spark does not re-evaluate the value in the filter.
    counts = values.groupBy(*keys, "value").agg(F.count("value").alias("n"))
    return counts.where(F.col("n") > 0)


def _quartile_list() -> Column:
    return F.percentile("value", list(QUARTILES.values()), F.col("n"))


def _named_quartiles(df: DataFrame) -> DataFrame:
    quartile_cols = {
        name: F.col("quartiles")[index] for index, name in enumerate(QUARTILES)
    }
    return df.withColumns(quartile_cols).drop("quartiles")


def compute_quartiles(
    counts: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Compute ``n``, ``extra_aggs``, ``q1``, ``median`` and ``q3`` per group.

    Quartiles are linearly interpolated.
    """
    aggs = [F.sum("n").alias("n"), *extra_aggs, _quartile_list().alias("quartiles")]
    return _named_quartiles(counts.groupBy(*keys).agg(*aggs))


def with_fences(df: DataFrame) -> DataFrame:
    """Add the Tukey outlier fences ``fence_lo`` and ``fence_hi``, based on ``q1`` and ``q3``."""
    q1, q3 = F.col("q1"), F.col("q3")
    margin = FENCE_FACTOR * (q3 - q1)
    return df.withColumns({"fence_lo": q1 - margin, "fence_hi": q3 + margin})


def box_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute unrounded box plot statistics per group.

    Whiskers are the most extreme observed values within the fences, inclusive.
    """
    group_quartiles = _quartile_list().over(Window.partitionBy(*keys))
    counts_with_fences = with_fences(
        _named_quartiles(counts.withColumn("quartiles", group_quartiles))
    )
    value = F.col("value").cast("double")
    within_fences = value.between(F.col("fence_lo"), F.col("fence_hi"))
    return counts_with_fences.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *(F.max(name).alias(name) for name in QUARTILES),
        F.min(F.when(within_fences, value)).alias("whisker_lo"),
        F.max(F.when(within_fences, value)).alias("whisker_hi"),
        F.max(value).alias("true_max"),
        total(F.when(~within_fences, F.col("n"))).alias("outlier_count"),
    )


def rank_sum_test(
    counts: DataFrame, key: str, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Run the tie-corrected Mann-Whitney U test for each pair of groups that has any values.

    ``prob_smaller`` is the probability that a value from ``group_a`` is less than one from
    ``group_b``, with ties counted as half. It uses cumulative counts to avoid pairwise comparisons.
    """

    def count_for_group(group_col: str) -> Column:
        return F.when(F.col(key) == F.col(group_col), F.col("n"))

    pair_counts = (
        counts.select("*", explode_rows({"group_a": a, "group_b": b} for a, b in pairs))
        .where(F.col(key).isin(F.col("group_a"), F.col("group_b")))
        .groupBy("group_a", "group_b", "value")
        .agg(
            total(count_for_group("group_a")).alias("a"),
            total(count_for_group("group_b")).alias("b"),
        )
    )
    # Use doubles because products of counts can overflow 64-bit integers.
    a = F.col("a").cast("double")
    b = F.col("b").cast("double")
    a_below = (
        F.sum(a).over(Window.partitionBy("group_a", "group_b").orderBy("value")) - a / 2
    )
    pair_stats = (
        pair_counts.withColumn("wins", a_below * b)
        .groupBy("group_a", "group_b")
        .agg(
            F.sum("a").alias("n_a"),
            F.sum("b").alias("n_b"),
            F.sum("wins").alias("u"),
            F.sum((a + b) ** 3 - (a + b)).alias("ties"),
            F.count("*").alias("distinct_values"),
        )
    )
    num_comparisons = F.col("n_a").cast("double") * F.col("n_b")
    n = (F.col("n_a") + F.col("n_b")).cast("double")
    variance = num_comparisons / 12 * (n + 1 - F.try_divide(F.col("ties"), n * (n - 1)))
    z = F.try_divide(F.col("u") - num_comparisons / 2, F.sqrt(variance))
    return pair_stats.select(
        "group_a",
        "group_b",
        "n_a",
        "n_b",
        F.try_divide(F.col("u"), num_comparisons).alias("prob_smaller"),
        F.when(F.col("distinct_values") > 1, z).alias("z"),
    )


def survival_curve(
    df: DataFrame, keys: Sequence[str], time_col: str, is_event: Column
) -> DataFrame:
    """Compute the Kaplan-Meier estimate per group at each observed event time.

    Rows that do not satisfy ``is_event`` are right-censored at ``time_col`` and count as at risk
    until then.
    """
    exit_counts = df.groupBy(*keys, time_col).agg(
        F.count("*").alias("leaving"), F.count_if(is_event).alias("ended")
    )
    window = Window.partitionBy(*keys)
    survival_prob = F.product(1 - F.col("ended") / F.col("at_risk")).over(
        window.orderBy(time_col)
    )
    return (
        exit_counts.withColumn(
            "at_risk", F.sum("leaving").over(window.orderBy(F.desc(time_col)))
        )
        .where(F.col("ended") > 0)
        .select(*keys, time_col, "at_risk", "ended", survival_prob.alias("surviving"))
    )
