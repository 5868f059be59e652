"""Analyze recall time to termination and compare it across severity classes."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.numbers import percent, round_to_tenth
from recallmill.operators import distributions
from recallmill.operators.shaping import (
    explode_rows,
    fill_missing_groups,
    domain_df,
    single_row_df,
)
from recallmill.vocabulary import AS_OF, SEVERITY_CLASSES, TERMINATED

QUANTILES = {**distributions.QUARTILES, "p95": 0.95}


def days_to_termination() -> Column:
    """Return days from initiation to termination regardless of status, keeping negative values."""
    return F.datediff("termination_date", "recall_initiation_date")


def filter_classified_recalls(recalls: DataFrame) -> DataFrame:
    """Keep recalls classified as Class I, II or III."""
    return recalls.where(F.col("classification").isin(*SEVERITY_CLASSES))


def filter_valid_timelines(recalls: DataFrame) -> DataFrame:
    """Keep recalls with an initiation date that are still open or have a non-negative duration."""
    is_open = F.col("termination_date").isNull() & ~F.col("status").eqNullSafe(
        TERMINATED
    )
    has_initiation_date = F.col("recall_initiation_date").isNotNull()
    return recalls.where(
        F.coalesce(days_to_termination() >= 0, has_initiation_date & is_open)
    )


def _count_durations(recalls: DataFrame) -> DataFrame:
    classified = filter_classified_recalls(recalls)
    return distributions.histogram(
        classified, ["classification"], days_to_termination()
    )


def compute_box_plot_stats(recalls: DataFrame) -> DataFrame:
    """Compute exact box plot statistics of days to termination, one row for every severity class."""
    return compute_box_plot_stats_from_counts(_count_durations(recalls))


def compute_box_plot_stats_from_counts(counts: DataFrame) -> DataFrame:
    """Compute box plot statistics from a ``(classification, value, n)`` duration histogram."""
    box_stats = distributions.box_statistics(counts, ["classification"])
    metrics = {name: F.col(name) for name in ("q1", "median", "q3")}
    metrics["outlier_pct"] = percent(F.col("outlier_count"), F.col("n"))
    rounded = box_stats.withColumns(
        {name: round_to_tenth(value) for name, value in metrics.items()}
    )
    classes = domain_df(counts.sparkSession, "classification", SEVERITY_CLASSES)
    return fill_missing_groups(rounded, classes, ["n", "outlier_count"])


def find_duration_outliers(recalls: DataFrame) -> DataFrame:
    """Return recalls whose duration is strictly outside the IQR fences of their severity class."""
    quartiles = distributions.compute_quartiles(
        _count_durations(recalls), ["classification"]
    )
    fences = distributions.with_fences(quartiles)
    days = F.col("days")
    side = F.when(days < F.col("fence_lo"), "low").when(
        days > F.col("fence_hi"), "high"
    )
    durations = filter_classified_recalls(recalls).select(
        "record_seq",
        "recall_number",
        "classification",
        days_to_termination().alias("days"),
    )
    # The fences are safe to broadcast: there is only one row per severity class.
    return (
        durations.join(F.broadcast(fences), "classification")
        .select(*durations.columns, "fence_lo", "fence_hi", side.alias("side"))
        .where(F.col("side").isNotNull())
    )


def build_duration_histogram(recalls: DataFrame, bin_days: int = 30) -> DataFrame:
    """Count recalls per severity class and duration bin, with each bin's share of the class."""
    days = days_to_termination()
    bin_start = days - F.pmod(days, F.lit(bin_days))
    bins = distributions.histogram(
        filter_classified_recalls(recalls), ["classification"], bin_start
    )
    share = F.col("recalls") / F.sum("recalls").over(
        Window.partitionBy("classification")
    )
    return bins.toDF("classification", "bin_start", "recalls").withColumn(
        "share", share
    )


def compare_class_durations(recalls: DataFrame) -> DataFrame:
    """Run a rank-sum test per class pair to check whether the more severe one terminates faster."""
    pairs = list(combinations(SEVERITY_CLASSES, 2))
    test_results = distributions.rank_sum_test(
        _count_durations(recalls), "classification", pairs
    )
    column_renames = {
        "group_a": "class_a",
        "group_b": "class_b",
        "prob_smaller": "prob_faster",
    }
    all_pairs = explode_rows({"class_a": a, "class_b": b} for a, b in pairs)
    return fill_missing_groups(
        test_results.withColumnsRenamed(column_renames),
        single_row_df(recalls.sparkSession).select(all_pairs),
        ["n_a", "n_b"],
    )


def compute_survival_curve(recalls: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Compute the share of recalls still open by days since initiation, per severity class.

    Recalls open on ``as_of`` are included as right-censored observations. The box plot omits open
    recalls, which tend to be the slow ones.
    """
    observed_days = F.datediff(
        F.least("termination_date", F.lit(as_of)), "recall_initiation_date"
    )
    observations = (
        filter_valid_timelines(filter_classified_recalls(recalls))
        .where(F.col("recall_initiation_date") <= as_of)
        .withColumn("days", observed_days)
    )
    is_terminated = F.col("termination_date") <= as_of
    curve = distributions.survival_curve(
        observations, ["classification"], "days", is_terminated
    )
    return curve.withColumnRenamed("surviving", "open_share")


def estimate_duration_quantiles(
    recalls: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate the quartiles and 95th percentile of days to termination per state and cause."""
    estimates = F.percentile_approx(
        "days", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        recalls.withColumn("days", days_to_termination())
        .groupBy("state", F.col("reason_category").alias("category"))
        .agg(F.count("days").alias("n"), estimates.alias("estimates"))
        .where(F.col("n") > 0)
        .withColumns({name: F.col("estimates")[i] for i, name in enumerate(QUANTILES)})
        .drop("estimates")
    )
