"""Time series aggregations of recalls and events."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.numbers import percent
from recallmill.operators.distributions import QUARTILES, histogram, compute_quartiles
from recallmill.operators.shaping import (
    explode_rows,
    fill_missing_groups,
    domain_df,
    union_all,
)
from recallmill.plans.resolution import (
    filter_valid_timelines,
    filter_classified_recalls,
)
from recallmill.vocabulary import AS_OF, PULL_YEARS, SEVERITY_CLASSES, class_column


def initiation_year() -> Column:
    """Return the year of the recall initiation date, aliased as ``year``."""
    return F.year("recall_initiation_date").alias("year")


def count_severity_by_year(recalls: DataFrame) -> DataFrame:
    """Count recalls per year, with one column per severity class. Empty years are omitted."""
    class_counts = [
        F.count_if(F.col("classification") == name).alias(class_column(name))
        for name in SEVERITY_CLASSES
    ]
    yearly_counts = (
        filter_classified_recalls(recalls).groupBy(initiation_year()).agg(*class_counts)
    )
    return yearly_counts.where(F.col("year").isNotNull())


def count_numbered_recalls_by_year(recalls: DataFrame) -> DataFrame:
    """Count recalls with a recall number by year and classification, including null groups."""
    grouped = recalls.groupBy(initiation_year(), "classification")
    return grouped.agg(F.count("recall_number").alias("recalls"))


def summarize_events_by_year(events: DataFrame) -> DataFrame:
    """Compute event counts and the exact median days to close by start year and most severe class."""
    duration_days = F.datediff("event_termination_date", "first_recall_initiation_date")
    year = F.year("first_recall_initiation_date").alias("year")
    # The median's aggregation buffer holds one count per distinct duration, not every event.
    return events.groupBy(year, "classification_primary").agg(
        F.count("*").alias("events"),
        F.sum("num_recalls").alias("recalls"),
        F.count("event_termination_date").alias("closed_events"),
        F.median(duration_days).alias("median_days"),
    )


def compare_year_to_date(
    recalls: DataFrame, as_of: date = AS_OF, first_year: int = PULL_YEARS[0]
) -> DataFrame:
    """Compare year-to-date recall counts with the prior year.

    Each year is cut off at the month and day of ``as_of`` so that the partial year is comparable.
    """
    initiation_date = F.col("recall_initiation_date")
    is_within_ytd = (
        F.month(initiation_date) * 100 + F.day(initiation_date)
        <= as_of.month * 100 + as_of.day
    )
    counts = recalls.groupBy(initiation_year()).agg(
        F.count_if(initiation_date <= as_of).alias("full_year"),
        F.count_if(is_within_ytd).alias("to_date"),
    )
    years = domain_df(recalls.sparkSession, "year", range(first_year, as_of.year + 1))
    prior_ytd = F.col("prior_to_date")
    return (
        fill_missing_groups(counts, years, ["full_year", "to_date"])
        .withColumn("prior_to_date", F.lag("to_date").over(Window.orderBy("year")))
        .withColumn("change_pct", percent(F.col("to_date") - prior_ytd, prior_ytd))
        .withColumn("is_partial", F.col("year") == as_of.year)
    )


def compute_monthly_backlog(
    recalls: DataFrame, as_of: date = AS_OF, first_year: int = PULL_YEARS[0]
) -> DataFrame:
    """Count recalls opened, closed and still open per severity class and month through ``as_of``."""
    first_month = F.lit(date(first_year, 1, 1))
    transitions = filter_valid_timelines(filter_classified_recalls(recalls)).select(
        "classification",
        explode_rows(
            {"month_start": F.trunc(date_column, "month"), "opens": is_opening}
            for date_column, is_opening in (
                ("recall_initiation_date", True),
                ("termination_date", False),
            )
        ),
    )
    months = F.explode(
        F.sequence(first_month, F.lit(as_of), F.expr("INTERVAL 1 MONTH"))
    )
    classes = domain_df(recalls.sparkSession, "classification", SEVERITY_CLASSES)
    running_backlog = F.sum(F.col("opened") - F.col("closed")).over(
        Window.partitionBy("classification").orderBy("month_start")
    )
    return (
        union_all([transitions, classes.withColumn("month_start", months)])
        .where(F.col("month_start") <= as_of)
        .groupBy("classification", "month_start")
        .agg(
            F.count_if("opens").alias("opened"),
            F.count_if(~F.col("opens")).alias("closed"),
        )
        .withColumn("open_at_end", running_backlog)
        .where(F.col("month_start") >= first_month)
    )


def compute_reporting_lags(recalls: DataFrame) -> DataFrame:
    """Compute exact quartiles of days to classification and reporting, per year and class.

    Consumers may be unaware of a recall until then. Dates before initiation are excluded from the
    quartiles and counted in ``negative_lags``. Years outside ``PULL_YEARS`` are flagged as likely
    typos.
    """
    lag_rows = explode_rows(
        {
            "milestone": milestone,
            "days": F.datediff(date_column, "recall_initiation_date"),
        }
        for milestone, date_column in (
            ("classified", "center_classification_date"),
            ("reported", "report_date"),
        )
    )
    group_keys = ["year", "classification", "milestone"]
    lags = filter_classified_recalls(recalls).select(
        initiation_year(), "classification", lag_rows
    )
    negative_count = F.when(F.col("value") < 0, F.col("n")).otherwise(0)
    counts = histogram(lags, group_keys, F.col("days")).withColumns(
        {"negative": negative_count, "n": F.col("n") - negative_count}
    )
    is_plausible_year = (
        F.col("year").between(PULL_YEARS[0], PULL_YEARS[-1]).eqNullSafe(True)
    )
    return compute_quartiles(
        counts, group_keys, F.sum("negative").alias("negative_lags")
    ).select(
        *group_keys,
        "n",
        *QUARTILES,
        "negative_lags",
        is_plausible_year.alias("plausible_year")
    )


def detect_cause_surges(
    events: DataFrame,
    as_of: date = AS_OF,
    first_year: int = PULL_YEARS[0],
    z_threshold: int = 3,
) -> DataFrame:
    """Compare monthly event counts per cause with a rolling baseline of the previous 12 months.

    A surge exceeds the baseline mean by more than ``z_threshold`` sample standard deviations. The
    first year is used only as a baseline.
    """
    first_month = F.lit(date(first_year, 1, 1))
    initiation_date = F.col("first_recall_initiation_date")
    counts = (
        events.where(initiation_date.between(first_month, as_of))
        .groupBy(
            "reason_category_primary", F.trunc(initiation_date, "month").alias("month")
        )
        .count()
        .groupBy(F.col("reason_category_primary").alias("category"))
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "count"))).alias(
                "by_month"
            )
        )
    )
    months = F.explode(
        F.sequence(first_month, F.lit(as_of), F.expr("INTERVAL 1 MONTH"))
    )
    filled_counts = counts.withColumn("month_start", months).withColumn(
        "events", F.coalesce(F.col("by_month")[F.col("month_start")], F.lit(0))
    )
    # Over n months, scaled_diff is n * (count - mean) and scaled_var is n * (n - 1) * variance.
    # Both are integers, so the squared form of the threshold comparison is exact.
    n = 12
    count = F.col("events").cast("decimal(13, 0)")
    baseline_window = (
        Window.partitionBy("category").orderBy("month_start").rowsBetween(-n, -1)
    )
    baseline_sum = F.sum(count).over(baseline_window)
    scaled_diff = n * count - baseline_sum
    scaled_var = (
        n * F.sum(count * count).over(baseline_window) - baseline_sum * baseline_sum
    )
    is_surge = (scaled_diff > 0) & (
        (n - 1) * scaled_diff * scaled_diff > z_threshold**2 * n * scaled_var
    )
    return filled_counts.select(
        "category",
        "month_start",
        "events",
        (baseline_sum.cast("double") / n).alias("baseline_mean"),
        F.sqrt(scaled_var.cast("double") / (n * (n - 1))).alias("baseline_sd"),
        is_surge.alias("is_surge"),
    ).where(F.year("month_start") > first_year)
