"""Queries for recall resolution times and reporting lags."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.plans import resolution, trends
from recallmill.queries.data import RecallData
from recallmill.schemas import INITIATION_DATE_COLUMN


def resolution_time_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of days to termination per severity class."""
    return resolution.compute_box_plot_stats(
        _load_recalls_with_dates(spark, data_dir, "classification")
    )


def resolution_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of days to termination per severity class, in 30-day bins."""
    return resolution.build_duration_histogram(
        _load_recalls_with_dates(spark, data_dir, "classification")
    )


def resolution_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recalls whose time to termination is unusually long or short for their class."""
    recalls = _load_recalls_with_dates(
        spark, data_dir, "record_seq", "recall_number", "classification"
    )
    return resolution.find_duration_outliers(recalls)


def severity_resolution_rank_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pairwise rank tests of whether recalls in the more severe class terminate faster."""
    return resolution.compare_class_durations(
        _load_recalls_with_dates(spark, data_dir, "classification")
    )


def resolution_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fraction of each class still open by elapsed days, including open recalls."""
    return resolution.compute_survival_curve(
        _load_recalls_with_dates(spark, data_dir, "classification", "status")
    )


def open_recall_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls opened, closed and still open at each month end, per severity class."""
    return trends.compute_monthly_backlog(
        _load_recalls_with_dates(spark, data_dir, "classification", "status")
    )


def approx_resolution_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 95th percentile of days to termination per state and cause."""
    return resolution.estimate_duration_quantiles(
        _load_recalls_with_dates(spark, data_dir, "state", "reason_category")
    )


def reporting_lag_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles of days to classification and public reporting, per year and class."""
    date_columns = (INITIATION_DATE_COLUMN, "center_classification_date", "report_date")
    return trends.compute_reporting_lags(
        RecallData(spark, data_dir).cleaned("classification", *date_columns)
    )


def _load_recalls_with_dates(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    return RecallData(spark, data_dir).cleaned(
        *columns, INITIATION_DATE_COLUMN, "termination_date"
    )
