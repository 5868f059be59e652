"""Streaming jobs that process all available input and then stop.

Rerunning a job with the same ``output_dir`` processes only files added since the last run.
"""

from pyspark.sql import DataFrame, SparkSession

from recallmill.operators.shaping import flatten_document
from recallmill.queries.data import RecallData
from recallmill.sources.scratch import new_scratch_path
from recallmill.streaming.dashboard import LiveDashboard
from recallmill.streaming.events import EventRollup, MegaEventAlerts
from recallmill.streaming.pages import PageCleaner, PullTracker
from recallmill.streaming.updates import StatusCounts, WeeklyUpdates


def stream_landed_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean incoming pages, append their records to the fact table and return that table."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return PageCleaner(data.stream("raw_pages"), data.lookups, output_dir).catch_up()


def stream_pull_completeness(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Match the page stream against the manifest stream and report which pulls are complete."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    pages = data.stream("raw_pages")
    manifests = data.stream("pull_manifests")
    return PullTracker(pages, manifests, output_dir).catch_up()


def stream_event_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update each event's recall count, most severe class, status and dates."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return EventRollup(data.stream("raw_recalls"), data.lookups, output_dir).catch_up()


def stream_mega_event_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit one alert per event when it first exceeds 100 recalls."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return MegaEventAlerts(
        data.stream("raw_recalls"), data.lookups, output_dir
    ).catch_up()


def stream_current_status_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count recalls by status and class, using the latest version of each recall."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return StatusCounts(
        data.stream("recall_updates"), data.lookups, output_dir
    ).catch_up()


def stream_weekly_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count deduplicated updates per event-time week and cause, including late arrivals."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return WeeklyUpdates(
        data.stream("recall_updates"), data.lookups, output_dir
    ).catch_up()


def stream_live_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the update stream to facts, events and the dashboard; return the flattened payload."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    dashboard = LiveDashboard(
        data.raw, data.stream("recall_updates"), data.lookups, output_dir
    )
    return flatten_document(dashboard.catch_up())
