"""Queries for events and for recalls enriched with event attributes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallmill.plans import event_sizes, events, trends
from recallmill.plans.selections import DETAIL_COLUMNS
from recallmill.queries.data import RecallData
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.vocabulary import SIZE_BUCKETS

ROLLED_UP_ATTRIBUTES = (
    "recalling_firm",
    "state",
    "country",
    "voluntary_mandated",
    "classification",
    "reason_category",
    "status",
)


def event_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per size bucket and report the largest event in each."""
    return event_sizes.build_size_histogram(
        RecallData(spark, data_dir).events("num_recalls")
    )


def label_event_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each event with its size bucket and add a callout to the largest."""
    return event_sizes.with_size_labels(
        RecallData(spark, data_dir).events("num_recalls")
    )


def yearly_event_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize event counts, closures and time to close by year and most severe class."""
    date_columns = ("first_recall_initiation_date", "event_termination_date")
    events_df = RecallData(spark, data_dir).events(
        "num_recalls", "classification_primary", *date_columns
    )
    return trends.summarize_events_by_year(events_df)


def cause_surge_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible outbreaks by comparing monthly events per cause with the previous 12 months."""
    measures = ("reason_category_primary", "first_recall_initiation_date")
    return trends.detect_cause_surges(RecallData(spark, data_dir).events(*measures))


def event_attribute_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how often attributes vary within an event, to check if using the first value is safe."""
    recalls = RecallData(spark, data_dir).recalls("event_id", *ROLLED_UP_ATTRIBUTES)
    return events.check_attribute_consistency(recalls, ROLLED_UP_ATTRIBUTES)


def terminated_without_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """List events marked as terminated that have no termination date, with the reason."""
    events_df = RecallData(spark, data_dir).events(
        "num_recalls",
        "recalling_firm",
        "status",
        "all_terminated",
        "event_termination_date",
    )
    return events.explain_missing_termination_dates(events_df)


def recalls_with_event_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each recall with the BI views' calculated fields and its event's measures."""
    data = RecallData(spark, data_dir)
    key_columns = ("record_seq", "recall_number", "event_id")
    recalls = data.recalls(
        *key_columns,
        "status",
        "classification",
        INITIATION_DATE_COLUMN,
        "termination_date"
    )
    event_context = data.events(*event_sizes.EVENT_CONTEXT_ALIASES)
    return event_sizes.with_event_context(
        recalls, event_context, data.cleaned("event_id")
    )


def two_grain_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recall and event measures per cause, each aggregated at its own grain."""
    columns = ("event_id", "reason_category", "classification", "recall_number")
    return event_sizes.count_recalls_and_events_by_cause(
        RecallData(spark, data_dir).recalls(*columns)
    )


def drilldown_by_event_size(
    spark: SparkSession, data_dir: str, buckets: Sequence[str] = SIZE_BUCKETS[-2:]
) -> DataFrame:
    """List recalls whose events are in the given size buckets, by default the two largest."""
    data = RecallData(spark, data_dir)
    recalls = data.recalls("record_seq", "event_id", *DETAIL_COLUMNS)
    sizes = data.events("num_recalls")
    filtered_recalls = event_sizes.filter_recalls_by_size_bucket(
        recalls, sizes, buckets, data.cleaned("event_id")
    )
    return filtered_recalls.select(
        "record_seq", "event_id", "num_recalls", *DETAIL_COLUMNS
    )
