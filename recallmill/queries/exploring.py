"""Queries for dashboard cross-filtering, highlighting and drill-down."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.plans import breakdowns, selections
from recallmill.plans.selections import FILTER_COLUMNS
from recallmill.queries.data import RecallData
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.versions import publish_table
from recallmill.vocabulary import AS_OF, SIZE_BUCKETS

# Default event size filters: no filter, small multi-recall events, and very large events.
BUCKET_CHOICES = ((), SIZE_BUCKETS[1:2], SIZE_BUCKETS[-1:])


def date_range_kpis(
    spark: SparkSession, data_dir: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute the headline KPIs for all time, 2016 to 2019, the last 365 days and year to date."""
    date_ranges = {
        "all": (None, None),
        "absolute": (date(2016, 1, 1), date(2019, 12, 31)),
        "last_365_days": selections.get_trailing_date_range(365, as_of),
        "year_to_date": selections.get_year_to_date_range(as_of),
    }
    recalls = RecallData(spark, data_dir).cleaned(
        "event_id", "classification", INITIATION_DATE_COLUMN
    )
    return selections.compute_kpis_by_date_range(recalls, date_ranges)


def cross_filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the map, cause and trend views for each saved selection."""
    data = RecallData(spark, data_dir)
    recalls = data.recalls("recall_number", *FILTER_COLUMNS)
    return selections.build_filtered_views(recalls, data.table("saved_selections"))


def cross_filter_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all three map measures, and cause and year counts by class, per saved selection."""
    data = RecallData(spark, data_dir)
    recalls = data.recalls("recall_number", "classification", *FILTER_COLUMNS)
    return selections.build_filtered_severity_views(
        recalls, data.table("saved_selections")
    )


def cross_filter_event_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a size histogram per saved selection, counting each event once at its unfiltered size."""
    data = RecallData(spark, data_dir)
    recalls = data.cleaned("event_id", *FILTER_COLUMNS)
    events = data.events("num_recalls")
    return selections.build_filtered_size_histograms(
        recalls, events, data.table("saved_selections")
    )


def detail_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the recalls matching each saved selection, newest first, skipping empty selections."""
    data = RecallData(spark, data_dir)
    recalls = data.recalls("record_seq", *selections.DETAIL_COLUMNS)
    return selections.get_selection_details(recalls, data.table("saved_selections"))


def combined_drilldown(
    spark: SparkSession,
    data_dir: str,
    chosen: DataFrame | None = None,
    bucket_choices: Sequence[Sequence[str]] = BUCKET_CHOICES,
) -> DataFrame:
    """List the recalls matching combined state, cause, date and event size filters, newest first."""
    data = RecallData(spark, data_dir)
    recalls = data.recalls("record_seq", "event_id", *selections.DETAIL_COLUMNS)
    bucket_filters = F.array(
        *(F.lit(list(buckets)).cast("array<string>") for buckets in bucket_choices)
    )
    chosen = data.table("saved_selections") if chosen is None else chosen
    selections_with_buckets = chosen.withColumn("buckets", F.explode(bucket_filters))
    sizes = data.events("num_recalls")
    return selections.get_details_with_event_size(
        recalls, sizes, selections_with_buckets, data.cleaned("event_id")
    )


def highlight_trend(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = ("CA", "TX"),
    categories: Sequence[str] = ("Listeria", "Salmonella"),
) -> DataFrame:
    """Build the unfiltered yearly trend with the selected states and causes highlighted."""
    recalls = RecallData(spark, data_dir).cleaned(*FILTER_COLUMNS)
    return selections.build_highlighted_trend(recalls, states, categories)


def cross_filter_cube(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a cube over state, cause and year that precomputes every single-value filter."""
    recalls = RecallData(spark, data_dir).cleaned(
        "event_id", "classification", *FILTER_COLUMNS
    )
    cube = breakdowns.click_cube(recalls)
    return publish_table(cube, output_dir or new_scratch_path(spark), "cube")
