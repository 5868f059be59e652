"""Cross-filtering of the dashboard views by state, cause and date range.

A selection has a ``selection_id``, lists of ``states`` and ``categories``, and an inclusive range
from ``date_from`` to ``date_to``. A null or empty list, or a null bound, applies no filter.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import case_when, is_class_i
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import number_rows
from recallmill.operators.shaping import (
    explode_rows,
    fill_missing_groups,
    domain_df,
    named_struct,
    single_row_df,
)
from recallmill.plans.breakdowns import RECALL_COUNT, map_measures, severity_cells
from recallmill.plans.event_sizes import with_size_labels, build_size_histogram
from recallmill.plans.trends import initiation_year
from recallmill.schemas import INITIATION_DATE_COLUMN, INPUT_SCHEMAS
from recallmill.sources.scratch import materialize

DateRange = tuple[date | None, date | None]

DETAIL_COLUMNS = (
    "recall_number",
    "recalling_firm",
    "state",
    "classification",
    "reason_category",
    "product_description",
    "recall_initiation_date",
    "status",
)

# Maps each list field of a selection to the recall column it filters.
SELECTION_FIELD_TO_COLUMN = {"states": "state", "categories": "reason_category"}
ANY_VALUE = "*"

# Selections filter only on these columns, so views can apply them to pre-aggregated counts.
FILTER_COLUMNS = (*SELECTION_FIELD_TO_COLUMN.values(), INITIATION_DATE_COLUMN)
VIEW_KEY = ("selection_id", "view_name", "label")


def initiated_between(start_date: Column, end_date: Column) -> Column:
    """Check that the initiation date is within the bounds; a null date fails any non-null bound."""
    initiation_date = F.col("recall_initiation_date")
    return (start_date.isNull() | (initiation_date >= start_date)) & (
        end_date.isNull() | (initiation_date <= end_date)
    )


def _is_filter_active(field: str) -> Column:
    return F.coalesce(F.array_size(field) > 0, F.lit(False))


def _exact_match_key(value: Column) -> Column:
    """Build the join key for a specific value, prefixed to avoid colliding with ``ANY_VALUE``."""
    return F.concat(F.lit("="), value)


def select_recalls(recalls: DataFrame, selections: DataFrame) -> DataFrame:
    """Return one row per recall and matching selection, with the selection's non-filter columns.

    Each selection is exploded to one join key per selected value, or to the wildcard if unfiltered.
    Each recall is exploded to its own value and the wildcard. This allows an equi-join whose cost
    scales with the number of matches rather than the number of selections.
    """
    for field, column in SELECTION_FIELD_TO_COLUMN.items():
        exact_keys = F.array_distinct(F.transform(field, _exact_match_key))
        selection_keys = F.when(_is_filter_active(field), exact_keys).otherwise(
            F.lit([ANY_VALUE])
        )
        recall_keys = F.array(_exact_match_key(F.col(column)), F.lit(ANY_VALUE))
        selections = selections.withColumn(field, F.explode(selection_keys))
        recalls = recalls.withColumn(field, F.explode(recall_keys))
    return (
        lookup_join(recalls, selections, list(SELECTION_FIELD_TO_COLUMN), "inner")
        .where(initiated_between(F.col("date_from"), F.col("date_to")))
        .drop(*SELECTION_FIELD_TO_COLUMN, "date_from", "date_to")
    )


def build_filtered_views(recalls: DataFrame, selections: DataFrame) -> DataFrame:
    """Build the map, cause and trend views per selection. Each view ignores its own list filter."""
    counts = recalls.groupBy(*FILTER_COLUMNS).agg(
        F.count("recall_number").alias("recalls")
    )
    return (
        _expand_to_views(counts, selections)
        .groupBy(*VIEW_KEY)
        .agg(F.sum("recalls").alias("recalls"))
    )


def build_filtered_severity_views(
    recalls: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build the filtered views with a ``series`` per measure for the map and per class elsewhere."""
    counts = severity_cells(recalls, *FILTER_COLUMNS, "classification")
    is_map = F.col("view_name") == "map"
    measures = F.col("measures")
    class_series = F.array(
        named_struct(key=F.col("class"), value=measures[RECALL_COUNT])
    )
    series = F.inline(F.when(is_map, F.map_entries(measures)).otherwise(class_series))
    return (
        _expand_to_views(counts, selections)
        .groupBy(*VIEW_KEY, F.when(~is_map, F.col("classification")).alias("class"))
        .agg(map_measures())
        .select(*VIEW_KEY, series.alias("series", "value"))
    )


def _expand_to_views(counts: DataFrame, selections: DataFrame) -> DataFrame:
    """Join pre-aggregated counts to each matching selection and view, adding the view's ``label``."""
    states = F.col("states")
    categories = F.col("categories")
    views = explode_rows(
        [
            {"view_name": "map", "states": None, "categories": categories},
            {"view_name": "reason", "states": states, "categories": None},
            {"view_name": "trend", "states": states, "categories": categories},
        ]
    )
    view = F.col("view_name")
    label = case_when(
        [(view == "map", F.col("state")), (view == "reason", F.col("reason_category"))],
        initiation_year().cast("string"),
    )
    matched = select_recalls(
        counts, selections.select("selection_id", "date_from", "date_to", views)
    )
    return matched.withColumn("label", label).dropna(subset="label")


def build_filtered_size_histograms(
    recalls: DataFrame, events: DataFrame, selections: DataFrame
) -> DataFrame:
    """Build a histogram per selection of the unfiltered sizes of events with a matching recall."""
    selected_events = (
        select_recalls(recalls, selections)
        .select("selection_id", "event_id")
        .distinct()
    )
    event_sizes = selected_events.join(
        events.select("event_id", "num_recalls"), "event_id"
    )
    histograms = build_size_histogram(event_sizes, selections.select("selection_id"))
    return histograms.withColumnRenamed("count", "events")


def get_selection_details(recalls: DataFrame, selections: DataFrame) -> DataFrame:
    """Return the recalls matching each selection, numbered newest first.

    Selections with neither a state nor a category filter return no rows.
    """
    active_selections = selections.where(
        _is_filter_active("states") | _is_filter_active("categories")
    )
    details = select_recalls(recalls, active_selections).select(
        "selection_id", "record_seq", *DETAIL_COLUMNS
    )
    ranked = _number_newest_first(details, "selection_id")
    return ranked.select("selection_id", "record_seq", "ordinal", *DETAIL_COLUMNS)


def get_details_with_event_size(
    recalls: DataFrame,
    events: DataFrame,
    selections: DataFrame,
    event_ids: DataFrame | None = None,
) -> DataFrame:
    """Return details as in ``get_selection_details``, also filtering on event size ``buckets``.

    Each recall includes its event's size and callout, which filters do not affect. ``bucket_choice``
    labels the bucket list, or is ``none`` if it is empty. See ``event_sizes`` for ``event_ids``.
    """
    has_size_filter = _is_filter_active("buckets")
    bucket_choice = (
        F.when(has_size_filter, F.array_join("buckets", ", "))
        .otherwise("none")
        .alias("bucket_choice")
    )
    active_selections = selections.where(
        _is_filter_active("states") | _is_filter_active("categories") | has_size_filter
    )
    recalls_with_size = lookup_join(
        recalls, with_size_labels(materialize(events)), ["event_id"], "left", event_ids
    )
    output_columns = [*DETAIL_COLUMNS, "event_id", "num_recalls", "callout"]
    # Materialize so that sampling the sort order does not recompute the joins.
    details = materialize(
        select_recalls(recalls_with_size, active_selections)
        .where(~has_size_filter | F.array_contains("buckets", F.col("bucket")))
        .select("selection_id", bucket_choice, "record_seq", *output_columns)
    )
    ranked = _number_newest_first(details, "selection_id", "bucket_choice")
    return ranked.select(
        "selection_id", "bucket_choice", "record_seq", "ordinal", *output_columns
    )


def create_selection(
    spark: SparkSession,
    states: Sequence[str],
    categories: Sequence[str],
    date_range: DateRange,
) -> DataFrame:
    """Create an ad hoc selection as a single-row DataFrame."""
    schema = INPUT_SCHEMAS["saved_selections"]
    field_values = zip(
        schema, [0, list(states), list(categories), *date_range], strict=True
    )
    return single_row_df(spark).select(
        *(
            F.lit(value).cast(field.dataType).alias(field.name)
            for field, value in field_values
        )
    )


def _number_newest_first(df: DataFrame, *partition_keys: str) -> DataFrame:
    order_by = [
        F.desc_nulls_last(INITIATION_DATE_COLUMN),
        F.asc_nulls_last("recall_number"),
        "record_seq",
    ]
    return number_rows(df, partition_keys, order_by, "ordinal")


def build_highlighted_trend(
    recalls: DataFrame, states: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Count selected and unselected recalls per year, with each group's share of the year."""
    is_selected = F.lit(True)
    for column, selected_values in (("state", states), ("reason_category", categories)):
        if selected_values:
            is_selected &= F.col(column).isin(list(selected_values))
    year_share = F.col("recalls") / F.sum("recalls").over(Window.partitionBy("year"))
    return (
        recalls.groupBy(
            initiation_year(), F.coalesce(is_selected, F.lit(False)).alias("selected")
        )
        .agg(F.count("*").alias("recalls"))
        .withColumn("year_share", year_share)
    )


def get_trailing_date_range(days: int, as_of: date) -> DateRange:
    """Return the inclusive range of ``days`` days ending on ``as_of``."""
    return as_of - timedelta(days=days - 1), as_of


def get_year_to_date_range(as_of: date) -> DateRange:
    """Return the range from January 1 through ``as_of``."""
    return date(as_of.year, 1, 1), as_of


def compute_kpis_by_date_range(
    recalls: DataFrame, date_ranges: Mapping[str, DateRange]
) -> DataFrame:
    """Compute the headline KPIs for each named range of initiation dates in a single pass."""
    range_matches = [
        F.when(initiated_between(F.lit(start_date), F.lit(end_date)), name)
        for name, (start_date, end_date) in date_ranges.items()
    ]
    kpis = (
        recalls.withColumn("range_name", F.explode(F.array(*range_matches)))
        .where(F.col("range_name").isNotNull())
        .groupBy("range_name")
        .agg(
            F.count("*").alias("recalls"),
            F.count_distinct("event_id").alias("events"),
            (F.count_if(is_class_i()) / F.count("*")).alias("class_i_share"),
            F.min("recall_initiation_date").alias("date_min"),
            F.max("recall_initiation_date").alias("date_max"),
        )
    )
    range_names = domain_df(recalls.sparkSession, "range_name", date_ranges)
    return fill_missing_groups(kpis, range_names, ["recalls", "events"])
