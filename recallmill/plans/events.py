"""Roll recalls up to events, the real-world incidents behind them, and audit the result.

``recalls`` are cleaned records whose missing-value tokens have been replaced with nulls.
"""

from collections.abc import Callable, Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import label_index
from recallmill.functions.numbers import percent
from recallmill.functions.picks import top_label_by_count
from recallmill.operators.shaping import named_struct, merge_summaries
from recallmill.plans.cleaning import clean_records, nullify_missing_tokens
from recallmill.schemas import EVENTS_SCHEMA, LONG
from recallmill.sources.lookups import Lookups
from recallmill.vocabulary import CLASSIFICATIONS, STATUSES, TERMINATED

EVENT_MEASURES = tuple(EVENTS_SCHEMA.names[1:])

# Measures that require per-label counts within each event.
LABEL_COUNT_MEASURES = (
    "distinct_classifications",
    "distinct_reason_categories",
    "reason_category_primary",
)

# Input recall columns for each event measure. Unlisted measures read the column of the same name.
MEASURE_INPUTS = {
    "num_recalls": ["recall_number"],
    "classification_primary": ["classification"],
    "distinct_classifications": ["classification"],
    "reason_category_primary": ["reason_category"],
    "distinct_reason_categories": ["reason_category"],
    "first_recall_initiation_date": ["recall_initiation_date"],
    "last_recall_initiation_date": ["recall_initiation_date"],
    "earliest_report_date": ["report_date"],
    "all_terminated": ["status"],
    "event_termination_date": ["status", "termination_date"],
}

ROLLUP_RULES = {
    "num_recalls": "Counts the rows that have a recall number.",
    "status": f"The least resolved status, in the order {', '.join(STATUSES)}.",
    "classification_primary": f"The worst class, in the order {', '.join(CLASSIFICATIONS)}.",
    "reason_category_primary": "The cause with the most rows; a tie goes to the first by name.",
    "firm_and_place": "Firm, state, country and initiator are the first given in source order.",
    "event_termination_date": "The last termination date, given only once all rows are terminated.",
}


def get_rollup_input_columns(
    measures: Sequence[str] = EVENT_MEASURES, order: str = "record_seq"
) -> list[str]:
    """Return the recall columns required to compute ``measures``."""
    inputs = (
        column for name in measures for column in MEASURE_INPUTS.get(name, [name])
    )
    return list(dict.fromkeys([order, "event_id", *inputs]))


def build_events_from_raw(
    raw: DataFrame,
    lookups: Lookups,
    measures: Sequence[str] = EVENT_MEASURES,
    order: str = "record_seq",
) -> DataFrame:
    """Clean only the columns of ``raw`` that ``measures`` need, and roll them up."""
    cleaned = clean_records(raw, lookups, get_rollup_input_columns(measures, order))
    return roll_up_events(
        nullify_missing_tokens(cleaned, lookups.missing_tokens), measures, order
    )


def roll_up_events(
    recalls: DataFrame,
    measures: Sequence[str] = EVENT_MEASURES,
    order: str = "record_seq",
    all_small: bool = False,
) -> DataFrame:
    """Return one row of ``measures`` per event, ordering its recalls by the ``order`` column.

    Recalls are scanned once. Every measure is partially aggregated before the shuffle and keeps
    bounded state, so the rollup tolerates skewed event sizes. Set ``all_small`` if all events are
    small to collect their classifications into a set instead, which avoids a second shuffle.
    """
    aggregators = {
        name: _get_aggregator(name, order)
        for name in measures
        if name not in LABEL_COUNT_MEASURES
    }
    event_recalls = recalls.where(F.col("event_id").isNotNull())
    if "distinct_classifications" in measures and not all_small:
        rows = _aggregate_by_label(
            event_recalls,
            aggregators,
            "reason_category" in get_rollup_input_columns(measures),
        )
        agg_exprs = {
            name: agg.finish(agg.combine(name)) for name, agg in aggregators.items()
        }
        agg_exprs["distinct_classifications"] = F.count("class")
        agg_exprs["distinct_reason_categories"] = F.count("cause")
        agg_exprs["reason_category_primary"] = top_label_by_count("cause", "rows")[
            "cause"
        ]
    else:
        # Cause cardinality is bounded by the categorization rules, unlike raw-text classifications.
        rows = event_recalls
        agg_exprs = {
            name: agg.finish(agg.combine(agg.state))
            for name, agg in aggregators.items()
        }
        agg_exprs["distinct_classifications"] = F.size(
            F.collect_set("classification")
        ).cast(LONG)
        agg_exprs["distinct_reason_categories"] = F.size(
            F.collect_set("reason_category")
        ).cast(LONG)
        agg_exprs["reason_category_primary"] = F.mode(
            "reason_category", deterministic=True
        )
    return rows.groupBy("event_id").agg(
        *(agg_exprs[name].alias(name) for name in measures)
    )


def build_partial_aggregates(recalls: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute ``measures`` per event, keeping the mergeable aggregation state in ``partial``.

    Measures in ``LABEL_COUNT_MEASURES`` are not supported.
    """
    partial = F.struct(
        *(_get_aggregator(name).state.alias(name) for name in measures)
    ).alias("partial")
    event_recalls = recalls.where(F.col("event_id").isNotNull())
    return merge_partial_aggregates(event_recalls.select("event_id", partial), measures)


def merge_partial_aggregates(partials: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Merge ``build_partial_aggregates`` output for disjoint sets of recalls into one row per event."""
    aggregators = {name: _get_aggregator(name) for name in measures}
    merge_exprs = (
        agg.combine(f"partial.{name}").alias(name) for name, agg in aggregators.items()
    )
    final_exprs = (
        agg.finish(F.col(f"partial.{name}")).alias(name)
        for name, agg in aggregators.items()
    )
    events = partials.groupBy("event_id").agg(F.struct(*merge_exprs).alias("partial"))
    return events.select("event_id", *final_exprs, "partial")


class _Aggregator(NamedTuple):
    """A mergeable measure: per-recall state, an aggregate that combines states, and a finalizer."""

    state: Column
    combine: Callable[[Column | str], Column]
    finish: Callable[[Column], Column] = lambda state: state


def _get_aggregator(name: str, order: str = "record_seq") -> _Aggregator:
    def min_by_rank(column: str, labels: Sequence[str]) -> _Aggregator:
        rank = label_index(F.col(column), labels).alias("rank")
        return _Aggregator(F.struct(rank, order, column), F.min, itemgetter(column))

    is_terminated = F.col("status").eqNullSafe(TERMINATED)
    match name:
        case "num_recalls":
            return _Aggregator(F.isnotnull("recall_number").cast(LONG), F.sum)
        case "status":
            return min_by_rank("status", STATUSES)
        case "classification_primary":
            return min_by_rank("classification", CLASSIFICATIONS)
        case "voluntary_mandated" | "recalling_firm" | "state" | "country":
            return _Aggregator(
                F.when(F.isnotnull(name), F.struct(order, name)),
                F.min,
                itemgetter(name),
            )
        case "first_recall_initiation_date":
            return _Aggregator(F.col("recall_initiation_date"), F.min)
        case "last_recall_initiation_date":
            return _Aggregator(F.col("recall_initiation_date"), F.max)
        case "earliest_report_date":
            return _Aggregator(F.col("report_date"), F.min)
        case "all_terminated":
            return _Aggregator(is_terminated, F.bool_and)
        case "event_termination_date":
            # Open recalls sort after all terminated ones, so any open recall makes the result null.
            state = named_struct(open=~is_terminated, day=F.col("termination_date"))
            return _Aggregator(
                state, F.max, lambda latest: F.when(~latest["open"], latest["day"])
            )
    raise ValueError(f"Not an event measure that can be merged: {name}")


def _aggregate_by_label(
    recalls: DataFrame, aggregators: dict[str, _Aggregator], by_cause: bool
) -> DataFrame:
    """Pre-aggregate each event to one row per ``cause`` and one row per ``class``.

    Only the cause rows carry aggregation state. Distinct labels can then be counted as rows,
    without collecting them into a set.
    """
    by_class = F.col("by_class")
    cause = F.col("reason_category") if by_cause else F.lit("")
    partial_exprs = [
        agg.combine(F.when(~by_class, agg.state)).alias(name)
        for name, agg in aggregators.items()
    ]
    return (
        recalls.withColumn("by_class", F.explode(F.lit([False, True])))
        .groupBy(
            "event_id",
            F.when(~by_class, cause).alias("cause"),
            F.when(by_class, F.col("classification")).alias("class"),
        )
        .agg(F.count("*").alias("rows"), *partial_exprs)
    )


def _lacks_termination_date() -> Column:
    return (F.col("status") == TERMINATED) & F.col("event_termination_date").isNull()


def find_missing_termination_dates(events: DataFrame) -> DataFrame:
    """Return events marked as terminated that have no termination date. Dates are never imputed."""
    return events.where(_lacks_termination_date())


def explain_missing_termination_dates(events: DataFrame) -> DataFrame:
    """Report why each termination date is missing: a row with unknown status, or no date on any row."""
    reason = (
        F.when(F.col("all_terminated"), "no_date")
        .otherwise("unknown_status")
        .alias("gap")
    )
    return find_missing_termination_dates(events).select(
        "event_id", reason, "num_recalls", "recalling_firm"
    )


def summarize_events(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Return one flat row of audit counts for a rollup."""

    def count_events_if(name: str, condition: Column) -> Column:
        return F.count_if(condition).alias(f"events_{name}")

    return merge_summaries(
        recalls.agg(F.count("*").alias("input_recall_rows")),
        events.agg(
            F.count("*").alias("output_event_rows"),
            *(
                count_events_if(
                    f"with_multiple_{dimension}", F.col(f"distinct_{dimension}") > 1
                )
                for dimension in ("classifications", "reason_categories")
            ),
            count_events_if(
                "not_fully_terminated", ~F.col("status").eqNullSafe(TERMINATED)
            ),
            count_events_if(
                "terminated_but_missing_termination_date", _lacks_termination_date()
            ),
            F.max("num_recalls").alias("max_recalls_in_a_single_event"),
        ),
    )


def build_events_report(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Build a report with the audit counts and descriptions of the rollup rules."""
    return summarize_events(recalls, events).withColumn(
        "rollup_rules", named_struct(**ROLLUP_RULES)
    )


def check_attribute_consistency(
    recalls: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Count events with conflicting values per attribute, to check that taking the first is safe."""
    conflict_flags = (
        recalls.where(F.col("event_id").isNotNull())
        .groupBy("event_id")
        .agg(*((F.min(name) != F.max(name)).alias(name) for name in attributes))
    )
    return (
        conflict_flags.agg(
            F.count("*").alias("events"), *(F.count_if(n).alias(n) for n in attributes)
        )
        .unpivot("events", list(attributes), "attribute", "varying_events")
        .select("attribute", "events", "varying_events")
        .withColumn("varying_pct", percent(F.col("varying_events"), F.col("events")))
    )
