"""Validation rules for raw records and data quality checks for the output tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import is_present
from recallmill.functions.literals import is_in
from recallmill.functions.numbers import total
from recallmill.operators.joins import lookup_join
from recallmill.operators.shaping import explode_rows, evaluate_once, merge_summaries
from recallmill.plans.cleaning import clean_records
from recallmill.plans.dashboard import rank_causes
from recallmill.plans.trends import count_severity_by_year
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.vocabulary import (
    CLASSIFICATIONS,
    NON_STATE_CODES,
    NUMBER_OF_STATES,
    SEVERITY_CLASSES,
    STATUSES,
    TERMINATED,
    class_column,
)


def flagged_records(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Return invalid raw records unchanged, with their rule violations listed in ``problems``."""
    duplicate_keys = (
        raw.where(is_present("recall_number", lookups.missing_tokens))
        .groupBy("recall_number")
        .agg(F.min("record_seq").alias("first_seq"), F.count("*").alias("rows"))
        .where(F.col("rows") > 1)
        .drop("rows")
    )
    key_columns = ["record_seq", "recall_number", "event_id"]
    label_columns = ["status", "classification"]
    date_columns = [INITIATION_DATE_COLUMN, "report_date", "termination_date"]
    violations = [
        F.when(is_violated, rule_name)
        for rule_name, is_violated in _build_validation_rules(lookups).items()
    ]
    # Validate a narrow projection, then join back to the full records only for the failures.
    failures = (
        lookup_join(
            clean_records(raw, lookups, key_columns + label_columns + date_columns),
            duplicate_keys,
            ["recall_number"],
        )
        .select(
            "record_seq",
            evaluate_once(F.array_compact(F.array(*violations))).alias("problems"),
        )
        .where(F.size("problems") > 0)
    )
    return raw.join(materialize(failures), "record_seq")


def _build_validation_rules(lookups: Lookups) -> dict[str, Column]:
    status = F.col("status")
    classification = F.col("classification")
    initiation_date = F.col(INITIATION_DATE_COLUMN)
    termination_date = F.col("termination_date")
    return {
        "no_recall_number": ~is_present("recall_number", lookups.missing_tokens),
        "repeated_recall_number": F.col("record_seq") > F.col("first_seq"),
        "bad_event_id": F.col("event_id").isNull(),
        "bad_status": status.isNull() | ~status.isin(*STATUSES),
        "bad_classification": classification.isNull()
        | ~classification.isin(*CLASSIFICATIONS),
        "no_initiation_date": initiation_date.isNull(),
        "reported_before_initiation": F.col("report_date") < initiation_date,
        "terminated_before_initiation": termination_date < initiation_date,
        "terminated_without_date": (status == TERMINATED) & termination_date.isNull(),
    }


def validation_report(raw: DataFrame, invalid_records: DataFrame) -> DataFrame:
    """Return a single row with the total, failed and passed record counts."""
    counts = merge_summaries(
        raw.agg(F.count("*").alias("records")),
        invalid_records.agg(F.count("*").alias("failed")),
    )
    return counts.withColumn("passed", F.col("records") - F.col("failed"))


def run_publishing_checks(
    raw: DataFrame, recalls: DataFrame, events: DataFrame, lookups: Lookups
) -> DataFrame:
    """Check the output tables and summaries, returning ``(check_name, expected, actual, passed)``.

    Failed checks are reported, not raised: ``trend_sum`` and ``recalls_in_events`` fall short by
    the rows that the charts exclude for a missing date, class, recall number or event ID.
    """
    state = F.col("state")
    is_unknown_state = ~is_in("state", lookups.state_codes)
    yearly_total = sum(F.col(class_column(name)) for name in SEVERITY_CLASSES)
    all_null_column_count = sum(
        (F.count(name) == 0).cast("bigint") for name in events.columns
    )
    metrics = merge_summaries(
        raw.agg(F.count("*").alias("raw_rows")),
        recalls.agg(F.count_distinct("event_id").alias("event_ids")),
        recalls.groupBy(state)
        .count()
        .agg(
            total("count").alias("recall_total"),
            total(F.when(is_unknown_state, F.col("count"))).alias("unknown_states"),
            F.count_if(~state.isin(*NON_STATE_CODES)).alias("states_on_map"),
        ),
        rank_causes(recalls).agg(total("count").alias("category_sum")),
        count_severity_by_year(recalls).agg(total(yearly_total).alias("trend_sum")),
        events.agg(
            F.count("*").alias("event_total"),
            total("num_recalls").alias("recalls_in_events"),
            all_null_column_count.alias("all_null_event_columns"),
        ),
    )
    expectations = {
        "recall_total": F.col("raw_rows"),
        "category_sum": F.col("raw_rows"),
        "trend_sum": F.col("raw_rows"),
        "recalls_in_events": F.col("raw_rows"),
        "event_total": F.col("event_ids"),
        "unknown_states": 0,
        "states_on_map": NUMBER_OF_STATES,
        "all_null_event_columns": 0,
    }
    checks = explode_rows(
        {"check_name": name, "expected": expected, "actual": F.col(name)}
        for name, expected in expectations.items()
    )
    return metrics.select(checks).withColumn(
        "passed", F.col("expected") == F.col("actual")
    )
