"""Core pipeline jobs that publish the fact table, the event table and downstream outputs."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs import star_schema
from recallmill.jobs.bi_extract import describe_bi_extract, publish_extract
from recallmill.jobs.clean import build_fact_table, publish_fact_csv, read_fact_table
from recallmill.jobs.dashboard import read_payload, write_payload
from recallmill.jobs.events import publish_events, read_event_table, write_events_report
from recallmill.jobs.refresh import refresh_outputs
from recallmill.operators.shaping import flatten_document
from recallmill.plans import cleaning
from recallmill.plans.dashboard import PAYLOAD_INPUTS, build_summary
from recallmill.plans.events import (
    EVENT_MEASURES,
    roll_up_events,
    get_rollup_input_columns,
)
from recallmill.plans.validation import run_publishing_checks
from recallmill.queries.data import RecallData
from recallmill.schemas import DATE_COLUMNS, RECALLS_SCHEMA
from recallmill.sources.documents import write_document
from recallmill.sources.lookups import Lookups
from recallmill.sources.pulls import TablePullSource
from recallmill.sources.scratch import materialize, new_scratch_path
from recallmill.sources.tables import write_table
from recallmill.sources.versions import Versions, publish_table


def clean_recalls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the typed fact table, as Parquet and CSV with its report, and return it."""
    lookups = Lookups(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return read_fact_table(
        spark, build_fact_table(spark, data_dir, lookups, output_dir)
    )


def cleaning_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the cleaning report: row counts, causes, nulled states and dates, and corrections."""
    data = RecallData(spark, data_dir)
    corrections = cleaning.match_date_corrections(data.raw, data.lookups)
    with Versions(spark, output_dir or new_scratch_path(spark)).publish() as folder:
        return cleaning.flatten_report_counts(
            _write_cleaning_report(data, corrections, folder)
        )


def applied_date_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each date correction's old and new values alongside the cleaning report."""
    data = RecallData(spark, data_dir)
    with Versions(spark, output_dir or new_scratch_path(spark)).publish() as folder:
        corrections = cleaning.audit_date_corrections(data.raw, data.lookups)
        stored_corrections = write_table(corrections, folder, "applied_date_fixes")
        _write_cleaning_report(data, stored_corrections, folder)
    return stored_corrections


def recalls_csv_handoff(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the fact table as CSV and read it back typed, with missing-value tokens as nulls."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return publish_fact_csv(
        data.cleaned(*RECALLS_SCHEMA.names), data.lookups.missing_tokens, output_dir
    )


def build_recall_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the event table, as Parquet and CSV with its report, and return it."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    recalls = data.recalls(*get_rollup_input_columns())
    return read_event_table(spark, publish_events(recalls, output_dir, source=data.raw))


def events_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the rollup report: mixed, open and undated events, and the largest event."""
    data = RecallData(spark, data_dir)
    events = data.events(
        "num_recalls",
        "status",
        "distinct_classifications",
        "distinct_reason_categories",
        "event_termination_date",
    )
    with Versions(spark, output_dir or new_scratch_path(spark)).publish() as folder:
        return write_events_report(data.raw, materialize(events), folder).drop(
            "rollup_rules"
        )


def build_dashboard_payload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard's JSON payload and return it flattened to one row per leaf value."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    summary = build_summary(data.cleaned(*PAYLOAD_INPUTS), data.events("num_recalls"))
    with Versions(spark, output_dir).publish() as folder:
        write_payload(summary, data.table("pull_manifests"), folder)
    return flatten_document(read_payload(spark, folder))


def publish_bi_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish recalls and events together for BI tools, and describe each of their columns."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    recalls = data.recalls(*RECALLS_SCHEMA.names)
    return describe_bi_extract(
        spark, publish_extract(recalls, roll_up_events(recalls), output_dir)
    )


def build_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish facts with firm, state, cause and class dimensions; return the dimension members."""
    recalls = RecallData(spark, data_dir).recalls(
        "record_seq", *star_schema.DIMENSIONS.values()
    )
    return star_schema.build_star_schema(recalls, output_dir or new_scratch_path(spark))


def prepublish_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate materialized tables against control totals and report what the charts exclude."""
    data = RecallData(spark, data_dir)
    recalls = materialize(
        data.cleaned(*dict.fromkeys([*PAYLOAD_INPUTS, *get_rollup_input_columns()]))
    )
    rollup_input = cleaning.nullify_missing_tokens(recalls, data.lookups.missing_tokens)
    events = materialize(roll_up_events(rollup_input))
    checks = run_publishing_checks(data.raw, recalls, events, data.lookups)
    return publish_table(checks, output_dir or new_scratch_path(spark), "checks")


def refresh_all_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all outputs from each source's latest pages and return the flattened payload."""
    pull_source = TablePullSource(spark, data_dir)
    lookups = Lookups(spark, data_dir)
    folder = refresh_outputs(
        spark, pull_source, lookups, output_dir or new_scratch_path(spark)
    )
    return flatten_document(read_payload(spark, f"{folder}/dashboard"))


def _write_cleaning_report(
    data: RecallData, corrections: DataFrame, folder: str
) -> DataFrame:
    recalls = data.cleaned("reason_category", "state", *DATE_COLUMNS)
    report = cleaning.build_cleaning_report(data.raw, recalls, corrections)
    return write_document(report, folder, "cleaning_report")
