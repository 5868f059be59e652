"""Summarise the stored fact and event tables into the dashboard's JSON payload."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.clean import read_fact_table
from recallmill.jobs.events import read_event_table
from recallmill.plans.dashboard import (
    PAYLOAD_INPUTS,
    SUMMARY_SCHEMA,
    dashboard_payload,
    build_summary,
)
from recallmill.sources.documents import read_document, write_document
from recallmill.sources.tables import read_table, write_table
from recallmill.sources.versions import Versions, resolve_current_folder

PAYLOAD_SCHEMA = """
    kpis STRUCT<
        total_recalls BIGINT, total_events BIGINT, pct_class_i DOUBLE,
        date_min STRING, date_max STRING>,
    not_yet_classified_count BIGINT,
    max_event_size BIGINT,
    states_top15 ARRAY<STRUCT<state STRING, count BIGINT>>,
    yearly_trend ARRAY<STRUCT<year INT, class_i BIGINT, class_ii BIGINT, class_iii BIGINT>>,
    reason_counts ARRAY<STRUCT<category STRING, count BIGINT>>,
    resolution_time ARRAY<STRUCT<
        classification STRING, n BIGINT, q1 DOUBLE, median DOUBLE, q3 DOUBLE,
        whisker_lo DOUBLE, whisker_hi DOUBLE, true_max DOUBLE,
        outlier_count BIGINT, outlier_pct DOUBLE>>,
    event_buckets ARRAY<STRUCT<bucket STRING, count BIGINT>>,
    faq_facts STRUCT<
        top_state STRUCT<name STRING, count BIGINT, pct DOUBLE>,
        top_reason STRUCT<category STRING, count BIGINT, pct DOUBLE>,
        other_reason_pct DOUBLE, mega_event_count BIGINT, mega_event_recalls_pct DOUBLE,
        voluntary_pct DOUBLE, mandated_pct DOUBLE>,
    pull_date STRING
"""


def build_payload(
    facts_dir: str, events_dir: str, manifests: DataFrame, output_dir: str
) -> str:
    """Publish ``payload``, the single nested document used to render the dashboard."""
    spark = manifests.sparkSession
    recalls = read_fact_table(spark, facts_dir, PAYLOAD_INPUTS)
    events = read_event_table(spark, events_dir, ["num_recalls"])
    with Versions(spark, output_dir).publish() as folder:
        write_payload(build_summary(recalls, events), manifests, folder)
    return folder


def write_payload(summary: DataFrame, manifests: DataFrame, folder: str) -> None:
    """Write the small ``summary`` of facts and events, and the ``payload`` derived from it."""
    stored_summary = write_table(summary, folder, "summary")
    write_document(dashboard_payload(stored_summary, manifests), folder, "payload")


def read_summary(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Read the summary counts used to build the published payload."""
    return read_table(
        spark, resolve_current_folder(spark, dashboard_dir), "summary", SUMMARY_SCHEMA
    )


def read_payload(spark: SparkSession, dashboard_dir: str) -> DataFrame:
    """Read the published payload as a single nested row."""
    return read_document(
        spark, resolve_current_folder(spark, dashboard_dir), "payload", PAYLOAD_SCHEMA
    )
