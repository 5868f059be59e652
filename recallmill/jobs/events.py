"""Roll the stored fact table up into the event table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.clean import read_fact_table
from recallmill.jobs.together import run_concurrently
from recallmill.plans.cleaning import nullify_missing_tokens
from recallmill.plans.events import (
    build_events_report,
    roll_up_events,
    get_rollup_input_columns,
    find_missing_termination_dates,
)
from recallmill.schemas import EVENTS_SCHEMA, select_fields
from recallmill.sources.csv_files import write_csv
from recallmill.sources.documents import write_document
from recallmill.sources.lookups import Lookups
from recallmill.sources.tables import read_validated_table, write_table
from recallmill.sources.versions import Versions, resolve_current_folder


def build_event_table(
    spark: SparkSession, facts_dir: str, lookups: Lookups, output_dir: str
) -> str:
    """Build and publish the event table from the stored fact table."""
    facts = read_fact_table(spark, facts_dir, get_rollup_input_columns())
    return publish_events(
        nullify_missing_tokens(facts, lookups.missing_tokens), output_dir
    )


def publish_events(
    recalls: DataFrame, output_dir: str, source: DataFrame | None = None
) -> str:
    """Publish ``events`` sorted by ID as Parquet and CSV, along with the ``events_report``.

    If ``recalls`` is derived one-to-one from a stored ``source``, the report counts that instead.
    """
    spark = recalls.sparkSession
    report_input = recalls if source is None else source
    # Reading the files back would lose the sort order, so all outputs share one cached DataFrame.
    sorted_events = roll_up_events(recalls).orderBy("event_id").persist()
    try:
        with Versions(spark, output_dir).publish() as folder:
            run_concurrently(
                spark,
                lambda: write_table(sorted_events, folder, "events"),
                lambda: write_csv(sorted_events, f"{folder}/events.csv"),
                lambda: write_events_report(report_input, sorted_events, folder),
            )
    finally:
        sorted_events.unpersist()
    return folder


def write_events_report(
    recalls: DataFrame, events: DataFrame, folder: str
) -> DataFrame:
    """Write the rollup audit report and return the stored copy.

    Terminated events with no termination date can be numerous, so their IDs go in a separate table.
    """
    missing_date_ids = find_missing_termination_dates(events).select("event_id")
    report, _ = run_concurrently(
        events.sparkSession,
        lambda: write_document(
            build_events_report(recalls, events), folder, "events_report"
        ),
        lambda: write_table(missing_date_ids, folder, "terminated_without_date"),
    )
    return report


def read_event_table(
    spark: SparkSession,
    events_dir: str,
    columns: Sequence[str] = tuple(EVENTS_SCHEMA.names),
) -> DataFrame:
    """Read ``columns`` from the published event table, failing if any are missing."""
    return read_validated_table(
        spark,
        resolve_current_folder(spark, events_dir),
        "events",
        select_fields(EVENTS_SCHEMA, columns),
    )
