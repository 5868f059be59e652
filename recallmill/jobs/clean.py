"""Clean the raw table into the fact table and expose it to downstream stages."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.checks import check_equal
from recallmill.jobs.together import run_concurrently
from recallmill.plans.cleaning import (
    clean_records,
    build_cleaning_report,
    audit_date_corrections,
    nullify_missing_tokens,
)
from recallmill.schemas import RECALLS_SCHEMA, select_fields
from recallmill.sources.csv_files import read_csv, write_csv
from recallmill.sources.documents import write_document
from recallmill.sources.lookups import Lookups
from recallmill.sources.tables import read_validated_table, write_table
from recallmill.sources.versions import Versions, resolve_current_folder


def build_fact_table(
    spark: SparkSession, raw_dir: str, lookups: Lookups, output_dir: str
) -> str:
    """Publish ``recalls`` as Parquet and CSV, with a cleaning report and ``applied_date_fixes``."""
    raw = read_validated_table(
        spark, resolve_current_folder(spark, raw_dir), "raw_recalls"
    )
    with Versions(spark, output_dir).publish() as folder:
        recalls, date_fixes = run_concurrently(
            spark,
            lambda: write_table(clean_records(raw, lookups), folder, "recalls"),
            lambda: write_table(
                audit_date_corrections(raw, lookups), folder, "applied_date_fixes"
            ),
        )
        run_concurrently(
            spark,
            lambda: write_csv(recalls, f"{folder}/recalls.csv"),
            lambda: write_document(
                build_cleaning_report(raw, recalls, date_fixes),
                folder,
                "cleaning_report",
            ),
        )
    return folder


def read_fact_table(
    spark: SparkSession,
    facts_dir: str,
    columns: Sequence[str] = tuple(RECALLS_SCHEMA.names),
) -> DataFrame:
    """Read ``columns`` from the published fact table, failing if any are missing."""
    folder = resolve_current_folder(spark, facts_dir)
    return read_validated_table(
        spark, folder, "recalls", select_fields(RECALLS_SCHEMA, columns)
    )


def publish_fact_csv(
    recalls: DataFrame, missing_tokens: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish the fact table as CSV and read it back, replacing missing-value tokens with null."""
    spark = recalls.sparkSession
    with Versions(spark, output_dir).publish() as folder:
        write_csv(recalls, f"{folder}/recalls.csv")
        stored_recalls = read_csv(spark, f"{folder}/recalls.csv", RECALLS_SCHEMA)
        check_equal(
            "rows in the CSV files",
            *run_concurrently(spark, recalls.count, stored_recalls.count),
        )
    return nullify_missing_tokens(stored_recalls, missing_tokens)
