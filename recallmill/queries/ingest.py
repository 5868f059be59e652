"""Queries for API extraction, raw page loading and pull audits."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.extract import LandingZone
from recallmill.jobs.load import LOADED_RECORDS_SCHEMA, load_pages
from recallmill.plans import paging, pull_audits
from recallmill.queries.data import RecallData
from recallmill.schemas import TEXT_COLUMNS
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.tables import read_table, table_path
from recallmill.vocabulary import OFFSET_CAP, PULL_YEARS


def extract_recall_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    years: range = PULL_YEARS,
) -> DataFrame:
    """Land pages from recorded runs and report the results and stop reason per run and year."""
    landing_zone = LandingZone(spark, output_dir or new_scratch_path(spark))
    responses = read_table(spark, data_dir, "api_responses")
    landing_zone.land(
        responses, paging.recorded_source(table_path(data_dir, "api_responses")), years
    )
    return landing_zone.ranges()


def extraction_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed requests, incomplete years and missing record counts per recorded run."""
    responses = read_table(spark, data_dir, "api_responses")
    return paging.compute_run_health(responses, paging.paginate_ranges(responses))


def plan_extract_ranges(
    spark: SparkSession, data_dir: str, caps: Sequence[int] = (OFFSET_CAP, 250)
) -> DataFrame:
    """Plan date ranges that fit each offset cap (by default, the API's and a stricter one)."""
    return paging.plan_date_ranges(RecallData(spark, data_dir).raw, caps)


def load_raw_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten landed pages into records, numbered in source order within each pull."""
    pages = read_table(spark, data_dir, "raw_pages")
    folder = load_pages(pages, output_dir or new_scratch_path(spark))
    records = read_table(spark, folder, "raw_recalls", LOADED_RECORDS_SCHEMA)
    return records.select(
        "pull_id", "file_name", "page_index", "load_order", *TEXT_COLUMNS
    )


def ingest_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pull's record count to the API total, and its largest year to the offset cap."""
    data = RecallData(spark, data_dir)
    return pull_audits.reconcile_pulls(
        data.table("raw_pages"), data.table("pull_manifests")
    )


def stale_page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that would distort a load: stale, missing, corrupt or from an incomplete pull."""
    data = RecallData(spark, data_dir)
    return pull_audits.find_page_problems(
        data.table("raw_pages"), data.table("pull_manifests")
    )


def page_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report field coverage per pull to detect schema drift: new, sparse or removed fields."""
    return pull_audits.compute_field_coverage(read_table(spark, data_dir, "raw_pages"))


def diff_consecutive_pulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recalls added, removed or changed between consecutive pulls of the same source."""
    data = RecallData(spark, data_dir)
    return pull_audits.pull_differences(
        data.table("raw_pages"),
        data.table("pull_manifests"),
        data.lookups.missing_tokens,
    )
