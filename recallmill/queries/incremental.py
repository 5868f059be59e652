"""Incremental refresh of stored tables from updates and later pulls, avoiding full rebuilds."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.merge_updates import EventStore, RecallStore, split_update_batches
from recallmill.jobs.year_store import YearStore
from recallmill.plans.cleaning import nullify_missing_tokens
from recallmill.plans.pull_audits import get_latest_pulls
from recallmill.plans.updates import count_statuses_by_month, build_status_history
from recallmill.queries.data import RecallData
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.versions import publish_table


def upsert_recall_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the update feed into the stored recalls in batches and return the resulting table."""
    data = RecallData(spark, data_dir)
    store = RecallStore(spark, output_dir or new_scratch_path(spark), data.lookups)
    store.start_from(data.raw)
    for batch in split_update_batches(data.table("recall_updates"), batches):
        store.merge(batch)
    return store.table.read()


def refresh_changed_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the update feed to the stored events and return the events that changed."""
    data = RecallData(spark, data_dir)
    store = EventStore(spark, output_dir or new_scratch_path(spark), data.lookups)
    store.start_from(data.raw)
    return store.merge(data.table("recall_updates"))


def recall_status_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each recall's status and class history as SCD Type 2 validity periods."""
    data = RecallData(spark, data_dir)
    periods = build_status_history(
        data.raw, data.table("recall_updates"), data.lookups.missing_tokens
    )
    return publish_table(
        periods, output_dir or new_scratch_path(spark), "status_history"
    )


def month_end_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls by status and class as of the end of each month in the update feed."""
    data = RecallData(spark, data_dir)
    updates = data.table("recall_updates")
    missing_tokens = data.lookups.missing_tokens
    periods = nullify_missing_tokens(
        build_status_history(data.raw, updates, missing_tokens), missing_tokens
    )
    return count_statuses_by_month(periods, updates)


def reload_pulled_years(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load each source's earlier pulls, then its latest, into a per-year store and return counts."""
    data = RecallData(spark, data_dir)
    store = YearStore(spark, output_dir or new_scratch_path(spark))
    pages = data.table("raw_pages")
    manifests = data.table("pull_manifests")
    latest_pulls = get_latest_pulls(manifests)
    store.load(pages, manifests.join(latest_pulls, "pull_id", "left_anti"))
    store.load(pages, manifests.join(latest_pulls, "pull_id", "left_semi"))
    return store.contents()
