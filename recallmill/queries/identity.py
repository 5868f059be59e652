"""Deduplication and entity resolution queries for records, events and firm names."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.jobs.review import quarantine_duplicates
from recallmill.operators.shaping import union_all
from recallmill.plans import duplicates, firms
from recallmill.plans.cleaning import clean_records, nullify_missing_tokens
from recallmill.queries.data import RecallData
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.versions import publish_table


def deduplicate_recalls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish one record per recall number and return each with its copy and version counts."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    deduplicated = quarantine_duplicates(
        data.raw, data.lookups.missing_tokens, output_dir
    )
    key_columns = ("record_seq", "recall_number", "event_id")
    return deduplicated.select(
        *key_columns,
        "status",
        "classification",
        "termination_date",
        "copies",
        "versions"
    )


def merge_refiled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each event to an incident, grouping events that share a refiled recall."""
    data = RecallData(spark, data_dir)
    versions = union_all([data.raw, data.table("recall_updates")])
    recall_event_pairs = clean_records(
        versions, data.lookups, ["recall_number", "event_id"]
    )
    return duplicates.group_events_into_incidents(
        nullify_missing_tokens(recall_event_pairs, data.lookups.missing_tokens)
    )


def standardize_firm_names(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish canonical firm names for variants that differ in case, punctuation or legal suffix."""
    name_mapping = firms.build_canonical_name_mapping(
        RecallData(spark, data_dir).recalls("recalling_firm")
    )
    return publish_table(
        name_mapping, output_dir or new_scratch_path(spark), "firm_names"
    )


def resolve_firm_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled firm names into companies by transitive fuzzy matching within a city."""
    return firms.resolve_companies(
        RecallData(spark, data_dir).recalls("recalling_firm", "city")
    )


def repeat_recall_firms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find firms with multiple distinct incidents and report the time between them."""
    events = RecallData(spark, data_dir).events(
        "num_recalls",
        "recalling_firm",
        "classification_primary",
        "first_recall_initiation_date",
    )
    return firms.find_repeat_firms(events)
