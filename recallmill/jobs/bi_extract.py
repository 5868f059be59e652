"""Publish the recall and event tables together for BI tools."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.jobs.checks import check_each_key_has_one_row
from recallmill.jobs.clean import read_fact_table
from recallmill.jobs.events import read_event_table
from recallmill.jobs.together import run_concurrently
from recallmill.operators.profiling import describe_columns
from recallmill.operators.shaping import union_all
from recallmill.plans.cleaning import nullify_missing_tokens
from recallmill.schemas import EVENTS_SCHEMA, RECALLS_SCHEMA
from recallmill.sources.lookups import Lookups
from recallmill.sources.tables import read_table, write_table
from recallmill.sources.versions import Versions, resolve_current_folder

# Source order is irrelevant to BI users, so the extract omits the fact table's first column.
EXTRACT_TABLES = {"recalls": RECALLS_SCHEMA[1:], "events": EVENTS_SCHEMA}


def build_bi_extract(
    spark: SparkSession,
    facts_dir: str,
    events_dir: str,
    lookups: Lookups,
    output_dir: str,
) -> str:
    """Publish the stored fact and event tables as an extract."""
    recalls = nullify_missing_tokens(
        read_fact_table(spark, facts_dir), lookups.missing_tokens
    )
    return publish_extract(recalls, read_event_table(spark, events_dir), output_dir)


def publish_extract(recalls: DataFrame, events: DataFrame, output_dir: str) -> str:
    """Publish both tables as one version, after checking referential integrity on ``event_id``."""
    spark = recalls.sparkSession
    facts = recalls.select(*EXTRACT_TABLES["recalls"].names)
    with Versions(spark, output_dir).publish() as folder:
        stored_recalls, stored_events = run_concurrently(
            spark,
            lambda: write_table(facts, folder, "recalls"),
            lambda: write_table(events, folder, "events"),
        )
        check_each_key_has_one_row(
            stored_recalls.select("event_id").dropna(), stored_events
        )
    return folder


def describe_bi_extract(spark: SparkSession, extract_dir: str) -> DataFrame:
    """Profile the published extract: one row per table and column, with type, nulls and range."""
    folder = resolve_current_folder(spark, extract_dir)
    return union_all(
        describe_columns(read_table(spark, folder, name, schema)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name, schema in EXTRACT_TABLES.items()
    )
