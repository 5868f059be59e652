"""Data quality queries that profile raw records and suggest corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.jobs.review import quarantine_invalid_records
from recallmill.operators.sketches import find_frequent_values
from recallmill.plans import date_repair, geography, raw_profile
from recallmill.queries.data import RecallData
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.versions import publish_table


def profile_raw_recalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile raw records: size, nulls, duplicate keys, label frequencies and anomalies."""
    return raw_profile.profile_records(RecallData(spark, data_dir).raw)


def approx_distinct_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish yearly sketches and estimate distinct recall, event, firm and reason counts."""
    data = RecallData(spark, data_dir)
    columns = ("recall_number", "event_id", "recalling_firm", "reason_for_recall")
    sketches = raw_profile.build_yearly_sketches(data.raw, data.lookups, columns)
    stored_sketches = publish_table(
        sketches, output_dir or new_scratch_path(spark), "yearly_sketches"
    )
    return raw_profile.estimate_distinct_per_period(stored_sketches, columns)


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events, firms, cities and reasons estimated to appear in at least 0.5% of rows."""
    columns = ("event_id", "recalling_firm", "city", "reason_for_recall")
    raw = RecallData(spark, data_dir).raw
    return find_frequent_values(raw, columns, min_share=0.005, tolerance=0.001)


def validate_raw_recalls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine records with an invalid key, label or date and return one row per problem."""
    data = RecallData(spark, data_dir)
    invalid_records = quarantine_invalid_records(
        data.raw, data.lookups, output_dir or new_scratch_path(spark)
    )
    return invalid_records.select(
        "record_seq", F.explode("problems").alias("problem"), "recall_number"
    )


def malformed_initiation_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw records whose initiation date has the wrong length."""
    return date_repair.find_wrong_length_dates(RecallData(spark, data_dir).raw)


def records_outside_pull_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records that yearly requests would miss and flag those recovered by date corrections."""
    data = RecallData(spark, data_dir)
    return date_repair.find_unreachable_records(data.raw, data.lookups.date_corrections)


def suggest_date_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest unambiguous corrections for initiation dates with transposed digits."""
    data = RecallData(spark, data_dir)
    return date_repair.suggest_digit_swaps(data.raw, data.lookups.date_corrections)


def state_kind_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid codes, blanks and other text in the raw state column."""
    data = RecallData(spark, data_dir)
    return geography.profile_state_values(data.raw, data.lookups.state_codes)


def standardize_state_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelled-out, padded or lowercase states that fail strict validation to postal codes."""
    data = RecallData(spark, data_dir)
    return geography.build_state_mapping(data.raw, data.lookups)
