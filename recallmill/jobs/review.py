"""Jobs that quarantine invalid or duplicate raw records for manual review."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.plans.duplicates import mark_duplicates
from recallmill.plans.validation import flagged_records, validation_report
from recallmill.sources.documents import write_document
from recallmill.sources.lookups import Lookups
from recallmill.sources.tables import write_table
from recallmill.sources.versions import Versions


def quarantine_invalid_records(
    raw: DataFrame, lookups: Lookups, output_dir: str
) -> DataFrame:
    """Publish the invalid records and a validation report; return the invalid records."""
    with Versions(raw.sparkSession, output_dir).publish() as version_dir:
        invalid_records = write_table(
            flagged_records(raw, lookups), version_dir, "flagged_records"
        )
        write_document(
            validation_report(raw, invalid_records), version_dir, "validation_report"
        )
    return invalid_records


def quarantine_duplicates(
    raw: DataFrame, missing_tokens: Sequence[str], output_dir: str
) -> DataFrame:
    """Publish ``records`` partitioned by ``fate`` (kept/dropped); return the deduplicated rows."""
    dedup_status = F.when(F.col("replaced_by").isNull(), "kept").otherwise("dropped")
    marked_records = mark_duplicates(raw, missing_tokens).withColumn(
        "fate", dedup_status
    )
    with Versions(raw.sparkSession, output_dir).publish() as version_dir:
        records = write_table(marked_records, version_dir, "records", "fate")
    return records.where(F.col("fate") == "kept").drop("fate", "replaced_by")
