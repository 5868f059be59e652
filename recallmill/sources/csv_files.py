"""Read and write UTF-8 CSV with headers in the common dialect, which is not Spark's default."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Double quotes instead of backslash-escaping them, and preserve leading and trailing whitespace.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable (one task reads each file), so keep files small.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new folder of CSV files, with ISO dates and nulls as empty fields."""
    df.write.options(**CSV_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with ``schema``, failing on header or type mismatches."""
    options = {
        **CSV_OPTIONS,
        "multiLine": "true",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    }
    return spark.read.schema(schema).options(**options).csv(path)
