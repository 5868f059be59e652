"""Parquet table I/O. Reads always use a declared schema."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallmill.schemas import INPUT_SCHEMAS


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``. It may be a single file or a directory."""
    return f"{folder}/{name}.parquet"


def read_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table. For input tables, ``schema`` defaults to the one declared for ``name``."""
    return spark.read.schema(schema or INPUT_SCHEMAS[name]).parquet(
        table_path(folder, name)
    )


def write_table(
    rows: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    rows.write.partitionBy(*partition_by).parquet(table_path(folder, name))
    return read_table(rows.sparkSession, folder, name, rows.schema)


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read an input table as a file stream, including both existing and newly added files."""
    # The file source requires a directory or glob; braces make a glob that also matches one file.
    pattern = table_path(folder, f"{{{name}}}")
    # By default, Spark skips late files that are more than a week older than the newest file.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(pattern)
    )


def read_validated_table(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read a table and validate its schema. ``read_table`` would read missing columns as null."""
    schema = schema or INPUT_SCHEMAS[name]
    df = spark.read.parquet(table_path(folder, name))
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is "
        f"{actual_types.get(field.name, 'missing')}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaMismatchError(
            f"{table_path(folder, name)}: {'; '.join(mismatches)}"
        )
    return df.select(*schema.names)


def fingerprint_files(spark: SparkSession, paths: Sequence[str]) -> str:
    """Hash the path, size and modification time (not the contents) of all files under ``paths``."""
    files = spark.read.format("binaryFile").load(list(paths), recursiveFileLookup=True)
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(F.coalesce(digest, F.lit(0)))).first()[0]
