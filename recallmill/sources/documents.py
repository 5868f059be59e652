"""Read and write single-row report and payload DataFrames as nested JSON documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallmill.sources.folders import Folder


def read_document(
    spark: SparkSession, folder: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the fields declared in ``schema`` from a JSON document."""
    return (
        spark.read.schema(schema)
        .option("mode", "FAILFAST")
        .json(f"{folder}/{name}.json")
    )


def write_document(document: DataFrame, folder: str, name: str) -> DataFrame:
    """Write a small single-row DataFrame to one JSON file, preserving nulls, and read it back."""
    spark = document.sparkSession
    [[json_text]] = document.select(
        F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    ).collect()
    Folder(spark, folder).create(f"{name}.json", f"{json_text}\n".encode())
    return read_document(spark, folder, name, document.schema)
