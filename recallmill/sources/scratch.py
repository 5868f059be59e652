"""Scratch folders on shared storage, so intermediate results survive executor loss."""

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from recallmill.sources.tables import write_table


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="recallmill-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession) -> str:
    """An unused path in this application's part of ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    return f"{_get_checkpoint_dir(spark).rstrip('/')}/recallmill-{app_id}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back to truncate lineage and get size stats."""
    return write_table(df, new_scratch_path(df.sparkSession), "rows")
