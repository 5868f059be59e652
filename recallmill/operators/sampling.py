"""Deterministic stratified sampling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def sample_per_group(
    df: DataFrame, keys: Sequence[str], id_col: str, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` rows per group, adding ``draw`` and ``group_rows``.

    Rows with the smallest seeded hash of the unique ``id_col`` are selected, so the sample does not
    depend on the physical data layout. Each group is first sampled within hash buckets and only
    those candidates are merged, which distributes a large group across all tasks.
    """
    num_buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    row_hash = F.xxhash64(F.lit(seed), id_col)
    bucketed = df.withColumns(
        {"_ticket": row_hash, "_pool": F.pmod(row_hash, F.lit(num_buckets))}
    )
    bucket_window = Window.partitionBy(*keys, "_pool")
    group_window = Window.partitionBy(*keys)

    def take_sample(
        candidates: DataFrame, window: WindowSpec, row_count: Column
    ) -> DataFrame:
        rank = F.row_number().over(window.orderBy("_ticket", id_col))
        with_counts = candidates.withColumn("group_rows", F.sum(row_count).over(window))
        return with_counts.withColumn("draw", rank).where(F.col("draw") <= sample_size)

    # Every sampled row carries its bucket's size; sum only the first to avoid double counting.
    bucket_size = F.when(F.col("draw") == 1, F.col("group_rows"))
    return take_sample(
        take_sample(bucketed, bucket_window, F.lit(1)), group_window, bucket_size
    ).drop("_ticket", "_pool")
