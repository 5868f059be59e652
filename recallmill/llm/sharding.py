"""Split a corpus into shards stratified by source.

Rows are ranked within each source by a seeded hash. Row ``r`` of ``n`` has the fractional rank
``(r - 1/2) / n``. Sorting by fractional rank interleaves the sources evenly, so any contiguous
range, whether a shard or part of one, preserves the source proportions of the corpus.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.llm.rows import seeded_row_hash, source_key
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import number_rows
from recallmill.sources.scratch import materialize

_ROW_IDENTITY = ["draw", "contents"]


def assign_shards(docs: DataFrame, n_shards: int, seed: int = 1) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, both consecutive from 0.

    Shard sizes differ by at most one row. A null source is treated as a separate source, and null,
    empty and long texts get no special handling. Duplicate rows each get a slot, usually far apart.
    Ties in fractional rank are broken by source. Existing ``shard`` or ``slot`` columns are
    replaced, and empty input returns no rows. The default seed differs from the mixing seed because
    rows sampled by mixing have biased hashes under that seed.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    keyed = docs.select(
        F.struct("*").alias("doc"),
        source_key().alias("source_key"),
        seeded_row_hash(seed).alias("draw"),
        _contents_hash(docs).alias("contents"),
    )
    # Rank only fingerprints, so the texts are shuffled just once, to join to their assignments.
    row_counts = materialize(keyed.groupBy("source_key", *_ROW_IDENTITY).count())
    source_sizes = materialize(
        row_counts.groupBy("source_key").agg(F.sum("count").alias("rows"))
    )
    n_rows = source_sizes.agg(F.sum("rows")).first()[0] or 1
    assignments = (
        _interleave_sources(row_counts, source_sizes)
        .withColumn("shard", F.expr(f"int((place - 1) * {n_shards} div {n_rows})"))
        .withColumn(
            "slot",
            F.expr(f"place - 1 - (shard * {n_rows}L + {n_shards - 1}) div {n_shards}"),
        )
        .select(*_ROW_IDENTITY, "shard", "slot")
    )
    distinct_docs = keyed.drop("source_key").dropDuplicates(_ROW_IDENTITY)
    passthrough_cols = [
        name for name in docs.columns if name.lower() not in ("shard", "slot")
    ]
    return lookup_join(assignments, distinct_docs, _ROW_IDENTITY, "inner").select(
        *[F.col("doc")[name].alias(name) for name in passthrough_cols], "shard", "slot"
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write a new Parquet directory per shard. Reading its files by name yields slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)


def _contents_hash(docs: DataFrame) -> Column:
    """Hash all columns to distinguish rows that have the same id and text."""
    hash_inputs = []
    for name, dtype in docs.dtypes:
        column = F.col("`" + name.replace("`", "``") + "`")
        is_hashable = "map<" not in dtype and "variant" not in dtype
        hash_inputs += [column.isNull(), column if is_hashable else F.to_json(column)]
    return F.xxhash64(*hash_inputs)


def _interleave_sources(row_counts: DataFrame, source_sizes: DataFrame) -> DataFrame:
    """Explode to one row per copy and assign a 1-based ``place`` in fractional rank order."""
    # Rehash each copy so duplicates do not end up adjacent. Exploding in two steps keeps the
    # arrays small even for heavily duplicated rows.
    exploded = (
        row_counts.withColumn("first", F.explode(F.expr("sequence(1, count, 4096)")))
        .withColumn(
            "copy", F.explode(F.expr("sequence(first, least(count, first + 4095))"))
        )
        .select("source_key", *_ROW_IDENTITY, F.xxhash64("draw", "copy").alias("lot"))
    )
    ranked = number_rows(exploded, ["source_key"], ["lot", *_ROW_IDENTITY], "rank")
    fractional_ranks = lookup_join(ranked, source_sizes, ["source_key"]).select(
        "source_key",
        *_ROW_IDENTITY,
        ((F.col("rank") - 0.5) / F.col("rows")).alias("fraction"),
    )
    return number_rows(fractional_ranks, [], ["fraction", "source_key"], "place")
