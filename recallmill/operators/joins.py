"""Skew-aware joins between a large table and a lookup table."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_FRACTION = 0.01
HOT_KEY_ROWS = 10_000
MAX_HOT_KEYS = 1000
KEYS_PER_FILTER_WORD = 8
MAX_FILTER_WORDS = 1 << 20


def estimated_bytes(rows: DataFrame) -> int:
    """Return Spark's size estimate for ``rows``; for a stored table, this is its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within the session's broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def hot_key_hashes(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the most frequent keys with an estimated ``HOT_KEY_ROWS`` rows or more.

    Counts are estimated from a sample. The hashes only affect partitioning, never results.
    """
    sample = rows.select(*keys).sample(SAMPLE_FRACTION, seed=0)
    counts = sample.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = counts.where(F.col("count") >= HOT_KEY_ROWS * SAMPLE_FRACTION)
    return [
        row.key_hash for row in hot_keys.orderBy(F.desc("count")).take(MAX_HOT_KEYS)
    ]


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` without sending all rows of a hot key to one task.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``, and the join keys must have the
    same types on both sides. A lookup within the broadcast threshold uses a plain join, so Spark
    does not shuffle ``rows``. Otherwise, hot keys in ``rows``, including null, are salted across
    all partitions. Hot keys are detected by sampling, so streaming jobs must run this join per
    micro-batch. If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same keys as
    ``key_source`` to sample instead.
    """
    keys = list(keys)
    if fits_broadcast(lookup):
        return rows.join(lookup, keys, how)
    hot_hashes = hot_key_hashes(rows if key_source is None else key_source, keys)
    if not hot_hashes:
        return rows.join(lookup, keys, how)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_salts = F.when(F.xxhash64(*keys).isin(hot_hashes), num_partitions).otherwise(1)
    return _salted_join(rows, lookup, keys, how, num_salts)


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    lookup_keys: DataFrame | None = None,
) -> DataFrame:
    """Run a ``left`` or ``left_semi`` ``lookup_join``, shuffling only the rows that may match.

    Above the broadcast threshold, a Bloom filter on the lookup keys selects candidates for the
    exact join; a left join rescans ``rows`` for the rest. The filter is capped at
    ``MAX_FILTER_WORDS``, beyond which its false positive rate rises, and is skipped if broadcasting
    is disabled. If ``lookup`` is expensive to compute, pass a cheaper DataFrame containing all its
    keys as ``lookup_keys``.
    """
    if not _needs_filter(lookup):
        return lookup_join(rows, lookup, keys, how)
    bloom_words, may_match = _bloom_filter(
        lookup if lookup_keys is None else lookup_keys, keys
    )
    joined = lookup_join(
        rows.join(bloom_words, may_match, "left_semi"), lookup, keys, how, rows
    )
    if how == "left_semi":
        return joined
    return joined.unionByName(
        rows.join(bloom_words, may_match, "left_anti"), allowMissingColumns=True
    )


def prefilter_by_keys(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Filter ``rows`` to the keys in ``keys_df``, allowing false positives to avoid a shuffle."""
    if not _needs_filter(keys_df):
        return lookup_join(rows, keys_df.distinct(), keys_df.columns, "left_semi")
    return rows.join(*_bloom_filter(keys_df, keys_df.columns), "left_semi")


def _needs_filter(lookup: DataFrame) -> bool:
    broadcast_enabled = lookup.sparkSession._jconf.autoBroadcastJoinThreshold() >= 0
    return broadcast_enabled and not fits_broadcast(lookup)


def _bloom_filter(keys_df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, Column]:
    """Build a Bloom filter (64-bit words, four bits per key) and the join condition to probe it."""
    num_words = min(keys_df.count() // KEYS_PER_FILTER_WORD + 1, MAX_FILTER_WORDS)
    # The constant makes this hash independent of the one used to bucket stored rows.
    key_hash = F.xxhash64(F.lit(1), *keys)
    word_index = F.shiftrightunsigned(key_hash, 24) % num_words
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12, 18)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
    bloom_words = keys_df.groupBy(word_index.alias("_word")).agg(
        F.bit_or(mask).alias("_bits")
    )
    all_bits_set = F.col("_bits").bitwiseAND(mask) == mask
    return F.broadcast(bloom_words), (word_index == F.col("_word")) & all_bits_set


def _salted_join(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, num_salts: Column
) -> DataFrame:
    # Salt by input partition ID: it is stable across task retries and also splits exact duplicates.
    salted_rows = rows.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
