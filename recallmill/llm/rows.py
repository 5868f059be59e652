"""Shared helpers for working with document rows.

A documents table has ``doc_id`` and ``text``, plus ``source`` for mixing and sharding. Any of these
may be null or duplicated, so operators identify rows by a fingerprint of the id and text.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.sources.scratch import materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def row_key() -> Column:
    """Return a 64-bit fingerprint of the row's id and text."""
    return F.xxhash64("doc_id", "text")


def seeded_row_hash(seed: int) -> Column:
    """Return a seeded 64-bit row hash that is deterministic across runs and partitionings."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_key() -> Column:
    """Return a non-null key for ``source`` that sorts by code point, with nulls last."""
    return F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))


def is_held_out(n_folds: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``n_folds`` is 1. Null ids are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string")) % n_folds
    return fold.eqNullSafe(1)


def valid_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id, row_key, text``, with the text sanitized by ``valid_text``."""
    return docs.select(
        F.col("doc_id").cast("long"),
        row_key().alias("row_key"),
        valid_text().alias("text"),
    )


def exclude_rows(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` whose fingerprint matches a ``row_key`` in ``excluded_df``."""
    keys = materialize(excluded_df.select("row_key").distinct())
    return docs.join(keys, row_key() == keys["row_key"], "left_anti")


def checkpoint_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
