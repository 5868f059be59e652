"""Partition documents into size-bounded blocks and compute corpus-wide counts of their keys.

A text has hundreds of shingles or anchors, so one row per key would shuffle many times the corpus
size. Instead, each block pre-aggregates its keys and sends one row per bucket with an array of keys.

In a very large corpus, buckets outnumber the keys in a block and each array would hold a single
key. In that case, keys are aggregated in two stages. Each relay connects roughly the square root of
all blocks to roughly the square root of all buckets. It partially aggregates its blocks' keys,
which also reduces skew from hot keys, and routes the bucket totals back to those blocks.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recallmill.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    to_list_array,
    offsets_of,
    run_starts,
    unique_counts,
)
from recallmill.llm.rows import keyed_texts
from recallmill.operators.joins import lookup_join

BLOCK_BYTES = 4 << 20
# Above this block count, keys are aggregated in two stages through relays.
MANY_BLOCKS = 100_000
_ROW_BYTES = 64
_MAX_COUNT = np.iinfo(np.int32).max
_BUCKET_MESSAGE_SCHEMA = (
    "sender int, bucket int, residues array<int>, counts array<int>"
)
_RELAY_MESSAGE_SCHEMA = "block int, relay int, slots array<long>, counts array<int>"

FrequencyLookup = Callable[[np.ndarray], np.ndarray]


class _SlotCounts(NamedTuple):
    """Distinct slots in ascending order, and their counts."""

    slots: np.ndarray
    counts: np.ndarray

    def counts_of(self, slots: np.ndarray) -> np.ndarray:
        """Look up the count for each of ``slots``, defaulting to 1 for missing slots."""
        if not len(self.slots):
            return np.ones(len(slots), np.int32)
        indices = np.searchsorted(self.slots[:-1], slots)
        return np.where(self.slots[indices] == slots, self.counts[indices], 1)


@dataclass(frozen=True)
class Blocks:
    """Distinct ``doc_id, row_key, text`` rows, hash-partitioned into ``count`` blocks.

    Rows are partitioned on both id and text, so neither duplicate texts nor duplicate ids cause
    skew. Any rows that match on both are deduplicated first.
    """

    texts: DataFrame
    count: int
    has_repeats: bool

    @classmethod
    def of(cls, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> "Blocks":
        """Create blocks of about ``block_bytes``, with at least one per shuffle partition."""
        texts = keyed_texts(docs)
        sizes = texts.groupBy(
            "row_key", F.octet_length("text").cast("long").alias("size")
        ).count()
        total_bytes, max_copies = (
            sizes.agg(F.sum(F.col("size") + _ROW_BYTES), F.max("count"))
            .fillna(0)
            .first()
        )
        num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return cls(
            texts, max(total_bytes // block_bytes + 1, num_partitions), max_copies > 1
        )

    def for_every_row(self, results: DataFrame) -> DataFrame:
        """Expand ``results`` from one row per ``row_key`` to one row per input row."""
        if not self.has_repeats:
            return results
        keys = self.texts.select("row_key")
        return lookup_join(keys, results, ["row_key"], "inner").select(*results.columns)

    def number(self) -> Column:
        """Return the ``block`` column, derived from ``row_key``."""
        return F.pmod("row_key", F.lit(self.count)).cast("int").alias("block")

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to the rows of each block."""
        return self._grouped().applyInArrow(lambda rows: func(rows), schema)

    def apply_with(
        self,
        other_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the rows with ``other_df`` by block and apply ``func`` to each cogroup."""
        cogrouped = self._grouped().cogroup(other_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda rows, other_rows: func(rows, other_rows), schema
        )

    def apply_with_frequencies(
        self,
        extract_keys: Callable[[pa.Table], np.ndarray],
        func: Callable[[pa.Table, FrequencyLookup], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count 64-bit keys across all blocks, then apply ``func`` to each block with the counts.

        Keys are identified by their bucket plus 32 more bits. Counts are never underestimated and
        are consistent across blocks; about one key in 3,000 is overcounted due to a hash collision.
        """
        buckets = self.count // 2 + 1

        def count_slots(rows: pa.Table) -> _SlotCounts:
            return _SlotCounts(
                *unique_counts(_keys_to_slots(extract_keys(rows), buckets))
            )

        if self.count <= MANY_BLOCKS:
            replies, unpack = self._direct_totals(count_slots), _unpack_bucket_messages
        else:
            replies, unpack = (
                self._relayed_totals(count_slots, buckets),
                _unpack_relay_messages,
            )

        def apply_with_totals(rows: pa.Table, block_replies: pa.Table) -> pa.Table:
            totals = unpack(block_replies)
            return func(
                rows, lambda keys: totals.counts_of(_keys_to_slots(keys, buckets))
            )

        return self.apply_with(replies, apply_with_totals, schema)

    def _direct_totals(
        self, count_slots: Callable[[pa.Table], _SlotCounts]
    ) -> DataFrame:
        messages = self.apply(
            lambda rows: _pack_bucket_messages(rows["block"][0], count_slots(rows)),
            _BUCKET_MESSAGE_SCHEMA,
        )
        return _aggregate_by_bucket(messages).withColumnRenamed("sender", "block")

    def _relayed_totals(
        self, count_slots: Callable[[pa.Table], _SlotCounts], buckets: int
    ) -> DataFrame:
        fan_out = math.isqrt(self.count - 1) + 1
        relays = self.apply(
            lambda rows: _pack_relay_messages(
                rows["block"][0], count_slots(rows), fan_out, buckets
            ),
            _RELAY_MESSAGE_SCHEMA,
        ).groupBy("relay")
        totals = _aggregate_by_bucket(
            relays.applyInArrow(_forward_to_buckets, _BUCKET_MESSAGE_SCHEMA)
        )
        return relays.cogroup(totals.groupBy("sender")).applyInArrow(
            _reply_to_blocks, _RELAY_MESSAGE_SCHEMA
        )

    def _grouped(self) -> GroupedData:
        deduplicated = (
            self.texts.dropDuplicates(["row_key"]) if self.has_repeats else self.texts
        )
        return deduplicated.select(self.number(), "*").groupBy("block")


def _keys_to_slots(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Hash each key to a slot, with its bucket in the high 32 bits and its residue in the low 32."""
    hashes = keys * GOLDEN_RATIO_64
    high_bits = hashes >> 32
    return (high_bits % buckets) << 32 | (hashes ^ high_bits) & 0xFFFFFFFF


def _pack_bucket_messages(sender: pa.Scalar, slot_counts: _SlotCounts) -> pa.Table:
    """Pack the slot counts of a block or relay into one message per bucket."""
    bucket_ids = (slot_counts.slots >> 32).astype(np.int32)
    starts = run_starts(bucket_ids)
    offsets = np.append(starts, len(bucket_ids))
    return pa.table(
        {
            "sender": pa.repeat(sender, len(starts)),
            "bucket": bucket_ids[starts],
            "residues": to_list_array(slot_counts.slots.astype(np.int32), offsets),
            "counts": to_list_array(slot_counts.counts.astype(np.int32), offsets),
        }
    )


def _unpack_bucket_messages(parcels: pa.Table) -> _SlotCounts:
    parcels = parcels.sort_by("bucket")
    residues, offsets = flatten_list_array(parcels["residues"])
    bucket_ids = np.repeat(parcels["bucket"].to_numpy(), np.diff(offsets)).astype(
        np.uint64
    )
    return _SlotCounts(
        bucket_ids << 32 | residues.view(np.uint32),
        flatten_list_array(parcels["counts"])[0],
    )


def _aggregate_by_bucket(parcels: DataFrame) -> DataFrame:
    return parcels.groupBy("bucket").applyInArrow(
        _bucket_totals, _BUCKET_MESSAGE_SCHEMA
    )


def _bucket_totals(parcels: pa.Table) -> pa.Table:
    residues, counts = (
        flatten_list_array(parcels[name])[0] for name in ("residues", "counts")
    )
    # Sorting values with their index packed into the low bits is much faster than argsort.
    packed = np.sort(residues.astype(np.int64) << 32 | np.arange(len(residues)))
    order = packed & 0xFFFFFFFF
    starts = run_starts(packed >> 32)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(
        _sum_runs(counts[order], starts), np.diff(starts, append=len(order))
    )
    return _build_replies(parcels, "residues", totals)


def _sum_runs(counts: np.ndarray, starts: np.ndarray) -> np.ndarray:
    return np.add.reduceat(counts, starts, dtype=np.int64).clip(max=_MAX_COUNT)


def _build_replies(messages: pa.Table, key_column: str, totals: np.ndarray) -> pa.Table:
    """Replace the counts in bucket or relay messages with ``totals``, dropping singleton keys."""
    keys, offsets = flatten_list_array(messages[key_column])
    is_repeated = totals > 1
    offsets = offsets_of(is_repeated)[offsets]
    return (
        messages.drop_columns([key_column, "counts"])
        .append_column(key_column, to_list_array(keys[is_repeated], offsets))
        .append_column("counts", to_list_array(totals[is_repeated], offsets))
        .filter(np.diff(offsets) > 0)
    )


def _pack_relay_messages(
    block: pa.Scalar, slot_counts: _SlotCounts, side: int, buckets: int
) -> pa.Table:
    """Pack a block's counts into one message per relay; ``side`` blocks share ``side`` relays."""
    local_relay_ids = ((slot_counts.slots >> 32) * side // buckets).astype(np.int32)
    starts = run_starts(local_relay_ids)
    offsets = np.append(starts, len(local_relay_ids))
    return pa.table(
        {
            "block": pa.repeat(block, len(starts)),
            "relay": block.as_py() // side * side + local_relay_ids[starts],
            "slots": to_list_array(slot_counts.slots.view(np.int64), offsets),
            "counts": to_list_array(slot_counts.counts.astype(np.int32), offsets),
        }
    )


def _flatten_relay_messages(bundles: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return (
        flatten_list_array(bundles["slots"])[0].view(np.uint64),
        flatten_list_array(bundles["counts"])[0],
    )


def _unpack_relay_messages(bundles: pa.Table) -> _SlotCounts:
    return _SlotCounts(*_flatten_relay_messages(bundles.sort_by("relay")))


def _forward_to_buckets(bundles: pa.Table) -> pa.Table:
    slots, counts = _flatten_relay_messages(bundles)
    order = np.argsort(slots)
    starts = run_starts(slots[order])
    return _pack_bucket_messages(
        bundles["relay"][0],
        _SlotCounts(slots[order[starts]], _sum_runs(counts[order], starts)),
    )


def _reply_to_blocks(bundles: pa.Table, parcels: pa.Table) -> pa.Table:
    slots, _ = _flatten_relay_messages(bundles)
    return _build_replies(
        bundles, "slots", _unpack_bucket_messages(parcels).counts_of(slots)
    )
