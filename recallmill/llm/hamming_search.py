"""Exact k-nearest-neighbour search on binary codes using multi-index hashing (Norouzi et al., 2014).

Codes are split into ``m`` segments, each with its own hash table. Step ``t`` probes table
``t mod m`` for values that differ from the query's segment in exactly ``t div m`` bits. Any code
not found in steps 0 to ``t`` differs in more than ``t`` bits, so the search stops as soon as ``k``
verified codes are within distance ``t``.

The index is sharded, and shards are searched in batches of increasing size. The ``k``-th smallest
distance from earlier batches bounds the search radius of later ones, so most shard searches
terminate early and return no results.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.llm.arrays import expand_ranges, offsets_of, run_starts
from recallmill.llm.rows import checkpoint_and_clean_shuffle
from recallmill.sources.scratch import materialize

SHARD_BYTES = 2 << 20
QUERIES_PER_TASK = 4096
WAVE_GROWTH = 8
_NEIGHBORS_SCHEMA = "query_id long, query_code binary, neighbor_id long, distance int"


class _Segment:
    """Hash table for one code segment, with XOR masks grouped by Hamming weight for probing."""

    def __init__(self, bits: np.ndarray) -> None:
        width, values = bits.shape[1], self.values(bits)
        self._codes = np.argsort(values)
        self._starts = offsets_of(np.bincount(values, minlength=1 << width))
        weights = np.bitwise_count(np.arange(1 << width))
        self._flips = [np.flatnonzero(weights == radius) for radius in range(width + 2)]

    @staticmethod
    def values(bits: np.ndarray) -> np.ndarray:
        """Pack each row of bits into an integer."""
        return bits @ (1 << np.arange(bits.shape[1]))

    def at_radius(self, value: int, radius: int) -> np.ndarray:
        """Return the indices of codes whose segment is exactly ``radius`` bits from ``value``."""
        probes = self._flips[radius] ^ value
        starts = self._starts[probes]
        return self._codes[expand_ranges(starts, self._starts[probes + 1] - starts)]


class MultiIndex:
    """Per-segment hash tables over a byte matrix with one binary code per row."""

    def __init__(self, codes: np.ndarray) -> None:
        self._codes = codes
        # Segments of log2(n) bits give about one code per bucket.
        self._count = -(-codes.shape[1] * 8 // len(codes).bit_length())
        self._segments = [_Segment(bits) for bits in self._split(codes)]

    def nearest(
        self, query: np.ndarray, k: int, max_distance: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and distances of the ``k`` nearest codes.

        Ties are broken by lowest row index. ``max_distance``, if set, limits the search radius.
        """
        values = [_Segment.values(bits)[0] for bits in self._split(query[None])]
        k = min(k, len(self._codes))
        max_distance = 8 * len(query) if max_distance is None else max_distance
        top_k = np.empty(0, np.int64)
        for step in range(max_distance + 1):
            radius, segment = divmod(step, self._count)
            rows = self._segments[segment].at_radius(values[segment], radius)
            distances = np.bitwise_count(self._codes[rows] ^ query).sum(
                axis=1, dtype=np.int64
            )
            top_k = np.sort(
                np.append(top_k, (distances << 32 | rows)[distances <= max_distance])
            )
            top_k = top_k[run_starts(top_k)[:k]]
            if len(top_k) == k and top_k[-1] >> 32 <= step:
                break
        return top_k & 0xFFFFFFFF, top_k >> 32

    def _split(self, codes: np.ndarray) -> list[np.ndarray]:
        return np.array_split(np.unpackbits(codes, axis=1), self._count, axis=1)


def sign_code(vector: Column) -> Column:
    """Quantize to one bit per element (1 if positive, 0 for NaN). Null for null or empty input."""

    def encode_hex_byte(start: Column) -> Column:
        bits = [F.nanvl(F.get(vector, start + bit), F.lit(0)) > 0 for bit in range(8)]
        value = sum(
            F.when(bit, 128 >> offset).otherwise(0) for offset, bit in enumerate(bits)
        )
        return F.lpad(F.hex(value), 2, "0")

    starts = F.sequence(F.lit(0), F.size(vector) - 1, F.lit(8))
    return F.when(
        F.size(vector) > 0,
        F.unhex(F.array_join(F.transform(starts, encode_hex_byte), "")),
    )


def nearest_codes(
    codes: DataFrame, queries: DataFrame, k: int = 10, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours by Hamming distance.

    Both inputs need ``vec_id`` and a binary ``code``; other columns are ignored. Codes are indexed
    in shards of bounded size, each block of queries is run against every shard, and the per-shard
    results are merged into ``query_id, rank, neighbor_id, distance``.

    A query present in ``codes`` matches itself. Ties are broken by smallest id. Rows with a null id
    or code are dropped and the rest are deduplicated. An id with several codes gets one entry or
    query per code. Short codes are zero-padded. If there are fewer than ``k`` codes, all are
    returned. If either input is empty, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    codes = _filter_valid_codes(codes)
    queries = _filter_valid_codes(queries)
    size_aggs = [F.count("*"), F.coalesce(F.max(F.length("code")), F.lit(0))]
    n_codes, code_bytes = codes.agg(*size_aggs).first()
    n_queries, query_bytes = queries.agg(*size_aggs).first()
    width = max(code_bytes, query_bytes, 1)
    n_shards = n_codes * max(width, 8) // shard_bytes + 1
    search = partial(
        _search_shards,
        codes.withColumn("shard", _hash_partition_id(n_shards)),
        k,
        width,
    )
    top_k = _top_k_neighbors(
        search(queries.withColumn("within", F.lit(8 * width)), range(1)), k
    )
    n_searched = 1
    while n_searched < n_shards:
        kth = top_k.where(F.col("rank") == k).select(
            "query_id", "query_code", "distance"
        )
        bounded = queries.join(
            kth.toDF("vec_id", "code", "within"), ["vec_id", "code"], "left"
        )
        shard_batch = range(n_searched, min(WAVE_GROWTH * n_searched, n_shards))
        top_k = _top_k_neighbors(
            top_k.drop("rank").union(search(bounded, shard_batch)), k
        )
        n_searched = shard_batch.stop
    return top_k.select("query_id", "rank", "neighbor_id", "distance")


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "code"), F.lit(n_partitions)).cast("int")


def _search_shards(
    codes: DataFrame, k: int, width: int, queries: DataFrame, shards: range
) -> DataFrame:
    """Return each query's ``k`` nearest codes per shard, up to its ``within`` distance."""
    parallelism = codes.sparkSession.sparkContext.defaultParallelism
    n_blocks = (
        max(queries.count() // QUERIES_PER_TASK, 4 * parallelism // len(shards)) + 1
    )

    def explode_range(ids: range) -> Column:
        return F.explode(F.sequence(F.lit(ids[0]), F.lit(ids[-1])))

    codes_df = codes.where(F.col("shard").between(shards[0], shards[-1]))
    codes_df = codes_df.withColumn("block", explode_range(range(n_blocks)))
    queries_df = queries.withColumn("shard", explode_range(shards)).withColumn(
        "block", _hash_partition_id(n_blocks)
    )
    return (
        codes_df.groupBy("shard", "block")
        .cogroup(queries_df.groupBy("shard", "block"))
        .applyInArrow(
            lambda shard, block: _search_shard(k, width, shard, block),
            _NEIGHBORS_SCHEMA,
        )
    )


def _top_k_neighbors(candidates: DataFrame, k: int) -> DataFrame:
    """Add a ``rank`` column, keep the top ``k`` candidates per query and checkpoint the result."""
    window = Window.partitionBy("query_id", "query_code").orderBy(
        "distance", "neighbor_id"
    )
    ranked = candidates.withColumn("rank", F.row_number().over(window))
    return checkpoint_and_clean_shuffle(ranked.where(F.col("rank") <= k))


def _filter_valid_codes(df: DataFrame) -> DataFrame:
    deduplicated = materialize(
        df.select(F.col("vec_id").cast("long"), "code").distinct()
    )
    return deduplicated.dropna()


def _code_table(table: pa.Table, width: int) -> np.ndarray:
    padded = b"".join(code.ljust(width, b"\0") for code in table["code"].to_pylist())
    return np.frombuffer(padded, np.uint8).reshape(-1, width)


def _search_shard(k: int, width: int, shard: pa.Table, queries: pa.Table) -> pa.Table:
    shard = shard.sort_by("vec_id")
    codes = _code_table(shard, width)
    # Only the k smallest ids per code can be in the top k; drop the rest to avoid bucket skew.
    order = np.lexsort(codes.T)
    starts = run_starts(*codes[order].T)
    indexed_rows = np.sort(
        order[expand_ranges(starts, np.diff(starts, append=len(order)).clip(max=k))]
    )
    results = [np.empty((3, 0), np.int64)]
    if len(indexed_rows) and queries.num_rows:
        index = MultiIndex(codes[indexed_rows])
        max_distances = queries["within"].to_pylist()
        for query_row, query in enumerate(_code_table(queries, width)):
            rows, distances = index.nearest(query, k, max_distances[query_row])
            results.append(np.stack([np.full_like(rows, query_row), rows, distances]))
    query_rows, rows, distances = np.concatenate(results, axis=1)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_rows),
            "query_code": queries["code"].take(query_rows),
            "neighbor_id": shard["vec_id"].take(indexed_rows[rows]),
            "distance": distances.astype(np.int32),
        }
    )
