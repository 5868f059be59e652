import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recallmill.llm.hamming_search import MultiIndex, nearest_codes, sign_code
from tests.compare import rows
from tests.llm.corpus import table


def codes(spark, input_rows):
    data = [(*row, "clash", "clash") for row in input_rows]
    extra_types = dict.fromkeys(["shard", "distance"], pa.string())
    return table(spark, data, vec_id=pa.int64(), code=pa.binary(), **extra_types)


def hamming_distance(left, right):
    left, right = (int.from_bytes(bytes(code), "little") for code in (left, right))
    return (left ^ right).bit_count()


@pytest.mark.parametrize(
    ("count", "width"), [(1, 1), (3, 9), (700, 1), (700, 5), (3000, 16)]
)
def test_multi_index_matches_full_scan(count, width):
    rng = np.random.default_rng(count)
    code_matrix = rng.integers(0, 256, (count, width), dtype=np.uint8)
    index = MultiIndex(code_matrix)
    for query in [*code_matrix[:5], *~code_matrix[:5]]:
        full_scan = [
            (hamming_distance(code, query), row) for row, code in enumerate(code_matrix)
        ]
        neighbors, distances = index.nearest(query, 10)
        assert list(zip(distances, neighbors)) == sorted(full_scan)[:10]
        for radius in (0, int(distances[len(distances) // 2])):
            radius_neighbors, radius_distances = index.nearest(query, 10, radius)
            assert list(zip(radius_distances, radius_neighbors)) == [
                hit for hit in sorted(full_scan)[:10] if hit[0] <= radius
            ]


@pytest.mark.parametrize(
    "shard_bytes", [400, 30], ids=["full shards", "shards smaller than k"]
)
def test_sharded_search_handles_duplicates_ties_and_edge_case_rows(spark, shard_bytes):
    rng = random.Random(10)
    valid_rows = [(i, b"same" if i % 3 == 0 else rng.randbytes(4)) for i in range(300)]
    valid_rows += [(300, b""), (301, b"s"), (1, b"samf")]
    input_rows = [*valid_rows, valid_rows[2], (None, b"same"), (302, None)]
    query_rows = [valid_rows[0], valid_rows[2], valid_rows[301], (999, b"longer")]
    queries_df = codes(spark, [*query_rows, query_rows[0], (None, b"a"), (5, None)])
    expected = []
    for query_id, query in query_rows:
        neighbors = sorted(
            (hamming_distance(query, code), vec_id) for vec_id, code in valid_rows
        )[:5]
        expected += [
            (query_id, rank, vec_id, distance)
            for rank, (distance, vec_id) in enumerate(neighbors, 1)
        ]
    assert (
        rows(nearest_codes(codes(spark, input_rows), queries_df, 5, shard_bytes))
        == expected
    )


def test_handles_empty_and_single_row_inputs(spark):
    single_row_df = codes(spark, [(1, b"a")])
    empty_df = codes(spark, [])
    assert (
        nearest_codes(empty_df, single_row_df).isEmpty()
        and nearest_codes(single_row_df, empty_df).isEmpty()
    )
    assert rows(nearest_codes(single_row_df, single_row_df)) == [(1, 1, 1, 0)]


def test_sign_code_sets_bits_for_positive_values(spark):
    vectors = [([1, -1, 0, None, float("nan"), 2, 0.1, -0.0, 3],), ([],), (None,)]
    vectors_df = table(spark, vectors, vector=pa.list_(pa.float32()))
    actual = [
        code for [code] in vectors_df.select(sign_code(F.col("vector"))).collect()
    ]
    assert actual == [bytes([0b10000110, 0b10000000]), None, None]
