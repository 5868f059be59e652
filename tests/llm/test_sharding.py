from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from recallmill.llm import queries
from recallmill.llm.sharding import assign_shards, write_shards
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_document_rows,
)


def assert_balanced_and_contiguous(sharded_df, num_shards):
    positions = rows(sharded_df, "shard", "slot")
    sizes = Counter(shard for shard, _ in positions)
    assert positions == [
        (shard, slot) for shard in range(num_shards) for slot in range(sizes[shard])
    ]
    assert {
        sizes[shard] - len(positions) // num_shards for shard in range(num_shards)
    } <= {0, 1}


def test_shards_and_slot_ranges_are_stratified_by_source(spark, as_if_large):
    counts = {"web": 400, "books": 130, None: 61, "rare": 9}
    sources = [source for source, count in counts.items() for _ in range(count)]
    docs_df = make_documents_df(
        spark, [(max(i, 200), "text", source) for i, source in enumerate(sources)]
    )
    sharded_df = assign_shards(docs_df, 7)
    assert_balanced_and_contiguous(sharded_df, 7)
    columns = ("shard", "slot", "source", "doc_id")
    assignments = rows(sharded_df, *columns)
    shards = [[row for row in assignments if row[0] == shard] for shard in range(7)]
    for segment in [*shards, assignments[:20], assignments[250:290]]:
        segment_counts = Counter(source for _, _, source, _ in segment)
        assert all(
            abs(segment_counts[source] - n * len(segment) / 600) < 2
            for source, n in counts.items()
        )
    assert assignments == rows(assign_shards(docs_df.repartition(3), 7), *columns)
    assert assignments != rows(assign_shards(docs_df, 7, seed=5), *columns)


def test_write_shards_round_trips_edge_case_rows_in_slot_order(spark, output_dir):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    extra_columns = {
        "shard": F.lit("old"),
        "notes": F.create_map(F.lit("id"), "doc_id"),
    }
    write_shards(assign_shards(docs_df.withColumns(extra_columns), 3), output_dir)
    output_df = spark.read.parquet(output_dir)
    assert Counter(
        collect_document_rows(output_df.drop("shard", "slot", "notes"))
    ) == Counter(make_edge_case_rows())
    assert_balanced_and_contiguous(output_df, 3)
    files = sorted(Path(output_dir, "shard=0").glob("*.parquet"))
    slots = [slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()]
    assert slots == [0, 1, 2, 3]


@pytest.mark.parametrize("texts", [[], ["fewer", "than shards"]])
def test_handles_fewer_rows_than_shards(spark, texts):
    assert_balanced_and_contiguous(assign_shards(make_documents_df(spark, texts), 4), 4)


def test_sample_shards_are_balanced_and_contiguous(spark, sample_dir):
    assert_balanced_and_contiguous(
        queries.shard_layout(spark, sample_dir), queries.SHARDS
    )
