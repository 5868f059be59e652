"""Tests that operations on large stores minimize the number of shuffled rows."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from recallmill.jobs.merge_updates import EventStore
from recallmill.operators import joins
from recallmill.operators.ordering import latest_per_key
from recallmill.queries.data import RecallData
from recallmill.schemas import (
    INITIATION_DATE_COLUMN,
    LONG,
    RECALLS_SCHEMA,
    TEXT,
    make_schema,
)
from recallmill.sources import keyed_table
from recallmill.sources.keyed_table import KeyedTable
from tests.compare import rows
from tests.tables import make_records, update, vary_column


def test_initial_load_shuffles_long_text_columns_once(
    spark, make_data, output_dir, monkeypatch, capsys
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(keyed_table, "MAX_BUCKETS", 4)
    raw = make_records(*vary_column("event_id", [str(i // 2) for i in range(400)]))
    updates = [update(1, "R-21", 1, event_id="900", product_description="moved")]
    data = RecallData(spark, make_data(raw_recalls=raw, recall_updates=updates))
    store = EventStore(spark, output_dir, data.lookups, RECALLS_SCHEMA.names[1:])
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain("formatted")
        original_write(writer, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", explain_and_write)
        store.start_from(data.raw)
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert sum("product_description" in columns for columns in shuffle_inputs) == 1
    assert (
        len(store.recalls.table.read().inputFiles())
        == 4
        == len(store.facts.read().inputFiles())
    )

    changes = store.merge(data.table("recall_updates"))
    assert rows(changes, "event_id", "num_recalls") == [(10, 1), (900, 1)]
    moved_df = store.facts.read().where("recall_number = 'R-21'")
    assert rows(moved_df, "event_id", "product_description") == [(900, "moved")]
    assert rows(store.table.read()) == rows(store.events_of(store.recalls.table.read()))


def test_event_store_rejects_mismatched_bucket_layout(spark, make_data, output_dir):
    data = RecallData(
        spark, make_data(raw_recalls=make_records(*vary_column("event_id", ["1"])))
    )
    EventStore(spark, output_dir, data.lookups).start_from(data.raw)
    with pytest.raises(ValueError, match="another layout"):
        EventStore(spark, output_dir, data.lookups, RECALLS_SCHEMA.names[1:])


def test_latest_per_key_output_is_hash_partitioned_despite_hot_key(spark, as_if_large):
    versions_df = spark.range(200).selectExpr("if(id < 100, null, id % 50) key", "id")
    latest_df = latest_per_key(versions_df, ["key"], ["id"], shares=4)
    assert set(latest_df.collect()) == {
        (None, 99),
        *((key, 150 + key) for key in range(50)),
    }
    partition_check_df = latest_df.selectExpr(
        "spark_partition_id() = pmod(xxhash64(key), 4)", "id"
    )
    assert all(
        in_expected_partition
        for in_expected_partition, _ in partition_check_df.collect()
    )


@pytest.fixture
def joined_rows(configure, monkeypatch):
    """Force all lookups above the broadcast threshold and record each lookup_join's input row count."""
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    original_join, row_counts = joins.lookup_join, []

    def count_and_join(df, *args):
        row_counts.append(df.count())
        return original_join(df, *args)

    monkeypatch.setattr(joins, "lookup_join", count_and_join)
    return row_counts


@pytest.fixture
def stored_pairs(spark, output_dir):
    table = KeyedTable(
        spark, output_dir, make_schema(key=LONG, value=TEXT), ["key"], ["key"]
    )
    table.replace_all(spark.range(5000).selectExpr("id key", "'old' value"))
    return table


def test_large_lookup_prefilters_rows_before_shuffle(spark, stored_pairs, joined_rows):
    matched_df = stored_pairs.rows_for(spark.range(4800, 5100).toDF("key"))
    assert rows(matched_df) == [(key, "old") for key in range(4800, 5000)]
    assert len(joined_rows) == 1 and joined_rows[0] < 600


def test_large_corrections_join_prefilters_rows_before_shuffle(
    spark, make_data, joined_rows
):
    raw = make_records(*vary_column(INITIATION_DATE_COLUMN, ["20200101"] * 1000))
    corrections = [
        {"recall_number": f"R-{i}", INITIATION_DATE_COLUMN: "20210202"}
        for i in range(1, 41)
    ]
    data = RecallData(spark, make_data(raw_recalls=raw, date_corrections=corrections))
    daily_counts = (
        data.cleaned(INITIATION_DATE_COLUMN).groupBy(INITIATION_DATE_COLUMN).count()
    )
    assert rows(daily_counts) == [(date(2020, 1, 1), 960), (date(2021, 2, 2), 40)]
    assert len(joined_rows) == 1 and joined_rows[0] < 150


@pytest.mark.parametrize("how", ["left", "left_semi"])
@pytest.mark.parametrize("words", [1, 1000])
def test_sparse_join_is_exact_with_nulls_duplicates_and_saturated_filter(
    spark, configure, monkeypatch, how, words
):
    configure("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(joins, "MAX_FILTER_WORDS", words)
    df = spark.range(900).selectExpr("nullif(id % 300, 0) key", "id")
    lookup_df = spark.range(200).selectExpr("nullif(id % 100 * 5, 0) key", "id value")
    actual_df = joins.sparse_join(df, lookup_df, ["key"], how)
    expected_df = df.join(lookup_df, "key", how)
    assert sorted(map(str, actual_df.collect())) == sorted(
        map(str, expected_df.collect())
    )


def test_merge_on_read_shuffles_few_unchanged_rows(spark, stored_pairs, joined_rows):
    changes = spark.range(100).selectExpr("id key", "'new' value")
    stored_pairs.upsert(changes, deleted=spark.range(100, 150).toDF("key"))
    unchanged_rows = [(key, "old") for key in range(150, 5000)]
    assert rows(stored_pairs.read()) == rows(changes) + unchanged_rows
    assert len(joined_rows) == 1 and joined_rows[0] < 700


def test_rebuilding_skewed_and_small_events_joins_few_recalls(
    spark, make_data, output_dir, monkeypatch, joined_rows
):
    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 20)
    raw = make_records(
        *vary_column("event_id", [str(max(i, 1000)) for i in range(2000)])
    )
    updates = [
        update(i, f"N-{i}", 1, event_id=str(1000 + i), classification="?")
        for i in range(23)
    ]
    data = RecallData(spark, make_data(raw_recalls=raw, recall_updates=updates))
    store = EventStore(spark, output_dir, data.lookups)
    store.start_from(data.raw)
    changes = store.merge(data.table("recall_updates"))
    assert rows(
        changes, "event_id", "outcome", "num_recalls", "distinct_classifications"
    ) == [
        (1000, "changed", 1002, 2),
        *((event_id, "changed", 2, 2) for event_id in range(1001, 1023)),
    ]
    assert max(joined_rows) < 300
