"""Check that stored tables converge regardless of batching, ordering, replays or interruptions."""

import pytest

from recallmill.jobs import year_store
from recallmill.jobs.merge_updates import EventStore, RecallStore, split_update_batches
from recallmill.jobs.year_store import YearStore
from recallmill.queries.cross_checks import load_duckdb_sql
from recallmill.queries.data import RecallData
from recallmill.sources import keyed_table
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.versions import Versions
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, rows
from tests.tables import make_manifest, make_page, make_records, update, vary_column


def test_merge_handles_out_of_order_replayed_and_interrupted_batches(
    spark, make_data, output_dir, stop_once
):
    input_dir = make_data(**generate_edge_case_tables(seed=1))
    data = RecallData(spark, input_dir)
    store = RecallStore(spark, output_dir, data.lookups)
    store.start_from(data.raw)
    earlier_batch, later_batch = split_update_batches(data.table("recall_updates"), 2)
    store.merge(later_batch)
    stop_once(Versions, "_mark", call=2)
    with pytest.raises(InterruptedError):
        store.merge(earlier_batch)
    store.start_from(data.raw)
    store.merge(earlier_batch)

    assert store.newer_versions(data.table("recall_updates")).isEmpty()
    assert_matches_sql(
        store.table.read(), input_dir, load_duckdb_sql("upsert_recall_updates")
    )
    missing_key_filter = "coalesce(recall_number, '') IN ('', 'N/A')"
    rejected_sql = f"SELECT DISTINCT * FROM recall_updates WHERE {missing_key_filter}"
    assert_matches_sql(store.rejected_updates.read(), input_dir, rejected_sql)


@pytest.fixture
def event_store(spark, make_data, output_dir):
    """Return a three-event store and updates that reassign, reopen, insert and resend recalls."""
    updates = [
        update(1, "R-1", 1, event_id="2"),
        update(2, "R-3", 1, event_id="2", status="Ongoing"),
        update(3, "R-9", 1, event_id="4"),
        update(4, "R-4", 1, event_id="3"),
    ]
    raw = make_records(*vary_column("event_id", ["1", "2", "2", "3"]))
    data = RecallData(spark, make_data(raw_recalls=raw, recall_updates=updates))
    store = EventStore(spark, output_dir, data.lookups)
    store.start_from(data.raw)
    return store, data.table("recall_updates")


def test_merge_reports_only_changed_events_and_is_idempotent(event_store):
    store, updates_df = event_store
    assert rows(
        store.merge(updates_df), "event_id", "outcome", "num_recalls", "status"
    ) == [
        (1, "removed", None, None),
        (2, "changed", 3, "Ongoing"),
        (4, "added", 1, "Terminated"),
    ]
    assert store.merge(updates_df).isEmpty()
    assert rows(store.table.read()) == rows(store.events_of(store.recalls.table.read()))


@pytest.mark.parametrize("recalls_stored", [False, True])
def test_interrupted_merge_recovers_when_retried_with_additional_updates(
    event_store, stop_once, recalls_stored
):
    store, updates_df = event_store
    stop_once(RecallStore, "merge", afterwards=recalls_stored)
    with pytest.raises(InterruptedError):
        store.merge(updates_df)
    new_update_df = updates_df.sparkSession.createDataFrame(
        [update(5, "R-9", 2, event_id="5")], updates_df.schema
    )
    store.merge(updates_df.union(new_update_df))
    assert rows(store.table.read(), "event_id", "num_recalls") == [
        (2, 3),
        (3, 1),
        (5, 1),
    ]
    assert rows(store.table.read()) == rows(store.events_of(store.recalls.table.read()))


def test_load_overwrites_only_years_with_records_in_pull(spark, make_data, output_dir):
    pages = [
        make_page(1, 2020, "a", "b"),
        make_page(1, 2021, "c"),
        make_page(2, 2020, "d"),
        make_page(2, 2021),
    ]
    manifests = [make_manifest(1, day=1), make_manifest(2, day=2)]
    data = RecallData(spark, make_data(raw_pages=pages, pull_manifests=manifests))
    store = YearStore(spark, output_dir)
    for pull_id in (1, 2, 1, 2):
        manifest_df = data.table("pull_manifests").where(f"pull_id = {pull_id}")
        store.load(data.table("raw_pages"), manifest_df)
    assert rows(store.table.read(), "year", "recall_number") == [
        (2020, "d"),
        (2021, "c"),
    ]


def capture_return_values(monkeypatch, target, name):
    """Spy on the named function and return a list that collects its return values."""
    original, results = getattr(target, name), []

    def spy(*args):
        results.append(original(*args))
        return results[-1]

    monkeypatch.setattr(target, name, spy)
    return results


def test_load_parses_only_pulls_listed_in_manifests(
    spark, make_data, output_dir, monkeypatch
):
    pages = [make_page(pull_id, 2020, "a") for pull_id in (1, 2, 3, 4)]
    manifests = [make_manifest(1, day=1), make_manifest(3, day=2)]
    data = RecallData(spark, make_data(raw_pages=pages, pull_manifests=manifests))
    parsed_dfs = capture_return_values(monkeypatch, year_store, "parse_pages")
    YearStore(spark, output_dir).load(
        data.table("raw_pages"), data.table("pull_manifests")
    )
    assert [rows(df, "pull_id") for df in parsed_dfs] == [[(1,), (3,)]]


def test_merging_one_recall_reads_one_bucket_per_store(
    spark, make_data, output_dir, monkeypatch
):
    monkeypatch.setattr(keyed_table, "BUCKET_BYTES", 4000)
    monkeypatch.setattr(keyed_table, "MAX_BUCKETS", 8)
    raw = make_records(
        *vary_column("event_id", [str(number // 2) for number in range(400)])
    )
    updates = [update(1, "R-21", 1, event_id="10", status="Ongoing")]
    data = RecallData(spark, make_data(raw_recalls=raw, recall_updates=updates))
    store = EventStore(spark, output_dir, data.lookups)
    store.start_from(data.raw)
    tables = store.recalls.table, store.facts, store.table
    files_per_table = [table.read().inputFiles() for table in tables]
    assert all(len(files) >= 4 for files in files_per_table)

    lookup_dfs = capture_return_values(monkeypatch, KeyedTable, "rows_for")
    changes_df = store.merge(data.table("recall_updates"))
    assert rows(changes_df, "event_id", "num_recalls", "status") == [(10, 2, "Ongoing")]
    scanned_files = [file for df in lookup_dfs for file in df.inputFiles()]
    assert [
        sum(file in files for file in scanned_files) for files in files_per_table
    ] == [1, 1, 1]
