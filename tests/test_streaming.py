"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

import os
import random
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from recallmill.queries import live
from recallmill.queries.cross_checks import load_duckdb_sql
from recallmill.queries.data import RecallData
from recallmill.sources.versions import Versions
from recallmill.streaming import dashboard
from recallmill.streaming.pages import PageCleaner
from recallmill.streaming.updates import StatusCounts
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql, rows
from tests.tables import (
    append_rows,
    make_manifest,
    make_page,
    make_records,
    update,
    vary_column,
)


@pytest.mark.parametrize(
    ("query", "sources"),
    [
        (live.stream_landed_pages, ["raw_pages"]),
        (live.stream_pull_completeness, ["raw_pages", "pull_manifests"]),
        (live.stream_event_rollup, ["raw_recalls"]),
        (live.stream_current_status_counts, ["recall_updates"]),
        (live.stream_weekly_updates, ["recall_updates"]),
    ],
)
def test_replaying_written_but_uncheckpointed_batch_is_idempotent(
    spark, make_data, output_dir, stop_once, query, sources
):
    tables = generate_edge_case_tables(seed=2)
    for name in sources:
        random.Random(0).shuffle(tables[name])
    data_dir = make_data(**{**tables, **{name: tables[name][0::3] for name in sources}})
    query(spark, data_dir, output_dir)

    for name in sources:
        append_rows(data_dir, name, tables[name][1::3])
    stop_once(Versions, "_mark", afterwards=True)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        query(spark, data_dir, output_dir)

    for name in sources:
        append_rows(data_dir, name, tables[name][2::3])
    assert_matches_sql(
        query(spark, data_dir, output_dir), data_dir, load_duckdb_sql(query.__name__)
    )


def test_alert_fires_once_in_batch_where_event_exceeds_100_recalls(
    spark, make_data, output_dir, stop_once
):
    def append_recalls(**counts_by_event):
        event_ids = [
            name[-1] for name, count in counts_by_event.items() for _ in range(count)
        ]
        append_rows(
            data_dir, "raw_recalls", make_records(*vary_column("event_id", event_ids))
        )

    data_dir = make_data(
        raw_recalls=make_records({"event_id": "2", "recall_number": "N/A"})
    )
    append_recalls(event_1=99, event_2=100)
    assert rows(live.stream_mega_event_alerts(spark, data_dir, output_dir)) == []

    append_recalls(event_1=3)
    stop_once(Versions, "_mark", call=2)
    with pytest.raises(StreamingQueryException):
        live.stream_mega_event_alerts(spark, data_dir, output_dir)
    append_recalls(event_1=8, event_3=101)
    alerts = live.stream_mega_event_alerts(spark, data_dir, output_dir)
    assert rows(alerts) == [(1, 110, 102), (3, 101, 101)]


def test_status_counts_drop_empty_groups_and_ignore_stale_updates(
    spark, make_data, output_dir
):
    data_dir = make_data(recall_updates=[update(1, "R-1", 2, status="Ongoing")])
    live.stream_current_status_counts(spark, data_dir, output_dir)
    for version in (update(2, "R-1", 3), update(3, "R-1", 1, status="Completed")):
        append_rows(data_dir, "recall_updates", [version])
        counts = live.stream_current_status_counts(spark, data_dir, output_dir)
        assert rows(counts, "status", "recalls") == [("Terminated", 1)]


def test_status_group_is_recounted_only_when_latest_recall_is_removed(
    spark, make_data, output_dir, stop_once
):
    def apply_updates_and_get_counts(*updates):
        append_rows(data_dir, "recall_updates", list(updates))
        counts = live.stream_current_status_counts(spark, data_dir, output_dir)
        return rows(counts.selectExpr("status", "recalls", "day(latest_seen_at)"))

    data_dir = make_data()
    stop_once(StatusCounts, "_recount")
    apply_updates_and_get_counts(
        *(update(day, f"R-{day}", day, status="N/A") for day in (1, 2, 3))
    )
    assert apply_updates_and_get_counts(update(4, "R-1", 4)) == [
        (None, 2, 3),
        ("Terminated", 1, 4),
    ]
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        apply_updates_and_get_counts(update(5, "R-3", 5))
    assert apply_updates_and_get_counts() == [(None, 1, 2), ("Terminated", 2, 5)]


def test_live_dashboard_drops_superseded_versions_after_restart(
    spark, make_data, output_dir, stop_once
):
    tables = generate_edge_case_tables(seed=3)
    updates = tables["recall_updates"]
    data_dir = make_data(**{**tables, "recall_updates": updates[::2]})
    stop_once(dashboard, "write_payload", call=2)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        live.stream_live_dashboard(spark, data_dir, output_dir)
    assert Versions(spark, f"{output_dir}/dashboard").latest() == 1

    append_rows(data_dir, "recall_updates", updates[1::2])
    flattened_payload = live.stream_live_dashboard(spark, data_dir, output_dir)
    assert_matches_sql(
        flattened_payload, data_dir, load_duckdb_sql("stream_live_dashboard")
    )


def test_new_file_with_old_modification_time_is_processed(spark, make_data, output_dir):
    data_dir = make_data(recall_updates=[update(1, "R-1", 20)])
    live.stream_weekly_updates(spark, data_dir, output_dir)
    os.utime(append_rows(data_dir, "recall_updates", [update(2, "R-2", 1)]), (0, 0))
    weekly_counts = live.stream_weekly_updates(spark, data_dir, output_dir)
    assert rows(weekly_counts, "week_start", "updates") == [
        (date(2026, 6, 29), 1),
        (date(2026, 7, 20), 1),
    ]


def test_pull_is_incomplete_until_all_manifest_pages_arrive(
    spark, make_data, output_dir
):
    manifest = make_manifest(1, day=1, pages=["data/raw/2020_page_000000.json"])
    data_dir = make_data(pull_manifests=[manifest], raw_pages=[make_page(2, 2020)])
    pulls = live.stream_pull_completeness(spark, data_dir, output_dir)
    assert rows(pulls) == [(1, 0, 1, 1, "waiting"), (2, 1, None, None, "no_manifest")]
    append_rows(data_dir, "raw_pages", [make_page(1, 2020)])
    pulls = live.stream_pull_completeness(spark, data_dir, output_dir)
    assert rows(pulls)[0] == (1, 1, 1, 0, "complete")


def test_running_stream_quarantines_malformed_pages(spark, make_data, output_dir):
    data_dir = make_data(raw_pages=[make_page(1, 2020, "R-1")])
    data = RecallData(spark, data_dir)
    cleaner = PageCleaner(data.stream("raw_pages"), data.lookups, output_dir)
    assert cleaner.result().isEmpty()
    stream = cleaner.start(every="100 milliseconds")
    try:
        stream.processAllAvailable()
        append_rows(
            data_dir,
            "raw_pages",
            [{**make_page(1, 2021), "body": "{"}, make_page(1, 2022, "R-2")],
        )
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert rows(cleaner.result(), "recall_number") == [("R-1",), ("R-2",)]
    assert rows(cleaner.unreadable()) == [(1, "2021_page_000000.json")]
