"""Tests for batch job outputs, recovery from interruptions and handling of invalid input."""

import csv
import json
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from recallmill import cli
from recallmill.jobs import dashboard, refresh, star_schema
from recallmill.jobs.bi_extract import build_bi_extract
from recallmill.jobs.checks import ConsistencyCheckError
from recallmill.queries import identity, publishing, quality
from recallmill.queries.cross_checks import load_duckdb_sql
from recallmill.queries.data import RecallData
from recallmill.schemas import EVENTS_SCHEMA, RECALLS_SCHEMA
from recallmill.sources.tables import SchemaMismatchError, table_path, write_table
from recallmill.sources.versions import Versions, resolve_current_folder
from tests.compare import assert_matches_sql, rows
from tests.tables import (
    append_rows,
    make_manifest,
    make_page,
    make_records,
    vary_column,
)


@pytest.fixture
def pulled(make_data):
    """Write three pulls: superseded, latest (with a deliberately truncated page) and incomplete."""
    truncated_page = {
        "pull_id": 2,
        "file_name": "2022_page_000000.json",
        "body": '{"results": [{',
    }
    pages = [
        make_page(1, 2020, "old"),
        make_page(2, 2021, "R-3", event_id="2", termination_date=None),
        make_page(2, 2020, "R-1", "R-2", event_id="10"),
        truncated_page,
        make_page(3, 2020, "unfinished"),
    ]
    return make_data(
        raw_pages=pages,
        pull_manifests=[make_manifest(1, day=1), make_manifest(2, day=2)],
    )


def read_published_json(spark, location, name):
    return json.loads(
        Path(resolve_current_folder(spark, location), f"{name}.json").read_bytes()
    )


def read_published_csv(spark, location, name):
    """Return a CSV reader over one header and the rows of all part files in file name order."""
    parts = sorted(
        Path(resolve_current_folder(spark, location), f"{name}.csv").glob("part-*")
    )
    lines = [part.read_text(encoding="utf-8").splitlines() for part in parts]
    return csv.reader([lines[0][0], *(line for part in lines for line in part[1:])])


def read_published_table(spark, location, name):
    return spark.read.parquet(table_path(resolve_current_folder(spark, location), name))


def test_fresh_install_builds_payload_from_responses_end_to_end(
    spark, make_data, tmp_path
):
    request = {
        "response_id": 1,
        "run_id": 1,
        "range_year": 2020,
        "page_skip": 0,
        "page_limit": 9,
    }
    response = {
        "http_status": 200,
        "received_at": datetime(2026, 7, 4),
        **make_page(1, 2020, "R-1"),
    }
    input_dir = make_data(api_responses=[request | response])
    lookups_dir, landing_dir, publish_dir = (str(tmp_path / name) for name in "abc")
    extract_args = f"extract --recorded {input_dir} --first-year 2020 --output {landing_dir}".split()
    refresh_args = f"refresh --landing {landing_dir} --lookups {lookups_dir} --output {publish_dir}".split()

    cli.main(["init-lookups", "--output", lookups_dir])
    with pytest.raises(SystemExit, match="Nothing has been extracted"):
        cli.main(refresh_args)
    cli.main([*extract_args, "--last-year", "2020"])
    cli.main(refresh_args)
    payload = read_published_json(
        spark, f"{resolve_current_folder(spark, publish_dir)}/dashboard", "payload"
    )
    assert (payload["kpis"]["total_recalls"], payload["pull_date"]) == (1, "2026-07-04")

    with pytest.raises(SystemExit, match="incomplete"):
        cli.main([*extract_args, "--last-year", "2021"])


@pytest.mark.parametrize(
    ("source", "recalls"), [([], 3), (["--source", "https://one.example"], 2)]
)
def test_refresh_uses_latest_recorded_run_per_source(
    spark, make_data, tmp_path, source, recalls
):
    request = {"range_year": 2020, "page_skip": 0, "page_limit": 9, "http_status": 200}
    responses = [
        {"response_id": run, "run_id": run, "received_at": datetime(2026, 7, run)}
        | request
        | page
        for run, page in (
            (1, make_page(1, 2020, "R-1")),
            (2, make_page(2, 2020, "R-2", "R-3")),
        )
    ]
    input_dir = make_data(api_responses=responses)
    landing_dir = tmp_path / "a"
    publish_dir = str(tmp_path / "b")
    year_args = "--first-year 2020 --last-year 2020"
    cli.main(
        [
            *f"extract --recorded {input_dir} {year_args} --output {landing_dir}".split(),
            *source,
        ]
    )
    cli.main(
        f"refresh --landing {landing_dir} --lookups {input_dir} --output {publish_dir}".split()
    )
    payload = read_published_json(
        spark, f"{resolve_current_folder(spark, publish_dir)}/dashboard", "payload"
    )
    assert payload["kpis"]["total_recalls"] == recalls


@pytest.mark.parametrize(
    "command",
    [
        "events --facts {0} --lookups {0}",
        "dashboard --facts {0} --events {0} --page-tables {0}",
        "bi-extract --facts {0} --events {0} --lookups {0}",
    ],
)
def test_stage_rejects_fact_table_missing_required_column(
    spark, make_data, output_dir, command
):
    input_dir = make_data()
    write_table(
        spark.createDataFrame([], RECALLS_SCHEMA).drop("classification"),
        input_dir,
        "recalls",
    )
    with pytest.raises(
        SchemaMismatchError, match="classification should be string but is missing"
    ):
        cli.main([*command.format(input_dir).split(), "--output", output_dir])


def test_drilldown_combines_multiple_filters(spark, make_data, output_dir):
    non_matching = [
        {"state": "TX"},
        {"recall_initiation_date": "20191231"},
        {"event_id": "2"},
    ]
    input_dir = make_data(
        raw_recalls=make_records({}, *non_matching, {"reason_for_recall": "Undeclared"})
    )
    filter_args = (
        "--states CA NY --causes Listeria --date-from 2020-01-01 --buckets 2–5 100+"
    )
    cli.main(
        f"drilldown --data {input_dir} --output {output_dir} {filter_args}".split()
    )
    result_df = read_published_table(spark, output_dir, "drilldown")
    assert rows(result_df, "record_seq", "bucket_choice", "num_recalls") == [
        (1, "2–5, 100+", 4)
    ]


def total_recalls(leaves_df):
    return leaves_df.where("path = 'kpis.total_recalls'").first().number_value


def test_interrupted_refresh_resumes_from_first_incomplete_stage(
    spark, pulled, output_dir, stop_once
):
    stop_once(refresh, "build_event_table")
    with pytest.raises(InterruptedError):
        publishing.refresh_all_outputs(spark, pulled, output_dir)
    assert Versions(spark, output_dir).current() is None

    stop_once(refresh, "load_pages")
    stop_once(refresh, "build_fact_table")
    assert total_recalls(publishing.refresh_all_outputs(spark, pulled, output_dir)) == 3


def test_refresh_restarts_on_new_input_and_publishes_only_if_totals_reconcile(
    spark, pulled, output_dir, stop_once, monkeypatch
):
    stop_once(refresh, "build_fact_table")
    with pytest.raises(InterruptedError):
        publishing.refresh_all_outputs(spark, pulled, output_dir)
    append_rows(pulled, "pull_manifests", [make_manifest(3, day=3)])
    assert total_recalls(publishing.refresh_all_outputs(spark, pulled, output_dir)) == 1

    last_good_version = Versions(spark, output_dir).current()
    original_read = dashboard.read_event_table
    monkeypatch.setattr(
        dashboard, "read_event_table", lambda *args: original_read(*args).limit(0)
    )
    with pytest.raises(ConsistencyCheckError, match="events on the dashboard"):
        publishing.refresh_all_outputs(spark, pulled, output_dir)
    assert Versions(spark, output_dir).current() == last_good_version

    monkeypatch.undo()
    path_args = f"--page-tables {pulled} --lookups {pulled} --output {output_dir}"
    cli.main(["refresh", "--start-over", *path_args.split()])
    assert Versions(spark, output_dir).current() != last_good_version


@pytest.mark.parametrize("event_ids", [[1], [1, 2, 2]])
def test_bi_extract_requires_exactly_one_event_per_id(
    spark, make_data, output_dir, event_ids
):
    input_dir = make_data(
        raw_recalls=make_records(*vary_column("event_id", ["1", "2", None]))
    )
    data = RecallData(spark, input_dir)
    write_table(data.cleaned(*RECALLS_SCHEMA.names), input_dir, "recalls")
    events_df = spark.createDataFrame(
        [{"event_id": event_id} for event_id in event_ids], EVENTS_SCHEMA
    )
    write_table(events_df, input_dir, "events")
    with pytest.raises(ConsistencyCheckError, match="event_id=2"):
        build_bi_extract(spark, input_dir, input_dir, data.lookups, output_dir)
    assert Versions(spark, output_dir).current() is None


def test_star_schema_counts_fact_rows_per_dimension_member(spark, sample_dir):
    members_df = publishing.build_star_schema(spark, sample_dir)
    assert_matches_sql(
        members_df.drop("member_key"), sample_dir, load_duckdb_sql("dimension_members")
    )
    assert len(set(rows(members_df, "dimension", "member_key"))) == members_df.count()


def test_surrogate_keys_are_unique_despite_hash_collisions(
    spark, make_data, output_dir, monkeypatch
):
    monkeypatch.setattr(star_schema, "COLLISION_BITS", 63)
    firms = ["a", "b", "b", "c", "d", "N/A", None]
    input_dir = make_data(
        raw_recalls=make_records(*vary_column("recalling_firm", firms))
    )
    members_df = publishing.build_star_schema(spark, input_dir, output_dir).where(
        "dimension = 'firm'"
    )
    assert dict(rows(members_df, "member", "fact_rows")) == {
        None: 2,
        "a": 1,
        "b": 2,
        "c": 1,
        "d": 1,
    }
    facts_df = read_published_table(spark, output_dir, "recall_facts")
    dim_firm_df = read_published_table(spark, output_dir, "dim_firm")
    joined_df = facts_df.join(dim_firm_df, F.col("firm_key") == F.col("member_key"))
    assert rows(joined_df, "record_seq", "member") == list(
        enumerate([*firms[:5], None, None], start=1)
    )


def test_dropped_duplicates_reference_surviving_record(spark, make_data, output_dir):
    duplicates = vary_column("city", [None, "", ""], recall_number="R-1")
    input_dir = make_data(
        raw_recalls=make_records(
            *duplicates, *vary_column("recall_number", ["N/A", "N/A"])
        )
    )
    deduplicated_df = identity.deduplicate_recalls(spark, input_dir, output_dir)
    assert rows(deduplicated_df, "record_seq", "copies", "versions") == [
        (3, 3, 2),
        (4, 1, 1),
        (5, 1, 1),
    ]
    dropped_df = read_published_table(spark, output_dir, "records").where(
        "fate = 'dropped'"
    )
    assert rows(dropped_df, "record_seq", "city", "replaced_by") == [
        (1, None, 3),
        (2, "", 3),
    ]


def test_invalid_records_are_quarantined_unchanged_and_counted(
    spark, make_data, output_dir
):
    input_dir = make_data(
        raw_recalls=make_records({}, {}, {"recall_number": "R-1", "event_id": "x"})
    )
    quality.validate_raw_recalls(spark, input_dir, output_dir)
    invalid_df = read_published_table(spark, output_dir, "flagged_records")
    expected_problems = ["repeated_recall_number", "bad_event_id"]
    assert rows(invalid_df, "event_id", "problems") == [("x", expected_problems)]
    report = read_published_json(spark, output_dir, "validation_report")
    assert report == {"records": 3, "failed": 1, "passed": 2}
