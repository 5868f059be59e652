"""Tests for extracting pages from the recall API into the landing zone."""

import io
import json
from datetime import datetime
from urllib.error import HTTPError

import pytest

from recallmill.jobs.extract import LandingZone
from recallmill.schemas import API_RESPONSES_SCHEMA
from recallmill.sources import service
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.service import RecallService
from tests.compare import rows
from tests.fake_service import FakeRecallApi
from tests.tables import make_page_body

URL = "https://recalls.example/food.json"
REPORT_DATES = ["20200101"] * 3 + ["20211231"] * 4 + ["02121207"]
ONE_YEAR = range(2020, 2021)


def make_recall_service(transport, **settings):
    paging = {"page_size": 2, "max_pages": 3, "attempts": 2, "pause_seconds": 0}
    return RecallService(
        URL, range(2019, 2022), transport=transport, **paging, **settings
    )


def recorded(spark, *responses):
    """Build a response DataFrame (run 1, page size 2) from ``(year, offset, status, body)``."""
    received_at = datetime(2026, 3, 8, 2, 30, 5, 120)
    response_rows = [
        (response_id, 1, year, offset, 2, status, received_at, body)
        for response_id, (year, offset, status, body) in enumerate(responses)
    ]
    return spark.createDataFrame(response_rows, API_RESPONSES_SCHEMA)


def test_live_pull_paginates_each_year_and_retries_after_outage(
    spark, tmp_path, output_dir
):
    landing = LandingZone(spark, output_dir)
    landing.pull(
        make_recall_service(FakeRecallApi(REPORT_DATES, tmp_path, outages=1)), run_id=5
    )
    assert rows(landing.ranges(), "range_year", "pages", "records", "stop_reason") == [
        (2019, 0, 0, "not_found"),
        (2020, 2, 3, "short"),
        (2021, 2, 4, "not_found"),
    ]
    file_names = [
        f"{year}_page_00000{offset}.json" for year in (2020, 2021) for offset in (0, 2)
    ]
    assert rows(landing.manifests().drop("pulled_at")) == [
        (5, URL, 8, [2019, 2021], file_names)
    ]


def test_open_ended_ranges_include_mistyped_year(spark, tmp_path, output_dir):
    landing = LandingZone(spark, output_dir)
    landing.pull(
        make_recall_service(FakeRecallApi(REPORT_DATES, tmp_path), open_ended=True),
        run_id=1,
    )
    assert rows(landing.ranges(), "range_year", "records") == [
        (2019, 1),
        (2020, 3),
        (2021, 4),
    ]


@pytest.mark.parametrize("open_ended", [False, True])
def test_year_over_offset_cap_is_fully_extracted_in_date_ranges(
    spark, tmp_path, output_dir, open_ended
):
    dates = [f"2021{month:02d}{day:02d}" for month in range(1, 8) for day in (1, 2, 2)]
    landing = LandingZone(spark, output_dir)
    landing.pull(
        make_recall_service(FakeRecallApi(dates, tmp_path, 1), open_ended=open_ended),
        run_id=1,
    )
    pages = rows(landing.files(), "file_name", "body")
    landed_records = [
        record for _, body in pages for record in json.loads(body)["results"]
    ]
    assert [record["recall_initiation_date"] for record in landed_records] == dates
    assert rows(landing.manifests(), "pages") == [([name for name, _ in pages],)]


def test_single_day_over_offset_cap_fails_without_manifest(spark, tmp_path, output_dir):
    landing = LandingZone(spark, output_dir)
    landing.pull(
        make_recall_service(FakeRecallApi(["20200101"] * 7, tmp_path)), run_id=1
    )
    failed_df = landing.failed_ranges()
    assert rows(failed_df, "range_year", "records", "stop_reason") == [(2020, 6, "cap")]
    assert landing.manifests().isEmpty()


def test_resumed_pull_requests_only_failed_years(spark, tmp_path, output_dir):
    landing = LandingZone(spark, output_dir)
    transport = FakeRecallApi(REPORT_DATES[:4], tmp_path, outages=2)
    landing.pull(make_recall_service(transport), run_id=1)
    assert rows(landing.failed_ranges(), "range_year", "stop_reason") == [
        (2021, "error")
    ]
    landing.pull(make_recall_service(transport), run_id=1)
    assert landing.failed_ranges().isEmpty() and landing.manifests().count() == 1
    assert landing.files().count() == 3
    assert (transport.requests(2020), transport.requests(2021)) == (2, 3)


@pytest.mark.parametrize("stopped_write", [2, 3])
def test_retrying_interrupted_landing_causes_no_data_loss_or_duplicates(
    spark, output_dir, stop_once, configure, stopped_write
):
    configure("spark.sql.session.timeZone", "America/New_York")
    full_page = make_page_body([{}, {}])
    partial_page = ' {"results":[{"city":"Caf\\u00e9"}]}\n'
    count_response = (None, 0, 200, make_page_body([], total=3))
    responses_df = recorded(
        spark, count_response, (2020, 0, 200, full_page), (2020, 2, 200, partial_page)
    )
    landing = LandingZone(spark, output_dir)
    stop_once(KeyedTable, "upsert", call=stopped_write)
    with pytest.raises(InterruptedError):
        landing.land(responses_df, URL, ONE_YEAR)
    landing.land(responses_df, URL, ONE_YEAR)
    assert rows(landing.files(), "page_skip", "body") == [
        (0, full_page),
        (2, partial_page),
    ]
    manifest_rows = rows(landing.manifests(), "pulled_at", "total_reported_by_api")
    assert manifest_rows == [("2026-03-08T02:30:05.000120+00:00", 3)]


def test_failed_restart_leaves_no_stale_pages(spark, output_dir):
    landing = LandingZone(spark, output_dir)
    ok_response = (2020, 0, 200, make_page_body([{}]))
    landing.land(recorded(spark, ok_response), URL, ONE_YEAR)
    landing.land(recorded(spark, ok_response, (2020, 0, 500, None)), URL, ONE_YEAR)
    assert landing.files().isEmpty() and landing.manifests().isEmpty()


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (HTTPError(URL, 404, "Not Found", None, io.BytesIO(b"{}")), (404, "{}")),
        (TimeoutError(), (None, None)),
    ],
)
def test_http_get_returns_response_instead_of_raising(monkeypatch, failure, answer):
    def failing_urlopen(url, timeout):
        raise failure

    monkeypatch.setattr(service, "urlopen", failing_urlopen)
    assert service.http_get(URL) == answer
