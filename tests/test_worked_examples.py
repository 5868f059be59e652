"""Edge case tests for error-prone business rules, with manually calculated expected results."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from recallmill.plans.geography import extract_state_codes
from recallmill.queries.catalog import QUERIES
from recallmill.queries.data import RecallData
from tests.compare import collect_column, rows
from tests.tables import (
    make_manifest,
    make_page,
    make_page_body,
    make_records,
    update,
    vary_column,
)


@pytest.fixture
def run(spark, make_data):
    """Run a named query on raw records built from the given overrides, plus any other tables."""
    return lambda name, *overrides, **tables: QUERIES[name](
        spark, make_data(raw_recalls=make_records(*overrides), **tables)
    )


@pytest.fixture
def data_of(spark, make_data):
    return lambda *overrides, **tables: RecallData(
        spark, make_data(raw_recalls=make_records(*overrides), **tables)
    )


def test_date_correction_overrides_original_regardless_of_validity(data_of):
    corrections = [
        {"recall_number": number, "recall_initiation_date": date_str}
        for number, date_str in (
            ("R-1", "20121207"),
            ("R-2", "20121207"),
            ("R-3", "never"),
        )
    ]
    recalls = vary_column(
        "recall_initiation_date", ["02121207", None, "20200101", "02121207"]
    )
    cleaned_df = data_of(*recalls, date_corrections=corrections).cleaned(
        "record_seq", *recalls[0]
    )
    corrected = date(2012, 12, 7)
    assert collect_column(cleaned_df, "recall_initiation_date") == [
        corrected,
        corrected,
        None,
        date(212, 12, 7),
    ]


def test_state_requires_exact_code_and_us_country(data_of):
    locations = vary_column("state", ["CA", "ca", " CA", "AS", None]) + vary_column(
        "country", ["USA", None]
    )
    cleaned_df = data_of(*locations).cleaned("record_seq", "state", "state_raw")
    assert collect_column(cleaned_df, "state") == ["CA", *[None] * 6]
    assert collect_column(cleaned_df, "state_raw") == [
        "CA",
        "ca",
        " CA",
        "AS",
        None,
        "CA",
        "CA",
    ]


def test_blank_initiators_map_to_unknown_before_null_normalization(data_of):
    data = data_of(*vary_column("voluntary_mandated", ["", "N/A", "n/a", None]))
    recalls_df = data.recalls("record_seq", "voluntary_mandated")
    assert collect_column(recalls_df, "voluntary_mandated") == [
        "Unknown",
        "Unknown",
        None,
        None,
    ]


@pytest.mark.parametrize(
    ("source", "values", "measure", "expected"),
    [
        (
            "classification",
            ["Class III", "Class I", None],
            "classification_primary",
            "Class I",
        ),
        ("classification", ["Zeta", "Alpha"], "classification_primary", "Zeta"),
        ("classification", ["N/A", "Alpha"], "classification_primary", None),
        (
            "classification",
            ["Class I", "CLASS I", "N/A", None],
            "distinct_classifications",
            2,
        ),
        ("status", ["Terminated", "Completed", "Pending"], "status", "Completed"),
        ("status", ["Terminated", None], "status", "Terminated"),
        ("status", ["Terminated", None], "event_termination_date", None),
        (
            "termination_date",
            ["20200101", None],
            "event_termination_date",
            date(2020, 1, 1),
        ),
        (
            "reason_for_recall",
            ["salmonella", "listeria"],
            "reason_category_primary",
            "Listeria",
        ),
        (
            "reason_for_recall",
            ["x", "y", "listeria"],
            "reason_category_primary",
            "Other",
        ),
        ("state", [None, "TX", "CA"], "state", "TX"),
        ("recall_number", ["N/A", None, "R-1", "R-1"], "num_recalls", 2),
    ],
)
def test_event_measures(data_of, source, values, measure, expected):
    assert rows(data_of(*vary_column(source, values)).events(measure)) == [
        (1, expected)
    ]


def test_open_recalls_are_censored_at_as_of_date(run):
    open_recall = {"status": "Ongoing", "termination_date": None}
    terminated = vary_column(
        "termination_date", ["20200111", "20200121", None, "20190101"]
    )
    curve_df = run(
        "resolution_survival_curve",
        *terminated,
        open_recall,
        {"termination_date": "20270101"},
    )
    assert rows(curve_df) == [
        ("Class I", 10, 4, 1, 0.75),
        ("Class I", 20, 3, 1, pytest.approx(0.5)),
    ]


def test_date_suggestion_requires_exactly_one_valid_candidate(run):
    def make_recall(initiation_date, report_date, classification_date=None):
        dates = {
            "report_date": report_date,
            "center_classification_date": classification_date,
        }
        return {"recall_initiation_date": initiation_date, **dates}

    suggestions_df = run(
        "suggest_date_corrections",
        make_recall("02121207", "20130123", "20130114"),
        make_recall("02121207", "20130123", "20121206"),
        make_recall("02121207", None),
        make_recall("20121207", "20130123"),
    )
    expected = [(1, 1, date(2012, 12, 7)), (2, 0, None), (3, 0, None)]
    assert rows(suggestions_df, "record_seq", "fits", "suggested_date") == expected


def test_cross_filter_view_ignores_its_own_selection(run):
    selections = [{"selection_id": 1, "states": ["CA", "CA"], "categories": ["Other"]}]
    texas_recall = {"state": "TX", "reason_for_recall": "odd"}
    views_df = run("cross_filter_views", {}, texas_recall, saved_selections=selections)
    assert rows(views_df) == [(1, "map", "TX", 1), (1, "reason", "Listeria", 1)]


def test_drilldown_is_empty_for_date_only_or_null_selection(run):
    selections = [
        {"selection_id": 1, "states": [], "date_from": date(2000, 1, 1)},
        {"selection_id": 2, "states": [None]},
    ]
    assert run(
        "detail_drilldown", {}, {"state": None}, saved_selections=selections
    ).isEmpty()


def test_extract_range_over_cap_is_bisected_to_single_day(spark, make_data):
    same_day_records = make_records(*[{"recall_initiation_date": "20201231"}] * 3)
    ranges_df = QUERIES["plan_extract_ranges"](
        spark, make_data(raw_recalls=same_day_records), caps=[2]
    )
    ranges_2020 = rows(
        ranges_df.where("year(range_start) = 2020"),
        "range_start",
        "records",
        "overflows",
    )
    assert ranges_2020[:2] == [
        (date(2020, 1, 1), 0, False),
        (date(2020, 7, 2), 0, False),
    ]
    assert ranges_2020[-1] == (date(2020, 12, 31), 3, True)


def test_reverting_to_previous_status_creates_new_version(run):
    updates = [
        update(4, "R-1", 2, status="Ongoing"),
        update(3, "R-1", 2, status="Completed"),
        update(2, "R-1", 3, status="Ongoing"),
        update(1, "R-1", 4),
    ]
    history_df = run("recall_status_history", {}, recall_updates=updates)
    reopened_at = datetime(2026, 7, 2)
    closed_at = datetime(2026, 7, 4)
    assert rows(history_df, "version", "status", "valid_from", "valid_to") == [
        (1, "Terminated", None, reopened_at),
        (2, "Ongoing", reopened_at, closed_at),
        (3, "Terminated", closed_at, None),
    ]


def test_pulls_are_diffed_chronologically_using_last_record_per_recall(run):
    pages = [
        make_page(2, 2020, "gone", "same", "moved"),
        make_page(1, 2020, "same", "new", city="Salem"),
        make_page(1, 2021, "same"),
        make_page(1, 2022, "moved", state="TX", city=None),
    ]
    manifests = [make_manifest(2, day=1), make_manifest(1, day=2)]
    assert rows(
        run("diff_consecutive_pulls", raw_pages=pages, pull_manifests=manifests)
    ) == [
        (1, "gone", 2, "removed", None),
        (1, "moved", 2, "changed", "city,state"),
        (1, "new", 2, "added", None),
    ]


def test_firms_are_fuzzy_matched_only_within_same_city(run):
    firm_cities = [
        ("Acme Inc", "Salem"),
        ("Acne", "Salem"),
        ("ACNE", "Dover"),
        ("Acnes", "Dover"),
    ]
    firm_cities += [("Acmes", "N/A"), ("Acme", "N/A"), ("Amce", "Salem")]
    entities_df = run(
        "resolve_firm_entities",
        *({"recalling_firm": f, "city": c} for f, c in firm_cities),
    )
    assert rows(entities_df) == [
        ("acme", "acme", 3, 5),
        ("acmes", "acmes", 1, 1),
        ("acne", "acme", 3, 5),
        ("acnes", "acme", 3, 5),
        ("amce", "amce", 1, 1),
    ]


def test_product_category_uses_last_keyword_of_first_matching_phrase(run):
    expected = {
        "Sparkling apple cider, 1 L, with cherry": "Beverages",
        "Creamy PEANUT BUTTER": "Nuts and Seeds",
        "Lentil soup with rice": "Soups",
        "Açaí bowls": "Fruit",
        "Dried cherries": "Fruit",
        "Lot 5, " * 3000 + "smoked trout": "Seafood",
        "Teapot": "Uncategorized",
        None: "Uncategorized",
    }
    products_df = run(
        "categorize_products", *vary_column("product_description", expected)
    )
    assert dict(rows(products_df, "product_description", "food_category")) == expected


def test_lift_uses_event_shares_not_recall_shares(run):
    tuna_listeria = {"product_description": "tuna", "event_id": "2"}
    tuna_other = {**tuna_listeria, "event_id": "3", "reason_for_recall": "odd"}
    assert rows(run("food_category_causes", {}, {}, {}, tuna_listeria, tuna_other)) == [
        ("Dairy and Eggs", "Listeria", 3, 1, 1.5),
        ("Seafood", "Listeria", 1, 1, 0.75),
        ("Seafood", "Other", 1, 1, 1.5),
    ]


def test_malformed_body_counts_as_failure_and_does_not_overwrite_total(run):
    # The truncated and non-JSON bodies are synthetic test data.
    response_specs = [
        (None, 200, make_page_body([{}], total=5)),
        (None, 200, make_page_body([{}], total=9)[:-9]),
        (2020, 200, "<html>Oops</html>"),
        (2021, 503, None),
        (2021, 200, make_page_body([{}])),
        (2022, 404, "Not found"),
    ]
    request = {
        "run_id": 1,
        "page_skip": 0,
        "page_limit": 2,
        "received_at": datetime(2026, 7, 1),
    }
    responses = [
        {
            "response_id": idx,
            "range_year": year,
            "http_status": status,
            "body": body,
            **request,
        }
        for idx, (year, status, body) in enumerate(response_specs)
    ]
    assert rows(run("extraction_run_health", api_responses=responses)) == [
        (1, 6, 3, 5, 1, 21, 4)
    ]


def test_month_end_counts_include_months_without_changes(run):
    updates = [
        update(1, "R-1", 5),
        {**update(2, "R-1", 1), "seen_at": datetime(2026, 9, 3)},
    ]
    missing_status = vary_column("status", ["", "N/A"])
    counts_df = run(
        "month_end_status_counts", {}, *missing_status, recall_updates=updates
    )
    assert rows(counts_df, "month_end", "status", "recalls") == [
        (date(2026, *month_end), *status_count)
        for month_end in ((7, 31), (8, 31), (9, 30))
        for status_count in ((None, 2), ("Terminated", 1))
    ]


def test_ambiguous_state_codes_match_only_standalone_or_in_list(spark, sample_dir):
    expected = {
        "SOLD IN TEXAS OR CALIFORNIA": "TX CA",
        "SOLD IN TX OR CA, IF THAT IS OK": "TX CA",
        "SHIPPED TO IN, OR AND ME ONLY": "IN OR ME",
        "Distributed in OR through shops": "OR",
        "HI": "HI",
        "west\nvirginia, Arkansas and Washington, D.C.": "WV AR DC",
    }
    state_names = RecallData(spark, sample_dir).lookups.state_names
    input_df = spark.createDataFrame(zip(expected), "text string")
    result_df = input_df.select(
        "text", F.array_join(extract_state_codes(F.col("text"), state_names), " ")
    )
    assert dict(rows(result_df)) == expected


def test_negative_lags_are_counted_and_implausible_years_flagged(run):
    recalls = vary_column(
        "recall_initiation_date", ["20200110", "20200116", "20200125", "21060101"]
    )
    lags_df = run("reporting_lag_by_year", *recalls).where("milestone = 'reported'")
    assert rows(lags_df, "year", "n", "median", "negative_lags", "plausible_year") == [
        (2020, 2, 7.0, 1, True),
        (2106, 0, None, 1, False),
    ]


def test_every_date_fix_is_listed_with_outcome_and_supported_flag(run):
    fixes = {
        "R-1": "20200110",
        "R-2": "20200111",
        "R-3": "20200101",
        "R-4": "2020",
        "R-9": "",
    }
    corrections = [
        {"recall_number": n, "recall_initiation_date": date_str}
        for n, date_str in fixes.items()
    ]
    missing_dates = {"center_classification_date": "", "report_date": None}
    audit_df = run(
        "applied_date_fixes", {}, {}, missing_dates, {}, date_corrections=corrections
    )
    assert rows(audit_df, "recall_number", "old_date", "outcome", "supported") == [
        ("R-1", "20200101", "changed", True),
        ("R-2", "20200101", "changed", False),
        ("R-3", "20200101", "unchanged", None),
        ("R-4", "20200101", "changed", False),
        ("R-9", None, "unmatched", None),
    ]


def test_surge_compares_event_count_to_trailing_twelve_month_baseline(run):
    event_dates = {"1": "20190115", "2": "20190601", "3": "20200131", "4": "20200701"}
    recalls = [
        {"event_id": event, "recall_initiation_date": date_str}
        for event, date_str in event_dates.items()
    ]
    monthly_df = run("cause_surge_months", *recalls, *recalls)
    assert monthly_df.count() == 21 * 12 + 6
    assert rows(monthly_df.where("events > 0").drop("category")) == [
        (date(2019, 1, 1), 1, 0, 0, True),
        (date(2019, 6, 1), 1, 1 / 12, pytest.approx((1 / 12) ** 0.5), True),
        (date(2020, 1, 1), 1, 2 / 12, pytest.approx((5 / 33) ** 0.5), False),
        (date(2020, 7, 1), 1, 1 / 12, pytest.approx((1 / 12) ** 0.5), True),
    ]


def test_quantity_parsing_requires_leading_amount_and_unit(run):
    quantities = ["1,206 Cartons (approx.)", " 3.5cartons", "2 Caisses à 6"]
    quantities += ["12,34 jars", "7", "ca. 5 kg", None]
    totals_df = run("recalled_quantities", *vary_column("product_quantity", quantities))
    assert rows(totals_df, "unit", "recalls", "total_amount") == [
        (None, 4, None),
        ("caisses", 1, 2.0),
        ("cartons", 2, 1209.5),
    ]


def test_cross_filter_severity_with_state_selection(run):
    recalls = [{}, {"classification": "N/A", "recall_number": ""}, {"state": "TX"}]
    selections = [{"selection_id": 1, "states": ["CA"]}]
    views_df = run("cross_filter_severity", *recalls, saved_selections=selections)
    assert rows(views_df.where("label != 'TX'").drop("selection_id")) == [
        ("map", "CA", "% Class I (Most Severe)", 0.5),
        ("map", "CA", "Avg Severity Score", 1.5),
        ("map", "CA", "Recall Count", 1.0),
        ("reason", "Listeria", None, 0.0),
        ("reason", "Listeria", "Class I", 1.0),
        ("trend", "2020", None, 0.0),
        ("trend", "2020", "Class I", 1.0),
    ]
    assert views_df.where("label = 'TX'").count() == 3


def test_filters_do_not_affect_event_sizes_or_largest_event(run):
    recalls = [{}, {"state": "TX"}, *vary_column("event_id", ["2", None], state="TX")]
    selections = [{"selection_id": 1}, {"selection_id": 2, "states": ["TX"]}]
    drilldown_df = run("combined_drilldown", *recalls, saved_selections=selections)
    callout_matches = F.col("callout").endswith("2 recalls")
    assert rows(
        drilldown_df,
        "selection_id",
        "bucket_choice",
        "ordinal",
        "num_recalls",
        callout_matches,
    ) == [
        (1, "2–5", 1, 2, True),
        (1, "2–5", 2, 2, True),
        (2, "2–5", 1, 2, True),
        (2, "none", 1, 2, True),
        (2, "none", 2, 1, None),
        (2, "none", 3, None, None),
    ]


def test_backlog_carries_forward_open_recalls_and_excludes_invalid_dates(run):
    open_recall = {
        "recall_initiation_date": "19990101",
        "status": "Ongoing",
        "termination_date": "",
    }
    invalid_recalls = vary_column("termination_date", ["", "20191231"])
    backlog_df = run("open_recall_backlog", {}, open_recall, *invalid_recalls)
    monthly_df = backlog_df.where(
        "classification = 'Class I' AND year(month_start) = 2020"
    )
    assert [row[2:] for row in rows(monthly_df)[:3]] == [
        (1, 0, 2),
        (0, 0, 2),
        (0, 1, 1),
    ]


def test_repeat_recalls_within_one_year_match_on_normalized_firm_name(run):
    events = [("1", "20210101", "Acme"), ("2", "20220101", "ACME, Inc.")]
    events += [("3", "20230102", "acme llc"), ("4", "20230102", "Acme Foods")]
    columns = ("event_id", "recall_initiation_date", "recalling_firm")
    firms_df = run(
        "repeat_recall_firms", *(dict(zip(columns, event)) for event in events)
    )
    assert rows(firms_df) == [
        ("acme", 3, 3, 3, date(2021, 1, 1), date(2023, 1, 2), 365, 1)
    ]


def test_refiled_recalls_merge_events_transitively_into_one_incident(run):
    recalls = vary_column("event_id", ["5", "9"]) + vary_column(
        "event_id", ["2", "9"], recall_number=""
    )
    updates = [update(1, "R-1", 1, event_id="7"), update(2, "R-2", 1, event_id="007")]
    incidents_df = run("merge_refiled_events", *recalls, recall_updates=updates)
    assert rows(incidents_df) == [
        (2, 2, 1, 0),
        (5, 5, 3, 2),
        (7, 5, 3, 2),
        (9, 5, 3, 2),
    ]


def test_pull_audits_report_missing_stale_and_malformed_pages(run):
    # The truncated body is synthetic test data.
    pages = [
        make_page(1, 2020, "a"),
        make_page(1, 2021, "b"),
        {**make_page(1, 2022), "body": "{"},
        make_page(2, 2020),
    ]
    manifest_paths = [
        *(f"data/{year}_page_000000.json" for year in (2019, 2020, 2020)),
        None,
    ]
    tables = {
        "raw_pages": pages,
        "pull_manifests": [make_manifest(1, 1, pages=manifest_paths, total=5)],
    }
    assert rows(run("ingest_reconciliation", **tables)) == [
        (1, 5, 2, 2, 3, 2020, 1, 24_999)
    ]
    audit_rows = rows(run("stale_page_audit", **tables))
    assert [
        (pull_id, name[:4], *finding) for pull_id, name, *finding in audit_rows
    ] == [
        (1, "2019", "missing", None),
        (1, "2021", "unlisted", 1),
        (1, "2022", "unlisted", None),
        (1, "2022", "unreadable", None),
        (2, "2020", "no_manifest", 0),
    ]


def test_schema_drift_treats_null_fields_as_present_and_new_fields_as_undeclared(run):
    body = make_page_body([{"city": "Reno"}, {"city": None, "City": 1}, {}])
    drift_df = run("page_field_drift", raw_pages=[{**make_page(1, 2020), "body": body}])
    assert rows(
        drift_df.where("field IN ('city', 'City', 'state')").drop("pull_id")
    ) == [
        ("City", False, 1, 0, 2),
        ("city", True, 2, 1, 1),
        ("state", True, 0, 0, 3),
    ]


def test_cube_counts_distinct_events_and_distinguishes_nulls_from_rollups(run):
    cube_df = run(
        "cross_filter_cube", {}, {"state": "TX"}, {"state": "?", "event_id": None}
    )
    assert rows(
        cube_df.where("grain IN (3, 7)"), "grain", "state", "recalls", "events"
    ) == [
        (3, None, 1, 0),
        (3, "CA", 1, 1),
        (3, "TX", 1, 1),
        (7, None, 3, 1),
    ]


def test_lenient_state_matching_applies_only_to_us_records(run):
    locations = vary_column("state", ["CA", " tx", "NEW YORK", "Calif."])
    locations += vary_column("country", ["usa", None])
    assert rows(
        run("standardize_state_names", *locations), "method", "state_raw", "state"
    ) == [
        ("code", " tx", "TX"),
        ("code", "CA", "CA"),
        ("exact", "CA", "CA"),
        ("name", "NEW YORK", "NY"),
        ("not_us", "CA", None),
        ("unknown", "Calif.", None),
    ]
