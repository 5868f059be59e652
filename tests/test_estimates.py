"""Check the error bounds of approximate and sampled queries against exact results."""

import pytest

from recallmill.queries import durations, quality, wording
from recallmill.queries.cross_checks import load_duckdb_sql
from tests.awkward import generate_edge_case_tables
from tests.compare import connect_duckdb, rows
from tests.tables import make_records


@pytest.fixture(params=["sample", "awkward", "blank"])
def data_dir(request, sample_dir, make_data):
    if request.param == "blank":
        return make_data(raw_recalls=[{"record_seq": 1}])
    return (
        sample_dir
        if request.param == "sample"
        else make_data(**generate_edge_case_tables())
    )


def run_exact_query(data_dir, sql):
    """Run ``sql`` in DuckDB, with the cleaned ``recalls`` table as a CTE, and return its rows."""
    return (
        connect_duckdb(data_dir)
        .sql(f"WITH recalls AS ({load_duckdb_sql('recalls')}) {sql}")
        .fetchall()
    )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT period, name, count(value), count(DISTINCT value)
        FROM (
            SELECT unnest(['all', coalesce(year::VARCHAR, 'undated')]) AS period, raw_recalls.*
            FROM raw_recalls JOIN recalls USING (record_seq)
        )
        UNPIVOT INCLUDE NULLS (
            value FOR name IN (recall_number, event_id, recalling_firm, reason_for_recall)
        )
        GROUP BY ALL ORDER BY ALL
        """,
    )
    estimates = rows(quality.approx_distinct_by_year(spark, data_dir))
    assert [row[:3] for row in estimates] == [row[:3] for row in exact_rows]
    for estimate, exact in zip(estimates, exact_rows):
        assert estimate[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_distinct_count_includes_empty_string_and_excludes_null(spark, make_data):
    input_dir = make_data(
        raw_recalls=make_records({"recall_number": "", "event_id": None})
    )
    overall_df = quality.approx_distinct_by_year(spark, input_dir).where(
        "period = 'all'"
    )
    estimates = dict(rows(overall_df, "column_name", "approx_distinct"))
    assert (estimates["recall_number"], estimates["event_id"]) == (1, 0)


def test_empty_input_returns_only_overall_period(spark, make_data):
    estimates_df = quality.approx_distinct_by_year(spark, make_data())
    assert (
        rows(estimates_df, "period", "filled", "approx_distinct") == [("all", 0, 0)] * 4
    )


def test_frequent_values_are_complete_and_within_error_bounds(spark, data_dir):
    [(total,)] = run_exact_query(data_dir, "SELECT count(*) FROM raw_recalls")
    exact_rows = run_exact_query(
        data_dir,
        """
        SELECT name, value, count(*) FROM raw_recalls
        UNPIVOT (value FOR name IN (event_id, recalling_firm, city, reason_for_recall)) GROUP BY ALL
        """,
    )
    exact_counts = {row[:2]: row[2] for row in exact_rows}
    estimates = {
        row[:2]: row[2] for row in rows(quality.approx_frequent_values(spark, data_dir))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= set(estimates)
    for key, count in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * total
            and abs(count - exact_counts[key]) <= 0.001 * total
        )


def test_quantile_rank_error_is_within_one_percent(spark, data_dir):
    sql = "SELECT state, category, list(days) FROM recalls WHERE days IS NOT NULL GROUP BY ALL"
    days_by_group = {row[:2]: row[2] for row in run_exact_query(data_dir, sql)}
    estimates = rows(durations.approx_resolution_quantiles(spark, data_dir))
    assert {row[:2]: row[2] for row in estimates} == {
        key: len(days) for key, days in days_by_group.items()
    }
    for state, category, n, *quantiles in estimates:
        days = days_by_group[state, category]
        assert quantiles == sorted(quantiles) and set(quantiles) <= set(days)
        for probability, estimate in zip((0.25, 0.5, 0.75, 0.95), quantiles):
            assert sum(day < estimate for day in days) <= (probability + 0.01) * n + 1
            assert sum(day <= estimate for day in days) >= (probability - 0.01) * n - 1


def test_samples_up_to_twenty_unclassified_reasons_per_year(spark, data_dir):
    population = run_exact_query(
        data_dir,
        """
        SELECT year, count(*) OVER (PARTITION BY year), record_seq, raw_recalls.reason_for_recall
        FROM recalls JOIN raw_recalls USING (record_seq) WHERE category = 'Other'
        """,
    )
    sample = rows(wording.sample_other_reasons(spark, data_dir))
    sampled_records = {(year, *rest) for year, _, *rest in sample}
    assert sampled_records <= set(population) and len(sampled_records) == len(sample)
    expected_ranks = {
        (year, i + 1) for year, size, *_ in population for i in range(min(size, 20))
    }
    assert {row[:2] for row in sample} == expected_ranks and len(sample) == len(
        expected_ranks
    )
