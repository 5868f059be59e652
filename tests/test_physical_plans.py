"""Tests for the physical plan properties that queries need to scale to large datasets."""

import re

import pytest

from recallmill.plans.dashboard import PAYLOAD_INPUTS, build_summary
from recallmill.plans.events import EVENT_MEASURES, roll_up_events
from recallmill.plans.pages import flatten_in_source_order, parse_pages
from recallmill.queries.catalog import QUERIES
from recallmill.queries.data import RecallData
from recallmill.schemas import RECALLS_SCHEMA
from recallmill.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def count_scans(plan):
    return plan.count("ReadSchema:")


def test_cleaning_avoids_shuffle_when_corrections_are_small(spark, sample_dir, plan_of):
    assert (
        count_shuffles(
            plan_of(RecallData(spark, sample_dir).cleaned(*RECALLS_SCHEMA.names))
        )
        == 0
    )


def test_cleaning_codegen_stays_within_jit_method_size_limit(
    spark, sample_dir, configure, capsys
):
    configure("spark.sql.adaptive.enabled", "false")
    RecallData(spark, sample_dir).recalls(*RECALLS_SCHEMA.names).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert (
        max(map(int, method_sizes))
        <= int(spark.conf.get("spark.sql.codegen.hugeMethodLimit"))
        <= 8000
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("name", ["recalls_with_event_context"])
def test_tables_above_threshold_are_not_broadcast(spark, sample_dir, plan_of, name):
    assert "Broadcast" not in plan_of(QUERIES[name](spark, sample_dir))


def test_event_measures_share_one_shuffle(spark, sample_dir, plan_of):
    measures = [name for name in EVENT_MEASURES if name != "distinct_classifications"]
    plan = plan_of(RecallData(spark, sample_dir).events(*measures))
    assert count_shuffles(plan) == 1 and "partial_min" in plan and "Window" not in plan


def test_full_rollup_and_payload_each_scan_facts_once(spark, sample_dir, plan_of):
    facts = materialize(RecallData(spark, sample_dir).recalls(*RECALLS_SCHEMA.names))
    plan = plan_of(roll_up_events(facts))
    assert (count_scans(plan), count_shuffles(plan)) == (1, 2) and not re.search(
        "Join|collect_set", plan
    )
    plan = plan_of(
        build_summary(facts.select(*PAYLOAD_INPUTS), materialize(roll_up_events(facts)))
    )
    assert (count_scans(plan), count_shuffles(plan)) == (2, 1)


@pytest.mark.usefixtures("as_if_large")
def test_page_bodies_are_scanned_once_and_never_shuffled(spark, sample_dir, plan_of):
    parsed_df = parse_pages(RecallData(spark, sample_dir).table("raw_pages"))
    plan = plan_of(parsed_df)
    assert (count_scans(plan), count_shuffles(plan)) == (1, 0)
    assert "body" not in plan_of(flatten_in_source_order(materialize(parsed_df)))


def test_file_name_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["ingest_reconciliation"](spark, sample_dir))
    assert "StringContains(file_name,_page_)" in plan


@pytest.mark.parametrize(
    "name",
    [
        "label_event_sizes",
        "cross_filter_views",
        "date_range_kpis",
        "open_recall_backlog",
    ],
)
def test_queries_avoid_cross_joins_and_python_udfs(spark, sample_dir, plan_of, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(QUERIES[name](spark, sample_dir))
    )
