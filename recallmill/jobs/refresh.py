"""Rebuild every output from landed pages in a single resumable run."""

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession

from recallmill.jobs.checks import check_equal
from recallmill.jobs.clean import build_fact_table
from recallmill.jobs.dashboard import build_payload, read_payload
from recallmill.jobs.events import build_event_table
from recallmill.jobs.load import load_pages
from recallmill.operators.joins import lookup_join
from recallmill.operators.shaping import merge_summaries
from recallmill.plans.pull_audits import get_latest_pulls
from recallmill.sources.documents import read_document
from recallmill.sources.lookups import Lookups
from recallmill.sources.pulls import Pulls
from recallmill.sources.tables import fingerprint_files
from recallmill.sources.versions import Versions

logger = logging.getLogger(__name__)


def refresh_outputs(
    spark: SparkSession,
    pulls: Pulls,
    lookups: Lookups,
    output_dir: str,
    resume: bool = True,
) -> str:
    """Load, clean, roll up and summarise the latest completed pull of each source.

    The stages write to ``raw``, ``facts``, ``events`` and ``dashboard`` within one version, which
    is published once their totals reconcile. With ``resume``, an incomplete version continues from
    its first incomplete stage, provided that the input files have not changed since it was started.
    """
    input_fingerprint = fingerprint_files(spark, pulls.locations + lookups.locations)
    manifests = pulls.manifests()
    latest_files = lookup_join(
        pulls.files(), get_latest_pulls(manifests), ["pull_id"], "left_semi"
    )
    with Versions(spark, output_dir).publish(
        label=input_fingerprint, resume=resume
    ) as version_dir:

        def run_stage(name: str, job: Callable[[str], str]) -> str:
            completed_dir = Versions(spark, f"{version_dir}/{name}").current()
            logger.info(
                "%s stage %s of %s",
                "Keeping" if completed_dir else "Running",
                name,
                version_dir,
            )
            return completed_dir or job(f"{version_dir}/{name}")

        raw_dir = run_stage("raw", partial(load_pages, latest_files))
        facts = run_stage("facts", partial(build_fact_table, spark, raw_dir, lookups))
        events = run_stage("events", partial(build_event_table, spark, facts, lookups))
        dashboard = run_stage(
            "dashboard", partial(build_payload, facts, events, manifests)
        )
        _check_totals(spark, facts, events, dashboard)
    return version_dir


def _check_totals(spark: SparkSession, facts: str, events: str, dashboard: str) -> None:
    totals = merge_summaries(
        read_document(
            spark, facts, "cleaning_report", "input_rows BIGINT, output_rows BIGINT"
        ),
        read_document(
            spark,
            events,
            "events_report",
            "input_recall_rows BIGINT, output_event_rows BIGINT",
        ),
        read_payload(spark, dashboard).selectExpr(
            "kpis.*",
            "reason_counts.count AS per_cause",
            "event_buckets.count AS per_bucket",
        ),
    ).first()
    check_equal("cleaned recalls", totals.input_rows, totals.output_rows)
    check_equal("recalls rolled up", totals.output_rows, totals.input_recall_rows)
    check_equal("recalls on the dashboard", totals.output_rows, totals.total_recalls)
    check_equal("recalls across causes", totals.output_rows, sum(totals.per_cause))
    check_equal(
        "events on the dashboard", totals.output_event_rows, totals.total_events
    )
    check_equal(
        "events across size buckets", totals.output_event_rows, sum(totals.per_bucket)
    )
