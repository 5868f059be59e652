"""Flatten landed pages into the raw table."""

from pyspark.sql import DataFrame

from recallmill.jobs.together import run_concurrently
from recallmill.plans.pages import (
    flatten_in_source_order,
    parse_pages,
    find_unreadable_pages,
)
from recallmill.schemas import INT, LONG, RECORD_FIELDS, TEXT, make_schema
from recallmill.sources.scratch import materialize
from recallmill.sources.tables import write_table
from recallmill.sources.versions import Versions

# The raw table schema plus lineage columns identifying each record's source.
LOADED_RECORDS_SCHEMA = make_schema(
    pull_id=LONG,
    file_name=TEXT,
    page_index=INT,
    load_order=LONG,
    record_seq=LONG,
    **RECORD_FIELDS
)


def load_pages(files: DataFrame, output_dir: str) -> str:
    """Publish ``raw_recalls`` in source order and list unparseable files in ``unreadable_pages``.

    Returns the published folder, as every stage does.
    """
    pages = materialize(parse_pages(files))
    with Versions(files.sparkSession, output_dir).publish() as folder:
        run_concurrently(
            files.sparkSession,
            lambda: write_table(
                find_unreadable_pages(pages), folder, "unreadable_pages"
            ),
            lambda: write_table(flatten_in_source_order(pages), folder, "raw_recalls"),
        )
    return folder
