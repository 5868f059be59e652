"""Parse landed page files, given as ``(pull_id, file_name, body)`` rows, into records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.pages import is_page_name, parse_page_results, result_count
from recallmill.operators.ordering import OrderedGroups
from recallmill.schemas import RECORD_SCHEMA, select_fields
from recallmill.sources.scratch import materialize

PAGE_KEY = ["pull_id", "file_name"]


def filter_page_files(files: DataFrame) -> DataFrame:
    """Keep files that match the page naming pattern, excluding manifests and unrelated files."""
    return files.where(is_page_name(F.col("file_name")))


def count_page_records(files: DataFrame) -> DataFrame:
    """Return each page's record count as ``records``, or null if the page is unreadable."""
    return filter_page_files(files).select(
        *PAGE_KEY, result_count(F.col("body")).alias("records")
    )


def parse_pages(
    files: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Replace each page's body with its parsed ``results`` and their count, ``records``.

    Both are null if the page is unreadable, even if valid records precede the corruption. Missing
    fields are null. Persisting this table lets downstream queries avoid reparsing the bodies.
    """
    parsed = (
        filter_page_files(files)
        .withColumn("results", _parse_results(fields))
        .drop("body")
    )
    return parsed.withColumn("records", F.array_size("results").cast("bigint"))


def find_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the keys of parsed or counted pages that are truncated, not JSON or missing results."""
    return pages.where(F.col("records").isNull()).select(*PAGE_KEY)


def flatten_pages(pages: DataFrame) -> DataFrame:
    """Explode parsed pages to one row per record: page columns, ``page_index`` and record fields."""
    return _explode_records(pages, F.col("results"))


def parse_page_records(
    files: DataFrame, fields: Sequence[str] = tuple(RECORD_SCHEMA.names)
) -> DataFrame:
    """Parse files directly into the ``flatten_pages`` format, for when only records are needed."""
    return _explode_records(filter_page_files(files), _parse_results(fields))


def flatten_in_source_order(pages: DataFrame) -> DataFrame:
    """Flatten persisted, parsed pages into records numbered in source order.

    ``load_order`` is the position within a pull and ``record_seq`` the position across pulls, both
    1-based. They are derived from running totals of page sizes, which avoids sorting the records.
    """
    record_count = F.col("records")
    page_sizes = pages.select(*PAGE_KEY, record_count).where(record_count > 0)
    page_offsets = materialize(
        OrderedGroups(page_sizes, ["pull_id"], ["file_name"])
        .sliced()
        .with_running_total("in_pull", record_count)
        .as_one_group()
        .with_running_total("overall", record_count)
        .result()
        .select(
            *PAGE_KEY,
            (F.col("in_pull") - record_count + 1).alias("first_in_pull"),
            (F.col("overall") - record_count + 1).alias("first_overall"),
        )
    )
    return flatten_pages(pages.join(page_offsets, PAGE_KEY)).select(
        *PAGE_KEY,
        "page_index",
        (F.col("first_in_pull") + F.col("page_index")).alias("load_order"),
        (F.col("first_overall") + F.col("page_index")).alias("record_seq"),
        *RECORD_SCHEMA.names,
    )


def _parse_results(fields: Sequence[str]) -> Column:
    return parse_page_results(F.col("body"), select_fields(RECORD_SCHEMA, fields))


def _explode_records(pages: DataFrame, results: Column) -> DataFrame:
    metadata_columns = [
        name for name in pages.columns if name not in ("body", "results", "records")
    ]
    records = pages.select(*metadata_columns, F.posexplode(results))
    return records.select(*metadata_columns, F.col("pos").alias("page_index"), "col.*")
