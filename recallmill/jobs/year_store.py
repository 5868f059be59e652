"""A raw store keyed by source and year, where a pull overwrites only the years it contains."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.functions.pages import page_year
from recallmill.operators.joins import lookup_join
from recallmill.plans.pages import flatten_pages, parse_pages
from recallmill.plans.pull_audits import PULL_ORDER
from recallmill.schemas import INT, LONG, RECORD_FIELDS, TEXT, make_schema
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.scratch import materialize
from recallmill.vocabulary import TERMINATED

YEAR_KEY = ["source_url", "year"]
PULL_METADATA_FIELDS = {
    "source_url": TEXT,
    "year": INT,
    "pulled_at": TEXT,
    "pull_id": LONG,
}
STORED_RECORDS_SCHEMA = make_schema(
    **PULL_METADATA_FIELDS, file_name=TEXT, page_index=INT, **RECORD_FIELDS
)


class YearStore:
    """Stores the records of the latest non-empty pull for each source and year."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        metadata_schema = make_schema(**PULL_METADATA_FIELDS)
        self.table = KeyedTable(
            spark, f"{root}/records", STORED_RECORDS_SCHEMA, YEAR_KEY, YEAR_KEY
        )
        self._holders = KeyedTable(
            spark, f"{root}/holders", metadata_schema, YEAR_KEY, YEAR_KEY
        )

    def load(self, files: DataFrame, manifests: DataFrame) -> None:
        """Load the pulls in ``manifests`` as if they were applied sequentially, oldest first.

        Only their pages are parsed, once, and no stored record is read. A year is overwritten in
        full, and only by a newer pull than the stored one, so repeated or stale loads are no-ops.
        Pull metadata is written last, so retrying an interrupted load reprocesses its years.
        """
        pulls = materialize(manifests.select("source_url", *PULL_ORDER))
        min_id, max_id = pulls.agg(F.min("pull_id"), F.max("pull_id")).first()
        # The range predicate is pushed down to the scan, which skips the files of other pulls.
        files_in_range = files.where(F.col("pull_id").between(min_id, max_id))
        files_with_year = files_in_range.withColumn(
            "year", page_year(F.col("file_name"))
        ).dropna(subset="year")
        pages = materialize(
            parse_pages(lookup_join(files_with_year, pulls, ["pull_id"], "inner"))
        )
        pull_order = F.struct(*PULL_ORDER)
        incoming_pulls = (
            pages.where("records > 0")
            .groupBy(*YEAR_KEY)
            .agg(F.max(pull_order).alias("offered"))
        )
        stored_pulls = self._holders.rows_for(pages.select(*YEAR_KEY)).select(
            *YEAR_KEY, pull_order.alias("held")
        )
        newer_pulls = materialize(
            incoming_pulls.join(stored_pulls, YEAR_KEY, "left")
            .where(F.col("held").isNull() | (F.col("offered") > F.col("held")))
            .select(*YEAR_KEY, "offered.*")
        )
        pages_to_load = lookup_join(
            pages, newer_pulls, ["pull_id", "year"], "left_semi"
        )
        self.table.upsert(flatten_pages(pages_to_load))
        self._holders.upsert(newer_pulls)

    def contents(self) -> DataFrame:
        """Return the pull ID, record count and terminated count for each stored source and year."""
        by_year = self.table.read().groupBy(*YEAR_KEY, "pull_id")
        terminated_count = F.count_if(F.col("status") == TERMINATED)
        return by_year.agg(
            F.count("*").alias("records"), terminated_count.alias("terminated")
        )
