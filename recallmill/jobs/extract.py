"""Extract from the recall API by year, land the raw pages and record each successful run."""

from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType

from recallmill.plans import paging
from recallmill.schemas import INT, LONG, PULL_MANIFESTS_SCHEMA, TEXT, make_schema
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.pulls import Pulls
from recallmill.sources.scratch import materialize
from recallmill.sources.service import ID_STRIDE, LIVE_RESPONSES_SCHEMA, RecallService
from recallmill.vocabulary import MAX_PAGES_PER_RANGE, PULL_YEARS

LANDED_PAGES_SCHEMA = make_schema(
    pull_id=LONG, range_year=INT, page_skip=INT, file_name=TEXT, body=TEXT
)
PAGINATION_RESULTS_SCHEMA = make_schema(
    run_id=LONG,
    range_year=INT,
    stop_reason=TEXT,
    landed=ArrayType(make_schema(response_id=LONG, file_name=TEXT, records=LONG)),
    run_ok=BooleanType(),
)


class LandingZone(Pulls):
    """The output directory for extraction runs, from recorded responses or the live API."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._spark = spark
        self.locations = [f"{root}/pages", f"{root}/manifests"]
        self._pages = KeyedTable(
            spark, f"{root}/pages", LANDED_PAGES_SCHEMA, ["pull_id", "range_year"]
        )
        self._manifests = KeyedTable(
            spark, f"{root}/manifests", PULL_MANIFESTS_SCHEMA, ["pull_id"]
        )
        self._walks = KeyedTable(
            spark, f"{root}/ranges", PAGINATION_RESULTS_SCHEMA, paging.RANGE_KEY
        )
        self._log = KeyedTable(
            spark, f"{root}/responses", LIVE_RESPONSES_SCHEMA, ["response_id"]
        )

    def land(
        self,
        responses: DataFrame,
        source_url: str | Column,
        years: range = PULL_YEARS,
        max_pages: int = MAX_PAGES_PER_RANGE,
    ) -> None:
        """Upsert the pages of every run in ``responses``; only complete runs get a manifest.

        A year is marked as processed only after its pages and manifest are written. A rerun, even
        after an interruption, lands only years that are unprocessed or whose responses changed.
        """
        pagination_results = materialize(
            paging.paginate_ranges(responses, years, max_pages)
        )
        pending = pagination_results.join(
            self._walks.read(), PAGINATION_RESULTS_SCHEMA.names, "left_anti"
        )
        self._pages.upsert(
            paging.get_landed_pages(responses, pending),
            deleted=pending.withColumnRenamed("run_id", "pull_id"),
        )
        self._manifests.upsert(
            paging.build_run_manifests(responses, pagination_results, source_url),
            deleted=pagination_results.where(~F.col("run_ok")).select(
                F.col("run_id").alias("pull_id")
            ),
        )
        self._walks.upsert(pending)

    def pull(self, client: RecallService, run_id: int, parallel_years: int = 4) -> None:
        """Start or resume a pull from the live API and land its pages.

        ``parallel_years`` sets the batch size, limiting the load on the API. Responses are logged
        after each batch, and completed years are not requested again.
        """

        def read_logged_responses() -> DataFrame:
            return self._log.read().where(F.col("run_id") == run_id)

        pagination_results = paging.paginate_ranges(
            read_logged_responses(), client.years, client.max_pages
        )
        completed_ranges = pagination_results.where(
            ~F.col("stop_reason").isin(*paging.FAILURE_STOP_REASONS)
        )
        completed_years = {
            row.range_year for row in completed_ranges.select("range_year").collect()
        }
        if pending_years := [
            year for year in client.years if year not in completed_years
        ]:
            last_id = self._log.read().agg(F.max("response_id")).first()[0] or 0
            batches = batched([None, *pending_years], parallel_years)
            for batch_id, years in enumerate(
                batches, start=last_id // ID_STRIDE**2 + 1
            ):
                self._log.upsert(client.responses(self._spark, run_id, batch_id, years))
        self.land(read_logged_responses(), client.url, client.years, client.max_pages)

    def exists(self) -> bool:
        """Return whether any run has been written to this landing zone."""
        return self._pages.exists()

    def files(self) -> DataFrame:
        """Return the landed pages with their year and offset."""
        return self._pages.read()

    def manifests(self) -> DataFrame:
        """Return the manifests of completed runs."""
        return self._manifests.read()

    def ranges(self) -> DataFrame:
        """Summarise landed pages, pagination stop reason and run status for each run and year."""
        return paging.summarize_ranges(self._walks.read())

    def failed_ranges(self) -> DataFrame:
        """Return years that blocked a manifest: no response, an error or over the offset limit."""
        return self.ranges().where(
            F.col("stop_reason").isin(*paging.FAILURE_STOP_REASONS)
        )
