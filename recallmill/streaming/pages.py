"""Streaming jobs over landed pages and pull manifests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallmill.functions.labels import case_when
from recallmill.functions.pages import manifest_file_names
from recallmill.plans.cleaning import clean_records
from recallmill.plans.pages import (
    PAGE_KEY,
    flatten_pages,
    filter_page_files,
    parse_pages,
    find_unreadable_pages,
)
from recallmill.schemas import (
    INT,
    LONG,
    RECALLS_SCHEMA,
    TEXT,
    TEXT_COLUMNS,
    make_schema,
)
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.streaming.job import StreamJob

PAGE_KEY_SCHEMA = make_schema(pull_id=LONG, file_name=TEXT)
PAGE_FACTS_SCHEMA = StructType(
    [*PAGE_KEY_SCHEMA, *make_schema(page_index=INT), *RECALLS_SCHEMA[1:]]
)
PULL_STATES_SCHEMA = make_schema(
    pull_id=LONG,
    arrived_pages=LONG,
    listed_pages=LONG,
    awaited_pages=LONG,
    pull_state=TEXT,
)

# Sentinel file name for a pull's manifest. It cannot collide with a real file name.
MANIFEST_ENTRY = "/"


class PageCleaner(StreamJob):
    """Cleans each page as it lands and appends its records to a fact table."""

    def __init__(self, files: DataFrame, lookups: Lookups, output_dir: str) -> None:
        super().__init__(files, output_dir)
        self._lookups = lookups
        self._recalls = KeyedTable(
            self.spark, f"{output_dir}/recalls", PAGE_FACTS_SCHEMA, keys=[]
        )
        self._unreadable = KeyedTable(
            self.spark, f"{output_dir}/unreadable", PAGE_KEY_SCHEMA, PAGE_KEY
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Parse the batch once and append its records, unless the batch is already committed."""
        if self._recalls.versions.label() == str(batch_id):
            return
        pages = materialize(parse_pages(batch, TEXT_COLUMNS))
        self._unreadable.upsert(find_unreadable_pages(pages))
        recalls = clean_records(
            flatten_pages(pages), self._lookups, PAGE_FACTS_SCHEMA.names
        )
        self._recalls.upsert(recalls, label=str(batch_id))

    def result(self) -> DataFrame:
        """Return the cleaned records from all pages processed so far."""
        return self._recalls.read()

    def unreadable(self) -> DataFrame:
        """Return the unreadable pages quarantined so far."""
        return self._unreadable.read()


class PullTracker(StreamJob):
    """Tracks whether all pages in a pull's manifest have arrived, before or after the manifest.

    State is keyed by file rather than by pull, so even a large pull is distributed across all tasks.
    """

    def __init__(self, files: DataFrame, manifests: DataFrame, output_dir: str) -> None:
        manifest_entries = F.explode(
            F.array_append(manifest_file_names(F.col("pages")), MANIFEST_ENTRY)
        )
        arrived_pages = filter_page_files(files).select(
            *PAGE_KEY, F.lit(True).alias("is_page")
        )
        file_entries = arrived_pages.union(
            manifests.select("pull_id", manifest_entries, F.lit(False))
        )
        changes = file_entries.groupBy(*PAGE_KEY).agg(
            F.bool_or("is_page").alias("arrived"),
            F.bool_or(~F.col("is_page")).alias("listed"),
        )
        super().__init__(changes, output_dir)
        self._files = KeyedTable(
            self.spark,
            f"{output_dir}/files",
            changes.schema,
            PAGE_KEY,
            bucket_by=["pull_id"],
        )
        self._pulls = KeyedTable(
            self.spark, f"{output_dir}/pulls", PULL_STATES_SCHEMA, ["pull_id"]
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the batch's files, then recompute the state of the affected pulls."""
        affected_pull_ids = self._files.upsert(batch).select("pull_id")
        is_manifest = F.col("file_name") == MANIFEST_ENTRY
        is_listed = F.col("listed") & ~is_manifest
        has_manifest = F.bool_or(is_manifest)
        files_by_pull = self._files.rows_for(affected_pull_ids).groupBy("pull_id")
        counts = files_by_pull.agg(
            F.count_if("arrived").alias("arrived_pages"),
            F.when(has_manifest, F.count_if(is_listed)).alias("listed_pages"),
            F.when(has_manifest, F.count_if(is_listed & ~F.col("arrived"))).alias(
                "awaited_pages"
            ),
        )
        pending = F.col("awaited_pages")
        state = case_when(
            [(pending == 0, "complete"), (pending > 0, "waiting")], "no_manifest"
        )
        self._pulls.upsert(counts.withColumn("pull_state", state))

    def result(self) -> DataFrame:
        """Return each pull's page counts and state: ``no_manifest``, ``waiting`` or ``complete``."""
        return self._pulls.read()
