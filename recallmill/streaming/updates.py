"""Streaming jobs over the recall update feed, which contains late and duplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.keywords import categorize
from recallmill.functions.labels import is_class_i
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import latest_per_key
from recallmill.operators.shaping import empty_df, union_all
from recallmill.plans.cleaning import nullify_missing_tokens
from recallmill.plans.updates import VERSION_ORDER, filter_with_recall_number
from recallmill.schemas import LONG, TEXT, TIMESTAMP_NTZ, make_schema
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.sources.tables import read_table, write_table
from recallmill.sources.versions import Versions
from recallmill.streaming.job import StreamJob
from recallmill.vocabulary import OTHER, TERMINATED

STATUS_KEY = ["status", "classification"]
STATUS_COUNTS_SCHEMA = make_schema(
    status=TEXT, classification=TEXT, recalls=LONG, latest_seen_at=TIMESTAMP_NTZ
)
WEEK_KEY = ["week_start", "category"]


class StatusCounts(StreamJob):
    """Counts recalls by the status and classification of their latest version."""

    def __init__(self, updates: DataFrame, lookups: Lookups, output_dir: str) -> None:
        tokens = lookups.missing_tokens
        key = ["recall_number"]
        versions = filter_with_recall_number(updates, tokens).select(
            *key, *VERSION_ORDER, *STATUS_KEY
        )
        changes = nullify_missing_tokens(
            latest_per_key(versions, key, VERSION_ORDER), tokens
        )
        super().__init__(changes, output_dir)
        self._recalls = KeyedTable(
            self.spark, f"{output_dir}/recalls", changes.schema, key, key
        )
        self._counts = Versions(self.spark, f"{output_dir}/counts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Subtract the batch's recalls from their previous groups and add them to their new ones.

        The counts are labelled with the recalls table version they reflect, so replaying a batch is
        idempotent. Other recalls are read only when a group's most recent recall is removed.
        """
        new_rows = self._recalls.upsert(batch)
        counted_version = int(self._counts.label() or 0)
        old_rows = self._recalls.rows_for(
            new_rows.select("recall_number"), counted_version
        )
        counts = materialize(_apply_count_deltas(self.result(), old_rows, new_rows))
        stale_groups = counts.where(F.col("latest_seen_at").isNull())
        if not stale_groups.isEmpty():
            counts = counts.dropna(subset="latest_seen_at").union(
                self._recount(stale_groups)
            )
        with self._counts.publish(str(self._recalls.versions.latest())) as folder:
            write_table(counts, folder, "cells")

    def result(self) -> DataFrame:
        """Return the current recall count and latest ``seen_at`` per status and classification."""
        if folder := self._counts.current():
            return read_table(self.spark, folder, "cells", STATUS_COUNTS_SCHEMA)
        return empty_df(self.spark, STATUS_COUNTS_SCHEMA)

    def _recount(self, groups: DataFrame) -> DataFrame:
        group_key = F.struct(*STATUS_KEY).alias("cell")
        recalls = self._recalls.read().select(group_key, "seen_at")
        matched = lookup_join(recalls, groups.select(group_key), ["cell"], "left_semi")
        grouped = matched.select("cell.*", "seen_at").groupBy(*STATUS_KEY)
        return grouped.agg(F.count("*"), F.max("seen_at"))


def _apply_count_deltas(
    counts: DataFrame, old_rows: DataFrame, new_rows: DataFrame
) -> DataFrame:
    """Apply deltas to the counts. ``latest_seen_at`` is null if its recall may have been removed."""
    seen_at = F.col("seen_at")
    deltas = [
        old_rows.select(*STATUS_KEY, F.lit(-1).alias("recalls"), seen_at.alias("left")),
        new_rows.select(*STATUS_KEY, F.lit(1).alias("recalls"), seen_at.alias("came")),
    ]
    max_stored = F.max("latest_seen_at")
    max_removed = F.max("left")
    max_added = F.max("came")
    latest = F.when(
        max_removed.isNull() | (max_removed < max_stored) | (max_added >= max_stored),
        F.greatest(max_stored, max_added),
    )
    return (
        union_all([counts, *deltas])
        .groupBy(*STATUS_KEY)
        .agg(F.sum("recalls").alias("recalls"), latest.alias("latest_seen_at"))
        .where(F.col("recalls") > 0)
    )


class WeeklyUpdates(StreamJob):
    """Counts deduplicated updates by cause and by the week they were seen at the source."""

    def __init__(self, updates: DataFrame, lookups: Lookups, output_dir: str) -> None:
        cause = categorize("reason_for_recall", lookups.reason_rules, OTHER)
        changes = (
            updates.select(
                "update_id",
                F.trunc(F.to_date("seen_at"), "week").alias("week_start"),
                cause.alias("category"),
                is_class_i().alias("class_i"),
                (F.col("status") == TERMINATED).alias("terminated"),
            )
            .dropDuplicates(["update_id"])
            .groupBy(*WEEK_KEY)
            .agg(
                F.count("*").alias("updates"),
                F.count_if("class_i").alias("class_i_updates"),
                F.count_if("terminated").alias("terminated_updates"),
            )
        )
        super().__init__(changes, output_dir)
        self._weeks = KeyedTable(
            self.spark, f"{output_dir}/weeks", changes.schema, WEEK_KEY
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the counts changed by the batch, including those for past weeks."""
        self._weeks.upsert(batch)

    def result(self) -> DataFrame:
        """Return the counts by week (starting on Monday) and cause."""
        return self._weeks.read()
