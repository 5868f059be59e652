"""Incremental dashboard refresh from the update feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.jobs.dashboard import read_payload, read_summary, write_payload
from recallmill.jobs.merge_updates import EventStore
from recallmill.operators.shaping import empty_df
from recallmill.plans.dashboard import apply_summary_delta, build_summary
from recallmill.schemas import PULL_MANIFESTS_SCHEMA, RECALLS_SCHEMA
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.sources.versions import Versions
from recallmill.streaming.job import StreamJob


class LiveDashboard(StreamJob):
    """Propagates new and changed recalls to the fact table, event table and dashboard payload.

    The payload is built from additive counts. Each payload is labelled with the versions of the two
    tables it reflects, so a batch subtracts the counts of its recalls and events at those versions
    and adds their current counts. This makes the update idempotent.
    """

    def __init__(
        self, raw: DataFrame, updates: DataFrame, lookups: Lookups, output_dir: str
    ) -> None:
        """Bootstrap the tables and the initial payload from ``raw``, unless they already exist."""
        super().__init__(updates, output_dir)
        self.events = EventStore(
            self.spark, output_dir, lookups, RECALLS_SCHEMA.names[1:]
        )
        self._payloads = Versions(self.spark, f"{output_dir}/dashboard")
        self.events.start_from(raw)
        if not self._payloads.latest():
            summary = build_summary(self.events.facts.read(), self.events.table.read())
            self._publish(summary, empty_df(self.spark, PULL_MANIFESTS_SCHEMA))

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch into the tables and publish the updated payload."""
        updates = materialize(batch)
        self.events.merge(
            updates,
            afterwards=lambda affected_keys: self._adjust(affected_keys, updates),
        )

    def result(self) -> DataFrame:
        """Return the latest payload as one nested row, dated by the most recently seen update."""
        return read_payload(self.spark, self._payloads.current())

    def _adjust(self, affected_keys: DataFrame, updates: DataFrame) -> None:
        event_ids = affected_keys.select(F.col("event_key").alias("event_id"))

        def summarize(
            facts_version: int | None = None, events_version: int | None = None
        ) -> DataFrame:
            recalls = self.events.facts.rows_for(affected_keys, facts_version)
            return build_summary(
                recalls, self.events.table.rows_for(event_ids, events_version)
            )

        source_versions = map(int, self._payloads.label().split())
        summary = read_summary(self.spark, self._payloads.current())
        update_dates = updates.select(
            F.to_date("seen_at").cast("string").alias("pulled_at")
        )
        self._publish(
            apply_summary_delta(
                summary, leaving=summarize(*source_versions), arriving=summarize()
            ),
            update_dates.union(self.result().select("pull_date")),
        )

    def _publish(self, summary: DataFrame, manifests: DataFrame) -> None:
        source_versions = f"{self.events.facts.versions.latest()} {self.events.table.versions.latest()}"
        with self._payloads.publish(source_versions) as folder:
            write_payload(summary, manifests, folder)
