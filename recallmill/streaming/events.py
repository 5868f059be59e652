"""Streaming jobs that aggregate incoming raw records by event."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.operators.shaping import empty_df
from recallmill.plans.cleaning import clean_records, nullify_missing_tokens
from recallmill.plans.events import (
    build_partial_aggregates,
    build_events_from_raw,
    merge_partial_aggregates,
    get_rollup_input_columns,
)
from recallmill.schemas import LONG, RECALLS_SCHEMA, make_schema
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.streaming.job import StreamJob
from recallmill.vocabulary import MEGA_EVENT_SIZE

LIVE_MEASURES = (
    "num_recalls",
    "status",
    "classification_primary",
    "first_recall_initiation_date",
    "event_termination_date",
)
# Raw columns required to clean other columns.
CLEANING_INPUTS = ("recall_number", "country")
ALERTS_SCHEMA = make_schema(event_id=LONG, size_at_alert=LONG, batch_id=LONG)


class EventRollup(StreamJob):
    """Incrementally maintains an event table with the same measures as the batch rollup.

    Each event row stores partial aggregates for its measures. A micro-batch is cleaned and
    aggregated like any table, hot keys included, then merged with the affected events' partials.
    """

    def __init__(
        self,
        raw: DataFrame,
        lookups: Lookups,
        output_dir: str,
        measures: Sequence[str] = LIVE_MEASURES,
    ) -> None:
        self._inputs = get_rollup_input_columns(measures)
        super().__init__(
            raw.select(*dict.fromkeys([*self._inputs, *CLEANING_INPUTS])), output_dir
        )
        self._lookups = lookups
        self._measures = measures
        schema = build_partial_aggregates(
            empty_df(self.spark, RECALLS_SCHEMA), measures
        ).schema
        key = ["event_id"]
        self._events = KeyedTable(self.spark, f"{output_dir}/events", schema, key, key)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Merge the batch's records into their events, unless the batch is already committed."""
        if self._events.versions.label() == str(batch_id):
            return
        cleaned = clean_records(batch, self._lookups, self._inputs)
        recalls = nullify_missing_tokens(cleaned, self._lookups.missing_tokens)
        batch_partials = materialize(build_partial_aggregates(recalls, self._measures))
        partials = batch_partials.union(
            self._events.rows_for(batch_partials.select("event_id"))
        )
        self._events.upsert(
            merge_partial_aggregates(partials, self._measures), label=str(batch_id)
        )

    def result(self) -> DataFrame:
        """Return all events processed so far, with their measures."""
        return self._events.read().select("event_id", *self._measures)


class MegaEventAlerts(StreamJob):
    """Emits one alert per event, in the batch where it first exceeds ``threshold`` recalls."""

    def __init__(
        self,
        raw: DataFrame,
        lookups: Lookups,
        output_dir: str,
        threshold: int = MEGA_EVENT_SIZE,
    ) -> None:
        sizes = build_events_from_raw(raw, lookups, ["num_recalls"])
        super().__init__(sizes.where(F.col("num_recalls") > threshold), output_dir)
        key = ["event_id"]
        self._sizes = KeyedTable(self.spark, f"{output_dir}/sizes", sizes.schema, key)
        self.alerts = KeyedTable(
            self.spark, f"{output_dir}/alerts", ALERTS_SCHEMA, key, key
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert the sizes of events over the threshold and alert on those with no alert yet."""
        sizes = self._sizes.upsert(batch)
        unalerted = sizes.join(
            self.alerts.rows_for(sizes.select("event_id")), "event_id", "left_anti"
        )
        alert_columns = {
            "size_at_alert": F.col("num_recalls"),
            "batch_id": F.lit(batch_id).cast(LONG),
        }
        self.alerts.upsert(unalerted.withColumns(alert_columns))

    def result(self) -> DataFrame:
        """Return each alerted event with its current size and its size at alert time."""
        return self._sizes.read().join(self.alerts.read().drop("batch_id"), "event_id")
