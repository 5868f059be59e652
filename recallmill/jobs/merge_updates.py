"""Incrementally update stored recalls and events from an update feed, without a full reload."""

from collections.abc import Callable, Iterator, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recallmill.functions.parsing import whole_number
from recallmill.jobs.together import run_concurrently
from recallmill.operators.joins import estimated_bytes, hot_key_hashes
from recallmill.plans.cleaning import clean_records, nullify_missing_tokens
from recallmill.plans.events import roll_up_events, get_rollup_input_columns
from recallmill.plans.updates import (
    CURRENT_RECALLS_SCHEMA,
    diff_snapshots,
    get_latest_loaded_records,
    newer_versions,
    filter_with_recall_number,
    filter_missing_recall_number,
)
from recallmill.schemas import (
    EVENTS_SCHEMA,
    INPUT_SCHEMAS,
    LONG,
    RECALLS_SCHEMA,
    make_schema,
    select_fields,
)
from recallmill.sources.keyed_table import KeyedTable
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.sources.versions import publish_table

RECALL_KEY = ["recall_number"]
FACT_KEY = ["event_key", "recall_number"]
ROLLUP_COLUMNS = tuple(get_rollup_input_columns(order="recall_number"))


def split_update_batches(updates: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    """Split an update backlog into consecutive ``update_id`` ranges that cover every update."""
    min_id, max_id = updates.agg(F.min("update_id"), F.max("update_id")).first()
    if min_id is None:
        return
    range_size = (max_id - min_id) // num_batches + 1
    for start in range(min_id, max_id + 1, range_size):
        yield updates.where(
            F.col("update_id").between(start, min(start + range_size - 1, max_id))
        )


def _event_key(event_id: Column) -> Column:
    """Return the event ID or, if null, a negative hash of the recall number to avoid skew."""
    fallback_key = -1 - F.shiftrightunsigned(F.xxhash64("recall_number"), 1)
    return F.coalesce(event_id, fallback_key).alias("event_key")


def _fact_schema(columns: Sequence[str]) -> StructType:
    return StructType(
        [*select_fields(RECALLS_SCHEMA, columns), *make_schema(event_key=LONG)]
    )


def _stored_bytes(df: DataFrame) -> int:
    """Estimate a file-backed DataFrame's size; return 0 for others, which Spark cannot estimate."""
    return estimated_bytes(df) if df.inputFiles() else 0


class RecallStore:
    """Stores the current version of each recall. Rows without a recall number are quarantined."""

    def __init__(self, spark: SparkSession, root: str, lookups: Lookups) -> None:
        self._root = root
        self._tokens = lookups.missing_tokens
        self.table = KeyedTable(
            spark, f"{root}/recalls", CURRENT_RECALLS_SCHEMA, RECALL_KEY, RECALL_KEY
        )
        self.rejected_updates = KeyedTable(
            spark,
            f"{root}/rejected_updates",
            INPUT_SCHEMAS["recall_updates"],
            ["update_id"],
        )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the store from a full load, unless it is already initialized."""
        if not self.table.exists():
            publish_table(
                filter_missing_recall_number(raw, self._tokens),
                f"{self._root}/rejected_records",
                "rows",
            )
            size_bytes = _stored_bytes(raw)
            latest_records = get_latest_loaded_records(
                raw, self._tokens, self.table.shares_for(size_bytes)
            )
            self.table.replace_all(latest_records, size_bytes, dealt=True)

    def newer_versions(self, updates: DataFrame) -> DataFrame:
        """Return the rows that merging ``updates`` would write; empty if already merged."""
        valid_updates = filter_with_recall_number(updates, self._tokens)
        return newer_versions(
            valid_updates, self.table.rows_for(valid_updates.select("recall_number"))
        )

    def merge(self, updates: DataFrame, newer_records: DataFrame | None = None) -> None:
        """Merge a batch of updates, optionally reusing a precomputed ``newer_versions`` result."""
        run_concurrently(
            updates.sparkSession,
            lambda: self.rejected_updates.upsert(
                filter_missing_recall_number(updates, self._tokens).distinct()
            ),
            lambda: self.table.upsert(
                self.newer_versions(updates) if newer_records is None else newer_records
            ),
        )


class EventStore:
    """Maintains the event table of a recall store, rebuilding only the events affected by updates.

    ``facts`` holds the cleaned ``columns`` of the recalls. The rollup columns are bucketed by
    event, so rebuilding an event reads only its bucket. Facts with additional columns go in a
    separate table, bucketed like the recalls to avoid shuffling long text columns. Merged recalls
    have no source order, so an event's first recall is the one with the lowest recall number.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        lookups: Lookups,
        columns: Sequence[str] = ROLLUP_COLUMNS,
    ) -> None:
        fact_schema = _fact_schema(columns)
        member_schema = _fact_schema(ROLLUP_COLUMNS)
        self._lookups = lookups
        self._columns = columns
        self.recalls = RecallStore(spark, root, lookups)
        if set(columns) <= set(ROLLUP_COLUMNS):
            self.facts = KeyedTable(
                spark, f"{root}/facts", fact_schema, FACT_KEY, ["event_key"]
            )
            self._members = self.facts
        else:
            self.facts = KeyedTable(
                spark, f"{root}/facts", fact_schema, FACT_KEY, RECALL_KEY
            )
            self._members = KeyedTable(
                spark, f"{root}/members", member_schema, FACT_KEY, ["event_key"]
            )
        self.table = KeyedTable(
            spark, f"{root}/events", EVENTS_SCHEMA, ["event_id"], ["event_id"]
        )
        self._stale = KeyedTable(
            spark, f"{root}/stale_facts", select_fields(fact_schema, FACT_KEY), FACT_KEY
        )
        if self.table.exists() and not self._members.exists():
            raise ValueError(
                f"{root} has its facts in another layout; build the store anew"
            )

    def start_from(self, raw: DataFrame) -> None:
        """Initialize the stores from a full load, unless they are already initialized."""
        self.recalls.start_from(raw)
        if not self.table.exists():
            current_recalls = self.recalls.table.read()
            facts = self._facts_of(current_recalls)
            size_bytes = _stored_bytes(current_recalls)
            if self.facts is not self._members:
                facts = self.facts.replace_all(facts, size_bytes, dealt=True)
            members = self._members.replace_all(facts, size_bytes)
            self.table.replace_all(self._roll_up(members), _stored_bytes(members))

    def merge(
        self, updates: DataFrame, afterwards: Callable[[DataFrame], None] | None = None
    ) -> DataFrame:
        """Merge a batch of updates, and return the events that were added, changed or removed.

        Affected facts are marked stale before any recall changes, and stay marked until their
        events are rebuilt and the ``afterwards`` callback has processed their keys. If a merge is
        interrupted, the next batch therefore completes the pending work.
        """
        newer_records = materialize(self.recalls.newer_versions(updates))
        pending_keys = self._stale.read()
        key_exprs = [
            _event_key(whole_number(F.col(name)))
            for name in ("event_id", "former_event_id")
        ]
        affected_keys = newer_records.select(
            F.explode(F.array(*key_exprs)).alias("event_key"), "recall_number"
        )
        stale_keys = self._stale.replace_all(
            affected_keys.union(pending_keys).distinct()
        )
        self.recalls.merge(updates, newer_records)
        if not pending_keys.isEmpty():
            newer_records = materialize(
                self.recalls.table.rows_for(stale_keys.select("recall_number"))
            )
        facts = self.facts.upsert(self._facts_of(newer_records), deleted=stale_keys)
        if self.facts is not self._members:
            self._members.upsert(facts, deleted=stale_keys)
        changes = self._rebuild(stale_keys.select("event_key").where("event_key >= 0"))
        if afterwards:
            afterwards(stale_keys)
        self._stale.replace_all(stale_keys.limit(0))
        return changes

    def events_of(self, current_recalls: DataFrame) -> DataFrame:
        """Clean the current recall versions and roll them up into events."""
        return self._roll_up(self._facts_of(current_recalls))

    def _facts_of(self, current_recalls: DataFrame) -> DataFrame:
        cleaned = clean_records(current_recalls, self._lookups, self._columns)
        return cleaned.select("*", _event_key(F.col("event_id")))

    def _roll_up(self, facts: DataFrame) -> DataFrame:
        recalls = nullify_missing_tokens(
            facts.select(*ROLLUP_COLUMNS), self._lookups.missing_tokens
        )
        hot_hashes = hot_key_hashes(facts.dropna(subset="event_id"), ["event_id"])
        is_hot_key = (
            F.xxhash64("event_id").isin(hot_hashes) if hot_hashes else F.lit(False)
        )
        roll_up = partial(roll_up_events, order="recall_number")
        small_events = roll_up(recalls.where(~is_hot_key), all_small=True)
        return (
            small_events.union(roll_up(recalls.where(is_hot_key)))
            if hot_hashes
            else small_events
        )

    def _rebuild(self, event_keys: DataFrame) -> DataFrame:
        event_ids = event_keys.toDF("event_id")
        existing_events = self.table.rows_for(event_ids)
        # The lookup need not be exact: unrelated events are cheaper to filter out after the rollup.
        candidate_events = self._roll_up(
            self._members.rows_for(event_keys, None, False)
        )
        rebuilt_events = candidate_events.join(
            event_ids.distinct(), "event_id", "left_semi"
        )
        changes = materialize(
            diff_snapshots(existing_events, rebuilt_events, "event_id")
        )
        is_removed = F.col("outcome") == "removed"
        self.table.upsert(changes.where(~is_removed), deleted=changes.where(is_removed))
        return changes
