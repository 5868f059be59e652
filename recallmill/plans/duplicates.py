"""Detect duplicate recall records and group event IDs that refer to the same incident."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import is_present
from recallmill.operators.components import with_components
from recallmill.operators.joins import lookup_join
from recallmill.schemas import TEXT_COLUMNS
from recallmill.sources.scratch import materialize


def mark_duplicates(raw: DataFrame, missing_tokens: Sequence[str]) -> DataFrame:
    """Add the deduplication columns ``replaced_by``, ``copies`` and ``versions`` to raw records.

    For each recall number, the last record in source order is the survivor, and the others
    reference it in ``replaced_by``. ``versions`` counts their distinct contents. Records without a
    recall number are treated as unique. Only records with a duplicate recall number are grouped by
    their full content.
    """
    duplicate_keys = materialize(
        raw.where(is_present("recall_number", missing_tokens))
        .groupBy("recall_number")
        .count()
        .where(F.col("count") > 1)
        .select("recall_number")
    )
    survivors = materialize(
        lookup_join(raw, duplicate_keys, ["recall_number"], "left_semi")
        .groupBy(*TEXT_COLUMNS)
        .agg(F.max("record_seq").alias("kept_seq"), F.count("*").alias("copies"))
        .groupBy("recall_number")
        .agg(
            F.max("kept_seq").alias("kept_seq"),
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
        )
    )
    replaced_by = F.nullif(F.col("kept_seq"), F.col("record_seq")).alias("replaced_by")
    return (
        lookup_join(raw, survivors, ["recall_number"])
        .select(*raw.columns, replaced_by, "copies", "versions")
        .fillna(1, ["copies", "versions"])
    )


def group_events_into_incidents(filings: DataFrame) -> DataFrame:
    """Assign each event to an incident: a connected component of events linked by shared recalls.

    ``filings`` contains the ``recall_number`` and ``event_id`` of every version of every record.
    """
    pairs = (
        filings.select("recall_number", "event_id").dropna(subset="event_id").distinct()
    )
    multi_event_recalls = (
        filings.dropna(subset="recall_number")
        .groupBy("recall_number")
        .agg(
            F.min("event_id").alias("first_event"),
            F.max("event_id").alias("last_event"),
        )
        .where(F.col("first_event") != F.col("last_event"))
        .drop("last_event")
    )
    # Link each of a recall's events to its lowest event ID, and count the recall only under that ID.
    first_event = F.coalesce("first_event", "event_id").alias("first_event")
    edges = materialize(
        lookup_join(pairs, multi_event_recalls, ["recall_number"])
        .groupBy("event_id", first_event)
        .agg(F.count("recall_number").alias("recalls"))
    )
    attributed_recalls = F.when(
        F.col("event_id") == F.col("first_event"), F.col("recalls")
    ).otherwise(0)
    events = edges.groupBy("event_id").agg(F.sum(attributed_recalls).alias("recalls"))
    components = with_components(
        events, "event_id", "recalls", edges.select("event_id", "first_event")
    )
    return components.toDF(
        "event_id", "incident_id", "incident_events", "incident_recalls"
    )
