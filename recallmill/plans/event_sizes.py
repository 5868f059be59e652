"""Event size views, and views that join recalls to events without mixing their grains.

When recalls are cleaned on the fly, pass the source's event ID column as ``event_ids`` so that
skew detection does not recompute the cleaning step.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import (
    is_class_i,
    severity_score,
    size_bucket_label,
    size_bucket_order,
)
from recallmill.functions.numbers import total
from recallmill.operators.joins import lookup_join
from recallmill.operators.shaping import fill_missing_groups, single_row_df
from recallmill.plans.resolution import days_to_termination
from recallmill.vocabulary import SIZE_BUCKETS

LARGEST_EVENT_CALLOUT = "⚠ Largest recall event in the dataset — %d recalls"

# Event columns joined onto each recall, mapped to their output aliases.
EVENT_CONTEXT_ALIASES = {
    "num_recalls": "event_num_recalls",
    "status": "event_status",
    "classification_primary": "event_classification",
    "reason_category_primary": "event_reason_category",
    "event_termination_date": "event_termination_date",
}


def build_size_histogram(
    events: DataFrame, groups: DataFrame | None = None
) -> DataFrame:
    """Return the event ``count`` and ``max_size`` per size bucket, including empty buckets.

    If ``groups`` is given, build one histogram per row, using its columns as grouping keys.
    """
    groups = single_row_df(events.sparkSession) if groups is None else groups
    counts = events.groupBy(
        *groups.columns, size_bucket_order(F.col("num_recalls")).alias("bucket_order")
    ).agg(F.count("*").alias("count"), F.max("num_recalls").alias("max_size"))
    buckets = F.explode(F.sequence(F.lit(1), F.lit(len(SIZE_BUCKETS))))
    label = size_bucket_label(F.col("bucket_order")).alias("bucket")
    return fill_missing_groups(
        counts, groups.withColumn("bucket_order", buckets), ["count"]
    ).select(*groups.columns, "bucket_order", label, "count", "max_size")


def with_size_labels(events: DataFrame) -> DataFrame:
    """Label each event with its size bucket and add a callout to the largest, including ties."""
    size = F.col("num_recalls")
    callout = F.when(F.col("is_largest"), F.format_string(LARGEST_EVENT_CALLOUT, size))
    return (
        events.select("event_id", size, size_bucket_order(size).alias("bucket_order"))
        .withColumn("bucket", size_bucket_label(F.col("bucket_order")))
        .withColumn("is_largest", size == events.agg(F.max(size)).scalar())
        .withColumn("callout", callout)
    )


def filter_recalls_by_size_bucket(
    recalls: DataFrame,
    events: DataFrame,
    buckets: Sequence[str],
    event_ids: DataFrame | None = None,
) -> DataFrame:
    """Return recalls whose event is in one of the size ``buckets``, with the event size added."""
    bucket = size_bucket_label(size_bucket_order(F.col("num_recalls")))
    matching_events = events.where(bucket.isin(list(buckets))).select(
        "event_id", "num_recalls"
    )
    return lookup_join(recalls, matching_events, ["event_id"], "inner", event_ids)


def with_event_context(
    recalls: DataFrame, events: DataFrame, event_ids: DataFrame | None = None
) -> DataFrame:
    """Return one row per recall, enriched with BI calculated fields and its event's measures."""
    context = events.select("event_id", *EVENT_CONTEXT_ALIASES).withColumnsRenamed(
        EVENT_CONTEXT_ALIASES
    )
    recall_fields = recalls.select(
        "record_seq",
        "recall_number",
        "status",
        "classification",
        is_class_i().cast("int").alias("is_class_i"),
        severity_score().alias("severity_score"),
        days_to_termination().alias("days_to_termination"),
        "event_id",
    )
    enriched = lookup_join(recall_fields, context, ["event_id"], key_source=event_ids)
    return enriched.select(*recall_fields.columns, *EVENT_CONTEXT_ALIASES.values())


def count_recalls_and_events_by_cause(recalls: DataFrame) -> DataFrame:
    """Count recalls and events by cause, counting each event once per cause."""
    event_cause_counts = recalls.groupBy(
        "event_id", F.col("reason_category").alias("category")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(is_class_i()).alias("class_i_rows"),
        F.count("recall_number").alias("numbered_rows"),
    )
    # Each event has at most one row per cause, so window partitions stay small even for large events.
    event_size = F.sum("numbered_rows").over(Window.partitionBy("event_id"))
    return (
        event_cause_counts.withColumn(
            "event_size", F.when(F.col("event_id").isNotNull(), event_size)
        )
        .groupBy("category")
        .agg(
            F.sum("rows").alias("recalls"),
            F.sum("class_i_rows").alias("class_i_recalls"),
            F.count("event_id").alias("events"),
            total("event_size").alias("event_recalls"),
        )
        .withColumn("mean_event_size", F.try_divide("event_recalls", "events"))
    )
