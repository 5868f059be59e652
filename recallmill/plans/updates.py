"""Recall versioning: current records and the history of status and classification changes.

Updates always supersede loaded records. Updates are ordered by ``seen_at`` and then ``update_id``,
so out-of-order arrival and redelivery do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import case_when, is_present
from recallmill.functions.numbers import total
from recallmill.operators.joins import hot_key_hashes
from recallmill.operators.ordering import OrderedGroups, latest_per_key
from recallmill.operators.shaping import explode_rows, union_all
from recallmill.schemas import (
    LONG,
    TEXT,
    TEXT_COLUMNS,
    TEXT_FIELDS,
    TIMESTAMP_NTZ,
    make_schema,
)
from recallmill.sources.scratch import materialize

VERSION_ORDER = ["seen_at", "update_id"]

# ``outcome`` is "kept" for a loaded record. For an update, it is "updated" if the recall had a
# loaded record and "inserted" otherwise.
CURRENT_RECALLS_SCHEMA = make_schema(
    **TEXT_FIELDS, outcome=TEXT, update_id=LONG, seen_at=TIMESTAMP_NTZ
)


def filter_with_recall_number(
    records: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Return the records that have a recall number."""
    return records.where(is_present("recall_number", missing_tokens))


def filter_missing_recall_number(
    records: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Return the records that have no recall number and therefore cannot be merged."""
    return records.where(~is_present("recall_number", missing_tokens))


def get_latest_loaded_records(
    raw: DataFrame, missing_tokens: Sequence[str], num_partitions: int = 0
) -> DataFrame:
    """Return each recall's latest loaded record, before updates, in ``CURRENT_RECALLS_SCHEMA``.

    ``num_partitions`` controls the output partitioning as in ``latest_per_key``.
    """
    records = filter_with_recall_number(raw, missing_tokens).select(
        "record_seq", *TEXT_COLUMNS
    )
    return latest_per_key(
        records, ["recall_number"], ["record_seq"], num_partitions
    ).select(
        *TEXT_COLUMNS,
        F.lit("kept").alias("outcome"),
        F.lit(None).cast(LONG).alias("update_id"),
        F.lit(None).cast(TIMESTAMP_NTZ).alias("seen_at"),
    )


def newer_versions(updates: DataFrame, current: DataFrame) -> DataFrame:
    """Return the rows to upsert into ``current``. All ``updates`` must have a recall number.

    ``former_event_id`` is the event ID of the replaced version.
    """
    existing_versions = current.select(
        "recall_number",
        F.struct(*VERSION_ORDER).alias("held"),
        "outcome",
        F.col("event_id").alias("former_event_id"),
    )
    is_newer = F.col("held.update_id").isNull() | (
        F.struct(*VERSION_ORDER) > F.col("held")
    )
    was_loaded = F.col("outcome").isin("kept", "updated")
    return (
        latest_per_key(updates, ["recall_number"], VERSION_ORDER)
        .join(existing_versions, "recall_number", "left")
        .where(is_newer)
        .withColumn("outcome", F.when(was_loaded, "updated").otherwise("inserted"))
        .select(*CURRENT_RECALLS_SCHEMA.names, "former_event_id")
    )


def diff_snapshots(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` rows, with their values from ``after``."""
    values = F.struct(*(name for name in after.columns if name != key))
    old, new = F.col("old"), F.col("new")
    outcome = case_when([(old.isNull(), "added"), (new.isNull(), "removed")], "changed")
    return (
        before.select(key, values.alias("old"))
        .join(after.select(key, values.alias("new")), key, "full")
        .where(~old.eqNullSafe(new))
        .select(key, outcome.alias("outcome"), "new.*")
    )


def build_status_history(
    raw: DataFrame, updates: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Build an SCD Type 2 history with one row per recall and period of unchanged status and class.

    A loaded record's effective time is unknown, so its ``valid_from`` is null.
    """

    def get_latest_statuses(
        records: DataFrame, keys: list[str], order_column: str
    ) -> DataFrame:
        statuses = records.select(*keys, order_column, "status", "classification")
        return latest_per_key(statuses, keys, [order_column]).drop(order_column)

    updates = filter_with_recall_number(updates, missing_tokens)
    observations = union_all(
        [
            get_latest_statuses(
                filter_with_recall_number(raw, missing_tokens),
                ["recall_number"],
                "record_seq",
            ),
            get_latest_statuses(updates, ["recall_number", "seen_at"], "update_id"),
        ]
    )
    tracked_values = F.struct("status", "classification")
    periods = (
        OrderedGroups(observations, ["recall_number"], [F.asc_nulls_first("seen_at")])
        .sliced(when=bool(hot_key_hashes(updates, ["recall_number"])))
        .with_previous("previous", tracked_values)
        .where(~tracked_values.eqNullSafe(F.col("previous")))
        .with_running_total("version", F.lit(1))
        .with_next("valid_to", F.col("seen_at"))
        .result()
    )
    return periods.select(
        "recall_number",
        F.col("version").cast("int"),
        "status",
        "classification",
        F.col("seen_at").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def count_statuses_by_month(periods: DataFrame, updates: DataFrame) -> DataFrame:
    """Count recalls by status and class at each month end, from the first update to the last.

    Each period contributes +1 to its group when it starts and -1 when it ends, so running totals
    give every month-end snapshot without a range join between periods and months.
    """
    group_keys = ["status", "classification"]
    delta_rows = explode_rows(
        {"month_end": F.last_day(F.to_date(timestamp_column)), "change": delta}
        for timestamp_column, delta in (
            ("valid_from", 1),
            ("valid_to", F.when(~F.col("is_current"), -1)),
        )
    )
    monthly_deltas = materialize(
        periods.select(*group_keys, delta_rows)
        .groupBy(*group_keys, "month_end")
        .agg(total("change").alias("change"))
    )
    month_bounds = [
        F.trunc(agg_func(F.to_date("seen_at")), "month") for agg_func in (F.min, F.max)
    ]
    months = updates.agg(
        F.transform(F.sequence(*month_bounds, F.expr("INTERVAL 1 MONTH")), F.last_day)
    )
    month_spine = monthly_deltas.select(
        *group_keys, months.scalar().alias("months")
    ).distinct()
    # Loaded records have a null month, which sorts first and provides the opening balance.
    running_total = F.sum("change").over(
        Window.partitionBy(*group_keys).orderBy(F.asc_nulls_first("month_end"))
    )
    return (
        union_all(
            [
                monthly_deltas,
                month_spine.select(*group_keys, F.explode("months").alias("month_end")),
            ]
        )
        .select("month_end", *group_keys, running_total.alias("recalls"))
        .where(F.col("month_end").isNotNull() & (F.col("recalls") > 0))
        .distinct()
    )
