"""Entity resolution for firm names, and detection of firms with repeat recall events."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import is_class_i
from recallmill.functions.picks import top_label_by_count
from recallmill.functions.text import firm_key
from recallmill.operators.components import with_components
from recallmill.operators.joins import lookup_join
from recallmill.operators.near_matches import one_edit_links
from recallmill.operators.shaping import evaluate_once
from recallmill.sources.scratch import materialize


def _with_firm_key(df: DataFrame) -> DataFrame:
    """Add ``firm_key`` and drop rows where it is null."""
    key = evaluate_once(firm_key(F.col("recalling_firm")))
    return df.withColumn("firm_key", key).where(F.col("firm_key").isNotNull())


def build_canonical_name_mapping(recalls: DataFrame) -> DataFrame:
    """Map each firm name variant to its key and canonical name, the key's most frequent variant."""
    counts = recalls.groupBy("recalling_firm").agg(F.count("*").alias("recalls"))
    name_variants = materialize(_with_firm_key(counts))
    canonical_names = name_variants.groupBy("firm_key").agg(
        top_label_by_count("recalling_firm", "recalls")["recalling_firm"].alias(
            "standard_name"
        ),
        F.count("*").alias("spellings"),
    )
    return lookup_join(name_variants, canonical_names, ["firm_key"], "inner").select(
        "recalling_firm", "firm_key", "standard_name", "recalls", "spellings"
    )


def resolve_companies(recalls: DataFrame) -> DataFrame:
    """Map each firm key to a company: a connected component of keys one edit apart within a city."""
    counts = recalls.groupBy("recalling_firm", "city").agg(
        F.count("*").alias("recalls")
    )
    firm_city_counts = materialize(
        _with_firm_key(counts)
        .groupBy("firm_key", "city")
        .agg(F.sum("recalls").alias("recalls"))
    )
    firms = firm_city_counts.groupBy("firm_key").agg(F.sum("recalls").alias("recalls"))
    firms_with_city = firm_city_counts.where(F.col("city").isNotNull()).select(
        "city", "firm_key"
    )
    edges = one_edit_links(firms_with_city, "city", "firm_key")
    components = with_components(firms, "firm_key", "recalls", edges)
    return components.toDF("firm_key", "company_key", "company_keys", "company_recalls")


def find_repeat_firms(events: DataFrame, repeat_window_days: int = 365) -> DataFrame:
    """Return firms with at least two dated events, with metrics on the gaps between their events.

    Events are pre-aggregated by firm and day, so each window partition has at most one row per
    calendar day regardless of the firm's event count. Events on the same day have a gap of 0.
    """
    dated_events = events.withColumnRenamed(
        "first_recall_initiation_date", "day"
    ).dropna(subset="day")
    previous_event_date = F.lag("day").over(
        Window.partitionBy("firm_key").orderBy("day")
    )
    daily_counts = (
        _with_firm_key(dated_events)
        .groupBy("firm_key", "day")
        .agg(
            F.count("*").alias("on_day"),
            F.sum("num_recalls").alias("recalls"),
            F.count_if(is_class_i("classification_primary")).alias("class_i_events"),
        )
        .withColumn("gap", F.datediff("day", previous_event_date))
    )
    same_day_repeats = F.col("on_day") - 1
    daily_min_gap = F.when(same_day_repeats > 0, 0).otherwise(F.col("gap"))
    repeats_in_window = F.sum(same_day_repeats) + F.count_if(
        F.col("gap") <= repeat_window_days
    )
    return (
        daily_counts.groupBy("firm_key")
        .agg(
            F.sum("on_day").alias("events"),
            F.sum("recalls").alias("recalls"),
            F.sum("class_i_events").alias("class_i_events"),
            F.min("day").alias("first_date"),
            F.max("day").alias("last_date"),
            F.min(daily_min_gap).alias("shortest_gap_days"),
            repeats_in_window.alias("repeats_within_year"),
        )
        .where(F.col("events") > 1)
    )
