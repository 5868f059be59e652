"""Compute the dashboard KPIs and build the dashboard's compact data payload."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import label_index, size_bucket_order
from recallmill.functions.numbers import (
    percent,
    round_scaled_to_tenth,
    round_to_tenth,
    total,
)
from recallmill.functions.picks import top_label_by_count
from recallmill.operators.ordering import rank_summary
from recallmill.operators.shaping import (
    collect_ordered_list,
    explode_rows,
    named_struct,
    merge_summaries,
)
from recallmill.plans.resolution import (
    compute_box_plot_stats_from_counts,
    days_to_termination,
)
from recallmill.schemas import INITIATION_DATE_COLUMN, LONG, TEXT, make_schema
from recallmill.vocabulary import (
    CLASS_I,
    CLASSIFICATIONS,
    MANDATED,
    MEGA_EVENT_SIZE,
    NOT_YET_CLASSIFIED,
    OTHER,
    SEVERITY_CLASSES,
    SIZE_BUCKETS,
    VOLUNTARY,
    class_column,
)

TOP_STATES = 15
PAYLOAD_KEYS = (
    "kpis",
    "not_yet_classified_count",
    "max_event_size",
    "states_top15",
    "yearly_trend",
    "reason_counts",
    "resolution_time",
    "event_buckets",
    "faq_facts",
    "pull_date",
)

# Fact table columns required to compute the payload.
PAYLOAD_INPUTS = (
    "classification",
    "voluntary_mandated",
    "reason_category",
    "state",
    "recall_initiation_date",
    "termination_date",
)

# Recall counts by state, cause, initiator, (class, day) and (class, duration), plus event counts by
# size. All dashboard metrics derive from these counts, which are additive across batches.
SUMMARY_SCHEMA = make_schema(section=TEXT, label=TEXT, number=LONG, count=LONG)
RECALL_SECTIONS = ("states", "causes", "initiators", "days", "durations")


def build_summary(
    recalls: DataFrame, events: DataFrame, sections: Sequence[str] = RECALL_SECTIONS
) -> DataFrame:
    """Aggregate recalls and events into ``SUMMARY_SCHEMA``, scanning each table once.

    The output size does not scale with the input row count.
    """
    return _sum_counts(_build_summary_rows(recalls, events, sections))


def apply_summary_delta(
    summary: DataFrame, leaving: DataFrame, arriving: DataFrame
) -> DataFrame:
    """Update ``summary`` by subtracting the ``leaving`` counts and adding the ``arriving`` counts."""
    delta = arriving.union(leaving.withColumn("count", -F.col("count")))
    return _sum_counts(summary.union(delta)).where(F.col("count") > 0)


def compute_kpis(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row with the totals, Class I percentage, date range and maximum event size."""
    return _build_summary_rows(recalls, events, ["days"]).agg(
        *_named(_kpi_expressions())
    )


def count_by_classification(recalls: DataFrame) -> DataFrame:
    """Return one row with the distinct state count and the recall count per classification."""
    class_columns = [*map(class_column, CLASSIFICATIONS), "other_class"]
    class_index = label_index(F.col("classification"), CLASSIFICATIONS)
    per_state = recalls.groupBy("state").agg(
        F.count("*").alias("recalls"),
        *(
            F.count_if(class_index == index).alias(name)
            for index, name in enumerate(class_columns)
        ),
    )
    return per_state.agg(
        total("recalls").alias("recalls"),
        F.count("state").alias("distinct_states"),
        *(total(name).alias(name) for name in class_columns),
    )


def rank_states(recalls: DataFrame, top_n: int = TOP_STATES) -> DataFrame:
    """Return the ``top_n`` states by recall count, breaking ties by state code."""
    counts = recalls.where(F.col("state").isNotNull()).groupBy("state").count()
    return rank_summary(counts, [F.desc("count"), "state"], top_n)


def rank_causes(recalls: DataFrame) -> DataFrame:
    """Rank all observed causes by recall count, breaking ties by name."""
    counts = recalls.groupBy(F.col("reason_category").alias("category")).count()
    return rank_summary(counts, [F.desc("count"), "category"])


def compute_faq_metrics(recalls: DataFrame, events: DataFrame) -> DataFrame:
    """Return one row of dashboard FAQ metrics, with percentages relative to all recalls."""
    summary = build_summary(recalls, events, ["states", "causes", "initiators"])
    return summary.agg(*_named(_faq_expressions()))


def pull_date(manifests: DataFrame) -> DataFrame:
    """Return one row with the latest pull date as an ISO string."""
    return manifests.agg(F.substring(F.max("pulled_at"), 1, 10).alias("pull_date"))


def dashboard_payload(summary: DataFrame, manifests: DataFrame) -> DataFrame:
    """Build the full dashboard payload as one nested row from the stored ``summary``.

    The payload contains no row-level recall data, so its arrays are bounded by the number of
    states, years, causes and buckets.
    """
    kpis = _kpi_expressions()
    yearly_trend = _compute_yearly_trend(summary)
    durations = summary.where(_in_section("durations")).dropna().drop("section")
    box_stats = compute_box_plot_stats_from_counts(
        durations.toDF("classification", "value", "n")
    )
    bucket_order = size_bucket_order(F.col("number"))
    buckets = [
        named_struct(bucket=label, count=_count("sizes", bucket_order == order))
        for order, label in enumerate(SIZE_BUCKETS, start=1)
    ]
    agg_exprs = {
        "not_yet_classified_count": kpis.pop("not_yet_classified_count"),
        "max_event_size": kpis.pop("max_event_size"),
        "kpis": named_struct(**kpis),
        "states_top15": F.slice(
            _collect_ranked_counts("states", "state"), 1, TOP_STATES
        ),
        "reason_counts": _collect_ranked_counts("causes", "category"),
        "event_buckets": F.array(*buckets),
        "faq_facts": _nest_metrics(_faq_expressions(), "top_state", "top_reason"),
    }
    severity_order = label_index(F.col("classification"), SEVERITY_CLASSES)
    return merge_summaries(
        summary.agg(*_named(agg_exprs)),
        collect_ordered_list(
            yearly_trend, "yearly_trend", "year", yearly_trend.columns
        ),
        collect_ordered_list(
            box_stats, "resolution_time", severity_order, box_stats.columns
        ),
        pull_date(manifests),
    ).select(*PAYLOAD_KEYS)


def _build_summary_rows(
    recalls: DataFrame, events: DataFrame, sections: Sequence[str]
) -> DataFrame:
    """Emit one row with a ``count`` of 1 per event and per (recall, section) pair."""

    def null_unless_in(column: str, labels: Sequence[str]) -> Column:
        return F.when(F.col(column).isin(*labels), F.col(column))

    keys = {
        "states": (F.col("state"), None),
        "causes": (F.col("reason_category"), None),
        "initiators": (
            null_unless_in("voluntary_mandated", [VOLUNTARY, MANDATED]),
            None,
        ),
        "days": (
            null_unless_in("classification", CLASSIFICATIONS),
            F.unix_date(INITIATION_DATE_COLUMN),
        ),
        "durations": (
            null_unless_in("classification", SEVERITY_CLASSES),
            days_to_termination(),
        ),
    }
    section_rows = explode_rows(
        dict(zip(SUMMARY_SCHEMA.names, (name, *keys[name], 1))) for name in sections
    )
    size_rows = events.select(F.lit("sizes"), F.lit(None), "num_recalls", F.lit(1))
    return recalls.select(section_rows).union(size_rows)


def _sum_counts(summary_rows: DataFrame) -> DataFrame:
    return summary_rows.groupBy("section", "label", "number").agg(
        F.sum("count").alias("count")
    )


def _in_section(section: str) -> Column:
    return F.col("section") == section


def _count(section: str, condition: Column | bool = True) -> Column:
    return total(F.when(_in_section(section) & condition, F.col("count")))


def _named(metrics: dict[str, Column]) -> list[Column]:
    return [metric.alias(name) for name, metric in metrics.items()]


def _kpi_expressions() -> dict[str, Column]:
    label = F.col("label")
    number = F.col("number")
    total_recalls = _count("days")
    initiation_date = F.when(
        _in_section("days"), F.date_from_unix_date(number.cast("int"))
    )
    return {
        "total_recalls": total_recalls,
        "total_events": _count("sizes"),
        "pct_class_i": round_scaled_to_tenth(
            percent(_count("days", label == CLASS_I), total_recalls)
        ),
        "date_min": F.min(initiation_date),
        "date_max": F.max(initiation_date),
        "not_yet_classified_count": _count("days", label == NOT_YET_CLASSIFIED),
        "max_event_size": F.max(F.when(_in_section("sizes"), number)),
    }


def _faq_expressions() -> dict[str, Column]:
    label = F.col("label")
    size = F.col("number")
    total_recalls = _count("states")
    top_state = top_label_by_count(
        "label", "count", _in_section("states") & label.isNotNull()
    )
    top_cause = top_label_by_count(
        "label", "count", _in_section("causes") & (label != OTHER)
    )
    is_mega_event = size > MEGA_EVENT_SIZE
    mega_event_recalls = total(
        F.when(_in_section("sizes") & is_mega_event, size * F.col("count"))
    )

    def pct_of_recalls(count: Column) -> Column:
        return round_to_tenth(percent(count, total_recalls))

    return {
        "top_state_name": top_state["label"],
        "top_state_count": top_state["count"],
        "top_state_pct": pct_of_recalls(top_state["count"]),
        "top_reason_category": top_cause["label"],
        "top_reason_count": top_cause["count"],
        "top_reason_pct": pct_of_recalls(top_cause["count"]),
        "other_reason_pct": pct_of_recalls(_count("causes", label == OTHER)),
        "mega_event_count": _count("sizes", is_mega_event),
        "mega_event_recalls_pct": pct_of_recalls(mega_event_recalls),
        "voluntary_pct": pct_of_recalls(_count("initiators", label == VOLUNTARY)),
        "mandated_pct": pct_of_recalls(_count("initiators", label == MANDATED)),
    }


def _nest_metrics(metrics: dict[str, Column], *prefixes: str) -> Column:
    """Build a struct of metrics nested by prefix, e.g. ``top_state_pct`` becomes ``top_state.pct``."""
    nested: dict[str, Column] = {}
    for prefix in prefixes:
        matching_names = [name for name in metrics if name.startswith(prefix)]
        fields = {
            name.removeprefix(f"{prefix}_"): metrics[name] for name in matching_names
        }
        nested[prefix] = named_struct(**fields)
    top_level = {
        name: metric
        for name, metric in metrics.items()
        if not name.startswith(prefixes)
    }
    return named_struct(**nested, **top_level)


def _collect_ranked_counts(section: str, label_alias: str) -> Column:
    """Collect a section's labels and counts into an array, sorted by count descending, then label."""
    entry = named_struct(fewer=-F.col("count"), label=F.col("label"))
    entries = F.sort_array(
        F.collect_list(F.when(_in_section(section) & F.isnotnull("label"), entry))
    )
    return F.transform(
        entries,
        lambda x: F.struct(x["label"].alias(label_alias), (-x["fewer"]).alias("count")),
    )


def _compute_yearly_trend(summary: DataFrame) -> DataFrame:
    label = F.col("label")
    year = F.year(F.date_from_unix_date(F.col("number").cast("int"))).alias("year")
    class_counts = {
        class_column(name): _count("days", label == name) for name in SEVERITY_CLASSES
    }
    classified = summary.where(
        _in_section("days") & label.isin(*SEVERITY_CLASSES)
    ).dropna()
    return classified.groupBy(year).agg(*_named(class_counts))
