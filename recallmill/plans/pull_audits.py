"""Audit past pulls for completeness, stale files and changes at the source."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from recallmill.functions.labels import case_when, is_present
from recallmill.functions.numbers import total
from recallmill.functions.pages import (
    is_page_name,
    manifest_file_names,
    parse_page_results,
    page_year,
    result_count,
)
from recallmill.functions.picks import top_label_by_count
from recallmill.operators.joins import hot_key_hashes, lookup_join
from recallmill.operators.ordering import OrderedGroups, latest_per_key
from recallmill.operators.shaping import explode_rows, union_all
from recallmill.plans.pages import (
    PAGE_KEY,
    filter_page_files,
    parse_page_records,
    count_page_records,
)
from recallmill.schemas import RECORD_SCHEMA, TEXT, TEXT_COLUMNS
from recallmill.sources.scratch import materialize
from recallmill.vocabulary import OFFSET_CAP

# Pull timestamps are ISO 8601 strings in UTC, so lexicographic order is chronological.
PULL_ORDER = ["pulled_at", "pull_id"]


def get_latest_pulls(manifests: DataFrame) -> DataFrame:
    """Return the ``pull_id`` of the latest completed pull for each source."""
    pulls = manifests.select("source_url", *PULL_ORDER)
    return latest_per_key(pulls, ["source_url"], PULL_ORDER).select("pull_id")


def reconcile_pulls(
    files: DataFrame, manifests: DataFrame, cap: int = OFFSET_CAP
) -> DataFrame:
    """Compare each completed pull's landed and reported counts, and its largest year with ``cap``."""
    yearly_counts = (
        count_page_records(files)
        .groupBy("pull_id", page_year(F.col("file_name")).alias("year"))
        .agg(F.count("records").alias("pages"), F.sum("records").alias("records"))
    )
    has_readable_page = F.col("year").isNotNull() & (F.col("pages") > 0)
    landed_stats = yearly_counts.groupBy("pull_id").agg(
        F.sum("pages").alias("landed_pages"),
        F.sum("records").alias("landed_records"),
        top_label_by_count("year", "records", has_readable_page).alias("busiest"),
    )
    return (
        manifests.select(
            "pull_id", F.col("total_reported_by_api").alias("reported_total")
        )
        .join(landed_stats, "pull_id", "left")
        .fillna(0, ["landed_pages", "landed_records"])
        .withColumns(
            {
                "shortfall": F.col("reported_total") - F.col("landed_records"),
                "busiest_year": F.col("busiest.year"),
                "busiest_year_records": F.col("busiest.records"),
                "cap_headroom": cap - F.col("busiest.records"),
            }
        )
        .drop("busiest")
    )


def find_page_problems(files: DataFrame, manifests: DataFrame) -> DataFrame:
    """Find page files flagged as ``missing``, ``unlisted``, ``no_manifest`` or ``unreadable``."""
    has_page_name = is_page_name(F.col("file_name"))
    actual_files = files.select(
        *PAGE_KEY,
        has_page_name.alias("is_page"),
        F.when(has_page_name, result_count(F.col("body"))).alias("records"),
    )
    completed_pulls = manifests.select("pull_id", F.lit(True).alias("finished"))
    expected_files = manifests.select(
        "pull_id",
        F.explode(manifest_file_names(F.col("pages"))).alias("file_name"),
        F.lit(True).alias("listed"),
    )
    is_page = F.col("is_page")
    manifest_problem = case_when(
        [
            (is_page.isNull(), "missing"),
            (is_page & F.col("finished").isNull(), "no_manifest"),
            (is_page & F.col("listed").isNull(), "unlisted"),
        ]
    )
    content_problem = F.when(is_page & F.col("records").isNull(), "unreadable")
    problem = F.explode(F.array(manifest_problem, content_problem)).alias("problem")
    return (
        lookup_join(actual_files, completed_pulls, ["pull_id"])
        .join(expected_files, PAGE_KEY, "full")
        .select(*PAGE_KEY, problem, "records")
        .where(F.col("problem").isNotNull())
    )


def compute_field_coverage(files: DataFrame) -> DataFrame:
    """Count present, null and absent values per pull for each declared or observed field."""
    records = F.explode(parse_page_results(F.col("body"), MapType(TEXT, TEXT))).alias(
        "record"
    )
    counts = materialize(
        filter_page_files(files)
        .select("pull_id", records)
        .select(
            "pull_id", F.posexplode_outer("record").alias("place", "field", "value")
        )
        .groupBy("pull_id", "field")
        .agg(
            F.count("*").alias("present"),
            F.count_if(F.col("value").isNull()).alias("null_values"),
            # Count each record once: at its first field, or at the null row emitted if it has none.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records_led"),
        )
    )
    pull_totals = counts.groupBy("pull_id").agg(F.sum("records_led").alias("records"))
    schema_fields = pull_totals.select(
        "pull_id", F.explode(F.lit(RECORD_SCHEMA.names)).alias("field")
    )
    field_counts = (
        union_all([counts.dropna(subset="field"), schema_fields])
        .groupBy("pull_id", "field")
        .agg(
            total("present").alias("present"), total("null_values").alias("null_values")
        )
    )
    return lookup_join(field_counts, pull_totals, ["pull_id"], "inner").select(
        "pull_id",
        "field",
        F.col("field").isin(RECORD_SCHEMA.names).alias("declared"),
        "present",
        "null_values",
        (F.col("records") - F.col("present")).alias("absent"),
    )


def pair_consecutive_pulls(manifests: DataFrame) -> DataFrame:
    """Return ``(pull_id, previous_pull_id)`` for every pull except the first of each source."""
    pulls = manifests.select("source_url", *PULL_ORDER)
    return (
        OrderedGroups(pulls, ["source_url"], PULL_ORDER)
        .sliced(when=bool(hot_key_hashes(pulls, ["source_url"])))
        .with_previous("previous_pull_id", F.col("pull_id"))
        .result()
        .select("pull_id", "previous_pull_id")
        .dropna()
    )


def pull_differences(
    files: DataFrame, manifests: DataFrame, missing_tokens: Sequence[str]
) -> DataFrame:
    """Return the recalls added, removed or changed between consecutive pulls of a source.

    Each page is parsed once and its records are fanned out to the one or two comparisons that
    involve its pull. A single aggregation then selects the latest version on each side.
    """
    pairs = pair_consecutive_pulls(manifests)
    sides = explode_rows(
        {"held_by": F.col(id_column), "side": side}
        for id_column, side in (("previous_pull_id", "before"), ("pull_id", "after"))
    )
    comparisons = (
        pairs.select("*", sides)
        .groupBy("held_by")
        .agg(F.collect_list(F.struct(*pairs.columns, "side")).alias("roles"))
        .withColumnRenamed("held_by", "pull_id")
    )
    recalls = (
        parse_page_records(
            lookup_join(files, comparisons, ["pull_id"], "inner").drop("pull_id"),
            TEXT_COLUMNS,
        )
        .where(is_present("recall_number", missing_tokens))
        .select("*", F.inline("roles"))
    )
    value_columns = sorted(set(TEXT_COLUMNS) - {"recall_number"})

    def latest_version(side: str) -> Column:
        position = F.when(F.col("side") == side, F.struct("file_name", "page_index"))
        return F.max_by(F.struct(*value_columns), position).alias(side)

    before, after = F.col("before"), F.col("after")
    change_type = case_when(
        [(before.isNull(), "added"), (after.isNull(), "removed")], "changed"
    )
    changed_fields = [
        F.when(~before[name].eqNullSafe(after[name]), name) for name in value_columns
    ]
    return (
        recalls.groupBy("pull_id", "recall_number", "previous_pull_id")
        .agg(latest_version("before"), latest_version("after"))
        .where(~before.eqNullSafe(after))
        .withColumn("outcome", change_type)
        .withColumn(
            "changed_fields",
            F.when(change_type == "changed", F.concat_ws(",", *changed_fields)),
        )
        .drop("before", "after")
    )
