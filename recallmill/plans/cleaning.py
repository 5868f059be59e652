"""Clean raw records into the typed fact table and build the audit report for this step."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.keywords import categorize
from recallmill.functions.literals import is_in
from recallmill.functions.numbers import total
from recallmill.functions.parsing import compact_date, whole_number
from recallmill.operators.joins import lookup_join, sparse_join
from recallmill.operators.shaping import named_struct, merge_summaries, union_all
from recallmill.schemas import (
    DATE_COLUMNS,
    INITIATION_DATE_COLUMN,
    RAW_RECALLS_SCHEMA,
    RECALLS_SCHEMA,
)
from recallmill.sources.lookups import Lookups
from recallmill.sources.scratch import materialize
from recallmill.vocabulary import BLANK_VALUES, OTHER, UNITED_STATES, UNKNOWN_INITIATOR

CLEANING_NOTES = {
    "known_fixes_applied": "Rows whose recall number has a date correction, changed by it or not.",
    "state_nulled_count": f"A state is kept only if it is a listed code in the {UNITED_STATES}.",
    "dropped_columns": [
        name for name in RAW_RECALLS_SCHEMA.names if name not in RECALLS_SCHEMA.names
    ],
}


def clean_records(
    raw_df: DataFrame,
    lookups: Lookups,
    columns: Sequence[str] = tuple(RECALLS_SCHEMA.names),
) -> DataFrame:
    """Return the cleaned fact table ``columns``, with exactly one row per raw record.

    Only the transformations and lookups required by ``columns`` are applied. Any other column of
    ``raw_df`` can be listed to pass it through. The only join, for date corrections, runs last so
    that it carries just the cleaned values of records that may have a correction.
    """
    cleaned_cols = [_clean_column(name, lookups).alias(name) for name in columns]
    if INITIATION_DATE_COLUMN not in columns:
        return raw_df.select(*cleaned_cols)
    records = raw_df.select(*cleaned_cols, F.col("recall_number").alias("_number"))
    corrections = lookups.date_corrections.select(
        F.col("recall_number").alias("_number"),
        F.col(INITIATION_DATE_COLUMN).alias("_correction"),
    )
    correction = F.col("_correction")
    initiation_date = F.when(
        correction.isNull(), F.col(INITIATION_DATE_COLUMN)
    ).otherwise(compact_date(correction))
    corrected = sparse_join(records, corrections, ["_number"]).withColumn(
        INITIATION_DATE_COLUMN, initiation_date
    )
    return corrected.select(*columns)


def _clean_column(name: str, lookups: Lookups) -> Column:
    value = F.col(name)
    match name:
        case "event_id":
            return whole_number(value)
        case "voluntary_mandated":
            return F.when(value.isin(*BLANK_VALUES), UNKNOWN_INITIATOR).otherwise(value)
        case "reason_category":
            return categorize("reason_for_recall", lookups.reason_rules, OTHER)
        case "state":
            is_us_state = (F.col("country") == UNITED_STATES) & is_in(
                name, lookups.state_codes
            )
            return F.when(is_us_state, value)
        case "state_raw":
            return F.col("state")
    return compact_date(value) if name in DATE_COLUMNS else value


def nullify_missing_tokens(
    df: DataFrame, tokens: Sequence[str], columns: Sequence[str] = ()
) -> DataFrame:
    """Replace missing-value tokens with nulls, as downstream stages expect.

    Applies to all string columns by default.
    """
    target_cols = columns or [name for name, dtype in df.dtypes if dtype == "string"]
    return df.withColumns(
        {name: F.when(~is_in(name, tokens), F.col(name)) for name in target_cols}
    )


def match_date_corrections(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return each record that has a date correction, with its unparsed old and new dates.

    A correction is ``supported`` if the new date is valid and no later than the earliest of the
    record's valid classification and report dates. The flag is null if the record has neither.
    """
    upper_bounds = map(
        compact_date, [F.col("center_classification_date"), F.col("report_date")]
    )
    records = raw_df.select(
        "recall_number",
        "record_seq",
        F.col(INITIATION_DATE_COLUMN).alias("old_date"),
        F.least(*upper_bounds).alias("deadline"),
    )
    corrections = lookups.date_corrections.withColumnRenamed(
        INITIATION_DATE_COLUMN, "new_date"
    )
    old_date = F.col("old_date")
    new_date = F.col("new_date")
    deadline = F.col("deadline")
    is_supported = (compact_date(new_date) <= deadline).eqNullSafe(True)
    return lookup_join(records, corrections, ["recall_number"], "inner").select(
        "recall_number",
        "record_seq",
        old_date,
        new_date,
        F.when(old_date == new_date, "unchanged").otherwise("changed").alias("outcome"),
        F.when(deadline.isNotNull(), is_supported).alias("supported"),
        "evidence",
    )


def audit_date_corrections(raw_df: DataFrame, lookups: Lookups) -> DataFrame:
    """Return ``match_date_corrections`` rows plus an ``unmatched`` row per unused correction."""
    matched = materialize(match_date_corrections(raw_df, lookups))
    matched_keys = matched.select("recall_number").distinct()
    unmatched = lookups.date_corrections.join(
        matched_keys, "recall_number", "left_anti"
    ).select(
        "recall_number",
        F.col(INITIATION_DATE_COLUMN).alias("new_date"),
        F.lit("unmatched").alias("outcome"),
        "evidence",
    )
    return union_all([matched, unmatched])


def build_cleaning_report(
    raw_df: DataFrame, recalls: DataFrame, corrections: DataFrame
) -> DataFrame:
    """Summarize the cleaning of ``raw_df``, including date ``corrections``, as one nested row."""
    per_category = recalls.groupBy("reason_category").agg(
        F.count("*").alias("rows"),
        *(F.count_if(F.isnull(name)).alias(name) for name in ("state", *DATE_COLUMNS)),
    )
    category_counts = F.sort_array(F.collect_list(F.struct("reason_category", "rows")))
    null_date_counts = F.map_from_arrays(
        F.lit(list(DATE_COLUMNS)), F.array(*map(total, DATE_COLUMNS))
    )
    return merge_summaries(
        raw_df.agg(F.count("*").alias("input_rows")),
        per_category.agg(
            total("rows").alias("output_rows"),
            F.map_from_entries(category_counts).alias("reason_category_counts"),
            total("state").alias("state_nulled_count"),
            null_date_counts.alias("null_date_counts_after_parse"),
        ),
        corrections.agg(F.count("record_seq").alias("known_fixes_applied")),
    ).withColumn("notes", named_struct(**CLEANING_NOTES))


def flatten_report_counts(report: DataFrame) -> DataFrame:
    """Flatten report counts into ``(metric, item, n)`` rows; ``item`` is empty for scalar counts."""
    scalar_cols = [name for name, dtype in report.dtypes if dtype == "bigint"]
    report = report.withColumns(
        {name: F.create_map(F.lit(""), name) for name in scalar_cols}
    )
    metric_cols = [
        name for name, dtype in report.dtypes if dtype == "map<string,bigint>"
    ]
    counts = F.explode("counts").alias("item", "n")
    return report.unpivot([], metric_cols, "metric", "counts").select("metric", counts)
