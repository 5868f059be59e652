"""Profile raw records before cleaning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.text import has_invalid_length
from recallmill.operators.profiling import repeated_key_counts, value_counts
from recallmill.operators.shaping import (
    fill_missing_groups,
    domain_df,
    named_struct,
    union_all,
)
from recallmill.operators.sketches import (
    estimate_distinct_counts,
    build_distinct_sketches,
)
from recallmill.plans.cleaning import clean_records
from recallmill.plans.trends import initiation_year
from recallmill.schemas import DATE_COLUMNS, INITIATION_DATE_COLUMN, RECORD_SCHEMA
from recallmill.sources.lookups import Lookups

KEY_COLUMNS = ("recall_number", "event_id")
LABEL_COLUMNS = (
    "classification",
    "status",
    "product_type",
    "voluntary_mandated",
    "country",
)


def profile_records(raw: DataFrame, top_states: int = 20) -> DataFrame:
    """Count rows, nulls, duplicate keys, label values and malformed values.

    Returns ``(section, column_name, value, n)``. Values are not normalized, so null, an empty
    string and ``N/A`` are counted separately.
    """

    def with_section(name: str, df: DataFrame) -> DataFrame:
        return df.withColumn("section", F.lit(name))

    state_counts = value_counts(raw, ["state"])
    top_state_counts = state_counts.orderBy(
        F.desc("n"), F.asc_nulls_last("value")
    ).limit(top_states)
    sections = [
        _compute_row_counts(raw),
        with_section("duplicates", repeated_key_counts(raw, KEY_COLUMNS)),
        with_section("values", value_counts(raw, LABEL_COLUMNS)),
        with_section("top_states", top_state_counts),
        with_section(
            "odd_states", state_counts.where(has_invalid_length(F.col("value"), 2))
        ),
    ]
    return union_all(sections).select("section", "column_name", "value", "n")


def _compute_row_counts(raw: DataFrame) -> DataFrame:
    def count_where(section: str, column: str, condition: Column) -> Column:
        return named_struct(
            section=section, column_name=column, n=F.count_if(condition)
        )

    counts = F.array(
        count_where("rows", "*", F.lit(True)),
        *(count_where("nulls", name, F.isnull(name)) for name in RECORD_SCHEMA.names),
        *(count_where("empty", name, F.col(name) == "") for name in DATE_COLUMNS),
        count_where(
            "malformed",
            INITIATION_DATE_COLUMN,
            has_invalid_length(F.col(INITIATION_DATE_COLUMN), 8),
        ),
    )
    return raw.agg(counts.alias("counts")).select(F.inline("counts"))


def build_yearly_sketches(
    raw: DataFrame, lookups: Lookups, columns: Sequence[str]
) -> DataFrame:
    """Build a mergeable sketch of the raw values per corrected initiation year and column."""
    with_raw_values = raw.withColumn("raw", F.struct(*columns))
    cleaned = clean_records(with_raw_values, lookups, [INITIATION_DATE_COLUMN, "raw"])
    return build_distinct_sketches(
        cleaned.select(initiation_year(), "raw.*"), ["year"], columns
    )


def estimate_distinct_per_period(
    sketches: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Estimate distinct counts per year, for ``undated`` rows and for ``all`` rows combined."""
    period = F.coalesce(F.col("year").cast("string"), F.lit("undated"))
    per_year = estimate_distinct_counts(
        sketches.withColumn("period", period), ["period"]
    )
    overall = fill_missing_groups(
        estimate_distinct_counts(sketches, []),
        domain_df(sketches.sparkSession, "column_name", columns),
        ["filled", "approx_distinct"],
    )
    return per_year.unionByName(overall.withColumn("period", F.lit("all")))
