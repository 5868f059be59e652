"""Detect invalid initiation dates and suggest corrections consistent with the record's other dates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import case_when
from recallmill.functions.parsing import compact_date, is_eight_digits, within_years
from recallmill.functions.text import has_invalid_length, neighbour_swaps
from recallmill.operators.joins import lookup_join
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.vocabulary import PULL_YEARS


def find_wrong_length_dates(raw: DataFrame) -> DataFrame:
    """Return identifying columns for records whose initiation date is missing or not 8 characters."""
    return raw.where(has_invalid_length(F.col(INITIATION_DATE_COLUMN), 8)).select(
        "record_seq",
        "recall_number",
        INITIATION_DATE_COLUMN,
        "recalling_firm",
        "product_description",
    )


def _filter_outside_years(raw: DataFrame, years: range) -> DataFrame:
    records = raw.withColumnRenamed(INITIATION_DATE_COLUMN, "raw_date")
    return records.where(~within_years(compact_date(F.col("raw_date")), years))


def find_unreachable_records(
    raw: DataFrame, corrections: DataFrame, years: range = PULL_YEARS
) -> DataFrame:
    """Find records that no yearly request would return, flagging those recovered by a correction."""
    year = F.year(compact_date(F.col("raw_date")))
    side = case_when(
        [(year < years[0], "before"), (year > years[-1], "after")], "undated"
    )
    unreachable = _filter_outside_years(raw, years).select(
        "record_seq", "recall_number", "raw_date", side.alias("side")
    )
    corrected_dates = corrections.select(
        "recall_number",
        compact_date(F.col(INITIATION_DATE_COLUMN)).alias("corrected_date"),
    )
    return (
        lookup_join(unreachable, corrected_dates, ["recall_number"])
        .select(*unreachable.columns, "corrected_date")
        .withColumn("recovered", within_years(F.col("corrected_date"), years))
    )


def suggest_digit_swaps(
    raw: DataFrame,
    corrections: DataFrame,
    years: range = PULL_YEARS,
    max_days_to_report: int = 365,
) -> DataFrame:
    """Suggest fixes for uncorrected, implausible dates by transposing one pair of adjacent digits.

    A candidate is plausible if it is at most ``max_days_to_report`` days before the report date and
    not after the classification date. A date is suggested only if exactly one candidate qualifies.
    """

    def is_plausible(date: Column) -> Column:
        days_to_report = F.datediff(compact_date(F.col("report_date")), date)
        classification_date = compact_date(F.col("center_classification_date"))
        return days_to_report.between(0, max_days_to_report) & (
            date <= F.coalesce(classification_date, date)
        )

    invalid_records = _filter_outside_years(raw, years).where(
        is_eight_digits(F.col("raw_date"))
    )
    candidates = F.filter(
        F.transform(neighbour_swaps(F.col("raw_date")), compact_date), is_plausible
    )
    return (
        lookup_join(
            invalid_records,
            corrections.select("recall_number"),
            ["recall_number"],
            "left_anti",
        )
        .select("record_seq", "recall_number", "raw_date", candidates.alias("readings"))
        .withColumn("fits", F.size("readings"))
        .withColumn("suggested_date", F.when(F.col("fits") == 1, F.get("readings", 0)))
        .drop("readings")
    )
