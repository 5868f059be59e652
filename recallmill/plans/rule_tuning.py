"""Evaluate the keyword rules and find candidate keywords to improve them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.keywords import KeywordRule, categorize, matches_pattern
from recallmill.functions.labels import case_when
from recallmill.functions.numbers import total
from recallmill.functions.text import unigrams_and_bigrams, tokenize
from recallmill.operators.ordering import latest_per_key, rank_summary
from recallmill.operators.sampling import sample_per_group
from recallmill.operators.shaping import evaluate_once
from recallmill.plans.cleaning import clean_records
from recallmill.plans.trends import initiation_year
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.sources.lookups import Lookups
from recallmill.vocabulary import OTHER

REASON_COLUMN = "reason_for_recall"


def _deduplicate_reasons(raw: DataFrame) -> DataFrame:
    """Deduplicate reasons to avoid redundant matching, since an event's recalls share a reason."""
    by_reason = raw.groupBy(REASON_COLUMN)
    return by_reason.agg(
        F.count("*").alias("rows"), F.min("record_seq").alias("first_seq")
    )


def count_rule_overlaps(raw: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Count recalls per pair of highest-priority matching rule and matching rule, including itself."""
    matches = F.array(
        *(
            F.when(matches_pattern(REASON_COLUMN, rule.pattern), rule.rule_id)
            for rule in rules
        )
    )
    by_matches = _deduplicate_reasons(raw).groupBy(
        matches.cast("array<bigint>").alias("hits")
    )
    match_counts = by_matches.agg(F.sum("rows").alias("rows"))
    pairs = match_counts.select(
        F.array_min("hits").alias("winning_rule_id"),
        F.explode(F.array_compact("hits")).alias("matching_rule_id"),
        "rows",
    )
    categories = [
        case_when(
            (F.col(f"{prefix}_rule_id") == rule.rule_id, rule.category)
            for rule in rules
        )
        .cast("string")
        .alias(f"{prefix}_category")
        for prefix in ("winning", "matching")
    ]
    grouped = pairs.groupBy("winning_rule_id", "matching_rule_id", *categories)
    return grouped.agg(F.sum("rows").alias("recalls"))


def count_reclassifications(
    raw: DataFrame, old_rules: Sequence[KeywordRule], new_rules: Sequence[KeywordRule]
) -> DataFrame:
    """Count recalls per pair of old and new category, with the first reason as an example."""
    return (
        _deduplicate_reasons(raw)
        .groupBy(
            categorize(REASON_COLUMN, old_rules, OTHER).alias("old_category"),
            categorize(REASON_COLUMN, new_rules, OTHER).alias("new_category"),
        )
        .agg(
            F.sum("rows").alias("recalls"),
            F.min_by(REASON_COLUMN, "first_seq").alias("example_reason"),
        )
    )


def get_latest_review_labels(reviews: DataFrame) -> DataFrame:
    """Return ``(record_seq, label)`` from each record's latest review with a non-null category."""
    latest = latest_per_key(
        reviews.dropna(subset="category"), ["record_seq"], ["review_id"]
    )
    return latest.select("record_seq", F.col("category").alias("label"))


def rule_accuracy(
    raw: DataFrame, reviews: DataFrame, rules: Sequence[KeywordRule]
) -> DataFrame:
    """Compute the precision and recall of the rules per category on manually labelled records."""
    labelled = raw.join(get_latest_review_labels(reviews), "record_seq")
    prediction = categorize(REASON_COLUMN, rules, OTHER).alias("ruled")
    confusion_matrix = labelled.groupBy("label", prediction).count()
    is_actual, is_predicted = (
        F.col(name) == F.col("category") for name in ("label", "ruled")
    )
    return (
        confusion_matrix.withColumn(
            "category", F.explode(F.array_distinct(F.array("label", "ruled")))
        )
        .groupBy("category")
        .agg(
            total(F.when(is_actual, F.col("count"))).alias("labelled"),
            total(F.when(is_predicted, F.col("count"))).alias("predicted"),
            total(F.when(is_actual & is_predicted, F.col("count"))).alias("agreed"),
        )
        .withColumn("rule_precision", F.try_divide("agreed", "predicted"))
        .withColumn("rule_recall", F.try_divide("agreed", "labelled"))
    )


def get_distinct_reasons(raw: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Return each distinct reason with its ``rows`` count and an ``unclassified`` flag."""
    is_unclassified = categorize(REASON_COLUMN, rules, OTHER) == OTHER
    return _deduplicate_reasons(raw).select(
        REASON_COLUMN, "rows", is_unclassified.alias("unclassified")
    )


def find_keyword_candidates(reasons: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top unigrams and bigrams with at least half their occurrences in unclassified rows.

    ``reasons`` is the output of ``get_distinct_reasons``. Each phrase is counted once per row.
    """
    unclassified_count = F.when(F.col("unclassified"), F.col("rows")).otherwise(0)
    candidates = (
        reasons.select(
            tokenize(F.col(REASON_COLUMN)).alias("words"),
            "rows",
            unclassified_count.alias("other_rows"),
        )
        .withColumn("phrase", F.explode(unigrams_and_bigrams(F.col("words"))))
        .groupBy("phrase")
        .agg(F.sum("other_rows").alias("other_rows"), F.sum("rows").alias("all_rows"))
        .where(F.col("other_rows") * 2 >= F.col("all_rows"))
    )
    return rank_summary(candidates, [F.desc("other_rows"), "phrase"], top_n)


def sample_unclassified(
    raw: DataFrame, lookups: Lookups, per_year: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of each year's unclassified reasons for manual review."""
    cause = evaluate_once(categorize(REASON_COLUMN, lookups.reason_rules, OTHER))
    unclassified = raw.withColumn("cause", cause).where(F.col("cause") == OTHER)
    cleaned = clean_records(
        unclassified, lookups, ["record_seq", REASON_COLUMN, INITIATION_DATE_COLUMN]
    )
    with_year = cleaned.select(initiation_year(), "record_seq", REASON_COLUMN)
    return sample_per_group(with_year, ["year"], "record_seq", per_year, seed).select(
        "year",
        "draw",
        F.col("group_rows").alias("year_rows"),
        "record_seq",
        REASON_COLUMN,
    )
