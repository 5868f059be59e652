"""Free-text analysis queries, including keyword rule accuracy and coverage gaps."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.plans import products, quantities, rule_tuning
from recallmill.plans.cleaning import nullify_missing_tokens
from recallmill.plans.trends import initiation_year
from recallmill.queries.data import RecallData
from recallmill.schemas import INITIATION_DATE_COLUMN
from recallmill.sources.scratch import new_scratch_path
from recallmill.sources.versions import publish_table


def rule_overlap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each keyword rule matches a reason already matched by an earlier rule."""
    data = RecallData(spark, data_dir)
    return rule_tuning.count_rule_overlaps(data.raw, data.lookups.reason_rules)


def rule_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the recalls that would be reclassified if the draft patterns were adopted."""
    data = RecallData(spark, data_dir)
    active_rules = data.lookups.reason_rules
    draft_rules = data.lookups.draft_rules
    return rule_tuning.count_reclassifications(data.raw, active_rules, draft_rules)


def rule_accuracy_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the keyword rules against manually labelled causes."""
    data = RecallData(spark, data_dir)
    reviews = data.table("reason_reviews")
    return rule_tuning.rule_accuracy(data.raw, reviews, data.lookups.reason_rules)


def other_reason_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 unigrams and bigrams most characteristic of unclassified reasons."""
    data = RecallData(spark, data_dir)
    reasons = rule_tuning.get_distinct_reasons(data.raw, data.lookups.reason_rules)
    return rule_tuning.find_keyword_candidates(reasons)


def sample_other_reasons(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of 20 unclassified reasons per year."""
    data = RecallData(spark, data_dir)
    return rule_tuning.sample_unclassified(data.raw, data.lookups, seed=seed)


def categorize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record a food category based on its product description."""
    columns = ("record_seq", "recall_number", "product_description")
    return products.with_food_category(RecallData(spark, data_dir).raw.select(*columns))


def food_category_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recalls and events by food category and cause to show each food's typical hazards."""
    columns = ("event_id", "reason_category", "product_description")
    return products.count_by_food_and_cause(
        RecallData(spark, data_dir).cleaned(*columns)
    )


def recalled_quantities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each record's parsed amount and unit; return totals by year, class and unit."""
    data = RecallData(spark, data_dir)
    columns = ("record_seq", "product_quantity", "classification")
    records = data.cleaned(*columns, INITIATION_DATE_COLUMN).select(
        *columns, initiation_year()
    )
    records = nullify_missing_tokens(
        records, data.lookups.missing_tokens, ["classification"]
    )
    parsed = quantities.with_quantity(records)
    stored_quantities = publish_table(
        parsed, output_dir or new_scratch_path(spark), "quantities"
    )
    return quantities.sum_quantities_by_unit(stored_quantities)
