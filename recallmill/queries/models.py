"""Queries that train a model and apply it to all records."""

from pyspark.sql import DataFrame, SparkSession

from recallmill.learning import causes, duration, foods, severity, themes
from recallmill.plans.rule_tuning import get_distinct_reasons
from recallmill.queries.data import RecallData
from recallmill.sources.scratch import new_scratch_path


def learn_reason_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on labelled reasons and predict every recall's cause, even where no rule matches."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    reviews = data.table("reason_reviews")
    return causes.train_and_label(
        data.raw, reviews, data.lookups.reason_rules, output_dir
    )


def learn_food_category(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a food category classifier on reviewed product descriptions and label all recalls."""
    data = RecallData(spark, data_dir)
    output_dir = output_dir or new_scratch_path(spark)
    return foods.learn_and_label(data.raw, data.table("product_reviews"), output_dir)


def predict_recall_class(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict each recall's severity class from features available at filing time."""
    raw = RecallData(spark, data_dir).raw
    return severity.learn_and_predict(raw, output_dir or new_scratch_path(spark))


def predict_days_to_termination(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict days to termination for every recall, including open ones."""
    columns = ("record_seq", "event_id", "recall_initiation_date", "termination_date")
    recalls = RecallData(spark, data_dir).cleaned(*columns, *duration.INPUTS.columns)
    return duration.train_and_predict(recalls, output_dir or new_scratch_path(spark))


def cluster_other_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster reasons that match no rule into themes, with top terms and examples."""
    data = RecallData(spark, data_dir)
    reasons = get_distinct_reasons(data.raw, data.lookups.reason_rules)
    return themes.find_themes(reasons, data.lookups.missing_tokens)
