"""Train a recall cause classifier on manually labelled reasons."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.keywords import KeywordRule, categorize
from recallmill.functions.parsing import whole_number
from recallmill.learning import training
from recallmill.learning.features import ModelInputs
from recallmill.plans.rule_tuning import REASON_COLUMN, get_latest_review_labels
from recallmill.vocabulary import OTHER

INPUTS = ModelInputs(REASON_COLUMN)


def train(training_data: DataFrame) -> PipelineModel | None:
    """Fit complement naive Bayes, which trains in one pass and handles class imbalance well."""
    estimator = NaiveBayes(modelType="complement", smoothing=0.1)
    return training.fit_classifier(training_data, INPUTS, estimator)


def score(model: PipelineModel | None, records: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and its ``confidence`` to records that have a reason column."""
    return training.classify(model, records, INPUTS).select(
        *records.columns,
        F.col("predicted_label").alias("predicted_category"),
        F.array_max(F.map_values("chances")).alias("confidence"),
    )


def evaluate(predictions: DataFrame, rules: Sequence[KeywordRule]) -> DataFrame:
    """Compute model and keyword rule accuracy on the distinct labelled test reasons."""
    test_rows = predictions.where(F.col("split") == "test")
    label = F.col("label")
    rule_prediction = categorize("test_reason", rules, OTHER)
    return (
        test_rows.select("test_reason", label, "predicted_category")
        .distinct()
        .agg(
            F.count("*").alias("test_reasons"),
            F.avg((F.col("predicted_category") == label).cast("int")).alias(
                "model_accuracy"
            ),
            F.avg((rule_prediction == label).cast("int")).alias("rule_accuracy"),
        )
    )


def train_and_label(
    raw: DataFrame, reviews: DataFrame, rules: Sequence[KeywordRule], output_dir: str
) -> DataFrame:
    """Train, label every record, and publish the model with its predictions and test report."""
    records = (
        raw.select(
            "record_seq",
            whole_number(F.col("event_id")).alias("event_id"),
            REASON_COLUMN,
        )
        .join(get_latest_review_labels(reviews), "record_seq", "left")
        .select(
            "record_seq",
            training.split_by_event("label").alias("split"),
            "label",
            REASON_COLUMN,
        )
    )
    model = train(training.training_rows(records))
    test_reason = F.when(F.col("split") == "test", F.col(REASON_COLUMN))
    predictions = (
        score(model, records).withColumn("test_reason", test_reason).drop(REASON_COLUMN)
    )
    published = training.publish_run(
        model, predictions, partial(evaluate, rules=rules), output_dir
    )
    return published.drop("test_reason")
