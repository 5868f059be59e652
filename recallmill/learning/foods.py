"""Train a food category classifier on manually labelled product descriptions."""

from pyspark.ml.classification import NaiveBayes
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.parsing import whole_number
from recallmill.learning import training
from recallmill.learning.features import ModelInputs
from recallmill.plans.rule_tuning import get_latest_review_labels

INPUTS = ModelInputs("product_description")


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute model accuracy on one labelled record per held-out event."""
    is_correct = (F.col("predicted_food") == F.col("label")).cast("int")
    test_rows = training.one_test_row_per_event(predictions)
    return test_rows.agg(
        F.count("*").alias("test_events"), F.avg(is_correct).alias("model_accuracy")
    )


def learn_and_label(raw: DataFrame, reviews: DataFrame, output_dir: str) -> DataFrame:
    """Train, label every record, and publish the model with its predictions and test report."""
    records = (
        raw.select(
            "record_seq", whole_number(F.col("event_id")).alias("event_id"), INPUTS.text
        )
        .join(get_latest_review_labels(reviews), "record_seq", "left")
        .withColumn("split", training.split_by_event("label"))
    )
    estimator = NaiveBayes(modelType="complement")
    model = training.fit_classifier(training.training_rows(records), INPUTS, estimator)
    predictions = training.classify(model, records, INPUTS).select(
        "record_seq",
        "event_id",
        "split",
        "label",
        F.col("predicted_label").alias("predicted_food"),
    )
    return training.publish_run(model, predictions, evaluate, output_dir).drop(
        "event_id"
    )
