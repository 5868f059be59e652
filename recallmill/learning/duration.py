"""Predict how many days a recall takes to terminate."""

import math

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.learning import training
from recallmill.learning.features import ModelInputs, term_hasher, with_terms
from recallmill.plans.resolution import days_to_termination
from recallmill.sources.scratch import materialize

INPUTS = ModelInputs(
    "reason_for_recall",
    ("classification", "initial_firm_notification", "voluntary_mandated"),
)

# Longer durations are assumed to come from mistyped years.
MAX_DAYS = 3650


def train(training_data: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression to log-transformed ``actual_days``; return None for empty input.

    Durations are right-skewed, and their mean in log space approximates the median, which minimizes
    absolute error. Records with identical inputs are aggregated into one training example.
    """
    by_input = INPUTS.with_input(training_data).groupBy("input")
    log_days = F.avg(F.log1p("actual_days")).alias("log_days")
    examples = materialize(with_terms(by_input.agg(log_days)).drop("input"))
    if examples.isEmpty():
        return None
    hasher = term_hasher()
    estimator = LinearRegression(
        labelCol="log_days", regParam=0.1, maxIter=15, solver="l-bfgs"
    )
    return PipelineModel([hasher, estimator.fit(hasher.transform(examples))])


def score(model: PipelineModel | None, recalls: DataFrame) -> DataFrame:
    """Add ``predicted_days``, clamped between 0 and ``MAX_DAYS``; null if there is no model."""
    if model is None:
        return recalls.withColumn("predicted_days", F.lit(None).cast("double"))
    log_days = F.greatest(
        F.lit(0.0), F.least("prediction", F.lit(math.log1p(MAX_DAYS)))
    )
    predicted_days = F.expm1(log_days).alias("predicted_days")
    return INPUTS.score(
        recalls, lambda df: model.transform(df).select("input", predicted_days)
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute mean absolute error on test events for the model and a training-median baseline."""
    actual_days = F.col("actual_days")
    median_days = (
        training.training_rows(predictions).agg(F.median(actual_days)).scalar()
    )
    test_rows = training.one_test_row_per_event(predictions).withColumn(
        "median_days", median_days
    )
    return test_rows.agg(
        F.count("*").alias("test_events"),
        F.avg(F.abs(actual_days - F.col("predicted_days"))).alias("model_error_days"),
        F.avg(F.abs(actual_days - F.col("median_days"))).alias("median_error_days"),
    )


def train_and_predict(recalls: DataFrame, output_dir: str) -> DataFrame:
    """Train, score every recall, and publish the model with its predictions and test report."""
    days = days_to_termination()
    split = training.split_by_event("actual_days").alias("split")
    with_duration = recalls.withColumn(
        "actual_days", F.when(days.between(0, MAX_DAYS), days)
    )
    records = with_duration.select(
        "record_seq", "event_id", split, "actual_days", *INPUTS.columns
    )
    model = train(training.training_rows(records))
    predictions = score(model, records).drop(*INPUTS.columns)
    return training.publish_run(model, predictions, evaluate, output_dir).drop(
        "event_id"
    )
