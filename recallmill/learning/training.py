"""Shared helpers for supervised models: train/test splitting, classification and publishing."""

from collections.abc import Callable

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallmill.learning.features import ModelInputs, term_hasher, with_terms
from recallmill.sources.documents import write_document
from recallmill.sources.scratch import materialize
from recallmill.sources.tables import write_table
from recallmill.sources.versions import Versions, resolve_current_folder

TEST_FOLDS = 5
MAX_LABELS = 1000


def split_by_event(target: str) -> Column:
    """Assign ``score`` if ``target`` is null, ``test`` for every fifth event, else ``train``.

    Whole events are held out to prevent leakage, since their recalls share the same text.
    """
    is_held_out = F.col("event_id") % TEST_FOLDS == 0
    return (
        F.when(F.col(target).isNull(), "score")
        .when(is_held_out, "test")
        .otherwise("train")
    )


def training_rows(records: DataFrame) -> DataFrame:
    """Return the rows in the training split."""
    return records.where(F.col("split") == "train")


def one_test_row_per_event(predictions: DataFrame) -> DataFrame:
    """Return the first test row per event, so that one large event cannot dominate a metric."""
    by_event = predictions.where(F.col("split") == "test").groupBy("event_id")
    first_row = F.min_by(F.struct(*predictions.columns), "record_seq")
    return by_event.agg(first_row.alias("first")).select("first.*")


def fit_classifier(
    training_data: DataFrame,
    inputs: ModelInputs,
    estimator: Estimator,
    max_labels: int = MAX_LABELS,
) -> PipelineModel | None:
    """Fit a classifier to the string column ``label``; return None for empty input.

    Records with identical inputs, usually from one event, share a total weight of 1. Labels are
    entered manually and each increases model size, so exceeding ``max_labels`` raises ValueError.
    """
    counts = inputs.with_input(training_data).groupBy("input", "label").count()
    weight = F.col("count") / F.sum("count").over(Window.partitionBy("input"))
    examples = materialize(
        with_terms(counts.withColumn("weight", weight)).drop("input")
    )
    labels = sorted(
        row.label for row in examples.select("label").distinct().take(max_labels + 1)
    )
    if len(labels) > max_labels:
        raise ValueError(
            f"There are more than {max_labels} different labels, such as {labels[:3]}"
        )
    if not labels:
        return None
    if len(labels) == 1:
        # Only a count-based model handles a single class without dividing by zero.
        estimator = NaiveBayes()
    hasher = term_hasher()
    indexed = examples.withColumn(
        "label", F.array_position(F.lit(labels), F.col("label")) - 1
    )
    model = estimator.fit(hasher.transform(indexed), {estimator.weightCol: "weight"})
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="predicted_label", labels=labels
    )
    return PipelineModel([hasher, model, label_decoder])


def classify(
    model: PipelineModel | None, records: DataFrame, inputs: ModelInputs
) -> DataFrame:
    """Add ``predicted_label`` and the label probability map ``chances``; null without a model."""
    if model is None:
        column_types = {"predicted_label": "string", "chances": "map<string,double>"}
        return records.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in column_types.items()}
        )
    labels = F.lit(list(model.stages[-1].getLabels()))
    probabilities = F.map_from_arrays(labels, vector_to_array("probability")).alias(
        "chances"
    )
    return inputs.score(
        records,
        lambda df: model.transform(df).select(
            "input", "predicted_label", probabilities
        ),
    )


def publish_run(
    model: PipelineModel | None,
    predictions: DataFrame,
    evaluate: Callable[[DataFrame], DataFrame],
    output_dir: str,
) -> DataFrame:
    """Publish ``model``, ``predictions`` and their ``test_report``; return the predictions."""
    with Versions(predictions.sparkSession, output_dir).publish() as version_dir:
        if model is not None:
            model.save(f"{version_dir}/model")
        published = write_table(predictions, version_dir, "predictions")
        write_document(evaluate(published), version_dir, "test_report")
    return published


def load_model(spark: SparkSession, model_dir: str) -> PipelineModel:
    """Load the latest published model, for scoring new records without retraining."""
    return PipelineModel.load(f"{resolve_current_folder(spark, model_dir)}/model")
