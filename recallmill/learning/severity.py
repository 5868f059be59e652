"""Predict the severity class of a recall from the fields available at filing time."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.labels import is_class_i
from recallmill.functions.parsing import whole_number
from recallmill.learning import training
from recallmill.learning.features import ModelInputs
from recallmill.operators.distributions import histogram, rank_sum_test
from recallmill.operators.shaping import merge_summaries
from recallmill.vocabulary import SEVERITY_CLASSES, class_column

INPUTS = ModelInputs(
    "reason_for_recall", ("initial_firm_notification", "voluntary_mandated")
)

# Scores are binned at this resolution so that ROC AUC can be computed from a small histogram.
SCORE_STEPS = 100_000


def train(training_data: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression to the ``label`` of each record."""
    estimator = LogisticRegression(family="multinomial", regParam=0.02, maxIter=15)
    return training.fit_classifier(training_data, INPUTS, estimator)


def score(model: PipelineModel | None, records: DataFrame) -> DataFrame:
    """Add ``predicted_class`` and a probability per class; classes unseen in training get 0."""
    unseen_probability = F.when(F.col("chances").isNotNull(), 0.0)
    probabilities = [
        F.coalesce(F.col("chances")[name], unseen_probability).alias(
            f"p_{class_column(name)}"
        )
        for name in SEVERITY_CLASSES
    ]
    # Labels are indexed alphabetically, which matches severity order; ties go to the first label.
    predicted_class = F.col("predicted_label").alias("predicted_class")
    return training.classify(model, records, INPUTS).select(
        *records.columns, predicted_class, *probabilities
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute accuracy and Class I one-vs-rest ROC AUC on the test events."""
    test_rows = training.one_test_row_per_event(predictions)
    binary_label = F.when(is_class_i("label"), "class_i").otherwise("rest")
    score_bin = F.floor(F.col("p_class_i") * SCORE_STEPS)
    score_histogram = histogram(
        test_rows.withColumn("truth", binary_label), ["truth"], score_bin
    )
    rank_sum_stats = rank_sum_test(score_histogram, "truth", [("rest", "class_i")])
    is_correct = (F.col("predicted_class") == F.col("label")).cast("int")
    return merge_summaries(
        test_rows.agg(
            F.count("*").alias("test_events"), F.avg(is_correct).alias("accuracy")
        ),
        rank_sum_stats.agg(F.max("prob_smaller").alias("class_i_auc")),
    )


def learn_and_predict(raw: DataFrame, output_dir: str) -> DataFrame:
    """Train, score every record, and publish the model with its predictions and test report."""
    classification = F.col("classification")
    label = F.when(classification.isin(*SEVERITY_CLASSES), classification)
    split = training.split_by_event("label").alias("split")
    labelled = raw.withColumns(
        {"event_id": whole_number(F.col("event_id")), "label": label}
    )
    records = labelled.select("record_seq", "event_id", split, "label", *INPUTS.columns)
    model = train(training.training_rows(records))
    predictions = score(model, records).drop(*INPUTS.columns)
    return training.publish_run(model, predictions, evaluate, output_dir).drop(
        "event_id"
    )
