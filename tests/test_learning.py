"""Tests for the ML models: held-out performance, data leakage, and scoring with saved models."""

import json
from itertools import product
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.classification import NaiveBayes

from recallmill.learning import causes, duration, severity
from recallmill.learning.training import fit_classifier, load_model
from recallmill.queries import models
from recallmill.queries.data import RecallData
from tests.awkward import generate_edge_case_tables
from tests.compare import collect_column, rows
from tests.tables import make_records, vary_column

SUPERVISED_MODELS = [
    (models.learn_reason_category, "confidence"),
    (models.predict_recall_class, "p_class_i"),
    (models.predict_days_to_termination, "predicted_days"),
]


def read_report(output_dir):
    [report_path] = Path(output_dir).glob("*/test_report.json")
    return json.loads(report_path.read_text())


def join_cleaned_records(predictions, data, *columns):
    return predictions.join(
        data.cleaned("record_seq", *columns), "record_seq"
    ).toPandas()


def get_first_test_row_per_event(scored):
    return (
        scored[scored.split == "test"]
        .sort_values("record_seq")
        .drop_duplicates("event_id")
    )


def test_reason_classifier_outperforms_keyword_rules(spark, sample_dir, output_dir):
    predictions = models.learn_reason_category(spark, sample_dir, output_dir)
    data = RecallData(spark, sample_dir)
    scored = join_cleaned_records(
        predictions, data, "reason_for_recall", "reason_category"
    )
    assert len(scored) == data.raw.count() and scored.confidence.between(0, 1).all()

    test_set = scored[scored.split == "test"].drop_duplicates(
        ["reason_for_recall", "label"]
    )
    model_accuracy = (test_set.predicted_category == test_set.label).mean()
    rule_accuracy = (test_set.reason_category == test_set.label).mean()
    assert model_accuracy > max(rule_accuracy, 0.85)
    assert read_report(output_dir) == pytest.approx(
        {
            "test_reasons": len(test_set),
            "model_accuracy": model_accuracy,
            "rule_accuracy": rule_accuracy,
        }
    )

    texts = ["L. MONO on a belt", "l. mono on a belt"]
    unseen_df = spark.createDataFrame(zip(texts), "reason_for_recall string")
    upper, lower = rows(
        causes.score(load_model(spark, output_dir), unseen_df).drop("reason_for_recall")
    )
    assert upper == lower and upper[0] == "Listeria"


def test_class_probabilities_separate_class_i_from_other_classes(
    spark, sample_dir, output_dir
):
    predictions = models.predict_recall_class(spark, sample_dir, output_dir)
    data = RecallData(spark, sample_dir)
    scored = join_cleaned_records(predictions, data, "event_id")
    probabilities = scored[["p_class_i", "p_class_ii", "p_class_iii"]].to_numpy()
    assert np.allclose(probabilities.sum(axis=1), 1, atol=1e-9)
    most_likely_class = np.array(["Class I", "Class II", "Class III"])[
        probabilities.argmax(axis=1)
    ]
    assert (most_likely_class == scored.predicted_class).all()

    test_set = get_first_test_row_per_event(scored)
    is_class_i = (test_set.label == "Class I").to_numpy()
    scores = test_set.p_class_i.to_numpy()
    auc = (np.sign(scores[is_class_i, None] - scores[~is_class_i]).mean() + 1) / 2
    assert auc > 0.8
    assert read_report(output_dir)["class_i_auc"] == pytest.approx(auc, abs=1e-3)

    rescored = severity.score(load_model(spark, output_dir), data.raw)
    assert rows(rescored, "record_seq", "p_class_i") == rows(
        predictions, "record_seq", "p_class_i"
    )


def test_duration_model_outperforms_median_baseline(spark, sample_dir, output_dir):
    predictions = models.predict_days_to_termination(spark, sample_dir, output_dir)
    data = RecallData(spark, sample_dir)
    scored = join_cleaned_records(predictions, data, "event_id")
    assert scored.predicted_days.between(0, duration.MAX_DAYS).all()

    test_set = get_first_test_row_per_event(scored)
    median = scored[scored.split == "train"].actual_days.median()
    model_mae = (test_set.actual_days - test_set.predicted_days).abs().mean()
    baseline_mae = (test_set.actual_days - median).abs().mean()
    assert model_mae < 0.85 * baseline_mae
    assert read_report(output_dir) == pytest.approx(
        {
            "test_events": len(test_set),
            "model_error_days": model_mae,
            "median_error_days": baseline_mae,
        }
    )

    recalls = data.cleaned("record_seq", *duration.INPUTS.columns)
    rescored = duration.score(load_model(spark, output_dir), recalls)
    assert collect_column(rescored, "predicted_days") == collect_column(
        predictions, "predicted_days"
    )


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("query", "output"), SUPERVISED_MODELS)
def test_held_out_labels_do_not_leak_into_training(spark, make_data, query, output):
    tables = generate_edge_case_tables()
    baseline = collect_column(query(spark, make_data(**tables)), output)

    held_out = {
        row["record_seq"]: row
        for row in tables["raw_recalls"]
        if row["event_id"] == "5"
    }
    label_overrides = {"p_class_i": {"classification": "Class III"}}
    for row in held_out.values():
        row.update(label_overrides.get(output, {"termination_date": "20200101"}))
    for review in tables["reason_reviews"]:
        if review["record_seq"] in held_out:
            review["category"] = "Leaked"
    assert len(baseline) == len(tables["raw_recalls"]) and None not in baseline
    assert collect_column(query(spark, make_data(**tables)), output) == pytest.approx(
        baseline, rel=1e-6
    )


@pytest.mark.parametrize(("query", "output"), SUPERVISED_MODELS)
@pytest.mark.parametrize("event_id", ["1", "5"])
def test_predictions_are_null_only_without_training_rows(
    spark, make_data, query, output, event_id
):
    raw = [
        *make_records({"event_id": event_id, "classification": "Class II"}),
        {"record_seq": 2},
    ]
    reviews = [{"review_id": 1, "record_seq": 1, "category": "Listeria"}]
    predictions = query(spark, make_data(raw_recalls=raw, reason_reviews=reviews))
    has_training_row = event_id == "1"
    assert collect_column(predictions, "split") == [
        "train" if has_training_row else "test",
        "score",
    ]
    values = collect_column(predictions, output)
    assert np.isfinite(values).all() if has_training_row else values == [None, None]


def test_clustering_groups_by_topic_and_ignores_boilerplate(spark, make_data):
    boilerplate = [
        f"{subject} {verb}."
        for subject in ("Clerk", "Auditor")
        for verb in ("phoned", "wrote")
    ]
    classified = ["Listeria.", "Salmonella.", "Undeclared."]
    topics = ["Cap loose.", "Cap loose.", "Rodents nested.", *classified]
    reasons = [
        *(f"{topic} {sentence}" for topic in topics for sentence in boilerplate),
        None,
    ]
    data_dir = make_data(
        raw_recalls=make_records(*vary_column("reason_for_recall", reasons))
    )
    themes = models.cluster_other_reasons(spark, data_dir)
    assert rows(themes, "theme", "typical_words", "recalls", "commonest_reason") == [
        (1, "cap, loose", 8, "Cap loose. Auditor phoned."),
        (2, "nested, rodents", 4, "Rodents nested. Auditor phoned."),
        (3, None, 1, None),
    ]


@pytest.mark.parametrize("reasons", [[], ["Listeria"], ["odd"], [None, ""]])
def test_clustering_covers_all_unclassified_recalls(spark, make_data, reasons):
    data_dir = make_data(
        raw_recalls=make_records(*vary_column("reason_for_recall", reasons))
    )
    recall_count = sum(
        row.recalls for row in models.cluster_other_reasons(spark, data_dir).collect()
    )
    assert recall_count == len(reasons) - reasons.count("Listeria")


def test_clustering_covers_large_vocabulary_and_excludes_placeholders(spark, make_data):
    one_word_reasons = [
        "q" + "".join(letters) for letters in product("abcdefghijklmn", repeat=3)
    ]
    reasons = [*one_word_reasons, "None", "N/A", "", None]
    data_dir = make_data(
        raw_recalls=make_records(*vary_column("reason_for_recall", reasons))
    )
    recall_counts = dict(
        rows(models.cluster_other_reasons(spark, data_dir), "typical_words", "recalls")
    )
    assert (
        recall_counts.pop(None) == 4
        and sum(recall_counts.values()) == len(one_word_reasons) > 2600
    )


def test_fit_classifier_rejects_too_many_distinct_labels(spark):
    labelled_df = spark.range(4).selectExpr(
        "'text' AS reason_for_recall", "string(id) AS label"
    )
    with pytest.raises(ValueError, match="more than 3 different labels"):
        fit_classifier(labelled_df, causes.INPUTS, NaiveBayes(), max_labels=3)


def test_food_classifier_accuracy_on_held_out_events(spark, sample_dir):
    test_rows = (
        models.learn_food_category(spark, sample_dir).where("split = 'test'").collect()
    )
    assert np.mean([row.predicted_food == row.label for row in test_rows]) > 0.75
