import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from recallmill.llm import quality, queries
from recallmill.llm.tables import read_corpus_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    collect_document_rows,
)


def labels(spark, rows):
    return table(spark, rows, doc_id=pa.int64(), quality=pa.int32())


def generate_mixed_quality_texts():
    """Generate synthetic texts, corrupting every fourth one to make it low quality."""
    rng = random.Random(2)
    texts = [generate_text(rng, rng.randint(30, 90)) for _ in range(80)]
    return [
        text if i % 4 else text.upper().replace(" ", "!! ")
        for i, text in enumerate(texts)
    ]


def test_accuracy_on_held_out_labels(spark, sample_dir):
    scores_df = queries.quality_scores(spark, sample_dir)
    labeled_rows = scores_df.join(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in labeled_rows
    )
    for label in (0, 1):
        predictions = [
            row.predicted
            for row in labeled_rows
            if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_handles_edge_case_rows_and_labels(spark):
    label_rows = [(i, int(i % 4 != 0)) for i in range(40)]
    label_rows += [(0, 0), (1, 0), (2, None), (None, 1), (777, 0)]
    docs_df = make_documents_df(
        spark, [*generate_mixed_quality_texts(), *make_edge_case_rows()]
    )
    scored_rows = quality.score_quality(
        docs_df, labels(spark, label_rows), max_pairs=50
    ).collect()
    assert len(scored_rows) == docs_df.count() and all(
        0 <= row.score <= 1 for row in scored_rows
    )
    rows_by_id = {row.doc_id: row for row in scored_rows}
    assert [rows_by_id[i].predicted for i in range(80)] == [
        int(i % 4 != 0) for i in range(80)
    ]
    assert rows_by_id[1000].score == rows_by_id[1001].score


def test_skewed_doc_id_counts_as_one_label(spark, as_if_large):
    texts = generate_mixed_quality_texts()
    labels_df = labels(spark, [(i, int(i % 4 != 0)) for i in range(40)])
    baseline, skewed = (
        quality.score_quality(make_documents_df(spark, rows), labels_df)
        .drop("cut_quantile")
        .collect()
        for rows in (texts, texts + [(1, texts[1], "web")] * 40)
    )
    assert Counter(skewed) == {row: 41 if row.doc_id == 1 else 1 for row in baseline}


def test_reject_share_sets_cutoff_without_splitting_ties(spark):
    labels_df = labels(spark, [(i, int(i % 4 != 0)) for i in range(40)])
    scores_df = quality.score_quality(
        make_documents_df(spark, generate_mixed_quality_texts() * 2),
        labels_df,
        reject_share=0.25,
    )
    scored_rows = scores_df.collect()
    assert sorted(row.doc_id for row in scored_rows if not row.predicted) == list(
        range(0, 160, 4)
    )
    assert {row.cut_quantile for row in scored_rows} == {0.25}


def test_preference_pairs_are_bounded_per_document_and_prefer_positives(spark):
    labels_df = spark.range(300).select(
        F.col("id").alias("doc_id"), (F.col("id") >= 100).alias("good")
    )
    pairs = quality.preferences_from_labels(labels_df).collect()
    assert all(winner >= 100 > loser for winner, loser in pairs)
    wins = Counter(winner for winner, _ in pairs)
    assert len(wins) == 200 and max(wins.values()) <= quality.PAIRS_PER_DOCUMENT


@pytest.mark.parametrize("texts", [[], ["one text", None]])
def test_keeps_all_rows_when_labels_are_empty(spark, texts):
    filtered_df = quality.drop_low_quality(
        make_documents_df(spark, texts), labels(spark, [])
    )
    assert filtered_df.count() == len(texts)


def test_filter_matches_scores_and_does_not_shuffle(spark, as_if_large):
    docs_df = make_documents_df(
        spark, [*generate_mixed_quality_texts(), *make_edge_case_rows()]
    )
    labels_df = labels(spark, [(i, int(i % 4 != 0)) for i in range(40)])
    filtered_df = quality.drop_low_quality(docs_df, labels_df)
    plan = get_physical_plan(filtered_df)
    assert "Exchange" not in plan and plan.count("_feature_lists(") == 1
    accepted_rows = (
        quality.score_quality(docs_df, labels_df).where("predicted = 1").collect()
    )
    assert Counter(row[0] for row in collect_document_rows(filtered_df)) == Counter(
        row.doc_id for row in accepted_rows
    )


def test_preference_model_generalizes_to_unseen_texts(spark):
    texts = generate_mixed_quality_texts()
    preferences = [(i, i - i % 4) for i in range(40)] + [(None, 4), (777, 4)]
    model = quality.fit_from_preferences(
        quality.extract_features(make_documents_df(spark, texts[:60])),
        table(spark, preferences, winner=pa.int64(), loser=pa.int64()),
        reject_share=0.25,
    )
    assert model.quantile == 0.25
    accepted_rows = collect_document_rows(
        model.keep(make_documents_df(spark, texts[60:]))
    )
    assert sorted(row[0] for row in accepted_rows) == [i for i in range(20) if i % 4]


def test_model_filters_streaming_dataframe(spark, tmp_path):
    docs_df = make_documents_df(spark, generate_mixed_quality_texts()).select(
        "doc_id", "text"
    )
    labels_df = labels(spark, [(i, int(i % 4 != 0)) for i in range(40)])
    model = quality.fit_from_labels(quality.extract_features(docs_df), labels_df)
    input_path, output_path, checkpoint_path = (
        str(tmp_path / name) for name in ("arriving", "kept", "state")
    )
    docs_df.write.parquet(input_path)
    writer = model.keep(
        spark.readStream.schema(docs_df.schema).parquet(input_path)
    ).writeStream
    writer.trigger(availableNow=True).start(
        output_path, checkpointLocation=checkpoint_path
    ).awaitTermination()
    accepted_ids = sorted(
        row.doc_id for row in spark.read.parquet(output_path).collect()
    )
    assert accepted_ids == [i for i in range(80) if i % 4]


def test_strength_difference_equals_log_odds_of_winning(spark):
    features_df = quality.extract_features(
        make_documents_df(spark, generate_mixed_quality_texts()[:2])
    )
    preferences_df = table(
        spark, [(1, 0)] * 3 + [(0, 1)], winner=pa.int64(), loser=pa.int64()
    )
    scores_df = quality.fit_from_preferences(features_df, preferences_df, 0.5).score(
        features_df
    )
    strengths = dict(scores_df.select("doc_id", "strength").collect())
    assert strengths[1] - strengths[0] == pytest.approx(
        math.log(3), abs=quality.STRENGTH_STEP
    )


def test_keeps_all_rows_and_validates_share_when_preferences_are_empty(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    features_df = quality.extract_features(docs_df)
    empty_df = table(spark, [], winner=pa.int64(), loser=pa.int64())
    assert (
        quality.fit_from_preferences(features_df, empty_df, 0.5).keep(docs_df).count()
        == docs_df.count()
    )
    with pytest.raises(ValueError, match="share"):
        quality.fit_from_preferences(features_df, empty_df, -0.1)
