import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from recallmill.llm import class_lm, queries
from recallmill.llm.exchange import best_classes
from recallmill.llm.rows import is_held_out
from tests.compare import sort_rows, rows
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

END_TOKEN = None


def tokens(text):
    return [*(text or "").encode().lower().split(), END_TOKEN]


def compute_likelihood(bigrams, assignments, num_classes):
    membership = np.eye(num_classes)[assignments]
    class_bigrams = membership.T @ bigrams @ membership
    bigram_term, unigram_term = (
        sum(x * math.log(x) for x in xs if x)
        for xs in (class_bigrams.flat, class_bigrams.sum(axis=0))
    )
    return bigram_term - 2 * unigram_term


def generate_sentences(count):
    """Generate texts where each word's class (its first letter) is set by the previous word."""
    rng = random.Random(7)
    return [
        " ".join(f"{prefix}{int(rng.paretovariate(0.7))}" for prefix in "dnv" * 5)
        for _ in range(count)
    ]


@pytest.mark.parametrize("seed", range(20))
def test_best_classes_maximizes_recomputed_likelihood(seed):
    rng = np.random.default_rng(seed)
    num_words = 9
    num_classes = 4
    token_ids = [num_words, *rng.integers(0, num_words + 1, 150), num_words]
    bigrams = np.zeros((num_words + 1, num_words + 1))
    np.add.at(bigrams, (token_ids[:-1], token_ids[1:]), 1)
    assignments = np.append(
        rng.integers(0, num_classes - 1, num_words), num_classes - 1
    )
    membership = np.eye(num_classes)[assignments]
    self_loops = np.diagonal(bigrams)
    off_diagonal = bigrams - np.diag(self_loops)
    contexts = (
        assignments,
        off_diagonal.T @ membership,
        off_diagonal @ membership,
        self_loops,
    )
    best_assignments = best_classes(
        membership.T @ bigrams @ membership, *(array[:-1] for array in contexts)
    )
    for word_id, best_class in enumerate(best_assignments):
        candidates = [
            np.where(np.arange(num_words + 1) == word_id, class_id, assignments)
            for class_id in range(num_classes - 1)
        ]
        likelihoods = [
            compute_likelihood(bigrams, candidate, num_classes)
            for candidate in candidates
        ]
        assert likelihoods[best_class] == pytest.approx(max(likelihoods))


def test_rare_words_cluster_by_class_and_scores_match_model(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts, num_classes = generate_sentences(300), 4
    docs_df = make_documents_df(spark, texts)
    vocabulary_df = class_lm.cluster_words(docs_df, num_classes, seed_words=30)
    entries = {
        word.encode(): (count, class_id)
        for word, count, class_id in vocabulary_df.collect()
    }
    counts = Counter(token for text in texts for token in tokens(text)[:-1])
    assert {word: count for word, (count, _) in entries.items()} == counts
    assert len({entries[word][1] for word in (b"d1", b"n1", b"v1")}) == 3
    is_correct = [
        class_id == entries[word[:1] + b"1"][1]
        for word, (_, class_id) in entries.items()
    ]
    assert sum(is_correct) > 0.9 * len(entries) > 100

    train_df = class_lm.classify_words(docs_df, vocabulary_df, num_classes)
    model = class_lm.fit_model(train_df, vocabulary_df, num_classes)
    entries[END_TOKEN], unknown_entry = (1, num_classes), (1, num_classes + 1)
    all_entries = [
        *entries.values(),
        *[unknown_entry] * (list(counts.values()).count(1) + 1),
    ]
    for log_steps in model.log_steps:
        assert sum(
            count * 10 ** log_steps[class_id] for count, class_id in all_entries
        ) == pytest.approx(1)

    new_texts = ["D1 n2 unseen d1", "v1 n1 d1", "d1 n1 v1"]
    classified_df = class_lm.classify_words(
        make_documents_df(spark, new_texts), vocabulary_df, num_classes
    )
    scores = [
        row.score for row in sorted(class_lm.score(classified_df, model).collect())
    ]
    for text, score in zip(new_texts, scores):
        transitions = pairwise(
            entries.get(token, unknown_entry) for token in [END_TOKEN, *tokens(text)]
        )
        assert score == pytest.approx(
            sum(
                model.log_steps[a, b] + math.log10(count)
                for (_, a), (count, b) in transitions
            )
        )
    assert scores[2] > scores[1] + 3


def test_counts_and_base_scores_for_edge_case_rows(spark, as_if_large):
    rng = random.Random(8)
    input_rows = [
        (i, generate_text(rng, 30) + " Rare" + str(i), "web") for i in range(30)
    ] + make_edge_case_rows()
    train_texts = [
        text for i, text, _ in input_rows if i is None or zlib.crc32(b"%d" % i) % 5 != 1
    ]
    counts = Counter(token for text in train_texts for token in tokens(text))
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = []
    for doc_id, text, _ in input_rows:
        frequencies = [counts[token] for token in tokens(text)]
        base_score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in frequencies
        )
        expected.append(
            (
                doc_id,
                len(frequencies),
                sum(map(bool, frequencies)),
                counts.total(),
                base_score,
            )
        )
    actual = rows(
        class_lm.score_texts(
            make_documents_df(spark, input_rows), is_held_out(5), 8, seed_words=50
        )
    )
    assert [row[:5] for row in actual] == [
        pytest.approx(row) for row in sort_rows(expected)
    ]
    assert all(-math.inf < score < 0 for *_, score, _ in actual)


@pytest.mark.parametrize("texts", [[], ["never seen", None]])
def test_all_words_are_unknown_without_training_rows(spark, texts):
    scored_rows = class_lm.score_texts(
        make_documents_df(spark, texts), held_out=F.lit(True)
    ).collect()
    assert len(scored_rows) == len(texts)
    assert all(
        row.n_known == row.train_tokens == 0 and -10 < row.score < 0
        for row in scored_rows
    )


def test_class_model_beats_unigram_baseline_on_held_out_data(spark, sample_dir):
    held_out_df = queries.language_model_scores(spark, sample_dir).where("held_out")
    score, base_score = held_out_df.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score
