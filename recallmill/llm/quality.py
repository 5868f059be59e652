"""Document quality classifier trained on pairwise preferences.

Uses a Bradley-Terry model: each document has a strength that is linear in its text features, and
the probability of preferring one document to another is the sigmoid of their strength difference.
Only differences matter, so the threshold is chosen after training, at a quantile of all strengths.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recallmill.llm.arrays import flatten_list_array, to_list_array, offsets_of
from recallmill.llm.rows import keyed_texts, valid_text
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import number_rows
from recallmill.sources.scratch import materialize

MAX_PAIRS = 100_000
PAIRS_PER_DOCUMENT = 4
RIDGE = 1e-4
NEWTON_STEPS = 30
# Strengths are clamped and quantized, so a single histogram gives their exact quantiles.
STRENGTH_STEP = 1 / 256
MAX_STRENGTH = 128.0

# Character classes whose relative frequencies are used as features.
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "#$%&*+<=>@[\\]^_`{|}~",
)
_BYTE_CLASS_TABLE = np.array(
    [[chr(byte) in chars for chars in _CHARACTER_CLASSES] for byte in range(256)]
)


class QualityModel(NamedTuple):
    """Feature weights, the strength threshold, and the fraction of rows below that threshold."""

    weights: tuple[float, ...]
    cut: float
    quantile: float

    def score(self, features_df: DataFrame) -> DataFrame:
        """Return ``doc_id, row_key, strength, score, predicted, cut_quantile`` for each row."""
        strength = _strength(self.weights, F.col("features")).alias("strength")
        return features_df.select("doc_id", "row_key", strength).withColumns(
            {
                "score": 1 / (1 + F.exp(self.cut - F.col("strength"))),
                "predicted": (F.col("strength") >= self.cut).cast("int"),
                "cut_quantile": F.lit(self.quantile),
            }
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter a batch or streaming DataFrame to rows that meet the threshold, with no shuffle."""
        features = F.arrow_udf(_feature_lists, "array<float>")(valid_text())
        return docs.where(_strength(self.weights, features) >= self.cut)


def text_features(text: bytes) -> np.ndarray:
    """Compute character, word and line ratios, their square roots, and length features."""
    words, lines = text.split(), text.splitlines()
    word_counts = Counter(words)
    n_words = max(len(words), 1)
    n_lines = max(len(lines), 1)
    class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_TABLE
    )
    ratios = np.array(
        [
            *class_counts / max(len(text), 1),
            (len(words) - len(word_counts)) / n_words,
            (max(word_counts.values(), default=1) - 1) / n_words,
            sum(map(operator.eq, words, words[1:])) / n_words,
            sum(map(bytes.isupper, words)) / n_words,
            (len(lines) - len(set(lines))) / n_lines,
            sum(line.endswith(b".") for line in lines) / n_lines,
        ]
    )
    length_features = [math.log1p(len(words)), math.log1p(len(text) / n_words)]
    return np.concatenate([ratios, np.sqrt(ratios), length_features])


def extract_features(docs: DataFrame) -> DataFrame:
    """Materialize ``doc_id, row_key, features`` for each row. Features depend only on the text."""
    schema = "doc_id long, row_key long, features array<float>"
    return materialize(keyed_texts(docs).mapInArrow(_with_features, schema))


def preferences_from_labels(labels: DataFrame) -> DataFrame:
    """Sample ``winner, loser`` id pairs, each matching a ``good`` document with a bad one.

    Both classes are numbered in hash order. Each majority-class document samples a few row numbers
    from the minority class, so the pair count is linear in the labels rather than quadratic.
    """
    order = [F.xxhash64("doc_id"), "doc_id"]
    numbered = materialize(
        number_rows(labels.select("doc_id", "good"), ["good"], order, "number")
    )
    n_good, n_bad = numbered.agg(F.count_if("good"), F.count_if(~F.col("good"))).first()
    is_majority = F.col("good") == (n_good >= n_bad)
    samples = [
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(max(min(n_good, n_bad), 1))) + 1
        for seed in range(PAIRS_PER_DOCUMENT)
    ]
    majority_col, minority_col = (
        ("winner", "loser") if n_good >= n_bad else ("loser", "winner")
    )
    majority_df = numbered.where(is_majority).select(
        F.col("doc_id").alias(majority_col),
        F.explode(F.array_distinct(F.array(*samples))).alias("number"),
    )
    minority_df = numbered.where(~is_majority).select(
        F.col("doc_id").alias(minority_col), "number"
    )
    return lookup_join(majority_df, minority_df, ["number"], "inner").select(
        "winner", "loser"
    )


def fit_weights(
    features_df: DataFrame, preferences: DataFrame, max_pairs: int
) -> tuple[float, ...]:
    """Fit weights that minimize logistic loss on the feature differences of ``winner, loser``.

    ``features_df`` must have one row per id. A deterministic sample of at most ``max_pairs`` pairs
    is collected to the driver for fitting. If there are no pairs, all weights are 0.
    """
    sample_key = F.shiftrightunsigned(F.xxhash64("winner", "loser"), 11) / float(
        1 << 53
    )
    # Downsample first so the final limit does not merge a full sample from every partition.
    downsampled = preferences.where(sample_key * preferences.count() <= 2 * max_pairs)
    sample = downsampled.orderBy(sample_key, "winner", "loser").limit(max_pairs)
    features = features_df.select("doc_id", "features")
    pairs = (
        sample.join(features.toDF("winner", "better"), "winner")
        .join(features.toDF("loser", "worse"), "loser")
        .select(
            "winner",
            "loser",
            F.zip_with("better", "worse", lambda a, b: a - b).alias("gap"),
        )
        .toArrow()
        .sort_by([("winner", "ascending"), ("loser", "ascending")])
    )
    diffs = flatten_list_array(pairs["gap"])[0].reshape(-1, len(text_features(b"")))
    return tuple(_minimize_logistic_loss(diffs.astype(np.float64)).tolist())


def fit_from_labels(
    features_df: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model from corpus features and ``labels``. See ``score_quality`` for details."""
    by_id = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id"))
    votes = by_id.agg(F.avg("quality").alias("vote")).where("vote != 0.5")
    labelled = _lookup_features(
        features_df, votes.select("doc_id", (F.col("vote") > 0.5).alias("good"))
    )
    weights = fit_weights(labelled, preferences_from_labels(labelled), max_pairs)
    combined = features_df.unionByName(labelled, allowMissingColumns=True)
    return _fit_threshold(weights, combined, reject_share)


def fit_from_preferences(
    features_df: DataFrame,
    preferences: DataFrame,
    reject_share: float,
    max_pairs: int = MAX_PAIRS,
) -> QualityModel:
    """Fit a model from corpus features and ``winner, loser`` id pairs.

    The threshold is the ``reject_share`` quantile of all strengths. Duplicate and contradictory
    pairs are included. Self-comparisons and pairs with a null or unknown id are ignored. With no
    pairs, all rows have the same strength and any ``reject_share`` below 1 keeps them all.
    """
    id_cols = [F.col(col_name).cast("long") for col_name in ("winner", "loser")]
    pairs = preferences.select(*id_cols).where("winner != loser")
    compared_ids = pairs.select(F.explode(F.array(*id_cols)).alias("doc_id")).distinct()
    compared_df = _lookup_features(features_df, compared_ids)
    for col_name in pairs.columns:
        pairs = lookup_join(
            pairs, compared_df.select("doc_id").toDF(col_name), [col_name], "left_semi"
        )
    weights = fit_weights(compared_df, materialize(pairs), max_pairs)
    unlabelled = features_df.withColumn("good", F.lit(None).cast("boolean"))
    return _fit_threshold(weights, unlabelled, reject_share)


def score_quality(
    docs: DataFrame,
    labels: DataFrame,
    reject_share: float | None = None,
    max_pairs: int = MAX_PAIRS,
) -> DataFrame:
    """Return ``doc_id, row_key, strength, score, predicted, cut_quantile`` for each document.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad). Rows below the
    ``reject_share`` quantile of all strengths are predicted 0. The default quantile minimizes
    misclassified labels. ``score`` is the probability of being preferred to a document at the
    threshold.

    Null text is scored as empty, long texts are not truncated, and rows of equal strength get the
    same prediction. Rows with null or duplicate ids are scored normally. Null labels and labels for
    unknown ids are ignored. Multiple labels for an id are resolved by majority vote, and ties are
    left unlabelled. With no labels, every row is kept. Other columns are ignored, and empty input
    returns no rows.
    """
    features_df = extract_features(docs)
    return fit_from_labels(features_df, labels, reject_share, max_pairs).score(
        features_df
    )


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that ``score_quality`` rejects, leaving the rest unchanged.

    Scores are recomputed within each partition, because joining them back would shuffle all texts.
    """
    return fit_from_labels(extract_features(docs), labels).keep(docs)


def _feature_lists(texts: pa.Array) -> pa.Array:
    text_bytes = (text.as_buffer().to_pybytes() for text in texts)
    features = np.array([*map(text_features, text_bytes)], np.float32)
    return to_list_array(
        features.ravel(), np.arange(len(texts) + 1) * features.shape[-1]
    )


def _with_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.drop_columns("text").append_column(
            "features", _feature_lists(batch["text"])
        )


def _lookup_features(features_df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Join each known ``doc_id`` in ``ids_df`` to one feature vector and materialize the result."""
    grouped = lookup_join(features_df, ids_df, ["doc_id"], "inner").groupBy(
        *ids_df.columns
    )
    return materialize(grouped.agg(F.min_by("features", "row_key").alias("features")))


def _minimize_logistic_loss(diffs: np.ndarray) -> np.ndarray:
    """Minimize L2-regularized logistic loss with Newton's method, scaling features to unit RMS."""
    n_pairs, n_features = diffs.shape
    weights = np.zeros(n_features)
    if not n_pairs:
        return weights
    scale = np.sqrt(np.mean(diffs**2, axis=0)).clip(min=1e-3)
    diffs = diffs / scale
    for _ in range(NEWTON_STEPS):
        p_error = np.exp(-np.logaddexp(0, diffs @ weights))
        gradient = RIDGE * weights - p_error @ diffs / n_pairs
        hessian = (
            diffs.T * (p_error * (1 - p_error))
        ) @ diffs / n_pairs + RIDGE * np.eye(n_features)
        step = np.linalg.solve(hessian, gradient)
        weights -= step
        if np.abs(step).max() < 1e-8:
            break
    return weights / scale


def _strength(weights: tuple[float, ...], features: Column) -> Column:
    weighted_sum = sum(features[i] * weight for i, weight in enumerate(weights))
    clamped = F.greatest(
        F.least(weighted_sum, F.lit(MAX_STRENGTH)), F.lit(-MAX_STRENGTH)
    )
    return F.floor(clamped / STRENGTH_STEP) * STRENGTH_STEP


def _fit_threshold(
    weights: tuple[float, ...], df: DataFrame, reject_share: float | None
) -> QualityModel:
    """Choose the threshold. ``df`` holds the corpus (null ``good``) plus any labelled rows."""
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError("The share to reject must lie between 0 and 1")
    is_good = F.col("good")
    histogram = (
        df.withColumn("strength", _strength(weights, F.col("features")))
        .groupBy("strength")
        .agg(F.count_if(is_good.isNull()), F.count_if(is_good), F.count_if(~is_good))
        .toArrow()
        .sort_by("strength")
    )
    if not histogram.num_rows:
        return QualityModel(weights, 0.0, 0.0)
    strengths, *counts = (column.to_numpy() for column in histogram.columns)
    corpus_below, good_below, bad_below = map(offsets_of, counts)
    quantiles = corpus_below / corpus_below[-1]
    edges = np.concatenate([[strengths[0] - 2], strengths, [strengths[-1] + 2]])
    thresholds = (edges[:-1] + edges[1:]) / 2
    if reject_share is not None:
        threshold_idx = np.searchsorted(quantiles, reject_share, side="right") - 1
    elif not bad_below[-1]:
        threshold_idx = 0
    else:
        errors = good_below - bad_below
        best_indices = np.flatnonzero(errors == errors.min())
        # Break ties by the largest margin to the labelled rows on either side.
        midpoint = (edges[best_indices[0]] + edges[best_indices[-1] + 1]) / 2
        threshold_idx = best_indices[
            np.abs(thresholds[best_indices] - midpoint).argmin()
        ]
    return QualityModel(
        weights, float(thresholds[threshold_idx]), float(quantiles[threshold_idx])
    )
