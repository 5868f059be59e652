"""Cluster the reasons that match no keyword rule, to suggest new cause categories."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import is_present
from recallmill.functions.picks import top_label_by_count
from recallmill.functions.text import tokenize
from recallmill.learning.features import term_hasher
from recallmill.operators.joins import lookup_join
from recallmill.operators.ordering import rank_summary
from recallmill.plans.rule_tuning import REASON_COLUMN
from recallmill.sources.scratch import materialize

TOP_WORDS_PER_THEME = 6


def find_themes(
    reasons: DataFrame,
    missing_tokens: Sequence[str],
    max_themes: int = 40,
    seed: int = 0,
) -> DataFrame:
    """Cluster unclassified reasons into up to ``max_themes`` themes, largest first.

    ``reasons`` is the output of ``get_distinct_reasons``. Texts are compared on all words that are
    distinctive of unclassified reasons, however rare, which excludes product names and boilerplate.
    Placeholders and texts with no such words form one extra row with null ``typical_words``, so
    that every unclassified recall is counted.
    """
    reasons = materialize(
        reasons.withColumn("text_id", F.monotonically_increasing_id())
    )
    text_terms = materialize(
        _extract_distinctive_terms(
            reasons.where(is_present(REASON_COLUMN, missing_tokens))
        )
    )
    unclassified = reasons.where("unclassified")
    if text_terms.isEmpty():
        with_top_words = unclassified.withColumn(
            "typical_words", F.lit(None).cast("string")
        )
    else:
        with_top_words = unclassified.join(
            _cluster_with_top_words(text_terms, max_themes, seed), "text_id", "left"
        )
    summary = (
        with_top_words.groupBy("typical_words")
        .agg(
            F.sum("rows").alias("recalls"),
            F.count("*").alias("distinct_reasons"),
            top_label_by_count(REASON_COLUMN, "rows")[REASON_COLUMN].alias(
                "commonest_reason"
            ),
            F.min_by(REASON_COLUMN, F.xxhash64(F.lit(seed), REASON_COLUMN)).alias(
                "random_reason"
            ),
        )
        .withColumn(
            "share", F.col("recalls") / F.sum("recalls").over(Window.partitionBy())
        )
    )
    return rank_summary(summary, [F.desc("recalls"), "typical_words"]).select(
        F.col("ordinal").alias("theme"), *summary.columns
    )


def _extract_distinctive_terms(reasons: DataFrame) -> DataFrame:
    """Return each unclassified text's ``terms``: words that occur mostly in unclassified texts.

    Texts without such words are omitted. Each distinct text counts once per word, so that the
    largest event does not dominate term selection.
    """
    word = F.explode(F.array_distinct(tokenize(F.col(REASON_COLUMN)))).alias("word")
    occurrences = reasons.select("text_id", "unclassified", word)
    word_shares = occurrences.groupBy("word").agg(
        F.avg(F.col("unclassified").cast("int")).alias("share")
    )
    distinctive_words = materialize(
        word_shares.where(F.col("share") >= 0.5).select("word")
    )
    matches = lookup_join(
        occurrences.where("unclassified"), distinctive_words, ["word"], "left_semi"
    )
    return matches.groupBy("text_id").agg(F.collect_list("word").alias("terms"))


def _cluster_with_top_words(
    text_terms: DataFrame, num_clusters: int, seed: int
) -> DataFrame:
    """Cluster the texts by cosine distance and label each with its cluster's most frequent words.

    Words are sorted alphabetically, so clusters that split one theme get the same label and merge.
    """
    vectors = term_hasher().transform(text_terms)
    estimator = KMeans(
        k=num_clusters, distanceMeasure="cosine", initSteps=5, maxIter=15, seed=seed
    )
    clustered = materialize(estimator.fit(vectors).transform(vectors).drop("features"))
    frequency_window = Window.partitionBy("prediction").orderBy(F.desc("count"), "word")
    cluster_labels = materialize(
        clustered.select("prediction", F.explode("terms").alias("word"))
        .groupBy("prediction", "word")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .where(F.col("place") <= TOP_WORDS_PER_THEME)
        .withColumn("most", F.first("count").over(frequency_window))
        .where(2 * F.col("count") >= F.col("most"))
        .groupBy("prediction")
        .agg(
            F.array_join(F.sort_array(F.collect_list("word")), ", ").alias(
                "typical_words"
            )
        )
    )
    return lookup_join(clustered, cluster_labels, ["prediction"]).select(
        "text_id", "typical_words"
    )
