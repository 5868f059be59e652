"""Mix sources to target weights by hash-based sampling, using only DataFrame functions.

Each document is hashed to a deterministic position. A source contributes zero or more full passes
over its documents, plus the documents positioned below a threshold. The threshold is computed from
histograms of word count by position, which avoids sorting the documents. Positions are independent
of the budget, so samples are nested: a smaller budget's sample is a subset of any larger one's.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.llm.rows import WORD_PATTERN, seeded_row_hash, source_key
from recallmill.operators.joins import fits_broadcast, lookup_join
from recallmill.operators.ordering import OrderedGroups
from recallmill.sources.scratch import materialize

POSITION_BITS = 60
BUCKET_BITS = 12

Weights = Mapping[str | None, float] | Sequence[float]


@dataclass(frozen=True)
class MixPlan:
    """Document word counts, plus each source's target, full pass count and sampling threshold."""

    sized: DataFrame
    sources: DataFrame
    seed: int

    def decisions(self) -> DataFrame:
        """Return ``doc_id, source, size, source_size, target, copies`` for every row."""
        return lookup_join(self.sized, self.sources, ["source_key"]).select(
            "doc_id",
            "source",
            "size",
            "source_size",
            "target",
            _copy_count().alias("copies"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return the rows of ``docs``, unchanged, each repeated by its planned copy count."""
        keyed = docs.select(F.struct("*").alias("doc"), *_sampling_keys(self.seed))
        joined = lookup_join(keyed, self.sources, ["source_key"], "inner")
        return joined.select(F.inline(F.array_repeat("doc", _copy_count().cast("int"))))


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    fraction: float = 1.0,
    max_passes: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Allocate ``fraction`` of the corpus word count across sources by weight.

    ``weights`` is either a mapping by source name, where omitted sources get weight 0, or a
    sequence assigned round-robin to sources in code point order. Each target is capped at
    ``max_passes`` times the source's size, and the excess is redistributed by weight. A source's
    sampled size deviates from its target by at most half a document.

    Null is treated as a separate source and sorts last. Null and blank texts have size 0, and a
    source with no words contributes no rows. Rows with the same id and text are sampled together as
    one document. Empty input produces an empty mix, and other columns are ignored.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast(
        "long"
    )
    doc_sizes = materialize(
        docs.select("doc_id", "source", size.alias("size"), *_sampling_keys(seed))
    )
    source_sizes = materialize(
        doc_sizes.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
    )
    target_words = F.round("target").cast("long")
    pass_size = F.greatest("source_size", F.lit(1))
    budgets = materialize(
        _with_targets(
            _with_weights(source_sizes, weights), fraction, max_passes
        ).select(
            "source_key",
            "source_size",
            "target",
            F.call_function("div", target_words, pass_size).alias("passes"),
            (target_words % pass_size).alias("budget"),
        )
    )
    thresholds = _find_thresholds(doc_sizes, budgets.where("budget > 0"))
    return MixPlan(
        doc_sizes, materialize(budgets.join(thresholds, "source_key", "left")), seed
    )


def _sampling_keys(seed: int) -> list[Column]:
    position = F.shiftrightunsigned(seeded_row_hash(seed), 64 - POSITION_BITS)
    return [source_key().alias("source_key"), position.alias("position")]


def _copy_count() -> Column:
    return F.col("passes") + F.when(
        F.col("position") < F.col("threshold"), 1
    ).otherwise(0)


def _order_sources(sources: DataFrame, *order: str) -> OrderedGroups:
    return OrderedGroups(sources, [], order).sliced(when=not fits_broadcast(sources))


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source").eqNullSafe(name), w) for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = (
        _order_sources(sources, "source_key")
        .with_running_total("number", F.lit(1))
        .result()
    )
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[(F.col("number") - 1) % len(weights)]
    )


def _with_targets(sources: DataFrame, fraction: float, max_passes: int) -> DataFrame:
    """Assign targets by water-filling: equal words per unit weight, up to each source's cap.

    Sources saturate in order of cap / weight. Assuming any prefix of them is saturated gives a
    lower bound on the fill level. The bound is exact for the true prefix, so take the maximum.
    """
    total_words, total_weight = sources.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capped = sources.withColumn("cap", F.col("source_size") * float(max_passes))
    weighted = capped.where("weight > 0").withColumn(
        "full_at", F.col("cap") / F.col("weight")
    )
    running_totals = (
        _order_sources(weighted, "full_at", "source_key")
        .with_running_total("caps", F.col("cap"))
        .with_running_total("weights", F.col("weight"))
        .result()
    )
    remaining_words = F.lit(total_words) * fraction - (F.col("caps") - F.col("cap"))
    remaining_weight = F.greatest(
        F.lit(total_weight) - (F.col("weights") - F.col("weight")), "weight"
    )
    fill_level = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    return capped.withColumn("target", F.least("cap", F.col("weight") * fill_level))


def _find_thresholds(doc_sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """Find the position per source where the cumulative word count is closest to ``budget``.

    Each iteration refines only the bucket that crosses the budget, until it holds one position.
    """
    full_range = [F.lit(0).alias("low"), F.lit(1 << POSITION_BITS).alias("high")]
    boundary = budgets.select("source_key", "budget", *full_range)
    preceding_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("low")
    ) - F.col("words")
    for shift in reversed(range(0, POSITION_BITS, BUCKET_BITS)):
        histogram = (
            lookup_join(doc_sizes, boundary, ["source_key"], "inner")
            .where(F.col("position").between(F.col("low"), F.col("high")))
            .groupBy(
                "source_key", "budget", F.shiftright("position", shift).alias("bucket")
            )
            .agg(
                F.sum("size").alias("words"),
                F.min("position").alias("low"),
                F.max("position").alias("high"),
            )
        )
        boundary = materialize(
            histogram.withColumn("budget", F.col("budget") - preceding_words).where(
                "budget >= 0 AND budget < words"
            )
        )
        if boundary.where("low < high").isEmpty():
            break
    include_boundary = (2 * F.col("budget") >= F.col("words")).cast("long")
    return boundary.select(
        "source_key", (F.col("low") + include_boundary).alias("threshold")
    )
