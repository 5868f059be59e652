"""Feature extraction for the recall models."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import HashingTF
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.functions.text import tokenize
from recallmill.operators.joins import lookup_join

TERM_BUCKETS = 2**14


def term_hasher() -> HashingTF:
    """Create a hasher that maps ``terms`` to a fixed-size vector without building a vocabulary."""
    return HashingTF(
        inputCol="terms", outputCol="features", numFeatures=TERM_BUCKETS, binary=True
    )


def with_terms(df: DataFrame) -> DataFrame:
    """Add ``terms``: the text tokens and categorical features of ``input``."""
    return df.withColumn(
        "terms", F.concat(tokenize(F.col("input.text")), F.col("input.labels"))
    )


@dataclass(frozen=True)
class ModelInputs:
    """The free-text column and categorical columns (``labels``) used as model features."""

    text: str
    labels: Sequence[str] = ()

    @property
    def columns(self) -> list[str]:
        """The names of all input columns."""
        return [self.text, *self.labels]

    def with_input(self, records: DataFrame) -> DataFrame:
        """Add ``input``, a non-null struct of normalized features for grouping and joining."""
        text = F.lower(F.coalesce(self.text, F.lit("")))
        categorical_terms = F.array(
            *(F.concat_ws("=", F.lit(name), name) for name in self.labels)
        )
        return records.withColumn(
            "input",
            F.struct(
                text.alias("text"),
                categorical_terms.cast("array<string>").alias("labels"),
            ),
        )

    def score(
        self, records: DataFrame, predict: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Add the columns that ``predict`` returns for each ``input``.

        Recalls in the same event usually share an input, so each distinct input is scored once.
        """
        records = self.with_input(records)
        scores = predict(with_terms(records.select("input").distinct()))
        return lookup_join(records, scores, ["input"]).drop("input")
