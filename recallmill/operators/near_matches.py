"""Link strings at edit distance 1 without pairwise comparisons."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _deletion_variant(text_col: str) -> Column:
    """Delete the character at 1-based position ``cut``; 0 leaves the string unchanged."""
    position = F.col("cut")
    return F.when(position == 0, F.col(text_col)).otherwise(
        F.overlay(text_col, F.lit(""), position, 1)
    )


def one_edit_links(df: DataFrame, block_col: str, text_col: str) -> DataFrame:
    """Return edges connecting all strings at edit distance 1 that share a blocking key.

    ``df`` must contain distinct, non-null ``(block_col, text_col)`` rows. Two strings match if
    deleting a character from one yields the other (an insertion), or if deleting the same position
    from both yields the same variant (a substitution). Each string links to one representative of
    its match set, which gives the same connected components as linking all pairs. Match sets are
    bounded by alphabet size and string length, regardless of block size.
    """
    df = df.withColumn("entry", F.xxhash64(block_col, text_col))
    deletions = df.withColumn(
        "cut", F.explode(F.sequence(F.lit(0), F.length(text_col)))
    )

    # Nearly all deletion variants are unique, so shuffle their hashes and rebuild only those that
    # share a hash. A hash collision costs time but cannot create a false edge.
    candidates = (
        deletions.select(
            "entry",
            "cut",
            F.xxhash64(block_col, _deletion_variant(text_col)).alias("form_hash"),
        )
        .withColumn("forms", F.count("*").over(Window.partitionBy("form_hash")))
        .where(F.col("forms") > 1)
    )
    variants = df.join(candidates, "entry").withColumn(
        "form", _deletion_variant(text_col)
    )

    variant_in_input = F.min("cut").over(Window.partitionBy(block_col, "form")) == 0
    min_matching_text = F.min(text_col).over(
        Window.partitionBy(block_col, "form", "cut")
    )
    representative = F.when(variant_in_input, F.col("form")).otherwise(
        min_matching_text
    )
    return variants.select(text_col, representative.alias("linked")).where(
        F.col(text_col) != F.col("linked")
    )
