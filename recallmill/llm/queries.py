"""Queries that run the operators with production settings on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recallmill.llm.class_lm import score_texts
from recallmill.llm.decontamination import contamination_report
from recallmill.llm.hamming_search import nearest_codes, sign_code
from recallmill.llm.jaccard_join import similarity_components
from recallmill.llm.mixing import plan_mix
from recallmill.llm.quality import score_quality
from recallmill.llm.rows import is_held_out
from recallmill.llm.sharding import assign_shards
from recallmill.llm.substring_dedup import deduplicate_substrings
from recallmill.llm.tables import read_corpus_table
from recallmill.llm.url_filter import ALLOW, BLOCK, apply_url_rules, rule_table

QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
QUERY_ID_STEP = 100
SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 8
URL_RULES = (
    ("com", "/", ALLOW),
    ("example.com", "/en/", BLOCK),
    ("www.example.com", "/en/", ALLOW),
    ("net", "/es/", BLOCK),
    ("net", "/fr/", BLOCK),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    held_out = is_held_out(QUALITY_FOLDS)
    labels = read_corpus_table(spark, data_dir, "labels").where(~held_out)
    return score_quality(
        read_corpus_table(spark, data_dir, "documents"), labels
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        "predicted",
        "strength",
        "cut_quantile",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage, and which item it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return contamination_report(docs, read_corpus_table(spark, data_dir, "benchmark"))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    return deduplicate_substrings(
        read_corpus_table(spark, data_dir, "documents"), window=100
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a class-based language model, holding out a fifth from training."""
    held_out = is_held_out(LANGUAGE_MODEL_FOLDS)
    scores = score_texts(read_corpus_table(spark, data_dir, "documents"), held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def url_verdicts(
    spark: SparkSession, data_dir: str, redirects: DataFrame | None = None
) -> DataFrame:
    """Evaluate ``URL_RULES`` for each page, using the crawler's ``redirects`` if provided."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return apply_url_rules(pages, rule_table(spark, URL_RULES), redirects).drop("url")


def nearest_sign_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours of every 100th embedding by Hamming distance on sign bits."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    codes = embeddings.select("vec_id", sign_code(F.col("embedding")).alias("code"))
    return nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_ID_STEP == 0), k=10)


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity on 4-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    components = similarity_components(docs, shingle_words=4, similarity=0.85)
    return components.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document when mixing by ``SOURCE_WEIGHTS``."""
    mix = plan_mix(read_corpus_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return mix.decisions().select(
        "doc_id", "size", "source_size", "target", sampled_words, "source"
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot, size and checksum, with shards balanced by row count.

    Changing the number of shards reassigns all rows, so ``grown_shard`` is always null.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    return assign_shards(
        read_corpus_table(spark, data_dir, "documents"), SHARDS
    ).select(
        "doc_id",
        (F.length(text).cast("long") + 1).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
