"""Build training shards from raw documents: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the session, the previous stage's output and the directory of the input tables.
Its result is checkpointed as Parquet in the shared checkpoint directory, so a downstream failure
does not recompute it. Stages preserve all input columns, and handle nulls, duplicate rows and empty
tables as documented by their operators.
"""

from pyspark.sql import DataFrame, SparkSession

from recallmill.llm.decontamination import drop_contaminated
from recallmill.llm.jaccard_join import drop_near_duplicates
from recallmill.llm.mixing import plan_mix
from recallmill.llm.quality import drop_low_quality
from recallmill.llm.queries import SHARDS, SOURCE_WEIGHTS
from recallmill.llm.rows import checkpoint_and_clean_shuffle
from recallmill.llm.sharding import assign_shards
from recallmill.llm.tables import read_corpus_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a ranking model trained on the labels."""
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each group of exact and near duplicates."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the word count."""
    return plan_mix(docs, SOURCE_WEIGHTS).apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, stratified so each shard matches the overall mixture."""
    return assign_shards(docs, SHARDS)


STAGES = [
    ("quality_classifier", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_and_clean_shuffle(stage(spark, docs, sf_dir))
    return docs
