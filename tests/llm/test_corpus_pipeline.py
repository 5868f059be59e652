import random
from collections import Counter

import pyarrow as pa
import pytest

import corpus_pipeline
from recallmill.llm.tables import read_corpus_table
from recallmill.sources.scratch import materialize
from recallmill.sources.tables import write_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    table,
    collect_document_rows,
    replace_random_words,
)

BENCHMARK_ITEM = generate_text(random.Random(13), 40)


@pytest.fixture(scope="module")
def side_tables(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [(i, int(i < 60)) for i in range(0, 80, 2)]
    write_table(
        table(spark, labels, doc_id=pa.int64(), quality=pa.int32()), data_dir, "labels"
    )
    benchmark_df = table(
        spark, [(1, BENCHMARK_ITEM)], item_id=pa.int64(), text=pa.string()
    )
    write_table(benchmark_df, data_dir, "benchmark")
    return data_dir


def test_each_stage_transforms_previous_stage_output(spark, side_tables):
    rng = random.Random(14)
    clean_texts = [generate_text(rng, rng.randint(90, 140)) for _ in range(60)]
    # Synthetic low-quality texts, exact and near duplicates, and a benchmark leak.
    low_quality_texts = [
        generate_text(rng, 100).replace(" ", "### ") for _ in range(20)
    ]
    injected_texts = [
        clean_texts[3],
        replace_random_words(rng, clean_texts[4], 1),
        f"{generate_text(rng, 70)} {BENCHMARK_ITEM}",
    ]
    input_rows = [
        (i, text, "abc"[i % 3])
        for i, text in enumerate(clean_texts + low_quality_texts + injected_texts)
    ]
    docs_df = make_documents_df(spark, input_rows)
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, side_tables))
        stage_outputs.append(
            sorted(collect_document_rows(docs_df.drop("shard", "slot")))
        )
    assert stage_outputs[:3] == [
        input_rows[:60] + input_rows[80:],
        input_rows[:60] + input_rows[82:],
        input_rows[:60],
    ]
    word_counts = Counter()
    for _, text, source in stage_outputs[3]:
        word_counts[source] += len(text.split())
    shares = [8 * word_counts[source] / word_counts.total() for source in "abc"]
    assert shares == pytest.approx([5, 2, 1], abs=0.15)
    assert (
        stage_outputs[4] == stage_outputs[3]
        and docs_df.select("shard").distinct().count() == 8
    )


@pytest.mark.parametrize("given", [[], make_edge_case_rows()], ids=["empty", "odd"])
def test_stage_output_is_subset_of_input(spark, side_tables, given):
    docs_df = make_documents_df(spark, given)
    for _, stage in corpus_pipeline.STAGES:
        output_rows = collect_document_rows(
            stage(spark, docs_df, side_tables).drop("shard", "slot")
        )
        assert set(output_rows) <= set(given) and bool(output_rows) == bool(given)


def test_pipeline_deduplicates_sample_corpus(spark, sample_dir):
    sharded_df = corpus_pipeline.run(spark, sample_dir)
    columns = read_corpus_table(spark, sample_dir, "documents").columns
    assert sharded_df.columns == [*columns, "shard", "slot"]
    assert (
        sharded_df.select("doc_id").distinct().count()
        == sharded_df.select("text").distinct().count()
    )
