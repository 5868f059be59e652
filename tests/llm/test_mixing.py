import random
from collections import Counter

import pytest

from recallmill.llm import mixing, queries
from recallmill.llm.mixing import plan_mix
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    collect_document_rows,
)


def assert_near_targets(decisions, tolerance):
    sampled_words = Counter()
    for row in decisions:
        sampled_words[row.source, row.target] += row.size * row.copies
    assert all(
        abs(count - target) <= tolerance for (_, target), count in sampled_words.items()
    )


def test_redistributes_excess_from_capped_sources_by_weight(spark, as_if_large):
    doc_counts = {"B": 2, "a": 9, "é": 60, None: 129}
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    docs_df = make_documents_df(
        spark, [(i, "w " * 10, source) for i, source in enumerate(sources)]
    )
    decisions = plan_mix(docs_df, [5, 2, 1]).decisions().collect()
    targets = {"B": 60, "a": 270, "é": 1670 / 6, None: 1670 * 5 / 6}
    assert {row.source: row.target for row in decisions} == pytest.approx(targets)
    assert max(row.copies for row in decisions) == 3
    assert_near_targets(decisions, 5.5)


def test_refined_thresholds_produce_nested_samples_near_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_BITS", 4)
    rng = random.Random(12)
    docs_df = make_documents_df(
        spark, [(i, "w " * rng.randint(0, 20), "abc"[i % 3]) for i in range(900)]
    )
    weights = {"a": 3, "b": 1}
    small_mix, large_mix = (
        sorted(plan_mix(df, weights, share).decisions().collect())
        for df, share in ((docs_df, 0.3), (docs_df.repartition(5), 0.8))
    )
    for decisions in (small_mix, large_mix):
        assert_near_targets(decisions, 10.5)
        assert not any(row.copies for row in decisions if row.source == "c")
    assert all(
        small.copies <= large.copies for small, large in zip(small_mix, large_mix)
    )


def test_resamples_edge_case_rows_according_to_plan(spark):
    edge_cases = make_edge_case_rows()
    docs_df = make_documents_df(spark, [*edge_cases, (1, " ", "wordless")])
    mix = plan_mix(docs_df, [1])
    row_counts = Counter(collect_document_rows(mix.apply(docs_df)))
    assert row_counts.total() == sum(row.copies for row in mix.decisions().collect())
    assert row_counts[edge_cases[3]] == 1 and row_counts[1, " ", "wordless"] == 0
    assert all(
        row_counts[row] == 3 * edge_cases.count(row)
        for row in edge_cases
        if row[2] != "books"
    )


def test_handles_empty_input(spark):
    docs_df = make_documents_df(spark, [])
    mix = plan_mix(docs_df, [5, 2, 1])
    assert mix.decisions().isEmpty() and mix.apply(docs_df).isEmpty()


def test_sample_mix_allocates_full_word_budget(spark, sample_dir):
    mix_rows = queries.source_mix(spark, sample_dir).collect()
    total_words = sum(row.size for row in mix_rows)
    assert sum({row.source: row.target for row in mix_rows}.values()) == pytest.approx(
        total_words
    )
    assert sum(row.taken for row in mix_rows) == pytest.approx(total_words, rel=0.02)
