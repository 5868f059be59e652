import random
from collections import Counter

import pyarrow as pa
import pytest

from recallmill.llm import qgram_filter, queries
from recallmill.llm.decontamination import (
    contamination_report,
    drop_contaminated,
    find_leaks,
)
from recallmill.llm.qgram_filter import Tolerance, find_passages, index_passages
from recallmill.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    get_physical_plan,
    generate_text,
    table,
    collect_document_rows,
)


def make_benchmark_df(spark, items):
    return table(spark, items, item_id=pa.int64(), text=pa.string())


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for i, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [i]
        for j, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[j] + (text_char != passage_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def inject_typos(rng, text, count):
    """Apply ``count`` random character insertions, deletions or substitutions."""
    for _ in range(count):
        pos = rng.randrange(len(text))
        inserted, num_removed = rng.choice([("x", 0), ("", 1), ("y", 1)])
        text = text[:pos] + inserted + text[pos + num_removed :]
    return text


@pytest.mark.parametrize("max_hits", [7, qgram_filter.MAX_HITS])
@pytest.mark.parametrize("tolerance", [Tolerance(), Tolerance(40, 32, 0.2, 3)])
def test_qgram_filter_matches_full_alignment(monkeypatch, tolerance, max_hits):
    monkeypatch.setattr(qgram_filter, "MAX_HITS", max_hits)
    rng = random.Random(3)

    def generate_string(length):
        return "".join(rng.choices("abcé", k=length))

    items = [
        generate_string(rng.randint(32, tolerance.passage_chars)) for _ in range(4)
    ] + ["ab" * 18]
    leaks = [
        inject_typos(rng, rng.choice(items), rng.randint(0, 11)) for _ in range(60)
    ]
    texts = [
        generate_string(rng.choice([0, 13]))
        + leak
        + generate_string(rng.choice([0, 9]))
        for leak in leaks
    ]
    actual = {}
    for batch in find_passages(texts, index_passages(items, tolerance), tolerance):
        for text_idx, item_idx, edits in zip(*batch):
            actual[text_idx, item_idx] = min(
                edits, actual.get((text_idx, item_idx), edits)
            )
    expected = {
        (text_idx, item_idx): edits
        for text_idx, text in enumerate(texts)
        for item_idx, item in enumerate(items)
        if (edits := min_edit_distance(item, text)) <= tolerance.edits(len(item))
    }
    assert actual == expected and 10 < len(expected) < 60


def test_rejects_tolerance_beyond_qgram_lemma_bound():
    with pytest.raises(ValueError, match="q-gram"):
        Tolerance(error_rate=0.2)


def test_detects_fuzzy_partial_and_edge_case_leaks(spark):
    rng = random.Random(4)
    item = generate_text(rng, 50)
    other_item = generate_text(rng, 50)
    clean_rows = [
        (0, item[:40], "web"),
        (1, item[40:80], "web"),
        *make_edge_case_rows(),
    ]
    contaminated_rows = [
        (2, generate_text(rng, 30_000) + " " + item, "web"),
        (3, item.upper().replace(" ", ",\n "), None),
        (
            4,
            f"{generate_text(rng, 20)} {item[100:210]} {generate_text(rng, 20)}",
            "web",
        ),
        *[(5, inject_typos(rng, other_item, 15), "web")] * 2,
        (None, f"{item} {other_item}", "web"),
    ]
    docs_df = make_documents_df(spark, clean_rows + contaminated_rows)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (None, other_item), (2, None), (3, ""), (4, "ba")]
    )
    report_df = contamination_report(docs_df, benchmark_df)
    assert report_df.count() == docs_df.count()
    assert rows(
        report_df.where("contaminated and doc_id is not null"), "doc_id", "item_id"
    ) == [
        (2, 1),
        (3, 1),
        (4, 1),
        (5, None),
        (5, None),
    ]
    assert Counter(
        collect_document_rows(drop_contaminated(docs_df, benchmark_df))
    ) == Counter(clean_rows)
    assert Counter(
        collect_document_rows(drop_contaminated(docs_df, benchmark_df, part_chars=300))
    ) == Counter(clean_rows)
    assert rows(find_leaks(docs_df, benchmark_df, part_chars=500)) == rows(
        find_leaks(docs_df, benchmark_df)
    )


def test_drop_contaminated_does_not_shuffle(spark, as_if_large):
    rng = random.Random(6)
    texts = [generate_text(rng, 40) for _ in range(3)]
    clean_df = drop_contaminated(
        make_documents_df(spark, texts), make_benchmark_df(spark, [(1, texts[1])])
    )
    assert "Exchange" not in get_physical_plan(clean_df) and rows(
        clean_df, "doc_id"
    ) == [(0,), (2,)]


def test_handles_empty_inputs(spark):
    text = generate_text(random.Random(5), 40)
    assert contamination_report(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
    assert (
        drop_contaminated(
            make_documents_df(spark, [text]), make_benchmark_df(spark, [])
        ).count()
        == 1
    )


def test_reports_all_sample_documents_containing_benchmark_items(spark, sample_dir):
    items = [
        row.text for row in read_corpus_table(spark, sample_dir, "benchmark").collect()
    ]
    docs = read_corpus_table(spark, sample_dir, "documents").collect()
    exact_match_ids = {
        doc.doc_id for doc in docs if any(item in doc.text for item in items)
    }
    report = queries.benchmark_contamination(spark, sample_dir).collect()
    reported_ids = {row.doc_id for row in report if row.contaminated}
    assert (
        exact_match_ids
        and exact_match_ids <= reported_ids
        and len(reported_ids) <= 1.1 * len(exact_match_ids)
    )
