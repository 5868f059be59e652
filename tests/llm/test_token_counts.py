import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recallmill.llm.token_counts import (
    TokenTree,
    apply_edits,
    count_tokens,
    make_leaf_splitter,
    load_encoding,
    with_edits,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text

EDITS_SCHEMA = (
    "doc_id long, edits array<struct<start: long, removed: int, inserted: string>>"
)
TEXT_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    "\x1c",
    " ",
    "'",
    "'s",
    "ll",
    "the",
    "7",
    ".",
    "_",
    "é",
    "語。",
    "😀",
]
TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join)


@pytest.fixture(scope="module")
def encoding():
    return load_encoding()


@settings(max_examples=400, deadline=None)
@given(
    text=TEXT_STRATEGY,
    edits=st.lists(
        st.tuples(st.integers(0, 80), st.integers(0, 12), TEXT_STRATEGY), max_size=6
    ),
    leaf_chars=st.sampled_from([1, 3, 10]),
)
def test_incremental_count_matches_full_encoding_after_each_edit(
    encoding, text, edits, leaf_chars
):
    leaf_splitter = make_leaf_splitter(encoding, leaf_chars)
    tree = TokenTree.of(text, leaf_splitter)
    for start, num_removed, inserted in [(0, 0, ""), *edits]:
        tree.edit(start, num_removed, inserted, leaf_splitter)
        text = text[:start] + inserted + text[start + num_removed :]
        assert (tree.text, tree.chars[1]) == (text, len(text))
        assert tree.tokens[1] == len(encoding.encode_ordinary(text))


def test_counts_all_tokens_in_edge_case_rows(spark, encoding):
    counts_df = count_tokens(
        make_documents_df(spark, make_edge_case_rows()), encoding
    ).select("doc_id", "n_tokens")
    expected = [
        (doc_id, len(encoding.encode_ordinary(text or "")))
        for doc_id, text, _ in make_edge_case_rows()
    ]
    assert Counter(map(tuple, counts_df.collect())) == Counter(expected)


def test_edits_to_stored_trees_reencode_only_nearby_text(spark, encoding, output_dir):
    long_text = generate_text(random.Random(1), 20_000)
    docs_df = make_documents_df(spark, [long_text, "abc def", None, "same"])
    count_tokens(docs_df, encoding).write.parquet(output_dir)
    edit_rows = [
        (0, [(5000, 3, " new words"), (90_000, 40, None)]),
        (1, [None, (None, 2, "x"), (-5, 1, "A"), (99, 99, "!"), (2, None, "-")]),
        (2, [(3, 3, "from nothing")]),
    ]
    with_edits_df = with_edits(
        spark.read.parquet(output_dir), spark.createDataFrame(edit_rows, EDITS_SCHEMA)
    )
    actual = sorted(apply_edits(with_edits_df, encoding).collect())
    long_text = long_text[:5000] + " new words" + long_text[5003:]
    expected_texts = [
        long_text[:90_000] + long_text[90_040:],
        "Ab-c def!",
        "from nothing",
        "same",
    ]
    assert [row.text for row in actual] == expected_texts
    assert [row.n_tokens for row in actual] == [
        len(encoding.encode_ordinary(t)) for t in expected_texts
    ]
    assert actual[0].encoded_chars < 600 and actual[3].encoded_chars == 0


def test_handles_empty_input(spark, encoding):
    counts_df = count_tokens(make_documents_df(spark, []), encoding)
    assert apply_edits(
        with_edits(counts_df, spark.createDataFrame([], EDITS_SCHEMA)), encoding
    ).isEmpty()
