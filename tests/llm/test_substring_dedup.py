import hashlib
import os
import random
import re
from unittest.mock import Mock, patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow.fs import LocalFileSystem

from recallmill.llm import collection_bwt, queries
from recallmill.llm.substring_dedup import deduplicate_substrings
from recallmill.llm.tables import read_corpus_table
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    replace_random_words,
)


def brute_force_deduplicate(texts, window):
    """Yield the removed spans and remaining bytes for each text."""
    seen = set()
    for text in texts:
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining = b"".join(
            data[slice(*run.span())] for run in re.finditer(b"\0+", duplicate_mask)
        )
        yield [run.span() for run in re.finditer(b"x+", duplicate_mask)], remaining


@settings(max_examples=150, deadline=None)
@given(
    texts=st.lists(st.text("ab\0é", max_size=9), min_size=1, max_size=8),
    buffer_entries=st.sampled_from([1, 2, 7, 1000]),
)
def test_bwt_and_lcp_match_naive_suffix_sort(tmp_path_factory, texts, buffer_entries):
    strings = sorted(map(str.encode, texts), key=len, reverse=True)
    scratch_dir = tmp_path_factory.mktemp("passes")
    with patch.object(collection_bwt, "BUFFER_ENTRIES", buffer_entries):
        bwt, lcp = collection_bwt.build_bwt(strings, str(scratch_dir))
    suffixes = sorted(
        (
            string[pos:],
            string_id,
            string[pos - 1] if pos else collection_bwt.START_SYMBOL,
        )
        for string_id, string in enumerate(strings)
        for pos in range(len(string) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix([a[0], b[0]])) for a, b in zip(suffixes, suffixes[1:])
    ]
    assert bwt.tolist() == [symbol for _, _, symbol in suffixes]
    assert lcp.tolist() == [0, *expected_lcp]
    assert not list(scratch_dir.iterdir())


@pytest.mark.parametrize("short_key_rows", [0, 1 << 24])
def test_bwt_sorts_long_strings_in_few_disk_passes(tmp_path, short_key_rows):
    rng = random.Random(3)
    base = bytes(rng.choices(b"ab", k=399))
    strings = [
        base,
        base,
        b"a" * 300,
        base[50:320],
        base[:90] + b"c" + base[91:200],
        b"",
    ]
    mock_fs = Mock(wraps=LocalFileSystem())
    with (
        patch.object(
            collection_bwt, "FileSystem", Mock(from_uri=lambda uri: (mock_fs, uri))
        ),
        patch.dict(vars(collection_bwt), _SHORT_KEY_ROWS=short_key_rows),
    ):
        _, lcp = collection_bwt.build_bwt(strings, str(tmp_path))
    suffixes = sorted(
        string[pos:] for string in strings for pos in range(len(string) + 1)
    )
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    assert lcp.tolist() == [0, *expected_lcp]
    assert mock_fs.open_output_stream.call_count <= 21


@pytest.mark.parametrize(
    ("window", "collection_bytes"), [(1, 500), (30, 1500), (300, 100_000)]
)
def test_handles_duplicates_periodic_text_and_boilerplate(
    spark, window, collection_bytes
):
    rng = random.Random(6)
    base = generate_text(rng, 200)
    boilerplate = generate_text(rng, 6)
    texts = [
        base,
        "",
        None,
        "a" * 900,
        "ché ña " * 150,
        base[:window],
        base[7 : 6 + window],
        base,
    ]
    texts += [replace_random_words(rng, base, 3) for _ in range(10)]
    texts += [
        f"{generate_text(rng, 5)} {boilerplate} {generate_text(rng, 5)}"
        for _ in range(150)
    ]
    actual = sorted(
        deduplicate_substrings(
            make_documents_df(spark, texts), window, collection_bytes
        ).collect()
    )
    assert [([tuple(span) for span in row.spans], row.kept) for row in actual] == list(
        brute_force_deduplicate(texts, window)
    )


def test_handles_edge_case_rows(spark, as_if_large):
    edge_cases = make_edge_case_rows()
    long_text = edge_cases[3][1]
    extra_rows = [
        (None, long_text[:500], "web"),
        (7, "é" * 50 + "1", "web"),
        (7, "é" * 50 + "2", "web"),
    ]
    actual = deduplicate_substrings(
        make_documents_df(spark, edge_cases + extra_rows)
    ).collect()
    assert len(actual) == len(edge_cases + extra_rows)
    remaining_sizes = {row.doc_id: len(row.kept) for row in actual if row.spans}
    assert remaining_sizes == {None: 0, 7: 1}
    assert sum(bool(row.spans) for row in actual) == 2


def test_handles_empty_input(spark):
    assert deduplicate_substrings(make_documents_df(spark, [])).isEmpty()


def test_matches_brute_force_on_sample_corpus(spark, sample_dir):
    docs = sorted(read_corpus_table(spark, sample_dir, "documents").collect())
    expected = []
    for doc, (spans, remaining) in zip(
        docs, brute_force_deduplicate([doc.text for doc in docs], 100)
    ):
        size = len(doc.text.encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((doc.doc_id, size, size - len(remaining), len(spans), digest))
    assert rows(queries.repeated_substrings(spark, sample_dir)) == expected
