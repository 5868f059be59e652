import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from recallmill.llm import divide_skip, jaccard_join
from recallmill.llm.arrays import offsets_of
from recallmill.llm.jaccard_join import (
    drop_near_duplicates,
    similar_pairs,
    similarity_components,
)
from tests.compare import rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_document_rows,
    replace_random_words,
)


def make_shingles(text, width):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def find_similar_pairs(sets, threshold):
    for (i, left), (j, right) in combinations(enumerate(sets), 2):
        if left and len(left & right) >= threshold * len(left | right):
            yield i, j


def brute_force_clusters(sets, threshold):
    labels = list(range(len(sets)))
    for i, j in find_similar_pairs(sets, threshold):
        low, high = sorted([labels[i], labels[j]])
        labels = [low if label == high else label for label in labels]
    return labels


def generate_clustering_texts():
    rng = random.Random(11)
    base = generate_text(rng, 120)
    chain = [generate_text(rng, 80)]
    for _ in range(40):
        chain.append(replace_random_words(rng, chain[-1], rng.choice([1, 1, 1, 3])))
    texts = [replace_random_words(rng, base, rng.randint(0, 5)) for _ in range(120)]
    texts += [" ".join(rng.choices("abcdefgh", k=rng.randint(1, 7))) for _ in range(60)]
    texts += [*chain, base[:600], base[:700], "A b", "a\tB ", "É", "é", "", "", None]
    rng.shuffle(texts)
    return texts


@settings(max_examples=400, deadline=None)
@given(
    sets=st.lists(st.sets(st.integers(0, 14), min_size=1), min_size=1, max_size=25),
    similarity=st.sampled_from(
        [Fraction(1, 2), Fraction(4, 5), Fraction(17, 20), Fraction(1)]
    ),
    probe_cost=st.sampled_from([0, 0.3, 100]),
)
def test_divide_skip_matches_brute_force_for_any_list_split(
    sets, similarity, probe_cost
):
    sizes = np.array([len(tokens) for tokens in sets])
    inverted_lists = divide_skip.InvertedLists(
        np.concatenate([*map(list, sets)]), offsets_of(sizes)
    )
    with patch.object(divide_skip, "PROBE_COST", probe_cost):
        components = divide_skip.connect_similar(
            inverted_lists, sizes, np.arange(len(sets)), similarity
        )
        pairs = divide_skip.list_similar(
            inverted_lists, sizes, np.arange(len(sets)), similarity
        )
    assert components.tolist() == brute_force_clusters(sets, similarity)
    expected = [
        [i, j, len(sets[i] & sets[j])] for i, j in find_similar_pairs(sets, similarity)
    ]
    assert pairs.tolist() == expected


@pytest.mark.parametrize(
    ("width", "similarity", "tile_shingles"),
    [(4, "0.85", 3000), (1, "0.6", 1500), (5, "0.8", 10**6)],
)
def test_components_for_dense_clusters_chains_and_short_texts(
    spark, monkeypatch, width, similarity, tile_shingles
):
    monkeypatch.setattr(jaccard_join, "PIVOTS", 1)
    texts = generate_clustering_texts()
    sets = [make_shingles(text, width) for text in texts]
    components_df = similarity_components(
        make_documents_df(spark, texts), width, float(similarity), tile_shingles
    )
    expected = zip(
        range(len(sets)),
        map(len, sets),
        brute_force_clusters(sets, Fraction(similarity)),
    )
    assert rows(components_df, "doc_id", "n_shingles", "component_id") == list(expected)


def test_similar_pairs_returns_each_pair_of_distinct_sets_once(spark):
    texts = generate_clustering_texts()
    sets = [make_shingles(text, 4) for text in texts]
    members_df, pairs_df = similar_pairs(
        make_documents_df(spark, texts), 4, 0.85, tile_shingles=3000
    )
    first_ids = [
        sets.index(shingles) if shingles else i for i, shingles in enumerate(sets)
    ]
    assert rows(members_df, "doc_id", "first_id") == list(enumerate(first_ids))
    expected = [
        (i, j, len(sets[i] & sets[j]) / len(sets[i] | sets[j]))
        for i, j in find_similar_pairs(sets, Fraction("0.85"))
        if first_ids[i] == i and first_ids[j] == j
    ]
    assert (
        sorted(
            map(tuple, pairs_df.select("one_id", "other_id", "similarity").collect())
        )
        == expected
    )


def test_similar_pairs_handles_edge_case_rows(spark, as_if_large):
    edge_cases = make_edge_case_rows()
    docs_df = make_documents_df(
        spark,
        [
            *edge_cases,
            (None, edge_cases[3][1] + " more", "web"),
            (3000, edge_cases[8][1], None),
        ],
    )
    members_df, pairs_df = similar_pairs(docs_df)
    assert (
        rows(pairs_df, "one_id", "other_id") == [(1003, None)]
        and members_df.count() == docs_df.count()
    )
    assert rows(members_df.where("row_key != first_key"), "doc_id", "first_id") == [
        (None, 3000)
    ]


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark, as_if_large):
    edge_cases = make_edge_case_rows()
    long_text = edge_cases[3][1]
    null_id_text = edge_cases[8][1]
    duplicates = [
        (None, long_text + " more", "web"),
        (2000, long_text[50:], None),
        (3000, null_id_text, "web"),
    ]
    deduplicated = collect_document_rows(
        drop_near_duplicates(make_documents_df(spark, edge_cases + duplicates))
    )
    assert Counter(deduplicated) == Counter(
        {*edge_cases, duplicates[2]} - {edge_cases[8]}
    )


def test_handles_empty_input(spark):
    assert similarity_components(make_documents_df(spark, [])).isEmpty()
    assert all(df.isEmpty() for df in similar_pairs(make_documents_df(spark, [])))
