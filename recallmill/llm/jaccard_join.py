"""Cluster documents with an exact Jaccard similarity join on their word shingle sets.

1. Count shingle frequencies across the corpus. Prune documents with too few shared shingles to
   reach the required overlap, and deduplicate identical sets.
2. Apply prefix filtering: two similar sets must share one of their rarest shingles. Merge the
   posting lists of those shingles into candidate groups, so every similar pair shares a group.
3. Partition candidate groups into tiles of bounded size and find edges with T-occurrence search.
4. In groups with multiple tiles, query a few pivots first, which connects most of a large
   near-duplicate cluster. Then query every set outside the largest component.

``similarity_components`` needs only enough edges to connect each component. ``similar_pairs``
returns all edges, so it replaces the last step by querying every set.
"""

from fractions import Fraction
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from recallmill.llm.arrays import (
    GOLDEN_RATIO_64,
    flatten_list_array,
    offsets_of,
    run_starts,
    split_words,
)
from recallmill.llm.blocks import Blocks, FrequencyLookup
from recallmill.llm.divide_skip import InvertedLists, connect_similar, list_similar
from recallmill.llm.rows import checkpoint_and_clean_shuffle, row_key
from recallmill.operators.components import component_roots
from recallmill.operators.joins import lookup_join
from recallmill.sources.scratch import materialize

TILE_SHINGLES = 500_000
# Use smaller tiles when listing pairs, since a tile may produce an edge for every pair of sets.
PAIR_TILE_SHINGLES = 125_000
PIVOTS = 16
# Fixed overhead added to each set's shingle count, which bounds the number of sets per tile.
_SET_WEIGHT = 200
_SHINGLED_SCHEMA = (
    "doc_id long, row_key long, n_shingles long, digest binary, shared array<long>"
)


class SimilarPairs(NamedTuple):
    """All similar pairs, where rows with identical shingle sets are represented by the first row.

    ``members`` has ``doc_id, row_key, first_id, first_key`` for every row. ``pairs`` has
    ``one_id, one_key, other_id, other_key, similarity`` for similar representatives, with the
    earlier row as ``one``.
    """

    members: DataFrame
    pairs: DataFrame


def similarity_components(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id, row_key, n_shingles, component_id, is_first`` for every row.

    Text is tokenized on ASCII whitespace with A to Z lowercased, and shingles are compared by
    64-bit fingerprint. A text with fewer than ``shingle_words`` words forms a single shingle. Two
    rows match if their Jaccard similarity is at least ``similarity``. ``component_id`` is the
    smallest id in the connected component, and ``is_first`` flags its representative row.

    Null or blank texts have no shingles and never match; long texts are not truncated. Rows that
    share an id are separate documents, and duplicate rows get the same result. Null ids sort last,
    so a component's id is null only if all of its ids are null. Other columns are ignored, and
    empty input returns no rows.
    """
    threshold = _as_fraction(similarity)
    rows, sets = _distinct_sets(docs, shingle_words, threshold)
    roots = _find_components(sets, threshold, tile_shingles)
    labeled = _with_roots(sets.select("digest", "node", "first"), roots)
    representatives = labeled.groupBy("root").agg(F.min("first").alias("first"))
    classes = materialize(
        lookup_join(labeled.select("digest", "root"), representatives, ["root"])
    )
    return _with_representative(rows, classes).select(
        "doc_id",
        "row_key",
        "n_shingles",
        F.col("first.doc_id").alias("component_id"),
        (F.col("first.row_key") == F.col("row_key")).alias("is_first"),
    )


def similar_pairs(
    docs: DataFrame,
    shingle_words: int = 5,
    similarity: float = 0.8,
    tile_shingles: int = PAIR_TILE_SHINGLES,
) -> SimilarPairs:
    """Return each similar pair of distinct shingle sets once, with its exact Jaccard similarity.

    Matching rules and edge cases follow ``similarity_components``. A row without shingles is its
    own representative. Exact duplicates add no pairs, but near-duplicates do. For clustering or
    deduplication, use ``similarity_components``, whose cost does not scale with the pair count.
    """
    threshold = _as_fraction(similarity)
    rows, sets = _distinct_sets(docs, shingle_words, threshold)
    members = _members(sets, threshold, tile_shingles).withColumn(
        "is_query", F.lit(True)
    )
    matches = _group_into_tiles(sets, tile_shingles, members).applyInArrow(
        lambda tile: _all_links(threshold, tile),
        "node long, match long, similarity double",
    )
    edges = checkpoint_and_clean_shuffle(matches.distinct())
    representatives = sets.select("node", "first")
    pairs = lookup_join(edges, representatives, ["node"])
    pairs = lookup_join(
        pairs, representatives.toDF("match", "second"), ["match"], key_source=edges
    )
    left = F.least("first", "second")
    right = F.greatest("first", "second")
    return SimilarPairs(
        _with_representative(rows, sets).select(
            "doc_id", "row_key", *_row_id_columns(F.col("first"), "first")
        ),
        pairs.select(
            *_row_id_columns(left, "one"),
            *_row_id_columns(right, "other"),
            "similarity",
        ),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep each component's first row, unchanged. Ties on id and text are broken arbitrarily."""
    representatives = similarity_components(docs, shingle_words, similarity).where(
        "is_first"
    )
    keyed = docs.select(F.struct("*").alias("doc"), row_key().alias("row_key"))
    return (
        keyed.dropDuplicates(["row_key"])
        .join(representatives, "row_key", "left_semi")
        .select("doc.*")
    )


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted, distinct shingle fingerprints of each text."""
    words = split_words(texts)
    vocabulary = words.distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.codes
    ]
    sets = []
    for start, end in pairwise(words.offsets.tolist()):
        width = min(shingle_words, end - start) or 1
        shingles = hashes[start : end - width + 1]
        for offset in range(1, width):
            next_hashes = hashes[start + offset : end - width + 1 + offset]
            shingles = (shingles ^ shingles >> 32) * GOLDEN_RATIO_64 + next_hashes
        shingles = np.sort(shingles)
        sets.append(shingles[run_starts(shingles)])
    return sets


def _as_fraction(similarity: float) -> Fraction:
    if not 0 < similarity <= 1:
        raise ValueError("Similarity must lie in (0, 1]")
    return Fraction(similarity).limit_denominator(10_000)


def _row_order_key() -> Column:
    return F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row_key")


def _row_id_columns(order_key: Column, name: str) -> tuple[Column, Column]:
    return order_key["doc_id"].alias(f"{name}_id"), order_key["row_key"].alias(
        f"{name}_key"
    )


def _distinct_sets(
    docs: DataFrame, shingle_words: int, least: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their set ``digest`` (null if pruned) and the distinct unpruned sets."""
    if shingle_words < 1:
        raise ValueError("A shingle must have a word")
    blocks = Blocks.of(docs)
    shingled = checkpoint_and_clean_shuffle(
        blocks.apply_with_frequencies(
            lambda rows: np.concatenate(shingle_sets(rows["text"], shingle_words)),
            partial(_shared_shingles, shingle_words, least),
            _SHINGLED_SCHEMA,
        )
    )
    sets = checkpoint_and_clean_shuffle(
        shingled.where(F.col("digest").isNotNull())
        .groupBy("digest", "n_shingles")
        .agg(F.min(_row_order_key()).alias("first"), F.first("shared").alias("shared"))
        .withColumn("node", F.col("first.row_key"))
    )
    return blocks.for_every_row(shingled.drop("shared")), sets


def _with_representative(rows: DataFrame, classes: DataFrame) -> DataFrame:
    """Join ``first`` from ``classes`` on digest. Rows without a digest represent themselves."""
    # Rows without a digest bypass the join to avoid skew on the null join key.
    has_digest = F.col("digest").isNotNull()
    joined = lookup_join(
        rows.where(has_digest), classes.select("digest", "first"), ["digest"]
    )
    return (
        rows.where(~has_digest)
        .withColumn("first", _row_order_key())
        .unionByName(joined)
    )


def _shared_shingles(
    shingle_words: int, least: Fraction, rows: pa.Table, frequencies: FrequencyLookup
) -> pa.Table:
    """Compute set sizes and, for candidate rows, the digest and shared shingles, rarest first."""
    sets = shingle_sets(rows["text"], shingle_words)
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    offsets = offsets_of(sizes)
    counts = frequencies(np.concatenate(sets))
    n_shared = np.diff(offsets_of(counts > 1)[offsets])
    digests = [None] * len(sets)
    shared = [None] * len(sets)
    is_candidate = (sizes > 0) & (
        n_shared * least.denominator >= sizes * least.numerator
    )
    for row in np.flatnonzero(is_candidate):
        rarest_first = np.argsort(
            counts[offsets[row] : offsets[row + 1]], kind="stable"
        )
        digests[row] = xxhash.xxh3_128_digest(sets[row].tobytes())
        shared[row] = sets[row][rarest_first[-n_shared[row] :]].view(np.int64)
    return (
        rows.select(["doc_id", "row_key"])
        .append_column("n_shingles", pa.array(sizes))
        .append_column("digest", pa.array(digests, pa.binary()))
        .append_column("shared", pa.array(shared, pa.list_(pa.int64())))
    )


def _random_fraction() -> Column:
    """Derive a deterministic pseudorandom number in [0, 1) from a set's node id."""
    return F.shiftrightunsigned("node", 11) / float(1 << 53)


def _assign_candidate_groups(sets: DataFrame, least: Fraction) -> DataFrame:
    """Return ``home, node, weight`` such that any two similar sets share a group key (``home``).

    Uses prefix filtering: the first shingle common to two similar sets must occur early enough in
    both to allow the required overlap. Each posting list is keyed by its member with the lowest
    fraction of unique shingles, so most lists of a near-duplicate cluster map to the same group.
    """
    size = F.col("n_shingles")
    n_shared = F.size("shared")
    min_overlap = F.expr(
        f"(n_shingles * {least.numerator} - 1) div {least.denominator} + 1"
    )
    prefix = F.slice("shared", 1, (n_shared - min_overlap + 1).cast("int"))
    postings = sets.select(
        "node", size, n_shared.alias("n_shared"), prefix.alias("prefix")
    ).select("node", size, "n_shared", F.posexplode("prefix").alias("at", "shingle"))
    unique_ratio = (size - F.col("n_shared") + _random_fraction()) / size
    posting_stats = checkpoint_and_clean_shuffle(
        postings.groupBy("shingle")
        .agg(F.count("*"), F.min(size), F.min_by("node", unique_ratio))
        .toDF("shingle", "length", "smallest", "home")
        .where("length > 1")
    )
    overlap = least / (1 + least)
    n_remaining = (F.col("n_shared") - F.col("at")).cast("long")
    return checkpoint_and_clean_shuffle(
        lookup_join(postings, posting_stats, ["shingle"], "inner")
        .where(
            n_remaining * overlap.denominator
            >= (size + F.col("smallest")) * overlap.numerator
        )
        .select("home", "node", (F.col("n_shared") + _SET_WEIGHT).alias("weight"))
        .distinct()
    )


def _members(sets: DataFrame, least: Fraction, tile_shingles: int) -> DataFrame:
    """Return members of non-singleton candidate groups, with ``members`` and ``parts`` counts."""
    members = _assign_candidate_groups(sets, least)
    group_stats = members.groupBy("home").agg(
        F.count("*").alias("members"),
        F.ceil(F.sum("weight") / tile_shingles).alias("parts"),
    )
    return materialize(
        lookup_join(members, group_stats.where("members > 1"), ["home"], "inner")
    )


def _find_components(sets: DataFrame, least: Fraction, tile_shingles: int) -> DataFrame:
    """Compute connected components, returning ``node, root`` for sets with a match."""

    def find_edges(members: DataFrame) -> DataFrame:
        edges = _group_into_tiles(sets, tile_shingles, members).applyInArrow(
            lambda tile: _connecting_links(least, tile), "node long, root long"
        )
        return checkpoint_and_clean_shuffle(edges)

    members = _members(sets, least, tile_shingles)
    is_pivot = (F.col("node") == F.col("home")) | (
        _random_fraction() * F.col("members") < PIVOTS
    )
    in_first_pass = is_pivot | (F.col("parts") == 1)
    roots = component_roots(find_edges(members.withColumn("is_query", in_first_pass)))
    large_groups = members.where("parts > 1")
    if large_groups.isEmpty():
        return roots
    large_groups = _with_roots(large_groups, roots)
    largest_components = (
        large_groups.groupBy("home", "root")
        .count()
        .groupBy("home")
        .agg(F.max(F.struct("count", "root"))["root"].alias("largest"))
    )
    in_second_pass = ~is_pivot & (F.col("root") != F.col("largest"))
    large_groups = materialize(
        lookup_join(large_groups, largest_components, ["home"]).withColumn(
            "is_query", in_second_pass
        )
    )
    if large_groups.where("is_query").isEmpty():
        return roots
    return component_roots(roots.union(find_edges(large_groups)))


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    joined = nodes.join(roots, "node", "left")
    return materialize(joined.withColumn("root", F.coalesce("root", "node")))


def _group_into_tiles(
    sets: DataFrame, tile_shingles: int, members: DataFrame
) -> GroupedData:
    """Group sets into tiles so each query is co-located with every set in its candidate group.

    A tile pairs one partition of a group's queries with one partition of its members.
    """
    query_parts = (
        members.where("is_query")
        .groupBy("home")
        .agg(F.ceil(F.sum("weight") / tile_shingles).alias("query_parts"))
    )
    parts = F.col("parts")
    tile_row = F.pmod("node", "query_parts")
    member_tiles = F.sequence(
        F.pmod("node", parts), F.col("query_parts") * parts - 1, parts
    )
    query_tiles = F.when(
        F.col("is_query"), F.sequence(tile_row * parts, (tile_row + 1) * parts - 1)
    )
    return (
        lookup_join(members, query_parts, ["home"], "inner")
        .withColumn(
            "tile",
            F.explode(
                F.coalesce(F.array_union(member_tiles, query_tiles), member_tiles)
            ),
        )
        .withColumn(
            "is_query", F.col("is_query") & (F.expr("tile div parts") == tile_row)
        )
        .select("home", "tile", "node", "is_query")
        .join(sets.select("node", "n_shingles", "shared"), "node")
        .groupBy("home", "tile")
    )


def _index_tile(
    tile: pa.Table,
) -> tuple[np.ndarray, InvertedLists, np.ndarray, np.ndarray]:
    """Return a tile's sorted node ids, inverted index, set sizes and query row indices."""
    tile = tile.sort_by("node")
    nodes, sizes, is_query = (
        tile[name].to_numpy() for name in ("node", "n_shingles", "is_query")
    )
    return (
        nodes,
        InvertedLists(*flatten_list_array(tile["shared"])),
        sizes,
        np.flatnonzero(is_query),
    )


def _connecting_links(least: Fraction, tile: pa.Table) -> pa.Table:
    nodes, inverted_index, sizes, queries = _index_tile(tile)
    roots = nodes[connect_similar(inverted_index, sizes, queries, least)]
    return pa.table({"node": nodes, "root": roots}).filter(nodes != roots)


def _all_links(least: Fraction, tile: pa.Table) -> pa.Table:
    nodes, inverted_index, sizes, queries = _index_tile(tile)
    left, right, overlap = list_similar(inverted_index, sizes, queries, least).T
    similarity = overlap / (sizes[left] + sizes[right] - overlap)
    return pa.table(
        {"node": nodes[left], "match": nodes[right], "similarity": similarity}
    )
