"""T-occurrence search over the inverted lists of one tile of sets.

DivideSkip (Li, Lu and Lu, 2008) splits a query's posting lists into long and short lists. It merges
the short lists with a heap, skipping sets that cannot reach the threshold, then probes the long
lists for the few remaining candidates with binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np

from recallmill.llm.arrays import offsets_of, offsets_to_run_ids

# Cost of a binary search probe relative to a heap operation (mu in the paper).
PROBE_COST = 0.0085


class InvertedLists:
    """An inverted index from each token to the sorted ids of the sets that contain it."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray) -> None:
        self._offsets = offsets
        self._sets = len(offsets) - 1
        _, self._list_of, self._lengths = np.unique(
            tokens, return_inverse=True, return_counts=True
        )
        self._starts = offsets_of(self._lengths)
        self._postings = np.sort(
            self._list_of * self._sets + offsets_to_run_ids(offsets)
        )
        self._members = memoryview(self._postings % self._sets)

    def shared_tokens(self) -> np.ndarray:
        """Count the tokens in each set that also occur in another set."""
        return np.diff(offsets_of(self._lengths[self._list_of] > 1)[self._offsets])

    def search(
        self, query: int, min_overlaps: np.ndarray, candidate_mask: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, overlap)`` for candidates that meet their minimum overlap with ``query``.

        The caller may clear ``candidate_mask`` entries between results; the merge then skips them.
        """
        if not candidate_mask.any():
            return
        list_ids = self._list_of[self._offsets[query] : self._offsets[query + 1]]
        list_ids = list_ids[self._lengths[list_ids] > 1]
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        threshold = int(min_overlaps[candidate_mask].min())
        num_long = int(
            threshold / (PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)
        )
        num_long = min(num_long, threshold - 1)

        def next_candidate(start: int) -> int | None:
            remaining = candidate_mask[start:]
            return start + int(remaining.argmax()) if remaining.any() else None

        long_lists = list_ids[:num_long]
        short_lists = list_ids[num_long:]
        for candidate, count in self._merge_skip(
            short_lists, threshold - num_long, next_candidate
        ):
            if candidate_mask[candidate]:
                overlap = count + self._probe(long_lists, candidate)
                if overlap >= min_overlaps[candidate]:
                    yield candidate, overlap

    def _probe(self, list_ids: np.ndarray, set_id: int) -> int:
        probe_keys = list_ids * self._sets + set_id
        found_keys = self._postings.take(
            np.searchsorted(self._postings, probe_keys), mode="clip"
        )
        return np.count_nonzero(found_keys == probe_keys)

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        threshold: int,
        next_candidate: Callable[[int], int | None],
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(set_id, count)`` for candidates in at least ``threshold`` of the given lists."""
        set_ids, heap = self._members, []
        starts = self._starts[list_ids].tolist()
        ends = self._starts[list_ids + 1].tolist()
        popped, target = [(0, start, end) for start, end in zip(starts, ends)], 0
        while (target := next_candidate(target)) is not None:
            for _, cursor, end in popped:
                cursor = bisect_left(set_ids, target, cursor, end)
                if cursor < end:
                    heapq.heappush(heap, (set_ids[cursor], cursor, end))
            if len(heap) < threshold:
                return
            min_set_id, popped = heap[0][0], []
            while heap and heap[0][0] == min_set_id:
                popped.append(heapq.heappop(heap))
            if len(popped) >= threshold:
                yield min_set_id, len(popped)
                target = min_set_id + 1
            else:
                # No set id below the head of the threshold-th list can appear in enough lists.
                popped += [
                    heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))
                ]
                target = heap[0][0]


def connect_similar(
    index: InvertedLists, sizes: np.ndarray, queries: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Label each set with the lowest id in its connected component, using edges from ``queries``.

    ``sizes`` includes tokens left out of the index because they occur in only one set. Each query
    skips sets already in its component, so a cluster of near-duplicates costs about one search per
    member instead of one comparison per pair.
    """
    labels = np.arange(len(sizes))
    unvisited = np.ones(len(sizes), bool)
    for query, min_overlaps, is_feasible in _required_overlaps(
        index, sizes, queries, similarity
    ):
        unvisited[query] = False
        candidate_mask = unvisited & is_feasible & (labels != labels[query])
        for match, _ in index.search(query, min_overlaps, candidate_mask):
            component_mask = (labels == labels[match]) | (labels == labels[query])
            labels[component_mask] = min(labels[match], labels[query])
            candidate_mask &= ~component_mask
    return labels


def list_similar(
    index: InvertedLists, sizes: np.ndarray, queries: np.ndarray, similarity: Fraction
) -> np.ndarray:
    """Return a ``query, match, overlap`` row for each query and similar set with a higher id."""
    set_ids = np.arange(len(sizes))
    edges = (
        (query, *match)
        for query, min_overlaps, is_feasible in _required_overlaps(
            index, sizes, queries, similarity
        )
        for match in index.search(query, min_overlaps, is_feasible & (set_ids > query))
    )
    return np.fromiter(edges, (np.int64, 3))


def _required_overlaps(
    index: InvertedLists, sizes: np.ndarray, queries: np.ndarray, similarity: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each query, its minimum overlap per set, and a mask of the sets that can reach it."""
    shared_counts = index.shared_tokens()
    overlap_ratio = similarity / (1 + similarity)
    for query in queries:
        min_overlaps = -(
            -(sizes + sizes[query])
            * overlap_ratio.numerator
            // overlap_ratio.denominator
        )
        yield query, min_overlaps, np.minimum(
            shared_counts, shared_counts[query]
        ) >= min_overlaps
