"""Approximate passage matching using a q-gram filter followed by banded alignment.

By the q-gram lemma (Jokinen and Ukkonen, 1991), a passage of ``n`` characters shares at least
``n + 1 - q * (k + 1)`` q-grams with any string within edit distance ``k``, and they lie on at most
``k + 1`` adjacent diagonals. Regions with fewer shared q-grams are pruned before alignment.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from recallmill.llm.arrays import (
    split_ranges_by_weight,
    expand_ranges,
    offsets_of,
    unique_counts,
)

MAX_HITS = 1 << 20
MAX_ALIGNMENTS = 1 << 14
_GAP, _SPACE = 0, ord(" ")
_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class Tolerance:
    """Matching thresholds for contamination detection.

    Items are split into passages of ``passage_chars`` characters with 50% overlap. A shorter item
    forms a single passage; items under ``min_chars`` are skipped because they could match by
    chance. A passage matches text that differs by at most ``error_rate`` edits per character.
    """

    passage_chars: int = 64
    min_chars: int = 32
    error_rate: float = 0.1
    q: int = 8

    def __post_init__(self) -> None:
        lengths = np.arange(self.min_chars, self.passage_chars + 1)
        if not len(lengths) or self.shared_grams(lengths).min() < 1:
            raise ValueError("A match might share no q-gram: lower q or the error rate")

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each passage length."""
        return np.floor(lengths * self.error_rate + 1e-9).astype(np.int64)

    def shared_grams(self, lengths: np.ndarray) -> np.ndarray:
        """Return the minimum number of q-grams a match must share, for each passage length."""
        return lengths + 1 - self.q * (self.edits(lengths) + 1)


class PassageIndex(NamedTuple):
    """Passages as a padded character matrix, with their q-grams ordered by hash slot."""

    folding: np.ndarray
    item: np.ndarray
    characters: np.ndarray
    length: np.ndarray
    slot_starts: np.ndarray
    gram_passage: np.ndarray
    gram_offset: np.ndarray


def index_passages(items: Sequence[str], tolerance: Tolerance) -> PassageIndex:
    """Split ``items`` into passages and index all their q-grams."""
    folding = _folding_table()
    width = tolerance.passage_chars
    item_indices, passages = [], []
    for item_index, item in enumerate(items):
        chars = _normalize_texts([item], folding, gap=1)[0]
        non_space = np.flatnonzero(chars > _SPACE)
        chars = chars[non_space[0] : non_space[-1] + 1] if len(non_space) else chars[:0]
        if len(chars) >= tolerance.min_chars:
            last_start = max(len(chars) - width, 0)
            for start in [*range(0, last_start, width // 2), last_start]:
                item_indices.append(item_index)
                passages.append(chars[start : start + width])
    lengths = np.array([len(passage) for passage in passages], np.int64)
    flat_chars = np.full(len(passages) * width + tolerance.q, _GAP, np.uint32)
    row_offsets = np.arange(len(passages)) * width
    flat_chars[expand_ranges(row_offsets, lengths)] = np.concatenate(
        [flat_chars[:0], *passages]
    )
    gram_starts = expand_ranges(row_offsets, lengths - tolerance.q + 1)
    hash_bits = len(gram_starts).bit_length() + 3
    slots = _gram_slots(flat_chars, tolerance.q, hash_bits)[gram_starts]
    gram_starts = gram_starts[np.argsort(slots)].astype(np.int32)
    return PassageIndex(
        folding=folding,
        item=np.array(item_indices, np.int64),
        characters=flat_chars[: -tolerance.q].reshape(-1, width),
        length=lengths,
        slot_starts=offsets_of(np.bincount(slots, minlength=1 << hash_bits)).astype(
            np.int32
        ),
        gram_passage=gram_starts // width,
        gram_offset=gram_starts % width,
    )


def find_passages(
    texts: Sequence[str], index: PassageIndex, tolerance: Tolerance
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all matches as batches of ``text, passage, edits`` arrays, possibly with duplicates."""
    max_edits = int(tolerance.edits(tolerance.passage_chars))
    # The gap is wide enough that no alignment within max_edits can span two texts.
    chars, starts = _normalize_texts(texts, index.folding, gap=max_edits + tolerance.q)
    stride = max(max_edits, 1)
    for passages, diagonals in _dense_bands(chars, index, tolerance, stride):
        for offset in range(0, len(passages), MAX_ALIGNMENTS):
            passage, diagonal = (
                arr[offset : offset + MAX_ALIGNMENTS] for arr in (passages, diagonals)
            )
            edits = _banded_edit_distance(
                chars, index, passage, diagonal - max_edits, stride + 2 * max_edits
            )
            is_match = edits <= tolerance.edits(index.length[passage])
            midpoints = diagonal + index.length[passage] // 2
            yield np.searchsorted(starts, midpoints[is_match], "right") - 1, passage[
                is_match
            ], edits[is_match]


def _folding_table() -> np.ndarray:
    """Build a Unicode BMP lookup table: lowercase alphanumerics and map the rest to a space."""
    bmp_chars = map(chr, range(1 << 16))
    return np.array(
        [ord(c.lower()[0]) if c.isalnum() else _SPACE for c in bmp_chars], np.uint32
    )


def _normalize_texts(
    texts: Sequence[str], folding: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Case-fold texts, collapse repeated spaces and concatenate them with gap padding.

    Return the code points and the offset of each text's leading gap.
    """
    raw = np.frombuffer(
        (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    chars = np.where(raw < len(folding), folding.take(raw, mode="clip"), raw)
    gap_starts = offsets_of(np.array([len(text) + gap for text in texts]))
    chars[(gap_starts[:, None] + np.arange(gap)).ravel()] = _GAP
    is_space = chars == _SPACE
    chars = chars[np.append(True, ~(is_space[1:] & is_space[:-1]))]
    return chars, np.flatnonzero(chars == _GAP)[:-gap:gap]


def _gram_slots(chars: np.ndarray, q: int, hash_bits: int) -> np.ndarray:
    """Return the hash slot of the q-gram at each position. Collisions only add candidates."""
    hashes, gram_length = chars * _MULTIPLIER, 1
    while gram_length < q:
        step = min(gram_length, q - gram_length)
        hashes = (hashes[:-step] + (hashes[step:] ^ hashes[step:] >> 15)) * _MULTIPLIER
        gram_length += step
    return hashes >> (32 - hash_bits)


def _dense_bands(
    chars: np.ndarray, index: PassageIndex, tolerance: Tolerance, stride: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the passage indices and first diagonals of bands with enough shared q-grams.

    A band spans two cells of ``stride`` diagonals each, so adjacent bands overlap by 50%.
    """
    slots = _gram_slots(
        chars, tolerance.q, (len(index.slot_starts) - 1).bit_length() - 1
    )
    slot_starts = index.slot_starts.take(slots)
    counts = index.slot_starts[1:].take(slots) - slot_starts
    positions = np.flatnonzero(counts > 0)
    slot_starts = slot_starts[positions]
    counts = counts[positions]
    min_shared = tolerance.shared_grams(index.length)
    width = tolerance.passage_chars
    for start, end in split_ranges_by_weight(counts, MAX_HITS):
        # Overlap batches by the maximum match length so one batch contains all hits of a match.
        batch = slice(start, end + width + stride)
        hits = expand_ranges(slot_starts[batch], counts[batch])
        diagonal = (
            np.repeat(positions[batch] + width, counts[batch]) - index.gram_offset[hits]
        )
        cells, n_shared = unique_counts(
            index.gram_passage[hits].astype(np.int64) << 32 | diagonal // stride
        )
        n_shared[:-1] += np.where(np.diff(cells) == 1, n_shared[1:], 0)
        candidates = cells[n_shared >= min_shared[cells >> 32]]
        yield candidates >> 32, (candidates & 0xFFFFFFFF) * stride - width


def _banded_edit_distance(
    chars: np.ndarray,
    index: PassageIndex,
    passage: np.ndarray,
    diagonal: np.ndarray,
    band_width: int,
) -> np.ndarray:
    """Compute each passage's edit distance over ``band_width`` diagonals from ``diagonal``."""
    pattern = index.characters[passage].T
    lengths = index.length[passage]
    text = chars.take(
        diagonal + np.arange(len(pattern) + band_width)[:, None], mode="clip"
    )
    band_offsets = np.arange(band_width, dtype=np.int32)[:, None]
    cost = np.zeros((band_width, len(passage)), np.int32)
    for row, pattern_chars in enumerate(pattern):
        next_cost = cost + (text[row : row + band_width] != pattern_chars)
        np.minimum(next_cost[:-1], cost[1:] + 1, out=next_cost[:-1])
        next_cost = np.minimum.accumulate(next_cost - band_offsets) + band_offsets
        cost = np.where(row < lengths, next_cost, cost)
    return cost.min(axis=0)
