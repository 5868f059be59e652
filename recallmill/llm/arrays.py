"""Small NumPy and Arrow idioms for code that runs inside tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2^64 over the golden ratio, the usual multiplier for spreading integers.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """Text ``i`` has the words ``distinct[codes[offsets[i]:offsets[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A column as one array."""
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive runs starts, followed by where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of its run."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before, the first row included."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for values in columns:
        changed[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(changed)


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    ordered = np.sort(values)
    starts = run_starts(ordered)
    return ordered[starts], np.diff(starts, append=len(ordered))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The members of all ranges, one range after the other."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def split_ranges_by_weight(
    weights: np.ndarray, limit: int
) -> Iterable[tuple[int, int]]:
    """Consecutive ranges that weigh less than ``limit`` without their last element."""
    if not len(weights):
        return []
    before = offsets_of(weights)[:-1]
    starts = np.unique(np.searchsorted(before, np.arange(0, before[-1] + 1, limit)))
    return pairwise([*starts.tolist(), len(weights)])


def text_chunks(
    batches: Iterable[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches``, whole, in slices with about ``limit`` bytes of ``text``."""
    for batch in batches:
        for start, end in split_ranges_by_weight(
            pc.binary_length(batch["text"]).to_numpy(), limit
        ):
            yield batch.slice(start, end - start)


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """One list per run of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The values and offsets of a column of lists."""
    lists = to_contiguous_array(column)
    return lists.flatten().to_numpy(), offsets_of(lists.value_lengths().to_numpy())


def split_words(texts: pa.Array | pa.ChunkedArray) -> TokenizedTexts:
    """Lower-case A to Z and split at ASCII white space."""
    trimmed = pc.ascii_lower(pc.ascii_trim_whitespace(to_contiguous_array(texts)))
    # Splitting an empty string would give one empty word.
    lists = pc.ascii_split_whitespace(pc.if_else(pc.equal(trimmed, ""), None, trimmed))
    encoded = lists.flatten().dictionary_encode()
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets_of(lengths)
    )
