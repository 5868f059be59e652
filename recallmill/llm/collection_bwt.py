"""Build the Burrows-Wheeler transform (BWT) and LCP array of a string collection, column by column.

Uses the algorithm of Bauer, Cox and Rosone (2013). Row ``i`` represents the ``i``-th smallest suffix
across all strings and stores the symbol preceding it. Each column extends every string's suffix by
one symbol, and that symbol's rank among all rows gives the row of the extended suffix.

New rows are kept in a small buffer. Every few columns, a pass scans the previous pass's file
sequentially, merges in the buffer and writes the next file. A rank is the sum of the ranks in the
buffer and in an index of the file, so the cost per byte is about the square root of the string length.
"""

import uuid
from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem

# Start-of-string sentinel. This byte never occurs in UTF-8.
START_SYMBOL = 0xFF
BUFFER_ENTRIES = 1 << 17
_SHORT_KEY_ROWS = 1 << 24


class _PartialTransform:
    """A partial BWT, stored as keys with a symbol in the top byte and a position in the low bits.

    ``_filed`` holds the sorted keys of the rows flushed to file. ``_waiting`` holds the buffered
    rows in row order, where each position is the number of preceding flushed rows.
    """

    def __init__(self, size: int) -> None:
        self._kind, self._shift = (
            (np.uint32, 24) if size < _SHORT_KEY_ROWS else (np.uint64, 56)
        )
        self._counting = np.arange(size, dtype=self._kind)
        self._filed = self._waiting = np.empty(0, self._kind)

    def insert(
        self, rows: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Insert ``symbols`` at ascending ``rows``; return their sort order and ranks in that order.

        A rank counts all rows with a smaller symbol plus earlier rows with the same symbol.
        """
        indices = self._counting[: len(rows)]
        existing_before = rows.astype(self._kind) - indices
        buffered_before = (
            self._waiting_rows().searchsorted(existing_before).astype(self._kind)
        )
        file_keys = self._keys(symbols, existing_before - buffered_before)
        buffer_positions = buffered_before + indices
        self._waiting = _interleave(self._waiting, file_keys, buffer_positions)

        order = np.argsort(symbols, kind="stable")
        buffer_index = self._index(self._waiting >> self._shift)
        buffer_ranks = buffer_index.searchsorted(
            self._keys(symbols, buffer_positions)[order]
        )
        return order, buffer_ranks + self._filed.searchsorted(file_keys[order])

    def file(self, source: pa.NativeFile, sink: pa.NativeFile) -> None:
        """Flush the buffered rows by merging them with ``source`` and writing to ``sink``."""
        self._filed = self._index(np.concatenate(list(self._merge(source, sink))))
        self._waiting = np.empty(0, self._kind)

    def _merge(
        self, source: pa.NativeFile, sink: pa.NativeFile
    ) -> Iterator[np.ndarray]:
        rows = self._waiting_rows().astype(np.intp)
        symbols = self._waiting >> self._shift
        size = len(self._filed) + len(rows)
        for start in range(0, size, BUFFER_ENTRIES):
            end = min(start + BUFFER_ENTRIES, size)
            low, high = rows.searchsorted([start, end])
            existing = np.frombuffer(
                source.read_buffer(end - start - (high - low)), np.uint8
            )
            merged = _interleave(existing, symbols[low:high], rows[low:high] - start)
            sink.write(merged)
            yield merged

    def _waiting_rows(self) -> np.ndarray:
        flushed_before = self._waiting & ((1 << self._shift) - 1)
        return flushed_before + self._counting[: len(flushed_before)]

    def _keys(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        keys = symbols.astype(self._kind)
        keys <<= self._shift
        keys |= positions
        return keys

    def _index(self, symbols: np.ndarray) -> np.ndarray:
        keys = self._keys(symbols, self._counting[: len(symbols)])
        keys.sort()
        return keys


def build_bwt(
    strings: Sequence[bytes], scratch_dir: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the BWT symbols and LCP array of ``strings``, which must be sorted longest first.

    Row ``i < len(strings)`` is the empty suffix of string ``i``, and equal suffixes are ordered by
    string index. Temporary files go in a unique directory under ``scratch_dir`` that is deleted
    afterwards, so multiple attempts of the same task never conflict.
    """
    lengths = np.array([len(string) for string in strings])
    max_length = int(lengths[0])
    padded = np.frombuffer(
        b"".join(string.ljust(max_length) for string in strings), np.uint8
    )
    columns = np.full((max_length + 1, len(strings)), START_SYMBOL, np.uint8)
    columns[1:] = padded.reshape(len(strings), max_length).T
    transform = _PartialTransform(int(lengths.sum()) + len(strings))
    columns_per_pass = isqrt(max_length) + 1
    fs, root = FileSystem.from_uri(scratch_dir)
    temp_dir = f"{root}/{uuid.uuid4().hex}"
    fs.create_dir(temp_dir)
    try:
        current_path = f"{temp_dir}/{max_length + 1}"
        fs.open_output_stream(current_path).close()
        string_ids = ranks = np.empty(0, np.int64)
        for column in range(max_length, -1, -1):
            # Add the strings that end at this column; empty suffixes sort before all others.
            new_ids = np.arange(len(string_ids), np.count_nonzero(lengths >= column))
            string_ids = np.append(new_ids, string_ids)
            rows = np.append(new_ids, ranks + len(string_ids))
            order, ranks = transform.insert(rows, columns[column].take(string_ids))
            string_ids = string_ids[order]
            if column % columns_per_pass == 0:
                previous_path, current_path = current_path, f"{temp_dir}/{column}"
                with (
                    fs.open_input_stream(previous_path) as source,
                    fs.open_output_stream(current_path) as sink,
                ):
                    transform.file(source, sink)
                fs.delete_file(previous_path)
        with fs.open_input_stream(current_path) as bwt_file:
            symbols = np.frombuffer(bwt_file.read(), np.uint8)
    finally:
        fs.delete_dir(temp_dir)
    return symbols, _build_lcp_array(strings, lengths, symbols)


def last_to_first_mapping(symbols: np.ndarray, num_strings: int) -> np.ndarray:
    """Return the LF mapping from each row to the row of the suffix that is one symbol longer."""
    rows = np.empty(len(symbols), np.int64)
    rows[np.argsort(symbols, kind="stable")] = np.arange(
        num_strings, num_strings + len(symbols)
    )
    return rows


def _interleave(old: np.ndarray, new: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Merge two arrays, placing ``new`` at ``positions`` and preserving the order of ``old``."""
    size = len(old) + len(new)
    merged = np.empty(size, old.dtype)
    is_old = np.ones(size, bool)
    is_old[positions] = False
    merged[is_old] = old
    merged[positions] = new
    return merged


def _build_lcp_array(
    strings: Sequence[bytes], lengths: np.ndarray, symbols: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each row's suffix and the previous row's.

    Adjacent suffixes with the same BWT symbol stay adjacent when it is prepended, so their LCP is
    one less than that of the extended suffixes. Only the remaining, irreducible pairs are compared
    (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    ends = np.cumsum(lengths + 1) - 1
    suffix_array = np.empty(len(symbols), np.min_scalar_type(len(symbols)))
    lf_mapping = last_to_first_mapping(symbols, len(strings))
    rows = np.arange(len(strings))
    for length in range(lengths[0] + 1):
        suffix_array[rows] = ends[: len(rows)] - length
        rows = lf_mapping.take(rows[: np.count_nonzero(lengths > length)])

    previous_rows = np.flatnonzero(
        (symbols[1:] != symbols[:-1]) | (symbols[1:] == START_SYMBOL)
    )
    irreducible = suffix_array[previous_rows + 1]
    match_ends = np.zeros_like(suffix_array)
    match_ends[ends] = ends
    match_ends[irreducible] = _first_differences(
        strings, irreducible, suffix_array[previous_rows]
    )
    lcp = np.maximum.accumulate(match_ends).take(suffix_array) - suffix_array
    return lcp.astype(np.min_scalar_type(lengths[0]))


def _first_differences(
    strings: Sequence[bytes], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the offset where each suffix at ``left`` ends or first differs from that at ``right``.

    Offsets index into the concatenated strings, with one terminator after each string.
    """

    def build_word_view(terminator: bytes) -> np.ndarray:
        text = terminator.join(strings) + terminator * 8
        return np.ndarray(len(text) - 7, "<u8", text, strides=1)

    # Each side uses a different terminator byte, neither of which occurs in UTF-8.
    left_words = build_word_view(b"\xff")
    right_words = build_word_view(b"\xfe")
    left = left.astype(np.intp)
    right = right.astype(np.intp)
    mismatches = np.empty_like(left)
    pending = np.arange(len(left))
    while len(pending):
        diff_bits = left_words[left] ^ right_words[right]
        mismatches[pending] = left + (
            np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        )
        matching = np.flatnonzero(diff_bits == 0)
        pending = pending[matching]
        left = left[matching] + 8
        right = right[matching] + 8
    return mismatches
