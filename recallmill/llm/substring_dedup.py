"""Exact substring deduplication using suffix sorting.

A window is a fixed-length byte string, and its anchor (minimizer) is the substring with the
smallest hash. Identical windows share an anchor, so the corpus can be partitioned into collections
that are processed independently:

1. Split texts into overlapping pieces, each a run of windows with the same anchor. A piece whose
   anchor is unique in the corpus contains no duplicates. Deduplicate pieces, keeping the earliest.
2. Partition pieces into collections by anchor. Split pieces with hot anchors again, using longer
   anchors, until no collection is too large. A piece that shares its anchor with no other can go in
   any collection, so it is co-located with its neighbours and their overlaps are sorted only once.
3. Sort each collection's suffixes column by column. Identical windows become adjacent, with a long
   common prefix, and the earliest window in each such run is the first occurrence.
4. Treat all other windows in the pieces as duplicates and remove their bytes.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recallmill.llm.arrays import GOLDEN_RATIO_64, offsets_of, run_starts, text_chunks
from recallmill.llm.blocks import Blocks, FrequencyLookup
from recallmill.llm.collection_bwt import build_bwt, last_to_first_mapping
from recallmill.llm.rows import checkpoint_and_clean_shuffle
from recallmill.operators.joins import lookup_join
from recallmill.sources.folders import Folder
from recallmill.sources.scratch import materialize, new_scratch_path

COLLECTION_BYTES = 2 << 20
_CHUNK_BYTES = 64 << 10
_STRETCH_BITS = 12
_LAST_ID = np.iinfo(np.int64).max
_PIECES_SCHEMA = (
    "anchor long, text binary, doc_id long, row_key long, start int, windows int"
)
_RUNS_SCHEMA = "row_key long, start int, windows int"
_RESULT_SCHEMA = (
    "doc_id long, row_key long, n_bytes long, "
    "spans array<struct<start: long, end: long>>, kept binary"
)
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


class _Runs(NamedTuple):
    """Runs of consecutive windows that share an anchor position."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


def deduplicate_substrings(
    docs: DataFrame, window: int = 100, collection_bytes: int = COLLECTION_BYTES
) -> DataFrame:
    """Remove duplicate substrings and return ``doc_id, n_bytes, spans, kept`` for each row.

    A byte is removed if it is part of a ``window``-byte substring that also occurs earlier, in a
    document with a smaller id or at a lower offset in the same one. ``spans`` lists the maximal
    removed ranges as ``start, end``. ``kept`` is the remaining text, stored as binary because a span
    may end inside a multi-byte character.

    Null text is treated as empty, texts shorter than ``window`` are unchanged, and long texts are
    not truncated. Null ids sort last, and different texts with the same id are ordered by
    fingerprint. Rows with the same id and text count as one document and get the same result. Other
    columns are ignored, and empty input returns no rows.
    """
    if window < 1:
        raise ValueError("A window must have at least one byte")
    anchor_bytes = max(window // 3, 1)
    blocks = Blocks.of(docs)
    pieces = checkpoint_and_clean_shuffle(
        blocks.apply_with_frequencies(
            partial(_anchors, window, anchor_bytes),
            partial(_candidate_pieces, window, anchor_bytes),
            _PIECES_SCHEMA,
        )
    )
    distinct_pieces = _split_hot_anchors(
        _deduplicate_pieces(pieces), window, anchor_bytes, collection_bytes
    )
    total_bytes = (
        distinct_pieces.agg(F.sum(F.col("windows") + (window - 1))).first()[0] or 0
    )
    has_unique_anchor = F.count("*").over(Window.partitionBy("anchor")) == 1
    locality_key = F.xxhash64("row_key", F.shiftright("start", _STRETCH_BITS))
    partition_key = F.when(has_unique_anchor, locality_key).otherwise(
        F.xxhash64("anchor")
    )
    collection_id = F.pmod(partition_key, F.lit(total_bytes // collection_bytes + 1))
    scratch_dir = _create_shared_folder(docs.sparkSession)
    first_occurrences = checkpoint_and_clean_shuffle(
        distinct_pieces.withColumn("collection", collection_id)
        # Prevent partition coalescing: sorting costs far more per byte than Spark assumes.
        .repartition(blocks.count, "collection")
        .groupBy("collection")
        .applyInArrow(
            lambda rows: _first_occurrences(rows, window, scratch_dir), _RUNS_SCHEMA
        )
    )
    columns = [blocks.number(), "row_key", "start", "windows"]
    candidates = pieces.select(*columns, F.lit(1).alias("sign"))
    marks = candidates.union(first_occurrences.select(*columns, F.lit(-1)))
    deduplicated = blocks.apply_with(
        marks, partial(_remove_duplicate_spans, window), _RESULT_SCHEMA
    )
    return blocks.for_every_row(deduplicated).drop("row_key")


def _create_shared_folder(spark: SparkSession) -> str:
    """Return the URI of a new scratch directory that PyArrow can access from any executor."""
    return Folder(spark, new_scratch_path(spark)).uri().replace("s3a://", "s3://")


def _as_bytes(rows: pa.Table | pa.RecordBatch) -> list[bytes]:
    return rows["text"].cast(pa.binary()).to_pylist()


def _anchor_runs(texts: list[bytes], window: int, anchor_bytes: int) -> _Runs:
    """Group the windows of all texts into runs. Hash ties resolve to the leftmost anchor."""
    offsets = offsets_of(np.array([len(text) for text in texts]))
    hashes = np.frombuffer(b"".join(texts) + bytes(window), np.uint8) * GOLDEN_RATIO_64
    for step in _doubling_steps(anchor_bytes):
        hashes = (
            hashes[:-step] + (hashes[step:] ^ hashes[step:] >> 29)
        ) * GOLDEN_RATIO_64
    minimizers = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window - anchor_bytes + 1):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
    # Windows that extend past the end of their text form separate runs, which are dropped.
    valid_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
    is_run_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_run_start[offsets] = is_run_start[valid_ends] = True
    bounds = np.flatnonzero(is_run_start)
    row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_valid = bounds[:-1] < valid_ends[row_idx]
    row_idx = row_idx[is_valid]
    starts = bounds[:-1][is_valid]
    anchors = hashes[minimizers[starts] & 0xFFFFFFFF]
    return _Runs(row_idx, starts - offsets[row_idx], np.diff(bounds)[is_valid], anchors)


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts for computing a rolling aggregate over ``length`` elements by doubling."""
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        yield step
        covered += step


def _anchors(window: int, anchor_bytes: int, rows: pa.Table) -> np.ndarray:
    chunks = map(_as_bytes, text_chunks(rows.to_batches(), _CHUNK_BYTES))
    return np.concatenate(
        [_anchor_runs(texts, window, anchor_bytes).anchor for texts in chunks]
    )


def _split_into_pieces(
    window: int,
    anchor_bytes: int,
    batches: Iterable[pa.RecordBatch],
    frequencies: FrequencyLookup | None = None,
) -> Iterator[pa.RecordBatch]:
    """Split texts into pieces. The ``start`` column is each text's offset in its document."""
    for chunk in text_chunks(batches, _CHUNK_BYTES):
        texts = _as_bytes(chunk)
        runs = _anchor_runs(texts, window, anchor_bytes)
        if frequencies:
            is_repeated = frequencies(runs.anchor) > 1
            runs = _Runs(*(column[is_repeated] for column in runs))
        # Text with a short period produces one run per period, so merge runs with the same anchor.
        skipped = runs.start - offsets_of(runs.windows)[:-1]
        offset_bucket = runs.start // ((window - anchor_bytes) // 2 + 1)
        first_runs = run_starts(runs.row, runs.anchor, skipped, offset_bucket)
        row_idx = runs.row[first_runs]
        starts = runs.start[first_runs]
        window_counts = np.add.reduceat(runs.windows, first_runs)
        slices = zip(
            row_idx.tolist(),
            starts.tolist(),
            (starts + window_counts + window - 1).tolist(),
        )
        yield pa.record_batch(
            {
                "anchor": runs.anchor[first_runs].view(np.int64),
                "text": pa.array(
                    [texts[i][start:end] for i, start, end in slices], pa.binary()
                ),
                "doc_id": chunk["doc_id"].fill_null(_LAST_ID).take(row_idx),
                "row_key": chunk["row_key"].take(row_idx),
                "start": (chunk["start"].to_numpy()[row_idx] + starts).astype(np.int32),
                "windows": window_counts.astype(np.int32),
            }
        )


def _candidate_pieces(
    window: int, anchor_bytes: int, rows: pa.Table, frequencies: FrequencyLookup
) -> pa.Table:
    batches = rows.append_column("start", pa.repeat(0, rows.num_rows)).to_batches()
    return pa.Table.from_batches(
        _split_into_pieces(window, anchor_bytes, batches, frequencies)
    )


def _deduplicate_pieces(pieces: DataFrame) -> DataFrame:
    """Keep the earliest copy of each piece, using map-side aggregation to reduce the shuffle."""
    earliest = F.min(F.struct("doc_id", "row_key", "start")).alias("earliest")
    grouped = pieces.groupBy("anchor", "text", "windows").agg(earliest)
    return checkpoint_and_clean_shuffle(
        grouped.select("anchor", "text", "earliest.*", "windows")
    )


def _split_hot_anchors(
    pieces: DataFrame, window: int, anchor_bytes: int, collection_bytes: int
) -> DataFrame:
    """Split pieces, preserving their windows, until no anchor's total exceeds ``collection_bytes``.

    The recursion always terminates: an anchor that spans the whole window has one distinct piece.
    """
    anchor_sizes = pieces.groupBy("anchor").agg(
        F.sum(F.col("windows") + (window - 1)).alias("bytes")
    )
    hot_anchors = materialize(
        anchor_sizes.where(F.col("bytes") > collection_bytes).select("anchor")
    )
    if anchor_bytes == window or hot_anchors.isEmpty():
        return pieces
    next_anchor_bytes = window - (window - anchor_bytes) // 4
    hot_pieces = lookup_join(pieces, hot_anchors, ["anchor"], "left_semi")
    subpieces = _deduplicate_pieces(
        hot_pieces.mapInArrow(
            partial(_split_into_pieces, window, next_anchor_bytes), _PIECES_SCHEMA
        )
    )
    subpieces = _split_hot_anchors(
        subpieces, window, next_anchor_bytes, collection_bytes
    )
    return lookup_join(pieces, hot_anchors, ["anchor"], "left_anti").unionByName(
        subpieces
    )


def _strings_to_sort(
    texts: list[bytes], positions: np.ndarray, window_counts: np.ndarray, window: int
) -> Iterator[tuple[bytes, int]]:
    """Yield ``(string, position)`` pairs covering all windows. Pieces must be sorted by position.

    Adjacent pieces are merged so their overlap is sorted only once. Longer strings cost more per
    byte to sort, so merged pieces are split again at twice the window length.
    """
    run_indices = run_starts(positions - offsets_of(window_counts)[:-1]).tolist()
    for first, end in pairwise([*run_indices, len(texts)]):
        merged = texts[first] + b"".join(
            text[window - 1 :] for text in texts[first + 1 : end]
        )
        for start in range(0, len(merged) - window + 1, window):
            yield merged[start : start + 2 * window - 1], positions[first] + start


def _first_occurrences(pieces: pa.Table, window: int, scratch_dir: str) -> pa.Table:
    """Return the runs of windows that are first occurrences within one collection."""
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "row_key", "start")]
    )
    row_keys = pieces["row_key"].to_numpy()
    doc_starts = run_starts(row_keys)
    doc_idx = np.searchsorted(doc_starts, np.arange(len(row_keys)), "right") - 1
    starts = doc_idx << 32 | pieces["start"].to_numpy()
    segments = _strings_to_sort(
        _as_bytes(pieces), starts, pieces["windows"].to_numpy(), window
    )
    texts, starts = zip(*sorted(segments, key=lambda segment: -len(segment[0])))
    window_counts = np.array([len(text) - window + 1 for text in texts])
    ends = np.array(starts) + window_counts

    bwt, lcp = build_bwt(texts, scratch_dir)
    window_id_by_row = np.cumsum(lcp < window, dtype=np.int32)
    lf_mapping = last_to_first_mapping(bwt, len(window_counts))
    rows = np.arange(len(window_counts))
    for _ in range(window - 1):
        rows = lf_mapping[rows]
    window_ids, positions = [], []
    for offset_from_end in range(1, window_counts[0] + 1):
        rows = lf_mapping[rows[: np.count_nonzero(window_counts >= offset_from_end)]]
        window_ids.append(window_id_by_row[rows])
        positions.append(ends[: len(rows)] - offset_from_end)
    window_ids = np.concatenate(window_ids)
    positions = np.concatenate(positions)

    min_positions = np.full(window_id_by_row[-1] + 1, _LAST_ID)
    np.minimum.at(min_positions, window_ids, positions)
    first_positions = np.sort(positions[min_positions[window_ids] == positions])
    run_indices = run_starts(first_positions - np.arange(len(first_positions)))
    return pa.table(
        {
            "row_key": row_keys[doc_starts[first_positions[run_indices] >> 32]],
            "start": first_positions[run_indices].astype(np.int32),
            "windows": np.diff(run_indices, append=len(first_positions)).astype(
                np.int32
            ),
        }
    )


def _remove_duplicate_spans(window: int, rows: pa.Table, marks: pa.Table) -> pa.Table:
    """Remove windows marked as candidates (``sign`` 1) but not as first occurrences (-1)."""
    marks = marks.sort_by("row_key")
    mark_keys, starts, window_counts, signs = (
        marks[name].to_numpy() for name in ("row_key", "start", "windows", "sign")
    )
    row_keys = rows["row_key"].to_numpy()
    ranges = zip(
        np.searchsorted(mark_keys, row_keys, "left"),
        np.searchsorted(mark_keys, row_keys, "right"),
    )
    texts = _as_bytes(rows)
    spans = []
    deduplicated = []
    for text, (low, high) in zip(texts, ranges):
        mark_slice = slice(low, high)
        removed = (
            _removed_spans(
                starts[mark_slice], window_counts[mark_slice], signs[mark_slice], window
            )
            if high > low
            else []
        )
        bounds = [0, *(bound for span in removed for bound in span), len(text)]
        spans.append(removed)
        deduplicated.append(
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))
        )
    return pa.table(
        {
            "doc_id": rows["doc_id"],
            "row_key": rows["row_key"],
            "n_bytes": pa.array(map(len, texts), pa.int64()),
            "spans": pa.array(spans, _SPANS_TYPE),
            "kept": pa.array(deduplicated, pa.binary()),
        }
    )


def _removed_spans(
    starts: np.ndarray, window_counts: np.ndarray, signs: np.ndarray, window: int
) -> list[tuple[int, int]]:
    """Return the merged byte ranges covered by windows whose signs have a positive sum."""
    bounds = np.concatenate([starts, starts + window_counts])
    order = np.argsort(bounds)
    bounds = bounds[order]
    coverage = np.cumsum(np.concatenate([signs, -signs])[order])
    duplicate_idx = np.flatnonzero((coverage[:-1] > 0) & (bounds[1:] > bounds[:-1]))
    if not len(duplicate_idx):
        return []
    span_starts = bounds[duplicate_idx]
    span_ends = bounds[duplicate_idx + 1] + window - 1
    has_gap = span_starts[1:] > span_ends[:-1]
    return list(
        zip(
            span_starts[np.append(True, has_gap)].tolist(),
            span_ends[np.append(has_gap, True)].tolist(),
        )
    )
