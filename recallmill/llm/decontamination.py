"""Detect documents that contain exact or approximate matches of benchmark passages."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recallmill.llm.arrays import split_ranges_by_weight, text_chunks
from recallmill.llm.qgram_filter import (
    PassageIndex,
    Tolerance,
    find_passages,
    index_passages,
)
from recallmill.llm.rows import keyed_texts, row_key, valid_text, exclude_rows
from recallmill.operators.ordering import OrderedGroups
from recallmill.sources.scratch import materialize

# An index of this many characters uses up to 100 MB.
PART_CHARS = 1_000_000
_CHUNK_BYTES = 512 << 10
_MATCHES_SCHEMA = "doc_id long, row_key long, item_id long, edits int"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Return ``doc_id, row_key, item_id, edits`` for each row and item with a matching passage.

    ``edits`` is the edit distance of the closest passage. Texts are lowercased and runs of
    non-alphanumeric characters collapsed to one space. The corpus is never shuffled: the benchmark
    (``item_id, text``) is broadcast in parts of ``part_chars``, with one corpus scan per part.

    Null or empty texts and items never match, and long ones are searched in full. Null ids on
    either side are treated as regular ids, and duplicate rows or items are reported once. Other
    columns are ignored. The result is empty if either input is empty.
    """
    texts = keyed_texts(docs)
    match_dfs = [
        _search_passages(texts, items, tolerance)
        for items in _split_benchmark(benchmark, part_chars)
    ]
    matches = reduce(DataFrame.union, match_dfs)
    return matches.groupBy("doc_id", "row_key", "item_id").agg(
        F.min("edits").alias("edits")
    )


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, tolerance: Tolerance = Tolerance()
) -> DataFrame:
    """Return ``doc_id, contaminated, n_items`` and the best match's ``item_id, edits`` per row."""
    leaks_by_row = find_leaks(docs, benchmark, tolerance).groupBy("row_key")
    best_match = F.min(F.struct("edits", "item_id"))
    summary = leaks_by_row.agg(F.count("*").alias("items"), best_match.alias("best"))
    return (
        docs.select("doc_id", row_key().alias("row_key"))
        .join(summary, "row_key", "left")
        .select(
            "doc_id",
            F.col("items").isNotNull().alias("contaminated"),
            F.coalesce("items", F.lit(0)).alias("n_items"),
            "best.item_id",
            "best.edits",
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    tolerance: Tolerance = Tolerance(),
    part_chars: int = PART_CHARS,
) -> DataFrame:
    """Drop the rows of ``docs`` that ``find_leaks`` would report, leaving the rest unchanged.

    The first benchmark part is applied as a map-side filter, so a single-part benchmark needs one
    scan and no shuffle. Matches from any remaining parts are removed with a join.
    """
    parts = _split_benchmark(benchmark, part_chars)
    clean_docs = _drop_matching_docs(docs, next(parts), tolerance)
    match_dfs = [
        _search_passages(keyed_texts(docs), items, tolerance) for items in parts
    ]
    return (
        exclude_rows(clean_docs, reduce(DataFrame.union, match_dfs))
        if match_dfs
        else clean_docs
    )


def _split_benchmark(benchmark: DataFrame, part_chars: int) -> Iterator[pa.Table]:
    """Yield the items in one or more parts, each within ``part_chars`` excluding its last item."""
    items = benchmark.select(
        F.col("item_id").cast("long"), F.make_valid_utf8("text").alias("text")
    ).where(F.length("text") > 0)
    text_length = F.length("text")
    total_chars = items.agg(F.sum(text_length)).first()[0] or 0
    if total_chars <= part_chars:
        yield items.toArrow()
        return
    ordered = OrderedGroups(items, [], ["item_id", "text"]).sliced()
    with_offsets = materialize(ordered.with_running_total("end", text_length).result())
    for start in range(0, total_chars, part_chars):
        yield with_offsets.where(
            (F.col("end") - text_length).between(start, start + part_chars - 1)
        ).toArrow()


def _drop_matching_docs(
    docs: DataFrame, items: pa.Table, tolerance: Tolerance
) -> DataFrame:
    index_arrays = tuple(index_passages(items["text"].to_pylist(), tolerance))
    broadcast_index = docs.sparkSession.sparkContext.broadcast(index_arrays)

    @F.arrow_udf("boolean")
    def is_clean(texts: pa.Array) -> pa.Array:
        index = PassageIndex(*broadcast_index.value)
        clean_mask = np.ones(len(texts), bool)
        for start, end in split_ranges_by_weight(
            pc.binary_length(texts).to_numpy(), _CHUNK_BYTES
        ):
            for row_indices, _, _ in find_passages(
                texts[start:end].to_pylist(), index, tolerance
            ):
                clean_mask[start + row_indices] = False
        return pa.array(clean_mask)

    return docs.where(is_clean(valid_text()))


def _search_passages(
    texts: DataFrame, items: pa.Table, tolerance: Tolerance
) -> DataFrame:
    index_arrays = tuple(index_passages(items["text"].to_pylist(), tolerance))
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        (index_arrays, items["item_id"].combine_chunks())
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = PassageIndex(*broadcast_index.value[0])
        item_ids = broadcast_index.value[1]
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            for row_indices, passage_ids, edits in find_passages(
                chunk["text"].to_pylist(), index, tolerance
            ):
                matches = chunk.drop_columns("text").take(row_indices)
                matches = matches.append_column(
                    "item_id", item_ids.take(index.item[passage_ids])
                )
                yield matches.append_column("edits", pa.array(edits))

    matches = materialize(texts.mapInArrow(search_partition, _MATCHES_SCHEMA))
    broadcast_index.destroy()
    return matches
