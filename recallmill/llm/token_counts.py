"""Incremental token counting that avoids re-encoding whole documents after edits.

A byte-pair encoder first splits text into pre-tokens and never merges across them. A document can
therefore be split at pre-token boundaries into leaves whose token counts sum to the document's. A
segment tree over the leaves stores character sums, which locate the leaves affected by an edit, and
token sums, which give the total count.
"""

import base64
import os
import re
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from recallmill.llm.arrays import text_chunks
from recallmill.llm.rows import keyed_texts
from recallmill.operators.joins import lookup_join

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
LEAF_CHARS = 128
# Pre-tokenization pattern for the byte-level vocabularies.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Matches pre-token starts that can be identified from just the current and previous character.
_SAFE_TOKEN_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[.,;:!?，。、]")
_CHUNK_BYTES = 1 << 20
_TREES_SCHEMA = (
    "doc_id long, text string, n_tokens long, encoded_chars long, "
    "char_sums array<int>, token_sums array<int>"
)

LeafSplitter = Callable[[str, int], list[tuple[int, int]]]


class TokenTree:
    """Segment tree over a text. Node 1 is the root; node ``i`` has children ``2i``, ``2i + 1``."""

    def __init__(self, text: str, char_sums: list[int], token_sums: list[int]) -> None:
        self.text = text
        self.chars = char_sums
        self.tokens = token_sums
        self.encoded_chars = 0

    @classmethod
    def of(cls, text: str, splitter: LeafSplitter) -> "TokenTree":
        """Build a tree by encoding the full text."""
        tree = cls("", [0, 0], [0, 0])
        tree.edit(0, 0, text, splitter)
        return tree

    def edit(
        self, start: int, n_removed: int, replacement: str, splitter: LeafSplitter
    ) -> None:
        """Replace ``n_removed`` characters at ``start``, clamping the range to the text.

        The leaves containing the characters just before and after the edit are also re-encoded, so
        the region's boundaries have unchanged characters on both sides and remain valid.
        """
        text_length = len(self.text)
        start = min(max(start, 0), text_length)
        end = min(start + max(n_removed, 0), text_length)
        first_leaf, region_start = self._leaf_at(max(start - 1, 0))
        last_leaf, region_end = self._leaf_at(max(min(end, text_length - 1), 0))
        region_end += self.chars[last_leaf]
        region = self.text[region_start:start] + replacement + self.text[end:region_end]
        self.text = self.text[:region_start] + region + self.text[region_end:]
        self.encoded_chars += len(region)
        self._replace(
            first_leaf, last_leaf + 1, splitter(region, last_leaf + 1 - first_leaf)
        )

    def _leaf_at(self, position: int) -> tuple[int, int]:
        """Return the node index and start offset of the leaf containing ``position``."""
        node, start = 1, 0
        while node < len(self.chars) // 2:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def _replace(self, low: int, high: int, leaves: list[tuple[int, int]]) -> None:
        if len(leaves) > high - low:
            # Rebuild the tree from the existing counts, without re-encoding any text.
            old_nodes = list(zip(self.chars, self.tokens))
            capacity = len(self.chars) // 2
            leaves = [
                leaf
                for leaf in old_nodes[capacity:low] + leaves + old_nodes[high:]
                if leaf[0]
            ]
            low = 1 << (len(leaves) - 1).bit_length()
            high = 2 * low
            self.chars, self.tokens = [0] * high, [0] * high
        padding = [(0, 0)] * (high - low - len(leaves))
        self.chars[low:high], self.tokens[low:high] = zip(*leaves, *padding)
        while low > 1:
            low, high = low // 2, (high + 1) // 2
            for node in range(low, high):
                self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
                self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]


def load_encoding(ranks_file: str | None = None) -> tiktoken.Encoding:
    """Load a byte-pair encoding from a ranks file, defaulting to the one in ``TOKENIZER_DIR``."""
    path = Path(ranks_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
    lines = map(bytes.split, path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        path.stem, pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def make_leaf_splitter(
    encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> LeafSplitter:
    """Build a function that splits text into leaves and returns their character and token counts.

    Leaves may grow to twice ``leaf_chars`` if that lets the text fit in the available slots.
    """

    def split_into_leaves(text: str, n_slots: int) -> list[tuple[int, int]]:
        chars_per_slot = -(-len(text) // n_slots)
        target_length = (
            chars_per_slot
            if leaf_chars < chars_per_slot <= 2 * leaf_chars
            else leaf_chars
        )
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_TOKEN_BOUNDARY.search(text, start + target_length)
            end = boundary.start() if boundary else len(text)
            leaves.append((end - start, len(encoding.encode_ordinary(text[start:end]))))
            start = end
        return leaves

    return split_into_leaves


def count_tokens(
    docs: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Return ``doc_id, text, n_tokens, encoded_chars, char_sums, token_sums`` for each row.

    Persist the result to apply edits later. ``encoding`` must use ``PRE_TOKEN_PATTERN``. Null text
    becomes an empty string with no tokens, and long texts are not truncated. Null and duplicate ids
    are kept, other columns are dropped, and empty input returns no rows.
    """
    broadcast_encoding = docs.sparkSession.sparkContext.broadcast(encoding)

    def build_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = make_leaf_splitter(broadcast_encoding.value, leaf_chars)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            trees = [TokenTree.of(text, splitter) for text in chunk["text"].to_pylist()]
            yield _trees_to_record_batch(chunk["doc_id"], trees)

    return keyed_texts(docs).drop("row_key").mapInArrow(build_trees, _TREES_SCHEMA)


def with_edits(counts_df: DataFrame, revisions: DataFrame) -> DataFrame:
    """Join ``edits`` to the token counts by id. ``revisions`` must have at most one row per id."""
    edits = revisions.select(revisions["doc_id"].cast("long"), "edits")
    return lookup_join(counts_df.drop("edits"), edits, ["doc_id"])


def apply_edits(
    counts_df: DataFrame, encoding: tiktoken.Encoding, leaf_chars: int = LEAF_CHARS
) -> DataFrame:
    """Apply each row's ``edits`` and return updated rows in the ``count_tokens`` schema.

    ``edits`` is an array of ``start, removed, inserted``, applied in order. ``start`` is a 0-based
    code point offset into the text after the preceding edits. Ranges are clamped to the text. A null
    array, edit or ``start`` is a no-op, a null ``removed`` is 0, and a null ``inserted`` is empty.
    ``encoded_chars`` reports the number of characters re-encoded.
    """
    broadcast_encoding = counts_df.sparkSession.sparkContext.broadcast(encoding)
    columns = ["text", "char_sums", "token_sums", "edits"]

    def update_trees(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = make_leaf_splitter(broadcast_encoding.value, leaf_chars)
        for chunk in text_chunks(batches, _CHUNK_BYTES):
            trees = []
            for *tree_state, edits in zip(
                *(chunk[name].to_pylist() for name in columns)
            ):
                tree = TokenTree(*tree_state)
                for edit in edits or []:
                    if edit and edit["start"] is not None:
                        tree.edit(
                            edit["start"],
                            edit["removed"] or 0,
                            edit["inserted"] or "",
                            splitter,
                        )
                trees.append(tree)
            yield _trees_to_record_batch(chunk["doc_id"], trees)

    return counts_df.select("doc_id", *columns).mapInArrow(update_trees, _TREES_SCHEMA)


def _trees_to_record_batch(doc_ids: pa.Array, trees: list[TokenTree]) -> pa.RecordBatch:
    sums_type = pa.list_(pa.int32())
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "text": [tree.text for tree in trees],
            "n_tokens": [tree.tokens[1] for tree in trees],
            "encoded_chars": [tree.encoded_chars for tree in trees],
            "char_sums": pa.array([tree.chars for tree in trees], sums_type),
            "token_sums": pa.array([tree.tokens for tree in trees], sums_type),
        }
    )
