"""Helpers for building small test corpora. All texts and corruptions are synthetic."""

import io
import random
from contextlib import redirect_stdout

import pyarrow as pa

SYLLABLES = "ba ke li mo nu pra ste tri vo zu ché ña".split()
# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "row_key",
    "block",
    "doc",
    "size",
    "score",
    "position",
    "draw",
    "_salt",
    "a.b",
)


def generate_text(rng: random.Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return " ".join(words) + "."


def replace_random_words(rng: random.Random, text: str, count: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), count):
        words[index] = f"x{rng.getrandbits(32)}"
    return " ".join(words)


def make_edge_case_rows(first_id: int = 1000) -> list[tuple]:
    """Return rows covering nulls, empty, blank and very long texts, and duplicate rows and IDs."""
    rng = random.Random(99)
    duplicate_row = (first_id + 4, generate_text(rng, 40), "web")
    return [
        (first_id, None, "web"),
        (first_id + 1, "", None),
        (first_id + 2, " \t\n\v\f\r ", "web"),
        (first_id + 3, generate_text(rng, 60_000), "books"),
        duplicate_row,
        duplicate_row,
        (first_id + 5, generate_text(rng, 30), "books"),
        (first_id + 5, generate_text(rng, 30) + " 😀\0 İ", None),
        (None, generate_text(rng, 30), "web"),
        (None, None, None),
    ]


def table(spark, rows, **column_types):
    """Create a DataFrame from ``rows`` with the given column names and Arrow types."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def make_documents_df(spark, rows):
    """Create a documents DataFrame with ``CLASHING_COLUMNS`` appended.

    Each row is either a ``(doc_id, text, source)`` tuple or just the text.
    """
    records = [
        row if isinstance(row, tuple) else (i, row, "web") for i, row in enumerate(rows)
    ]
    extra_types = dict.fromkeys(CLASHING_COLUMNS, pa.string())
    data = [(*record, *CLASHING_COLUMNS) for record in records]
    return table(
        spark,
        data,
        doc_id=pa.int64(),
        text=pa.string(),
        source=pa.string(),
        **extra_types,
    )


def collect_document_rows(docs_df):
    """Collect ``(doc_id, text, source)`` tuples, asserting ``CLASHING_COLUMNS`` are unchanged."""
    rows = docs_df.collect()
    assert all(tuple(row)[3:] == CLASHING_COLUMNS for row in rows)
    assert tuple(docs_df.columns[3:]) == CLASHING_COLUMNS
    return [tuple(row)[:3] for row in rows]


def get_physical_plan(rows) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain()
    return output.getvalue()
