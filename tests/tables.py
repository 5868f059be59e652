"""Builders of small input tables. Every firm, recall and page in the tests is made up."""

import json
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from recallmill.schemas import INPUT_SCHEMAS
from recallmill.sources.tables import table_path

REASON_RULES = [
    (30, "Lead", r"\blead\b", "arsenic"),
    (10, "Allergen", r"undeclared|fails?\s+to\s+declare", None),
    (20, "Listeria", "listeria", "mono"),
    (40, "Salmonella", "salmonella|dirty.*egg", None),
]
LOOKUPS = {
    "reason_rules": [
        dict(zip(INPUT_SCHEMAS["reason_rules"].names, rule)) for rule in REASON_RULES
    ],
    "state_codes": [
        {"state_code": "CA", "state_name": "California"},
        {"state_code": "NY", "state_name": "New York"},
        {"state_code": "PR", "state_name": "Puerto Rico"},
        {"state_code": "TX", "state_name": "Texas"},
    ],
    "missing_tokens": [{"token": token} for token in ("", "N/A", "n/a", "None")],
}

VALID_RECORD = {
    "event_id": "1",
    "status": "Terminated",
    "classification": "Class I",
    "voluntary_mandated": "Voluntary: Firm initiated",
    "reason_for_recall": "Listeria was found",
    "recalling_firm": "Acme Foods",
    "city": "Springfield",
    "state": "CA",
    "country": "United States",
    "product_description": "Soft cheese",
    "recall_initiation_date": "20200101",
    "center_classification_date": "20200110",
    "report_date": "20200120",
    "termination_date": "20200301",
}


def make_records(*changes):
    """Raw records in source order: sound ones with their own numbers, but for the given changes."""
    return [
        {"record_seq": place, "recall_number": f"R-{place}", **VALID_RECORD, **change}
        for place, change in enumerate(changes, start=1)
    ]


def vary_column(column, values, **shared):
    """The changes that give ``column`` each of ``values`` in turn."""
    return [{column: value, **shared} for value in values]


def update(update_id, recall_number, day, **changes):
    """A version of a recall that was seen on the given day of July 2026."""
    ids = {"update_id": update_id, "recall_number": recall_number}
    return {**ids, "seen_at": datetime(2026, 7, day), **VALID_RECORD, **changes}


def make_page_body(results, total=0):
    return json.dumps(
        {"meta": {"results": {"total": total}}, "results": results}, indent=2
    )


def make_page(pull_id, year, *numbers, offset=0, **changes):
    """A landed page with a sound record for each recall number."""
    results = [
        {"recall_number": number, **VALID_RECORD, **changes} for number in numbers
    ]
    file_name = f"{year}_page_{offset:06d}.json"
    return {"pull_id": pull_id, "file_name": file_name, "body": make_page_body(results)}


def make_manifest(
    pull_id, day, source="https://recalls.example/a", pages=(), total=None
):
    """The manifest of a pull made on the given day of July 2026."""
    return {
        "pull_id": pull_id,
        "source_url": source,
        "pulled_at": f"2026-07-{day:02d}T08:00:00.000000+00:00",
        "total_reported_by_api": total,
        "years_covered": [2004, 2026],
        "pages": list(pages),
    }


def append_rows(folder, name, rows):
    """Add one more file to an input table, and return its path."""
    table = Path(table_path(folder, name))
    table.mkdir(parents=True, exist_ok=True)
    contents = pa.Table.from_pylist(rows, to_arrow_schema(INPUT_SCHEMAS[name]))
    # A running stream must not see the file before it is whole, and it ignores this first name.
    pq.write_table(contents, table / "_incoming")
    return (table / "_incoming").rename(
        table / f"part-{len(list(table.iterdir())):04d}.parquet"
    )


def write_input_tables(folder, **tables):
    """Write all input tables, a large one as several files; the others are empty or default."""
    for name in INPUT_SCHEMAS:
        rows = tables.get(name, LOOKUPS.get(name, []))
        files = 3 if len(rows) > 30 else 1
        for place in range(files):
            append_rows(folder, name, rows[place::files])
    return str(folder)
