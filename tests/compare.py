"""Test helpers for collecting results and comparing them against DuckDB."""

import math

import duckdb

from recallmill.schemas import INPUT_SCHEMAS
from recallmill.sources.tables import table_path


def rows(df, *columns):
    """Collect the rows of a DataFrame as sorted tuples, nulls first."""
    return sort_rows(map(tuple, df.select(*columns or ["*"]).collect()))


def sort_rows(tuples):
    def sort_key(value):
        return (
            value is not None,
            round(value, 6) if isinstance(value, float) else value,
        )

    return sorted(tuples, key=lambda row: [sort_key(value) for value in row])


def collect_column(df, name, order="record_seq"):
    """Collect the values of column ``name``, sorted by the ``order`` column."""
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order])]


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = table_path(data_dir, name)
        connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{path}')")
    return connection


def assert_matches_sql(result, data_dir, sql):
    """Assert that ``result`` matches the columns and rows of ``sql``, with doubles to nine digits."""
    relation = connect_duckdb(data_dir).sql(sql)
    assert result.columns == relation.columns
    actual = rows(result)
    expected = sort_rows(relation.fetchall())
    for actual_row, expected_row in zip(actual, expected):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"Got {actual_row}, wanted {expected_row}"
    assert len(actual) == len(expected)


def _values_match(got, wanted):
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted and type(got) is type(wanted)
