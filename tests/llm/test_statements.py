import duckdb
import pytest

from recallmill.llm import queries, statements
from recallmill.llm.tables import CORPUS_SCHEMAS
from recallmill.sources.tables import table_path
from tests.compare import sort_rows, rows


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            queries.nearest_sign_codes, statements.NEAREST_SIGN_CODES_SQL, id="search"
        ),
        pytest.param(
            queries.similar_document_groups,
            statements.SIMILAR_DOCUMENT_GROUPS_SQL,
            id="join",
        ),
    ],
)
def test_query_matches_brute_force_sql_on_sample_tables(spark, sample_dir, query, sql):
    connection = duckdb.connect()
    for name in CORPUS_SCHEMAS:
        connection.read_parquet(table_path(sample_dir, name)).create_view(name)
    actual_df = query(spark, sample_dir)
    expected = connection.sql(sql)
    assert actual_df.columns == expected.columns
    assert rows(actual_df) == sort_rows(expected.fetchall())
