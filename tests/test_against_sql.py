"""Check that every exact query returns the same rows as its reference SQL."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from recallmill.queries.catalog import QUERIES
from recallmill.queries.cross_checks import SQL_FILES, load_duckdb_sql
from tests.awkward import generate_edge_case_tables
from tests.compare import assert_matches_sql
from tests.settings import large_data_paths
from tests.tables import write_input_tables


@pytest.fixture(scope="module", params=["sample", "odd_and_skewed", "empty"])
def data_dir(request, spark, sample_dir, tmp_path_factory):
    use_edge_cases = request.param == "odd_and_skewed"
    generated_dir = write_input_tables(
        tmp_path_factory.mktemp("data"),
        **generate_edge_case_tables() if use_edge_cases else {}
    )
    with large_data_paths(spark) if use_edge_cases else nullcontext():
        yield sample_dir if request.param == "sample" else generated_dir


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since small queries leave most cores idle."""

    def compare(name):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, load_duckdb_sql(name)
        )

    selected_tests = (
        test for test in request.session.items if test.module is request.module
    )
    query_names = dict.fromkeys(test.callspec.params["name"] for test in selected_tests)
    # PySpark cannot safely start its first streams from several threads at once.
    with ThreadPoolExecutor(5) as batch_pool, ThreadPoolExecutor(1) as stream_pool:
        yield {
            name: (stream_pool if name.startswith("stream_") else batch_pool).submit(
                compare, name
            )
            for name in query_names
        }


@pytest.mark.parametrize("name", [name for name in QUERIES if name in SQL_FILES])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
