import itertools
import os
from contextlib import ExitStack
from pathlib import Path

import pytest

import recallmill
from recallmill.session import get_session
from tests.settings import large_data_paths, session_setting
from tests.tables import write_input_tables


@pytest.fixture(scope="session")
def spark():
    # Python workers need the repo root on their path to import the library and the fake API.
    repo_root = str(Path(recallmill.__file__).parents[1])
    os.environ["PYTHONPATH"] = os.pathsep.join(
        filter(None, [repo_root, os.getenv("PYTHONPATH")])
    )
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of the shared sample tables at scale factor 0.01."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture
def make_data(tmp_path_factory):
    """Return a factory that writes input tables and default lookups and returns their directory."""
    return lambda **tables: write_input_tables(
        tmp_path_factory.mktemp("data"), **tables
    )


@pytest.fixture
def output_dir(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session setting for the duration of a test."""
    with ExitStack() as stack:
        yield lambda key, value: stack.enter_context(session_setting(spark, key, value))


@pytest.fixture
def as_if_large(spark):
    with large_data_paths(spark):
        yield


@pytest.fixture
def stop_once(monkeypatch):
    """Return a helper that simulates a job interruption on the ``call``-th call to a function."""

    def inject_failure(owner, name, call=1, afterwards=False):
        original = getattr(owner, name)
        call_counter = itertools.count(1)

        def wrapper(*args, **kwargs):
            should_fail = next(call_counter) == call
            result = (
                original(*args, **kwargs) if afterwards or not should_fail else None
            )
            if should_fail:
                raise InterruptedError("stopped by the test")
            return result

        monkeypatch.setattr(owner, name, wrapper)

    return inject_failure
