"""Context managers that temporarily override Spark session config and library thresholds."""

from contextlib import contextmanager
from unittest.mock import patch

from recallmill.operators import joins


@contextmanager
def session_setting(spark, key, value):
    previous = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous)


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths: disable auto-broadcast and use a 20-row hot-key threshold."""
    with (
        session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
        patch.multiple(joins, SAMPLE_FRACTION=1.0, HOT_KEY_ROWS=20),
    ):
        yield
