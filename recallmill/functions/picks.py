"""Aggregates that select one value per group deterministically, regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def top_label_by_count(
    label: str, count: str, eligible: Column | None = None
) -> Column:
    """Return the ``(label, count)`` struct with the highest count, breaking ties by smallest label.

    Considers only ``eligible`` rows (default: non-null labels) and returns null if there are none.
    """
    eligible = F.col(label).isNotNull() if eligible is None else eligible
    return F.min_by(
        F.struct(label, count), F.when(eligible, F.struct(-F.col(count), label))
    )
