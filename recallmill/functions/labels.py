"""Expressions over labels: CASE WHEN chains, ranks, missing-value tokens and size buckets."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallmill.functions.literals import is_in
from recallmill.vocabulary import (
    CLASS_I,
    SEVERITY_CLASSES,
    SIZE_BUCKETS,
    SIZE_BUCKET_LIMITS,
)


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Return the value of the first matching ``(condition, value)`` pair, or ``otherwise``."""
    expr = None
    for condition, value in cases:
        expr = F.when(condition, value) if expr is None else expr.when(condition, value)
    return F.lit(otherwise) if expr is None else expr.otherwise(otherwise)


def label_index(value: Column, labels: Sequence[str]) -> Column:
    """Return the 0-based index of ``value`` in ``labels``, or ``len(labels)`` if null or absent."""
    return case_when(
        ((value == label, index) for index, label in enumerate(labels)), len(labels)
    )


def is_present(column: str, missing_tokens: Sequence[str]) -> Column:
    """Return whether ``column`` is neither null nor one of ``missing_tokens``."""
    return F.isnotnull(column) & ~is_in(column, missing_tokens)


def is_class_i(classification: str = "classification") -> Column:
    """Return whether the classification is Class I, the most severe class; false for null."""
    return F.col(classification).eqNullSafe(CLASS_I)


def severity_score(classification: str = "classification") -> Column:
    """Map Class I, II and III to 3, 2 and 1, and anything else to 0."""
    return len(SEVERITY_CLASSES) - label_index(F.col(classification), SEVERITY_CLASSES)


def size_bucket_order(size: Column) -> Column:
    """Return the 1-based bucket index for an event size. Size 0 falls in the second bucket."""
    ranges = [
        (size <= limit, order)
        for order, limit in enumerate(SIZE_BUCKET_LIMITS, start=2)
    ]
    return case_when([(size == 1, 1), *ranges], len(SIZE_BUCKETS))


def size_bucket_label(order: Column) -> Column:
    """Return the label for a 1-based size bucket index."""
    return F.element_at(F.lit(list(SIZE_BUCKETS)), order)
