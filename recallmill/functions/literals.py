"""Expressions with many literals, built as SQL strings.

Building a Column costs several JVM calls per literal, which for a list of rules or codes takes
longer than running a small query. A SQL string is parsed in a single call.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL literal, guarding against escapes and variable substitution."""
    return "'" + re.sub(r"['\\{]", r"\\\g<0>", text) + "'"


def is_in(column: str, values: Sequence[str]) -> Column:
    """Return whether the string column's value is in ``values``; null for null input."""
    if not values:
        return F.when(F.isnotnull(column), False)
    return F.expr(f"`{column}` IN ({', '.join(map(quoted, values))})")
