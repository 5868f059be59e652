"""Ordered keyword rules for free text, compiled to Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from recallmill.functions.literals import quoted

# Unicode-aware whitespace and word boundaries; "." matches anything except a line feed.
PATTERN_FLAGS = "(?Ud)"

# The regex subset of typical keyword rules: words, groups, alternation, quantifiers, a few escapes.
KEYWORD_SYNTAX = re.compile(r"([\w '.,|?*+)-]|\((?!\?)|\\[bsdw.])*")


@dataclass(frozen=True)
class KeywordRule:
    """A rule that assigns ``category`` when the lowercased text contains a ``pattern`` match."""

    rule_id: int
    category: str
    pattern: str


def split_alternatives(pattern: str) -> list[tuple[str, str]]:
    """Split ``pattern`` into alternatives, each paired with a literal its matches must contain.

    The literal is empty if there is none. Patterns outside ``KEYWORD_SYNTAX`` are not split.
    """
    if not KEYWORD_SYNTAX.fullmatch(pattern):
        return [(pattern, "")]
    # Mask everything but required literals: escapes, groups (innermost first) and quantified items.
    masked = pattern
    for non_literal in (r"\\.", *[r"\([^()]*\)"] * pattern.count("("), r".[?*+]+"):
        masked = re.sub(non_literal, lambda match: "." * len(match[0]), masked)
    return [
        (pattern[branch.start(1) : branch.end(1)], max(branch[1].split("."), key=len))
        for branch in re.finditer(r"([^|]*)\|", f"{masked}|")
    ]


def matches_pattern(column: str, pattern: str) -> Column:
    """Return whether the lowercased value of ``column`` contains a match for ``pattern``."""
    return F.expr(_match_sql(column, pattern))


def categorize(column: str, rules: Sequence[KeywordRule], fallback: str) -> Column:
    """Return the first matching rule's category, or ``fallback`` for null or unmatched values."""
    cases = (
        f"WHEN {_match_sql(column, r.pattern)} THEN {quoted(r.category)}" for r in rules
    )
    case_sql = f"CASE {' '.join(cases)} ELSE {quoted(fallback)} END"
    return F.expr(case_sql) if rules else F.lit(fallback)


def _match_sql(column: str, pattern: str) -> str:
    """Build a SQL predicate for ``pattern``, prefiltering each branch on its required literal.

    Most values do not match most rules, and a substring search rejects them about three times
    faster than a regular expression does.
    """
    lowered, predicates = f"lower(`{column}`)", []
    for branch, literal in split_alternatives(pattern):
        predicate = f"contains({lowered}, {quoted(literal)})"
        if branch != literal:
            predicate += f" AND {lowered} RLIKE {quoted(PATTERN_FLAGS + branch)}"
        predicates.append(predicate)
    return " OR ".join(predicates)
