"""Tokenization, n-grams and normalized matching keys for free text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Legal entity suffixes that do not distinguish one firm from another.
LEGAL_SUFFIXES = ("inc", "llc", "co", "corp", "ltd")


def has_invalid_length(text: Column, length: int) -> Column:
    """Return whether ``text`` is null or not exactly ``length`` characters long."""
    return ~F.length(text).eqNullSafe(length)


def loose_form(text: Column) -> Column:
    """Normalize ``text`` by trimming spaces and lowercasing ASCII letters only."""
    return F.translate(F.trim(text), string.ascii_uppercase, string.ascii_lowercase)


def tokenize(text: Column) -> Column:
    """Split ``text`` into lowercase alphabetic tokens, in order. Null yields an empty array."""
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), 0
    )


def unigrams_and_bigrams(tokens: Column) -> Column:
    """Return the distinct unigrams and bigrams in ``tokens``."""
    bigram_count = F.greatest(F.size(tokens) - 1, F.lit(0))
    bigrams = F.zip_with(
        F.slice(tokens, 1, bigram_count),
        F.slice(tokens, 2, bigram_count),
        lambda first, second: F.concat_ws(" ", first, second),
    )
    return F.array_union(tokens, bigrams)


def firm_key(name: Column) -> Column:
    """Lowercase a firm name and strip punctuation and one legal suffix; null if nothing remains."""
    normalized = F.trim(F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]+", " "))
    return F.nullif(
        F.regexp_replace(normalized, rf" ({'|'.join(LEGAL_SUFFIXES)})\z", ""), F.lit("")
    )


def neighbour_swaps(text: Column) -> Column:
    """Return the distinct variants of ``text`` with one pair of adjacent characters transposed."""

    def transpose_at(position: Column) -> Column:
        return F.overlay(text, F.reverse(F.substring(text, position, 2)), position)

    return F.array_distinct(
        F.transform(F.sequence(F.lit(1), F.length(text) - 1), transpose_at)
    )
