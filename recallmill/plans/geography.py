"""Recall origin and distribution by state, and data quality profiling of the raw state field."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recallmill.functions.labels import case_when, is_present
from recallmill.functions.literals import is_in
from recallmill.functions.text import loose_form
from recallmill.operators.joins import lookup_join
from recallmill.operators.shaping import explode_rows, fill_missing_groups, domain_df
from recallmill.sources.lookups import Lookups
from recallmill.vocabulary import BLANK_VALUES, UNITED_STATES, UNITED_STATES_SPELLINGS

# Regex for nationwide distribution, and the wildcard key that those recalls are counted under.
NATIONWIDE_PATTERN = r"(?i)\bnation[ -]?wide\b|\bnationally\b|\ball (50 )?states\b"
ALL_STATES_WILDCARD = "*"

# Sources of false matches: postal codes that are also English words, and "Washington, D.C.".
AMBIGUOUS_CODES_PATTERN = "IN|OR|ME|OK|HI"
WASHINGTON_DC_PATTERN = r"(?i)\bwashington,? d\.?c\b"


def profile_state_values(raw: DataFrame, state_codes: Sequence[str]) -> DataFrame:
    """Count rows, distinct values and non-US rows for valid state codes, blanks and other text."""
    cases = [
        (is_in("state", state_codes), "valid_code"),
        (~is_present("state", BLANK_VALUES), "blank"),
        (F.lit(True), "other_text"),
    ]
    counts = raw.groupBy(case_when(cases).alias("kind")).agg(
        F.count("*").alias("recalls"),
        F.count_distinct("state").alias("distinct_values"),
        F.count_if(~F.col("country").eqNullSafe(UNITED_STATES)).alias("outside_us"),
    )
    kinds = domain_df(raw.sparkSession, "kind", (kind for _, kind in cases))
    return fill_missing_groups(counts, kinds, counts.columns[1:])


def build_state_mapping(raw: DataFrame, lookups: Lookups) -> DataFrame:
    """Map each raw (state, country) pair to a postal code and record the match ``method``."""
    match_keys = explode_rows(
        {"spelling": loose_form(F.col(f"state_{method}")), "method": method}
        for method in ("code", "name")
    )
    # Taking the min struct prefers code matches over name matches, then the lowest state code.
    state_lookup = (
        lookups.table("state_codes")
        .select("state_code", match_keys)
        .groupBy("spelling")
        .agg(F.min(F.struct("method", "state_code")).alias("loose"))
    )
    raw_state = F.col("state_raw")
    country = F.col("country")
    pairs = (
        raw.groupBy(F.col("state").alias("state_raw"), country)
        .agg(F.count("*").alias("recalls"))
        .withColumn("spelling", loose_form(raw_state))
    )
    is_exact_match = (country == UNITED_STATES) & is_in(
        "state_raw", lookups.state_codes
    )
    is_us = loose_form(country).isin([name.lower() for name in UNITED_STATES_SPELLINGS])
    state = case_when([(is_exact_match, raw_state), (is_us, F.col("loose.state_code"))])
    fallback_method = F.coalesce("loose.method", F.lit("unknown"))
    method = case_when([(is_exact_match, "exact"), (is_us, fallback_method)], "not_us")
    return lookup_join(pairs, state_lookup, ["spelling"]).select(
        raw_state, country, state.alias("state"), method.alias("method"), "recalls"
    )


def extract_state_codes(text: Column, state_names: Mapping[str, str]) -> Column:
    """Extract distinct state codes from ``text``, matching names in any case and uppercase codes.

    Longer names take precedence, so West Virginia does not match Virginia. A code that is also an
    English word matches only if another code follows it in a list, or if it has no adjacent
    uppercase text other than AND and ONLY.
    """
    name_to_code = {name.lower(): code for code, name in state_names.items()}
    names = (
        "|".join(map(re.escape, sorted(name_to_code, key=len, reverse=True))) or "(?!)"
    )
    unambiguous_code = rf"(?!{AMBIGUOUS_CODES_PATTERN})[A-Z]{{2}}"
    listed_code = r"[A-Z]{2}(?=(?: ?[,;/&] ?| AND )[A-Z]{2}\b)"
    standalone_code = (
        r"(?:(?<![A-Z] )|(?<=\bAND )|(?<=\bONLY ))[A-Z]{2}(?! (?!AND\b|ONLY\b)[A-Z0-9])"
    )
    normalized = F.regexp_replace(
        F.regexp_replace(text, r"\s+", " "), WASHINGTON_DC_PATTERN, "DC"
    )
    matches = F.regexp_extract_all(
        normalized,
        F.lit(
            rf"\b((?i:{names})|{unambiguous_code}|{listed_code}|{standalone_code})\b"
        ),
    )
    code_map = F.map_from_arrays(
        F.lit(["", *name_to_code]), F.lit(["", *name_to_code.values()])
    )
    candidate_codes = F.transform(
        matches, lambda x: F.coalesce(code_map[F.lower(x)], x)
    )
    return F.array_intersect(candidate_codes, F.map_values(code_map))


def compute_reach_by_state(recalls: DataFrame, lookups: Lookups) -> DataFrame:
    """Count recalls per state, both by firm location and by product distribution.

    The map shows firm locations, not consumer exposure. Destination states are parsed from the
    distribution pattern by name or postal code, unless it indicates nationwide distribution.
    """
    distribution = F.coalesce("distribution_pattern", F.lit(""))
    codes = extract_state_codes(distribution, lookups.state_names)
    destinations = F.when(
        distribution.rlike(NATIONWIDE_PATTERN), F.lit([ALL_STATES_WILDCARD])
    ).otherwise(codes)
    state_key = F.col("place")
    firm_state = F.col("state")
    is_destination = F.array_contains("destinations", state_key)
    counts = (
        recalls.select(firm_state, destinations.alias("destinations"))
        .withColumn(
            "place", F.explode(F.array_union("destinations", F.array(firm_state)))
        )
        .groupBy(state_key)
        .agg(
            F.count_if(state_key == firm_state).alias("seated"),
            F.count_if(is_destination).alias("named"),
        )
    )
    state_domain = domain_df(
        recalls.sparkSession, "place", [*lookups.state_codes, ALL_STATES_WILDCARD]
    )
    nationwide_count = F.max(
        F.when(state_key == ALL_STATES_WILDCARD, F.col("named"))
    ).over(Window.partitionBy())
    return (
        fill_missing_groups(counts, state_domain, ["seated", "named"])
        .withColumn("nationwide", nationwide_count)
        .withColumn("reached", F.col("named") + F.col("nationwide"))
        .where(state_key != ALL_STATES_WILDCARD)
        .withColumnRenamed("place", "state")
    )
