"""Tests for column expressions against hand-computed expected values."""

import re
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from recallmill.functions import labels, numbers, pages, parsing, text
from recallmill.functions.keywords import KeywordRule, split_alternatives, categorize
from recallmill.functions.literals import is_in
from recallmill.schemas import TEXT, make_schema
from recallmill.sources.starter_lookups import CAUSE_PATTERNS


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each key of ``expected`` to its value."""

    def assert_mapping(expression, expected, data_type="string"):
        input_df = spark.createDataFrame(
            [(value,) for value in expected], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", expression(F.col("value"))).collect())
            == expected
        )

    return assert_mapping


def test_compact_date_parses_only_valid_yyyymmdd(check):
    valid = {
        "20120229": date(2012, 2, 29),
        "02121207": date(212, 12, 7),
        "15821010": date(1582, 10, 10),
    }
    invalid = [
        "20120230",
        "19000229",
        "2012-12-07",
        "2012127",
        "00000101",
        "2012011 ",
        "20120101\n",
    ]
    check(
        parsing.compact_date,
        valid | dict.fromkeys([*invalid, "２０１２０１０１", "", None]),
    )


def test_whole_number_parses_only_up_to_eighteen_digits(check):
    invalid = dict.fromkeys(["9" * 19, "+1", "-1", " 1", "1.0", "1\n", "", None])
    check(parsing.whole_number, {"007": 7, "0": 0, "9" * 18: 10**18 - 1} | invalid)


def test_rounding_matches_python_on_percentages_with_ties(check):
    percentages = {
        count / total * 100
        for total in (16, 400, 2000, 4000)
        for count in range(total + 1)
    }
    expected = {
        value: round(value, 1) for value in {*percentages, -2.25, -0.05, 3652058.75}
    }
    check(numbers.round_to_tenth, expected | {None: None}, "double")


def test_scaled_rounding_rounds_half_to_even_after_scaling(check):
    check(numbers.round_scaled_to_tenth, {0.15: 0.2, 0.25: 0.2, 0.45: 0.4}, "double")


def test_size_bucket_upper_bounds_are_inclusive(check):
    expected = {
        1: "1 (single recall)",
        0: "2–5",
        2: "2–5",
        5: "2–5",
        6: "6–20",
        20: "6–20",
    }
    expected |= {21: "21–100", 100: "21–100", 101: "100+"}
    check(
        lambda size: labels.size_bucket_label(labels.size_bucket_order(size)),
        expected,
        "long",
    )


def test_categorize_uses_first_matching_starter_rule(check):
    rules = [
        KeywordRule(priority, *rule)
        for priority, rule in enumerate(CAUSE_PATTERNS.items())
    ]
    examples = {
        "Undeclared Allergen": [
            "Listeria and allergen risk",
            "It fails to declare soy",
        ],
        "Listeria": ["May be contaminated with LISTERIA"],
        "Salmonella": ["Salmonella found in a sample", "x" * 30_000 + " salmonella"],
        "E. coli": ["E. coli O157:H7 detected", "Possible coliform growth"],
        "Foreign Material": ["Pieces of plastic", "Heavy metals including lead"],
        "Heavy Metal Contamination": [
            "Elevated lead levels",
            "Mold may lead to illness",
        ],
        "Pesticide/Chemical": [
            "Contaminated by a cleaning chemical",
            "contaminant\r chemical",
        ],
        "Temperature Abuse/Spoilage": ["Swollen and leaking cans"],
        "Labeling/Misbranding": ["Mislabeled jars"],
        "Insanitary/Processing": ["Not made under GMP's", "Underprocessed sauce"],
        "Other Pathogen/Contamination": [
            "Norovirus outbreak",
            "contaminant\n chemical",
        ],
        "Other": [
            "Escherichia coli",
            "cGMP lapses",
            "Failed to declare soy",
            "élead",
            "",
            None,
        ],
    }
    expected = {
        reason: cause for cause, reasons in examples.items() for reason in reasons
    }
    check(lambda _: categorize("value", rules, "Other"), expected)


def test_sql_literals_escape_special_characters(check):
    texts = [
        "it's",
        "a\\",
        "\\n",
        "\\'; --",
        "${env:HOME}",
        "two\nlines",
        "\\u0041",
        "🌶",
        "",
    ]
    check(
        lambda _: is_in("value", texts),
        dict.fromkeys(texts, True) | {"A": False, None: None},
    )


def test_split_alternatives_extracts_only_required_literals():
    expected = {
        r"fail(s|ed)?\s+to\s+declare": "declare",
        r"\blead\b": "lead",
        "molds?": "mold",
    }
    assert dict(split_alternatives("|".join(expected))) == expected
    for unsupported_pattern in ("[iu]nsanitary|dirty", "(?i)mold|yeast", r"a\|b"):
        assert split_alternatives(unsupported_pattern) == [(unsupported_pattern, "")]


regex_patterns = st.recursive(
    st.sampled_from(
        ["", "a", "b", "ab", "ba ", ".", r"\s", r"\.", "a?", "ab*", "b+?", r"\ba"]
    ),
    lambda parts: st.one_of(
        st.tuples(parts, parts).map("".join),
        st.tuples(parts, parts).map("|".join),
        st.tuples(parts, st.sampled_from(["", "?", "+"])).map("({0[0]}){0[1]}".format),
    ),
    max_leaves=6,
)


@settings(max_examples=1500, deadline=None, database=None, derandomize=True)
@given(regex_patterns, st.text("ab .", max_size=7))
def test_split_alternatives_is_equivalent_to_original_pattern(pattern, input_text):
    matches = (
        literal in input_text and re.search(part, input_text)
        for part, literal in split_alternatives(pattern)
    )
    assert any(matches) == bool(re.search(pattern, input_text))


def test_result_count_is_null_for_malformed_pages(check):
    # The malformed bodies are synthetic.
    malformed = [
        *(
            '{"results": [{}]',
            '{"results": [{}]} x',
            '{"results": [{}]}}',
            '{"results": []}]',
        ),
        *('{"results": []}, {"results": []}', '[{"results": []}]', "{'results': []}"),
        *(
            '{"results": [], "n": NaN}',
            '{"results": {}}',
            '{"results": "[]"}',
            "{}",
            "",
            None,
        ),
        *(
            '{"results":[{}]}],"x":[1',
            '{"results":[{}]}],"x":[{}',
            '{"results":[{}]},{}]}',
        ),
        '{}],"items":[{"_seal":"0"},{"results":[{}]}',
    ]
    valid = {' {"results": []}\n': 0, '{"meta": 1, "results": [{"a": 1}, null, 2]}': 3}
    valid['{"_seal": [1], "fault": "x", "results": [{}]}'] = 1
    check(pages.result_count, valid | dict.fromkeys(malformed))


def test_element_with_wrong_type_does_not_drop_other_records(check):
    body = '{"results": [{"city": "Caf\\u00e9"}, 7, {"City": "x"}, {"city": ""}]}'
    schema = make_schema(city=TEXT)
    check(
        lambda page: pages.parse_page_results(page, schema)["city"],
        {body: ["Café", None, None, ""]},
    )


def test_firm_key_lowercases_and_strips_punctuation_and_one_legal_suffix(check):
    expected = {
        "ACME, Inc.": "acme",
        "Acme Co Inc": "acme co",
        " Café & Sons": "café sons",
    }
    check(
        text.firm_key,
        expected | {"Inc": "inc", "Zinc": "zinc", "...": None, None: None},
    )


def test_unigrams_and_bigrams_are_distinct(check):
    expected = {
        "Cap, cap 2 é": ["cap", "é", "cap cap", "cap é"],
        "one": ["one"],
        "": [],
        None: [],
    }
    check(lambda value: text.unigrams_and_bigrams(text.tokenize(value)), expected)


def test_loose_form_lowercases_only_ascii(check):
    check(text.loose_form, {" Ca ": "ca", "KS": "Ks", "\tTX": "\ttx"})


def test_neighbour_swaps_are_distinct(check):
    check(text.neighbour_swaps, {"0212": ["2012", "0122", "0221"], "111": ["111"]})
