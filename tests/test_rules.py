"""Tests that compare priority-ordered taxonomy rules with naive sequential regex matching."""

import re
from itertools import product

import pytest
from hypothesis import assume, given, settings
from hypothesis import strategies as st

from shelfline.cleaning.rules import RuleSet, extract_required_literal
from tests.support import evaluate, make_input_table

ATOMS = [
    "a",
    "b",
    " ",
    "ab",
    ".",
    r"\s",
    r"\.",
    "[ab]",
    "[^a]",
    "[(|]",
    "(a|b)",
    "(?:ab)",
    r"\x61",
]
QUANTIFIERS = ["", "", "", "?", "*", "+", "{0,2}", "*?", "|", r"\b"]
SHORT_TEXTS = [
    "".join(letters) for length in range(6) for letters in product("ab ", repeat=length)
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(ATOMS), st.sampled_from(QUANTIFIERS)).map("".join),
        max_size=4,
    ).map("".join)
)
def test_every_match_contains_the_required_literal(pattern):
    assume(pattern)
    literal = extract_required_literal(pattern)
    assert all(literal in text for text in SHORT_TEXTS if re.search(pattern, text))


@pytest.mark.parametrize(
    ("pattern", "literal"),
    [
        (r"\bpaper\s+towels?\b", "paper"),
        (r"^(?:shop )?toys\b", "toys"),
        ("tea|coffee", ""),
        ("(?i)TEA pot", ""),
    ],
)
def test_extracts_required_literal_from_common_patterns(pattern, literal):
    assert extract_required_literal(pattern) == literal


def test_lowest_priority_value_takes_precedence_regardless_of_match_position(spark):
    patterns = {30: "a", 10: r"\bb+ b\b", 20: "^(?:ab|ba)$", 25: "bb?a{2}"}
    rules = [
        {
            "priority": priority,
            "rule_kind": "category",
            "regex_pattern": pattern,
            "target_value": str(priority),
        }
        for priority, pattern in patterns.items()
    ]
    rule_set = RuleSet(make_input_table(spark, "taxonomy_rules", rules))
    expected = {
        text: next(
            (
                str(priority)
                for priority in sorted(patterns)
                if re.search(patterns[priority], text)
            ),
            None,
        )
        for text in SHORT_TEXTS
    } | {None: None}
    assert (
        evaluate(spark, lambda _: rule_set.first_target("category", "value"), expected)
        == expected
    )
    assert evaluate(
        spark, lambda _: rule_set.first_target("subcategory", "value"), ["a"]
    ) == {"a": None}


def test_applies_last_rule_of_large_rule_set(spark):
    rules_df = spark.range(20_001).selectExpr(
        "id as priority",
        "'category' as rule_kind",
        "'w' || id || 'x' as regex_pattern",
        "string(id) as target_value",
    )
    rule_set = RuleSet(rules_df)
    assert evaluate(
        spark, lambda _: rule_set.first_target("category", "value"), ["w20000x"]
    ) == {"w20000x": "20000"}
