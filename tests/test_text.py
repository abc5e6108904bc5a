"""Tests for missing-value placeholders, text normalization, cache keys, flags, strict JSON parsing and redaction."""

from pyspark.sql.functions import to_json

from shelfline.functions import flags, redaction, text
from shelfline.functions.json import parse_object
from tests.odd_rows import TEXTS
from tests.support import evaluate


def test_is_missing_ignores_case_and_surrounding_spaces_but_not_tabs(spark):
    missing = dict.fromkeys(
        [None, "", "  ", " N/A ", "n\\a", "N.A", "Not Available", "--", "NaN"], True
    )
    present = dict.fromkeys(
        [
            "\t",
            "nan\n",
            "nxa",
            "---",
            "not  available",
            "unknown brand",
            "0",
            "غير معروف",
        ],
        False,
    )
    assert evaluate(spark, text.is_missing, missing | present) == missing | present


def test_default_if_missing_does_not_trim_present_values(spark):
    expected = {" Rice ": " Rice ", "n/a": "unknown", None: "unknown"}
    assert (
        evaluate(
            spark, lambda value: text.default_if_missing(value, "unknown"), expected
        )
        == expected
    )


def test_normal_form(spark):
    expected = {
        "  Home/Kitchen_&amp;amp;Bath ": "home kitchen & bath",
        "a&amp;amp;amp;b": "a & amp b",
        "Pro+ KID'S": "pro plus kid's",
        "Café": "caf",
        "N/A": "n a",
        "(none)": "none",
        "Not-Available": None,
        "أرز مصري": None,
        None: None,
    }
    assert evaluate(spark, text.normal_form, expected) == expected


def test_unicode_normal_form_preserves_non_ascii_letters(spark):
    expected = {"Café / أرز": "café أرز"}
    assert (
        evaluate(spark, lambda value: text.normal_form(value, unicode=True), expected)
        == expected
    )


def test_name_key_preserves_arabic_and_is_never_null(spark):
    expected = {"أرز-Rice_5, A&amp;B+": "أرز rice_5 a&b plus", "?!": "", None: ""}
    assert evaluate(spark, text.name_key, expected) == expected


def test_has_name_key_is_consistent_with_name_key(spark):
    has_key = evaluate(spark, text.has_name_key, TEXTS)
    assert has_key == {
        title: key != "" for title, key in evaluate(spark, text.name_key, TEXTS).items()
    }


def test_signature_removes_standalone_sizes(spark):
    expected = {
        "rice 5 kg pack of 3": "rice",
        "pack 5 kg 3 rice": "rice",
        "5kgأرز": "أرز",
        "a52 256gb x_5": "a52 256gb x_5",
        "backpack 3": "backpack",
        "500 ml": "500 ml",
        "": "",
    }
    assert evaluate(spark, text.signature, expected) == expected


def test_html_entities_are_unescaped_once(spark):
    expected = {
        "A &amp;amp; B": "A &amp; B",
        "Kid&#39;s &apos;n&#x27;": "Kid's 'n'",
        "caf&eacute; &x;": "café &x;",
    }
    assert evaluate(spark, text.unescape_html, expected) == expected


def test_flag_value_parses_keywords_and_numbers(spark):
    expected = {
        " In Stock ": 1,
        "متوفر": 1,
        "12": 12,
        "-1": -1,
        "1.9": 1,
        "2147483648": 0,
        "in_stock": 0,
        None: 0,
    }
    assert evaluate(spark, flags.flag_value, expected) == expected


def test_parse_object_requires_single_complete_json_object(spark):
    valid_cases = {
        '{"a": "\\u0623", "b": 1}': '{"a":"أ"}',
        ' {"a": ""}\n': '{"a":""}',
        "{}": "{}",
        '{"A": "x"}': "{}",
    }
    invalid_cases = dict.fromkeys(
        [
            None,
            "",
            "[]",
            "[{}]",
            "null",
            '{"a": "x"} y',
            "{}, {}",
            "{'a': 'x'}",
            '{"a": "x"',
        ]
    )
    expected = valid_cases | invalid_cases
    assert (
        evaluate(spark, lambda value: to_json(parse_object(value, ["a"])), expected)
        == expected
    )


def test_secrets_are_masked_before_truncation(spark):
    # Dummy credentials for this test.
    key, token = "gsk_" + "a1" * 10, "b.c_d-" * 4
    expected = {
        f"bad key {key}!": "bad key gsk_***REDACTED***!",
        f"BEARER\t{token}": "BEARER\t***REDACTED***",
        f"{key[:-1]} {key.upper()}": f"{key[:-1]} {key.upper()}",
        "🔥" * 1500: "🔥" * 1500,
        "🔥" * 1490
        + key: "🔥" * 1490
        + "gsk_***RED\n... [truncated — 1508 total chars]",
    }
    assert (
        evaluate(
            spark,
            lambda value: redaction.truncate_text(redaction.mask_secrets(value)),
            expected,
        )
        == expected
    )
    assert {
        message: redaction.redact_message(message) for message in expected
    } == expected
