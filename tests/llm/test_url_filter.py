"""Test URL classification and the Bloom filter cascade against exact set membership. All hosts are fictitious."""

import re
from collections import Counter

import pyarrow as pa
import pytest

from shelfline.llm import queries
from shelfline.llm.bloom_cascade import build_cascade, cascade_contains
from shelfline.llm.url_filter import classify_urls, find_suspect_domains
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import data_dir, make_df, collect_sorted_rows

RULES = "verdict string, host string, path string"

VERDICTS = {
    None: ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://Example.ORG/es/?a=/b#c": (
        "example.org",
        "/es/",
        "example.org/es/",
        "block",
    ),
    "http://a.b.example.org/en/19#x": (
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://myexample.org/es/": ("myexample.org", "/es/", "org/", "allow"),
    "http://É.com/de/x://org/": ("É.com", "/de/x://org/", "com/de/", "block"),
    "http://example.com?x=/de/": ("example.com", "", None, "allow"),
    "http://www.bad.example.com/en/": ("www.bad.example.com", "/en/", None, "block"),
    "http://www.bad.example.com/fr/": (
        "www.bad.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    "http://notbad.example.com/": ("notbad.example.com", "/", None, "allow"),
    "http://me@bad.example.com.:8080/": (
        "me@bad.example.com.:8080",
        "/",
        None,
        "block",
    ),
    "http://tie.example/": ("tie.example", "/", "tie.example/", "block"),
    f"http://{'a.' * 50_000}org/{'b/' * 50_000}": (
        f"{'a.' * 50_000}org",
        f"/{'b/' * 50_000}",
        "org/",
        "allow",
    ),
}


@pytest.mark.parametrize("error_rate", [0.4, 1 / 64])
def test_cascade_is_compact_and_exact_over_key_universe(spark, error_rate):
    universe = spark.range(120_000).selectExpr("'key' || (id % 60000) as key")
    member_keys = spark.range(0, 70_000, 23).selectExpr("'key' || id as key")
    cascade = build_cascade(member_keys, universe, error_rate)
    is_member = cascade_contains(pa.array(f"key{n}" for n in range(60_000)), cascade)
    assert is_member.tolist() == [n % 23 == 0 for n in range(60_000)]
    assert (
        len(cascade) > 2
        and sum(words.nbytes for *_, words in cascade) < 4 * member_keys.count()
    )


@pytest.mark.parametrize("keys_per_cascade", [3, 100])
def test_classify_urls_applies_rules_and_blocklist(spark, keys_per_cascade):
    edge_case_rules = [
        ("allow", "tie.example", "/"),
        ("block", "Tie.Example", "/"),
        ("block", None, "/"),
        ("maybe", "com", "/"),
    ]
    rules = make_df(
        spark, RULES, [*queries.URL_RULES, *queries.URL_RULES, *edge_case_rules]
    )
    blocklist = make_df(spark, "domain string", [("bad.example.com",), (None,), ("",)])
    pages = with_clashing_columns(
        make_df(spark, "url string", zip([*VERDICTS, *VERDICTS]))
    )
    classified_df = classify_urls(pages, rules, blocklist, keys_per_cascade)
    assert classified_df.columns == [
        *pages.columns,
        "host",
        "path",
        "rule",
        "listed_domain",
        "verdict",
    ]
    actual = Counter(
        collect_sorted_rows(
            classified_df.select("url", "host", "path", "rule", "verdict")
        )
    )
    assert actual == {(url, *verdict): 2 for url, verdict in VERDICTS.items()}


def test_classify_urls_handles_empty_inputs(spark):
    pages = make_df(spark, "url string", [("http://example.com/de/",)])
    rules = make_df(spark, RULES, queries.URL_RULES)
    assert classify_urls(pages.limit(0), rules, find_suspect_domains(pages)).isEmpty()
    assert collect_sorted_rows(
        classify_urls(pages, rules.limit(0), find_suspect_domains(pages)).select(
            "verdict"
        )
    ) == [("allow",)]


def test_suspect_domains_require_whole_word_match(spark):
    urls = [
        "http://m.casino-win.example.com/",
        "http://ADS2.example/",
        "http://roads.example/casino",
        None,
    ]
    domains = find_suspect_domains(make_df(spark, "url string", zip(urls)))
    assert collect_sorted_rows(domains) == [
        ("ads2.example",),
        ("casino-win.example.com",),
    ]


def test_sample_page_verdicts_match_brute_force_reference(spark):
    expected = []
    for page_id, url in sample_rows("pages", "page_id", "url", scale="sf0.1"):
        host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
        matching_rules = [
            (h + p, v)
            for v, h, p in queries.URL_RULES
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        fallback = None, "block" if "-" in host else "allow"
        expected.append(
            (
                page_id,
                host,
                path,
                *max(matching_rules, key=lambda rule: len(rule[0]), default=fallback),
            )
        )
    assert collect_sorted_rows(
        queries.url_verdicts(spark, data_dir("sf0.1")).drop("listed_domain")
    ) == sorted(expected)
