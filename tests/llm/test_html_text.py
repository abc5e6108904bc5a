"""Tests for HTML text extraction against hand-written expected layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfline.llm import queries
from shelfline.llm.html_text import extract_text, render_page
from tests.llm.corpus import sample_rows, with_clashing_columns
from tests.support import data_dir, make_df, collect_sorted_rows

LAYOUTS = {
    "<h1>Title</h1><p>one\n  <b>two</b>three<p>four<br>five": "Title\n\none twothree\n\nfour\nfive",
    "<div>a</div><div> <div>b</div> </div>c<hr>d": "a\nb\nc\n\nd",
    "a &amp; b&nbsp;&lt;c&gt; &#233;&#x20AC; &copy 1 < 2": "a & b <c> é€ © 1 < 2",
    "<p>a</p></p>b</br>c": "a\n\nb\nc",
    "<ul><li>a<li>b<ul><li>c<br>d</ul><li>e</ul>f": "* a\n* b\n  * c\n    d\n* e\n\nf",
    "<ol start=9><li>a<li>b<ol><li>c</ol><li value=20>d<li hidden>x<li>e": "9. a\n10. b\n    1. c\n20. d\n21. e",
    "<dl><dt>term<dd>meaning<dt>other<dd>sense</dl>": "term\n  meaning\nother\n  sense",
    "said<blockquote><p>a<p>b</blockquote>": "said\n\n  a\n\n  b",
    "<pre>\n  if a:\n\n    <b>b</b>  c\n</pre>d   e": "  if a:\n\n    b  c\n\nd e",
    "<table><caption>Prices<tr><th>Item<th>EGP<tr><td>Green tea<td align=right>5</table>": (
        "Prices\nItem       EGP\nGreen tea    5"
    ),
    "<table><td rowspan=2>a<td colspan=2>wide cell<tr><td>b<td>c<tr><td>dd<td>e<td>f": (
        "a   wide cell\n    b  c\ndd  e  f"
    ),
    "<table><tr><td>価格<td>x<tr><td>a<br>bcd<td>y</table>": "価格  x\na     y\nbcd",
    "<table>stray<tr><td><table><td>a<td>b</table><td>c</table><td>d": "stray\na  b  c\n\nd",
    "<head><title>t</title><style>p{}</style><script>x='</p><p>no'</script><body>a<!-- <p>no -->b": "ab",
    "a<p hidden>no<p>b<div style='COLOR:red; Display : None!important'><p>no</div>c": "a\n\nb\n\nc",
    "<div style='visibility:hidden'>no<b style=visibility:visible>a</b><i>no</i></div>": "a",
    "<template><p>no</template><noscript>no</noscript><dialog>no</dialog><input hidden>a": "a",
    "<details><summary>a</summary>no<p>no</details><details open><summary>b</summary>c</details>": "a\nb\nc",
    "<a title='1 > 0' href=/x/>a</a><svg><title>no</title><defs/><text>b</text></svg>c<img alt=no": "abc",
    "<b><p>a</b>b</p><span style='display:block'>c</span><div style='display:inline'>d</div>e": "ab\n\nc\nde",
    "<select><option>a<option>b</select><textarea>c &amp; <b>d</textarea>": "a\nb\nc & <b>d",
}
VISIBLE_TAGS = "a b p div li ul ol table tr td th tbody caption dl dd h1 h2 pre br blockquote select option".split()


@pytest.mark.parametrize(("page", "text"), LAYOUTS.items())
def test_renders_expected_layout(page, text):
    assert render_page(page)[1] == text


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "</"]), st.sampled_from(VISIBLE_TAGS)),
        max_size=40,
    )
)
def test_malformed_html_does_not_drop_or_duplicate_words(tags):
    page = "".join(
        f"{prefix}{tag}> w{index} " for index, (prefix, tag) in enumerate(tags)
    )
    assert sorted(re.findall(r"w\d+", render_page(page)[1])) == sorted(
        re.findall(r"w\d+", page)
    )


@pytest.mark.parametrize(
    ("unit", "words"),
    [
        *(
            (f"{tags}x ", 5000)
            for tags in (
                "<div>",
                "<ul><li>",
                "<blockquote>",
                "<table><td>",
                "<b>",
                "</p>",
            )
        ),
        *(
            (f"x {unclosed_markup}", 1)
            for unclosed_markup in ("<!--", "<a b='", "<script>")
        ),
        ("x &#" + "9" * 5000, 5000),
    ],
    ids=range(10),
)
def test_pathological_html_renders_quickly_without_stack_overflow(unit, words):
    start = time.process_time()
    assert render_page(unit * 5000)[1].count("x") == words
    assert time.process_time() - start < 10


def test_preserves_all_visible_words_in_sample_pages(spark):
    texts = dict(
        collect_sorted_rows(
            queries.page_texts(spark, data_dir("sf0.01")).select("page_id", "text")
        )
    )
    for page_id, page in sample_rows("pages", "page_id", "html"):
        body = re.sub(
            r"<(script|style|title)>.*?</\1>|<!--.*?-->|</?(a|b)\b[^>]*>",
            "",
            page,
            flags=re.DOTALL,
        )
        assert (
            texts[page_id].split()
            == html.unescape(
                re.sub("<[^>]*>", " ", body.replace("<li>", " * "))
            ).split()
        )


def test_handles_edge_case_pages(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "<title> A\n&amp; B</title>c"),
        (3, "<p>d"),
        (3, "<p>d"),
        (4, "e " * 10**6),
    ]
    pages = with_clashing_columns(make_df(spark, "page_id long, html string", rows))
    rendered_df = extract_text(pages)
    assert rendered_df.columns == [*pages.columns, "title", "text"]
    assert collect_sorted_rows(
        rendered_df.selectExpr("page_id", "title", "length(text)")
    ) == [
        *[
            (1, None, 0),
            (2, None, 0),
            (3, None, 1),
            (3, None, 1),
            (4, None, 2 * 10**6 - 1),
            (None, "A & B", 1),
        ]
    ]
    assert extract_text(pages.limit(0)).isEmpty()
