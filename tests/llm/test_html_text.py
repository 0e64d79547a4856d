"""Test visible text extraction on synthetic HTML pages, many of them deliberately malformed."""

from __future__ import annotations

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from renown.llm import queries
from renown.llm.html_text import extract_text, extract_visible_text
from tests.llm.corpus import make_df
from tests.support import assert_rows_equal, get_executed_plan, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
VISIBLE_TAGS = (
    "a b br button caption dd div dl h1 li ol option p pre svg table tbody td th tr ul"
)
MARKUP = [
    template.format(tag)
    for tag in VISIBLE_TAGS.split()
    for template in ("<{}>", "</{}>", "<{}/>")
]


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<h1>T</h1><p>One\n  <b>two</b>s <p>3<div>x</div>y",
            "T\n\nOne twos\n\n3\n\nx\ny",
        ),
        ("a<br>b<br><br> c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        ("1 < 2 &amp;&nbsp;3 &copy", "1 < 2 &\xa03 ©"),
        (
            "x<pre>\n  a\n\n b</pre><textarea>&lt;<b></textarea>",
            "x\n\n  a\n\n b\n\n<<b>",
        ),
        (
            "<blockquote>a<br>b</blockquote><dl><dt>c<dd>d<dt>e",
            "    a\n    b\n\nc\n    d\ne",
        ),
        (
            "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li>e",
            "* a\n  9. b\n  10. c\n      d\n* e",
        ),
        ("<ol><li>a<li hidden>b<li><p>c<li value=7>d", "1. a\n\n2. c\n\n7. d"),
        ("<style>i{display:block}</style><i>a</i><i>b</i>c<b>d</b>", "a\nb\ncd"),
        ("<style>nav i{display:block;white-space:pre}</style>a<i>b  c</i>", "ab c"),
        ("<select><option>a<optgroup><option>b</select>", "a\nb"),
    ],
)
def test_renders_blocks_and_lists(page, text):
    assert extract_visible_text(page) == text


@pytest.mark.parametrize(
    ("rows", "text"),
    [
        (
            "<caption>Sizes<tr><th>Name<th>n<tr><td>Al<td>100",
            "Sizes\nName  n\nAl    100",
        ),
        (
            "<td colspan=2>a wide one<td>c<tr><td>d<td>e<td>f",
            "a wide one  c\nd  e        f",
        ),
        ("<td rowspan=2>aa<td>b<tr><td>c<tr><td>d", "aa  b\n    c\nd"),
        ("<td>a<br>bbb<td>c<tr><td><td>d", "a    c\nbbb\n     d"),
        (
            "<td>a<td><table><td>b<td>c<tr><td>dd<td>e</table><td>f",
            "a  b   c  f\n   dd  e",
        ),
        ("<td>日本語<td>b<tr><td>cafe\u0301<td>c", "日本語  b\ncafe\u0301    c"),
        ("stray<tr hidden><td>a<tr><td><b>b<td>c</div>d", "stray\nb  cd"),
    ],
)
def test_aligns_table_columns(rows, text):
    assert extract_visible_text(f"<table>{rows}</table>") == text


@pytest.mark.parametrize(
    "page",
    [
        "<head><title>no <b></title><meta charset=x><style>p{}</style>yes",
        "<head><meta><body>yes",
        "<script>x = '</p>no'</script><!-- no --><![odd]><?no?>yes",
        "<template><p>no</template><noscript>no</noscript><iframe><p>no</iframe>yes",
        "<p hidden>no<p>yes",
        "<div style='color: red; DISPLAY : none !important'><div>no</div>no</div>yes",
        "<span style='visibility:hidden'>no<b style='visibility:visible'>yes</b></span>",
        "<p style='display:none;display:block' aria-hidden=true>yes",
        "<details><summary>yes</summary>no</details><dialog>no</dialog>",
        "<svg><defs/><title>no</title><text>yes</text></svg>",
        "<h1 hidden>no</h2>yes</body></html>",
        "yes<!-- no",
        "yes<a href='no",
        "yes<script>no",
    ],
)
def test_excludes_non_rendered_content(page):
    assert extract_visible_text(page) == "yes"


@pytest.mark.parametrize(
    ("sheet", "text"),
    [
        (".a { display: none }", "2 3"),
        ("/* } */ @import 'x'; I, #c { visibility: hidden }", "2"),
        ("b.a, .A, #d, { display: none }", "1 2 3"),
        (".b { display: none } .a { display: inline }", "1 3"),
        (".a { display: inline } .b { display: none }", "3"),
        ("i.a { display: inline } .b { display: none }", "1 3"),
        ("u { display: none }", "1 2 3"),
        ("u { display: none !important; display: inline }", "1 2"),
        ("@media print { .a { display: none } } b { display: none", "1 3"),
        (".shut .a, b:hover { display: none }", "1 2 3"),
        (".b { display: none } .open > .a { display: block }", "1 3"),
        (".b { display: none } nav i { display: block }", "3"),
        ("body { display: none }", "1 2 3"),
    ],
)
def test_applies_css_hiding_rules_conservatively(sheet, text):
    body = "<body><i class='a b'>1</i> <b class=b>2</b> <u id=c style='display:inline'>3</u>"
    assert extract_visible_text(f"<style>{sheet}</style>{body}") == text
    assert extract_visible_text(f"{body}<style>{sheet}</style>") == text
    assert extract_visible_text(f"<style media=print>{sheet}</style>{body}") == "1 2 3"
    assert (
        extract_visible_text(f"<noscript><style>{sheet}</style></noscript>{body}")
        == "1 2 3"
    )


@given(
    st.lists(
        st.sampled_from([*"{};:,.#*> ", "/*", "*/", "@media", "b", "display:block"])
    )
)
def test_preserves_text_with_malformed_css(fragments):
    assert (
        extract_visible_text(f"<style>{''.join(fragments)}</style><b class id>x") == "x"
    )


def test_decodes_arbitrarily_long_numeric_character_references():
    references = f"&#{'0' * 5_000}65;&#{'1' * 5_000};"
    assert (
        extract_visible_text(f"<a href='{references}'>{references}")
        == "A\N{REPLACEMENT CHARACTER}"
    )


@settings(max_examples=400, deadline=None, derandomize=True)
@given(st.lists(st.sampled_from(MARKUP) | st.just("x"), max_size=40))
def test_preserves_visible_text_in_malformed_html(fragments):
    assert extract_visible_text("".join(fragments)).count("x") == fragments.count("x")


@pytest.mark.parametrize(
    "unit",
    ["<div>x", "<ul><li>x", "<b>x</i>", "<table><td>x", "<tr><td rowspan=99999>x"],
)
def test_scales_linearly_with_pathological_nesting(unit):
    start = time.process_time()
    text = extract_visible_text("<table>" + unit * 20_000)
    assert text.count("x") == 20_000 and len(text) < 20_000 * 500
    assert time.process_time() - start < 30


def test_handles_edge_case_rows(spark):
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>a"), (None, "u", "<p>a")]
    texts_df = extract_text(
        make_df(spark, PAGES_SCHEMA, [*rows, (3, "u", "word " * 200_000)])
    )
    expected = [(1, None, ""), (2, "u", ""), (None, "u", "a"), (None, "u", "a")]
    assert_rows_equal(texts_df, [*expected, (3, "u", " ".join(["word"] * 200_000))])
    assert "Exchange" not in get_executed_plan(texts_df)
    assert extract_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_query_preserves_all_body_words(spark, sample_dir):
    texts = {
        row.page_id: row.text for row in queries.page_texts(spark, sample_dir).collect()
    }
    for page in read_table_rows(sample_dir, "pages"):
        body = page["html"].partition("<body>")[2].replace("<li>", "* ")
        expected = html.unescape(re.sub(r"<[^>]*>", " ", body)).split()
        assert texts.pop(page["page_id"]).split() == expected
    assert not texts
