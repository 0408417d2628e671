"""Tests for selectors on malformed HTML. All markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from leasemill.functions.markup import ParsedPage, parse_selector
from leasemill.functions.selectors import extract_all, extract_first
from leasemill.operators.extraction import extract_records
from tests.brute_force import Tree
from tests.helpers import evaluate, table

HTML_FRAGMENTS = [
    "<div>",
    "<DIV\tclass='x'>",
    "</div>",
    "<b>",
    "</b>",
    "<i>",
    "</i>",
    "<br>",
    "<!--<b>-->",
    "&amp;",
    "c",
]


@pytest.mark.parametrize(
    ("html", "path", "expected"),
    [
        ("<p>a<br>b<!-- c -->d<b>e</b> </p>", "//p/text()", ["a", "b", "d", " "]),
        ("<p>1 < 2 &lt; 3 &amp;&nbsp;4</p>", "//p/text()", ["1 < 2 < 3 & 4"]),
        ("<p>a</i>b", "//p/text()", ["a", "b"]),
        ("<div><p>a<p><b>b<p>c</div>d", "/div/p/text()", ["a", "c"]),
        ("<ul><li>a<ul><li>b</ul><li>c</ul>", "/ul/li/text()", ["a", "c"]),
        (
            "<table><tr><td>a<td>b<tr><td>c<td>d</table>",
            "//tr/td[2]/text()",
            ["b", "d"],
        ),
        ("<div>a<div>b</div>c</div>", "//div/text()", ["a", "b", "c"]),
        ("<div><div><div><b>a</b></div></div></div>", "//div//b/text()", ["a"]),
        ("<div><i>x</i><b>a</b><i>y</i><b>b</b></div>", "//div/b[2]/text()", ["b"]),
        (
            "<P CLASS=x>a</P><p class='x y'>b</p><p class=X>c</p>",
            "//P[@Class='x']/text()",
            ["a"],
        ),
        ("<script>'</p><p>a</p>'</SCRIPT ><p>b</p>", "//p/text()", ["b"]),
        ("<script>if (a<b) &amp;</script>", "//script/text()", ["if (a<b) &amp;"]),
        ("<p>a<!-- <p>b", "//p/text()", ["a"]),
        ("<!--><p>a", "//p/text()", ["a"]),
        ('<p>a<a href="/cut', "//p/text()", ["a"]),
        ("<div><span/>a</div>", "//div/text()", ["a"]),
        ("<a href=/x/>a</a>", "//a/text()", ["a"]),
        (
            '<a title="a > b" href=" /x " href="/y"><a><a href><a href="">',
            "//a/@href",
            [" /x ", "", ""],
        ),
        (
            '<a href="?a&amp;b&copy=1&region=2&#33;">',
            "//a/@href",
            ["?a&b&copy=1&region=2!"],
        ),
        (None, "//p/text()", []),
        pytest.param(
            f"<p>a&#{'9' * 5_000};b&#x{'F' * 5_000};",
            "//p/text()",
            ["a\ufffdb\ufffd"],
            id="huge entity",
        ),
        pytest.param(
            f"<a href='&#{'9' * 5_000};&#{'0' * 5_000}65;'>",
            "//a/@href",
            ["\ufffdA"],
            id="huge in link",
        ),
    ],
)
def test_selection(html, path, expected):
    assert ParsedPage(html).select(parse_selector(path)) == expected


@settings(deadline=None, database=None, derandomize=True, max_examples=500)
@given(
    st.lists(st.sampled_from(HTML_FRAGMENTS)),
    st.sampled_from(
        [
            "//div/text()",
            "/div/div[2]/b/text()",
            "//div[@class='x']//b[1]/text()",
            "//b/div/@class",
        ]
    ),
)
def test_selection_on_malformed_html_matches_standard_parser(fragments, path):
    html = "".join(fragments)
    assert ParsedPage(html).select(parse_selector(path)) == Tree(html).select(path)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<script>",
        "<b>",
        "<b></i>",
        "<b><p></p>",
        "<a></a>",
    ],
)
@pytest.mark.parametrize(
    "opening", ["", "<a><div>" + "<b>" * 50_000], ids=["flat", "nested"]
)
def test_pathological_html_parses_in_linear_time(opening, piece):
    start_time = time.process_time()
    ParsedPage(opening + piece * 50_000).select(parse_selector("//b//a/text()"))
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize(
    "path",
    [
        "p/text()",
        "//p",
        "//p[last()]/text()",
        "//p[0]/text()",
        "//*/text()",
        "//a/@href/b",
    ],
)
def test_unsupported_selector_is_rejected_before_any_page_is_read(spark, path):
    with pytest.raises(ValueError, match="unsupported selector"):
        extract_records(table(spark, "html string", []), {"field": path})


def test_column_functions(spark):
    pages = ["<p>a<p>b", "", None]
    assert evaluate(spark, extract_all("value", "//p/text()"), pages) == [
        ["a", "b"],
        [],
        [],
    ]
    assert evaluate(spark, extract_first("value", "//p/text()"), pages) == [
        "a",
        None,
        None,
    ]
