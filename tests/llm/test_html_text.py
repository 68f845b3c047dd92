"""Page layout on small pages written for the test."""

import time

import pytest

from quarry.llm.html_text import extract_text, visible_text

CASES = [
    ("<title>t</title><p>One<p>Two <b>bold</b>&amp;  x", "One\n\nTwo bold& x"),
    ("<ul><li>a<li>b<ul><li>c</ul></ul><ol start=3><li>x</li><li>y</ol>", "- a\n- b\n  - c\n\n3. x\n4. y"),
    ("<table><tr><th>name<th>n<tr><td>long name<td>1</table>after", "name       n\nlong name  1\n\nafter"),
    ("a<script>var x='</p>';</script><style>p{}</style><!-- c --><div hidden>no</div><div style='display: none'>no</div>b", "ab"),
    ("x<br>y<div>z</div>w", "x\ny\nz\nw"),
    ("<pre>a\n  b</pre>", "a\n  b"),
    ("1 < 2 <b", "1 < 2 <b"),
    ("</p></td>text<td>cell", "text\ncell"),
    ("Size <select><option>S<option selected>M &amp; L<option>XL</select> left", "Size M & L left"),
    ("<select><option disabled>Pick<optgroup label=g><option>one</option></optgroup><option>two</select>", "one"),
    ("<select multiple><option>a<option>b</select>", "a\nb"),
    ("<p>Plan: <svg><title>t</title><defs/><rect/><text x=1>North<tspan> wing</tspan></text><text>South</text></svg>end", "Plan: North wing South end"),
    ("", ""), (None, ""),
    ("<div>" * 3000 + "deep", "deep"),
]


@pytest.mark.parametrize("page,text", CASES)
def test_layout(page, text):
    assert visible_text(page) == text


def test_rows_are_kept(spark):
    pages = spark.createDataFrame([(1, "<p>a", "x"), (1, "<p>a", "x"), (None, None, "x"), (2, "word " * 50_000, "x")],
                                  "page_id long, html string, text string").coalesce(2)
    got = sorted((str(r["page_id"]), len(r["text"])) for r in extract_text(pages).collect())
    assert got == [("1", 1), ("1", 1), ("2", 249_999), ("None", 0)]
    assert extract_text(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page,text", [
    ("<head><title>T</title><p>Hello", "Hello"),
    ("<html><head><meta charset=x> <title>T</title>Hello <b>you</b>", "Hello you"),
    ("<head><style>p{}</style></head><body>Hello", "Hello"),
    ("a &#" + "9" * 5000 + "; b &#" + "0" * 5000 + "65;", "a \ufffd b A"),
    ('one <a href="x>two</a> three', "one two three"),
    ("one <b two", "one <b two"),
    ("<table><tr><td colspan=2>ab</td><td>c</td></tr><tr><td>aaaa</td><td>b</td><td>cc</td></tr></table>", "ab       c\naaaa  b  cc"),
])
def test_broken_and_short_pages(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("part", ["<a ", '<a "', "<a 'x\" ", "<!-- ", "<table><tr><td>", "<td>", "<ul><li>", "</p", "&#1", '<a b="> '])
def test_long_broken_pages_take_seconds(part):
    began = time.process_time()
    text = visible_text(part * (1_000_000 // len(part)))
    assert time.process_time() - began < 20 and len(text) < 40_000_000


def test_padding_stays_in_proportion():
    page = "<table><tr><td>" + "x" * 20_000 + "<td>y" + "<tr><td>a<td>b" * 2_000 + "</table>"
    assert len(visible_text(page)) < 12 * len(page)
