"""Main texts of web pages: hand-made pages with known articles, held-out layouts, awkward markup. All pages are made up."""

from __future__ import annotations

import itertools

import pytest

from churnlens.llm import page_text
from churnlens.llm.page_layouts import labelled_pages

PARAGRAPH = "The council met on Monday to discuss the new bridge, which will take three years to build."
PAGES = {
    "semantic": (
        f"""<html><head><title>Bridge - Daily</title><style>p{{}}</style></head><body class="has-sidebar"><header><a href="/">Daily</a></header>
        <nav><a href="/a">News</a> <a href="/b">Sport</a></nav><div class="cookie-notice"><p>We use cookies to improve this site.</p><button>Accept</button></div>
        <main><article><h1>A new bridge</h1><p>{PARAGRAPH}</p><div class="ad">Buy better shoes today.</div><p>Yes.</p><ul><li>Cost: 3&nbsp;million</li></ul></article></main>
        <aside><h3>Most read</h3><a href="/c">Something else</a></aside><footer>&copy; 2024 Daily. All rights reserved.</footer></body></html>""",
        ["A new bridge", PARAGRAPH, "Yes.", "Cost: 3 million"],
    ),
    "classes": (
        f"""<body><div id="header"><div class="logo">Blog</div></div><ul class="menu"><li><a href="/">Home</a><li><a href="/about">About</a></ul>
        <div class="content"><h2>Bridges</h2><p>{PARAGRAPH}<p>{PARAGRAPH[::-1]}</div>
        <div id="comments"><h4>Ann</h4><p>I liked this text, thank you for it. Please write more of them.</p></div>
        <form action="/s"><label>Search</label><input name="q"></form><div id="footer">Imprint</div>""",
        ["Bridges", PARAGRAPH, PARAGRAPH[::-1]],
    ),
}


@pytest.mark.parametrize("name", PAGES)
def test_known_articles(name):
    page, article = PAGES[name]
    assert page_text.main_text(page, page_text.page_model()).split("\n\n") == article


def test_layouts_that_the_model_has_not_seen():
    model, right, total = page_text.page_model(), 0, 0
    for page in labelled_pages(200, seed=2):
        blocks = page_text.leaf_blocks(page.html)
        found = page_text.main_text(page.html, model).split("\n\n")
        total += len(blocks)
        right += sum((b.text in page.main) == (b.text in found) for b in blocks)
    assert right / total > 0.98


def test_likeliest_labels_equal_a_search_over_all():
    scores, main, other = [1.5, -1.0, -0.2, 2.0, -3.0, 0.4], 0.7, 0.3

    def total(labels):
        pairs = [main if a else other for a, b in itertools.pairwise(labels) if a == b]
        return sum(s for s, label in zip(scores, labels) if label) + sum(pairs)

    assert tuple(page_text.most_likely(scores, main, other)) == max(itertools.product((True, False), repeat=6), key=total)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("", []), ("plain", ["plain"]), ("<p>a<p>b<div>c</p>d", ["a", "b", "c", "d"]), ("<p>one<br>two <b>th</b>ree\n</p>", ["one two three"]),
        ("<p>a<!-- <p>b", ["a"]), ("a<script>var t='</p>';</script>b", ["ab"]), ("a<SCRIPT>b", ["a"]), ('<p title="x>y">a', ["a"]), ("1 < 2 &amp; 3", ["1 < 2 & 3"]),
        ("<p>a</p", ["a"]), ("<ul><li>a<li>b</ul>c", ["a", "b", "c"]), ("&lt;p&gt;", ["<p>"]),
    ],
)
def test_blocks(page, blocks):
    assert [b.text for b in page_text.leaf_blocks(page)] == blocks


def test_odd_pages(spark):
    long = "<article>" + "<p>word.</p>" * 20_000
    rows = [(1, None, "u", "mine"), (2, "", None, None), (3, PAGES["semantic"][0], "u", "x"), (3, PAGES["semantic"][0], "u", "x"), (None, "<div>" * 5_000, "u", "x"), (4, long, "u", "x")]
    pages = spark.createDataFrame(rows, "page_id long, html string, url string, main_text string")
    found = sorted(page_text.extract_pages(pages, page_text.page_model()).collect(), key=str)
    assert {(r["page_id"], r["text"].count("\n\n")) for r in found} == {(1, 0), (2, 0), (3, 3), (None, 0), (4, 19_999)} and len(found) == 6
    assert page_text.extract_pages(pages.limit(0), page_text.page_model()).count() == 0
