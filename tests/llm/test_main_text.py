"""Tests for main text extraction. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starhouse.llm import corpus, queries
from starhouse.llm.block_features import extract_block_features
from starhouse.llm.main_text import (
    PRIOR,
    select_content_blocks,
    extract_main_text,
    fit_block_classifier,
)
from starhouse.llm.min_cut import solve_min_cut
from starhouse.llm.page_blocks import Page
from tests.llm.pages import STYLES, PageGenerator
from tests.llm.texts import generate_prose
from tests.support import assert_same_rows

FIRST, SECOND, ASIDE, COMMENT = (
    generate_prose(count, count) for count in (60, 45, 25, 90)
)
BODY = f"<h1>A headline</h1><p>{FIRST}</p><h2>Next</h2><p>Yes.</p><ul><li>one<li>two</ul><p>{SECOND}</p>"
TEXT = f"A headline {FIRST} Next Yes. one two {SECOND}"
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{name}">{name}</a></li>'
        for name in ("Home", "News", "About us")
    )
    + "</ul>"
)
HTML_FRAGMENTS = "<p>,</p>,<div>,</div>,<li>,<td>,<a href=x>,</a>,<article>,<h1>,</h2>,<svg>,<b>,</b>,<,x,&".split(
    ","
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href="/">Site</a></h1><p>A tagline for all.</p></header><nav>{LINKS}</nav><main>
        <article>{BODY}<aside>{ASIDE}</aside><footer>Filed under news.</footer><article><p>{COMMENT}</p></article>
        </article></main><form><label>Your address, please.</label><button>Send</button></form>
        <footer>{ASIDE}</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id="topMenu">{LINKS}</div><div class="cookie-notice">{ASIDE}</div>
        <div class="post">{BODY}<span class="ad">Buy now.</span></div></div>
        <div id="comments"><p>{COMMENT}</p></div>""",
    "bare divs": f"""<div>{LINKS}</div><div>We use cookies. <a href="/ok">Agree</a></div><div><div>{BODY}</div>
        <div><h3>More</h3><p>{ASIDE}</p>{LINKS}</div></div><div><h3>3 replies</h3>
        {f"<div><b>Kim</b><p>{COMMENT}</p></div>" * 3}</div><div>© A site. All rights reserved.</div>""",
    "table": f"<table><tr><td>{LINKS}<td>{BODY}<td><p>{ASIDE}</p><tr><td>© A site</table>",
    "inside a form": f'<form action="/"><div role="navigation">{LINKS}</div><div>{BODY}</div></form>',
    "unclosed menu": f"<nav>{LINKS}<article>{BODY}</article><footer>{ASIDE}</footer>",
    "flat": f"{LINKS}{BODY}{LINKS}",
}


@pytest.fixture(scope="module", params=["prior", "fitted"])
def weights(request, spark, corpus_dir):
    return (
        PRIOR
        if request.param == "prior"
        else fit_block_classifier(corpus.read(spark, corpus_dir, "pages"))
    )


def extract_content_text(source, weights=PRIOR):
    return " ".join(select_content_blocks(Page(source), weights))


@settings(max_examples=300)
@given(
    st.lists(st.integers(-6, 6), min_size=7, max_size=7),
    st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_minimum_cost_labelling(scores, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(score) for score, label in zip(scores, labels) if (score > 0) != label
        )
        return unary_cost + sum(
            weight for a, b, weight in edges if labels[a] != labels[b]
        ), sum(labels)

    assert compute_cost(solve_min_cut(scores, edges)) == min(
        map(compute_cost, product([False, True], repeat=7))
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(weights, layout):
    assert (
        extract_content_text(
            f"<html><head><title>Title</title></head><body>{LAYOUTS[layout]}</body></html>",
            weights,
        )
        == TEXT
    )


@pytest.mark.parametrize(
    ("style", "share"), list(zip(STYLES, (0.99, 0.99, 0.95, 0.95)))
)
def test_classifier_generalises_to_unseen_layouts(weights, style, share):
    pages = [PageGenerator(seed, style).page() for seed in range(200)]
    assert (
        np.mean(
            [extract_content_text(source, weights) == text for source, text in pages]
        )
        >= share
    )


def test_smoothing_keeps_low_scoring_link_between_paragraphs():
    page = Page(
        f'<div><p>{FIRST}</p><p><a href="/source">The source</a></p><p>{SECOND}</p>{LINKS}</div>'
    )
    assert (np.array(extract_block_features(page)[0]) @ PRIOR)[1] < 0
    assert select_content_blocks(page, PRIOR) == [FIRST, "The source", SECOND]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a &amp;lt; b&nbsp;&#233;&#x1F600;\n\t c</p>", "a &lt; b é😀 c"),
        (
            "<p>un<b>bro</b>ken<br>line<p>1 < 2 <!-- <p>no</p> --> ok",
            "unbroken line 1 < 2 ok",
        ),
        (
            "<P title='a>b'>x</P><SCRIPT>if (a<b) w('</p>')</script ><style>p{}</style><p>y",
            "x y",
        ),
        (
            '<p>x<span hidden>no</span> y</p><div style="display: none"><p>no</div><svg><text>no</text></svg>',
            "x y",
        ),
        (
            "<article><header><h1>Title</h1><p>By Kim</p></header><p>Text.</p></article>",
            "Title Text.",
        ),
        ("<p>cut off <a href='", "cut off"),
        ("<p>text<script>never closed <p>no", "text"),
        ("just text", "just text"),
        (f"<p>&#{'9' * 5000};</p>", "\ufffd"),
        (f"<nav>{LINKS}</nav><footer>Only a footer.</footer>", ""),
    ],
    ids=range(10),
)
def test_handles_markup_edge_cases(source, text):
    assert extract_content_text(source) == text


@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_handles_malformed_html(fragments):
    assert "<p>" not in extract_content_text("".join(fragments))


def test_query_extracts_article_from_each_generated_page(spark, corpus_dir):
    def extract_article(source):
        inner_html = re.search(r"<article>(.*)</article>", source, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub(r"<[^>]*>", " ", inner_html)).split())

    pages = corpus.read(spark, corpus_dir, "pages").collect()
    expected = [
        (
            page.page_id,
            page.url,
            extract_article(page.html),
            len(extract_article(page.html)),
        )
        for page in pages
    ]
    assert_same_rows(queries.page_texts(spark, corpus_dir), expected)


def test_handles_edge_case_rows(spark):
    long_html = "<p>Some words.</p>" * 20_000
    nested_html = "<div>Some words. " * 5000
    rows = [
        (1, None),
        (None, ""),
        (3, "<p>twice</p>"),
        (3, "<p>twice</p>"),
        (4, long_html),
        (5, f"<article>{nested_html}"),
    ]
    pages_df = spark.createDataFrame(rows, "page_id long, html string").selectExpr(
        "*", "'old' AS text", "1 AS examples"
    )
    assert_same_rows(
        extract_main_text(pages_df).select("page_id", "text"),
        [(1, ""), (None, ""), (3, "twice"), (3, "twice")]
        + [
            (4, " ".join(["Some words."] * 20_000)),
            (5, " ".join(["Some words."] * 5000)),
        ],
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []
