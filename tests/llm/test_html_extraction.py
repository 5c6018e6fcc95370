"""Tests for article extraction on handwritten pages and held-out layouts."""

import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from duewatch.llm.html_blocks import parse_leaf_blocks
from duewatch.llm.html_extraction import (
    extract_main_text,
    generate_layout_examples,
    train_block_model,
)
from duewatch.llm.page_layouts import labelled_page
from duewatch.llm.queries import read_corpus
from tests.llm.corpora import documents, with_colliding_columns

FIRST_PARAGRAPH = (
    "The river rose by two metres overnight, and the old bridge had to be closed. " * 3
    + "Go."
)
SECOND_PARAGRAPH = "Engineers will look at its pillars as soon as the water has fallen far enough for them."
BODY_HTML = f"<h1>High water</h1><p>{FIRST_PARAGRAPH}<p>Wait.<p>{SECOND_PARAGRAPH}</p>"
ARTICLE_TEXT = f"High water {FIRST_PARAGRAPH} Wait. {SECOND_PARAGRAPH}"
NAV_LINKS_HTML = '<ul><li><a href="/">Home</a><li><a href="/a">About us</a><li><a href="/b">Shop</a></ul>'
READER_COMMENT = (
    "I drove across it only yesterday, and it looked perfectly sound to me. " * 8
)
FRAGMENTS = "< </ > /> <! <![ -- & &# ; a p b li td div head svg = ' x".split()

LAYOUTS = {
    "landmarks": f"""<header><h1>The Daily</h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{BODY_HTML}
        </article><section id="comments"><article><p>{READER_COMMENT}</p></article></section></main>
        <aside><p>{READER_COMMENT}</p></aside><footer><p>All rights reserved.</p></footer>""",
    "classes": f"""<div class="cookie-banner">We use cookies.<button>OK</button></div>
        <div id="topNav">{NAV_LINKS_HTML}</div><div class="page has-sidebar"><div class="post-body">{BODY_HTML}
        </div><div class="sidebar">{READER_COMMENT}</div></div><div class="site-footer">Imprint</div>""",
    "inserts": f"""<article><header><h1>High water</h1></header><p>{FIRST_PARAGRAPH}</p>
        <div class="ad-slot">Buy boots now.</div><p>Wait.</p><form><p>Subscribe today!</p></form>
        <p>{SECOND_PARAGRAPH}</p><div class="comments"><p>{READER_COMMENT}</p></div></article>""",
    "nameless": f"<div>{NAV_LINKS_HTML}</div><div>{BODY_HTML}</div><div>{NAV_LINKS_HTML}</div><div>&copy; 2021 Us</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{BODY_HTML}<tr><td>&copy; 2021 The Daily</table>",
    "headline apart": f"""<div class="x1">{NAV_LINKS_HTML}</div><h1>High water</h1><div id="content">
        {FIRST_PARAGRAPH}<br><br>Wait.<br><br>{SECOND_PARAGRAPH}</div><div class="x2"><p>{READER_COMMENT}</div>""",
    "within a form": f'<form><div class="menu">{NAV_LINKS_HTML}</div><div class="story">{BODY_HTML}</div></form>',
    "nameless comments": f"<div>{BODY_HTML}</div><div><div><p>{READER_COMMENT}</div><div><p>No!</div></div>",
    "misnamed wrapper": f'<nav>{NAV_LINKS_HTML}</nav><div class="sidebar-right"><article>{BODY_HTML}</div>Us',
    "bare": BODY_HTML,
}


@pytest.fixture(scope="module")
def model(spark):
    return train_block_model(generate_layout_examples(spark))


def extract_texts(spark, model, pages):
    pages_df = documents(spark, [(None, page) for page in pages]).toDF(
        "page_id", "html"
    )
    return [
        row.text
        for row in extract_main_text(
            with_colliding_columns(pages_df, "text"), model
        ).collect()
    ]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<b>b</b> <i>c<p>d<br>e", ["ab c", "d e"]),
        ("<div> a\n\tb <p>c</p>d</div>", ["a b", "c", "d"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#x20AC; &bogus; 1 < 2",
            ["<p> &amp; é€ &bogus; 1 < 2"],
        ),
        (
            '<title>t</title><p>a<script>"</p>"</script><!-- <p>x -->b<style>p{}</style>',
            ["ab"],
        ),
        ('<p hidden>x<p>a<span style="display: none">y</span></span></div>', ["a"]),
        ("<![if x]><![odd[ y ]]><p>a</body></html>b", ["ab"]),
    ],
)
def test_parses_visible_text_into_blocks(html, blocks):
    assert [block.text for block in parse_leaf_blocks(html)] == blocks


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_parses_arbitrary_markup(fragments):
    assert all(block.text for block in parse_leaf_blocks("".join(fragments)))


def test_extracts_article_from_each_layout(spark, model):
    actual = dict(zip(LAYOUTS, extract_texts(spark, model, LAYOUTS.values())))
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE_TEXT)


def test_handles_edge_case_pages(spark, model):
    nested_page = "<div>" * 20_000 + f"<article>{BODY_HTML}"
    long_page = "<article>" + "<p>Once more." * 20_000
    pages = [
        None,
        "",
        "",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>Imprint</footer>",
        nested_page,
        long_page,
    ]
    assert extract_texts(spark, model, pages) == [
        *[""] * 4,
        ARTICLE_TEXT,
        " ".join(["Once more."] * 20_000),
    ]


def test_exact_match_rate_on_held_out_layouts(spark, model):
    pages, articles = zip(*map(labelled_page, range(10_000, 10_300)))
    matches = [
        text == " ".join(article)
        for text, article in zip(extract_texts(spark, model, pages), articles)
    ]
    assert sum(matches) / len(matches) > 0.9


def test_extracts_article_element_from_sample_pages(spark, sample_dir, model):
    for row in extract_main_text(
        read_corpus(spark, sample_dir, "pages"), model
    ).collect():
        (article,) = re.findall("<article>(.*)</article>", row.html, re.DOTALL)
        assert row.text == " ".join(unescape(re.sub("<[^>]*>", " ", article)).split())
