"""Tests for HTML main-text extraction. All pages defined here are synthetic."""

import html
import re
from random import Random

import numpy as np
import pytest

from adtally.llm import queries
from adtally.llm.html_text import (
    extract_main_text,
    extract_article_text,
    gaussian_smooth,
    two_means_threshold,
)
from tests.llm.support import load_sample_rows, table, with_conflicting_columns
from tests.support import assert_rows_equal, get_data_dir

SCHEMA = "page_id long, url string, html string"
FIRST_PARAGRAPH = (
    "The river rose overnight and the old bridge was closed. " * 6
).strip()
SECOND_PARAGRAPH = "Nobody was hurt. " * 14 + "End."
ARTICLE_BLOCKS = ["Bridge closed", FIRST_PARAGRAPH, "Short.", SECOND_PARAGRAPH, "Ok."]
ARTICLE_HTML = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p><p>{}</p>".format(*ARTICLE_BLOCKS)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(8)) + "</ul>"
)
BOILERPLATE_HTML = (
    "<p>" + "I read all of this twice and have much to say about it. " * 20 + "</p>"
)

COMMENT_HTML = "<div><b>Ann</b> <i>today</i><p>Thanks, that was well worth the read for me.</p><a href=#>Reply</a></div>"

LAYOUTS = {
    "named by tags": f"<header><h1>Site</h1></header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><aside>{BOILERPLATE_HTML}",
    "named by classes": (
        f'<div id="cookieBanner">{BOILERPLATE_HTML}</div><div class="post">{ARTICLE_HTML}<div class="ad-slot">Buy now</div></div>'
        f'<section id="comments"><h2>Replies</h2><article>{BOILERPLATE_HTML}</article></section>'
    ),
    "without names": (
        f"<div><div>{NAV_LINKS_HTML}</div><div><b>Sale</b> today</div><div>{ARTICLE_HTML}</div>"
        f"<div><h3>More</h3>{NAV_LINKS_HTML}<p>Sign up now.</p></div><div>Made by <i>us</i>, 2024</div></div>"
    ),
    "with meaningless names": (
        f'<div class="x1">{NAV_LINKS_HTML}</div><div class="x2">{ARTICLE_HTML}</div><div class="x3">'
        + '<div class="x4"><b>Ann</b> <i>today</i><p>Thanks, that was well worth the read for me.</p></div>'
        * 6
    ),
    "in a table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Sale<tr><td>Made by us</table>",
    "in a form": f'<form><div class="with-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">Sale</div></div></form>',
    "title apart": "<div><h1>{}</h1><p class=byline>By me<div class=x><p>{}<p>{}<p>{}<p>{}</div>".format(
        *ARTICLE_BLOCKS
    ),
    "header in the article": "<article><header><h1><a href=/>{}</a></h1></header>{}<br>{}<br>{}<p>{}".format(
        *ARTICLE_BLOCKS
    ),
    "blocks as divs": f"<div>{NAV_LINKS_HTML}</div><div>"
    + "".join(f'<div class="para">{text}</div>' for text in ARTICLE_BLOCKS),
    "split by an advert": (
        "<div class=t><h1>{}</h1><p>{}<p>{}</div><aside>Sale</aside><div class=t><p>{}<p>{}".format(
            *ARTICLE_BLOCKS
        )
    ),
    "beside a teaser": f"<div>{ARTICLE_HTML}</div><article><h2>Read next</h2><p>Another story, in brief.</p></article>",
    "beside longer text": f"<div>{BOILERPLATE_HTML * 2}</div><section><article>{ARTICLE_HTML}</article></section>",
    "nameless posts": f"<main><div>{ARTICLE_HTML}</div><div>{COMMENT_HTML * 3}</div></main>",
    "dated posts": f"<article>{ARTICLE_HTML}<ol>"
    + f"<li><p>Ann, <time>today</time>{BOILERPLATE_HTML}" * 2
    + "</ol></article>",
    "posts as inner articles": f"<article>{ARTICLE_HTML}<section><article>{BOILERPLATE_HTML}</article></section></article>",
    "posts under a heading": f"<article>{ARTICLE_HTML}<h2>3 Comments</h2>{BOILERPLATE_HTML}<h2>Leave a reply</h2><p>Sign in.</article>",
    "links under a heading": f"<article>{ARTICLE_HTML}<div><h3>From our archive</h3>{NAV_LINKS_HTML}</div></article>",
    "a row of links": f"<article>{ARTICLE_HTML}<p><a href=/a>Print</a> | <a href=/b>Send</a></p></article>",
    "a wordy nameless sidebar": f"<div>{ARTICLE_HTML}</div><div><h3>About us</h3>{BOILERPLATE_HTML}{NAV_LINKS_HTML}</div>",
    "columns with ids": f"<div id=left>{ARTICLE_HTML}</div><div id=right><h3>About us</h3><p>{FIRST_PARAGRAPH}</div>",
    "the site's name above": f"<div><h1>Site</h1></div><div>{NAV_LINKS_HTML}</div><div>{ARTICLE_HTML}</div>",
    "names of topics": f'<div class="post category-social tag-ads">{ARTICLE_HTML}</div><div id=comments>{BOILERPLATE_HTML * 3}</div>',
    "a wrapper and many posts": f"<div class=sidebar-left><article>{ARTICLE_HTML}</article></div><div id=replies>{BOILERPLATE_HTML}",
    "joined and foreign names": f"<article>{ARTICLE_HTML}<div class=werbung>Kauf</div><ol class=commentlist><li>{BOILERPLATE_HTML}",
    "labels": f"<article>{ARTICLE_HTML}<div aria-hidden=true>x</div><div aria-label=Advertisement>Buy now</div></article>",
    "a marked body": "<article><h1>{}</h1><p>{}<div itemprop=articleBody><p>{}<p>{}<p>{}".format(
        *ARTICLE_BLOCKS
    ),
    "lead and body": "<div><h1>{}</h1><div class=lead>{}</div><p>{}<div class=text><p>{}</div><p>{}".format(
        *ARTICLE_BLOCKS
    ),
    "unseen parts": (
        f'<title>Site</title><style>p {{}}</style><article>{ARTICLE_HTML}<script>x = "</p><p>no"</script><!-- no -->'
        '<div hidden><p>no</p></div><p style="display: none">no<form><p>Your name<button>Send</button></form></article>'
    ),
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        extract_article_text(
            f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == ARTICLE_BLOCKS
    )


MULTIPART_ARTICLES = {
    "sections": (
        f"<div><h1>Title</h1><p>Lead.<section id=a><h2>One</h2><p>{FIRST_PARAGRAPH}<p>{FIRST_PARAGRAPH}</section>"
        f"<section id=social-effects><h2>Two</h2><p>Brief.</section><p>Last.</div><div>{NAV_LINKS_HTML}</div>",
        [
            "Title",
            "Lead.",
            "One",
            FIRST_PARAGRAPH,
            FIRST_PARAGRAPH,
            "Two",
            "Brief.",
            "Last.",
        ],
    ),
    "sections within sections": (
        f"<div class=s1><h2>One</h2><div class=s2><h3>Inner</h3><p>{FIRST_PARAGRAPH}</div></div>"
        "<div class=s1><h2>Two</h2><p>Brief.</div>",
        ["One", "Inner", FIRST_PARAGRAPH, "Two", "Brief."],
    ),
    "a lead": (
        f"<div><h1>Title</h1><div class=lead>Lead.</div><div class=text><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></div>",
        ["Title", "Lead.", FIRST_PARAGRAPH, SECOND_PARAGRAPH],
    ),
    "a lesser title": (
        f'<h1>Site</h1>{NAV_LINKS_HTML}<div class="page has-sidebar"><div><h2>Title</h2><p>{FIRST_PARAGRAPH}</div><p class=sidebar>Sale',
        ["Title", FIRST_PARAGRAPH],
    ),
    "links in prose": (
        f"<div><p>{FIRST_PARAGRAPH}<p>See <a href=/>the full report</a>.<ul><li>First<li><a href=/>Second</a><li>Third</ul>",
        [FIRST_PARAGRAPH, "See the full report.", "First", "Second", "Third"],
    ),
    "links in a table": (
        f"<article><p>{FIRST_PARAGRAPH}<table><tr><td><a href=/>Bridge</a><td>closed since Monday</table>",
        [FIRST_PARAGRAPH, "Bridge", "closed since Monday"],
    ),
    "a listing": (
        f"<article><p>{FIRST_PARAGRAPH}<pre>x = 1 <span class=comment># one</span></pre>",
        [FIRST_PARAGRAPH, "x = 1 # one"],
    ),
    "a section about comments": (
        f"<article><h1>Title</h1><h2>Comments</h2><p>{FIRST_PARAGRAPH}<h2 id=sharing-code>Sharing code</h2><p>{SECOND_PARAGRAPH}",
        ["Title", "Comments", FIRST_PARAGRAPH, "Sharing code", SECOND_PARAGRAPH],
    ),
}


@pytest.mark.parametrize("case", MULTIPART_ARTICLES)
def test_extracts_all_blocks_of_multipart_article(case):
    page, expected_blocks = MULTIPART_ARTICLES[case]
    assert extract_article_text(f"<html><body>{page}").split("\n") == expected_blocks


def test_handles_entities_whitespace_and_inline_markup():
    page = "<article><p> a\n\t&lt;b&gt;&nbsp;&amp;amp; &#233;&#x1F600; "
    page += "un<b>bro</b>ken <span class=share>Tell</span><ul><li>x<li>y"
    assert extract_article_text(page) == "a <b> &amp; é\U0001f600 unbroken\nx\ny"


def test_gaussian_smoothing_and_two_means_threshold():
    smoothed = gaussian_smooth(np.array([0, 0, 0, 9.0, 0, 0, 0]))
    assert smoothed.sum() == pytest.approx(9) and smoothed[2] == smoothed[
        4
    ] == pytest.approx(smoothed[3] * np.exp(-0.5))
    assert two_means_threshold(np.array([0, 50, 3, 1, 40, 0, 45.0])) == 40


def test_malformed_html_does_not_raise():
    fragments = "<p> </p> <div> </div> <li> <td> <a href> </a> <b hidden> <br/> <div/> <nav> <article> </article>".split()
    fragments += "<form> <h1> </h1> <main> <button> </button> <svg> </html> <![x <!-- <? < > &# &#x110000; \x00 a".split()
    fragments += "<h2> </h2> <section> </section> <time> <pre> <ul> <tr>".split()
    fragments += ["<p hidden>", "<span class=ad>", "<p class=ad>", " some more words "]
    rng = Random(1)
    for _ in range(10_000):
        assert "\n\n" not in extract_article_text("".join(rng.choices(fragments, k=25)))


def test_handles_edge_case_rows(spark):
    text_by_page = {
        None: "",
        "": "",
        "plain  words": "plain words",
        f"<nav>{NAV_LINKS_HTML}</nav><footer>Made by us</footer>": "",
    }
    text_by_page["<div>" * 30_000 + "deep"] = "deep"
    text_by_page["<article>" + "<p>long page" * 30_000] = "\n".join(
        ["long page"] * 30_000
    )
    pages_df = table(spark, [(None, None, page) for page in text_by_page] * 2, SCHEMA)
    actual_df = extract_main_text(with_conflicting_columns(pages_df, "text")).select(
        "text", "n_chars"
    )
    assert_rows_equal(
        actual_df, [(text, len(text)) for text in text_by_page.values()] * 2
    )
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []


def test_query_returns_text_blocks_of_each_article_element(spark):
    def extract_expected_text(page):
        blocks = re.split(
            r"</?(?:p|h1|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        decoded = (html.unescape(re.sub("</?b>", "", block)) for block in blocks)
        return "\n".join(" ".join(block.split()) for block in decoded if block.strip())

    expected = [
        (row["page_id"], row["url"], extract_expected_text(row["html"]))
        for row in load_sample_rows("pages", "sf0.01")
    ]
    assert_rows_equal(
        queries.page_texts(spark, get_data_dir("sf0.01")),
        [(*row, len(row[2])) for row in expected],
    )
