"""Tests for main-text extraction from synthetic HTML pages."""

import html
import re

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import sort_rows, generate_text, collect_sorted_rows, table
from wearline.llm import jobs
from wearline.llm.html_blocks import parse_blocks
from wearline.llm.html_text import (
    BAD,
    GOOD,
    NEAR_GOOD,
    SHORT,
    BlockRules,
    classify,
    extract_main_text,
    extract_page_text,
)

FIRST, SECOND, OTHER = (generate_text(seed, 70) for seed in range(3))
MENU_HTML = (
    "<div>"
    + " | ".join(
        f'<a href="/{name}">{name}</a>' for name in ("Home", "News", "Contact")
    )
    + "</div>"
)
SPAM_KEYWORDS = "cheap flights hotels casino bonus loans insurance pills watches replica tickets coupons"


def test_first_pass_classifies_blocks_by_stop_words_length_and_links():
    page = f"<p>{FIRST}</p><p>{FIRST[:120]}</p><p>Too short.</p><p>{SPAM_KEYWORDS}</p><p><a href=x>{FIRST}</a></p>"
    assert [classify(block, BlockRules()) for block in parse_blocks(page)] == [
        GOOD,
        NEAR_GOOD,
        SHORT,
        BAD,
        BAD,
    ]


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            f"{MENU_HTML}<div>{FIRST}</div><div>Short.</div><div>{SECOND}</div>{MENU_HTML}",
            [FIRST, "Short.", SECOND],
        ),
        (
            f"{MENU_HTML}<div>Short.</div>{MENU_HTML}<div>{FIRST}</div><div>All rights reserved</div>",
            [FIRST],
        ),
        (
            f"{MENU_HTML}<h1>Title</h1><div><p>{FIRST}<p>The end.</div><p>Imprint</p>{MENU_HTML}",
            ["Title", FIRST, "The end."],
        ),
        (
            f"<div>{FIRST}</div><div>{SPAM_KEYWORDS}</div><div>{SECOND[:100]}</div>{MENU_HTML}",
            [FIRST],
        ),
        (f"{MENU_HTML}<div>{FIRST[:99]}x</div>{MENU_HTML}", [f"{FIRST[:99]}x"]),
        (MENU_HTML, []),
    ],
    ids=[
        "between good",
        "between bad",
        "edges of the text",
        "stranded teaser",
        "only a note",
        "only links",
    ],
)
def test_ambiguous_blocks_are_classified_by_neighbours_without_semantic_markup(
    page, expected
):
    assert extract_page_text(page) == "\n".join(expected)


def test_falls_back_to_headline_container_without_article_element():
    article_html = f"<div><div><h1>Title</h1></div><div><p>{FIRST}<p>{SPAM_KEYWORDS}<p>{SECOND}</div></div>"
    page = f"<div>{MENU_HTML}{article_html}<div><p>{OTHER}</div></div>"
    assert extract_page_text(page).split("\n") == [
        "Title",
        FIRST,
        SPAM_KEYWORDS,
        SECOND,
    ]


def test_excludes_text_in_boilerplate_elements():
    page = f"""<html><head><title>{OTHER}</title><style>p {{ margin: 0 }}</style></head><body class="has-sidebar">
        <header><p>{OTHER}</p></header><div id="cookieNotice">{OTHER}</div><script>var p = "</p>{OTHER}";</script>
        <main><article class="post tag-social"><header><h1>Title</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{OTHER}</div><p>Short.</p><form><p>{OTHER}</p></form><p hidden>{OTHER}</p>
        <p>{SECOND}<span class="share">Share</span></p><!-- {OTHER} --><footer>{OTHER}</footer></article>
        <section id="comments"><article><p>{OTHER}</p></article></section><div>{OTHER}</div></main>
        <aside>{OTHER}</aside><footer>{OTHER}</footer>"""
    assert extract_page_text(page).split("\n") == ["Title", FIRST, "Short.", SECOND]


def test_decodes_entities_collapses_whitespace_and_ignores_inline_markup():
    page = "<article><P> Caf&eacute;\n\t&amp;&nbsp;<b>b</b>ar &#x1F600; &lt;p&gt;"
    page += "<br>next<br> <br>new<li title='a>b'>1 < 2"
    assert extract_page_text(page) == "Café & bar 😀 <p> next\nnew\n1 < 2"


@given(
    st.lists(
        st.sampled_from(
            "<p>|</p>|<article>|</div>|<![x|<!--|<a href|>|&#|<| w ".split("|")
        )
    )
)
@settings(deadline=None, database=None)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    assert all(
        line and line == " ".join(line.split())
        for line in extract_page_text("".join(fragments)).splitlines()
    )


def test_returns_one_row_per_edge_case_page(spark):
    long_page = "<div>" * 5_000 + "<article>" + f"<p><b>{FIRST}" * 3_000
    rows = [(1, None), (2, ""), (None, "<article>😀"), (4, long_page), (4, long_page)]
    pages = table(spark, rows, "page_id long, html string").withColumns(
        {"text": F.lit(1), "n_chars": F.lit("extra")}
    )
    long_text = "\n".join([FIRST] * 3_000)
    expected = [
        (1, "", 0),
        (2, "", 0),
        (None, "😀", 1),
        *[(4, long_text, len(long_text))] * 2,
    ]
    assert collect_sorted_rows(extract_main_text(pages)) == sort_rows(expected)
    assert extract_main_text(pages.limit(0)).isEmpty()


def test_job_extracts_full_article_from_every_page(spark, medium_data):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "<p>|<h1>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<[^>]*>", "", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = pq.read_table(f"{medium_data}/pages.parquet").to_pylist()
    expected = [
        (page["page_id"], page["url"], text := extract_article(page["html"]), len(text))
        for page in pages
    ]
    assert collect_sorted_rows(jobs.html_extraction(spark, medium_data)) == sort_rows(
        expected
    )
