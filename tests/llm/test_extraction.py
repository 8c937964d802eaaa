"""Tests for main text extraction. The inline HTML pages are synthetic, and some are intentionally malformed."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from clickweir.llm.dom import Page
from clickweir.llm.extraction import (
    composite_density,
    extract_main_text,
    extract_page_text,
)
from clickweir.llm.frames import read_corpus_table
from clickweir.llm.reports import page_texts
from tests.llm.support import generate_text
from tests.support import create_df, get_executed_plan, collect_tuples

PARAGRAPHS = [generate_text(seed, 40) for seed in range(4)]
ARTICLE_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
ARTICLE_TEXT = " ".join(PARAGRAPHS)
NAV_LINKS_HTML = (
    "<ul>" + "".join(f'<li><a href="/{n}">section {n}</a>' for n in range(8)) + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<article><p>{generate_text(seed, 90)}</p></article>" for seed in range(10, 16)
)
HTML_FRAGMENTS = "<p> </p> <div> </div> <a> </a> <li> <td> <nav> <![x <!-- < > &# &#99999999999; x".split()


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAV_LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>Small print.</div>",
        f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Buy now</table>",
        f"<nav>{NAV_LINKS_HTML}</nav><div>{'<br><br>'.join(PARAGRAPHS)}</div><footer>{generate_text(9, 300)}</footer>",
        f'<div id="cookieNotice">{generate_text(9, 60)}</div><main>{ARTICLE_HTML}<div class="comments">{COMMENTS_HTML}</div></main>',
        f'<article>{ARTICLE_HTML}<div class="ad-slot">Buy</div><aside>More</aside><form>Name <input></form></article>',
        f'<div>{ARTICLE_HTML}<p hidden>no</p><p style="DISPLAY: none">no</p><script>"</p>no"</script><!-- no --></div>',
        "<div><div><p>{}<p>{}</div></div>{links}<div><p>{}<p>{}</div>".format(
            *PARAGRAPHS, links=NAV_LINKS_HTML
        ),
        f"<article>{ARTICLE_HTML}<div><h3>More</h3>{NAV_LINKS_HTML}</div></article>",
        f"<div><h1>Site</h1></div>{NAV_LINKS_HTML}<div><div>{ARTICLE_HTML}</div></div>",
        f'<h1><a href="/">Site</a></h1><div>{ARTICLE_HTML}</div>',
    ],
    ids=[
        "unmarked",
        "table",
        "breaks",
        "comments",
        "inside",
        "unseen",
        "two parts",
        "links",
        "site name",
        "logo",
    ],
)
def test_extracts_article_across_layouts(page):
    assert (
        extract_page_text(
            f"<html><head><title>Title</title></head><body>{page}</body></html>"
        )
        == ARTICLE_TEXT
    )


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><article><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div></article>",
        f'<form><div class="with-sidebar"><div><h1>Title</h1>{ARTICLE_HTML}</div><div class="sidebar">x</div></div></form>',
        f'<article class="tag-social"><h1>Title</h1>{ARTICLE_HTML}</article><div id="comments">{COMMENTS_HTML}</div>',
        f"{NAV_LINKS_HTML}<div><h1>Title</h1><div>{ARTICLE_HTML}</div></div><div>Small print.</div>",
        f"<header><h1>Site</h1></header><main><header><h1>Title</h1></header><div>{ARTICLE_HTML}</div></main>",
    ],
)
def test_article_title_and_wrapper_are_not_treated_as_boilerplate(page):
    assert extract_page_text(page) == f"Title {ARTICLE_TEXT}"


def test_preserves_lead_short_sections_and_inline_links():
    lead = "<h1>Title</h1>The le<b>ad</b>."
    last_section = "<section><h2>End</h2><ul><li>See <a>one</a><li>or <a>two</a><li>or <a>three</a></ul></section>"
    page = f"{NAV_LINKS_HTML}<div>{lead}<section>{ARTICLE_HTML}</section>{last_section}</div><div>Small print.</div>"
    assert (
        extract_page_text(page)
        == f"Title The lead. {ARTICLE_TEXT} End See one or two or three"
    )


def test_decodes_entities_normalizes_whitespace_and_separates_blocks():
    page = "<article><h1> A&amp;B </h2><p>un<b>broken</b>\n\t&#x263A;&nbsp;&amp;lt;<br>next<li>item</article>"
    assert extract_page_text(page) == "A&B unbroken ☺ &lt; next item"


def test_composite_density_matches_published_formula():
    page = Page.parse(
        "<div><p>"
        + "x" * 90
        + "</p><a>"
        + "y" * 10
        + "</a></div><a>"
        + "z" * 100
        + "</a>"
    )
    log_base = math.log(100 / 90 * 10 + 110 / 200 * 100 + math.e)
    assert composite_density(page.elements[1], page.body) == pytest.approx(
        100 / 2 * math.log(100 / 10 * 2 / 1, log_base)
    )


def test_preserves_deeply_nested_text():
    assert (
        extract_page_text(
            "<article>" + "<div><span>a " * 20_000 + "<script>b</script>"
        ).split()
        == ["a"] * 20_000
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_normalizes_whitespace_in_malformed_html(fragments):
    text = extract_page_text("".join(fragments))
    assert text == " ".join(text.split())


def test_edge_case_rows(spark):
    long_text = generate_text(1, 700_000)
    rows = [
        (1, None, "old"),
        (2, "", "old"),
        (3, "<nav>menu</nav>", "old"),
        (4, f"<p>{long_text}", "old"),
    ]
    pages = create_df(
        spark,
        "page_id bigint, html string, text string",
        rows + [(None, "bare text", "old")] * 2,
    )
    expected = [(None, "bare text")] * 2 + [(1, ""), (2, ""), (3, ""), (4, long_text)]
    assert collect_tuples(extract_main_text(pages), "page_id", "text") == expected
    assert extract_main_text(pages.limit(0)).collect() == []


def test_replaces_invalid_utf8_and_preserves_remaining_text(spark):
    pages = spark.range(1).select(
        lit("<p>café noir</p>".encode("latin-1")).cast("string").alias("html")
    )
    assert collect_tuples(extract_main_text(pages), "text") == [("caf\ufffd noir",)]


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    def reference_article_text(page):
        markup = re.search("<article>.*</article>", page, re.S)[0]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", markup)).split())

    pages = collect_tuples(read_corpus_table(spark, sample_dir, "pages"))
    texts = page_texts(spark, sample_dir)
    assert collect_tuples(texts) == [
        (page_id, url, reference_article_text(page), len(reference_article_text(page)))
        for page_id, url, page in pages
    ]
    assert "Exchange" not in get_executed_plan(texts)
