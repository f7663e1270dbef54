"""Tests for article extraction and boilerplate removal across HTML layouts."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from flagfall.llm import queries
from flagfall.llm.articles import extract_articles, main_text
from tests.compare import column_values, to_rows
from tests.llm.corpus import generate_text, table, add_conflicting_columns

ONE, TWO, THREE, NOISE = (generate_text(seed, 40) for seed in range(4))
LINKS = (
    "<ul>"
    + "".join(
        f'<li><a href="/{n}">Another story, number {n}</a></li>' for n in range(30)
    )
    + "</ul>"
)
ARTICLE = (
    f"<h1>Title</h1><p>{ONE}</p><p>Short.</p><h2>Part</h2><p>{TWO}</p><p>{THREE}</p>"
)
TEXT = f"Title\n{ONE}\nShort.\nPart\n{TWO}\n{THREE}"
NOISE_HTML = f"<p>{NOISE}</p>" * 9

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE}</article></main>"
    f"<aside>{NOISE_HTML}</aside><footer>{NOISE}</footer>",
    "named boxes": f'<div id="siteHeader">Site</div><div class="cookie-notice">{NOISE}</div>'
    f'<div class="post">{ARTICLE}</div><div class="side_bar sidebar">{NOISE_HTML}</div>',
    "nameless boxes": f"<div>{LINKS}</div><div>{ARTICLE}</div><div>Made by us, {LINKS}</div><div>Small print</div>",
    "table cells": f"<table><tr><td>{LINKS}<td>{ARTICLE}<td>Buy now</table>",
    "long comments": f'<article>{ARTICLE}<section id="comments"><article>{NOISE_HTML}</article></section></article>',
    "nameless comments": f"<div><div>{ARTICLE}</div><div>{f'<div><b>Ann</b><p>{NOISE}</p></div>' * 8}</div></div>",
    "named headings": f"<div>{ARTICLE.replace('<h2>', '<h2 class=section-header>')}</div>",
    "title in a header": f"<div class=post><header>{ARTICLE.replace('</h1>', '</h1></header>')}</div>",
    "clutter inside": f'<article>{ARTICLE}<div class="ad">{NOISE}</div><form><p>{NOISE}</p><input></form>{LINKS}'
    f'<p hidden>a</p><p style="DISPLAY: none">b</p><script>var t = "</p><p>c";</script><!-- <p>d</p> --></article>',
    "split by an ad": f'<div><div class="part"><h1>Title</h1><p>{ONE}</p><p>Short.</p></div><div class=ads>Buy</div>'
    f'<div class="part"><div><h2>Part</h2><p>{TWO}</p><p>{THREE}</p></div></div></div>',
    "sections": f"<article><header><h1>Title</h1></header><section><p>{ONE}</p><p>Short.</p></section>"
    f"<section><h2>Part</h2><div><div><p>{TWO}</p><p>{THREE}</p></div></div></section></article>",
    "title beside the body": f"<div><h1>Title</h1><div>{ARTICLE.removeprefix('<h1>Title</h1>')}</div>{LINKS}</div>",
    "misnamed wrappers": f'<form><div class="layout sidebar-left"><main>{ARTICLE}</main>{LINKS}</div></form>',
    "descriptive classes": f'<div class="post tag-cookies has-sidebar">{ARTICLE}</div>',
    "unclosed tags": f"<head><title>Site</title><body><nav>{LINKS}</nav><div><h1>Title</h2><p><b>{ONE}<br><p>Short."
    f"<h2>Part</h2></b></i><p>{TWO}<p>{THREE}",
    "bare text": f"<div><h1>Title</h1>{ONE}<p>Short.</p><h2>Part</h2>{TWO}<hr>{THREE}</div>",
    "very deep": "<div>" * 20_000 + ARTICLE,
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(f"<!DOCTYPE html><html>{LAYOUTS[layout]}</html>") == TEXT


def test_decodes_entities_once_and_normalizes_whitespace():
    page = "<p>\n A&amp;amp;B &lt;i&gt;&nbsp;&#233;&#x20AC;\t un<em>broken</em> <a href=x>link</a><br>end </p>"
    assert main_text(page) == "A&amp;B <i> é€ unbroken link end"


def test_preserves_lists_quotes_tables_and_code():
    table_html = "<table><tr><td>1<td><a href=x>2</a><td>3</table>"
    blocks_html = (
        f"<ol><li>{TWO}<li>{THREE}</ol><blockquote>Said.</blockquote>{table_html}"
    )
    code_html = '<pre>a  =  1 <span class="comment"># one</span></pre>'
    expected = f"Steps:\n{TWO}\n{THREE}\nSaid.\n1\n2\n3\na = 1 # one"
    assert (
        main_text(f"<article><p>Steps:</p>{blocks_html}{code_html}</article>")
        == expected
    )


@pytest.mark.parametrize(
    "page",
    ["", "<html><body></html>", f"<nav>{LINKS}</nav><footer>{NOISE}</footer>", LINKS],
)
def test_page_without_article_returns_empty_text(page):
    assert main_text(page) == ""


def test_selects_first_container_on_tie():
    assert (
        main_text("<article><p>first</p></article><article><p>other</p></article>")
        == "first"
    )


@settings(max_examples=1_000, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from(
            '<|>|</|<!|<![|<?|<!--|-->|/|=|"| |p|h1|li|td|a|div|svg|script|b|&#|;|9'.split(
                "|"
            )
        )
    )
)
def test_handles_malformed_markup(fragments):
    assert all(
        line == " ".join(line.split())
        for line in main_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "damage", ["<a ", "<!--", "</", "<a b='", "<![", "<p><b>", "9"]
)
def test_parses_long_malformed_markup_in_linear_time(damage):
    start_time = time.process_time()
    assert main_text(f"<p>{ONE}</p><p>&#{damage * 60_000}").startswith(ONE)
    assert time.process_time() - start_time < 10


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), *[(None, "plain")] * 2, (3, f"<p>{ONE}</p>" * 5_000)]
    pages = add_conflicting_columns(
        table(spark, rows, "page_id long, html string"), "text"
    )
    extracted = extract_articles(pages)
    assert extracted.columns == pages.columns
    assert column_values(extracted, "text") == [
        "",
        "",
        "plain",
        "plain",
        "\n".join([ONE] * 5_000),
    ]
    assert to_rows(extract_articles(pages.limit(0))) == []


def test_query_extracts_article_element_from_every_sample_page(spark, sample_dir):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", text)).split())
                    for text in blocks
                ),
            )
        )

    pages = to_rows(spark.read.parquet(f"{sample_dir}/pages.parquet"))
    expected = [
        (page_id, url, extract_expected_text(page), len(extract_expected_text(page)))
        for page_id, url, page in pages
    ]
    assert to_rows(queries.page_articles(spark, sample_dir)) == expected
