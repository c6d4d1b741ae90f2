"""Main text of pages whose markup hides the article or lacks closing tags; all pages are made up."""

from __future__ import annotations

import time

import pytest

from cartwheel.llm.pages import Page, extract_pages

PROSE = "<h1>Title</h1><p>" + "A sentence of the article. " * 20 + "</p><p>The end.</p>"
TEXT = "Title\n" + ("A sentence of the article. " * 20).strip() + "\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<form action='/page.aspx'><div class='body'>{PROSE}<input name='q'><select><option>One</select></div></form>",
        f"<div id='header'>Our site</div><div class='content'>{PROSE}</div><div class='copyright'>Us, 2020</div>",
        f"<div class='site-header'><b>Our site</b></div><article><div class='post-header'></div>{PROSE}</article>",
        f"<div class='post'>{PROSE}</div><div id='respond'>Leave a reply</div><ol class='commentlist'><li>First!<li>Second</ol>",
        f"<article>{PROSE}<form class='search'>Find <input></form></article>",
    ],
)
def test_only_the_article_is_read(spark, page):
    rows = spark.createDataFrame([(1, "http://a.example/1", f"<html><body>{page}</body></html>")], "page_id long, url string, html string")
    assert extract_pages(rows).first()["text"] == TEXT


def test_unclosed_cells_are_neighbours():
    start = time.process_time()
    page = Page("<table>" + "<tr><td>One<td>Two" * 10_000 + "</table><p>After")
    assert len(page.blocks) == 20_001 and max(len(paths) for paths, _, _ in page.blocks) == 3
    assert len(Page("<div>x" * 3_000).blocks) == 3_000
    assert time.process_time() - start < 4
    nested = Page("<ul><li>a<ul><li>b<li>c</ul><li>d</ul>")
    assert [text for _, text, _ in nested.blocks] == ["a", "b", "c", "d"]


def test_no_pages_give_no_texts(spark):
    assert extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
