"""Articles in layouts that pages commonly use. All texts are made up."""

from __future__ import annotations

import pytest

from datatrail.llm import html_text

ARTICLE = ["The town council met on Monday to talk about the new bridge over the river, which has been closed since spring.",
           "Repairs will cost more than planned, the mayor said, but the work should still be done before the first snow falls.",
           "Until then a ferry takes people across every half hour, and cars have to go round by the old mill road."]
P = "".join(f"<p>{line}</p>" for line in ARTICLE)
NAV = '<nav><ul><li><a href="/">Home page</a></li><li><a href="/n">Latest news</a></li><li><a href="/s">Sports</a></li></ul></nav>'
FOOT = '<footer><p>Copyright 2024 River Times</p><a href="/i">Imprint</a></footer>'
REVIEW = '<div class="reviews"><div class="review"><p>Great story, thanks for writing this down for us all.</p></div></div>'
ADVERT = '<div class="advert"><p>Buy two garden chairs today and get the third one free.</p></div>'
LAYOUTS = {
    "article": f"<article>{P}</article>",
    "main": f"<main>{P}</main>{ADVERT}",
    "unnamed div": f"<div>{P}</div>",
    "camel case": f'<div class="articleBody">{P}</div>',
    "post and reviews": f'<div class="post">{P}</div>{REVIEW}',
    "form": f'<form action="/x"><div class="content">{P}</div></form>',
    "bare paragraphs": P,
    "odd name": f'<div class="css-1x9z q7">{P}</div>{ADVERT}',
    "nested divs": f"<div><div><div>{P}</div></div></div>",
    "section": f'<section id="story">{P}</section>{REVIEW}',
    "hidden parts": f'<div class="content">{P}<div hidden><p>Secret draft of the story.</p></div><p style="display: none">Old text.</p></div>',
}


@pytest.fixture(scope="module")
def texts(spark, sf_mid):
    pages = [(name, f"<html><body>{NAV}{body}{FOOT}</body></html>") for name, body in LAYOUTS.items()]
    model = html_text.train_page_model(spark.read.parquet(f"{sf_mid}/pages.parquet"))
    found = html_text.extract_text(spark.createDataFrame(pages, "name string, html string"), model)
    return {r.name: r.text for r in found.select("row.name", "text").collect()}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_the_article_and_nothing_else(texts, layout):
    assert texts[layout].split("\n") == ARTICLE
