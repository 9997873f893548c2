"""Main text of web pages, by boosted trees over DOM elements.

Each block element is described by its tag, the words of its class, id and role, those of
its ancestors, how dense text and links are in its subtree, its depth, and how it compares
with its siblings. Gradient-boosted trees give the odds that it belongs to the article.
Decoding is hierarchical: an element can only be kept if its parent is, and the kept part
of the tree is the one with the highest total log-odds, so an article inside a dropped
element, or a menu that one good-looking entry saves, cannot come out.

No page comes with labels, so the trees learn from layouts composed here: text of a bounded
sample of the corpus's pages is set into common page structures, whose parts are known.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.llm.boosted_trees import BINS, BoostedTrees, fit_boosted_trees
from datatrail.llm.html_dom import NOT_SHOWN, read_page

TAGS = ("article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table tr td th blockquote pre figure figcaption "
        "nav header footer aside form dialog menu body").split()
#: Names under which pages set their article, and their other parts.
ARTICLE_NAMES = "content main article post entry story body text article-body post-content entry-content story-text".split()
WRAPPER_NAMES = "page wrapper container layout row site outer".split()
OTHER_PARTS = {  # name: what it holds
    "nav menu navbar breadcrumb breadcrumbs toc tags pagination": "links",
    "header masthead topbar banner logo": "short",
    "footer copyright legal colophon site-footer": "short",
    "sidebar aside related widget recommended popular more-stories": "mixed",
    "ad ads advert advertisement sponsored promo promotion": "text",
    "cookie notice consent alert gdpr popup modal cookie-banner": "text",
    "comments comment comment-list discussion replies responses reviews review": "text",
    "newsletter subscribe login search signup share social": "form",
}
OTHER_TAGS = {"links": ["nav", "nav", "nav", "ul", "div", "menu"], "short": ["header", "footer", "footer", "div"], "mixed": ["aside", "div", "section"],
              "text": ["div", "section", "aside"], "form": ["form", "div"]}
FILLER = "The page had no text of its own, so this sentence stands in for a paragraph."
_NAME = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def compose_page(lines: list[str], rng: np.random.Generator) -> str:
    """A page with ``lines`` in the parts of a common layout. Its elements carry
    x-main="1" or "0", which holds for what is inside them, too."""
    def pick(options):
        return options[rng.integers(len(options))]

    def line() -> str:
        text = pick(lines)
        if rng.random() < 0.5:
            text = " ".join(text.split()[:rng.integers(1, 25)])
        return text.replace("&", "&amp;").replace("<", "&lt;")

    def links() -> str:
        anchors = [f'<a href="#">{" ".join(line().split()[:rng.integers(1, 5)])}</a>' for _ in range(rng.integers(1, 9))]
        return " ".join(anchors) if rng.random() < 0.4 else "<ul><li>" + "</li><li>".join(anchors) + "</li></ul>"

    def paragraphs(most: int) -> str:
        return "".join(f"<p>{line()}</p>" for _ in range(rng.integers(1, most + 1)))

    def other() -> str:
        names = pick(list(OTHER_PARTS))
        kind = OTHER_PARTS[names]
        inside = {"links": links, "short": lambda: line()[:80] if rng.random() < 0.5 else f"<p>{line()[:80]}</p>" + links(),
                  "mixed": lambda: f"<h3>{line()[:40]}</h3>" + (links() if rng.random() < 0.5 else paragraphs(3)),
                  "text": lambda: line() if rng.random() < 0.4 else paragraphs(5),
                  "form": lambda: f"<p>{line()[:60]}</p><input type=text><label>{line()[:20]}</label>"}[kind]()
        tag = pick(OTHER_TAGS[kind])
        bare = tag in ("nav", "header", "footer", "aside", "form", "menu") and rng.random() < 0.5
        name = "" if bare else f' {pick(["class", "id"])}="{pick(names.split())}"'
        return f'<{tag}{name} x-main="0">{inside}</{tag}>'

    body = [f"<h1>{line()[:60]}</h1>"] if rng.random() < 0.8 else []
    for _ in range(int(rng.integers(1, 12))):
        text = line()
        body.append(pick([f"<p>{text}</p>"] * 8 + [f"<h2>{text[:50]}</h2>", f"<ul><li>{text}</li><li>{line()}</li></ul>",
                                                   f"<blockquote>{text}</blockquote>", f"<div>{text}</div>", f"<p>{text}",
                                                   f"<table><tr><td>{text[:40]}</td><td>{line()[:40]}</td></tr></table>"]))
        if rng.random() < 0.06:
            body.append(other())
    tag = pick(["article", "article", "main", "div", "div", "section"])
    name = f' class="{pick(ARTICLE_NAMES)}"' if rng.random() < 0.45 else ""  # many pages use no name that says anything
    article = "".join(body)
    if rng.random() < 0.7:
        article = f"<{tag}{name}>{article}</{tag}>"
    parts = [other() for _ in range(rng.integers(0, 4))] + [article] + [other() for _ in range(rng.integers(0, 4))]
    page = "".join(parts)
    for _ in range(rng.integers(0, 3)):
        page = pick([f'<div class="{pick(WRAPPER_NAMES)}">{page}</div>'] * 4 + [f"<div>{page}</div>"] * 3 + [f"<form>{page}</form>"])
    return page if rng.random() < 0.3 else f'<html><body x-main="1">{page}</body></html>'


def name_columns() -> dict[str, int]:
    """The column of each tag and of each word in the names of page parts."""
    names = _NAME.findall(" ".join([*ARTICLE_NAMES, *WRAPPER_NAMES, *OTHER_PARTS]))
    return {name: k for k, name in enumerate(dict.fromkeys([*("<" + t for t in TAGS), *names]))}


def _marks(columns: dict[str, int]) -> tuple[list[int], list[int]]:
    """The columns that speak for an article, and those that speak for another part."""
    article = set(_NAME.findall(" ".join(ARTICLE_NAMES))) | {"<article", "<main"}
    other = set(_NAME.findall(" ".join(OTHER_PARTS))) | {f"<{tag}" for tag in ("nav", "header", "footer", "aside", "menu", "dialog")}
    return [columns[name] for name in sorted(article - other)], [columns[name] for name in sorted(other - article)]


def _level(value: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(1 + value), BINS - 1).astype(np.uint8)


def element_features(pages: list, columns: dict[str, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, parent, depth) of all elements of ``read_page`` results."""
    sizes = [len(elements) for elements, _ in pages]
    base = np.concatenate(([0], np.cumsum(sizes)))
    n = int(base[-1])
    parent = np.array([p for elements, _ in pages for p, _, _ in elements], np.int64) + np.repeat(base[:-1], sizes)
    roots = base[:-1]
    parent[roots] = roots
    depth = np.zeros(n, np.int64)
    own = np.zeros((n, len(columns)), bool)
    i = 0
    for elements, _ in pages:
        for _, tag, names in elements:
            k = columns.get("<" + tag)
            if k is not None:
                own[i, k] = True
            if names:
                for name in _NAME.findall(names):
                    k = columns.get(name.lower())
                    if k is not None:
                        own[i, k] = True
            i += 1
    placed = [(b + element, len(text), linked) for b, (_, blocks) in zip(base, pages) for element, text, linked in blocks]
    at, length, linked = np.array(placed, np.int64).reshape(-1, 3).T
    text, links = np.bincount(at, length, n), np.bincount(at, linked, n)
    above = np.arange(n)
    while (above != parent[above]).any():
        depth += above != parent[above]
        above = parent[above]
    inherited = np.zeros_like(own)
    all_text, all_links, inside = text.copy(), links.copy(), np.ones(n)
    by_depth = [np.flatnonzero(depth == d) for d in range(1, int(depth.max(initial=0)) + 1)]
    for level in by_depth:
        inherited[level] = inherited[parent[level]] | own[parent[level]]
    for level in reversed(by_depth):
        for total in (all_text, all_links, inside):
            np.add.at(total, parent[level], total[level])
    child = np.flatnonzero(parent != np.arange(n))
    siblings = np.bincount(parent[child], minlength=n)[parent]
    # One count for each side: a name is rare, and few trees would meet it by itself.
    article, other = (np.minimum((own | inherited)[:, of].sum(1), BINS - 1).astype(np.uint8) for of in _marks(columns))
    numbers = np.stack([
        article, other,
        _level(text), _level(all_text), _level(4 * all_text / inside), (all_links / np.maximum(all_text, 1) * (BINS - 1)).clip(0, BINS - 1).astype(np.uint8),
        np.minimum(depth, BINS - 1).astype(np.uint8), _level(siblings), _level(all_text[parent] / np.maximum(siblings, 1)),
        (all_text / np.maximum(all_text[parent], 1) * (BINS - 1)).clip(0, BINS - 1).astype(np.uint8),
        (all_text / np.maximum(np.repeat(all_text[roots], sizes), 1) * (BINS - 1)).clip(0, BINS - 1).astype(np.uint8)], 1)
    return np.concatenate([own, inherited, numbers], 1).astype(np.uint8), parent, depth


def decode(log_odds: np.ndarray, parent: np.ndarray, depth: np.ndarray) -> np.ndarray:
    """Which elements to keep: the most likely choice in which every kept element has
    a kept parent. Roots are kept."""
    gain = log_odds.copy()
    levels = [np.flatnonzero(depth == d) for d in range(1, int(depth.max(initial=0)) + 1)]
    for level in reversed(levels):
        np.add.at(gain, parent[level], np.maximum(gain[level], 0))
    kept = np.ones(len(gain), bool)
    for level in levels:
        kept[level] = kept[parent[level]] & (gain[level] > 0)
    return kept


def train_page_model(pages: DataFrame, html_col: str = "html", sample_rows: int = 100, layouts: int = 600) -> BoostedTrees:
    """Fit to ``layouts`` composed pages with text of at most ``sample_rows`` pages."""
    def blocks(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for html in batch.column(0):
                found = [text[:600] for _, text, _ in read_page(html.as_py() or "")[1][:60]]
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.string())], ["line"])

    sample = pages.select(F.col(html_col).cast("string").alias("html")).dropna().orderBy(F.xxhash64("html")).limit(sample_rows)
    lines = sorted({r["line"] for r in sample.mapInArrow(blocks, "line string").collect()}) or [FILLER]
    rng = np.random.default_rng(11)
    read = [read_page(compose_page(lines, rng)) for _ in range(layouts)]
    features, parent, depth = element_features(read, name_columns())
    given = np.array([1 if names.endswith("1") else 0 if names.endswith("0") else -1
                      for elements, _ in read for _, _, names in elements])
    given[parent == np.arange(len(parent))] = 1
    for d in range(1, int(depth.max()) + 1):
        level = np.flatnonzero((depth == d))
        given[level] = np.where((given[level] < 0) | (given[parent[level]] == 0), given[parent[level]], given[level])
    return fit_boosted_trees(features, given)


def extract_text(pages: DataFrame, model: BoostedTrees, html_col: str = "html") -> DataFrame:
    """Every row of ``pages`` as a struct ``row``, with the ``text`` of its article: text
    blocks in page order, one a line, white space in them made one space, character
    references decoded. Empty for a null or empty page."""
    columns = name_columns()

    def extract(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for start in range(0, batch.num_rows, 200):
                rows = batch.slice(start, 200)
                read = [read_page(html.as_py() or "") for html in rows.column(1)]
                features, parent, depth = element_features(read, columns)
                log_odds = model.log_odds(features)
                log_odds[[names == NOT_SHOWN for elements, _ in read for _, _, names in elements]] = -1e6
                kept, at, texts = decode(log_odds, parent, depth), 0, []
                for elements, blocks in read:
                    texts.append("\n".join(text for element, text, _ in blocks if kept[at + element]))
                    at += len(elements)
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(texts, pa.string())], ["row", "text"])

    rows = pages.select(F.struct(*(c for c in pages.columns if c != html_col)).alias("row"), F.col(html_col).cast("string").alias("html"))
    return rows.mapInArrow(extract, f"row {rows.schema['row'].dataType.simpleString()}, text string")
