"""URL mentions in code, against a brute-force scan of every line for every
URL."""

from __future__ import annotations

import os
import re

import pytest

from datatrail.operators import code_search
from datatrail.plans import catalog, search
from tests.conftest import data_root

DELIMS = set(" \t\n\x0b\f\r\"'`()[]{}<>,;|")


def brute_force(files, urls):
    found = set()
    for f in files:
        for i, line in enumerate(f["content"].split("\n")):
            if line.endswith("\r"):
                line = line[:-1]
            for u in urls:
                start = 0
                while (k := line.find(u, start)) >= 0:
                    end = k + len(u)
                    if (k == 0 or line[k - 1] in DELIMS) and (end == len(line) or line[end] in DELIMS):
                        found.add((f["file_id"], u, f["repository"], f["path"], i + 1, line))
                        break
                    start = k + 1
    return found


# Made-up source files.
FILES = [
    (1, "r/a", "a.py", 'x = "https://d.example/a.json"\r\nprint(1)'),
    (2, "r/a", "b.md", "see https://d.example/a.json/ and https://d.example/a.jsonl"),
    (3, "r/b", "c.js", "f('https://d.example/a.json?x=1');g(`https://d.example/a.json`)"),
    (4, "r/b", "d.txt", "https://d.example/a.json https://d.example/a.json,https://d.example/b(1).csv"),
    (5, "r/c", "e.txt", "xhttps://d.example/a.json <https://d.example/b(1).csv>"),
    (6, "r/c", "f.txt", "HTTPS://D.EXAMPLE/A.JSON|http://d.example/a.json|"),
    (7, "r/d", "g.txt", "no urls here\n\n"),
    (8, "r/d", "h.txt", "[https://d.example/b(1).csv](https://d.example/b)"),
]
URLS = ["https://d.example/a.json", "http://d.example/a.json", "https://d.example/b(1).csv",
        "https://d.example/b", "https://d.example/a b.json", "ftp://d.example/a.json",
        "https://d.example/c.json\n"]


def test_made_up_lines(spark):
    files = spark.createDataFrame(FILES, "file_id bigint, repository string, path string, content string")
    urls = code_search.searchable_urls(spark.createDataFrame([(u,) for u in URLS], "url string"))
    assert {r["resource_url"] for r in urls.collect()} == {
        "https://d.example/a.json", "http://d.example/a.json", "https://d.example/b(1).csv",
        "https://d.example/b"}
    got = {tuple(r) for r in code_search.url_line_matches(files, urls).collect()}
    searchable = [u for u in URLS if re.match(r"^https?://\S*\Z", u, re.ASCII)]
    assert got == brute_force([dict(zip(("file_id", "repository", "path", "content"), f)) for f in FILES],
                              searchable)
    by_file = {(g[0], g[1]) for g in got}
    assert (1, "https://d.example/a.json") in by_file          # CRLF line
    assert (2, "https://d.example/a.json") not in by_file      # only suffixed forms
    assert (3, "https://d.example/a.json") in by_file          # backtick-quoted
    assert (5, "https://d.example/b(1).csv") in by_file        # URL holding delimiters
    assert (8, "https://d.example/b") in by_file


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_brute_force_on_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    clean = catalog.dedup_resources(spark, base).select("url").distinct().collect()
    urls = {r["url"] for r in clean if r["url"] and re.match(r"^https?://\S*\Z", r["url"], re.ASCII)}
    files = spark.read.parquet(f"{base}/code_files.parquet").collect()
    got = {tuple(r) for r in search.url_line_matches(spark, base).collect()}
    assert got == brute_force(files, urls)
    hits = {tuple(r) for r in search.url_search_all(spark, base).collect()}
    assert hits == {(g[1], g[2], g[3]) for g in got}


def test_json_subset_and_stored_job(spark):
    base = os.path.join(data_root(), "sf0.01")
    every = {tuple(r) for r in search.url_search_all(spark, base).collect()}
    json_urls = {r["url"] for r in catalog.json_resources(spark, base).select("url").collect()}
    assert {tuple(r) for r in search.url_search_json(spark, base).collect()} == {
        h for h in every if h[0] in json_urls}
    assert {tuple(r) for r in search.code_search_job(spark, base).collect()} == every


def test_long_line_and_repeated_files(spark):
    # A made-up minified file: one line with thousands of URLs, listed twice.
    named = [f"https://d.example/{i}.json" for i in range(3000)]
    row = (None, "r/a", "min.js", ",".join(named))
    files = spark.createDataFrame([row, row], "file_id bigint, repository string, path string, content string")
    urls = code_search.searchable_urls(spark.createDataFrame([(u,) for u in [*named[:5], "https://d.example/x"]], "url string"))
    found = code_search.url_line_matches(files, urls)
    assert sorted(r["resource_url"] for r in found.select("resource_url").collect()) == sorted(2 * named[:5])
