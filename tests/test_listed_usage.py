"""Hits, addresses and circles against plain Python. The hand-written rows are made up."""

from __future__ import annotations

import datetime as dt
import json
import random
import re

import pytest

from datatrail.functions.columns import URL_DELIMITER_CLASS
from datatrail.operators import code_search, cycles, history
from datatrail.plans import ingest, search
from datatrail.plans.flow import CatalogFlow
from datatrail.sources.tables import read_table


def plain_usage_as_listed(pages: list, hits: list) -> set:
    listings: dict = {}
    for page in sorted(pages, key=lambda p: p.file_name.encode()):
        try:
            body = json.loads(page.body)
            packages = body["result"]["results"] if body["success"] is True else []
        except (ValueError, KeyError, TypeError):
            continue
        for package in packages:
            for r in package.get("resources") or []:
                if r and r.get("id"):
                    listings.setdefault((page.site, r["id"]), {})[page.fetched_at] = (r.get("package_id"), r.get("format"), r.get("url"))
    found = set()
    by_url: dict = {}
    for key, states in listings.items():
        for url in {s[2] for s in states.values() if s[2]}:
            by_url.setdefault(url, []).append(key)
    for hit in {(h.resource_url, h.repository, h.path, h.fetched_at) for h in hits}:
        for key in by_url.get(hit[0], ()):
            before = [t for t in listings[key] if t <= hit[3]]
            if before and listings[key][max(before)][2] == hit[0]:
                found.add((*key, *hit[1:], *listings[key][max(before)][:2], max(before)))
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_hits_meet_the_listing_of_their_time(spark, sf_mid, folder):
    base = sf_mid.replace("sf0.01", folder)
    try:
        pages, hits = (read_table(spark, base, t).collect() for t in ("portal_recrawls", "search_hits"))
    except Exception:
        pytest.skip(f"no tables in {base}")
    rows = [tuple(r) for r in ingest.usage_as_listed(spark, base).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_usage_as_listed(pages, hits)


def test_listings_end_when_the_next_begins(spark):
    day = [dt.datetime(2024, 1, 1) + dt.timedelta(days=n) for n in range(400)]
    table = spark.createDataFrame(
        [("s", "a", day[0], day[100], "p", "csv", "u1"), ("s", "a", day[100], None, "p", "json", "u2"), ("t", "b", day[350], None, "q", None, "u2"),
         ("t", "c", day[1], None, "q", None, None), ("t", "d", day[1], None, "q", None, "")],
        "site string, resource_id string, valid_from timestamp_ntz, valid_to timestamp_ntz, package_id string, format string, url string")
    hits = [("u1", day[0]), ("u1", day[99]), ("u1", day[100]), ("u2", day[99]), ("u2", day[100]), ("u2", day[360]), (None, day[5]), ("", day[5])]
    hits = spark.createDataFrame([(u, "r", "f", t) for u, t in hits * 2], "resource_url string, repository string, path string, fetched_at timestamp_ntz")
    found = history.usage_as_listed(table, hits).select("resource_id", "fetched_at", "format", "listed_at").collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("a", day[0], "csv", day[0]), ("a", day[99], "csv", day[0]), ("a", day[100], "json", day[100]),
        ("a", day[360], "json", day[100]), ("b", day[360], None, day[350])], key=str)
    assert history.usage_as_listed(table, hits.where("false")).isEmpty()


def plain_extended(files: list, urls: set) -> set:
    found = set()
    for repository, path, content in files:
        for line in content.split("\n"):
            for address in re.findall(f"(?<![^{URL_DELIMITER_CLASS}])(https?://[^{URL_DELIMITER_CLASS}]*)", line, re.ASCII):
                under = [u for u in urls if address.startswith(u) and len(u) < len(address) and (u[-1] == "/" or address[len(u)] in "/?#")]
                if under and address not in urls:
                    found.add((repository, path, address, max(under, key=len)))
    return found


def test_addresses_extend_the_longest_url(spark, sf_small):
    flow = CatalogFlow(spark, sf_small)
    urls = {r.url for r in flow.resource_keys.collect() if re.fullmatch(r"https?://\S*", r.url)}
    files = [(r.repository, r.path, r.content) for r in read_table(spark, sf_small, "code_files").collect()]
    rows = [tuple(r) for r in search.extended_url_references(spark, sf_small).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_extended(files, urls)


def test_addresses_of_every_form(spark):
    urls = ["http://", "https://a.b/x", "https://a.b/x/", "https://a.b/x/é", "https://a.b/x?q", "https://a.b/x?q#", "https://a.b/(y", "https://c"]
    ends = ["", "/", "//", "/1", "/é", "/é/", "/é?z#w", "?q", "?q#", "?q#/", "?q=1", "y", "#", "/é" * 900]
    lines = [f"see https://a.b/x{end}, (http://z{end}) xhttps://a.b/x{end} https://c{end}|https://a.b/(y{end}" for end in ends]
    files = [(i, 1, f"r{i % 3}", f"f{i % 5}", line + "\r\n" + line) for i, line in enumerate(lines)]
    table = spark.createDataFrame(files, "file_id long, repo_id long, repository string, path string, content string")
    known = code_search.searchable_urls(spark.createDataFrame([(u,) for u in [*urls, None, "ftp://a", "https://a b"]], "url string"))
    rows = [tuple(r) for r in code_search.extended_url_references(table, known).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_extended([f[2:] for f in files], set(urls))


def plain_cycles(edges: list) -> set:
    after: dict = {}
    for ecosystem, a, b in edges:
        if a is not None and b is not None:
            after.setdefault((ecosystem, a), set()).add((ecosystem, b))
            after.setdefault((ecosystem, b), set())
    reach = {}
    for node in after:
        seen, todo = {node}, [node]
        while todo:
            new = after[todo.pop()] - seen
            seen |= new
            todo += new
        reach[node] = seen
    groups = {node: {other for other in reach[node] if node in reach[other]} for node in after}
    return {(*node, min(name for _, name in group), len(group)) for node, group in groups.items()}


def test_dependency_cycles(spark, scratch):
    rng = random.Random(3)
    edges = [("npm", f"c{n}", f"c{n + 1}") for n in range(24)] + [("npm", f"r{n}", f"r{(n + 1) % 12}") for n in range(12)]
    edges += [("npm", "c9", "r5"), ("npm", "r5", "c20"), ("pypi", "r5", "r4"), ("pypi", "self", "self"), ("npm", None, "x"), ("npm", "x", None)]
    edges += [("pypi", f"n{rng.randint(0, 30)}", f"n{rng.randint(0, 30)}") for _ in range(36)]
    table = spark.createDataFrame([*edges, *edges[:30]], "ecosystem string, dependent string, dependency string")
    assert sorted(map(tuple, cycles.dependency_cycles(table, scratch).collect())) == sorted(plain_cycles(edges))
    assert cycles.dependency_cycles(table.where("false"), scratch).isEmpty()


def test_cycles_of_the_registry(spark, sf_mid, scratch):
    table = read_table(spark, sf_mid, "registry_dependencies")
    edges = [(r.ecosystem, r.dependent, r.dependency) for r in table.collect()]
    assert sorted(map(tuple, cycles.dependency_cycles(table, scratch).collect())) == sorted(plain_cycles(edges))
