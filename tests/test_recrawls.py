"""Changes between download runs, and how long datasets stay in use.

All pages, resources and hits here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from datatrail.operators import recrawls, usage
from datatrail.sources import pages as P


def day(n: int) -> dt.datetime:
    return dt.datetime(2024, 1, n)


def page(name, run, at, resources, site="s"):
    found = [{"id": i, "package_id": "p", "format": f, "url": u} for i, f, u in resources]
    body = json.dumps({"success": True, "result": {"results": [{"id": "p", "resources": found}]}})
    return name, site, run, 0, day(at), body


def crawls(spark):
    rows = [
        # Run names do not sort by time: "b" is fetched first.
        page("1", "b", 1, [("r1", "CSV", "u1"), ("r2", "csv", "u2"), ("r3", "XML", "u3"), (None, "x", "y"), ("", "x", "y")]),
        page("2", "a", 2, [("r1", " csv ", "u1"), ("r2", "JSON", "u2x")]),
        # Fetched again within the run: the later page counts, and its last element.
        page("4", "c", 4, [("r1", "csv", "wrong"), ("r1", "csv", "u1"), ("r3", "XML", None)]),
        page("3", "c", 3, [("r1", "csv", "older")]),
        page("5", "z", 1, [("r9", None, "u2x")], site="other"),
        ("6", "s", "d", 0, day(9), "not a page"),
    ]
    pages = spark.createDataFrame(rows, "file_name string, site string, run string, page_offset long, "
                                        "fetched_at timestamp_ntz, body string")
    return recrawls.resource_states(P.packages(pages)), recrawls.run_order(P.good_pages(pages))


def test_format_drift(spark):
    got = {tuple(r) for r in recrawls.format_drift(*crawls(spark)).collect()}
    assert got == {
        ("s", "r2", "p", "b", "a", "csv", "JSON", "u2", "u2x", True, True),
        ("s", "r3", "p", "b", "c", "XML", "XML", "u3", None, False, True),
    }


def test_moved_url_references(spark):
    hits = spark.createDataFrame([(u, "repo", "f.py") for u in ("u1", "u2", "u2", "u2x", "u3", "U3")] + [(None, "repo", "g")],
                                 "resource_url string, repository string, path string")
    got = {tuple(r) for r in recrawls.moved_url_references(*crawls(spark), hits).collect()}
    # u2x left this site, but another one still lists it.
    assert got == {("s", "r2", "u2", "repo", "f.py", None, "b"), ("s", "r3", "u3", "repo", "f.py", None, "b")}


def test_repository_dataset_lifetime(spark):
    resources = spark.createDataFrame([("u", "d"), ("u", "d"), ("v", "d"), ("v", "e"), ("w", None)],
                                      "url string, dataset_id string")
    hits = spark.createDataFrame(
        [("u", "r", 9, day(1)), ("u", "r", 9, day(1)), ("v", "r", 4, day(1)), ("v", "r", 2, day(5)), ("u", "r", 3, day(5)),
         ("w", "r", 1, day(1)), ("V", "r", 1, day(1)), (None, "r", 1, day(1))],
        "resource_url string, repository string, batch_id long, fetched_at timestamp_ntz")
    got = {tuple(r) for r in usage.repository_dataset_lifetime(resources, hits).collect()}
    assert got == {("r", "d", 4, 3, day(1), day(5), 4), ("r", "e", 4, 2, day(1), day(5), 2)}
