"""Loads into one place, run after run, and what is kept of each. All rows are made up."""

from __future__ import annotations

import json

from datatrail.operators import graph, upsert
from datatrail.plans import ingest, search
from datatrail.sources import storage


def page(site: str, run: str, day: int, *packages: dict) -> tuple:
    body = json.dumps({"success": True, "result": {"results": list(packages)}})
    return f"{site}-{run}-{day}", site, run, 0, f"2024-01-{day:02} 00:00:00", body


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), "file_name string, site string, run string, page_offset long, "
                                             "fetched_at string, body string").selectExpr(
        "file_name", "site", "run", "page_offset", "cast(fetched_at as timestamp_ntz) as fetched_at", "body")


def test_side_tables_stay_distinct_over_loads(spark, scratch):
    def package(title):
        return {"id": "d1", "organization": {"id": "o1", "title": title},
                "relationships_as_subject": [{"subject": "d1", "object": "d2", "type": "links_to"}]}

    assert ingest.load_pages(spark, pages(spark, page("s", "a", 1, package("Old"))), scratch)
    assert ingest.load_pages(spark, pages(spark, page("s", "b", 2, package("New"))), scratch)
    assert [(r["id"], r["title"]) for r in ingest.raw_organizations(spark, scratch).collect()] == [("o1", "New")]
    assert ingest.raw_relationships(spark, scratch).count() == 1
    assert ingest.raw_datasets(spark, scratch).count() == 2


def test_runs_are_compared_with_the_one_before(spark):
    runs = spark.createDataFrame([("s", "x", 1), ("s", "y", 2), ("s", "z", 3), ("s", "empty", 4), ("t", "x", 1)],
                                 "site string, run string, run_at int")
    seen = [("s", "x", "kept", 1), ("s", "y", "kept", 1), ("s", "z", "kept", 2), ("s", "x", "back", None),
            ("s", "z", "back", None), ("s", "y", "late", None), ("s", "z", "late", None), ("s", "z", None, 1),
            ("s", "y", "late", None), ("t", "x", "kept", 5)]
    rows = spark.createDataFrame(seen, "site string, run string, id string, metadata_modified int")
    got = sorted(tuple(r) for r in upsert.run_changes(rows, runs).collect())
    assert got == sorted([
        ("s", "y", "back", "removed"), ("s", "y", "late", "added"), ("s", "z", "back", "added"),
        ("s", "z", "kept", "modified"), ("s", "empty", "kept", "removed"), ("s", "empty", "back", "removed"),
        ("s", "empty", "late", "removed")])


def test_search_snapshots_keep_what_was_loaded(spark, scratch):
    schema = ("batch_id long, fetched_at timestamp_ntz, resource_url string, repository string, repo_id long, "
              "path string, line_matches array<struct<line_number: long, line: string>>")
    hits = spark.createDataFrame([
        (1, None, "u", "r", 1, "p", [(1, "a"), (2, "b")]), (1, None, "u", "r", 1, "p", [(1, "a"), (2, "b")]),
        (2, None, "u", "r", 1, "p", None), (3, None, None, "r", 1, "p", [])], schema)
    search.load_search_batches(spark, hits.where("batch_id < 3"), scratch)
    first = search.snapshot_search_tables(spark, scratch)
    search.load_search_batches(spark, hits, scratch)
    second = search.snapshot_search_tables(spark, scratch)
    assert first < second

    def read(label):
        return sorted(tuple(r) for r in search.search_snapshot_summary(spark, scratch, label).collect())

    assert read(first) == [(first, 1, 2, 4), (first, 2, 1, 0)]
    assert read(second) == [(second, 1, 2, 4), (second, 2, 1, 0), (second, 3, 1, 0)]


def test_csv_keeps_line_breaks_quotes_and_nulls(spark, scratch):
    rows = [(1, "two\nlines", "x"), (2, "", None), (3, None, ""), (4, ' "quoted", \\" ', "\r\n"), (5, "a\\", "\t")]
    table = spark.createDataFrame(rows, "id int, a string, b string")
    back = storage.export_table(table, f"{scratch}/csv", "csv")
    assert sorted(tuple(r) for r in back.collect()) == rows


def test_core_numbers(spark):
    # A square with one diagonal, a tail of two nodes and a separate pair.
    edges = [("a", "b"), ("b", "c"), ("c", "d"), ("d", "a"), ("a", "c"), ("c", "a"), ("d", "t"), ("t", "u"), ("y", "z"), ("z", "z")]
    got = {r["node"]: (r["links"], r["core"]) for r in graph.core_numbers(
        spark.createDataFrame(edges, "src string, dst string")).collect()}
    assert got == {"a": (3, 2), "b": (2, 2), "c": (3, 2), "d": (3, 2), "t": (2, 1), "u": (1, 1), "y": (1, 1), "z": (1, 1)}
