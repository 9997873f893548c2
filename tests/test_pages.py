"""Landed catalog pages: good-page detection, quarantine reasons, and the
shredders, on made-up pages and against a plain-Python parse of the tables."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from datatrail.schemas import CATALOG_PAGES_SCHEMA
from datatrail.sources import pages as P
from datatrail.sources.tables import read_table
from tests.conftest import data_root

# Made-up catalog content for the tests.
PKG_A = {
    "id": "pa", "name": "alpha", "title": "Alpha", "isopen": True, "num_resources": 2,
    "num_tags": "3", "private": 1, "metadata_modified": "2024-05-21T18:20:51.058852",
    "metadata_created": "not a time", "owner_org": "org1",
    "organization": {"id": "org1", "title": "Org One", "is_organization": True,
                     "created": "2015-01-01T00:00:00"},
    "resources": [
        {"id": "ra1", "package_id": "pa", "url": "https://x.example/a.json", "format": "JSON",
         "size": 10, "position": 0},
        {"id": "ra2", "package_id": "other", "url": "", "format": None, "size": "big",
         "position": 1},
    ],
    "tags": [{"id": "t1", "name": "roads", "display_name": "Roads", "state": "active"}],
    "groups": [{"id": "g1", "name": "transport"}],
    "extras": [{"key": "spatial", "value": ""}, {"key": "geo", "value": "{\"a\": 1}"}],
    "relationships_as_subject": [{"subject": "pa", "object": "pb", "type": "depends_on",
                                  "comment": ""}],
    "relationships_as_object": [],
}
PKG_B = {
    "id": "pb", "name": "beta", "organization": None, "resources": None,
    "relationships_as_object": [{"subject": "pa", "object": "pb", "type": "depends_on",
                                 "comment": ""}],
}


def page(results, success=True):
    return json.dumps({"help": "h", "success": success,
                       "result": {"count": 2, "results": results}})


PAGES = [
    ("good.json", page([PKG_A, PKG_B])),
    ("again.json", page([PKG_B])),
    ("cut.json", page([PKG_A])[:50]),
    ("failed.json", json.dumps({"success": False, "error": {"message": "boom"}})),
    ("malformed.json", json.dumps({"success": True, "result": {"count": 0, "results": "x"}})),
    ("missing.json", json.dumps({"success": True, "result": {}})),
    ("trailing.json", page([PKG_B]) + " extra"),
    ("array.json", json.dumps([1, 2])),
]


@pytest.fixture()
def made_up_pages(spark):
    rows = [(name, "s1", "run1", i * 10, dt.datetime(2024, 7, 1, 0, i), body)
            for i, (name, body) in enumerate(PAGES)]
    return spark.createDataFrame(rows, CATALOG_PAGES_SCHEMA)


def test_quarantine_reasons(made_up_pages):
    got = {r["file_name"]: r["reason"] for r in P.quarantine_bad_pages(made_up_pages).collect()}
    assert got == {"cut.json": "unparsable", "failed.json": "failed", "malformed.json": "malformed",
                   "missing.json": "malformed", "trailing.json": "unparsable",
                   "array.json": "unparsable"}


def test_json_scan_and_datasets(made_up_pages):
    pkgs = P.packages(made_up_pages)
    scan = {(r["file_name"], r["position"]): (r["package_id"], r["package_name"], r["resources"])
            for r in P.catalog_json_scan(pkgs).collect()}
    assert scan == {("good.json", 0): ("pa", "alpha", 2), ("good.json", 1): ("pb", "beta", 0),
                    ("again.json", 0): ("pb", "beta", 0)}
    ds = {r["id"]: r for r in P.shred_datasets(pkgs).collect() if r["id"] == "pa"}
    a = ds["pa"]
    assert a["isopen"] is True and a["num_resources"] == 2
    assert a["num_tags"] is None and a["private"] is None          # wrong kinds read as NULL
    assert a["metadata_modified"] == dt.datetime(2024, 5, 21, 18, 20, 51, 58852)
    assert a["metadata_created"] is None                            # unparsable time
    assert P.shred_datasets(pkgs).count() == 3                      # repeats kept


def test_children(made_up_pages):
    pkgs = P.packages(made_up_pages)
    res = {r["id"]: r for r in P.shred_resources(pkgs).collect()}
    assert set(res) == {"ra1", "ra2"}
    assert res["ra2"]["package_id"] == "other" and res["ra2"]["url"] == ""
    assert res["ra2"]["size"] is None and res["ra1"]["size"] == 10
    orgs = P.shred_organizations(pkgs).collect()
    assert [(o["id"], o["title"], o["is_organization"]) for o in orgs] == [("org1", "Org One", True)]
    assert [tuple(r) for r in P.shred_tags(pkgs).collect()] == [("pa", "t1", "roads", "Roads", "active")]
    assert [tuple(r) for r in P.shred_groups(pkgs).collect()] == [("pa", "g1", "transport", None, None)]
    assert Counter(tuple(r) for r in P.shred_extras(pkgs).collect()) == Counter(
        {("pa", "spatial", ""): 1, ("pa", "geo", '{"a": 1}'): 1})
    assert [tuple(r) for r in P.shred_relationships(pkgs).collect()] == [("pa", "pb", "depends_on", "")]


def _python_pages(base):
    import duckdb
    rows = duckdb.connect().execute(
        f"SELECT file_name, body FROM read_parquet('{base}/catalog_pages.parquet')").fetchall()
    good = []
    for name, body in rows:
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if (isinstance(doc, dict) and doc.get("success") is True and isinstance(doc.get("result"), dict)
                and isinstance(doc["result"].get("results"), list)):
            good.append((name, doc["result"]["results"]))
    return len(rows), good


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables_match_python_parse(spark, folder):
    base = os.path.join(data_root(), folder)
    n_pages, good = _python_pages(base)
    pages = read_table(spark, base, "catalog_pages")
    pkgs = P.packages(pages)
    want_scan = Counter((name, i, p.get("id"), len(p.get("resources") or []))
                        for name, results in good for i, p in enumerate(results))
    got_scan = Counter((r["file_name"], r["position"], r["package_id"], r["resources"])
                       for r in P.catalog_json_scan(pkgs).collect())
    assert got_scan == want_scan
    want_res = Counter((r.get("id"), r.get("url"), r.get("format"))
                       for _, results in good for p in results for r in (p.get("resources") or []))
    got_res = Counter((r["id"], r["url"], r["format"]) for r in P.shred_resources(pkgs).collect())
    assert got_res == want_res
    want_tags = sum(len(p.get("tags") or []) for _, rs in good for p in rs)
    assert P.shred_tags(pkgs).count() == want_tags
    want_rel = {(e.get("subject"), e.get("object"), e.get("type"), e.get("comment"))
                for _, rs in good for p in rs
                for e in (p.get("relationships_as_subject") or []) + (p.get("relationships_as_object") or [])}
    assert {tuple(r) for r in P.shred_relationships(pkgs).collect()} == want_rel
    want_orgs = {p["organization"]["id"] for _, rs in good for p in rs
                 if isinstance(p.get("organization"), dict) and p["organization"].get("id") is not None}
    assert {r["id"] for r in P.shred_organizations(pkgs).collect()} == want_orgs
    assert P.quarantine_bad_pages(pages).count() == n_pages - len(good)


def _typed(value, kind):
    if kind == "string":
        return value if isinstance(value, str) else None
    if kind == "boolean":
        return value if isinstance(value, bool) else None
    if kind == "bigint":
        return value if isinstance(value, int) and not isinstance(value, bool) else None
    if kind == "timestamp_ntz":
        if not isinstance(value, str):
            return None
        try:
            parsed = dt.datetime.fromisoformat(value)
        except ValueError:
            return None
        return parsed if parsed.tzinfo is None else None
    raise ValueError(kind)


def _python_rows(obj, fields):
    return tuple(_typed(obj.get(f.name), f.dataType.simpleString()) for f in fields)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_shredded_rows_match_python_parse(spark, folder):
    from datatrail.schemas import DATASET_SCHEMA, ORGANIZATION_SCHEMA, RESOURCE_SCHEMA
    base = os.path.join(data_root(), folder)
    _, good = _python_pages(base)
    pkgs = P.packages(read_table(spark, base, "catalog_pages"))
    packages = [p for _, results in good for p in results]
    want_ds = Counter(_python_rows(p, DATASET_SCHEMA.fields) for p in packages)
    assert Counter(tuple(r) for r in P.shred_datasets(pkgs).collect()) == want_ds
    want_res = Counter(_python_rows(r, RESOURCE_SCHEMA.fields)
                       for p in packages for r in (p.get("resources") or []))
    assert Counter(tuple(r) for r in P.shred_resources(pkgs).collect()) == want_res
    occurrences = {}
    for p in packages:
        org = p.get("organization")
        if isinstance(org, dict) and org.get("id") is not None:
            occurrences.setdefault(org["id"], set()).add(_python_rows(org, ORGANIZATION_SCHEMA.fields))
    got = {r["id"]: tuple(r) for r in P.shred_organizations(pkgs).collect()}
    assert set(got) == set(occurrences)
    for org_id, rows in occurrences.items():
        assert got[org_id] in rows
