"""Landed pages with values of odd shapes lose those values only. The pages are made up."""

from __future__ import annotations

import datetime as dt

import pytest

from datatrail.functions.manifests import json_package_name
from datatrail.sources import download, pages as P

ELEMENTS = ('{"id": "a", "title": 5, "id2": 1, "id2": 2, "metadata_created": "2024-01-02T03:04:05Z",'
            ' "resources": [{"id": "r1", "name": {"x": 1}}, 7, {"id": "r2", "size": "big"}], "tags": [{"name": "t"}]}')


@pytest.fixture(scope="module")
def landed(spark):
    bodies = [f'{{"success": true, "success": true, "result": {{"results": [{ELEMENTS}, 3, {{"id": 7}}]}}}}',
              '{"success": true, "result": {"results": []}} }', '{"success": true, "result": {"results": [',
              '{"success": false}', '{"success": true, "result": {"results": 5}}']
    bodies += ["{'success': true, 'result': {'results': []}}", '{"success": true, "result": {"results": [{"size": NaN}]}}',
               '{"success": true, "result": {"results": []}}, {}', None]
    return spark.createDataFrame([(f"f{i}", "s", "run1", i, dt.datetime(2024, 1, 1), b) for i, b in enumerate(bodies)],
                                 "file_name string, site string, run string, page_offset long, fetched_at timestamp_ntz, body string")


def test_odd_values_cost_no_neighbours(landed):
    pkgs = P.packages(landed)
    scan = P.catalog_json_scan(pkgs).orderBy("position").select("position", "package_id", "resources").collect()
    assert [tuple(r) for r in scan] == [(0, "a", 3), (1, None, 0), (2, None, 0)]
    first = P.shred_datasets(pkgs).where("id = 'a'").first()
    assert first.title is None and first.metadata_created == dt.datetime(2024, 1, 2, 3, 4, 5)
    assert [(r.id, r.name, r.size) for r in P.shred_resources(pkgs).collect()] == [("r1", None, None), (None,) * 3, ("r2", None, None)]


def test_bad_pages_and_reasons(landed):
    assert dict(P.quarantine_bad_pages(landed).select("file_name", "reason").collect()) == {
        "f1": "unparsable", "f2": "unparsable", "f3": "failed", "f4": "malformed",
        "f5": "unparsable", "f6": "unparsable", "f7": "unparsable", "f8": "unparsable"}


def test_manifest_objects(spark):
    rows = spark.createDataFrame([('{"name": "a", "name": "b"}',), ('{"name":"a"} }',), ('{"name": 5}',), ("[]",),
                                  ("{'name': 'a'}",), ('{"name": "a", "size": NaN}',), (None,)], "c string")
    got = [tuple(r[0]) for r in rows.select(json_package_name(rows.c)).collect()]
    assert got[0][0] and got[0][1] in ("a", "b") and got[1:] == [(False, None), (True, None), *[(False, None)] * 4]


def test_download_fails_without_its_first_page(spark, tmp_path):
    with pytest.raises(Exception, match="first page"):
        download.download_pages(spark, f"file://{tmp_path}/missing-{{start}}-{{rows}}.json", "s", "run1").count()
