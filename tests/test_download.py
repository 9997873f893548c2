"""The portal download source over a saved mirror of made-up responses."""

from __future__ import annotations

import json
import os

from datatrail.sources import pages as P
from datatrail.sources.download import download_pages


def test_every_offset_is_fetched_and_failures_are_landed(spark, scratch):
    mirror = os.path.join(scratch, "mirror")
    os.makedirs(mirror)
    # Made-up package-search responses: 5 packages, 2 per page; offset 4 is missing.
    for start in (0, 2):
        body = {"success": True, "result": {"count": 5, "results": [
            {"id": f"p{start + i}", "name": f"pkg{start + i}"} for i in range(2)]}}
        with open(os.path.join(mirror, f"{start}.json"), "w", encoding="utf-8") as fh:
            json.dump(body, fh)
    landed = download_pages(spark, "file://" + mirror + "/{start}.json", "s1", "run1",
                            page_size=2, partitions=2)
    rows = {r["page_offset"]: r for r in landed.collect()}
    assert set(rows) == {0, 2, 4}
    assert rows[0]["file_name"] == "s1/run1/package_search_000000000_0.json"
    assert json.loads(rows[4]["body"])["success"] is False
    scan = {r["package_id"] for r in P.catalog_json_scan(P.packages(landed)).collect()}
    assert scan == {"p0", "p1", "p2", "p3"}
    assert [r["reason"] for r in P.quarantine_bad_pages(landed).collect()] == ["failed"]
