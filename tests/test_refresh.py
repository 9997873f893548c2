"""The keyed refresh of all portals and runs, against plain Python run by run."""

from __future__ import annotations

import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from datatrail.operators import counts
from datatrail.plans import refresh
from datatrail.sources.tables import read_table


def text(value) -> str | None:
    return value if isinstance(value, str) else None


def plain_refresh(pages: list, hits: list) -> tuple[set, set]:
    """(mapping rows, tag rows) of every site and run."""
    users, runs = defaultdict(set), defaultdict(list)
    for hit in hits:
        users[hit.resource_url].add(hit.repository)
    for page in pages:
        try:
            body = json.loads(page.body)
        except ValueError:
            continue
        result = body.get("result") if isinstance(body, dict) and body.get("success") is True else None
        if isinstance(result, dict) and isinstance(result.get("results"), list):
            runs[page.site, page.run] += result["results"]
    mapping, by_tag = set(), set()
    for run, packages in runs.items():
        best = {}
        for package in packages:
            for r in package.get("resources") or []:
                row = [text((r or {}).get(c)) for c in ("name", "package_id", "url", "format", "id")]
                if row[1] and row[2] and row[4]:
                    key = [(v is not None, (v or "").encode()) for v in row[:4]]
                    best[row[4]] = max(best.get(row[4], (key, row)), (key, row), key=lambda pair: pair[0])
        resources = [row for _, row in best.values()]
        json_ids = {row[1] for row in resources if "json" in (row[3] or "").lower()}
        owners = {(text(p.get("id")), text(p.get("owner_org"))) for p in packages if text(p.get("id")) in json_ids}
        known = {text((p.get("organization") or {}).get("id")) for p in packages} & {owner for _, owner in owners}
        used = set()
        for _, package_id, url, _, resource in resources:
            for dataset, owner in [o for o in owners if o[0] == package_id] or [(None, None)]:
                for repository in users.get(url, ()):
                    mapping.add((*run, resource, repository, dataset, owner if owner in known else None))
                    used.add((dataset, repository))
        tagged = defaultdict(set)
        for package in packages:
            for tag in package.get("tags") or []:
                name = (text((tag or {}).get("name")) or "").strip().lower()
                if name and text(package.get("id")) in {dataset for dataset, _ in owners}:
                    tagged[name].add(package["id"])
        for name, datasets in tagged.items():
            own = {(d, r) for d, r in used if d in datasets}
            by_tag.add((*run, name, len(datasets), len({d for d, _ in own}), len({r for _, r in own})))
    return mapping, by_tag


@pytest.fixture(scope="module")
def tables(spark, sf_mid):
    return read_table(spark, sf_mid, "portal_recrawls"), read_table(spark, sf_mid, "search_hits")


@pytest.fixture(scope="module")
def expected(tables):
    return plain_refresh(*(t.collect() for t in tables))


def test_runs_are_refreshed_as_they_arrive(spark, tables, expected, scratch):
    pages, hits = tables
    early = pages.where("run = 'run1' or page_offset = 0")
    first = refresh.refresh_all(spark, early, hits, scratch)["resource_repository_mappings"]
    assert set(map(tuple, first.collect())) == plain_refresh(early.collect(), hits.collect())[0]
    for _ in range(2):
        found = [tuple(r) for r in refresh.refresh_all(spark, pages, hits, scratch)["resource_repository_mappings"].collect()]
        assert len(found) == len(expected[0]) and set(found) == expected[0]
    snapshots = spark.read.parquet(f"{scratch}/snapshots/datasets").select("site", "snapshot").distinct()
    assert snapshots.groupBy("site").count().where("count != 2").isEmpty()
    bad = refresh.current_rows(spark, scratch, "raw/quarantine")
    good = refresh.current_rows(spark, scratch, "staging/pages").where("_good")
    assert bad.where("reason is null").isEmpty() and bad.count() + good.count() == pages.count()
    tests = refresh.current_rows(spark, scratch, "clean/data_tests")
    assert tests.count() == 6 * pages.select("site", "run").distinct().count()


def test_counts_are_those_of_each_run_alone(spark, tables, scratch):
    final = refresh.refresh_all(spark, *tables, scratch)

    def rows(df):
        return sorted(map(str, df.drop("site", "run").collect()))

    for site, run in final["resources_with_lineage"].select("site", "run").distinct().collect():
        def own(df):
            return df.where((F.col("site") == site) & (F.col("run") == run))

        datasets, organizations = (own(refresh.current_rows(spark, scratch, f"clean/{name}")) for name in ("datasets", "organizations"))
        per_dataset = counts.dataset_resource_counts(counts.resources_per_package(own(final["resources_with_lineage"])), datasets)
        assert rows(own(final["dataset_resource_counts"])) == rows(per_dataset)
        per_owner = counts.resources_per_owner(per_dataset)
        assert rows(own(final["organization_resource_counts"])) == rows(counts.organization_resource_counts(per_owner, organizations))


def test_tags_of_used_datasets(spark, sf_mid, expected):
    found = [tuple(r) for r in refresh.usage_by_tag(spark, sf_mid).collect()]
    assert len(found) == len(expected[1]) and set(found) == expected[1]


def test_no_pages(spark, tables, scratch):
    pages, hits = tables
    assert refresh.refresh_all(spark, pages.where("false"), hits, scratch)["resource_repository_mappings"].isEmpty()
