"""Manifests, registry joins and per-repository package rows."""

from __future__ import annotations

import datetime as dt

from datatrail.operators import dependencies as D

T0 = dt.datetime(2024, 8, 1)

# Made-up repositories, manifests and registry entries.
HITS = [("u", "r/npm"), ("u", "r/py"), ("u", "r/poetry"), ("u", "r/bad"), ("u", "r/none"),
        ("u", "r/nested"), ("u", "r/nojson")]
FILES = [
    (1, "r/npm", "package.json", '{"name": "left-pad", "version": "1.0.0"}'),
    (2, "r/py", "pyproject.toml", '[project]\nname = "Data_Tools.Core"\n'),
    (3, "r/poetry", "pyproject.toml", '[tool.poetry]\nname = "poetry-pkg"\n'),
    (4, "r/bad", "pyproject.toml", '[project\nname = "x"'),
    (5, "r/nested", "packages/a/package.json", '{"name": "nested"}'),
    (6, "r/nojson", "package.json", '{"name": "cut'),
    (7, "r/npm", "lib/pyproject.toml", '[project]\nname = "no"\n'),
    (8, "r/other", "package.json", '{"name": "not-worklist"}'),
    (9, "r/none", "package.json", '{"version": "1"}'),
]
REGISTRY = [("npm", "left-pad", "1.3.0", None), ("pypi", "data-tools-core", "2.0", 7),
            ("pypi", "data-tools-core", "2.1", 9), ("pypi", "poetry_pkg", "0.1", None)]
DEPS = [("npm", "a", "left-pad"), ("npm", "b", "left-pad"), ("npm", "b", "left-pad"),
        ("pypi", "x", "data-tools-core")]
STATS = [(1, "r/npm", 5, 1, "MIT", T0), (1, "r/npm", 9, 2, "MIT", T0 + dt.timedelta(days=1))]


def tables(spark):
    hits = spark.createDataFrame(HITS, "resource_url string, repository string")
    files = spark.createDataFrame(FILES, "file_id bigint, repository string, path string, content string")
    reg = spark.createDataFrame(REGISTRY, "ecosystem string, name string, version string, dependencies_count bigint")
    deps = spark.createDataFrame(DEPS, "ecosystem string, dependent string, dependency string")
    stats = spark.createDataFrame(STATS, "repo_id bigint, repository string, stars bigint, forks bigint, license string, fetched_at timestamp_ntz")
    return hits, files, reg, deps, stats


def test_manifests(spark):
    hits, files, *_ = tables(spark)
    wl = D.repository_worklist(hits)
    parsed = D.parsed_manifests(D.root_manifests(files, wl))
    got = {r["file_id"]: (r["ecosystem"], r["parsed"], r["package_name"]) for r in parsed.collect()}
    assert got == {1: ("npm", True, "left-pad"), 2: ("pypi", True, "Data_Tools.Core"),
                   3: ("pypi", True, "poetry-pkg"), 4: ("pypi", False, None),
                   6: ("npm", False, None), 9: ("npm", True, None)}
    assert {r["file_id"] for r in D.manifest_parse_failures(parsed).collect()} == {4, 6}


def test_repository_packages(spark):
    hits, files, reg, deps, stats = tables(spark)
    wl = D.repository_worklist(hits)
    pkgs = D.manifest_packages(D.parsed_manifests(D.root_manifests(files, wl)))
    pypi = D.pypi_dependency_counts(pkgs, reg)
    assert sorted((r["package_name"], r["version"], r["dependencies_count"]) for r in pypi.collect()) == [
        ("Data_Tools.Core", "2.0", 7), ("Data_Tools.Core", "2.1", 9), ("poetry-pkg", "0.1", None)]
    npm = D.npm_dependents(pkgs, reg, deps)
    assert sorted((r["package_name"], r["dependent"]) for r in npm.collect()) == [
        ("left-pad", "a"), ("left-pad", "b"), ("left-pad", "b")]
    meta = D.repository_metadata(wl, stats)
    rows = {r["repository"]: r for r in D.repository_packages(wl, meta, pkgs, pypi, reg, deps).collect()}
    assert set(rows) == {r for _, r in HITS}
    assert (rows["r/npm"]["stars"], rows["r/npm"]["dependents_count"]) == (9, 2)
    assert rows["r/py"]["dependencies_count"] == 9 and rows["r/py"]["dependents_count"] is None
    assert rows["r/poetry"]["dependencies_count"] is None
    assert rows["r/bad"]["ecosystem"] is None and rows["r/none"]["package_name"] is None
    assert rows["r/nested"]["ecosystem"] is None


def test_latest_stats_are_order_independent(spark):
    *_, stats = tables(spark)
    a = D.repo_stats_latest(stats).collect()
    b = D.repo_stats_latest(stats.orderBy("fetched_at", ascending=False).repartition(3)).collect()
    assert a == b and a[0]["stars"] == 9


def test_stats_merge_in_batches(spark, scratch):
    from datatrail.operators import upsert
    *_, stats = tables(spark)
    newer = stats.where("stars = 9")
    older = stats.where("stars = 5")
    a = upsert.merge_into(spark, newer, f"{scratch}/a",
                          upsert.merge_into(spark, older, f"{scratch}/a", None, D.repo_stats_latest),
                          D.repo_stats_latest)
    b = upsert.merge_into(spark, older, f"{scratch}/b",
                          upsert.merge_into(spark, newer, f"{scratch}/b", None, D.repo_stats_latest),
                          D.repo_stats_latest)
    assert a.collect() == b.collect() == D.repo_stats_latest(stats).collect()
