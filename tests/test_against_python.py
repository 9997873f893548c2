"""Jobs without SQL, against plain-Python versions on the test tables."""

from __future__ import annotations

import datetime as dt
import json
import os
import re
import tomllib
from collections import defaultdict

import duckdb
import pytest

from datatrail.plans import dependencies, ingest, usage
from tests.conftest import data_root
from tests.test_graph import brute_components, brute_rank


def rows(base, sql):
    con = duckdb.connect()
    for t in ("catalog_pages", "code_files", "search_hits", "registry_packages",
              "registry_dependencies", "repo_stats"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    path = os.path.join(data_root(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


def test_quantiles_are_within_rank_error(spark, base):
    values = sorted(r["values_count"] for r in
                    usage.CatalogFlow(spark, base).per_package.collect())
    n = len(values)
    got = {r["quantile"]: r["value"] for r in usage.resource_count_quantiles(spark, base).collect()}
    assert set(got) == {0.5, 0.9, 0.99, 0.999, 1.0}
    assert got[1.0] == values[-1]
    for q, v in got.items():
        ranks = [i + 1 for i, x in enumerate(values) if x == v]
        assert ranks and any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approximate_counts_within_five_percent(spark, base):
    exact = {r["organization_id"]: r["repositories"]
             for r in usage.organization_usage_counts(spark, base).collect()}
    approx = {r["organization_id"]: r["repositories"]
              for r in usage.approx_repositories_per_organization(spark, base).collect()}
    assert set(exact) == set(approx)
    for k, v in exact.items():
        assert abs(approx[k] - v) <= 0.05 * v


def test_graph_jobs_on_usage_graph(spark, base):
    edges = [(r["src"], r["dst"]) for r in usage.usage_graph(spark, base).collect()]
    comps = {r["node"]: r["component"] for r in usage.usage_components(spark, base).collect()}
    assert comps == brute_components(edges)
    ranks = {r["node"]: r["rank"] for r in usage.usage_node_rank(spark, base).collect()}
    want = brute_rank(edges)
    assert set(ranks) == set(want)
    assert max(abs(ranks[v] - want[v]) / want[v] for v in want) < 1e-4


def _good_packages(base):
    out = []
    for file_name, site, run, body in rows(base, "SELECT file_name, site, run, body FROM catalog_pages"):
        try:
            doc = json.loads(body)
        except ValueError:
            continue
        if (isinstance(doc, dict) and doc.get("success") is True and isinstance(doc.get("result"), dict)
                and isinstance(doc["result"].get("results"), list)):
            out.extend((site, run, p) for p in doc["result"]["results"] if isinstance(p, dict))
    return out


def _ts(text):
    try:
        return dt.datetime.fromisoformat(text) if isinstance(text, str) else None
    except ValueError:
        return None


def test_snapshot_diff_and_upsert(spark, base):
    per_run = defaultdict(dict)
    newest = {}
    for site, run, p in _good_packages(base):
        pid = p.get("id") if isinstance(p.get("id"), str) else None
        if pid is None:
            continue
        mm = _ts(p.get("metadata_modified"))
        seen = per_run[(site, run)]
        if pid not in seen:
            seen[pid] = mm
        elif mm is not None and (seen[pid] is None or mm > seen[pid]):
            seen[pid] = mm
        key = (mm is not None, mm or dt.datetime.min)
        if pid not in newest or key > newest[pid]:
            newest[pid] = key
    want = {}
    for site in {s for s, _ in per_run}:
        a, b = per_run.get((site, "run1"), {}), per_run.get((site, "run2"), {})
        for pid in set(a) | set(b):
            if pid not in a:
                want[(site, "run2", pid)] = "added"
            elif pid not in b:
                want[(site, "run2", pid)] = "removed"
            elif a[pid] != b[pid]:
                want[(site, "run2", pid)] = "modified"
    got = {(r["site"], r["run"], r["id"]): r["change"] for r in ingest.snapshot_diff(spark, base).collect()}
    assert got == want
    upserted = {r["id"]: r["metadata_modified"] for r in ingest.dataset_upsert(spark, base).collect()}
    assert set(upserted) == set(newest)
    for pid, (has, mm) in newest.items():
        assert upserted[pid] == (mm if has else None)


def _manifest_name(eco, content):
    if eco == "npm":
        try:
            doc = json.loads(content)
        except ValueError:
            return False, None
        if not isinstance(doc, dict):
            return False, None
        return True, doc["name"] if isinstance(doc.get("name"), str) else None
    try:
        doc = tomllib.loads(content)
    except tomllib.TOMLDecodeError:
        return False, None
    for table in (doc.get("project"), (doc.get("tool") or {}).get("poetry")):
        if isinstance(table, dict) and isinstance(table.get("name"), str):
            return True, table["name"]
    return True, None


def test_manifests_and_registry_joins(spark, base):
    worklist = {r[0] for r in rows(base, "SELECT DISTINCT repository FROM search_hits WHERE repository IS NOT NULL")}
    files = rows(base, "SELECT file_id, repository, path, content FROM code_files "
                       "WHERE path IN ('package.json', 'pyproject.toml')")
    parsed = {fid: (repo, "npm" if path == "package.json" else "pypi",
                    *_manifest_name("npm" if path == "package.json" else "pypi", content))
              for fid, repo, path, content in files if repo in worklist}
    got = {r["file_id"]: (r["repository"], r["ecosystem"], r["package_name"])
           for r in dependencies.manifest_packages(spark, base).collect()}
    assert got == {k: (v[0], v[1], v[3]) for k, v in parsed.items()}
    failures = {r["file_id"] for r in dependencies.manifest_parse_failures(spark, base).collect()}
    assert failures == {k for k, v in parsed.items() if not v[2]}

    def norm(s):
        return re.sub(r"[-_.]+", "-", s.lower())

    registry = rows(base, "SELECT ecosystem, name, version, dependencies_count FROM registry_packages")
    want_pypi = sorted(
        (repo, name, ver, cnt) for repo, eco, _, name in parsed.values() if eco == "pypi" and name
        for reco, rname, ver, cnt in registry if reco == "pypi" and norm(rname) == norm(name))
    got_pypi = sorted(tuple(r) for r in dependencies.pypi_dependency_counts(spark, base).collect())
    assert got_pypi == want_pypi
    deps = rows(base, "SELECT dependent, dependency FROM registry_dependencies WHERE ecosystem = 'npm'")
    want_npm = []
    for repo, eco, _, name in parsed.values():
        if eco != "npm" or not name:
            continue
        for reco, rname, ver, _ in registry:
            if reco == "npm" and rname == name:
                dependents = [d for d, dep in deps if dep == name]
                want_npm += [(repo, name, ver, d) for d in dependents] or [(repo, name, ver, None)]
    got_npm = [tuple(r) for r in dependencies.npm_dependents(spark, base).collect()]
    def key(t):
        return tuple("" if x is None else str(x) for x in t)

    assert sorted(got_npm, key=key) == sorted(want_npm, key=key)


def test_downstream_reach_tracks_exact_sets(spark, base):
    from datatrail.plans import catalog
    usage_rows = {(r["dataset_id"], r["repository"]) for r in
                  catalog.resource_repository_mappings(spark, base).collect()
                  if r["dataset_id"] is not None and r["repository"] is not None}
    pkgs = [(r["repository"], r["ecosystem"], r["package_name"])
            for r in dependencies.manifest_packages(spark, base).collect() if r["package_name"]]

    def norm(eco, name):
        return re.sub(r"[-_.]+", "-", name.lower()) if eco == "pypi" else name

    registry = {(e, n) for e, n, *_ in rows(base, "SELECT ecosystem, name FROM registry_packages")}
    by_key = defaultdict(set)
    for eco, name in registry:
        by_key[(eco, norm(eco, name))].add(name)
    published = defaultdict(set)
    for repo, eco, name in pkgs:
        for reg_name in by_key.get((eco, norm(eco, name)), ()):
            published[repo].add((eco, reg_name))
    into = defaultdict(set)
    for eco, a, b in rows(base, "SELECT ecosystem, dependent, dependency FROM registry_dependencies "
                                "WHERE dependent IS NOT NULL AND dependency IS NOT NULL AND dependent <> dependency"):
        into[(eco, b)].add(a)

    def ancestors(eco, pkg):
        seen, todo = set(), [pkg]
        while todo:
            for a in into[(eco, todo.pop())]:
                if a not in seen:
                    seen.add(a)
                    todo.append(a)
        return {(eco, a) for a in seen}

    got = {r["dataset_id"]: r for r in dependencies.downstream_reach(spark, base).collect()}
    datasets = defaultdict(set)
    for ds, repo in usage_rows:
        datasets[ds].add(repo)
    assert set(got) == set(datasets)
    for ds, repos in datasets.items():
        packages = set().union(*(published[r] for r in repos))
        reach = set().union(set(), *(ancestors(e, p) for e, p in packages))
        row = got[ds]
        assert (row["repositories"], row["packages"]) == (len(repos), len(packages))
        assert abs(row["downstream_dependents"] - len(reach)) <= 0.05 * len(reach) + 1


def test_repository_packages_on_tables(spark, base):
    worklist = {r[0] for r in rows(base, "SELECT DISTINCT repository FROM search_hits WHERE repository IS NOT NULL")}
    declared = defaultdict(set)
    for r in dependencies.manifest_packages(spark, base).collect():
        if r["package_name"] is not None:
            declared[r["repository"]].add((r["ecosystem"], r["package_name"]))
    stats = {}
    for repo, stars, forks, lic, fetched in rows(
            base, "SELECT repository, stars, forks, license, fetched_at FROM repo_stats"):
        key = (fetched, stars is not None, stars or 0, forks is not None, forks or 0,
               lic is not None, lic or "")
        if repo not in stats or key > stats[repo][0]:
            stats[repo] = (key, (stars, forks, lic))
    registry = rows(base, "SELECT ecosystem, name, dependencies_count FROM registry_packages")
    deps = rows(base, "SELECT dependent, dependency FROM registry_dependencies WHERE ecosystem = 'npm'")

    def norm(name):
        return re.sub(r"[-_.]+", "-", name.lower())

    want = set()
    for repo in worklist:
        meta = stats.get(repo, (None, (None, None, None)))[1]
        if not declared[repo]:
            want.add((repo, *meta, None, None, None, None))
        for eco, name in declared[repo]:
            dep_count = dependents = None
            if eco == "pypi":
                counts = [c for e, n, c in registry if e == "pypi" and norm(n) == norm(name) and c is not None]
                dep_count = max(counts) if counts else None
            elif any(e == "npm" and n == name for e, n, _ in registry):
                dependents = len({d for d, dep in deps if dep == name and d is not None})
            want.add((repo, *meta, eco, name, dep_count, dependents))
    got = {tuple(r) for r in dependencies.repository_packages(spark, base).collect()}
    assert got == want
