"""Graph algorithms against brute force on made-up graphs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

from datatrail.operators import cycles, graph
from datatrail.operators.dependencies import downstream_reach


def edges_df(spark, edges):
    return spark.createDataFrame([(a, b, "e") for a, b in edges], "src string, dst string, kind string")


def brute_components(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in list(parent):
        groups[find(n)].append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_long_chain_and_cycles(spark):
    rnd = random.Random(7)
    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(120)]       # long path
    ring = [(f"c{i}", f"c{(i + 1) % 9}") for i in range(9)]            # a cycle
    star = [("hub", f"s{i}") for i in range(50)]                        # a hub
    noise = [(f"x{rnd.randrange(40)}", f"x{rnd.randrange(40)}") for _ in range(60)]
    edges = chain[::-1] + ring + star + noise
    got = {r["node"]: r["component"] for r in graph.connected_components(edges_df(spark, edges)).collect()}
    assert got == brute_components(edges)


def brute_rank(edges, d=0.85):
    nodes = sorted({n for e in edges for n in e})
    out = defaultdict(list)
    for a, b in edges:
        out[a].append(b)
    n = len(nodes)
    r = {v: 1.0 / n for v in nodes}
    for _ in range(1000):
        dang = sum(r[v] for v in nodes if not out[v])
        nr = {v: (1 - d) / n + d * dang / n for v in nodes}
        for u in nodes:
            for v in out[u]:
                nr[v] += d * r[u] / len(out[u])
        r = nr
    return r


def test_node_rank_with_cycles_and_dangling_nodes(spark):
    edges = [("a", "b"), ("b", "c"), ("c", "a"), ("a", "d"), ("d", "e"), ("f", "b"), ("g", "g")]
    got = {r["node"]: r["rank"] for r in graph.node_rank(edges_df(spark, edges), tol=1e-6).collect()}
    want = brute_rank(edges)
    assert set(got) == set(want)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for v in want:
        assert abs(got[v] - want[v]) / want[v] < 1e-4


def test_transitive_dependents_with_cycles(spark, scratch):
    deps = [("npm", "a", "b"), ("npm", "b", "c"), ("npm", "c", "a"), ("npm", "d", "c"),
            ("npm", "e", "d"), ("npm", "e", "d"), ("npm", "f", "f"), ("pypi", "a", "z"),
            ("npm", None, "c")]
    df = spark.createDataFrame([(e, a, b, None) for e, a, b in deps],
                               "ecosystem string, dependent string, dependency string, constraint string")
    got = {(r["ecosystem"], r["package"]): (r["direct_dependents"], r["transitive_dependents"])
           for r in graph.transitive_dependents(df, scratch).collect()}
    edges = {(e, a, b) for e, a, b in deps if a and b}
    want = {}
    for eco, _, pkg in edges:
        direct = {a for e, a, b in edges if e == eco and b == pkg}
        seen, todo = set(), [pkg]
        while todo:
            cur = todo.pop()
            for e, a, b in edges:
                if e == eco and b == cur and a not in seen:
                    seen.add(a)
                    todo.append(a)
        seen.discard(pkg)
        want[(eco, pkg)] = (len(direct), len(seen))
    assert got == want


def test_sketched_transitive_counts_track_exact_ones(spark, scratch):
    import os
    from tests.conftest import data_root
    base = os.path.join(data_root(), "sf0.01")
    deps = spark.read.parquet(f"{base}/registry_dependencies.parquet")
    exact = {(r["ecosystem"], r["package"]): r["transitive_dependents"]
             for r in graph.transitive_dependents(deps, scratch).collect()}
    approx = {(r["ecosystem"], r["package"]): r["transitive_dependents"]
              for r in graph.approx_transitive_dependents(deps).collect()}
    assert set(approx) == set(exact)
    for key, est in approx.items():
        # A package on a cycle also counts itself.
        assert abs(est - exact[key]) <= 0.05 * exact[key] + 1


def dependency_rows(spark, edges):
    return spark.createDataFrame([("npm", a, b, None) for a, b in edges],
                                 "ecosystem string, dependent string, dependency string, constraint string")


def plan_after_run(df, capsys) -> str:
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def test_co_usage_counts_pairs_where_they_are_made(spark, capsys):
    rnd = random.Random(5)
    used = {f"r{r}": {f"d{rnd.randrange(60):02d}" for _ in range(rnd.choice([1, 5, 40]))} for r in range(30)}
    rows = [(r, d) for r, ds in used.items() for d in ds] + [("r0", None), (None, "d00")]
    df = graph.dataset_co_usage(spark.createDataFrame(rows + rows[:50], "repository string, dataset_id string"), cell_pairs=300)
    want = Counter(pair for ds in used.values() for pair in combinations(sorted(ds), 2))
    assert {(r.dataset_a, r.dataset_b): r.repositories for r in df.collect()} == want
    assert df.count() == len(want)
    after_join = plan_after_run(df, capsys).split("SortMergeJoin")[0]
    assert "HashAggregate" in after_join and "Exchange" not in after_join


def test_transitive_dependents_keep_no_row_per_pair(spark, scratch):
    n = 200
    df = dependency_rows(spark, [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(n)])
    got = {r["package"]: r["transitive_dependents"] for r in graph.transitive_dependents(df, scratch).collect()}
    assert got == {f"p{i:03d}": i for i in range(1, n + 1)}
    stored = spark.read.option("recursiveFileLookup", "true").schema("ecosystem string").parquet(scratch).count()
    assert stored < n * (n + 1) / 4


def test_package_numbers_are_unique_in_many_parts(spark):
    edges = spark.createDataFrame([(e, f"a{i}", f"a{i + 1}") for e in ("npm", "pypi") for i in range(100)],
                                  "ecosystem string, anc string, pkg string")
    numbers = graph.numbered_packages(edges, part_size=7)
    assert numbers.count() == numbers.select("ecosystem", "number").distinct().count() == 202


def test_sketches_are_not_collected_for_joins(spark, capsys):
    df = graph.approx_transitive_dependents(dependency_rows(spark, [("a", "b"), ("b", "c")]))
    assert "Broadcast" not in plan_after_run(df, capsys)


def test_circles_are_not_collected_for_joins(spark, scratch, capsys):
    df = cycles.dependency_cycles(dependency_rows(spark, [("a", "b"), ("b", "a"), ("b", "c")]), scratch)
    assert "Broadcast" not in plan_after_run(df, capsys)


def test_downstream_reach_collects_no_table_for_joins(spark, capsys):
    usage = spark.createDataFrame([("d", "r"), ("d", "s")], "dataset_id string, repository string")
    declared = spark.createDataFrame([("r", "npm", "b")], "repository string, ecosystem string, package_name string")
    registry = spark.createDataFrame([("npm", "b")], "ecosystem string, name string")
    sketches = graph.dependent_sketches(dependency_rows(spark, [("a", "b"), ("c", "a")]))
    df = downstream_reach(usage, declared, registry, sketches)
    assert [tuple(r) for r in df.collect()] == [("d", 2, 1, 2)]
    assert "Broadcast" not in plan_after_run(df, capsys)
