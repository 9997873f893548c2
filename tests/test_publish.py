"""The published graph against plain Python over the small tables."""

from __future__ import annotations

import re
from collections import Counter

from datatrail.plans import dependencies, usage
from datatrail.sources.tables import read_table


def test_published_graph(spark, sf_mid, scratch):
    def package(ecosystem: str, name: str) -> str:
        return f"pkg:{ecosystem}:{re.sub('[-_.]+', '-', name.lower()) if ecosystem == 'pypi' else name}"

    edges = {(r.src, r.dst) for r in usage.usage_graph(spark, sf_mid).collect()}
    users = {a for a, _ in edges if a.startswith("repo:")}
    declared = {("repo:" + r.repository, package(r.ecosystem, r.package_name))
                for r in dependencies.manifest_packages(spark, sf_mid).collect() if r.package_name is not None}
    declared = {e for e in declared if e[0] in users}
    registry = {(package(r.ecosystem, r.dependent), package(r.ecosystem, r.dependency))
                for r in read_table(spark, sf_mid, "registry_dependencies").collect() if None not in (r.dependent, r.dependency)}
    reached, size = {b for _, b in declared}, -1
    while len(reached) != size:
        size = len(reached)
        reached |= {a for a, b in registry if b in reached}
    edges |= declared | {e for e in registry if e[1] in reached}
    into, out = Counter(b for _, b in edges), Counter(a for a, _ in edges)
    expected = {(n, n.split(":")[0], into[n], out[n]) for n in into | out}
    rows = [tuple(r) for r in dependencies.graph_delivery(spark, sf_mid, scratch).collect()]
    assert len(rows) == len(expected) and set(rows) == expected
    assert spark.read.parquet(f"{scratch}/edges").count() == len(edges)
