"""Cleaning, lineage and counting rules on a hand-built catalog."""

from __future__ import annotations

from collections import Counter

from datatrail.operators import clean, counts, graph, lineage, usage
from tests.fixtures import edge_tables


def chain(spark, **kw):
    res, ds, orgs, hits = edge_tables(spark, **kw)
    c = clean.clean_resources(res)
    j = clean.json_resources(c)
    cd = clean.clean_datasets(ds, j)
    co = clean.clean_organizations(orgs, cd)
    lin = lineage.resources_with_lineage(c, cd, co)
    per_pkg = counts.resources_per_package(lin)
    dsc = counts.dataset_resource_counts(per_pkg, cd)
    orc = counts.organization_resource_counts(counts.resources_per_owner(dsc), co)
    mapping = lineage.resource_repository_mappings(lin, hits)
    return dict(valid=clean.valid_resources(res), clean=c, json=j, ds=cd, orgs=co, lineage=lin,
                dsc=dsc, orc=orc, mapping=mapping, usage=lineage.distinct_usage(lin, hits))


def bag(df, *cols):
    return Counter(tuple(r[c] for c in cols) for r in df.collect())


def test_validate_dedup_filter(spark):
    t = chain(spark)
    assert t["valid"].count() == 13
    winners = {r["id"]: r["url"] for r in t["clean"].collect()}
    assert len(winners) == 10
    assert winners["r3"] == "u3"        # 'a' beats 'Z' in binary order, NULL is lowest
    assert winners["r4"] == "u4"        # the CSV row wins, so d3 has no JSON resource
    assert winners["r10"] == "u10"      # the empty-URL row is dropped before it can win
    assert winners["r9"] == " "         # a single space is a valid URL
    assert sorted(r["id"] for r in t["json"].collect()) == ["r1", "r3", "r5", "r6", "r7", "r8"]
    assert sorted(r["id"] for r in t["ds"].collect()) == ["d1", "d2", "d4", "d5", "d6"]
    assert sorted(r["id"] for r in t["orgs"].collect()) == ["o1", "o2"]


def test_lineage_and_counts(spark):
    t = chain(spark)
    lin = bag(t["lineage"], "id", "dataset_id", "organization_id")
    assert lin == Counter({("r1", "d1", "o1"): 1, ("r2", "d1", "o1"): 1, ("r9", "d1", "o1"): 1,
                           ("r10", "d1", "o1"): 1, ("r3", "d2", "o1"): 1, ("r5", "d4", None): 1,
                           ("r6", "d5", None): 1, ("r7", "d6", "o2"): 1, ("r4", None, None): 1,
                           ("r8", None, None): 1})
    assert bag(t["dsc"], "id", "resources_count") == Counter(
        {("d1", 4): 1, ("d2", 1): 1, ("d4", 1): 1, ("d5", 1): 1, ("d6", 1): 1, (None, 1): 2})
    assert bag(t["orc"], "id", "resources_count") == Counter(
        {("o1", 5): 1, (None, 3): 1, ("o2", 1): 1, (None, 1): 1})


def test_mapping_is_an_exact_url_bag(spark):
    t = chain(spark)
    assert bag(t["mapping"], "resource_id", "repository", "dataset_id", "organization_id") == Counter({
        ("r1", "A", "d1", "o1"): 2, ("r1", "B", "d1", "o1"): 1, ("r2", "A", "d1", "o1"): 1,
        ("r3", "E", "d2", "o1"): 1, ("r4", "C", None, None): 1, ("r5", "B", "d4", None): 1,
        ("r7", "A", "d6", "o2"): 2, ("r7", "B", "d6", "o2"): 1})


def test_usage_counts_and_graph(spark):
    t = chain(spark)
    assert bag(usage.usage_counts(t["usage"], "dataset_id"), "dataset_id", "repositories") == Counter(
        {("d1", 2): 1, ("d2", 1): 1, ("d4", 1): 1, ("d6", 2): 1, (None, 1): 1})
    assert bag(usage.usage_counts(t["usage"], "organization_id"), "organization_id",
               "repositories") == Counter({("o1", 3): 1, ("o2", 2): 1, (None, 2): 1})
    edges = graph.usage_graph(t["mapping"])
    assert edges.count() == 16
    co = bag(graph.dataset_co_usage(t["usage"]), "dataset_a", "dataset_b", "repositories")
    assert co == Counter({("d1", "d4", 1): 1, ("d1", "d6", 2): 1, ("d4", "d6", 1): 1})
    comps = {r["node"]: r["component"] for r in graph.connected_components(edges).collect()}
    assert len(comps) == 16
    assert len(set(comps.values())) == 2
    assert comps["res:r4"] == comps["repo:C"]


def test_repeated_dataset_multiplies_rows(spark):
    from tests.fixtures import EDGE_DATASETS
    t = chain(spark, datasets=EDGE_DATASETS + [("d1", "o1")])
    assert t["lineage"].count() == 14
    assert bag(t["dsc"], "id", "resources_count")[("d1", 8)] == 2
    assert bag(t["orc"], "id", "resources_count")[("o1", 17)] == 1


def test_repeated_organization_multiplies_rows(spark):
    from tests.fixtures import EDGE_ORGANIZATIONS
    t = chain(spark, organizations=EDGE_ORGANIZATIONS + ["o1"])
    assert t["lineage"].count() == 15
    assert bag(t["orc"], "id", "resources_count")[("o1", 10)] == 2


def test_mapping_expands_counts_in_chunks(spark):
    t = chain(spark)
    res, _, _, hits = edge_tables(spark)
    chunked = lineage.resource_repository_mappings(t["lineage"], hits, chunk_rows=1)
    assert bag(chunked, "resource_id", "repository", "dataset_id", "organization_id") == \
        bag(t["mapping"], "resource_id", "repository", "dataset_id", "organization_id")
    assert chunked.count() == 10
