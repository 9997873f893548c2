"""Small hand-built catalogs for the tests.

All values are made up for the tests; columns not given are NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datatrail.schemas import DATASET_SCHEMA, ORGANIZATION_SCHEMA, RESOURCE_SCHEMA, SEARCH_HITS_SCHEMA


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


# (id, package_id, url, format, name): the edge cases of cleaning and lineage.
EDGE_RESOURCES = [
    ("r1", "d1", "u1", "JSON", "a"),
    ("r2", "d1", "u2", "CSV", "a"),
    ("r3", "d2", "u3", "GeoJSON", "a"),
    ("r3", "d2", "u3old", "CSV", "Z"),
    ("r3", "d2", "u3nul", "CSV", None),
    ("r4", "d3", "u4", "CSV", "z"),
    ("r4", "d3", "u4j", "JSON", "a"),
    ("r5", "d4", "u5", "application/json", "a"),
    ("r6", "d5", "u6", "json", "a"),
    ("r7", "d6", "u1", "JSON", "a"),
    ("r8", "dX", "u8", "JSON", "a"),
    ("r9", "d1", " ", None, None),
    ("r10", "d1", "", "JSON", "z"),
    ("r10", "d1", "u10", "CSV", "a"),
    (None, "d7", "u", "JSON", "a"),
    ("", "d7", "u", "JSON", "a"),
    ("r11", None, "u", "JSON", "a"),
    ("r12", "", "u", "JSON", "a"),
    ("r13", "d7", None, "JSON", "a"),
]
EDGE_ORGANIZATIONS = ["o1", "o2", "o3", "o4"]
EDGE_DATASETS = [("d1", "o1"), ("d2", "o1"), ("d3", "o3"), ("d4", "oX"), ("d5", None),
                 ("d6", "o2"), ("d7", "o2")]
EDGE_HITS = [("u1", "A"), ("u1", "A"), ("u1", "B"), ("u2", "A"), ("u3", "E"), ("u4", "C"),
             ("u5", "B"), ("U1", "D"), ("u3old", "D"), (None, "D")]


def edge_tables(spark: SparkSession, datasets=EDGE_DATASETS, organizations=EDGE_ORGANIZATIONS):
    res = frame(spark, RESOURCE_SCHEMA, [
        dict(id=i, package_id=p, url=u, format=f, name=n) for i, p, u, f, n in EDGE_RESOURCES])
    ds = frame(spark, DATASET_SCHEMA, [dict(id=i, owner_org=o) for i, o in datasets])
    orgs = frame(spark, ORGANIZATION_SCHEMA, [dict(id=i) for i in organizations])
    hits = frame(spark, SEARCH_HITS_SCHEMA, [
        dict(batch_id=1, resource_url=u, repository=r, repo_id=1, path="p") for u, r in EDGE_HITS])
    return res, ds, orgs, hits
