"""Loads that can be retried, immutable snapshots, and streams that restart
without losing or repeating rows."""

from __future__ import annotations

import os
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from datatrail.operators import upsert
from datatrail.plans import ingest, pipelines, search
from datatrail.sources import pages as P
from datatrail.sources import storage
from datatrail.sources.tables import Tables, read_table
from datatrail.streaming import pages as page_stream
from datatrail.streaming import usage as usage_stream
from tests.conftest import data_root


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.01")


def test_page_load_is_idempotent(spark, base, scratch):
    pages = read_table(spark, base, "catalog_pages")
    first_run = pages.where(F.col("run") == "run1")
    assert ingest.load_pages(spark, first_run, scratch)
    n1 = ingest.raw_datasets(spark, scratch).count()
    assert ingest.load_pages(spark, first_run, scratch) == ""          # nothing new
    assert ingest.raw_datasets(spark, scratch).count() == n1
    ingest.load_pages(spark, pages, scratch)                            # only run2 is new
    expected = P.shred_datasets(P.packages(pages)).count()
    assert ingest.raw_datasets(spark, scratch).count() == expected
    bad = storage.read_committed(spark, scratch, "quarantine", ingest.QUARANTINE_SCHEMA)
    assert bad.count() == P.quarantine_bad_pages(pages).count()


def test_uncommitted_batch_is_invisible(spark, base, scratch):
    pages = read_table(spark, base, "catalog_pages")
    rows = P.shred_datasets(P.packages(pages), "site", "file_name")
    storage.write_batch(rows, scratch, "datasets", "crashed-batch")     # no commit follows
    assert ingest.raw_datasets(spark, scratch).count() == 0
    ingest.load_pages(spark, pages, scratch)
    assert ingest.raw_datasets(spark, scratch).count() == rows.count()


def test_snapshots_are_immutable(spark, base, scratch):
    ds = read_table(spark, base, "catalog_datasets").withColumn(
        "site", F.when(F.col("isopen"), F.lit("a")).otherwise(F.lit("b")))
    root = f"{scratch}/snap"
    first = storage.batch_label()
    storage.write_snapshot(ds, root, first)
    before = Counter(tuple(r) for r in storage.read_snapshot(spark, root, label=first).collect())
    time.sleep(0.01)
    second = storage.batch_label()
    assert second > first
    storage.write_snapshot(ds.where(F.col("site") == "a"), root, second)
    after = Counter(tuple(r) for r in storage.read_snapshot(spark, root, label=first).collect())
    assert before == after
    assert storage.read_snapshot(spark, root, site="a", label=second).count() == \
        ds.where(F.col("site") == "a").count()


def test_search_batches_load_once(spark, base, scratch):
    hits = read_table(spark, base, "search_hits")
    batches = sorted(r["batch_id"] for r in hits.select("batch_id").distinct().collect())
    first = hits.where(F.col("batch_id").isin(batches[:2]))
    search.load_search_batches(spark, first, scratch)
    # A crash left part of a later batch behind without recording it.
    partial = hits.where(F.col("batch_id") == batches[-1]).limit(3)
    storage.write_partition(partial.select("batch_id", "resource_url", "repository", "path"),
                            f"{scratch}/search_results", "batch_id")
    out = search.load_search_batches(spark, hits, scratch)
    again = search.load_search_batches(spark, hits, scratch)
    want = Counter(tuple(r) for r in hits.select("batch_id", "resource_url", "repository", "path").collect())
    assert Counter(tuple(r) for r in out.collect()) == want
    assert Counter(tuple(r) for r in again.collect()) == want


def test_upsert_order_does_not_matter(spark, base, scratch):
    pages = read_table(spark, base, "catalog_pages")
    runs = {run: P.shred_datasets(P.packages(pages.where(F.col("run") == run)))
            for run in ("run1", "run2")}
    forward = upsert.merge_latest(spark, runs["run2"], f"{scratch}/f",
                                  upsert.merge_latest(spark, runs["run1"], f"{scratch}/f", None))
    backward = upsert.merge_latest(spark, runs["run1"], f"{scratch}/b",
                                   upsert.merge_latest(spark, runs["run2"], f"{scratch}/b", None))
    once = upsert.newest_per_id(P.shred_datasets(P.packages(pages)))
    a, b, c = ({tuple(r) for r in df.collect()} for df in (forward, backward, once))
    assert a == b == c


def test_raw_tables_and_exports_round_trip(spark, base, scratch):
    t = Tables(spark, base)
    out = pipelines.load_raw_tables(spark, {"resources": t.catalog_resources},
                                    "raw_test_" + os.path.basename(scratch).replace("-", "_"), scratch)
    assert {r["table_name"]: r["rows"] for r in out.collect()} == {"resources": t.catalog_resources.count()}
    back = storage.export_table(t.catalog_datasets, f"{scratch}/export", "json")
    assert Counter(tuple(r) for r in back.collect()) == Counter(tuple(r) for r in t.catalog_datasets.collect())


def test_page_stream_restarts_without_duplicates(spark, base, scratch):
    pages = read_table(spark, base, "catalog_pages")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    run1 = pages.where(F.col("run") == "run1")
    run1.coalesce(1).write.mode("append").parquet(landing)
    page_stream.ingest_page_files(spark, landing, out, ckpt)
    pages.where(F.col("run") == "run2").coalesce(1).write.mode("append").parquet(landing)
    run1.coalesce(1).write.mode("append").parquet(landing)             # delivered twice
    page_stream.ingest_page_files(spark, landing, out, ckpt)
    got = Counter(tuple(r) for r in page_stream.ingested_datasets(spark, out).drop("file_name").collect())
    want = Counter(tuple(r) for r in P.shred_datasets(P.packages(pages), "site").collect())
    assert got == want
    assert page_stream.quarantined_pages(spark, out).count() == P.quarantine_bad_pages(pages).count()


def test_usage_stream_matches_batch_counts(spark, base, scratch):
    hits = read_table(spark, base, "search_hits")
    landing, out, ckpt = f"{scratch}/landing", f"{scratch}/out", f"{scratch}/ckpt"
    batches = sorted(r["batch_id"] for r in hits.select("batch_id").distinct().collect())
    for i, b in enumerate(batches):
        hits.where(F.col("batch_id") == b).coalesce(1).write.mode("append").parquet(landing)
        if i in (0, len(batches) - 1):
            usage_stream.stream_usage_pairs(spark, landing, out, ckpt)
    # A repeated delivery of the first batch changes nothing.
    hits.where(F.col("batch_id") == batches[0]).coalesce(1).write.mode("append").parquet(landing)
    usage_stream.stream_usage_pairs(spark, landing, out, ckpt)
    got = {tuple(r) for r in usage_stream.usage_counts(spark, out).collect()}
    want = {tuple(r) for r in hits.where(F.col("resource_url").isNotNull()).groupBy("resource_url").agg(
        F.count_distinct("repository").alias("repositories"),
        F.min("fetched_at").alias("first_seen")).collect()}
    assert got == want


def test_snapshot_job_counts_each_site(spark, base):
    loaded = ingest.catalog_load(spark, base)
    want = {r["site"]: r["n"] for r in loaded.groupBy("site").agg(F.count(F.lit(1)).alias("n")).collect()}
    got = ingest.snapshot_table(spark, base).collect()
    assert {r["site"]: r["rows"] for r in got} == want
    assert len({r["snapshot"] for r in got}) == 1
