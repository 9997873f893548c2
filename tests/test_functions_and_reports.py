"""Column functions and small reports on awkward rows.

All URLs, formats and counts here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from datatrail.functions.columns import canonical_url, mentions_json, normalized_package_name, present, url_host
from datatrail.operators import clean, usage
from datatrail.schemas import RESOURCE_SCHEMA
from datatrail.session import checkpoint_dir, work_dir
from tests.fixtures import frame


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_column_functions(spark):
    assert one_col(spark, [None, "", " ", "x"], present) == [False, False, True, True]
    assert one_col(spark, [None, "", "GeoJSON", "application/json", "JSONL", "csv"], mentions_json) == [
        False, False, True, True, True, False]
    assert one_col(spark, ["https://Data.Example:8080/a", "http://h?x", "ftp://h#f", "no scheme", None,
                           "https://user@h/x"], url_host) == [
        "data.example", "h", "h", None, None, "user@h"]
    assert one_col(spark, ["Data_Tools..Core", "a-b", "A.B_c"], normalized_package_name) == [
        "data-tools-core", "a-b", "a-b-c"]
    assert one_col(spark, ["HTTP://X.example/a.json/", " https://x.example/a.json?k=1 ",
                           "https://x.example/a.json#top"], canonical_url) == [
        "https://x.example/a.json"] * 3


def test_format_breakdown_groups(spark):
    rows = [dict(id=f"r{i}", package_id=p, url="u", format=f)
            for i, (p, f) in enumerate([("d1", " JSON "), ("d2", "json"), ("d1", None), ("d3", ""),
                                        ("d3", "\tCSV\n")])]
    got = {r["format"]: (r["resources"], r["datasets"], r["is_json"])
           for r in clean.format_breakdown(frame(spark, RESOURCE_SCHEMA, rows)).collect()}
    assert got == {"json": (2, 2, True), None: (1, 1, False), "": (1, 1, False), "csv": (1, 1, False)}


def test_top_k_keeps_ties_at_the_cut(spark):
    counts = spark.createDataFrame(
        [("a", 9), ("b", 7), ("c", 7), ("d", 5), ("e", 5), ("f", 1)], "dataset_id string, repositories bigint")
    got = {r["dataset_id"]: r["rank"] for r in usage.top_by_count(counts, "dataset_id", "repositories", 4).collect()}
    assert got == {"a": 1, "b": 2, "c": 2, "d": 4, "e": 4}


def test_latest_by_breaks_ties_and_ignores_order(spark):
    t = dt.datetime(2024, 9, 1)
    rows = [("r", 1, t), ("r", 5, t), ("r", 3, t - dt.timedelta(days=1)), ("s", None, t), ("s", 2, None)]
    df = spark.createDataFrame(rows, "repository string, stars bigint, fetched_at timestamp_ntz")
    a = {r["repository"]: r["stars"] for r in usage.latest_by(df, "repository", "fetched_at", ["stars"]).collect()}
    b = {r["repository"]: r["stars"] for r in
         usage.latest_by(df.repartition(3).orderBy(F.rand(1)), "repository", "fetched_at", ["stars"]).collect()}
    assert a == b == {"r": 5, "s": None}


def test_work_folders_live_under_the_checkpoint_folder(spark):
    base = checkpoint_dir(spark)
    assert base == spark.sparkContext.getCheckpointDir().rstrip("/")
    one, two = work_dir(spark, "x"), work_dir(spark, "x")
    assert one != two and one.startswith(base) and two.startswith(base)
