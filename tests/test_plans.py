"""The physical plans have the shape the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from datatrail.operators.lineage import expand_counts
from datatrail.plans import catalog, dependencies, search, usage
from tests.conftest import data_root


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(data_root(), "sf0.001")


def test_validity_filter_reaches_the_scan(spark, base):
    text = plan(catalog.valid_resources(spark, base))
    assert "PushedFilters: [IsNotNull(id), Not(EqualTo(id,)), IsNotNull(package_id)" in text


def test_dedup_limits_before_the_shuffle(spark, base):
    text = plan(catalog.dedup_resources(spark, base))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_lineage_reads_only_key_columns_of_datasets(spark, base):
    text = plan(catalog.resources_with_lineage(spark, base))
    scans = [line for line in text.splitlines() if line.startswith("ReadSchema")]
    assert "ReadSchema: struct<id:string,owner_org:string>" in scans
    assert "ReadSchema: struct<id:string>" in scans


@pytest.mark.parametrize("job", [
    catalog.resource_repository_mappings, catalog.organization_resource_counts,
    usage.dataset_co_usage, usage.organization_usage_report, usage.top_datasets_by_repositories,
    usage.repository_usage_profile, usage.first_seen_usage, dependencies.repository_packages,
], ids=lambda j: j.__name__)
def test_no_cartesian_or_row_python(spark, base, job):
    text = plan(job(spark, base))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert bad not in text


def test_code_search_is_an_equi_join(spark, base):
    text = plan(search.url_line_matches(spark, base))
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert "PushedFilters: [IsNotNull(content), StringContains(content,://)]" in text


def test_manifest_parsing_is_arrow_batched(spark, base):
    text = plan(dependencies.manifest_packages(spark, base))
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


@pytest.mark.parametrize("job", [
    usage.resource_usage_counts, catalog.json_package_ids, search.url_search_all,
], ids=lambda j: j.__name__)
def test_key_jobs_read_few_resource_columns(spark, base, job):
    sections = plan(job(spark, base)).split("\n\n")
    reads = [s.split("ReadSchema: struct<")[1] for s in sections
             if "catalog_resources.parquet" in s and "ReadSchema" in s]
    assert reads and all(len(r.split(",")) <= 7 for r in reads)


def test_lineage_stands_once_in_the_mapping(spark, base):
    text = plan(catalog.resource_repository_mappings(spark, base)).split("\n\n")[0]
    assert "Union" not in text


def test_copies_of_one_row_are_written_by_several_tasks(spark):
    rows = spark.createDataFrame([("hot", 95), ("cold", 2)], "name string, n long").coalesce(1)
    found = (expand_counts(rows, "n", 10).withColumn("task", F.spark_partition_id())
             .groupBy("name").agg(F.count("*"), F.count_distinct("task")).collect())
    by_name = {name: (n, tasks) for name, n, tasks in found}
    assert by_name["hot"][0] == 95 and by_name["hot"][1] > 1 and by_name["cold"] == (2, 1)
