"""Every catalog and usage job against its DuckDB SQL, on the small scale
factors and on the table copy full of NULLs, repeats and repeated keys."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from datatrail.plans import catalog, catalog_sql, usage
from tests.compare import assert_same
from tests.conftest import data_root

JOBS = [
    (catalog.valid_resources, catalog_sql.VALID_RESOURCES),
    (catalog.dedup_resources, catalog_sql.DEDUP_RESOURCES),
    (catalog.json_resources, catalog_sql.JSON_RESOURCES),
    (catalog.json_package_ids, catalog_sql.JSON_PACKAGE_IDS),
    (catalog.clean_datasets, catalog_sql.CLEAN_DATASETS),
    (catalog.owner_org_ids, catalog_sql.OWNER_ORG_IDS),
    (catalog.clean_organizations, catalog_sql.CLEAN_ORGANIZATIONS),
    (catalog.check_unique_ids, catalog_sql.CHECK_UNIQUE_IDS),
    (catalog.check_not_null_ids, catalog_sql.CHECK_NOT_NULL_IDS),
    (catalog.data_tests, catalog_sql.DATA_TESTS),
    (catalog.final_datasets, catalog_sql.FINAL_DATASETS),
    (catalog.final_organizations, catalog_sql.FINAL_ORGANIZATIONS),
    (catalog.final_search_results, catalog_sql.FINAL_SEARCH_RESULTS),
    (catalog.resources_with_dataset, catalog_sql.RESOURCES_WITH_DATASET),
    (catalog.resources_with_lineage, catalog_sql.RESOURCES_WITH_LINEAGE),
    (catalog.resources_per_package, catalog_sql.RESOURCES_PER_PACKAGE),
    (catalog.dataset_resource_counts, catalog_sql.DATASET_RESOURCE_COUNTS),
    (catalog.resources_per_owner, catalog_sql.RESOURCES_PER_OWNER),
    (catalog.organization_resource_counts, catalog_sql.ORGANIZATION_RESOURCE_COUNTS),
    (catalog.datasets_by_resource_count, catalog_sql.DATASETS_BY_RESOURCE_COUNT),
    (catalog.organizations_by_resource_count, catalog_sql.ORGANIZATIONS_BY_RESOURCE_COUNT),
    (catalog.resource_repository_mappings, catalog_sql.RESOURCE_REPOSITORY_MAPPINGS),
    (catalog.orphan_resources, catalog_sql.ORPHAN_RESOURCES),
    (catalog.format_breakdown, catalog_sql.FORMAT_BREAKDOWN),
    (usage.usage_graph, catalog_sql.USAGE_GRAPH),
    (usage.resource_usage_counts, catalog_sql.RESOURCE_USAGE_COUNTS),
    (usage.dataset_usage_counts, catalog_sql.DATASET_USAGE_COUNTS),
    (usage.organization_usage_counts, catalog_sql.ORGANIZATION_USAGE_COUNTS),
    (usage.dataset_co_usage, catalog_sql.DATASET_CO_USAGE),
    (usage.unused_json_datasets, catalog_sql.UNUSED_JSON_DATASETS),
    (usage.organization_usage_report, catalog_sql.ORGANIZATION_USAGE_REPORT),
    (usage.top_datasets_by_repositories, catalog_sql.TOP_DATASETS_BY_REPOSITORIES),
    (usage.usage_by_url_host, catalog_sql.USAGE_BY_URL_HOST),
    (usage.first_seen_usage, catalog_sql.FIRST_SEEN_USAGE),
    (usage.heavy_hitter_urls, catalog_sql.HEAVY_HITTER_URLS),
    (usage.url_variant_hits, catalog_sql.URL_VARIANT_HITS),
    (usage.dataset_license_usage, catalog_sql.DATASET_LICENSE_USAGE),
    (usage.organization_reach_over_time, catalog_sql.ORGANIZATION_REACH_OVER_TIME),
    (usage.stale_used_resources, catalog_sql.STALE_USED_RESOURCES),
]

FOLDERS = ["sf0.001", "sf0.01", "odd"]


def _folder(name: str) -> str:
    path = os.path.join(data_root(), name)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is missing")
    return path


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_sql(spark, folder, job, sql):
    base = _folder(folder)
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", FOLDERS)
def test_ordered_counts_are_non_increasing(spark, folder):
    base = _folder(folder)
    for job in (catalog.datasets_by_resource_count, catalog.organizations_by_resource_count):
        values = [r["resources_count"] for r in job(spark, base).collect()]
        assert values == sorted(values, reverse=True)


@pytest.mark.parametrize("folder", FOLDERS)
def test_counts_sum_to_lineage(spark, folder):
    """Package counts sum to the lineage rows; a dataset repeated k times
    repeats its count k times, and owner sums carry the dataset counts."""
    base = _folder(folder)
    n = catalog.resources_with_lineage(spark, base).count()
    per_pkg = {r["package_id"]: r["values_count"]
               for r in catalog.resources_per_package(spark, base).collect()}
    assert sum(per_pkg.values()) == n
    repeats = Counter(r["id"] for r in catalog.final_datasets(spark, base).collect())
    expected = sum(v * max(1, repeats.get(k, 0)) for k, v in per_pkg.items())
    ds_total = sum(r["resources_count"] for r in catalog.dataset_resource_counts(spark, base).collect())
    assert ds_total == expected
    owner_total = sum(r["values_count"] for r in catalog.resources_per_owner(spark, base).collect())
    assert owner_total == ds_total


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_dedup_does_not_depend_on_partitioning(spark, folder):
    base = _folder(folder)
    from datatrail.operators import clean
    from datatrail.sources.tables import read_table
    raw = read_table(spark, base, "catalog_resources")
    a = {tuple(r) for r in clean.clean_resources(raw).collect()}
    b = {tuple(r) for r in clean.clean_resources(raw.repartition(7, "url")).collect()}
    assert a == b
    again = {tuple(r) for r in clean.clean_resources(clean.clean_resources(raw)).collect()}
    assert again == a
