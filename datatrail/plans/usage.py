"""Jobs that analyse who uses which catalog data.

They all start from the distinct usage rows (resource, repository, dataset,
organization): distinct counts and graph edges are the same over the distinct
rows as over the full mapping, and far cheaper to compute.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.operators import graph, lineage, similarity, sketches, usage
from datatrail.plans.flow import CatalogFlow
from datatrail.session import checkpoint_dir


def usage_graph(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed edges repository -> resource -> dataset -> organization."""
    return graph.usage_graph(CatalogFlow(spark, base_dir).usage)


def resource_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repositories using each resource."""
    return usage.usage_counts(CatalogFlow(spark, base_dir).usage, "resource_id")


def dataset_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repositories using each dataset."""
    return usage.usage_counts(CatalogFlow(spark, base_dir).usage, "dataset_id")


def organization_usage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct repositories using each organization."""
    return usage.usage_counts(CatalogFlow(spark, base_dir).usage, "organization_id")


def approx_repositories_per_organization(spark: SparkSession, base_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct repositories per organization."""
    return usage.approx_usage_counts(CatalogFlow(spark, base_dir).usage, "organization_id")


def dataset_co_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of datasets used by the same repositories."""
    checkpoint_dir(spark)
    return graph.dataset_co_usage(CatalogFlow(spark, base_dir).usage)


def usage_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected components of the usage graph."""
    checkpoint_dir(spark)
    return graph.connected_components(usage_graph(spark, base_dir))


def usage_graph_cores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How deep every repository and dataset sits in the densely linked core of usage."""
    checkpoint_dir(spark)
    used = CatalogFlow(spark, base_dir).usage.where("repository is not null and dataset_id is not null")
    return graph.core_numbers(used.select(F.concat(F.lit("repo:"), "repository").alias("src"),
                                          F.concat(F.lit("ds:"), "dataset_id").alias("dst")))


def usage_node_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-walk rank of every node of the usage graph."""
    checkpoint_dir(spark)
    return graph.node_rank(usage_graph(spark, base_dir))


def resource_count_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate quantiles of the number of resources per package."""
    return sketches.value_quantiles(CatalogFlow(spark, base_dir).per_package, "values_count")


def heavy_hitter_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource URLs holding at least 1% of all code-search hits."""
    hits = CatalogFlow(spark, base_dir).hits
    return sketches.heavy_hitters(hits, "resource_url", 0.01)


def near_duplicate_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of raw dataset ids with nearly the same title and notes."""
    checkpoint_dir(spark)
    return similarity.near_duplicate_datasets(CatalogFlow(spark, base_dir).raw_datasets)


def unused_json_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean datasets none of whose resources is used in code."""
    f = CatalogFlow(spark, base_dir)
    return usage.unused_json_datasets(f.clean_datasets, f.json_keys, f.usage)


def organization_usage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per clean organization: datasets, resources, used resources, repositories."""
    f = CatalogFlow(spark, base_dir)
    return usage.organization_usage_report(f.clean_organizations, f.clean_datasets, f.lineage_keys, f.usage)


def repository_usage_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per using repository: resources, datasets, organizations and stars."""
    f = CatalogFlow(spark, base_dir)
    return usage.repository_usage_profile(f.usage, f.tables.repo_stats)


def top_datasets_by_repositories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 100 datasets used by the most repositories, ties at the cut kept."""
    counts = usage.usage_counts(CatalogFlow(spark, base_dir).usage, "dataset_id")
    return usage.top_by_count(counts.where(F.col("dataset_id").isNotNull()),
                              "dataset_id", "repositories", 100)


def usage_by_url_host(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used resources and using repositories per web host."""
    return usage.usage_by_url_host(CatalogFlow(spark, base_dir).usage)


def first_seen_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each used resource was first seen in code search."""
    f = CatalogFlow(spark, base_dir)
    return usage.first_seen_usage(f.lineage_keys, f.hits)


def url_variant_hits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hits whose URL is a variant (case, scheme, query, trailing slash) of a
    clean resource URL but not the URL itself."""
    f = CatalogFlow(spark, base_dir)
    return usage.url_variant_hits(f.resource_keys, f.hits)


def dataset_license_usage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct datasets and repositories per (data license, code license)."""
    f = CatalogFlow(spark, base_dir)
    return usage.dataset_license_usage(f.usage, f.clean_datasets, f.tables.repo_stats)


def organization_reach_over_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories first reached per organization and month, with totals."""
    f = CatalogFlow(spark, base_dir)
    return usage.organization_reach_over_time(f.lineage_keys, f.hits)


def stale_used_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Used resources last changed over a year before code first used them."""
    f = CatalogFlow(spark, base_dir)
    return usage.stale_used_resources(f.clean_resources, f.hits)


def repository_dataset_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last code-search batch in which a repository used a dataset."""
    f = CatalogFlow(spark, base_dir)
    resources = lineage.resources_with_dataset(f.resource_keys, f.clean_datasets)
    return usage.repository_dataset_lifetime(resources, f.hits)
