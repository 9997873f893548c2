"""Jobs of the clean and final catalog layers.

Clean layer: validate resources, keep one row per id (greatest name), keep
the JSON ones, and keep the datasets and organizations they reach. Final
layer: attach lineage ids to every clean resource, count resources per
dataset and organization, and link resources to the repositories whose code
mentions their URL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datatrail.operators import clean, counts, lineage, quality
from datatrail.plans.flow import CatalogFlow


def valid_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw resources whose id, package_id and url are present and non-empty."""
    return CatalogFlow(spark, base_dir).valid_resources


def dedup_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One valid row per resource id: the one with the greatest name."""
    return CatalogFlow(spark, base_dir).clean_resources


def json_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean resources whose format mentions JSON in any case."""
    return CatalogFlow(spark, base_dir).json_resources


def json_package_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dataset ids owning at least one JSON resource."""
    return clean.json_package_ids(CatalogFlow(spark, base_dir).json_keys)


def clean_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw datasets with at least one clean JSON resource."""
    return CatalogFlow(spark, base_dir).clean_datasets


def owner_org_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct owners of the clean datasets, NULL included."""
    return clean.owner_org_ids(CatalogFlow(spark, base_dir).clean_datasets)


def clean_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw organizations owning at least one clean dataset."""
    return CatalogFlow(spark, base_dir).clean_organizations


def check_unique_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw resource ids occurring more than once, with their row counts."""
    return quality.check_unique(CatalogFlow(spark, base_dir).raw_resources, "id")


def check_not_null_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw resource rows whose id is NULL."""
    return quality.check_not_null(CatalogFlow(spark, base_dir).raw_resources, "id")


def data_tests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The unique and not-null id tests on the three clean models."""
    f = CatalogFlow(spark, base_dir)
    return quality.test_summary({
        "json_resources": f.json_keys,
        "clean_datasets": f.clean_datasets,
        "clean_organizations": f.clean_organizations,
    })


def final_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean datasets, published unchanged."""
    return CatalogFlow(spark, base_dir).clean_datasets


def final_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean organizations, published unchanged."""
    return CatalogFlow(spark, base_dir).clean_organizations


def final_search_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded code-search hits, published unchanged."""
    return CatalogFlow(spark, base_dir).search_results


def resources_with_dataset(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every clean resource with its clean dataset id (NULL when none)."""
    f = CatalogFlow(spark, base_dir)
    return lineage.resources_with_dataset(f.clean_resources, f.clean_datasets)


def resources_with_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean resources with their dataset and organization ids."""
    return CatalogFlow(spark, base_dir).lineage


def resources_per_package(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lineage rows per package_id."""
    return CatalogFlow(spark, base_dir).per_package


def dataset_resource_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource count per package with the clean dataset's columns."""
    return CatalogFlow(spark, base_dir).dataset_counts


def resources_per_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sum of dataset resource counts per owner organization."""
    return CatalogFlow(spark, base_dir).per_owner


def organization_resource_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resource sum per owner with the clean organization's columns."""
    return CatalogFlow(spark, base_dir).organization_counts


def datasets_by_resource_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset resource counts, largest first."""
    return counts.by_resource_count(CatalogFlow(spark, base_dir).dataset_counts)


def organizations_by_resource_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organization resource counts, largest first."""
    return counts.by_resource_count(CatalogFlow(spark, base_dir).organization_counts)


def resource_repository_mappings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each clean resource linked to every code-search hit of its exact URL,
    with dataset and organization lineage (a bag)."""
    return CatalogFlow(spark, base_dir).mapping


def orphan_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean resources whose package id names no raw dataset."""
    f = CatalogFlow(spark, base_dir)
    return clean.orphan_resources(f.resource_keys, f.raw_datasets)


def format_breakdown(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean resources and their datasets per normalized format."""
    return clean.format_breakdown(CatalogFlow(spark, base_dir).resource_keys)
