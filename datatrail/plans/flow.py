"""The shared chain from raw catalog tables to the usage mapping.

``CatalogFlow`` names each intermediate result once; every property builds a
lazy DataFrame, so a job only pays for the steps its output needs and
Catalyst prunes the columns it does not read. ``resource_keys``, ``json_keys`` and
``lineage_keys`` hold the key columns of ``clean_resources``, ``json_resources`` and
``lineage`` and are far cheaper, as no other column is read.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from datatrail.operators import clean, counts, lineage
from datatrail.sources import search
from datatrail.sources.tables import Tables


class CatalogFlow:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.tables = Tables(spark, base_dir)

    @cached_property
    def raw_resources(self) -> DataFrame:
        return self.tables.catalog_resources

    @cached_property
    def raw_datasets(self) -> DataFrame:
        return self.tables.catalog_datasets

    @cached_property
    def raw_organizations(self) -> DataFrame:
        return self.tables.catalog_organizations

    @cached_property
    def hits(self) -> DataFrame:
        return self.tables.search_hits

    @cached_property
    def valid_resources(self) -> DataFrame:
        return clean.valid_resources(self.raw_resources)

    @cached_property
    def clean_resources(self) -> DataFrame:
        return clean.dedup_resources(self.valid_resources)

    @cached_property
    def json_resources(self) -> DataFrame:
        return clean.json_resources(self.clean_resources)

    @cached_property
    def resource_keys(self) -> DataFrame:
        return clean.resource_keys(self.valid_resources)

    @cached_property
    def json_keys(self) -> DataFrame:
        return clean.json_resources(self.resource_keys)

    @cached_property
    def clean_datasets(self) -> DataFrame:
        return clean.clean_datasets(self.raw_datasets, self.json_keys)

    @cached_property
    def clean_organizations(self) -> DataFrame:
        return clean.clean_organizations(self.raw_organizations, self.clean_datasets)

    @cached_property
    def search_results(self) -> DataFrame:
        return search.search_results_ingest(self.hits)

    @cached_property
    def lineage(self) -> DataFrame:
        return lineage.resources_with_lineage(
            self.clean_resources, self.clean_datasets, self.clean_organizations)

    @cached_property
    def lineage_keys(self) -> DataFrame:
        return lineage.resources_with_lineage(
            self.resource_keys, self.clean_datasets, self.clean_organizations)

    @cached_property
    def mapping(self) -> DataFrame:
        return lineage.resource_repository_mappings(self.lineage_keys, self.search_results)

    @cached_property
    def usage(self) -> DataFrame:
        return lineage.distinct_usage(self.lineage_keys, self.search_results)

    @cached_property
    def per_package(self) -> DataFrame:
        return counts.resources_per_package(self.lineage_keys)

    @cached_property
    def dataset_counts(self) -> DataFrame:
        return counts.dataset_resource_counts(self.per_package, self.clean_datasets)

    @cached_property
    def per_owner(self) -> DataFrame:
        return counts.resources_per_owner(self.dataset_counts)

    @cached_property
    def organization_counts(self) -> DataFrame:
        return counts.organization_resource_counts(self.per_owner, self.clean_organizations)
