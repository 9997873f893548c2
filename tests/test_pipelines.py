"""Layer pipelines store the same rows as the lazy jobs they are built from."""

from __future__ import annotations

import os
from collections import Counter

from datatrail.plans import catalog, pipelines
from datatrail.sources.tables import Tables
from tests.conftest import data_root


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_delivery_and_exports(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    final = pipelines.build_final_layer(spark, Tables(spark, base), scratch)
    assert bag(final["resource_repository_mappings"]) == bag(catalog.resource_repository_mappings(spark, base))
    assert bag(final["resources_with_lineage"]) == bag(catalog.resources_with_lineage(spark, base))
    assert bag(final["organization_resource_counts"]) == bag(catalog.organization_resource_counts(spark, base))
    values = [r["resources_count"] for r in final["dataset_resource_counts"].collect()]
    assert values == sorted(values, reverse=True)
    for fmt in ("parquet", "json"):
        rows = {r["table_name"]: r["rows"]
                for r in pipelines.export_final_tables(final, f"{scratch}/{fmt}", fmt).collect()}
        assert rows == {name: df.count() for name, df in final.items()}


def test_clean_layer_report(spark, scratch):
    base = os.path.join(data_root(), "sf0.001")
    layer = pipelines.build_clean_layer(spark, Tables(spark, base), scratch)
    assert bag(layer["clean_datasets"]) == bag(catalog.clean_datasets(spark, base))
    assert bag(layer["data_tests"]) == bag(catalog.data_tests(spark, base))
