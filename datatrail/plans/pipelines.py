"""Multi-table jobs that build and store whole layers.

Each stage writes its tables and the next stage reads them back, which cuts
the lineage (a lost executor recomputes from the stored table, not from the
raw input) and mirrors a layered warehouse: raw, clean, final, exports.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.operators import clean, counts, lineage, quality
from datatrail.session import work_dir
from datatrail.sources import search, storage
from datatrail.sources.tables import Tables


def build_clean_layer(spark: SparkSession, tables: Tables, root: str) -> dict[str, DataFrame]:
    """Write clean_resources, json_resources, clean_datasets and
    clean_organizations under ``root``, then run the id tests on them and
    store the report. Test failures are reported; they never stop the job or
    remove rows. Returns the stored tables read back."""
    def store(df: DataFrame, name: str) -> DataFrame:
        return storage.materialize_table(df, root, name)

    clean_res = store(clean.clean_resources(tables.catalog_resources), "clean_resources")
    json_res = store(clean.json_resources(clean_res), "json_resources")
    clean_ds = store(clean.clean_datasets(tables.catalog_datasets, json_res), "clean_datasets")
    clean_org = store(clean.clean_organizations(tables.catalog_organizations, clean_ds),
                      "clean_organizations")
    report = store(quality.test_summary({
        "json_resources": json_res, "clean_datasets": clean_ds, "clean_organizations": clean_org,
    }), "data_tests")
    return {"clean_resources": clean_res, "json_resources": json_res,
            "clean_datasets": clean_ds, "clean_organizations": clean_org, "data_tests": report}


def catalog_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build and store the clean layer with its test report; return the clean
    datasets."""
    layer = build_clean_layer(spark, Tables(spark, base_dir), work_dir(spark, "clean"))
    return layer["clean_datasets"]


def build_final_layer(spark: SparkSession, tables: Tables, root: str,
                      clean_root: str | None = None) -> dict[str, DataFrame]:
    """Build and store the final layer: datasets, organizations, search
    results, resources with lineage, dataset and organization counts (largest
    first) and the resource-to-repository mapping. It stands on the clean layer
    stored under ``clean_root``, or on one built for it."""
    if clean_root is None:
        layer = build_clean_layer(spark, tables, f"{root}/clean")
    else:
        layer = {name: storage.layer_table_scan(spark, clean_root, name)
                 for name in ("clean_resources", "clean_datasets", "clean_organizations")}

    def store(df: DataFrame, name: str) -> DataFrame:
        return storage.materialize_table(df, f"{root}/final", name)

    final_ds, final_org, hits = storage.run_concurrently([
        lambda: store(layer["clean_datasets"], "datasets"),
        lambda: store(layer["clean_organizations"], "organizations"),
        lambda: store(search.search_results_ingest(tables.search_hits), "search_results"),
    ])
    lin = store(lineage.resources_with_lineage(layer["clean_resources"], final_ds, final_org),
                "resources_with_lineage")

    def count_tables():
        ds_counts = store(counts.by_resource_count(
            counts.dataset_resource_counts(counts.resources_per_package(lin), final_ds)),
            "dataset_resource_counts")
        org_counts = store(counts.by_resource_count(
            counts.organization_resource_counts(counts.resources_per_owner(ds_counts), final_org)),
            "organization_resource_counts")
        return ds_counts, org_counts

    (ds_counts, org_counts), mapping = storage.run_concurrently([
        count_tables,
        lambda: store(lineage.resource_repository_mappings(lin, hits), "resource_repository_mappings"),
    ])
    # Files are read back in any order, so the counts are sorted for whoever reads them next.
    return {"datasets": final_ds, "organizations": final_org, "search_results": hits,
            "resources_with_lineage": lin,
            "dataset_resource_counts": counts.by_resource_count(ds_counts),
            "organization_resource_counts": counts.by_resource_count(org_counts),
            "resource_repository_mappings": mapping}


def export_final_tables(final: dict[str, DataFrame], root: str, fmt: str = "parquet") -> DataFrame:
    """Export every final table as a file set; return (table_name, rows) with
    the rows counted from the files read back."""
    names = list(final)
    backs = storage.run_concurrently([
        (lambda name=name: storage.export_table(final[name], f"{root}/{name}", fmt))
        for name in names])
    counted = [back.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
               for name, back in zip(names, backs)]
    return reduce(DataFrame.unionByName, counted)


def data_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the final layer from the raw tables and staged hits, export it
    as files, and return the resource-to-repository mapping."""
    root = work_dir(spark, "delivery")
    final = build_final_layer(spark, Tables(spark, base_dir), root)
    export_final_tables(final, f"{root}/exports").collect()
    return final["resource_repository_mappings"]


def export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the final layer and deliver each table as files."""
    root = work_dir(spark, "export")
    final = build_final_layer(spark, Tables(spark, base_dir), root)
    return export_final_tables(final, f"{root}/exports")


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def load_raw_tables(spark: SparkSession, inputs: dict[str, DataFrame], database: str,
                    location: str) -> DataFrame:
    """Create each raw table in ``database`` if missing, with the column names
    and types of its input, and append the rows. Returns (table_name, rows)
    counted from the tables read back."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{location}'")
    counted = []
    for name, df in inputs.items():
        table = f"`{database}`.`{name}`"
        spark.sql(f"CREATE TABLE IF NOT EXISTS {table} ({_ddl(df)}) USING parquet "
                  f"LOCATION '{location}/{name}'")
        df.to(spark.table(table).schema).write.insertInto(table)
        counted.append(spark.table(table).agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(name).alias("table_name"), "rows"))
    return reduce(DataFrame.unionByName, counted)


def raw_table_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the raw resources, datasets and organizations into typed raw
    tables of a new raw database."""
    t = Tables(spark, base_dir)
    root = work_dir(spark, "raw")
    database = "raw_" + root.rsplit("-", 1)[-1]
    return load_raw_tables(spark, {"resources": t.catalog_resources, "datasets": t.catalog_datasets,
                                   "organizations": t.catalog_organizations}, database, root)
