"""Refresh every layer for all portals and download runs at once.

A site's download run is a catalog of its own. All of them go through one chain of keyed
steps, so the number of Spark jobs does not grow with the number of runs. The tables stand
under one root:

* ``raw`` and ``clean`` hold a run's rows under the batch that last loaded it. A run is
  loaded again when it has page files that no committed batch knows, and its new rows
  count from the moment the batch is committed. A refresh that dies leaves nothing visible,
  and the next one takes up the same runs.
* ``final`` is built from the stored clean layer for all runs, as search hits may be new for
  any of them.
* ``snapshots`` keeps the datasets of each site as every refresh found them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.operators import clean, counts, lineage, quality, usage
from datatrail.session import work_dir
from datatrail.sources import pages as P
from datatrail.sources import storage
from datatrail.sources.tables import read_table

RUN = ["site", "run"]
FILES = "site string, run string, file_name string, load_batch string"


def _load_runs(spark: SparkSession, pages: DataFrame, root: str) -> None:
    """Load the raw and clean tables of all runs that have new page files."""
    files = [*RUN, "file_name"]
    known = storage.read_or_empty(spark, f"{root}/files", FILES)
    new = pages.select(*files).join(known, files, "left_anti").select(*RUN).distinct()
    if new.isEmpty() and not known.isEmpty():
        return
    batch = storage.batch_label()

    def store(layer: str, **tables: DataFrame) -> list[DataFrame]:
        def write(name: str, df: DataFrame) -> DataFrame:
            path = f"{root}/{layer}/{name}/load_batch={batch}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.schema(df.schema).parquet(path)
        return storage.run_concurrently([lambda n=n, df=df: write(n, df) for n, df in tables.items()])

    [parsed] = store("staging", pages=P.parse_pages(pages.join(new, RUN, "left_semi")).select(
        *P.PAGE_COLUMNS, "_good", "_reason", "_doc"))
    pkgs = parsed.where("_good").select(*P.PAGE_COLUMNS, F.posexplode("_doc.result.results").alias("position", "pkg"))
    datasets, resources, organizations, *_ = store(
        "raw", datasets=P.shred_datasets(pkgs, *RUN), resources=P.shred_resources(pkgs, *RUN),
        organizations=P.shred_organizations(pkgs, *RUN), tags=P.shred_tags(pkgs, *RUN),
        quarantine=parsed.where("not _good").select(*files, "page_offset", F.col("_reason").alias("reason")))
    [clean_resources] = store("clean", resources=clean.dedup_resources(clean.valid_resources(resources), RUN))
    json_resources = clean.json_resources(clean_resources)
    [clean_datasets] = store("clean", datasets=clean.clean_datasets(datasets, json_resources, RUN))
    [clean_organizations] = store("clean", organizations=clean.clean_organizations(organizations, clean_datasets, RUN))
    store("clean", data_tests=quality.test_summary(
        {"json_resources": json_resources, "clean_datasets": clean_datasets, "clean_organizations": clean_organizations}, by=RUN))
    storage.write_snapshot(datasets, f"{root}/snapshots/datasets", batch)
    parsed.select(*files, F.lit(batch).alias("load_batch")).write.mode("append").parquet(f"{root}/files")


def current_rows(spark: SparkSession, root: str, table: str) -> DataFrame:
    """The rows of a raw or clean table, such as ``clean/datasets``, from the batch that last
    loaded their run."""
    latest = spark.read.schema(FILES).parquet(f"{root}/files").groupBy(*RUN).agg(F.max("load_batch").alias("load_batch"))
    return spark.read.parquet(f"{root}/{table}").join(latest, [*RUN, "load_batch"], "left_semi").drop("load_batch")


def refresh_all(spark: SparkSession, pages: DataFrame, hits: DataFrame, root: str) -> dict[str, DataFrame]:
    """Bring all layers under ``root`` up to date and return the final tables:
    resources_with_lineage, dataset_resource_counts, organization_resource_counts and
    resource_repository_mappings (its distinct rows), each with its site and run.

    Running again on the same pages and hits changes no row.
    """
    _load_runs(spark, pages, root)
    resources, datasets, organizations = (current_rows(spark, root, f"clean/{name}") for name in ("resources", "datasets", "organizations"))

    def store(name: str, df: DataFrame) -> DataFrame:
        return storage.materialize_table(df, f"{root}/final", name)

    rows = store("resources_with_lineage", lineage.resources_with_lineage(resources, datasets, organizations, RUN))

    def count_tables() -> tuple[DataFrame, DataFrame]:
        per_dataset = store("dataset_resource_counts", counts.dataset_resource_counts(counts.resources_per_package(rows, RUN), datasets, RUN))
        return per_dataset, store("organization_resource_counts", counts.organization_resource_counts(
            counts.resources_per_owner(per_dataset, RUN), organizations, RUN))

    used = lineage.distinct_usage(rows, hits, RUN).select(*RUN, "resource_id", "repository", "dataset_id", "organization_id").distinct()
    (per_dataset, per_organization), mappings = storage.run_concurrently(
        [count_tables, lambda: store("resource_repository_mappings", used)])
    return {"resources_with_lineage": rows, "dataset_resource_counts": per_dataset,
            "organization_resource_counts": per_organization, "resource_repository_mappings": mappings}


def _refresh(spark: SparkSession, base_dir: str, root: str) -> dict[str, DataFrame]:
    return refresh_all(spark, read_table(spark, base_dir, "portal_recrawls"), read_table(spark, base_dir, "search_hits"), root)


def full_refresh(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Which repositories use which resources, for every portal and download run. All layers
    are stored under ``root``, where later refreshes continue; without one, in a new folder
    of the session."""
    return _refresh(spark, base_dir, root or work_dir(spark, "refresh"))["resource_repository_mappings"]


def usage_by_tag(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Which topics reach source code: per portal, run and tag, its datasets, those used and
    the repositories using them."""
    root = root or work_dir(spark, "refresh")
    mappings = _refresh(spark, base_dir, root)["resource_repository_mappings"]
    return usage.usage_by_tag(current_rows(spark, root, "raw/tags"), current_rows(spark, root, "clean/datasets"), mappings, RUN)
