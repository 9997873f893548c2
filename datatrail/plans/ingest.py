"""Jobs over landed catalog pages: scan, shred, quarantine, load, snapshot,
compare download runs and keep a current-state dataset table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datatrail.operators import history, recrawls, upsert
from datatrail.schemas import DATASET_SCHEMA, ORGANIZATION_COLUMNS, ORGANIZATION_SCHEMA, PACKAGE_SCHEMA
from datatrail.session import work_dir
from datatrail.sources import pages as P
from datatrail.sources import storage
from datatrail.sources.tables import read_table


def _packages(spark: SparkSession, base_dir: str, package: T.StructType) -> DataFrame:
    return P.packages(read_table(spark, base_dir, "catalog_pages"), package)


def _members(*names: str) -> T.StructType:
    return T.StructType([PACKAGE_SCHEMA[name] for name in names])


def catalog_json_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per package occurrence of every good page."""
    return P.catalog_json_scan(_packages(spark, base_dir, P.PACKAGE_OUTLINE))


def shred_datasets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 23 scalar dataset columns of every package."""
    return P.shred_datasets(_packages(spark, base_dir, DATASET_SCHEMA))


def shred_resources(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per nested resource of every package."""
    return P.shred_resources(_packages(spark, base_dir, _members("resources")))


def shred_organizations(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per distinct publishing organization."""
    return P.shred_organizations(_packages(spark, base_dir, _members("organization")))


def shred_tags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset-to-tag rows."""
    return P.shred_tags(_packages(spark, base_dir, _members("id", "tags")))


def shred_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dataset-to-group rows."""
    return P.shred_groups(_packages(spark, base_dir, _members("id", "groups")))


def shred_extras(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key/value metadata rows of each dataset."""
    return P.shred_extras(_packages(spark, base_dir, _members("id", "extras")))


def shred_relationships(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct dataset-to-dataset links."""
    return P.shred_relationships(_packages(spark, base_dir, _members("relationships_as_subject", "relationships_as_object")))


def quarantine_bad_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pages to fetch again, with the reason."""
    return P.quarantine_bad_pages(read_table(spark, base_dir, "catalog_pages"))


def snapshot_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Datasets added, removed or modified between each download run of a site
    and the one before it."""
    pages = read_table(spark, base_dir, "catalog_pages")
    datasets = P.packages(pages, _members("id", "metadata_modified")).select("site", "run", "pkg.id", "pkg.metadata_modified")
    return upsert.run_changes(datasets, recrawls.run_order(P.good_pages(pages)))


def dataset_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current-state datasets keyed by id, merged one download run at a time
    (in order of first fetch), newest metadata winning. The merge rule does
    not depend on the order, so the result equals one merge of all pages."""
    pages = read_table(spark, base_dir, "catalog_pages")
    root = work_dir(spark, "dataset-upsert")
    runs = [r["run"] for r in pages.groupBy("run").agg(F.min("fetched_at").alias("_t"))
            .orderBy("_t", "run").collect()]
    current = None
    for run in runs:
        rows = P.shred_datasets(P.packages(pages.where(F.col("run") == run), DATASET_SCHEMA))
        current = upsert.merge_latest(spark, rows, f"{root}/datasets", current)
    if current is None:
        return upsert.newest_per_id(P.shred_datasets(P.packages(pages, DATASET_SCHEMA)))
    return current


def resource_format_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resources whose format or URL changed between download runs."""
    pages = read_table(spark, base_dir, "portal_recrawls")
    return recrawls.format_drift(recrawls.resource_states(P.packages(pages, _members("resources"))), recrawls.run_order(P.good_pages(pages)))


def moved_url_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code that uses resource URLs which their portal has changed or dropped."""
    pages = read_table(spark, base_dir, "portal_recrawls")
    return recrawls.moved_url_references(recrawls.resource_states(P.packages(pages, _members("resources"))), recrawls.run_order(P.good_pages(pages)),
                                         read_table(spark, base_dir, "search_hits"))


def usage_as_listed(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Code-search hits with the resource as its portal listed it at the time. The history of
    all resources is stored under ``root``, or in a new folder of the session."""
    pkgs = P.packages(read_table(spark, base_dir, "portal_recrawls"), _members("resources"))
    stored = storage.materialize_table(history.resource_history(pkgs), root or work_dir(spark, "history"), "resource_history")
    return history.usage_as_listed(stored, read_table(spark, base_dir, "search_hits"))


LAYER_TABLES = ("datasets", "resources", "organizations", "tags", "groups", "extras",
                "relationships", "quarantine")


def load_pages(spark: SparkSession, pages: DataFrame, root: str) -> str:
    """Load landed pages into the raw tables under ``root``.

    Pages whose file name is already in a committed batch are skipped, so
    running again on the same files adds no rows. The good pages are parsed
    once into a staging table from which all raw tables are cut; bad pages go
    to the quarantine table with their reason. Returns the batch label, or
    an empty string when there was nothing new.
    """
    loaded = storage.read_committed(spark, root, "files", schema=_FILES_SCHEMA)
    new = pages.join(loaded.select("file_name"), "file_name", "left_anti")
    batch = storage.batch_label()
    staging = f"{root}/_staging/load_batch={batch}"
    P.parse_pages(new).select(*P.PAGE_COLUMNS, "_good", "_reason", "_doc").write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)
    if staged.limit(1).count() == 0:
        return ""
    good = staged.where(F.col("_good"))
    pkgs = good.select(*P.PAGE_COLUMNS, F.posexplode("_doc.result.results").alias("position", "pkg"))
    bad = staged.where(~F.col("_good")).select(
        "file_name", "site", "run", "page_offset", F.col("_reason").alias("reason"))
    tables = {
        "datasets": P.shred_datasets(pkgs, "site", "file_name"),
        "resources": P.shred_resources(pkgs, "site"),
        "organizations": P.shred_organizations(pkgs),
        "tags": P.shred_tags(pkgs),
        "groups": P.shred_groups(pkgs),
        "extras": P.shred_extras(pkgs),
        "relationships": P.shred_relationships(pkgs),
        "quarantine": bad,
        "files": staged.select("file_name", "site", "run"),
    }
    storage.run_concurrently([
        (lambda df=df, name=name: storage.write_batch(df, root, name, batch))
        for name, df in tables.items()])
    storage.commit(spark, root, batch)
    return batch


_FILES_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("file_name", "site", "run")])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("site", T.StringType()),
    T.StructField("run", T.StringType()), T.StructField("page_offset", T.LongType()),
    T.StructField("reason", T.StringType()),
])


def raw_datasets(spark: SparkSession, root: str) -> DataFrame:
    """The committed raw datasets with their site (and source file)."""
    schema = T.StructType(DATASET_SCHEMA.fields + [T.StructField("site", T.StringType()),
                                                   T.StructField("file_name", T.StringType())])
    return storage.read_committed(spark, root, "datasets", schema=schema)


def raw_organizations(spark: SparkSession, root: str) -> DataFrame:
    """One row per organization id of all committed loads, from the latest that has it."""
    rows = storage.read_committed(spark, root, "organizations", ORGANIZATION_SCHEMA, keep_batch=True)
    latest = F.max(F.struct("load_batch", *ORGANIZATION_COLUMNS)).alias("_o")
    return rows.groupBy("id").agg(latest).select("_o.*").drop("load_batch")


def raw_relationships(spark: SparkSession, root: str) -> DataFrame:
    """The distinct dataset-to-dataset links of all committed loads."""
    columns = ("subject_package_id", "object_package_id", "type", "comment")
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    return storage.read_committed(spark, root, "relationships", schema).distinct()


def catalog_load(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Load the landed pages into raw tables, quarantine bad pages, keep a
    dated snapshot per site, and return the raw datasets with their site.

    The tables stand under ``root``, where later loads add to them; without one,
    in a new folder of the session."""
    root = root or work_dir(spark, "catalog-load")
    pages = read_table(spark, base_dir, "catalog_pages")
    batch = load_pages(spark, pages, root)
    datasets = raw_datasets(spark, root).drop("file_name")
    if batch:
        storage.write_snapshot(datasets, f"{root}/snapshots/datasets", batch)
    return datasets


def snapshot_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load the pages, write one immutable snapshot of the raw datasets per
    site, and report the rows read back from each snapshot.

    Snapshots live in ``site=/snapshot=`` partitions written in append mode,
    so older snapshots and other sites are never touched. The read-back
    filters on the new label, which prunes every other snapshot's folder,
    and counts each site's partition.
    """
    root = work_dir(spark, "snapshot")
    pages = read_table(spark, base_dir, "catalog_pages")
    load_pages(spark, pages, root)
    datasets = raw_datasets(spark, root).drop("file_name")
    label = storage.batch_label()
    snap_root = f"{root}/snapshots/datasets"
    storage.write_snapshot(datasets, snap_root, label)
    back = storage.read_snapshot(spark, snap_root, label=label)
    return back.groupBy("site", "snapshot").agg(F.count(F.lit(1)).alias("rows"))
