"""Jobs that find catalog URLs in code and load code-search results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datatrail.operators import code_search
from datatrail.plans.flow import CatalogFlow
from datatrail.session import work_dir
from datatrail.sources import search, storage
from datatrail.sources.tables import read_table


def _line_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    f = CatalogFlow(spark, base_dir)
    return code_search.url_line_matches(f.tables.code_files, code_search.searchable_urls(f.resource_keys, "url"))


def url_line_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every code line mentioning the URL of a clean resource."""
    return _line_matches(spark, base_dir)


def url_search_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-level hits for the URLs of clean resources of every format."""
    f = CatalogFlow(spark, base_dir)
    return code_search.url_file_hits(f.tables.code_files, code_search.searchable_urls(f.resource_keys, "url"))


def url_search_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-level hits for the URLs of JSON resources."""
    f = CatalogFlow(spark, base_dir)
    return code_search.url_file_hits(f.tables.code_files, code_search.searchable_urls(f.json_keys, "url"))


def extended_url_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Code that calls an address below a catalog URL, such as one series of a listed API."""
    f = CatalogFlow(spark, base_dir)
    return code_search.extended_url_references(f.tables.code_files, code_search.searchable_urls(f.resource_keys, "url"))


def code_search_job(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Search the code table for clean resource URLs; store the matched lines
    and the file-level search results, and return the results. The tables stand under
    ``root``, where a later search replaces them; without one, in a new folder of the session."""
    root = root or work_dir(spark, "code-search")
    lines = _line_matches(spark, base_dir)
    lines.write.mode("overwrite").parquet(f"{root}/line_matches")
    stored = spark.read.parquet(f"{root}/line_matches")
    code_search.file_hits(stored).write.mode("overwrite").parquet(f"{root}/search_results")
    return spark.read.parquet(f"{root}/search_results")


def search_results_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per staged hit."""
    return search.search_results_ingest(read_table(spark, base_dir, "search_hits"))


def line_matches_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per matched line of every staged hit."""
    return search.line_matches_ingest(read_table(spark, base_dir, "search_hits"))


def consolidate(spark: SparkSession, hits: DataFrame, root: str, fmt: str = "parquet") -> DataFrame:
    """Replace the consolidated search-results table with every staged hit
    and return the per-batch summary read back from it. Rerunning after new
    batches replaces the table, so no batch is ever held twice. ``fmt`` is
    any file format Spark can write (a table format whose connector is
    installed works the same way)."""
    table = storage.materialize_table(
        hits.select("batch_id", "fetched_at", "resource_url", "repository", "path"),
        root, "search_results", fmt)
    return search.batch_summary(table)


def consolidate_search_batches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Consolidate all staged search batches into one results table."""
    return consolidate(spark, read_table(spark, base_dir, "search_hits"),
                       work_dir(spark, "consolidate"))


def load_search_batches(spark: SparkSession, hits: DataFrame, root: str) -> DataFrame:
    """Load staged hits batch by batch into the search-results and
    line-match tables under ``root``.

    Only batches not yet committed are loaded; each is written whole into its
    own ``batch_id`` partition (dynamic overwrite, so a retried batch replaces
    its partial rows) and then committed. A restart therefore loads exactly
    the missing batches. Returns the committed search results.
    """
    done = _loaded_batches(spark, root)
    todo = hits.join(done, "batch_id", "left_anti")
    label = storage.batch_label()
    results = todo.select("batch_id", "resource_url", "repository", "path")
    storage.write_partition(results, f"{root}/search_results", "batch_id")
    lines = (todo.select("batch_id", "resource_url", "repository", "path",
                         F.explode("line_matches").alias("m"))
             .select("batch_id", "resource_url", "repository", "path",
                     F.col("m.line_number").alias("line_number"), F.col("m.line").alias("line")))
    storage.write_partition(lines, f"{root}/line_matches", "batch_id")
    (todo.select("batch_id").distinct().withColumn("load_batch", F.lit(label))
     .write.mode("append").parquet(f"{root}/_loaded_batches"))
    return committed_search_results(spark, root)


def _loaded_batches(spark: SparkSession, root: str) -> DataFrame:
    loaded = storage.read_or_empty(spark, f"{root}/_loaded_batches",
                                   "batch_id bigint, load_batch string")
    return loaded.select("batch_id").distinct()


RESULT_COLUMNS = "batch_id bigint, resource_url string, repository string, path string"
LINE_COLUMNS = f"{RESULT_COLUMNS}, line_number bigint, line string"


def _committed(spark: SparkSession, root: str, table: str, columns: str) -> DataFrame:
    rows = storage.read_or_empty(spark, f"{root}/{table}", columns)
    return (rows.join(_loaded_batches(spark, root), "batch_id", "left_semi")
            .select(*(c.split()[0] for c in columns.split(", "))))


def committed_search_results(spark: SparkSession, root: str) -> DataFrame:
    """Search results of the batches recorded as loaded."""
    return _committed(spark, root, "search_results", RESULT_COLUMNS)


def committed_line_matches(spark: SparkSession, root: str) -> DataFrame:
    """Matched lines of the batches recorded as loaded."""
    return _committed(spark, root, "line_matches", LINE_COLUMNS)


def snapshot_search_tables(spark: SparkSession, root: str) -> str:
    """Keep a dated copy of the loaded search results and line matches; return its label."""
    return storage.write_table_snapshot(
        {"search_results": committed_search_results(spark, root),
         "line_matches": committed_line_matches(spark, root)}, f"{root}/snapshots")


def search_snapshot_summary(spark: SparkSession, root: str, label: str) -> DataFrame:
    """Per batch of one snapshot, its search results (hits) and matched lines."""
    def rows(table: str, columns: str, hits: int) -> DataFrame:
        kept = storage.read_table_snapshot(spark, f"{root}/snapshots", table, T.StructType.fromDDL(columns), label)
        return kept.select("batch_id", F.lit(hits).alias("hit"))

    both = rows("search_results", RESULT_COLUMNS, 1).unionByName(rows("line_matches", LINE_COLUMNS, 0))
    return both.groupBy(F.lit(label).alias("snapshot"), "batch_id").agg(
        F.sum("hit").cast("long").alias("hits"), F.sum(1 - F.col("hit")).cast("long").alias("line_matches"))


def search_results_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every staged search batch, keep a dated copy of the loaded tables, and
    count what is read back from it."""
    root = work_dir(spark, "search-snapshot")
    load_search_batches(spark, read_table(spark, base_dir, "search_hits"), root)
    return search_snapshot_summary(spark, root, snapshot_search_tables(spark, root))


def search_results_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load every staged search batch exactly once."""
    return load_search_batches(spark, read_table(spark, base_dir, "search_hits"),
                               work_dir(spark, "search-load"))
