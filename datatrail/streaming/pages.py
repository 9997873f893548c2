"""Ingest landed catalog page files as they arrive.

Files are picked up by the file stream source, which records in its
checkpoint which files it has processed. The names of ingested pages are kept in a
table, so a page file landed twice is ingested once, while a page fetched again under a
new file name counts again. Only names are compared and shuffled, not page bodies. Good
pages become raw dataset rows; bad pages go to the quarantine table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.schemas import CATALOG_PAGES_SCHEMA
from datatrail.sources import pages as P
from datatrail.sources.storage import read_or_empty
from datatrail.streaming.sinks import run_available, write_epoch


def ingest_page_files(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                      max_files_per_trigger: int = 16) -> None:
    """Process every page file landed so far under ``landing_dir`` (Parquet
    files of page rows) and append the results under ``out_root``."""
    pages = (spark.readStream.schema(CATALOG_PAGES_SCHEMA)
             .option("maxFilesPerTrigger", max_files_per_trigger)
             .parquet(landing_dir)
             .select("*", F.struct("_metadata.file_path", "_metadata.row_index").alias("_place")))

    def process(batch: DataFrame, epoch_id: int) -> None:
        # A replayed epoch may find its own names in the table, so only earlier ones count.
        earlier = read_or_empty(batch.sparkSession, f"{out_root}/page_files", "file_name string, epoch long")
        first = (batch.groupBy("file_name").agg(F.min("_place").alias("_place"))
                 .join(earlier.where(F.col("epoch") < epoch_id), "file_name", "left_anti").persist())
        # One micro-batch has few names: the trigger limits its files.
        new = batch.join(F.broadcast(first.select("_place")), "_place", "left_semi").drop("_place")
        parsed = P.parse_pages(new).select(*P.PAGE_COLUMNS, "_good", "_reason", "_doc").persist()
        good = parsed.where(F.col("_good"))
        pkgs = good.select(*P.PAGE_COLUMNS,
                           F.posexplode("_doc.result.results").alias("position", "pkg"))
        write_epoch(P.shred_datasets(pkgs, "site", "file_name"), f"{out_root}/raw_datasets", epoch_id)
        bad = parsed.where(~F.col("_good")).select(
            "file_name", "site", "run", "page_offset", F.col("_reason").alias("reason"))
        write_epoch(bad, f"{out_root}/quarantine", epoch_id)
        write_epoch(first.select("file_name"), f"{out_root}/page_files", epoch_id)
        parsed.unpersist()
        first.unpersist()

    run_available(pages.writeStream.foreachBatch(process), checkpoint)


def ingested_datasets(spark: SparkSession, out_root: str) -> DataFrame:
    """The raw datasets ingested so far, with site and source file name."""
    return spark.read.parquet(f"{out_root}/raw_datasets").drop("epoch")


def quarantined_pages(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.parquet(f"{out_root}/quarantine").drop("epoch")
