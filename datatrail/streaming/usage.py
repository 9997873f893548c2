"""Running usage counts as code-search batches stream in.

The stream keeps, per (resource URL, repository) pair, the earliest fetch
time seen, as a stateful aggregation whose state lives in the checkpoint and
is spread over tasks by the pair's hash (a popular URL is not one task).
Every micro-batch writes the pairs it changed into its own epoch partition;
the counts are a small aggregation over the stored pairs. Late or repeated
hits only lower a pair's time or change nothing, so they are counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from datatrail.schemas import SEARCH_HITS_SCHEMA
from datatrail.streaming.sinks import run_available, write_epoch


def stream_usage_pairs(spark: SparkSession, landing_dir: str, out_root: str, checkpoint: str,
                       max_files_per_trigger: int = 1) -> None:
    """Process every hit file landed so far under ``landing_dir``."""
    hits = (spark.readStream.schema(SEARCH_HITS_SCHEMA)
            .option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(landing_dir))
    pairs = (hits.where(F.col("resource_url").isNotNull())
             .groupBy("resource_url", "repository")
             .agg(F.min("fetched_at").alias("first_seen")))

    def process(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(batch, f"{out_root}/pairs", epoch_id)

    run_available(pairs.writeStream.outputMode("update").foreachBatch(process), checkpoint)


def usage_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """(resource_url, repositories, first_seen) over the pairs stored so far."""
    pairs = (spark.read.parquet(f"{out_root}/pairs")
             .groupBy("resource_url", "repository")
             .agg(F.min("first_seen").alias("first_seen")))
    return pairs.groupBy("resource_url").agg(
        F.count("repository").alias("repositories"),
        F.min("first_seen").alias("first_seen"))
