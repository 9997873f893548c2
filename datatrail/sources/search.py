"""Code-search hits: the search-results and line-match tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def search_results_ingest(hits: DataFrame) -> DataFrame:
    """One row per hit, repeats and re-run batches kept, nothing cleaned."""
    return hits.select("resource_url", "repository", "path")


def line_matches_ingest(hits: DataFrame) -> DataFrame:
    """One row per matched line of every hit; empty or NULL lists give none."""
    return (hits.select("resource_url", "repository", "path",
                        F.explode("line_matches").alias("m"))
            .select("resource_url", "repository", "path",
                    F.col("m.line_number").alias("line_number"),
                    F.col("m.line").alias("line")))


def batch_summary(hits: DataFrame) -> DataFrame:
    """Rows and first/last fetch time per staged batch."""
    return hits.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"))
