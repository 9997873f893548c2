"""Keyed merges and run-to-run comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from datatrail.sources import storage

UPSERT_COLUMNS = ["id", "name", "title", "owner_org", "metadata_modified"]


def newest_per_id(rows: DataFrame) -> DataFrame:
    """One row per non-NULL id: the occurrence with the greatest
    metadata_modified (NULL lowest); ties go to the greatest remaining values.

    The rule is commutative and associative, so merging in any order or in
    several runs gives the same table, and the aggregation combines map-side.
    """
    packed = F.max(F.struct("metadata_modified", "name", "title", "owner_org")).alias("_w")
    return (rows.where(F.col("id").isNotNull())
            .groupBy("id").agg(packed)
            .select("id", "_w.name", "_w.title", "_w.owner_org", "_w.metadata_modified"))


def merge_into(spark: SparkSession, rows: DataFrame, root: str, current: DataFrame | None,
               pick) -> DataFrame:
    """Merge ``rows`` into the current-state table with the keyed rule
    ``pick`` (a function from the union of old and new rows to the merged
    table).

    Each merge writes a new version folder under ``root`` and returns it read
    back; the previous version stays readable until the new one is complete,
    so a failed merge leaves the table as it was.
    """
    merged = pick(rows if current is None else current.unionByName(rows))
    path = f"{root}/version={storage.batch_label()}"
    merged.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def merge_latest(spark: SparkSession, rows: DataFrame, root: str,
                 current: DataFrame | None) -> DataFrame:
    """Merge new dataset rows into the current-state datasets table."""
    return merge_into(spark, rows.select(*UPSERT_COLUMNS), root, current, newest_per_id)


def run_changes(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """(site, run, id, change) between each download run of a site and the one before it:
    ids that are new ('added'), gone ('removed'), or in both with a different greatest
    metadata_modified ('modified').

    ``rows`` has site, run, id and metadata_modified; ``runs`` has the site, run and
    ``run_at`` (its order) of every run, those without any dataset included.
    """
    in_site = Window.partitionBy("site").orderBy("run_at")
    runs = runs.select("site", "run", F.row_number().over(in_site).alias("_no"), F.lead("run").over(in_site).alias("_next"))
    seen = (rows.where(F.col("id").isNotNull()).groupBy("site", "run", "id")
            .agg(F.max("metadata_modified").alias("_modified")).join(runs, ["site", "run"]))
    history = Window.partitionBy("site", "id").orderBy("_no")
    was_there = F.coalesce(F.lag("_no").over(history) == F.col("_no") - 1, F.lit(False))
    stays = F.coalesce(F.lead("_no").over(history) == F.col("_no") + 1, F.lit(False))
    same = F.lag("_modified").over(history).eqNullSafe(F.col("_modified"))
    here = F.when(~was_there & (F.col("_no") > 1), "added").when(was_there & ~same, "modified")
    gone = F.when(~stays & F.col("_next").isNotNull(), "removed")
    changes = seen.select("site", "id", F.array(
        F.struct("run", here.alias("change")),
        F.struct(F.col("_next").alias("run"), gone.alias("change"))).alias("_changes"))
    return (changes.select("site", "id", F.inline("_changes"))
            .where(F.col("change").isNotNull()).select("site", "run", "id", "change"))
