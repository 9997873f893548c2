"""What changed in a portal's resources from one download run to the next.

A resource's state in a run is its last appearance there: on the page fetched last
(ties: the greatest file name), and last on that page. The runs of a site are ordered by
the first fetch of their good pages, ties by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def resource_states(pkgs: DataFrame) -> DataFrame:
    """One row per site, run and resource id with its package_id, format and url.
    Resources without an id are left out."""
    listed = (pkgs.select("site", "run", "fetched_at", "file_name", "position",
                          F.posexplode("pkg.resources").alias("_at", "r"))
              .where(F.coalesce(F.col("r.id") != "", F.lit(False))))
    latest = F.max(F.struct("fetched_at", "file_name", "position", "_at", "r.package_id", "r.format", "r.url"))
    return (listed.groupBy("site", "run", F.col("r.id").alias("resource_id")).agg(latest.alias("_s"))
            .select("site", "run", "resource_id", "_s.package_id", "_s.format", "_s.url"))


def run_order(good_pages: DataFrame) -> DataFrame:
    """Per site and run: ``run_at``, which orders the runs of a site, and ``last_run``."""
    runs = (good_pages.groupBy("site", "run").agg(F.min("fetched_at").alias("_first"))
            .select("site", "run", F.struct("_first", "run").alias("run_at")))
    last = runs.groupBy("site").agg(F.max("run_at").alias("_last"))
    return runs.join(last, "site").select("site", "run", "run_at", (F.col("run_at") == F.col("_last")).alias("last_run"))


def _same_format(a: Column, b: Column) -> Column:
    def plain(c: Column) -> Column:
        return F.regexp_replace(F.lower(F.coalesce(c, F.lit(""))), r"^\s+|\s+$", "")
    return plain(a) == plain(b)


def format_drift(states: DataFrame, runs: DataFrame) -> DataFrame:
    """Resources whose format or URL differs from their state in the latest earlier run
    that lists them. Formats compare without case and outer white space."""
    before = Window.partitionBy("site", "resource_id").orderBy("run_at")
    pairs = (states.join(runs, ["site", "run"])
             .withColumn("_old", F.lag(F.struct("run", "format", "url")).over(before))
             .where(F.col("_old").isNotNull()))
    changed = pairs.select(
        "site", "resource_id", "package_id", F.col("_old.run").alias("from_run"), F.col("run").alias("to_run"),
        F.col("_old.format").alias("old_format"), F.col("format").alias("new_format"),
        F.col("_old.url").alias("old_url"), F.col("url").alias("new_url"),
        (~_same_format(F.col("_old.format"), F.col("format"))).alias("format_changed"),
        (F.coalesce("_old.url", F.lit("")) != F.coalesce("url", F.lit(""))).alias("url_changed"))
    return changed.where(F.col("format_changed") | F.col("url_changed"))


def moved_url_references(states: DataFrame, runs: DataFrame, hits: DataFrame) -> DataFrame:
    """Code that uses a URL which no portal lists any more, with the resource's
    present URL (NULL when its site dropped it) and the last run that listed the old one."""
    known = states.join(runs, ["site", "run"])
    current = known.where("last_run").select("site", "resource_id", F.col("url").alias("current_url"))
    listed = current.select(F.col("current_url").alias("outdated_url"))
    outdated = (known.where(~F.col("last_run") & (F.col("url") != ""))
                .groupBy("site", "resource_id", F.col("url").alias("outdated_url"))
                .agg(F.max("run_at").alias("_listed"))
                .join(listed, "outdated_url", "left_anti")
                .join(current, ["site", "resource_id"], "left"))
    used = hits.select(F.col("resource_url").alias("outdated_url"), "repository", "path").distinct()
    return outdated.join(used, "outdated_url").select(
        "site", "resource_id", "outdated_url", "repository", "path", "current_url",
        F.col("_listed.run").alias("last_listed_run"))
