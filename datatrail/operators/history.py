"""The history of catalog resources, and code-search hits seen with the catalog of their time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Length in days of the time slices that hits and listings are matched by.
SLICE_DAYS = 32


def resource_history(pkgs: DataFrame) -> DataFrame:
    """One row per site, resource id and time it was listed, with its package_id, format and
    url. It holds from ``valid_from`` until just before ``valid_to``, the next listing, or
    for good where that is NULL.

    Of several listings at one time the one on the page with the greatest file name counts,
    then the last on the page. Resources without an id are left out.
    """
    listed = (pkgs.select("site", "fetched_at", "file_name", "position", F.posexplode("pkg.resources").alias("_at", "r"))
              .where(F.coalesce(F.col("r.id") != "", F.lit(False))))
    last = F.max(F.struct("file_name", "position", "_at", "r.package_id", "r.format", "r.url")).alias("_s")
    states = listed.groupBy("site", F.col("r.id").alias("resource_id"), F.col("fetched_at").alias("valid_from")).agg(last)
    following = Window.partitionBy("site", "resource_id").orderBy("valid_from")
    return states.select("site", "resource_id", "valid_from", F.lead("valid_from").over(following).alias("valid_to"),
                         "_s.package_id", "_s.format", "_s.url")


def _slice(time: Column) -> Column:
    return F.floor(F.datediff(time, F.lit("1970-01-01").cast("date")) / SLICE_DAYS)


def usage_as_listed(history: DataFrame, hits: DataFrame) -> DataFrame:
    """Hits with the resource that their URL belonged to when they were fetched.

    Hits and listings meet by URL and time slice, a listing standing in every slice that it
    holds for up to the latest hit. So a URL that was listed a hundred times, or that takes
    a large share of all hits, is not compared over its whole history in one task.
    """
    found = hits.select(F.col("resource_url").alias("url"), "repository", "path", "fetched_at").where(F.col("url") != "").distinct()
    latest = F.lit(found.agg(F.max(_slice(F.col("fetched_at")))).first()[0]).cast("long")
    begin, end = _slice(F.col("valid_from")), F.least(_slice(F.col("valid_to")), latest)
    held = (history.where((F.col("url") != "") & (begin <= latest)).withColumn("_slice", F.explode(F.sequence(begin, end))))
    during = (F.col("fetched_at") >= F.col("valid_from")) & F.coalesce(F.col("fetched_at") < F.col("valid_to"), F.lit(True))
    return (found.withColumn("_slice", _slice(F.col("fetched_at"))).join(held, ["url", "_slice"]).where(during)
            .select("site", "resource_id", "repository", "path", "fetched_at", "package_id", "format", F.col("valid_from").alias("listed_at")))
