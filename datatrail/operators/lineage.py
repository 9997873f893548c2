"""The final layer: resources with their dataset and organization, and the
link from resources to the repositories whose code mentions their URL.

``by`` names the columns that tell several catalogs of one table apart."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.functions.columns import same_keys


def resources_with_dataset(clean: DataFrame, final_ds: DataFrame) -> DataFrame:
    """Every clean resource with the id of its clean dataset, NULL when the
    dataset is not clean. Repeated dataset rows repeat the resource."""
    ds = final_ds.select(F.col("id").alias("dataset_id"))
    return clean.join(ds, clean["package_id"] == ds["dataset_id"], "left")


def resources_with_lineage(clean: DataFrame, final_ds: DataFrame,
                           final_orgs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Clean resources with their dataset id and publishing organization id.

    Both joins keep every resource (left outer). Only the key columns of the
    dataset and organization tables are read, so the scans are pruned to them.
    A resource whose dataset is not clean keeps its package_id with NULL
    lineage ids.
    """
    own = [F.col(c).alias(c) for c in by]
    ds = final_ds.select(*own, F.col("id").alias("dataset_id"), F.col("owner_org").alias("_owner"))
    orgs = final_orgs.select(*own, F.col("id").alias("organization_id"))
    with_ds = clean.join(ds, same_keys(clean, ds, by, "package_id", "dataset_id"), "left").select(
        *(clean[c] for c in clean.columns), "dataset_id", "_owner")
    return left_join_spread(with_ds, orgs, "_owner", "organization_id", "id", by)


def left_join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                     spread_by: str, by: Sequence[str] = ()) -> DataFrame:
    """Left outer equi-join that spreads the rows whose key is NULL. The result has the
    columns of ``left`` without its key, and the right key.

    A NULL key matches nothing, yet a sort-merge join would hash every such row
    into one partition; when most rows have no key (resources without a clean
    dataset have no owner), that partition holds most of the data. A second key
    made of ``spread_by`` deals these rows out; it is 0 for all others.
    """
    deal = F.when(F.col(left_key).isNull(), F.xxhash64(spread_by)).otherwise(F.lit(0).cast("bigint"))
    left, right = left.withColumn("_deal", deal), right.withColumn("_right_deal", F.lit(0).cast("bigint"))
    joined = left.join(right, same_keys(left, right, by, left_key, right_key) & (left["_deal"] == right["_right_deal"]), "left")
    return joined.select(*(left[c] for c in left.columns if c not in (left_key, "_deal")), right[right_key])


def resource_repository_mappings(lineage: DataFrame, hits: DataFrame,
                                 chunk_rows: int = 1 << 20) -> DataFrame:
    """Each lineage row joined to every hit of exactly its URL.

    The result is a bag: m lineage rows and n hits on one URL give m x n rows.
    URLs match byte for byte, with no folding of case, scheme or trailing
    slash.

    Both sides are counted before the shuffle (hits per URL and repository,
    lineage rows per distinct row), so a URL holding a large share of all
    hits moves one row per repository instead of one per hit. The joined
    counts are then expanded back into rows in chunks of at most
    ``chunk_rows``.
    """
    res = (lineage.groupBy(F.col("id").alias("resource_id"), "url", "dataset_id", "organization_id")
           .agg(F.count(F.lit(1)).alias("_m")))
    h = (hits.where(F.col("resource_url").isNotNull())
         .groupBy(F.col("resource_url").alias("url"), "repository")
         .agg(F.count(F.lit(1)).alias("_n")))
    pairs = res.join(h, "url", "inner").select(
        "resource_id", "repository", "dataset_id", "organization_id",
        (F.col("_m") * F.col("_n")).alias("_copies"))
    return expand_counts(pairs, "_copies", chunk_rows)


def expand_counts(df: DataFrame, count_col: str, chunk_rows: int) -> DataFrame:
    """Turn each row with a count of k into k copies (without the count).

    Counts are cut into chunks of at most ``chunk_rows``. The chunks, still one narrow row
    each, are dealt out to all shuffle partitions before they are expanded, so that many
    tasks write the copies of one row. The number of partitions is given because adaptive
    execution would merge these few small rows into one again.
    """
    cols = [c for c in df.columns if c != count_col]
    one, size, n = F.lit(1).cast("bigint"), F.lit(chunk_rows).cast("bigint"), F.col(count_col)
    chunks = (df.where(n > 0).select(*cols, count_col, F.explode(F.sequence(one, n, size)).alias("_from"))
              .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *cols, "_from"))
    upto = F.least(n, F.col("_from") + size - 1)
    return chunks.select(*cols, F.explode(F.sequence(F.col("_from"), upto)).alias("_i")).drop("_i")


def distinct_usage(lineage: DataFrame, hits: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The distinct rows of the mapping, with the resource URL.

    Each side is reduced to its distinct keys before the join, so a URL that
    takes a large share of all hits shuffles once per distinct repository
    instead of once per hit, and repeated dataset rows collapse. Consumers that
    count distinct values get the same answers as over the full mapping.
    """
    res = lineage.select(*by, F.col("id").alias("resource_id"), "url", "dataset_id",
                         "organization_id").distinct()
    h = (hits.select(F.col("resource_url").alias("url"), "repository")
         .where(F.col("url").isNotNull()).distinct())
    return res.join(h, "url", "inner")
