"""Who uses what: counts and reports over the resource-to-repository usage.

Most functions take ``usage``, the distinct rows of the mapping with the
resource URL (see ``lineage.distinct_usage``). Distinct counts are the same
over the distinct rows as over the full bag, and far cheaper.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datatrail.functions.columns import canonical_url, url_host


def usage_counts(usage: DataFrame, level: str) -> DataFrame:
    """Distinct non-NULL repositories per value of ``level``
    (resource_id, dataset_id or organization_id); NULL is one group.

    Spark plans the distinct count as two aggregations, first by
    (level, repository), so a hot group is spread over many tasks.
    """
    return usage.groupBy(level).agg(F.count_distinct("repository").alias("repositories"))


def approx_usage_counts(usage: DataFrame, level: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct repositories per group.

    The sketches merge map-side, so no group is ever gathered whole; with the
    default 1% relative standard deviation, estimates stay well inside 5%.
    """
    return usage.groupBy(level).agg(
        F.approx_count_distinct("repository", rsd).cast("double").alias("repositories"))


def latest_by(df: DataFrame, key: str, order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order_col``.

    Written as ``max(struct(order_col, values...))`` so the aggregate combines
    map-side (no group is gathered into one task); ties are broken by the
    remaining values, greatest first, with NULL lowest.
    """
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in value_cols])).alias("_latest")
    return df.groupBy(key).agg(packed).select(
        key, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *value_cols]])


def repository_usage_profile(usage: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Per using repository: distinct resources, datasets and organizations,
    and stars from its latest statistics fetch (NULL when never fetched)."""
    per_repo = (usage.where(F.col("repository").isNotNull())
                .groupBy("repository")
                .agg(F.count_distinct("resource_id").alias("resources"),
                     F.count_distinct("dataset_id").alias("datasets"),
                     F.count_distinct("organization_id").alias("organizations")))
    stars = latest_by(repo_stats.where(F.col("repository").isNotNull()),
                      "repository", "fetched_at", ["stars"]).select("repository", "stars")
    return per_repo.join(stars, "repository", "left").select(
        "repository", "resources", "datasets", "organizations", "stars")


def organization_usage_report(clean_orgs: DataFrame, clean_ds: DataFrame,
                              lineage: DataFrame, usage: DataFrame) -> DataFrame:
    """Per clean organization: its clean datasets, its resources, the resources
    used in code and the repositories using them; zero when none."""
    orgs = clean_orgs.select(F.col("id").alias("organization_id")).distinct()
    datasets = (clean_ds.groupBy(F.col("owner_org").alias("organization_id"))
                .agg(F.count_distinct("id").alias("datasets")))
    resources = (lineage.groupBy("organization_id")
                 .agg(F.count_distinct("id").alias("resources")))
    used = (usage.groupBy("organization_id")
            .agg(F.count_distinct("resource_id").alias("used_resources"),
                 F.count_distinct("repository").alias("repositories")))
    out = (orgs.join(datasets, "organization_id", "left")
           .join(resources, "organization_id", "left")
           .join(used, "organization_id", "left"))
    return out.select(
        "organization_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("datasets", "resources", "used_resources", "repositories")])


def top_by_count(counts: DataFrame, key: str, value: str, k: int = 100) -> DataFrame:
    """Rows whose rank is at most k, where rank = 1 + the number of rows with
    a greater value; ties at the cut are all kept.

    Ranks are computed over the distinct values (a small table: at most
    sqrt(2 * sum of values) rows), never over all rows in one task. At most k
    values survive, so the table joined back is bounded by k rows.
    """
    by_value = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_n"))
    above = Window.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = (by_value
              .withColumn("rank", (F.coalesce(F.sum("_n").over(above), F.lit(0)) + 1).cast("bigint"))
              .where(F.col("rank") <= k)
              .select(value, "rank"))
    return counts.join(F.broadcast(ranked), value, "inner").select(key, value, "rank")


def usage_by_url_host(usage: DataFrame) -> DataFrame:
    """Used resources and using repositories per web host of the resource URL."""
    return (usage.select(url_host("url").alias("host"), "resource_id", "repository")
            .groupBy("host")
            .agg(F.count_distinct("resource_id").alias("resources"),
                 F.count_distinct("repository").alias("repositories")))


def first_seen_usage(lineage: DataFrame, hits: DataFrame) -> DataFrame:
    """When each used resource was first seen in code search.

    Hits are aggregated per URL before the join (earliest fetch and distinct
    repositories), so the join moves one row per URL, however hot.
    """
    per_url = (hits.where(F.col("resource_url").isNotNull())
               .groupBy(F.col("resource_url").alias("url"))
               .agg(F.min(F.when(F.col("repository").isNotNull(), F.col("fetched_at"))).alias("first_seen"),
                    F.count_distinct("repository").alias("repositories")))
    res = lineage.select(F.col("id").alias("resource_id"), "url").distinct()
    return res.join(per_url, "url", "inner").select("resource_id", "first_seen", "repositories")


def unused_json_datasets(clean_ds: DataFrame, json_res: DataFrame, usage: DataFrame) -> DataFrame:
    """Clean datasets none of whose resources appears in a code-search hit,
    with their number of JSON resources."""
    ids = clean_ds.select("id").where(F.col("id").isNotNull()).distinct()
    used = usage.select(F.col("dataset_id").alias("id")).where(F.col("id").isNotNull())
    json_counts = (json_res.groupBy(F.col("package_id").alias("id"))
                   .agg(F.count(F.lit(1)).alias("json_resources")))
    return (ids.join(used, "id", "left_anti")
            .join(json_counts, "id", "left")
            .select("id", F.coalesce(F.col("json_resources"), F.lit(0)).cast("bigint").alias("json_resources")))


def url_variant_hits(clean: DataFrame, hits: DataFrame) -> DataFrame:
    """Code-search hits that miss every clean resource URL by exact text but
    match one in loose form (case, scheme, query string, trailing slash):
    what exact matching leaves out.

    Hits are counted per URL before the join and clean URLs reduced to
    distinct (loose form, id) pairs, so a popular URL moves one row.
    """
    urls = clean.select("id", "url").where(F.col("url").isNotNull())
    exact = urls.select(F.col("url").alias("resource_url")).distinct()
    per_url = (hits.where(F.col("resource_url").isNotNull())
               .groupBy("resource_url")
               .agg(F.count(F.lit(1)).alias("hits"),
                    F.count_distinct("repository").alias("repositories"))
               .join(exact, "resource_url", "left_anti")
               .withColumn("canonical_url", canonical_url("resource_url")))
    loose = (urls.select(canonical_url("url").alias("canonical_url"), "id").distinct()
             .groupBy("canonical_url").agg(F.count(F.lit(1)).alias("resources")))
    return per_url.join(loose, "canonical_url", "inner").select(
        "resource_url", "canonical_url", "hits", "repositories", "resources")


def dataset_license_usage(usage: DataFrame, clean_ds: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Which data licenses reach which code licenses.

    For each pair (license of a used clean dataset, license of the using
    repository's latest statistics fetch; NULL when unknown): the distinct
    datasets and repositories behind it. A dataset whose repeated rows carry
    different licenses counts under each. Distinct counts are planned as
    two-level aggregations, so a hot license pair is spread over tasks.
    """
    used = usage.select("dataset_id", "repository").where(
        F.col("dataset_id").isNotNull() & F.col("repository").isNotNull()).distinct()
    ds_license = (clean_ds.select(F.col("id").alias("dataset_id"),
                                  F.col("license_id").alias("dataset_license")).distinct())
    repo_license = latest_by(repo_stats.where(F.col("repository").isNotNull()),
                             "repository", "fetched_at", ["license"]).select(
        "repository", F.col("license").alias("repository_license"))
    rows = used.join(ds_license, "dataset_id", "inner").join(repo_license, "repository", "left")
    return rows.groupBy("dataset_license", "repository_license").agg(
        F.count_distinct("dataset_id").alias("datasets"),
        F.count_distinct("repository").alias("repositories"))


def organization_reach_over_time(lineage: DataFrame, hits: DataFrame) -> DataFrame:
    """Per organization (NULL: resources without one) and calendar month:
    repositories first seen using its resources that month, and the running
    total.

    Hits shrink to the first sighting per (URL, repository) before any join,
    and the running total is a window per organization over at most one row
    per month, so no group grows with the number of hits.
    """
    first_hit = (hits.where(F.col("resource_url").isNotNull() & F.col("repository").isNotNull())
                 .groupBy(F.col("resource_url").alias("url"), "repository")
                 .agg(F.min("fetched_at").alias("_first")))
    owners = lineage.select("url", "organization_id").distinct()
    first_use = (owners.join(first_hit, "url", "inner")
                 .groupBy("organization_id", "repository").agg(F.min("_first").alias("_first")))
    per_month = (first_use.groupBy("organization_id",
                                   F.trunc(F.to_date("_first"), "month").alias("month"))
                 .agg(F.count(F.lit(1)).alias("new_repositories")))
    running = (Window.partitionBy("organization_id").orderBy("month")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_month.select("organization_id", "month", "new_repositories",
                            F.sum("new_repositories").over(running).cast("bigint").alias("repositories"))


def stale_used_resources(clean: DataFrame, hits: DataFrame, max_age_days: int = 365) -> DataFrame:
    """Resources used in code whose catalog entry was last changed more than
    ``max_age_days`` days before code search first saw them used: data that
    is relied on but not kept fresh.

    The change time is last_modified, else metadata_modified. Hits are
    reduced to one row per URL (earliest sighting, distinct repositories)
    before the join.
    """
    per_url = (hits.where(F.col("resource_url").isNotNull() & F.col("repository").isNotNull())
               .groupBy(F.col("resource_url").alias("url"))
               .agg(F.min("fetched_at").alias("first_seen"),
                    F.count_distinct("repository").alias("repositories")))
    changed = F.coalesce(F.col("last_modified"), F.col("metadata_modified"))
    res = clean.select(F.col("id").alias("resource_id"), "url", changed.alias("last_changed"))
    age = F.datediff(F.to_date("first_seen"), F.to_date("last_changed"))
    return (res.join(per_url, "url", "inner")
            .withColumn("days_stale", age.cast("bigint"))
            .where(F.col("days_stale") > max_age_days)
            .select("resource_id", "url", "last_changed", "first_seen", "days_stale", "repositories"))


def repository_dataset_lifetime(resources: DataFrame, hits: DataFrame) -> DataFrame:
    """When each repository was first and last seen using each dataset.

    Time decides which batch is first or last; of several batches fetched at that
    moment, the least is first and the greatest last. Hits are reduced to one row per URL,
    repository and batch before they meet the resources.
    """
    urls = (resources.where(F.col("dataset_id").isNotNull())
            .select(F.col("url").alias("resource_url"), "dataset_id").distinct())
    seen = (hits.where(F.col("resource_url").isNotNull()).groupBy("resource_url", "repository", "batch_id")
            .agg(F.min("fetched_at").alias("_from"), F.max("fetched_at").alias("_to")))
    return (seen.join(urls, "resource_url").groupBy("repository", "dataset_id")
            .agg(F.min(F.struct(F.col("_from").isNull(), "_from", F.col("batch_id").isNull(), "batch_id")).alias("_first"),
                 F.max(F.struct("_to", "batch_id")).alias("_last"),
                 F.count_distinct("batch_id").alias("batches"))
            .select("repository", "dataset_id", F.col("_first.batch_id").alias("first_batch"),
                    F.col("_last.batch_id").alias("last_batch"), F.col("_first._from").alias("first_seen"),
                    F.col("_last._to").alias("last_seen"), "batches"))


def usage_by_tag(tags: DataFrame, clean_datasets: DataFrame, mappings: DataFrame, by: list[str]) -> DataFrame:
    """Per catalog and tag, the clean datasets that carry it, how many of them are used, and
    the repositories using them. ``by`` names the columns that tell catalogs apart. Tags
    compare without case and outer white space.

    Datasets are counted by themselves first, so a popular tag moves one row per dataset
    and one per repository that uses any of its datasets.
    """
    tag = F.lower(F.regexp_replace("name", r"^\s+|\s+$", ""))
    carried = tags.select(*by, F.col("package_id").alias("dataset_id"), tag.alias("tag")).where(F.col("tag") != "").distinct()
    carried = carried.join(clean_datasets.select(*by, F.col("id").alias("dataset_id")).distinct(), [*by, "dataset_id"])
    used = mappings.select(*by, "dataset_id", "repository").where("dataset_id is not null").distinct()
    datasets = (carried.join(used.select(*by, "dataset_id", F.lit(1).alias("_used")).distinct(), [*by, "dataset_id"], "left")
                .groupBy(*by, "tag").agg(F.count(F.lit(1)).alias("datasets"), F.count("_used").alias("used_datasets")))
    repositories = carried.join(used, [*by, "dataset_id"]).groupBy(*by, "tag").agg(F.count_distinct("repository").alias("repositories"))
    return datasets.join(repositories, [*by, "tag"], "left").withColumn("repositories", F.coalesce("repositories", F.lit(0).cast("long")))
