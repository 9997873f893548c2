"""The clean catalog layer: validate, deduplicate, filter on format, and keep
the datasets and organizations that the JSON resources reach.

Order matters: rows are validated first, then deduplicated, then filtered on
format. An invalid duplicate therefore never wins, and a JSON row that loses
the deduplication to a CSV row does not qualify its dataset.

Where several catalogs share a table, ``by`` names the columns that tell them apart, and
each is treated by itself.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datatrail.functions.columns import mentions_json, present, same_keys

#: What decides which row of a resource id is kept, the greatest value first.
_DEDUP_ORDER = ("name", "package_id", "url", "format")


def valid_resources(resources: DataFrame) -> DataFrame:
    """Rows whose id, package_id and url are all present and non-empty.

    Nothing is trimmed, so a URL of a single space is valid.
    """
    return resources.where(present("id") & present("package_id") & present("url"))


def dedup_resources(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """One row per resource id: the row with the greatest name.

    Names compare in binary (code point) order with NULL lowest. Rows tied on
    the name are resolved by package_id, url and format in the same way, then by
    the remaining columns in table order, ascending with NULL last, so that the
    choice is repeatable. Spark plans this as a top-1-per-group window whose
    partial limit runs before the shuffle, so a heavily repeated id is reduced
    map-side.
    """
    first = [F.col(c).desc_nulls_last() for c in _DEDUP_ORDER]
    rest = [F.col(c).asc_nulls_last() for c in valid.columns if c not in ("id", *by, *_DEDUP_ORDER)]
    order = Window.partitionBy(*by, "id").orderBy(*first, *rest)
    return (valid.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1)
            .drop("_rank"))


def resource_keys(valid: DataFrame) -> DataFrame:
    """id, package_id, url and format of the rows that ``dedup_resources`` keeps.

    For jobs that need no other column: the scan reads these and the name only,
    and rows are combined before the shuffle.
    """
    best = valid.groupBy("id").agg(F.max(F.struct(*_DEDUP_ORDER)).alias("_best"))
    return best.select("id", "_best.package_id", "_best.url", "_best.format")


def clean_resources(resources: DataFrame) -> DataFrame:
    """Validated and deduplicated resources of every format."""
    return dedup_resources(valid_resources(resources))


def json_resources(clean: DataFrame) -> DataFrame:
    """Clean resources whose format mentions JSON in any case."""
    return clean.where(mentions_json("format"))


def json_package_ids(json_res: DataFrame) -> DataFrame:
    """Distinct dataset ids that own at least one JSON resource."""
    return json_res.select("package_id").distinct()


def clean_datasets(datasets: DataFrame, json_res: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw datasets with at least one clean JSON resource; repeats kept."""
    keys = json_res.select(*(F.col(c).alias(c) for c in by), F.col("package_id").alias("_pid"))
    return datasets.join(keys, same_keys(datasets, keys, by, "id", "_pid"), "left_semi")


def owner_org_ids(clean_ds: DataFrame) -> DataFrame:
    """Distinct owners of the clean datasets; NULL is one of the values."""
    return clean_ds.select("owner_org").distinct()


def clean_organizations(organizations: DataFrame, clean_ds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Raw organizations owning at least one clean dataset; repeats kept."""
    owners = clean_ds.select(*(F.col(c).alias(c) for c in by), F.col("owner_org").alias("_owner"))
    return organizations.join(owners, same_keys(organizations, owners, by, "id", "_owner"), "left_semi")


def orphan_resources(clean: DataFrame, datasets: DataFrame) -> DataFrame:
    """Clean resources whose package id names no raw dataset."""
    ids = datasets.select(F.col("id").alias("_did")).where(F.col("_did").isNotNull())
    return (clean.join(ids, clean["package_id"] == ids["_did"], "left_anti")
            .select("id", "package_id", "url", "format"))


def format_breakdown(clean: DataFrame) -> DataFrame:
    """Clean resources and their datasets counted by declared format.

    The format is lower-cased with white space trimmed at both ends; NULL and
    empty are separate groups, and the NULL group is not JSON.
    """
    fmt = F.lower(F.regexp_replace(F.col("format"), r"^\s+|\s+$", ""))
    return (clean.select(fmt.alias("format"), "package_id")
            .groupBy("format")
            .agg(F.count(F.lit(1)).alias("resources"),
                 F.count_distinct("package_id").alias("datasets"))
            .select("format", "resources", "datasets",
                    mentions_json("format").alias("is_json")))
