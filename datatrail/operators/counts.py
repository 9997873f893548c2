"""Resource counts per dataset and per organization.

The shapes follow the published final tables: counts are the preserved side
of a left join, so counts whose key matches no clean row become anonymous
rows (NULL columns with a count) instead of disappearing. ``by`` names the columns that
tell several catalogs of one table apart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.functions.columns import same_keys


def _fresh(df: DataFrame) -> DataFrame:
    """The same columns under new identities, so that a table that also feeds
    the other join side can be joined without ambiguity."""
    return df.select(*[F.col(c).alias(c) for c in df.columns])


def _attach(counted: DataFrame, key: str, table: DataFrame, by: Sequence[str]) -> DataFrame:
    """The columns of ``table`` beside each count, NULL where no row has its key."""
    rows = _fresh(table)
    joined = counted.join(rows, same_keys(counted, rows, by, key, "id"), "left")
    return joined.select(*(counted[c] if c in by else rows[c] for c in table.columns),
                         F.col("values_count").alias("resources_count"))


def resources_per_package(lineage: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Lineage rows per package_id (not dataset_id), every format included."""
    return lineage.groupBy(*by, "package_id").agg(F.count(F.lit(1)).alias("values_count"))


def dataset_resource_counts(per_package: DataFrame, final_ds: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Dataset columns attached to each package count; an unmatched package
    gives one row of NULL dataset columns with its count."""
    return _attach(per_package, "package_id", final_ds, by)


def resources_per_owner(ds_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum of dataset counts per owner_org; NULL owner is one group and
    absorbs the anonymous dataset rows."""
    return (ds_counts.groupBy(*by, "owner_org")
            .agg(F.sum("resources_count").cast("bigint").alias("values_count")))


def organization_resource_counts(per_owner: DataFrame, final_orgs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Organization columns attached to each owner sum; owners missing from
    the organization table and the NULL owner give anonymous rows."""
    return _attach(per_owner, "owner_org", final_orgs, by)


def by_resource_count(counts: DataFrame) -> DataFrame:
    """Largest count first (a range-partitioned global sort)."""
    return counts.orderBy(F.col("resources_count").desc())
