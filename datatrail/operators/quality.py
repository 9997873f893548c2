"""Data tests on id columns. Each check returns the offending rows, so an
empty result means the test passes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str = "id") -> DataFrame:
    """Non-NULL values occurring in more than one row, with their row count.

    The empty string is a value like any other; NULL is never reported.
    """
    return (df.select(F.col(column).alias("value"))
            .where(F.col("value").isNotNull())
            .groupBy("value")
            .agg(F.count(F.lit(1)).alias("n_records"))
            .where(F.col("n_records") > 1))


def check_not_null(df: DataFrame, column: str = "id") -> DataFrame:
    """Rows whose column is NULL; an empty string passes."""
    return df.where(F.col(column).isNull())


def test_summary(models: dict[str, DataFrame], column: str = "id", by: Sequence[str] = ()) -> DataFrame:
    """Run the unique and not-null tests on each model.

    Returns one row per (model, test) with the number of failures and a
    pass/fail status. Each model is scanned once: a grouped count by value
    feeds both tests, with partial aggregation before the shuffle. With ``by``, the
    rows of each value of these columns are tested and reported by themselves.
    """
    parts = []
    for model, df in models.items():
        per_value = (df.select(*by, F.col(column).alias("v"))
                     .groupBy(*by, "v").agg(F.count(F.lit(1)).alias("n")))
        totals = per_value.groupBy(*by).agg(
            F.count(F.when(F.col("v").isNotNull() & (F.col("n") > 1), True)).alias("unique"),
            F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("n"))), F.lit(0)).alias("not_null"),
        )
        parts.append(totals.select(
            *by,
            F.lit(model).alias("model"),
            F.inline(F.array(
                F.struct(F.lit("unique").alias("test"), F.col("unique").cast("bigint").alias("failures")),
                F.struct(F.lit("not_null").alias("test"), F.col("not_null").cast("bigint").alias("failures")),
            ))))
    out = reduce(DataFrame.unionByName, parts)
    return out.select(
        *by, "model", "test", F.lit(column).alias("column_name"), "failures",
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"))
