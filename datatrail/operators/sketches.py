"""Approximate summaries that stay bounded however large the input grows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = [0.5, 0.9, 0.99, 0.999, 1.0]


def value_quantiles(df: DataFrame, column: str, quantiles: list[float] = QUANTILES,
                    accuracy: int = 10000) -> DataFrame:
    """(quantile, value) rows from a Greenwald-Khanna summary.

    With ``accuracy`` 10000 the rank error is at most n/10000. The summary
    merges map-side; the 1.0 quantile is the exact maximum.
    """
    qs = [q for q in quantiles if q < 1.0]
    row = df.agg(F.percentile_approx(column, qs, accuracy).alias("_v"),
                 F.max(column).alias("_max"))
    pairs = [F.struct(F.lit(float(q)).alias("quantile"),
                      F.col("_v")[i].cast("bigint").alias("value")) for i, q in enumerate(qs)]
    if 1.0 in quantiles:
        pairs.append(F.struct(F.lit(1.0).alias("quantile"), F.col("_max").cast("bigint").alias("value")))
    return row.select(F.inline(F.array(*pairs)))


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01) -> DataFrame:
    """Values holding at least ``share`` of the non-NULL rows, with their count.

    Counts are exact: a grouped count with map-side combining, so a value
    holding a third of all rows costs one partial count per task. The total
    is one number computed first.
    """
    non_null = df.select(column).where(F.col(column).isNotNull())
    total = non_null.count()
    counts = non_null.groupBy(column).agg(F.count(F.lit(1)).alias("hits"))
    return counts.where(F.col("hits") >= F.lit(share * total))
