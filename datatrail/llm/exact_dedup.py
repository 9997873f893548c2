"""Exact duplicates, with frequent texts split off before the shuffle.

Texts are compared by the SHA-256 of their content with every run of ASCII white
space replaced by one space. A Misra-Gries sketch (Spark's ``approx_top_k``) names
the digests that could be frequent, an exact count verifies them, and the verified
ones, at most ``tracked`` rows, are broadcast: copies of a frequent text are resolved
where they are read. The other digests each hold a small share of the rows (under about
4 / ``tracked``) and take an ordinary shuffle.

The row with the smallest id stays, null ids last. Of rows that repeat both id and
text one stays. Null text counts as empty, and empty texts equal each other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datatrail.session import checkpoint_dir


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with white-space runs made one space."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    return F.unhex(F.sha2(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), 256))


def _first_row(tie: str) -> Column:
    """The row of a group that stays: smallest id, null ids last, then ``tie``."""
    return F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", tie))


def frequent_digests(digests: DataFrame, tracked: int, tie: str) -> DataFrame:
    """(digest, first, size) of the frequent digests, at most ``tracked`` rows; every
    count is exact."""
    found = digests.agg(F.expr(f"approx_top_k(hex(digest), {tracked}, {tracked})").alias("top"))
    found = found.select(F.explode("top.item").alias("item")).select(F.unhex("item").alias("digest"))
    return (digests.join(F.broadcast(found), "digest").groupBy("digest")
            .agg(_first_row(tie).alias("first"), F.count(F.lit(1)).alias("size")).where("size > 1"))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     tracked: int = 4096) -> DataFrame:
    """(id_col, keep_id, group_size, kept, text_sha256) for every row of ``docs``."""
    checkpoint_dir(docs.sparkSession)
    digests = docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"),
                          F.monotonically_increasing_id().alias("row")).checkpoint()
    frequent = F.broadcast(frequent_digests(digests, tracked, "row").checkpoint())
    same_text = Window.partitionBy("digest")
    hot = digests.join(frequent, "digest")
    cold = (digests.join(frequent, "digest", "left_anti")
            .select("digest", "id", "row", _first_row("row").over(same_text).alias("first"),
                    F.count(F.lit(1)).over(same_text).alias("size")))
    return hot.unionByName(cold).select(
        F.col("id").alias(id_col), F.col("first.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          tracked: int = 4096) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    checkpoint_dir(docs.sparkSession)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"),
                       text_digest(F.col(text_col)).alias("digest"))
    digests = rows.select("id", "digest", F.lit(0).alias("tie")).checkpoint()
    frequent = frequent_digests(digests, tracked, "tie").select("digest", F.col("first").alias("first")).checkpoint()
    thinned = (rows.join(F.broadcast(frequent), "digest", "left")
               .where(F.col("first").isNull() | F.col("id").eqNullSafe(F.col("first.id"))))
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return (thinned.withColumn("place", F.row_number().over(order)).where("place = 1").select("row.*"))
