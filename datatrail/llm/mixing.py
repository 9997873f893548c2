"""Mix documents to target weights over a tree of groups, for example
domain > language > source.

Budgeting is hierarchical. A node's token budget is split over its children by weight; a
child that cannot use its part (its documents, repeated ``max_epochs`` times, hold
fewer tokens) takes what it can, and its shortage goes to its siblings. Only when all of
them are full does the rest reach the node's own siblings. A leaf's budget buys whole
passes over its documents and then a token prefix of one more, in an order seeded by
``seed``.

A leaf may hold a third of all documents, so no leaf is sorted as a whole: its order is
cut into ``BUCKETS`` ranges of a hash, whose token sums find the range in which the
prefix ends, and only the documents of that range are summed up one by one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datatrail.session import checkpoint_dir

BUCKETS = 4096
BROADCAST_LEAVES = 50_000


def word_count(text: Column) -> Column:
    """Words of a text, the default measure of tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def _share_out(nodes: DataFrame, parent: list[str], name: str) -> DataFrame:
    """Split each parent's ``budget`` over its children by ``weight``, none above its
    ``most``; the parent's budget is at most the sum of these."""
    siblings = Window.partitionBy(*parent) if parent else Window.partitionBy(F.lit(0))
    filling = siblings.orderBy("fills_at", name).rowsBetween(Window.unboundedPreceding, 0)
    nodes = (nodes.withColumn("fills_at", F.col("most") / F.col("weight"))
             .withColumn("full_most", F.sum("most").over(filling))
             .withColumn("later", F.sum("weight").over(siblings) - F.sum("weight").over(filling))
             .withColumn("full", F.col("full_most") + F.col("fills_at") * F.col("later") <= F.col("budget") * (1 + 1e-12)))
    left = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("most"))).over(siblings), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(siblings)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("most"))
                            .otherwise(F.least("most", left * F.col("weight") / open_weight)))


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float] | float],
                 total_tokens: float | None, max_epochs: int) -> DataFrame:
    """(levels, tokens, budget) of leaves given as (levels, tokens)."""
    available = leaves.withColumn("most", F.col("tokens") * F.lit(float(max_epochs)))
    wanted = F.sum("tokens").cast("double") if total_tokens is None else F.lit(float(total_tokens))
    budgets = available.agg(F.least(wanted, F.sum("most")).alias("budget")).checkpoint()
    for depth, level in enumerate(levels):
        nodes = available.groupBy(*levels[:depth + 1]).agg(F.sum("most").alias("most")).where("most > 0")
        targets = weights.get(level, {})
        if targets == {}:
            weight = F.col("most")
        elif not isinstance(targets, dict):
            weight = F.pow("most", F.lit(float(targets)))
        else:
            listed = F.create_map(*(F.lit(x) for pair in targets.items() for x in pair))
            weight = F.coalesce(listed[F.col(level)], F.lit(min(targets.values()))).cast("double")
        nodes = nodes.withColumn("weight", weight)
        if depth:
            nodes = nodes.join(budgets, levels[:depth])
        else:
            nodes = nodes.withColumn("budget", F.lit(budgets.first()["budget"]))
        budgets = _share_out(nodes, levels[:depth], level).select(*levels[:depth + 1], "budget").checkpoint()
    return leaves.join(budgets, levels, "left").withColumn("budget", F.coalesce("budget", F.lit(0.0)))


def mix_documents(docs: DataFrame, levels: dict[str, Column], weights: dict[str, dict[str, float] | float],
                  tokens: Column, id_col: str = "doc_id", total_tokens: float | None = None,
                  max_epochs: int = 4, seed: int = 0) -> DataFrame:
    """Every row of ``docs`` as a struct ``row``, with its levels, ``tokens`` and
    ``copies``: how often the mix takes it, 0 to ``max_epochs``.

    ``levels`` names the tree from the root down. ``weights`` has relative targets by
    level and value; a value without one gets the smallest given. A number in place of a
    level's targets weights each value by its available tokens to that power: 0 gives all
    the same, 1, as for a level without weights, what they have. ``total_tokens`` defaults to all tokens of ``docs``. A
    null level counts as an empty text. Documents without tokens cost nothing and are
    taken once. Each leaf ends below its budget by less than one document.
    """
    checkpoint_dir(docs.sparkSession)
    names = list(levels)
    order = F.xxhash64(F.lit(seed), F.col(id_col))
    rows = docs.select(
        F.struct("*").alias("row"), *(F.coalesce(c.cast("string"), F.lit("")).alias(n) for n, c in levels.items()),
        tokens.cast("long").alias("tokens"), order.alias("place"),
        F.shiftrightunsigned(order, 52).alias("bucket"))
    sums = rows.groupBy(*names, "bucket").agg(F.sum("tokens").alias("tokens")).checkpoint()
    leaves = sums.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    leaves = (leaf_budgets(leaves, names, weights, total_tokens, max_epochs)
              .withColumn("passes", F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9))
                          .otherwise(1).cast("int"))
              .withColumn("rest", F.col("budget") - F.col("passes") * F.col("tokens")).drop("tokens"))
    running = F.sum("tokens").over(Window.partitionBy(*names).orderBy("bucket"))
    ends = (sums.withColumn("through", running).join(leaves.select(*names, "rest"), names)
            .where("through > rest").groupBy(*names)
            .agg(F.min(F.struct("bucket", (F.col("through") - F.col("tokens")).alias("before"))).alias("end")))
    leaves = leaves.join(ends, names, "left").checkpoint()
    known = rows.join(F.broadcast(leaves) if leaves.count() <= BROADCAST_LEAVES else leaves, names)

    last = F.coalesce(F.col("bucket") == F.col("end.bucket"), F.lit(False))
    result = ["row", *names, "tokens"]
    sure = known.where(~last).select(
        *result, (F.col("passes") + F.coalesce(F.col("bucket") < F.col("end.bucket"), F.lit(False)).cast("int")).alias("copies"))
    through = F.sum("tokens").over(Window.partitionBy(*names).orderBy("place", "tokens")
                                   .rowsBetween(Window.unboundedPreceding, 0))
    edge = known.where(last).withColumn("through", through).select(
        *result, (F.col("passes") + (F.col("end.before") + F.col("through") <= F.col("rest")).cast("int")).alias("copies"))
    return sure.unionByName(edge)
