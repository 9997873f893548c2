"""Groups of packages that depend on each other in a circle.

Every round gives the packages random ranks. A package's origin is the lowest-ranked
package from which it can be reached. A group never crosses origins, and the packages of an
origin that also lead back to it are its group. What is left falls apart between origins at
random places, so a few rounds do, also for long chains without circles. Packages that
nothing left depends on, or that depend on nothing left, are alone and go first.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.sources.storage import stored_step


def origins(edges: DataFrame, nodes: DataFrame, work: str) -> DataFrame:
    """(node, rank, origin): the least (rank, node) among a node and those with a path to it.

    An origin's own origin also has a path to the node. Taking it over in every round
    doubles the distance that ranks travel.
    """
    found = nodes.select("node", "rank", F.struct("rank", "node").alias("origin"))
    while True:
        before = edges.join(found.select(F.col("node").alias("src"), "origin"), "src").groupBy(F.col("dst").alias("node")).agg(F.min("origin").alias("_near"))
        step = found.join(before, "node", "left").select("node", "rank", F.col("origin").alias("_old"), F.least("origin", "_near").alias("origin"))
        far = found.select(F.col("node").alias("_of"), F.col("origin").alias("_far"))
        new = stored_step(step.join(far, F.col("origin.node") == F.col("_of"))
                          .select("node", "rank", "_old", F.least("origin", "_far").alias("origin")), work)
        found = new.select("node", "rank", "origin")
        if new.where(F.col("origin") != F.col("_old")).isEmpty():
            return found


def strong_components(edges: DataFrame, work: str) -> DataFrame:
    """(node, component) with one value for the nodes of (src, dst) that lead to each other.
    Nodes that are found to be alone early have no row. Each round is kept under ``work``."""
    edges = stored_step(edges.where(F.col("src") != F.col("dst")).distinct(), work)
    done, left = None, edges.count()
    for turn in count():
        while left:  # as long as a tenth of the edges goes each time
            before = left
            inner = edges.join(edges.select(F.col("dst").alias("src")).distinct(), "src", "left_semi")
            edges = stored_step(inner.join(edges.select(F.col("src").alias("dst")).distinct(), "dst", "left_semi").select("src", "dst"), work)
            left = edges.count()
            if left > 0.9 * before:
                break
        if not left:
            return done if done is not None else edges.select(F.col("src").alias("node"), F.col("src").alias("component"))
        nodes = stored_step(edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
                            .withColumn("rank", F.xxhash64("node", F.lit(turn))), work)
        origin = origins(edges, nodes, work).select("node", "rank", F.col("origin.node").alias("origin"))
        within = stored_step(edges.join(origin.select(F.col("node").alias("src"), F.col("origin").alias("_a")), "src")
                             .join(origin.select(F.col("node").alias("dst"), F.col("origin").alias("_b")), "dst")
                             .where("_a = _b").select("src", "dst"), work)
        back = origins(within.select(F.col("dst").alias("src"), F.col("src").alias("dst")), nodes, work).select("node", F.col("origin.node").alias("_back"))
        found = stored_step(origin.join(back, "node").where(F.col("origin") == F.col("_back"))
                            .select("node", F.col("origin").alias("component")), work)
        done = found if done is None else done.unionByName(found)
        for end in ("src", "dst"):
            within = within.join(found.select(F.col("node").alias(end)), end, "left_anti")
        edges = stored_step(within.select("src", "dst"), work)
        left = edges.count()


def dependency_cycles(dependencies: DataFrame, work: str) -> DataFrame:
    """(ecosystem, package, cycle, packages) for every package at an end of an edge: the
    smallest name in its circle, and how many packages the circle has. A package in no
    circle has its own name and 1. Edges with a NULL name are left out."""
    def package(name: str):
        return F.struct("ecosystem", F.col(name).alias("name"))

    edges = (dependencies.where("dependent is not null and dependency is not null")
             .select(package("dependent").alias("src"), package("dependency").alias("dst")).distinct())
    groups = strong_components(edges, work).hint("merge")
    sizes = groups.groupBy("component").agg(F.min("node.name").alias("cycle"), F.count(F.lit(1)).alias("packages"))
    every = edges.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return (every.join(groups.join(sizes, "component").hint("merge"), "node", "left")
            .select("node.ecosystem", F.col("node.name").alias("package"), F.coalesce("cycle", "node.name").alias("cycle"),
                    F.coalesce("packages", F.lit(1)).cast("long").alias("packages")))
