"""The whole graph of open data in software, from publishers to dependent packages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.functions.columns import normalized_package_name
from datatrail.sources.storage import stored_step


def package_node(name: str) -> Column:
    """Node of a package of the column ``ecosystem``; names of PyPI compare in normal form."""
    plain = F.when(F.col("ecosystem") == "pypi", normalized_package_name(name)).otherwise(F.col(name))
    return F.concat(F.lit("pkg:"), "ecosystem", F.lit(":"), plain)


def dependents_of(dependencies: DataFrame, packages: DataFrame, work: str) -> DataFrame:
    """The (src, dst) edges of ``dependencies`` that lead to one of ``packages`` (node),
    directly or through any chain. Each round is kept under ``work``."""
    new = stored_step(packages.distinct(), work)
    reached = new
    while not new.isEmpty():
        found = dependencies.join(new.select(F.col("node").alias("dst")), "dst", "left_semi").select(F.col("src").alias("node"))
        new = stored_step(found.distinct().join(reached, "node", "left_anti"), work)
        reached = reached.unionByName(new)
    return dependencies.join(reached.select(F.col("node").alias("dst")), "dst", "left_semi")


def graph_edges(usage_edges: DataFrame, manifests: DataFrame, dependencies: DataFrame, work: str) -> DataFrame:
    """The distinct edges (src, dst): organizations, datasets, resources and repositories as in
    ``usage_edges``, repositories to the packages they declare, and packages to those that
    they depend on, as far as these lead to a declared one."""
    usage_edges = stored_step(usage_edges.select("src", "dst").distinct(), work)
    repositories = usage_edges.where(F.col("src").startswith("repo:")).select("src").distinct()
    declared = (manifests.where("package_name is not null and repository is not null")
                .select(F.concat(F.lit("repo:"), "repository").alias("src"), package_node("package_name").alias("dst"))
                .distinct().join(repositories, "src", "left_semi"))
    declared = stored_step(declared, work)
    depends = stored_step(dependencies.where("dependent is not null and dependency is not null")
                          .select(package_node("dependent").alias("src"), package_node("dependency").alias("dst")).distinct(), work)
    chains = dependents_of(depends, declared.select(F.col("dst").alias("node")), work)
    return usage_edges.unionByName(declared).unionByName(chains.select("src", "dst"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """One row per end of an edge: node, kind, edges_in and edges_out."""
    ends = edges.select(F.inline(F.array(F.struct(F.col("src").alias("node"), F.lit(0).alias("_in"), F.lit(1).alias("_out")),
                                         F.struct(F.col("dst").alias("node"), F.lit(1).alias("_in"), F.lit(0).alias("_out")))))
    return ends.groupBy("node").agg(F.sum("_in").alias("edges_in"), F.sum("_out").alias("edges_out")).select(
        "node", F.substring_index("node", ":", 1).alias("kind"), "edges_in", "edges_out")
