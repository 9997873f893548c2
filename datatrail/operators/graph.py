"""The usage graph and the analyses over it.

Nodes are typed ids ('repo:', 'res:', 'ds:', 'org:'); edges point from a
repository to the resources it uses, from a resource to its dataset and from
a dataset to its publishing organization. Iterative algorithms checkpoint
each round's result to the session's shared checkpoint folder: a round reads
the previous result twice (a self-join), so without the cut the query plan
would double every round, and a lost executor recomputes one round only.
"""

from __future__ import annotations

from math import ceil, sqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from datatrail.functions.columns import prefixed
from datatrail.sources.storage import stored_step


def usage_graph(mapping: DataFrame) -> DataFrame:
    """Distinct typed edges (src, dst, kind) from the usage mapping."""
    repo = prefixed("repo:", "repository")
    res = prefixed("res:", "resource_id")
    ds = prefixed("ds:", "dataset_id")
    org = prefixed("org:", "organization_id")

    def edge(src, dst, kind, cond):
        return F.when(cond, F.struct(src.alias("src"), dst.alias("dst"), F.lit(kind).alias("kind")))

    edges = F.array_compact(F.array(
        edge(repo, res, "uses", F.col("repository").isNotNull() & F.col("resource_id").isNotNull()),
        edge(res, ds, "in_dataset", F.col("resource_id").isNotNull() & F.col("dataset_id").isNotNull()),
        edge(ds, org, "published_by", F.col("dataset_id").isNotNull() & F.col("organization_id").isNotNull()),
    ))
    return mapping.select(F.inline(edges)).distinct()


def graph_nodes(edges: DataFrame) -> DataFrame:
    return (edges.select(F.col("src").alias("node"))
            .unionByName(edges.select(F.col("dst").alias("node"))).distinct())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) with component the smallest node id (binary order)
    connected to the node; edges are undirected.

    Min-label propagation with pointer jumping: each round takes the least
    label among a node and its neighbours, then replaces every label by the
    label of that label. Labels only decrease and always name a node of the
    same component, so the fixpoint is the component minimum; jumping makes
    long paths converge in few rounds. Per-node minima are aggregations with
    map-side combining, so a hub node is never gathered into one task.
    """
    e = edges.select("src", "dst").checkpoint()
    und = (e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
           .where(F.col("src") != F.col("dst")).distinct())
    und = und.checkpoint()
    nodes = graph_nodes(e)
    start = (und.groupBy("src").agg(F.min("dst").alias("_m"))
             .withColumnRenamed("src", "node"))
    labels = (nodes.join(start, "node", "left")
              .select("node", F.least(F.col("node"), F.coalesce("_m", "node")).alias("label"))
              .checkpoint())
    while True:
        nbr = (und.join(labels.withColumnRenamed("node", "dst"), "dst", "inner")
               .groupBy("src").agg(F.min("label").alias("_nl"))
               .withColumnRenamed("src", "node"))
        step = (labels.join(nbr, "node", "left")
                .select("node", F.col("label").alias("_old"),
                        F.least("label", F.coalesce("_nl", "label")).alias("label")))
        jump = labels.select(F.col("node").alias("label"), F.col("label").alias("_ll"))
        new = (step.join(jump, "label", "left")
               .select("node", "_old", F.least("label", F.coalesce("_ll", "label")).alias("label"))
               .checkpoint())
        changed = new.where(F.col("label") != F.col("_old")).count()
        labels = new.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def core_numbers(edges: DataFrame) -> DataFrame:
    """(node, links, core): distinct neighbours of every node, and the greatest k for which
    it is in a set of nodes that each have k neighbours in the set; edges are undirected.

    Every node starts from its number of links and falls to the greatest h such that h of
    its neighbours stand at h or more, until nothing changes; that fixpoint is the core
    number. Neighbours are counted by value first, so a hub's window holds distinct
    values, at most the square root of twice the edges, and not its neighbours.
    """
    e = edges.select("src", "dst").where(F.col("src") != F.col("dst"))
    und = e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    links = und.groupBy(F.col("src").alias("node")).agg(F.count(F.lit(1)).alias("links")).checkpoint()
    cores = links.select("node", F.col("links").alias("core"))
    downwards = Window.partitionBy("src").orderBy(F.col("core").desc())
    while True:
        standing = (und.join(cores.withColumnRenamed("node", "dst"), "dst")
                    .groupBy("src", "core").agg(F.count(F.lit(1)).alias("_n"))
                    .withColumn("_n", F.sum("_n").over(downwards)))
        held = standing.groupBy(F.col("src").alias("node")).agg(F.max(F.least("core", "_n")).alias("_held"))
        new = (cores.join(held, "node").select("node", F.least("core", "_held").alias("core"),
                                               (F.col("_held") < F.col("core")).alias("_fell")).checkpoint())
        cores = new.select("node", "core")
        if new.where("_fell").isEmpty():
            return links.join(cores, "node")


def node_rank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10) -> DataFrame:
    """Random-walk rank of every node over the directed edges.

    The stationary ranks satisfy r = c*1 + d*P*r, where P spreads a node's rank
    evenly over its out-edges and c = ((1-d) + d*dangling mass)/N is one
    number. So r = c*x with x = (I - d*P)^-1 * 1, found by iterating
    x <- 1 + d*P*x, and c follows from the ranks summing to 1. The iteration
    is exact after (longest path + 1) rounds on an acyclic graph such as the
    usage graph, and converges geometrically otherwise.
    """
    e = edges.select("src", "dst").distinct().checkpoint()
    outdeg = e.groupBy("src").agg(F.count(F.lit(1)).alias("_out"))
    w = e.join(outdeg, "src").select("src", "dst", (F.lit(1.0) / F.col("_out")).alias("_w"))
    w = w.checkpoint()
    nodes = graph_nodes(e).checkpoint()
    x = nodes.select("node", F.lit(1.0).alias("x"))
    while True:
        spread = (w.join(x.withColumnRenamed("node", "src"), "src")
                  .groupBy("dst").agg(F.sum(F.col("_w") * F.col("x")).alias("_in"))
                  .withColumnRenamed("dst", "node"))
        new = (x.join(spread, "node", "left")
               .select("node", F.col("x").alias("_old"),
                       (F.lit(1.0) + F.lit(damping) * F.coalesce("_in", F.lit(0.0))).alias("x"))
               .checkpoint())
        diff = new.agg(F.max(F.abs(F.col("x") - F.col("_old")) / F.col("x")).alias("d")).first()["d"]
        x = new.select("node", "x")
        if diff is None or diff <= tol:
            total = x.agg(F.sum("x").alias("t")).first()["t"]
            return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))


def dataset_co_usage(usage: DataFrame, cell_pairs: int = 2_000_000) -> DataFrame:
    """Pairs of datasets used by a common repository, with the number of
    repositories using both.

    The pairs of a repository grow with the square of its datasets, so they are
    counted where they are made and never shuffled. Datasets are dealt to parts,
    and every two parts are a cell that gets the usage of their datasets: all
    pairs of two datasets meet in one cell. There are as many cells as keep
    about ``cell_pairs`` pairs in each.
    """
    members = (usage.select("repository", F.col("dataset_id").alias("dataset"))
               .where(F.col("repository").isNotNull() & F.col("dataset").isNotNull())
               .distinct().checkpoint())
    sizes = members.groupBy("repository").agg(F.count(F.lit(1)).cast("double").alias("_n"))
    pairs = sizes.agg(F.sum(F.col("_n") * (F.col("_n") - 1) / 2)).first()[0] or 0
    parts = ceil(sqrt(2 * pairs / cell_pairs)) or 1
    cells = parts * (parts + 1) // 2
    dealt = members.withColumn("_part", F.pmod(F.xxhash64("dataset"), F.lit(parts)).cast("int"))

    def side(name: str, low, high) -> DataFrame:
        # Cells are numbered row by row: (0, 0), (0, 1), (1, 1), (0, 2), ...
        spread = dealt.select("repository", F.col("dataset").alias(name), low.alias("_low"), high.alias("_high"))
        cell = (F.col("_high") * (F.col("_high") + 1) / 2 + F.col("_low")).cast("int")
        return (spread.select(cell.alias("_cell"), (F.col("_low") == F.col("_high")).alias("_same"), "repository", name)
                .repartitionById(cells, F.col("_cell")))

    part = F.col("_part")
    a = side("_a", part, F.explode(F.sequence(part, F.lit(parts - 1))))
    b = side("_b", F.explode(F.sequence(F.lit(0), part)), part).drop("_same")
    return (a.join(b.hint("merge"), ["_cell", "repository"])
            .where(~F.col("_same") | (F.col("_a") < F.col("_b")))
            .groupBy("_cell", "_a", "_b").agg(F.count(F.lit(1)).alias("repositories"))
            .select(F.least("_a", "_b").alias("dataset_a"), F.greatest("_a", "_b").alias("dataset_b"), "repositories"))


def numbered_packages(edges: DataFrame, part_size: int = 30_000) -> DataFrame:
    """(ecosystem, anc, number) for every package at an end of an edge. Numbers are
    unique in an ecosystem and lie in few dense ranges, each numbered by a task."""
    packages = edges.select("ecosystem", F.explode(F.array("anc", "pkg")).alias("anc")).distinct()
    most = packages.groupBy("ecosystem").count().agg(F.max("count")).first()[0] or 0
    part = F.pmod(F.xxhash64("anc"), F.lit(1 + most // part_size))
    place = F.row_number().over(Window.partitionBy("ecosystem", "_part").orderBy("anc"))
    return (packages.withColumn("_part", part)
            .select("ecosystem", "anc", (F.col("_part") * (1 << 32) + place).alias("number")))


def transitive_dependents(dependencies: DataFrame, work: str) -> DataFrame:
    """Direct and transitive dependents of every package that is a dependency.

    Every package keeps the set of itself and its known dependents, as bitmaps of
    package numbers: the pairs grow with the square of a registry, and a bit
    takes far less room than a row. In each round a package takes over the sets
    at the other end of its links, until no set grows.

    Links first are the edges. As long as that doesn't make many more of them, they
    are joined with themselves, so that they span twice as many edges. Then a long
    chain needs few rounds; where popular packages would have too many links, they
    stay short. Every round's tables are kept under ``work``.
    """
    edges = stored_step(dependencies.where(F.col("dependent").isNotNull() & F.col("dependency").isNotNull())
                        .select("ecosystem", F.col("dependent").alias("anc"), F.col("dependency").alias("pkg"))
                        .distinct(), work)
    key = ["ecosystem", "pkg", "bucket"]
    itself = edges.select("ecosystem", F.col("pkg").alias("anc"), "pkg").distinct()
    links = edges.where(F.col("anc") != F.col("pkg"))
    most_links = max(2 * edges.count(), 50_000)
    sets = stored_step(links.unionByName(itself)
                       .join(stored_step(numbered_packages(edges), work), ["ecosystem", "anc"])
                       .groupBy("ecosystem", "pkg", F.bitmap_bucket_number("number").alias("bucket"))
                       .agg(F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("bits"))
                       .withColumn("size", F.bitmap_count("bits")).withColumn("grown", F.lit(True)), work)
    longer = True
    while True:
        # Sets that did not grow have been taken over already, unless the links are new.
        taken = (sets if longer else sets.where("grown")).select("ecosystem", F.col("pkg").alias("anc"), "bucket", "bits")
        taken = links.join(taken, ["ecosystem", "anc"]).select(*key, "bits", F.lit(0).cast("long").alias("size"))
        sets = stored_step(sets.select(*key, "bits", "size").unionByName(taken)
                           .groupBy(*key).agg(F.bitmap_or_agg("bits").alias("bits"), F.max("size").alias("_old"))
                           .select(*key, "bits", F.bitmap_count("bits").alias("size"),
                                   (F.bitmap_count("bits") > F.col("_old")).alias("grown")), work)
        if sets.where("grown").isEmpty():
            break
        if longer:
            into = links.groupBy("ecosystem", F.col("pkg").alias("anc")).agg(F.count(F.lit(1)).alias("_in"))
            out = links.groupBy("ecosystem", "anc").agg(F.count(F.lit(1)).alias("_out"))
            longer = (into.join(out, ["ecosystem", "anc"]).agg(F.sum(F.col("_in") * F.col("_out"))).first()[0] or 0) <= most_links
        if longer:
            first = links.select("ecosystem", F.col("anc").alias("_from"), F.col("pkg").alias("anc"))
            links = stored_step(first.join(links, ["ecosystem", "anc"])
                                .select("ecosystem", F.col("_from").alias("anc"), "pkg").distinct(), work)
    direct = edges.groupBy("ecosystem", "pkg").agg(F.count(F.lit(1)).alias("direct_dependents"))
    total = sets.groupBy("ecosystem", "pkg").agg((F.sum("size") - 1).alias("transitive_dependents"))
    return (direct.join(total, ["ecosystem", "pkg"])
            .select("ecosystem", F.col("pkg").alias("package"), "direct_dependents", "transitive_dependents"))


def dependent_sketches(dependencies: DataFrame, lg_k: int = 12) -> DataFrame:
    """(ecosystem, package, sk): a HyperLogLog sketch of the packages that
    depend on each package directly or through any chain.

    The exact sets need every (ancestor, package) pair, which grows with the
    square of a registry. Here each package keeps one sketch of 2^lg_k
    registers (a few KB); every round a package merges the sketches of its
    direct dependents into its own, until no estimate changes (as many rounds
    as the longest shortest dependency chain). The relative error is about
    1.04 / sqrt(2^lg_k), 1.6% at the default. A package on a dependency cycle
    also counts itself.

    Joins shuffle both sides: a broadcast would collect the edges or sketches at
    the driver, again in every round.
    """
    edges = (dependencies.where(F.col("dependent").isNotNull() & F.col("dependency").isNotNull()
                                & (F.col("dependent") != F.col("dependency")))
             .select("ecosystem", F.col("dependent").alias("src"), F.col("dependency").alias("dst"))
             .distinct().checkpoint().hint("merge"))
    sketches = (edges.groupBy("ecosystem", F.col("dst").alias("package"))
                .agg(F.hll_sketch_agg("src", lg_k).alias("sk"))
                .checkpoint().hint("merge"))
    while True:
        inherited = (edges.join(sketches.withColumnRenamed("package", "src"), ["ecosystem", "src"])
                     .select("ecosystem", F.col("dst").alias("package"), "sk"))
        merged = (sketches.unionByName(inherited)
                  .groupBy("ecosystem", "package").agg(F.hll_union_agg("sk").alias("sk")))
        # Merging re-encodes sketches, so rounds are compared by estimate: new
        # registers always move the estimate, and a sketch whose registers did
        # not change has nothing new to pass on.
        step = (merged.join(sketches.withColumnRenamed("sk", "_old"), ["ecosystem", "package"])
                .checkpoint().hint("merge"))
        changed = step.where(F.hll_sketch_estimate("sk") != F.hll_sketch_estimate("_old")).count()
        sketches = step.select("ecosystem", "package", "sk")
        if changed == 0:
            return sketches


def approx_transitive_dependents(dependencies: DataFrame, lg_k: int = 12) -> DataFrame:
    """Estimated number of packages that depend on each package directly or
    through any chain, from ``dependent_sketches``: state stays bounded per
    package however large the registry."""
    sketches = dependent_sketches(dependencies, lg_k)
    # Every package that is a dependency of some edge gets a row; one that
    # only depends on itself has no other dependents.
    packages = (dependencies.where(F.col("dependent").isNotNull() & F.col("dependency").isNotNull())
                .select("ecosystem", F.col("dependency").alias("package")).distinct())
    estimates = sketches.select("ecosystem", "package", F.hll_sketch_estimate("sk").alias("_est"))
    return packages.join(estimates, ["ecosystem", "package"], "left").select(
        "ecosystem", "package",
        F.coalesce("_est", F.lit(0)).cast("bigint").alias("transitive_dependents"))
