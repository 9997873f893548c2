"""Reverse-dependency resolution: from repositories that use catalog data to
their declared packages, registry statistics and dependents.

Remote lookups are joins here: the registry and repository statistics are
tables, so every step is a Spark join or aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.functions.columns import normalized_package_name
from datatrail.functions.manifests import json_package_name, toml_package_name
from datatrail.operators.usage import latest_by

MANIFEST_PATHS = {"package.json": "npm", "pyproject.toml": "pypi"}


def repository_worklist(hits: DataFrame) -> DataFrame:
    """Distinct non-NULL repositories with at least one code-search hit."""
    return hits.select("repository").where(F.col("repository").isNotNull()).distinct()


def root_manifests(code_files: DataFrame, worklist: DataFrame) -> DataFrame:
    """Root-level package.json (npm) and pyproject.toml (pypi) files of the
    worklist repositories; nested manifests do not count."""
    eco = F.when(F.col("path") == "package.json", F.lit("npm")).when(
        F.col("path") == "pyproject.toml", F.lit("pypi"))
    files = (code_files.where(F.col("path").isin(*MANIFEST_PATHS))
             .select("file_id", "repository", eco.alias("ecosystem"), "content"))
    return files.join(worklist, "repository", "left_semi").select(
        "file_id", "repository", "ecosystem", "content")


def parsed_manifests(manifests: DataFrame) -> DataFrame:
    """Each root manifest with ``parsed`` and the declared ``package_name``."""
    npm = (manifests.where(F.col("ecosystem") == "npm")
           .withColumn("_m", json_package_name(F.col("content"))))
    pypi = (manifests.where(F.col("ecosystem") == "pypi")
            .withColumn("_m", toml_package_name(F.col("content"))))
    both = npm.unionByName(pypi)
    return both.select("file_id", "repository", "ecosystem",
                       F.col("_m.parsed").alias("parsed"),
                       F.col("_m.package_name").alias("package_name"))


def manifest_packages(parsed: DataFrame) -> DataFrame:
    """The declared package name of every root manifest; NULL when the
    manifest is malformed or names no package."""
    return parsed.select("file_id", "repository", "ecosystem", "package_name")


def manifest_parse_failures(parsed: DataFrame) -> DataFrame:
    """Root manifests whose content does not parse."""
    return parsed.where(~F.col("parsed")).select("file_id", "repository", "ecosystem")


def repository_metadata(worklist: DataFrame, repo_stats: DataFrame) -> DataFrame:
    """Stars, forks and license of each worklist repository, from its latest
    statistics fetch (matched on the repository text); NULL when none."""
    latest = latest_by(repo_stats.where(F.col("repository").isNotNull()),
                       "repository", "fetched_at", ["stars", "forks", "license"])
    return worklist.join(latest, "repository", "left").select(
        "repository", "stars", "forks", "license")


def repo_stats_latest(repo_stats: DataFrame) -> DataFrame:
    """One row per repo_id: the fetch with the greatest fetched_at.

    ``max(struct)`` is commutative and associative, so merging fetches in any
    order, or in several runs, gives the same table.
    """
    return latest_by(repo_stats, "repo_id", "fetched_at",
                     ["repository", "stars", "forks", "license"]).select(
        "repo_id", "repository", "stars", "forks", "license", "fetched_at")


def pypi_dependency_counts(pkgs: DataFrame, registry_packages: DataFrame) -> DataFrame:
    """Registry version and dependency count of the PyPI package with the
    same normalized name as each Python manifest's package."""
    m = (pkgs.where((F.col("ecosystem") == "pypi") & F.col("package_name").isNotNull())
         .select("repository", "package_name",
                 normalized_package_name("package_name").alias("_norm")))
    r = (registry_packages.where(F.col("ecosystem") == "pypi")
         .select(normalized_package_name("name").alias("_norm"), "version", "dependencies_count"))
    return m.join(r, "_norm", "inner").select(
        "repository", "package_name", "version", "dependencies_count")


def npm_dependents(pkgs: DataFrame, registry_packages: DataFrame,
                   registry_dependencies: DataFrame) -> DataFrame:
    """Registry version and each direct dependent of the npm package named by
    each package.json; NULL dependent when it has none.

    Written as an inner join plus an anti join instead of a left join, so that
    adaptive execution may split the dependency side of a popular package.
    """
    m = (pkgs.where((F.col("ecosystem") == "npm") & F.col("package_name").isNotNull())
         .select("repository", "package_name"))
    r = (registry_packages.where(F.col("ecosystem") == "npm")
         .select(F.col("name").alias("package_name"), "version"))
    matched = m.join(r, "package_name", "inner")
    deps = (registry_dependencies.where(F.col("ecosystem") == "npm")
            .select(F.col("dependency").alias("package_name"), "dependent"))
    with_dep = matched.join(deps, "package_name", "inner")
    without = (matched.join(deps.select("package_name").distinct(), "package_name", "left_anti")
               .withColumn("dependent", F.lit(None).cast("string")))
    return with_dep.unionByName(without).select(
        "repository", "package_name", "version", "dependent")


def repository_packages(worklist: DataFrame, metadata: DataFrame, pkgs: DataFrame,
                        pypi_counts: DataFrame, registry_packages: DataFrame,
                        registry_dependencies: DataFrame) -> DataFrame:
    """Per worklist repository and declared package: statistics and the
    registry dependency count (pypi) or distinct dependents (npm).

    A repository without a declared package gives one row with NULL package
    columns. Dependents are counted per package first, so that a package declared
    by many repositories brings each of them one row.
    """
    declared = (pkgs.where(F.col("package_name").isNotNull())
                .select("repository", "ecosystem", "package_name").distinct())
    pypi = (pypi_counts.groupBy("repository", "package_name")
            .agg(F.max("dependencies_count").alias("_pypi_deps"))
            .withColumn("ecosystem", F.lit("pypi")))
    dependents = (registry_dependencies.where(F.col("ecosystem") == "npm")
                  .groupBy(F.col("dependency").alias("package_name"))
                  .agg(F.count_distinct("dependent").alias("_n")))
    npm = (registry_packages.where(F.col("ecosystem") == "npm")
           .select("ecosystem", F.col("name").alias("package_name")).distinct()
           .join(dependents, "package_name", "left")
           .select("ecosystem", "package_name", F.coalesce("_n", F.lit(0)).alias("_npm_dependents")))
    keyed = (declared.join(pypi, ["repository", "ecosystem", "package_name"], "left")
             .join(npm, ["ecosystem", "package_name"], "left"))
    rows = worklist.join(keyed, "repository", "left")
    return rows.join(metadata, "repository", "left").select(
        "repository", "stars", "forks", "license", "ecosystem", "package_name",
        F.col("_pypi_deps").cast("bigint").alias("dependencies_count"),
        F.col("_npm_dependents").cast("bigint").alias("dependents_count"))


def downstream_reach(usage: DataFrame, pkgs: DataFrame, registry_packages: DataFrame,
                     sketches: DataFrame) -> DataFrame:
    """How far each used dataset travels through published software.

    Per dataset with at least one using repository: the repositories, the
    registry packages they publish (PyPI names matched in normalized form),
    and an estimate of the distinct packages that depend on any of those
    packages directly or through a chain. The estimate unions the packages'
    HyperLogLog sketches (see ``graph.dependent_sketches``), which merge
    map-side, so a dataset used by a huge number of repositories never
    gathers its dependents in one task.
    """
    used = (usage.select("dataset_id", "repository")
            .where(F.col("dataset_id").isNotNull() & F.col("repository").isNotNull()).distinct())

    def match_key(name):
        return F.when(F.col("ecosystem") == "pypi", normalized_package_name(name)).otherwise(F.col(name))

    declared = (pkgs.where(F.col("package_name").isNotNull())
                .select("repository", "ecosystem", match_key("package_name").alias("_k")))
    registry = (registry_packages.select("ecosystem", F.col("name").alias("package"))
                .distinct().withColumn("_k", match_key("package")))
    published = (declared.join(registry.hint("merge"), ["ecosystem", "_k"], "inner")
                 .select("repository", "ecosystem", "package").distinct()
                 .join(sketches.hint("merge"), ["ecosystem", "package"], "left"))
    per_dataset = (used.join(published.hint("merge"), "repository", "left")
                   .groupBy("dataset_id")
                   .agg(F.count_distinct("repository").alias("repositories"),
                        F.count_distinct("ecosystem", "package").alias("packages"),
                        F.hll_union_agg("sk").alias("_sk")))
    return per_dataset.select(
        "dataset_id", "repositories", "packages",
        F.coalesce(F.hll_sketch_estimate("_sk"), F.lit(0)).cast("bigint").alias("downstream_dependents"))
