"""Jobs linking using repositories to manifests, registry packages and
dependents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from datatrail.operators import dependencies as D
from datatrail.operators import cycles, graph, publish, upsert
from datatrail.session import checkpoint_dir, work_dir
from datatrail.sources.storage import materialize_table
from datatrail.sources.tables import Tables


class DependencyFlow:
    def __init__(self, spark: SparkSession, base_dir: str):
        self.t = Tables(spark, base_dir)
        self.worklist = D.repository_worklist(self.t.search_hits)
        self.manifests = D.root_manifests(self.t.code_files, self.worklist)
        self.parsed = D.parsed_manifests(self.manifests)
        self.packages = D.manifest_packages(self.parsed)

    def metadata(self) -> DataFrame:
        return D.repository_metadata(self.worklist, self.t.repo_stats)

    def pypi(self) -> DataFrame:
        return D.pypi_dependency_counts(self.packages, self.t.registry_packages)

    def npm(self) -> DataFrame:
        return D.npm_dependents(self.packages, self.t.registry_packages,
                                self.t.registry_dependencies)

    def repository_packages(self) -> DataFrame:
        return D.repository_packages(self.worklist, self.metadata(), self.packages,
                                     self.pypi(), self.t.registry_packages,
                                     self.t.registry_dependencies)


def repository_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repositories with at least one code-search hit."""
    return DependencyFlow(spark, base_dir).worklist


def root_manifests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root package.json and pyproject.toml files of worklist repositories."""
    return DependencyFlow(spark, base_dir).manifests


def manifest_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The package name each root manifest declares."""
    return DependencyFlow(spark, base_dir).packages


def manifest_parse_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Root manifests that do not parse."""
    return D.manifest_parse_failures(DependencyFlow(spark, base_dir).parsed)


def repository_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest stars, forks and license of each worklist repository."""
    return DependencyFlow(spark, base_dir).metadata()


def repo_stats_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the fetched repository statistics into a current statistics
    table that keeps the latest fetch per repo_id."""
    fetches = Tables(spark, base_dir).repo_stats.select(
        "repo_id", "repository", "stars", "forks", "license", "fetched_at")
    return upsert.merge_into(spark, fetches, work_dir(spark, "repo-stats"), None,
                             D.repo_stats_latest)


def pypi_dependency_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry dependency counts of Python manifests' packages."""
    return DependencyFlow(spark, base_dir).pypi()


def npm_dependents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry info and direct dependents of npm manifests' packages."""
    return DependencyFlow(spark, base_dir).npm()


def repository_packages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per worklist repository: statistics, package and registry counts."""
    return DependencyFlow(spark, base_dir).repository_packages()


def transitive_dependents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Direct and transitive dependents of every registry package."""
    return graph.transitive_dependents(Tables(spark, base_dir).registry_dependencies,
                                       work_dir(spark, "closure"))


def reverse_dependency_resolution(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Resolve every using repository to its package and registry counts;
    store the result and the manifests that failed to parse, under ``root`` or in a new
    folder of the session."""
    root = root or work_dir(spark, "reverse-deps")
    flow = DependencyFlow(spark, base_dir)
    D.manifest_parse_failures(flow.parsed).write.mode("overwrite").parquet(
        f"{root}/manifest_parse_failures")
    flow.repository_packages().write.mode("overwrite").parquet(f"{root}/repository_packages")
    return spark.read.parquet(f"{root}/repository_packages")


def dependency_cycles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which registry packages depend on each other in a circle."""
    return cycles.dependency_cycles(Tables(spark, base_dir).registry_dependencies, work_dir(spark, "cycles"))


def approx_transitive_dependents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated transitive dependents per registry package, for registries
    too large for the exact closure."""
    checkpoint_dir(spark)
    return graph.approx_transitive_dependents(Tables(spark, base_dir).registry_dependencies)


def downstream_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per used dataset: using repositories, their published packages, and
    the estimated distinct packages depending on those packages."""
    from datatrail.plans.flow import CatalogFlow

    checkpoint_dir(spark)
    flow = DependencyFlow(spark, base_dir)
    sketches = graph.dependent_sketches(flow.t.registry_dependencies)
    return D.downstream_reach(CatalogFlow(spark, base_dir).usage, flow.packages,
                              flow.t.registry_packages, sketches)


def graph_delivery(spark: SparkSession, base_dir: str, root: str | None = None) -> DataFrame:
    """Publish the graph of open data in software as tables ``edges`` and ``nodes`` under
    ``root``, or in a new folder of the session, and return the nodes."""
    from datatrail.plans.usage import usage_graph

    root = root or work_dir(spark, "graph")
    flow = DependencyFlow(spark, base_dir)
    edges = publish.graph_edges(usage_graph(spark, base_dir), flow.packages, flow.t.registry_dependencies, work_dir(spark, "graph-steps"))
    return materialize_table(publish.graph_nodes(materialize_table(edges, root, "edges")), root, "nodes")
