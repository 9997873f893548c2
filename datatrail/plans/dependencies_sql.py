"""DuckDB SQL stating what the dependency jobs return, over the input tables
registered as views under their own names. Latest statistics are picked as
in the Spark jobs: greatest fetched_at, ties to the greatest remaining values
with NULL lowest."""

REPOSITORY_WORKLIST = "SELECT DISTINCT repository FROM search_hits WHERE repository IS NOT NULL"

ROOT_MANIFESTS = """
SELECT file_id, repository,
       CASE path WHEN 'package.json' THEN 'npm' ELSE 'pypi' END AS ecosystem, content
FROM code_files
WHERE path IN ('package.json', 'pyproject.toml')
  AND repository IN (SELECT repository FROM search_hits WHERE repository IS NOT NULL)
"""

_LATEST_STATS = """
latest AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY {key} ORDER BY fetched_at DESC NULLS LAST, {rest}) AS _rn
        FROM repo_stats WHERE {key} IS NOT NULL) WHERE _rn = 1
)
"""

REPOSITORY_METADATA = "WITH " + _LATEST_STATS.format(
    key="repository",
    rest="stars DESC NULLS LAST, forks DESC NULLS LAST, license DESC NULLS LAST") + """
SELECT w.repository, l.stars, l.forks, l.license
FROM (SELECT DISTINCT repository FROM search_hits WHERE repository IS NOT NULL) w
LEFT JOIN latest l ON l.repository = w.repository
"""

REPO_STATS_LATEST = "WITH " + _LATEST_STATS.format(
    key="repo_id",
    rest=("repository DESC NULLS LAST, stars DESC NULLS LAST, forks DESC NULLS LAST, "
          "license DESC NULLS LAST")) + """
SELECT repo_id, repository, stars, forks, license, fetched_at FROM latest
"""

TRANSITIVE_DEPENDENTS = """
WITH RECURSIVE edges AS (
    SELECT DISTINCT ecosystem, dependent AS anc, dependency AS pkg FROM registry_dependencies
    WHERE dependent IS NOT NULL AND dependency IS NOT NULL
),
reach(ecosystem, anc, pkg) AS (
    SELECT ecosystem, anc, pkg FROM edges
    UNION
    SELECT e.ecosystem, e.anc, r.pkg FROM edges e
    JOIN reach r ON e.ecosystem = r.ecosystem AND e.pkg = r.anc
)
SELECT d.ecosystem, d.package, d.direct_dependents,
       coalesce(t.n, 0) AS transitive_dependents
FROM (SELECT ecosystem, pkg AS package, count(DISTINCT anc) AS direct_dependents
      FROM edges GROUP BY 1, 2) d
LEFT JOIN (SELECT ecosystem, pkg, count(DISTINCT anc) AS n FROM reach
           WHERE anc <> pkg GROUP BY 1, 2) t
  ON t.ecosystem = d.ecosystem AND t.pkg = d.package
"""
