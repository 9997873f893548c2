"""DuckDB SQL stating what the catalog jobs return.

Each constant is a self-contained query over the input tables registered as
views under their own names (catalog_resources, catalog_datasets, ...). The
tests run the Spark job and the SQL on the same tables and compare the
results as bags. Rows tied on the winning name are resolved as in the Spark
job: the greatest package_id, url and format, then the remaining columns in table
order, ascending, NULL last.
"""

_RESOURCE_TIEBREAK = ", ".join(
    f'"{c}" ASC NULLS LAST' for c in [
        "accessURL", "cache_last_updated", "cache_url", "conformsTo", "created", "describedBy",
        "describedByType", "description", "hash", "last_modified", "metadata_modified",
        "mimetype", "mimetype_inner", "no_real_name", "position",
        "resource_locator_function", "resource_locator_protocol", "resource_type", "size",
        "state", "url_type"])

_CLEAN = f"""
valid AS (
    SELECT * FROM catalog_resources
    WHERE id IS NOT NULL AND id <> '' AND package_id IS NOT NULL AND package_id <> ''
      AND url IS NOT NULL AND url <> ''
),
clean AS (
    SELECT * EXCLUDE (_rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY name DESC NULLS LAST,
                                     package_id DESC NULLS LAST, url DESC NULLS LAST,
                                     format DESC NULLS LAST,
                                     {_RESOURCE_TIEBREAK}) AS _rn
        FROM valid) WHERE _rn = 1
),
json_res AS (SELECT * FROM clean WHERE contains(lower(format), 'json')),
clean_ds AS (
    SELECT d.* FROM catalog_datasets d
    WHERE d.id IN (SELECT package_id FROM json_res)
),
clean_org AS (
    SELECT o.* FROM catalog_organizations o
    WHERE o.id IN (SELECT owner_org FROM clean_ds WHERE owner_org IS NOT NULL)
),
lineage AS (
    SELECT r.*, d.id AS dataset_id, o.id AS organization_id
    FROM clean r
    LEFT JOIN clean_ds d ON r.package_id = d.id
    LEFT JOIN clean_org o ON d.owner_org = o.id
),
mapping AS (
    SELECT l.id AS resource_id, h.repository, l.dataset_id, l.organization_id, l.url
    FROM lineage l JOIN search_hits h ON l.url = h.resource_url
),
per_package AS (
    SELECT package_id, count(*) AS values_count FROM lineage GROUP BY package_id
),
ds_counts AS (
    SELECT d.*, p.values_count AS resources_count
    FROM per_package p LEFT JOIN clean_ds d ON p.package_id = d.id
),
per_owner AS (
    SELECT owner_org, CAST(sum(resources_count) AS BIGINT) AS values_count
    FROM ds_counts GROUP BY owner_org
),
org_counts AS (
    SELECT o.*, p.values_count AS resources_count
    FROM per_owner p LEFT JOIN clean_org o ON p.owner_org = o.id
)
"""


def _with(body: str) -> str:
    return f"WITH {_CLEAN}\n{body}"


VALID_RESOURCES = _with("SELECT * FROM valid")
DEDUP_RESOURCES = _with("SELECT * FROM clean")
JSON_RESOURCES = _with("SELECT * FROM json_res")
JSON_PACKAGE_IDS = _with("SELECT DISTINCT package_id FROM json_res")
CLEAN_DATASETS = _with("SELECT * FROM clean_ds")
OWNER_ORG_IDS = _with("SELECT DISTINCT owner_org FROM clean_ds")
CLEAN_ORGANIZATIONS = _with("SELECT * FROM clean_org")
FINAL_DATASETS = CLEAN_DATASETS
FINAL_ORGANIZATIONS = CLEAN_ORGANIZATIONS
FINAL_SEARCH_RESULTS = "SELECT resource_url, repository, path FROM search_hits"
CHECK_UNIQUE_IDS = """
SELECT id AS value, count(*) AS n_records FROM catalog_resources
WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""
CHECK_NOT_NULL_IDS = "SELECT * FROM catalog_resources WHERE id IS NULL"
DATA_TESTS = _with("""
SELECT model, test, 'id' AS column_name, failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM (
    SELECT 'json_resources' AS model, 'unique' AS test,
           (SELECT count(*) FROM (SELECT id FROM json_res WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1)) AS failures
    UNION ALL SELECT 'json_resources', 'not_null', (SELECT count(*) FROM json_res WHERE id IS NULL)
    UNION ALL SELECT 'clean_datasets', 'unique',
           (SELECT count(*) FROM (SELECT id FROM clean_ds WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'clean_datasets', 'not_null', (SELECT count(*) FROM clean_ds WHERE id IS NULL)
    UNION ALL SELECT 'clean_organizations', 'unique',
           (SELECT count(*) FROM (SELECT id FROM clean_org WHERE id IS NOT NULL
                                  GROUP BY id HAVING count(*) > 1))
    UNION ALL SELECT 'clean_organizations', 'not_null', (SELECT count(*) FROM clean_org WHERE id IS NULL)
)
""")
RESOURCES_WITH_DATASET = _with("""
SELECT r.*, d.id AS dataset_id FROM clean r LEFT JOIN clean_ds d ON r.package_id = d.id
""")
RESOURCES_WITH_LINEAGE = _with("SELECT * FROM lineage")
RESOURCES_PER_PACKAGE = _with("SELECT * FROM per_package")
DATASET_RESOURCE_COUNTS = _with("SELECT * FROM ds_counts")
RESOURCES_PER_OWNER = _with("SELECT * FROM per_owner")
ORGANIZATION_RESOURCE_COUNTS = _with("SELECT * FROM org_counts")
DATASETS_BY_RESOURCE_COUNT = _with("SELECT * FROM ds_counts ORDER BY resources_count DESC")
ORGANIZATIONS_BY_RESOURCE_COUNT = _with("SELECT * FROM org_counts ORDER BY resources_count DESC")
RESOURCE_REPOSITORY_MAPPINGS = _with(
    "SELECT resource_id, repository, dataset_id, organization_id FROM mapping")
ORPHAN_RESOURCES = _with("""
SELECT id, package_id, url, format FROM clean r
WHERE NOT EXISTS (SELECT 1 FROM catalog_datasets d WHERE d.id = r.package_id)
""")
FORMAT_BREAKDOWN = _with(r"""
SELECT f AS format, count(*) AS resources, count(DISTINCT package_id) AS datasets,
       coalesce(contains(f, 'json'), false) AS is_json
FROM (SELECT lower(regexp_replace(format, '^\s+|\s+$', '', 'g')) AS f, package_id FROM clean)
GROUP BY f
""")
USAGE_GRAPH = _with("""
SELECT DISTINCT * FROM (
    SELECT 'repo:' || repository AS src, 'res:' || resource_id AS dst, 'uses' AS kind
    FROM mapping WHERE repository IS NOT NULL
    UNION ALL
    SELECT 'res:' || resource_id, 'ds:' || dataset_id, 'in_dataset'
    FROM mapping WHERE dataset_id IS NOT NULL
    UNION ALL
    SELECT 'ds:' || dataset_id, 'org:' || organization_id, 'published_by'
    FROM mapping WHERE dataset_id IS NOT NULL AND organization_id IS NOT NULL
)
""")
RESOURCE_USAGE_COUNTS = _with(
    "SELECT resource_id, count(DISTINCT repository) AS repositories FROM mapping GROUP BY 1")
DATASET_USAGE_COUNTS = _with(
    "SELECT dataset_id, count(DISTINCT repository) AS repositories FROM mapping GROUP BY 1")
ORGANIZATION_USAGE_COUNTS = _with(
    "SELECT organization_id, count(DISTINCT repository) AS repositories FROM mapping GROUP BY 1")
DATASET_CO_USAGE = _with("""
SELECT a.dataset_id AS dataset_a, b.dataset_id AS dataset_b,
       count(DISTINCT a.repository) AS repositories
FROM (SELECT DISTINCT repository, dataset_id FROM mapping
      WHERE dataset_id IS NOT NULL AND repository IS NOT NULL) a
JOIN (SELECT DISTINCT repository, dataset_id FROM mapping
      WHERE dataset_id IS NOT NULL AND repository IS NOT NULL) b
  ON a.repository = b.repository AND a.dataset_id < b.dataset_id
GROUP BY 1, 2
""")
UNUSED_JSON_DATASETS = _with("""
SELECT d.id, (SELECT count(*) FROM json_res j WHERE j.package_id = d.id) AS json_resources
FROM (SELECT DISTINCT id FROM clean_ds WHERE id IS NOT NULL) d
WHERE NOT EXISTS (SELECT 1 FROM mapping m WHERE m.dataset_id = d.id)
""")
ORGANIZATION_USAGE_REPORT = _with("""
SELECT o.id AS organization_id,
       (SELECT count(DISTINCT id) FROM clean_ds d WHERE d.owner_org = o.id) AS datasets,
       (SELECT count(DISTINCT id) FROM lineage l WHERE l.organization_id = o.id) AS resources,
       (SELECT count(DISTINCT resource_id) FROM mapping m WHERE m.organization_id = o.id) AS used_resources,
       (SELECT count(DISTINCT repository) FROM mapping m WHERE m.organization_id = o.id) AS repositories
FROM (SELECT DISTINCT id FROM clean_org) o
""")
REPOSITORY_USAGE_PROFILE = _with("""
SELECT m.repository, count(DISTINCT resource_id) AS resources, count(DISTINCT dataset_id) AS datasets,
       count(DISTINCT organization_id) AS organizations, s.stars
FROM mapping m
LEFT JOIN (SELECT repository, arg_max(stars, fetched_at) AS stars
           FROM repo_stats GROUP BY repository) s ON s.repository = m.repository
WHERE m.repository IS NOT NULL
GROUP BY m.repository, s.stars
""")
TOP_DATASETS_BY_REPOSITORIES = _with("""
SELECT dataset_id, repositories, rank FROM (
    SELECT dataset_id, repositories, rank() OVER (ORDER BY repositories DESC) AS rank
    FROM (SELECT dataset_id, count(DISTINCT repository) AS repositories FROM mapping
          WHERE dataset_id IS NOT NULL GROUP BY 1))
WHERE rank <= 100
""")
USAGE_BY_URL_HOST = _with("""
SELECT host, count(DISTINCT resource_id) AS resources, count(DISTINCT repository) AS repositories
FROM (SELECT CASE WHEN contains(url, '://') THEN lower(regexp_extract(url, '://([^/?#:]*)', 1)) END AS host,
             resource_id, repository FROM mapping)
GROUP BY host
""")
FIRST_SEEN_USAGE = _with("""
SELECT r.resource_id, min(h.fetched_at) FILTER (WHERE h.repository IS NOT NULL) AS first_seen,
       count(DISTINCT h.repository) AS repositories
FROM (SELECT DISTINCT resource_id, url FROM mapping) r
JOIN search_hits h ON h.resource_url = r.url
GROUP BY r.resource_id
""")
HEAVY_HITTER_URLS = """
SELECT resource_url, count(*) AS hits FROM search_hits WHERE resource_url IS NOT NULL
GROUP BY 1
HAVING count(*) >= 0.01 * (SELECT count(*) FROM search_hits WHERE resource_url IS NOT NULL)
"""

URL_VARIANT_HITS = _with(r"""
SELECT h.resource_url, h.canonical_url, h.hits, h.repositories, l.resources
FROM (
    SELECT resource_url, count(*) AS hits, count(DISTINCT repository) AS repositories,
           regexp_replace(regexp_replace(regexp_replace(
               lower(regexp_replace(resource_url, '^\s+|\s+$', '', 'g')),
               '^http://', 'https://'), '[?#].*$', ''), '/+$', '') AS canonical_url
    FROM search_hits
    WHERE resource_url IS NOT NULL
      AND resource_url NOT IN (SELECT url FROM clean)
    GROUP BY resource_url
) h
JOIN (
    SELECT canonical_url, count(*) AS resources FROM (
        SELECT DISTINCT regexp_replace(regexp_replace(regexp_replace(
                   lower(regexp_replace(url, '^\s+|\s+$', '', 'g')),
                   '^http://', 'https://'), '[?#].*$', ''), '/+$', '') AS canonical_url, id
        FROM clean)
    GROUP BY canonical_url
) l ON l.canonical_url = h.canonical_url
""")

DATASET_LICENSE_USAGE = _with("""
SELECT d.license_id AS dataset_license, s.license AS repository_license,
       count(DISTINCT u.dataset_id) AS datasets, count(DISTINCT u.repository) AS repositories
FROM (SELECT DISTINCT dataset_id, repository FROM mapping
      WHERE dataset_id IS NOT NULL AND repository IS NOT NULL) u
JOIN (SELECT DISTINCT id, license_id FROM clean_ds) d ON d.id = u.dataset_id
LEFT JOIN (
    SELECT repository, license FROM (
        SELECT repository, license, row_number() OVER (
            PARTITION BY repository ORDER BY fetched_at DESC NULLS LAST, license DESC NULLS LAST) AS rn
        FROM repo_stats WHERE repository IS NOT NULL) WHERE rn = 1
) s ON s.repository = u.repository
GROUP BY 1, 2
""")

ORGANIZATION_REACH_OVER_TIME = _with("""
SELECT organization_id, month, new_repositories,
       CAST(sum(new_repositories) OVER (PARTITION BY organization_id ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS repositories
FROM (
    SELECT organization_id, CAST(date_trunc('month', first_use) AS DATE) AS month,
           count(*) AS new_repositories
    FROM (
        SELECT o.organization_id, h.repository, min(h.fetched_at) AS first_use
        FROM (SELECT DISTINCT url, organization_id FROM lineage) o
        JOIN search_hits h ON h.resource_url = o.url
        WHERE h.repository IS NOT NULL
        GROUP BY 1, 2)
    GROUP BY 1, 2)
""")

STALE_USED_RESOURCES = _with("""
SELECT r.id AS resource_id, r.url, coalesce(r.last_modified, r.metadata_modified) AS last_changed,
       h.first_seen, CAST(date_diff('day', CAST(coalesce(r.last_modified, r.metadata_modified) AS DATE),
                                    CAST(h.first_seen AS DATE)) AS BIGINT) AS days_stale,
       h.repositories
FROM clean r
JOIN (SELECT resource_url, min(fetched_at) AS first_seen, count(DISTINCT repository) AS repositories
      FROM search_hits WHERE resource_url IS NOT NULL AND repository IS NOT NULL
      GROUP BY resource_url) h ON h.resource_url = r.url
WHERE date_diff('day', CAST(coalesce(r.last_modified, r.metadata_modified) AS DATE),
                CAST(h.first_seen AS DATE)) > 365
""")
