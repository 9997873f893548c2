"""Column names and types of the catalog, search and registry tables.

The catalog column lists and their order follow the portal's published
metadata model; every column is nullable.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_TS = T.TimestampNTZType()
_B = T.BooleanType()
_L = T.LongType()


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Catalog resources: 26 columns in the portal's order.
RESOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("accessURL", _S), ("cache_last_updated", _TS), ("cache_url", _S), ("conformsTo", _S),
    ("created", _TS), ("describedBy", _S), ("describedByType", _S), ("description", _S),
    ("format", _S), ("hash", _S), ("id", _S), ("last_modified", _TS),
    ("metadata_modified", _TS), ("mimetype", _S), ("mimetype_inner", _S), ("name", _S),
    ("no_real_name", _B), ("package_id", _S), ("position", _L),
    ("resource_locator_function", _S), ("resource_locator_protocol", _S),
    ("resource_type", _S), ("size", _L), ("state", _S), ("url", _S), ("url_type", _S),
]

# Catalog datasets ("packages"): 23 columns.
DATASET_FIELDS: list[tuple[str, T.DataType]] = [
    ("author", _S), ("author_email", _S), ("creator_user_id", _S), ("id", _S),
    ("isopen", _B), ("license_id", _S), ("license_title", _S), ("license_url", _S),
    ("maintainer", _S), ("maintainer_email", _S), ("metadata_created", _TS),
    ("metadata_modified", _TS), ("name", _S), ("notes", _S), ("num_resources", _L),
    ("num_tags", _L), ("owner_org", _S), ("private", _B), ("state", _S), ("title", _S),
    ("type", _S), ("url", _S), ("version", _S),
]

# Publishing organizations: 10 columns.
ORGANIZATION_FIELDS: list[tuple[str, T.DataType]] = [
    ("approval_status", _S), ("created", _TS), ("description", _S), ("id", _S),
    ("image_url", _S), ("is_organization", _B), ("name", _S), ("state", _S),
    ("title", _S), ("type", _S),
]

TAG_FIELDS = [("id", _S), ("name", _S), ("display_name", _S), ("state", _S)]
GROUP_FIELDS = [("id", _S), ("name", _S), ("title", _S), ("description", _S)]
EXTRA_FIELDS = [("key", _S), ("value", _S)]
RELATIONSHIP_FIELDS = [("subject", _S), ("object", _S), ("type", _S), ("comment", _S)]

RESOURCE_SCHEMA = _struct(RESOURCE_FIELDS)
DATASET_SCHEMA = _struct(DATASET_FIELDS)
ORGANIZATION_SCHEMA = _struct(ORGANIZATION_FIELDS)

RESOURCE_COLUMNS = [n for n, _ in RESOURCE_FIELDS]
DATASET_COLUMNS = [n for n, _ in DATASET_FIELDS]
ORGANIZATION_COLUMNS = [n for n, _ in ORGANIZATION_FIELDS]

LINE_MATCH_TYPE = T.ArrayType(_struct([("line_number", _L), ("line", _S)]))

# Landed pages of a portal's package search.
CATALOG_PAGES_SCHEMA = _struct([
    ("file_name", _S), ("site", _S), ("run", _S), ("page_offset", _L),
    ("fetched_at", _TS), ("body", _S),
])

SEARCH_HITS_SCHEMA = _struct([
    ("batch_id", _L), ("fetched_at", _TS), ("resource_url", _S), ("repository", _S),
    ("repo_id", _L), ("path", _S), ("line_matches", LINE_MATCH_TYPE),
])

CODE_FILES_SCHEMA = _struct([
    ("file_id", _L), ("repo_id", _L), ("repository", _S), ("path", _S), ("content", _S),
])

REPO_STATS_SCHEMA = _struct([
    ("repo_id", _L), ("repository", _S), ("stars", _L), ("forks", _L), ("license", _S),
    ("fetched_at", _TS),
])

REGISTRY_PACKAGES_SCHEMA = _struct([
    ("ecosystem", _S), ("name", _S), ("version", _S), ("dependencies_count", _L),
    ("published_at", _TS),
])

REGISTRY_DEPENDENCIES_SCHEMA = _struct([
    ("ecosystem", _S), ("dependent", _S), ("dependency", _S), ("constraint", _S),
])

# One package element of a search page. Leaves keep their JSON kinds so that a
# value of the wrong kind reads as NULL; timestamps are ISO-8601 text.
PACKAGE_SCHEMA = T.StructType(
    [T.StructField(n, t, True) for n, t in DATASET_FIELDS]
    + [
        T.StructField("organization", ORGANIZATION_SCHEMA, True),
        T.StructField("resources", T.ArrayType(RESOURCE_SCHEMA), True),
        T.StructField("tags", T.ArrayType(_struct(TAG_FIELDS)), True),
        T.StructField("groups", T.ArrayType(_struct(GROUP_FIELDS)), True),
        T.StructField("extras", T.ArrayType(_struct(EXTRA_FIELDS)), True),
        T.StructField("relationships_as_subject", T.ArrayType(_struct(RELATIONSHIP_FIELDS)), True),
        T.StructField("relationships_as_object", T.ArrayType(_struct(RELATIONSHIP_FIELDS)), True),
    ]
)

# The envelope of a package-search response.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "catalog_resources": RESOURCE_SCHEMA,
    "catalog_datasets": DATASET_SCHEMA,
    "catalog_organizations": ORGANIZATION_SCHEMA,
    "catalog_pages": CATALOG_PAGES_SCHEMA,
    "search_hits": SEARCH_HITS_SCHEMA,
    "code_files": CODE_FILES_SCHEMA,
    "repo_stats": REPO_STATS_SCHEMA,
    "registry_packages": REGISTRY_PACKAGES_SCHEMA,
    "registry_dependencies": REGISTRY_DEPENDENCIES_SCHEMA,
}
