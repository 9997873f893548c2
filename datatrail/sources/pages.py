"""Landed responses of a portal's package search, and their shredding into
raw catalog tables.

A page is *good* when its body is one complete JSON object whose ``success``
is true and whose ``result.results`` is an array. Every good file counts,
including a page fetched twice.

One odd value costs that value alone: arrays are split into the text of their
elements first, and each element is read by itself. A member of the wrong kind
reads as NULL, an element that is not an object as an element without members,
and ISO-8601 timestamps as local date-times, a zone suffix being ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from datatrail.schemas import (
    DATASET_COLUMNS,
    ORGANIZATION_COLUMNS,
    PACKAGE_SCHEMA,
    RESOURCE_COLUMNS,
)

PAGE_COLUMNS = ["file_name", "site", "run", "page_offset", "fetched_at"]


#: What Spark's JSON reader would also accept and no other reader does.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
#: The parts of a page that tell whether it is good.
ENVELOPE = "success boolean, result struct<results: string>"
#: What a list of packages needs to know of each.
PACKAGE_OUTLINE = T.StructType([PACKAGE_SCHEMA["id"], PACKAGE_SCHEMA["name"],
                                T.StructField("resources", T.ArrayType(T.StringType()))])


def whole_object(text: Column, schema: str) -> Column:
    """The members that ``schema`` names, if the text is one complete JSON object with
    nothing missing or trailing, else NULL. Within brackets it must be an array's only
    element, whose text is then read."""
    elements = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON)
    return F.when(text.rlike(r"\A\s*\{") & (F.size(elements) == 1), F.from_json(F.get(elements, 0), schema))


def _raw_type(kind: T.DataType) -> T.DataType:
    """How a member is first read: text as a variant, which keeps its kind, and
    nested values as their JSON text."""
    if isinstance(kind, (T.StringType, T.TimestampNTZType)):
        return T.VariantType()
    return T.StringType() if isinstance(kind, (T.ArrayType, T.StructType)) else kind


def typed_elements(elements: Column, kind: T.StructType) -> Column:
    """Read each JSON text of an array as a struct of ``kind``."""
    raw = T.StructType([T.StructField(f.name, _raw_type(f.dataType)) for f in kind])

    def member(value: Column, of: T.DataType) -> Column:
        if isinstance(of, T.ArrayType):
            elements = F.from_json(value, "array<string>")
            return elements if isinstance(of.elementType, T.StringType) else typed_elements(elements, of.elementType)
        if isinstance(of, T.StructType):
            return F.when(value.startswith("{"), F.get(typed_elements(F.array(value), of), 0))
        if isinstance(of, (T.StringType, T.TimestampNTZType)):
            text = F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))
            if isinstance(of, T.StringType):
                return text
            return F.regexp_replace(text, r"(?<=:\d\d(\.\d{1,9})?)(Z|[+-]\d\d:?\d\d)$", "").try_cast(of)
        return value

    return F.transform(F.transform(elements, lambda e: F.from_json(e, raw)),
                       lambda r: F.struct(*(member(r[f.name], f.dataType).alias(f.name) for f in kind)))


def parse_pages(pages: DataFrame, package: T.StructType = PACKAGE_SCHEMA) -> DataFrame:
    """Add to each page row ``_doc`` (success and the packages, with the members of
    ``package``), ``_good``, and ``_reason``: why a page is not good, 'unparsable', 'failed'
    or 'malformed'."""
    elements = F.from_json(F.col("_body.result.results"), "array<string>")
    succeeded = F.coalesce(F.col("_body.success"), F.lit(False))
    doc = F.struct(F.col("_body.success").alias("success"), F.struct(typed_elements(elements, package).alias("results")).alias("result"))
    reason = (F.when(F.col("_body").isNull(), "unparsable").when(~succeeded, "failed").when(elements.isNull(), "malformed"))
    return pages.withColumn("_body", whole_object(F.col("body"), ENVELOPE)).select(
        *pages.columns, doc.alias("_doc"), (succeeded & elements.isNotNull()).alias("_good"), reason.alias("_reason"))


def quarantine_bad_pages(pages: DataFrame) -> DataFrame:
    """One row per page that is not good, with the reason, so that it can be
    fetched again. A page later fetched again successfully is still listed."""
    return (parse_pages(pages).where(~F.col("_good"))
            .select("file_name", "site", "run", "page_offset", F.col("_reason").alias("reason")))


def good_pages(pages: DataFrame) -> DataFrame:
    """The page columns of every good page, with or without packages."""
    return parse_pages(pages).where("_good").select(*PAGE_COLUMNS)


def packages(pages: DataFrame, package: T.StructType = PACKAGE_SCHEMA) -> DataFrame:
    """One row per package element of every good page.

    Columns: the page columns, ``position`` (index in the page from 0) and
    ``pkg`` (a struct with the members of ``package``). Naming few members spares the
    reading of the others.
    """
    parsed = parse_pages(pages, package).where(F.col("_good"))
    return parsed.select(*PAGE_COLUMNS,
                         F.posexplode("_doc.result.results").alias("position", "pkg"))


def catalog_json_scan(pkgs: DataFrame) -> DataFrame:
    """Each package occurrence with its place in the page."""
    n_res = F.coalesce(F.size("pkg.resources"), F.lit(0))
    return pkgs.select(
        "file_name", "site", "run", "page_offset",
        F.col("position").cast("bigint").alias("position"),
        F.col("pkg.id").alias("package_id"),
        F.col("pkg.name").alias("package_name"),
        F.when(F.col("pkg.resources").isNull(), F.lit(0)).otherwise(n_res)
        .cast("bigint").alias("resources"),
    )


def shred_datasets(pkgs: DataFrame, *extra: str) -> DataFrame:
    """The 23 scalar dataset columns of every package, repeats kept."""
    return pkgs.select(*[F.col(f"pkg.{c}").alias(c) for c in DATASET_COLUMNS], *extra)


def shred_resources(pkgs: DataFrame, *extra: str) -> DataFrame:
    """One 26-column row per nested resource; package_id is the resource's
    own member, not the parent's id."""
    res = pkgs.select(*extra, F.explode("pkg.resources").alias("r"))
    return res.select(*[F.col(f"r.{c}").alias(c) for c in RESOURCE_COLUMNS], *extra)


def shred_organizations(pkgs: DataFrame, *by: str) -> DataFrame:
    """One row per distinct organization id found in the packages, or in those of each
    value of the columns ``by``.

    When occurrences of an id differ, the greatest by the remaining columns is
    kept; ``max(struct)`` combines map-side, so a hot organization is never
    gathered into one task.
    """
    orgs = pkgs.select(*by, F.col("pkg.organization").alias("o")).where(
        F.col("o").isNotNull() & F.col("o.id").isNotNull())
    rest = [c for c in ORGANIZATION_COLUMNS if c != "id"]
    best = (orgs.groupBy(*by, F.col("o.id").alias("id"))
            .agg(F.max(F.struct(*[F.col(f"o.{c}").alias(c) for c in rest])).alias("_o")))
    return best.select(*[F.col("id") if c == "id" else F.col(f"_o.{c}").alias(c)
                         for c in ORGANIZATION_COLUMNS], *by)


def _shred_child(pkgs: DataFrame, array: str, members: list[str], *extra: str) -> DataFrame:
    child = pkgs.select(F.col("pkg.id").alias("package_id"), F.explode(f"pkg.{array}").alias("e"), *extra)
    return child.select("package_id", *[F.col(f"e.{m}").alias(m) for m in members], *extra)


def shred_tags(pkgs: DataFrame, *extra: str) -> DataFrame:
    """Dataset-to-tag rows; package_id is the parent package's id."""
    return _shred_child(pkgs, "tags", ["id", "name", "display_name", "state"], *extra)


def shred_groups(pkgs: DataFrame) -> DataFrame:
    """Dataset-to-group rows; package_id is the parent package's id."""
    return _shred_child(pkgs, "groups", ["id", "name", "title", "description"])


def shred_extras(pkgs: DataFrame) -> DataFrame:
    """Free-form key/value rows; values stay text even when they hold JSON."""
    return _shred_child(pkgs, "extras", ["key", "value"])


def shred_relationships(pkgs: DataFrame) -> DataFrame:
    """Distinct dataset-to-dataset links, whichever end declared them."""
    sides = [pkgs.select(F.explode(f"pkg.{a}").alias("e"))
             for a in ("relationships_as_subject", "relationships_as_object")]
    links = sides[0].unionByName(sides[1])
    return links.where(F.coalesce("e.subject", "e.object", "e.type", "e.comment").isNotNull()).select(
        F.col("e.subject").alias("subject_package_id"),
        F.col("e.object").alias("object_package_id"),
        F.col("e.type").alias("type"),
        F.col("e.comment").alias("comment"),
    ).distinct()
