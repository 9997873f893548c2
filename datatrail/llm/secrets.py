"""Find credentials in texts, and tell live ones from copied examples.

Patterns find candidates. A credential that is in use belongs to one owner, while the
sample keys of documentation are copied everywhere, so each candidate's hash is counted
over the whole corpus by the distinct repositories and owners that hold it: many of
either make it an example, even if one owner has all the copies. Strings that only look
like a key (long, with letters and digits, no keyword beside them) are reported when few
hold them; the counts of every reported string are kept with its span.

Positions count code points and ends are exclusive. Spark returns matches without
positions, so these are summed up from the pieces that splitting at the same pattern
leaves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.session import checkpoint_dir

#: kind: (pattern, group that holds the credential, its least length), in order of report
PATTERNS = {
    "assign": (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
    "key": (r"[A-Za-z0-9+/_=-]{20,}", 0, 20),
}
BASE_KINDS = ["assign", "access", "hex"]
BLOCK = 500


def pattern_spans(text: Column, kind: str) -> Column:
    """(start, rank, kind, end, hash) of the leftmost non-overlapping matches of a kind
    whose credential is long enough. Shorter ones still take up their text."""
    pattern, group, least = PATTERNS[kind]
    regex = F.lit(pattern)
    found = F.arrays_zip(F.regexp_extract_all(text, regex, F.lit(0)).alias("match"),
                         F.regexp_extract_all(text, regex, F.lit(group)).alias("value"),
                         F.transform(F.split(text, pattern, -1), F.length).alias("gap"))
    empty = F.array().cast("array<struct<start: int, rank: int, kind: string, end: int, hash: bigint>>")
    start = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

    def step(state: Column, item: Column) -> Column:
        begin = state["at"] + item["gap"]
        end = begin + F.coalesce(F.length(item["match"]), F.lit(0))
        span = F.struct(begin.alias("start"), F.lit(list(PATTERNS).index(kind)).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"), F.xxhash64(item["value"]).alias("hash"))
        keep = F.coalesce(F.length(item["value"]) >= least, F.lit(False))
        if kind == "key":
            keep = keep & item["value"].rlike("[0-9]") & item["value"].rlike("[A-Za-z]")
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["spans"], F.array(span)))
                        .otherwise(state["spans"]).alias("spans"))

    def next_block(blocks: Column, items: Column) -> Column:
        """Appending copies an array, so spans are gathered in blocks of ``BLOCK`` matches."""
        before = F.struct(F.element_at(blocks, -1)["at"].alias("at"), empty.alias("spans"))
        return F.concat(blocks, F.array(F.aggregate(items, before, step)))

    def blocks_of(items: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(items), F.lit(BLOCK)), lambda at: F.slice(items, at, BLOCK))

    # Within an array of one, the matches have a name and are searched for only once.
    pieces = F.get(F.transform(F.array(found), blocks_of), 0)
    return F.when(text.rlike(pattern), F.aggregate(
        pieces, F.array(start), next_block, lambda blocks: F.flatten(F.transform(blocks, lambda b: b["spans"])))).otherwise(empty)


def _listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 repository_col: str = "doc_id", owner_col: str = "source", few_owners: int = 2,
                 few_repositories: int = 10) -> DataFrame:
    """One row per row of ``docs``: (id_col, found, base), where found is an array of
    (start, rank, kind, end, hash, repositories, owners, live) in text order and base is
    the part of it that patterns alone decide.

    ``live``: at most ``few_owners`` owners and ``few_repositories`` repositories hold the string. A ``key`` span is found only
    if it is live and no other span overlaps it. Null text counts as empty; a null owner
    or repository counts as one more.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    spans = (docs.select(F.col(id_col).alias("id"), F.col(repository_col).cast("string").alias("repository"),
                         F.col(owner_col).cast("string").alias("owner"), F.monotonically_increasing_id().alias("row"),
                         F.array_sort(F.concat(*(pattern_spans(text, kind) for kind in PATTERNS))).alias("spans"))
             .checkpoint())
    each = spans.where(F.size("spans") > 0).select("row", "repository", "owner", F.explode("spans").alias("span"))

    def holders(column: str, name: str) -> DataFrame:
        held = each.select(F.col("span.hash").alias("hash"), F.coalesce(column, F.lit("")).alias(column)).distinct()
        return held.groupBy("hash").agg(F.count(F.lit(1)).alias(name))

    counts = holders("repository", "repositories").join(holders("owner", "owners"), "hash")
    judged = (each.withColumn("hash", F.col("span.hash")).join(counts, "hash")
              .groupBy("row").agg(F.array_sort(F.collect_list(F.struct(
                  "span.start", "span.rank", "span.kind", "span.end", "hash", "repositories", "owners",
                  ((F.col("owners") <= few_owners) & (F.col("repositories") <= few_repositories)).alias("live")))).alias("judged")))
    result = spans.select("id", "row").join(judged, "row", "left")
    every = F.coalesce("judged", F.array().cast(judged.schema["judged"].dataType))
    base = F.filter(every, lambda s: s["kind"] != "key")
    found = F.filter(every, lambda s: (s["kind"] != "key") | (s["live"] & ~F.exists(
        base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))))
    return result.select(F.col("id").alias(id_col), found.alias("found"), base.alias("base"))


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts by kind, all spans, and how many of them look live."""
    def number(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        id_col, *map(number, BASE_KINDS), F.sha2(_listed(F.col("base")), 256).alias("base_sha256"),
        _listed(F.col("found")).alias("spans"), F.size(F.filter("found", lambda s: s["live"])).cast("long").alias("n_live"))
