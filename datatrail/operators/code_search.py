"""Find catalog URLs in source code.

A line mentions URL ``u`` when ``u`` occurs in it, case-sensitive, preceded by
line start or a delimiter and followed by line end or a delimiter (delimiters:
white space, quotes, backtick, brackets of all kinds, comma, semicolon, '|').
So ``u/``, ``u?x`` and ``ul`` are different URLs.

Instead of testing every line against every URL (a nested loop), each line is
cut into tokens at delimiters, and the tokens that start with 'http://' or
'https://' meet the URLs in an equi-join. A URL without delimiter characters
is mentioned exactly when it equals a whole token. A URL that contains
delimiters joins on its text up to the first delimiter, and is then confirmed
against the line with a pattern that requires a delimiter or the line edge on
both sides. This is exact for every URL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.functions.columns import URL_DELIMITER_CLASS

_D = URL_DELIMITER_CLASS
#: An address in a line: from http:// or https:// at its start or after a delimiter to the next.
ADDRESS = f"(?<![^{_D}])(https?://[^{_D}]*)"


def searchable_urls(urls: DataFrame, column: str = "url") -> DataFrame:
    """Distinct URLs that start with http:// or https:// and hold no white
    space, with their join key."""
    u = (urls.select(F.col(column).alias("resource_url"))
         .where(F.col("resource_url").rlike(r"^https?://\S*\z"))
         .distinct())
    return (u.withColumn("_key", _key_of(F.col("resource_url")))
            .withColumn("_simple", F.col("_key") == F.col("resource_url")))


def code_lines(code_files: DataFrame) -> DataFrame:
    """Lines of files that may hold a URL: split at line feeds, one trailing
    carriage return removed, numbered from 1. Files and lines without '://'
    are dropped before any heavier work."""
    files = code_files.where(F.col("content").contains("://"))
    lines = files.select(
        "file_id", "repository", "path",
        F.posexplode(F.split(F.col("content"), "\n", -1)).alias("_pos", "_raw"))
    return (lines.where(F.col("_raw").contains("://"))
            .select("file_id", "repository", "path",
                    (F.col("_pos") + 1).cast("bigint").alias("line_number"),
                    F.regexp_replace("_raw", r"\r\z", "").alias("line")))


def url_line_matches(code_files: DataFrame, urls: DataFrame) -> DataFrame:
    """Every (file row, line, distinct URL) where the line mentions the URL.

    ``urls`` comes from ``searchable_urls``. Tokens meet the URLs without the text of
    their line, which may be megabytes long and hold thousands of them; the text joins
    the matches afterwards. Lines are told apart by file, number and a digest, since file
    rows may repeat.
    """
    lines = code_lines(code_files).withColumn("_digest", F.md5("line"))
    place = ["file_id", "line_number", "_digest"]
    tokens = lines.select(*place, F.explode(F.array_distinct(
        F.regexp_extract_all("line", F.lit(ADDRESS), 1))).alias("_key"))
    mentions = (tokens.join(urls, "_key").select(*[F.col(c).alias(f"_m_{c}") for c in place], "resource_url", "_simple")
                .distinct())
    same_line = [F.col(c).eqNullSafe(F.col(f"_m_{c}")) for c in place]
    # Regex-quote the URL, then require a delimiter or the line edge around it.
    quoted = F.regexp_replace("resource_url", r"([\\\[\](){}.*+?^$|])", r"\\$1")
    bounded = F.concat(F.lit(f"(?<![^{_D}])"), quoted, F.lit(f"(?![^{_D}])"))
    return (lines.join(mentions, same_line)
            .where(F.col("_simple") | F.regexp_like(F.col("line"), bounded))
            .select("file_id", "resource_url", "repository", "path", "line_number", "line"))


def _key_of(text):
    """Join key of a URL: its text up to the first delimiter."""
    return F.regexp_extract(text, f"^[^{_D}]*", 0)


def url_file_hits(code_files: DataFrame, urls: DataFrame) -> DataFrame:
    """File-level hits of the URLs of ``searchable_urls``: those of ``url_line_matches``
    without its lines.

    A URL without delimiters is mentioned where it equals an address, so the text is
    needed no further; only the few other URLs are looked up line by line.
    """
    addresses = code_files.where(F.col("content").contains("://")).select(
        "repository", "path", F.explode(F.array_distinct(F.regexp_extract_all("content", F.lit(ADDRESS), 1))).alias("resource_url"))
    plain = addresses.join(urls.where("_simple").select("resource_url"), "resource_url")
    return file_hits(plain.unionByName(file_hits(url_line_matches(code_files, urls.where("not _simple")))))


def file_hits(line_matches: DataFrame) -> DataFrame:
    """File-level hits: distinct (resource_url, repository, path)."""
    return line_matches.select("resource_url", "repository", "path").distinct()


def extended_url_references(code_files: DataFrame, urls: DataFrame) -> DataFrame:
    """Addresses in code that go on below a catalog URL: distinct (repository, path, address)
    with the longest URL that the address extends.

    ``urls`` comes from ``searchable_urls``. An address extends a URL that it begins with if
    the URL ends in '/' or the rest begins with '/', '?' or '#'. Only the beginnings of an
    address that end there are looked up, by length and hash, and each distinct address
    once, so no address is compared with URLs that it does not contain. An address that is
    a catalog URL itself is left out.
    """
    mentions = code_lines(code_files).select(
        "repository", "path", F.explode(F.regexp_extract_all("line", F.lit(ADDRESS), 1)).alias("address")).distinct()

    def ends(char: Column, at: Column) -> Column:
        """Lengths of the beginnings that end at this character."""
        return F.when(char == "/", F.array(at, at + 1)).when(char.isin("?", "#"), F.array(at))

    length = F.length("address")
    cuts = F.array_distinct(F.flatten(F.array_compact(F.transform(F.split("address", ""), ends))))
    known = urls.where("_simple").select(F.col("resource_url").alias("url"), F.length("resource_url").alias("n"), F.xxhash64("resource_url").alias("hash"))
    begun = (mentions.select("address").distinct()
             .select("address", F.explode(F.array_append(F.filter(cuts, lambda n: n < length), length)).alias("n"))
             .withColumn("hash", F.xxhash64(F.substring("address", F.lit(1), F.col("n")))))
    longest = (begun.join(known, ["n", "hash"]).where(F.startswith("address", "url"))
               .groupBy("address").agg(F.max(F.struct("n", "url")).alias("_best")).where(F.col("_best.n") < length))
    return mentions.join(longest, "address").select("repository", "path", "address", F.col("_best.url").alias("resource_url"))
