"""URL verdicts from a few rules and a large list of hosts.

Rules come first: the longest one that fits decides. Any other url is blocked when its
host or a parent domain is listed. The list is not joined to the urls: a cascade of
Bloom filters answers for every key of the corpus exactly. Level 0 encodes the listed
keys; level 1 encodes the other keys of the corpus that level 0 lets through by mistake;
level 2 the listed keys that level 1 lets through, and so on until a level makes no
mistake. The key universe is complete, so no mistake is left.

A filter takes ``BITS_PER_KEY`` bits for each listed key that occurs in the corpus. A
cascade covers about ``most_listed`` such keys, little more than a megabyte at the default.
Longer lists are dealt to several cascades by hash, and the urls pass them one by one.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.session import checkpoint_dir

BITS_PER_KEY, PROBES = 10, 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Whole words in the names of advertising, gambling, adult and spam hosts.
UNWANTED_WORDS = (
    "ads adserver adservice adserving adtrack adtracker adtracking adverts advertising banners clickbait doubleclick "
    "popads popunder popups bet bets betting bingo blackjack bookmaker casinos gamble gambling jackpot jackpots lottery "
    "lotto poker roulette slots sportsbet sportsbook wager adult adults camgirls camsex erotic erotica escort escorts "
    "hentai milf naked nude nudes porn porno pornos sex sexcam sexy xxx cialis levitra linkfarm payday pharma pills "
    "replicas spam spammer viagra").split()
#: Parts that give such a host away inside a longer word, too.
UNWANTED_PARTS = ["casino", "pokerstar", "sportsbet", "freeporn", "viagra"]
#: Whole words of hosts that inform about these things or fight them.
HARMLESS_WORDS = "anti block blocker education filter health help learning literacy prevention stop".split()


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end; A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def unwanted_hosts(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """(host): every host of ``pages`` whose name has an unwanted word or part and no
    harmless word. Words end at any character but a-z. A top-level domain is no word."""
    def word(words: list[str]) -> str:
        return rf"(?:^|[^a-z])(?:{'|'.join(words)})(?:[^a-z].*)?\."

    host = F.col("host")
    return (pages.select(url_host(F.col(url_col).cast("string")).alias("host")).distinct()
            .where((host.rlike(word(UNWANTED_WORDS)) | host.rlike(rf"(?:{'|'.join(UNWANTED_PARTS)}).*\."))
                   & ~host.rlike(word(HARMLESS_WORDS))))


def host_keys(host: Column) -> Column:
    """The host and its parent domains."""
    labels = F.split(host, r"\.")
    return F.transform(F.sequence(F.lit(1), F.size(labels)),
                       lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))


def fitting_rule(host: Column, path: Column, rules: list[tuple[str, str, str]]) -> Column:
    """The (rule, verdict) of the longest of the (verdict, host, path) rules that fits."""
    fits = [F.when(((host == h) | host.endswith("." + h)) & path.startswith(p),
                   F.struct(F.lit(h + p).alias("rule"), F.lit(v).alias("verdict")))
            for v, h, p in sorted(rules, key=lambda r: -len(r[1] + r[2]))]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def _positions(key: Column, level: int, bits: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(bits)) for i in range(PROBES)]


def _filter_words(keys: DataFrame, level: int, bits: int) -> np.ndarray:
    """The Bloom filter of (key) rows as 64-bit words."""
    words = np.zeros(bits // 64, np.int64)
    at = keys.select(F.explode(F.array(*_positions(F.col("key"), level, bits))).alias("at"))
    for word, value in (at.groupBy((F.col("at") / 64).cast("int").alias("word"))
                        .agg(F.bit_or(F.expr("shiftleft(1L, cast(at % 64 as int))"))).collect()):
        words[word] = value
    return words


def build_cascade(keys: DataFrame) -> list[np.ndarray]:
    """The filters for (key, listed) rows that hold every key once."""
    levels: list[np.ndarray] = []
    passing = keys
    while True:
        encoded = passing.where(F.col("listed") == (len(levels) % 2 == 0))
        count = encoded.count()
        if not count:
            return levels
        levels.append(_filter_words(encoded, len(levels), 64 * (1 + count * BITS_PER_KEY // 64)))
        # The other side is tested; this side stays for the level after the next.
        mistaken = passing.where((F.col("listed") != (len(levels) % 2 == 1)) & _in_filter(F.col("key"), levels, len(levels) - 1))
        passing = mistaken.unionByName(encoded).checkpoint()


def _in_filter(key: Column, levels: list[np.ndarray], level: int) -> Column:
    words = F.lit(levels[level])
    hit = F.lit(True)
    for at in _positions(key, level, 64 * len(levels[level])):
        hit = hit & (F.getbit(F.get(words, (at / 64).cast("int")), (at % 64).cast("int")) == 1)
    return hit


def in_cascade(key: Column, levels: list[np.ndarray]) -> Column:
    """Whether a key of the corpus is listed."""
    answer = F.lit(False)
    for level in reversed(range(len(levels))):
        answer = _in_filter(key, levels, level) & ~answer
    return answer


def judge_urls(pages: DataFrame, rules: list[tuple[str, str, str]], listed: DataFrame,
               id_col: str = "page_id", url_col: str = "url", most_listed: int = 1_000_000) -> DataFrame:
    """(id_col, host, path, rule, verdict) for every row of ``pages``.

    ``listed`` holds blocked hosts in its first column; each covers its subdomains. A
    null url, or one without ``://``, has an empty host and path. Without a rule the
    verdict is ``block`` for a listed host and ``allow`` for any other.
    """
    checkpoint_dir(pages.sparkSession)
    url = F.col(url_col).cast("string")
    pages = pages.select(F.col(id_col), url_host(url).alias("host"), url_path(url).alias("path"))
    blocked = listed.select(F.translate(F.col(listed.columns[0]), UPPER, LOWER).alias("key")).dropna().distinct()
    universe = pages.select("host").distinct().select(F.explode(host_keys(F.col("host"))).alias("key")).distinct()
    keys = universe.join(blocked.withColumn("listed", F.lit(True)), "key", "left").fillna(False, ["listed"]).checkpoint()

    # Keys are dealt to parts by hash, and each part has a cascade of bounded size.
    parts = 1 + keys.where("listed").count() // max(1, most_listed)

    def part_of(key: Column) -> Column:
        return F.pmod(F.xxhash64(key, F.lit("part")), F.lit(parts))

    pages = pages.withColumn("unwanted", F.lit(False))
    for part in range(parts):
        levels = build_cascade(keys.where(part_of(F.col("key")) == part))
        own = F.filter(host_keys(F.col("host")), lambda key: part_of(key) == part) if parts > 1 else host_keys(F.col("host"))
        pages = pages.withColumn("unwanted", F.col("unwanted") | F.exists(own, lambda key: in_cascade(key, levels)))
        if parts > 1:
            pages = pages.checkpoint()
    rule = fitting_rule(F.col("host"), F.col("path"), rules)
    return pages.select(id_col, "host", "path", rule.getField("rule").alias("rule"), F.coalesce(
        rule.getField("verdict"), F.when(F.col("unwanted"), "block").otherwise("allow")).alias("verdict"))
