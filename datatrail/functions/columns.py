"""Column expressions shared by the operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters that end a URL mention in code: white space, quotes, backtick,
# parentheses, brackets, braces, angle brackets, comma, semicolon and '|'.
URL_DELIMITER_CLASS = r"""\s"'`()\[\]{}<>,;|"""


def same_keys(left: DataFrame, right: DataFrame, by: Sequence[str], left_key: str, right_key: str) -> Column:
    """Join condition: equal keys, and equal values in the columns ``by``, which both sides have."""
    return reduce(Column.__and__, (left[c] == right[c] for c in by), left[left_key] == right[right_key])


def present(col: str | Column) -> Column:
    """True when the value is neither NULL nor the empty string (no trimming)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (c != F.lit(""))


def mentions_json(col: str | Column) -> Column:
    """True when the lower-cased text contains 'json' anywhere; NULL is false."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.lower(c).contains("json"), F.lit(False))


def url_host(col: str | Column) -> Column:
    """Host of a URL: text between '://' and the next '/', '?', '#' or ':',
    lower-cased; NULL when the text has no '://'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.contains("://"),
        F.lower(F.regexp_extract(c, r"://([^/?#:]*)", 1)),
    )


def normalized_package_name(col: str | Column) -> Column:
    """Python package-name form used for matching: lower case, every run of
    '-', '_' and '.' replaced by one '-'."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.lower(c), r"[-_.]+", "-")


def prefixed(prefix: str, col: str | Column) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit(prefix), c)


def canonical_url(col: str | Column) -> Column:
    """A loose form of a URL for spotting variants of the same address:
    lower case, 'http://' read as 'https://', query string and fragment
    dropped, trailing slashes removed, surrounding white space trimmed."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))
    text = F.regexp_replace(text, r"^http://", "https://")
    text = F.regexp_replace(text, r"[?#].*$", "")
    return F.regexp_replace(text, r"/+$", "")
