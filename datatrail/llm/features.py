"""Hashed word and character n-gram features of whole texts, and linear scores.

A feature family is (kind, size): ``("word", 1)`` or ``("char", n)``. Every family has
2**bits hashed columns. A text's value in a column is the column's share of the
text's n-grams in that family, so a linear score is the mean weight of its n-grams and
needs no sparse matrix: look weights up, add per text, divide.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.llm import words as W

Family = tuple[str, int]


def grams(data: np.ndarray, offsets: np.ndarray, family: Family,
          lower: bool) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first): all n-grams of a family; text i owns first[i]:first[i + 1].
    Characters are code points; no n-gram spans two texts."""
    kind, size = family
    if kind == "word":
        starts, ends, first = W.word_spans(data, offsets)
    else:
        starts = np.flatnonzero((data & 0xC0) != 0x80)
        ends, first = np.append(starts[1:], len(data)), np.searchsorted(starts, offsets)
    if size == 1:
        return W.span_hashes(data, starts, ends, lower), first
    inside = np.ones(max(0, len(starts) - size + 1), bool)
    for k in range(1, size):
        crossing = first[1:-1] - k
        inside[crossing[(crossing >= 0) & (crossing < len(inside))]] = False
    at = np.flatnonzero(inside)
    counts = np.maximum(np.diff(first) - size + 1, 0)
    return (W.span_hashes(data, starts[at], ends[at + size - 1], lower),
            np.concatenate(([0], np.cumsum(counts))))


def columns(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def mean_weights(data: np.ndarray, offsets: np.ndarray, families: list[Family], bits: int,
                 weights: np.ndarray, lower: bool) -> np.ndarray:
    """(texts, classes) linear scores; weights is (families, 2**bits, classes)."""
    scores = np.zeros((len(offsets) - 1, weights.shape[2]))
    for family, table in zip(families, weights):
        hashes, first = grams(data, offsets, family, lower)
        some = np.flatnonzero(np.diff(first))
        if len(some):
            at = columns(hashes, bits)
            for k in range(table.shape[1]):
                scores[some, k] += np.add.reduceat(table[at, k], first[some]) / np.diff(first)[some]
    return scores


def sparse_rows(docs: DataFrame, families: list[Family], bits: int, lower: bool) -> DataFrame:
    """(label, at, share) of (label, text) rows: the non-zero columns, numbered
    through all families, at most len(families) * 2**bits of them."""

    def rows(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row, end, data, offsets in W.text_slices(batch.column(1)):
                found = [grams(data, offsets, family, lower) for family in families]
                at, share = [], []
                for i in range(end - row):
                    own_at, own_share = [], []
                    for f, (hashes, first) in enumerate(found):
                        column, n = np.unique(columns(hashes[first[i]:first[i + 1]], bits), return_counts=True)
                        own_at.append(column + (f << bits))
                        own_share.append(n / max(1, n.sum()))
                    at.append(np.concatenate(own_at))
                    share.append(np.concatenate(own_share))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(at, pa.list_(pa.int32())),
                     pa.array(share, pa.list_(pa.float32()))], ["label", "at", "share"])

    return docs.mapInArrow(rows, f"label {docs.schema[0].dataType.simpleString()}, "
                                 "at array<int>, share array<float>")


def label_sample(rows: DataFrame, value: str, most: int) -> tuple[DataFrame, dict]:
    """(sample, counts): about ``most`` (label, value) rows, in equal parts for all labels
    as far as they have that many distinct values, and the estimated number of these by
    label. Every label has a part, each value counts once however often it occurs, and
    parts are spread evenly by a hash of the value."""
    placed = rows.select("label", value, F.xxhash64(value, F.lit("sample")).alias("place"))
    counts = {r["label"]: r["n"] for r in placed.groupBy("label").agg(F.approx_count_distinct("place", 0.02).alias("n")).collect()}
    each = max(20, most // max(1, len(counts)))
    limits = F.create_map(*(F.lit(x) for label, n in counts.items() for x in (label, int(1_000_003 * min(1.0, each / max(1, 0.9 * n))))))
    picked = placed.where(F.pmod("place", F.lit(1_000_003)) <= limits[F.col("label")]) if counts else placed
    return picked.groupBy("label", "place").agg(F.first(value).alias(value)).select("label", value), counts


def held_back(labels: np.ndarray, part: int) -> np.ndarray:
    """Whether a row is held back from fitting: every ``part``-th of each label."""
    order = np.argsort(labels, kind="stable")
    ranked = labels[order]
    place = np.empty(len(labels), np.int64)
    place[order] = np.arange(len(labels)) - np.searchsorted(ranked, ranked)
    return place % part == part - 1


def as_matrix(rows: DataFrame) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """(labels, row, column, value) of ``sparse_rows``, fetched as arrays."""
    table = rows.toArrow().combine_chunks()
    at, share = (pa.concat_arrays(table[c].chunks) if table[c].num_chunks else pa.array([], table[c].type)
                 for c in ("at", "share"))
    lengths = np.diff(at.offsets.to_numpy())
    return (table["label"].to_pylist(), np.repeat(np.arange(len(at), dtype=np.int32), lengths),
            at.flatten().to_numpy(), share.flatten().to_numpy())
