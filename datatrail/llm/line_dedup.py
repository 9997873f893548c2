"""Drop lines that many documents share, with an index that documents can join and leave.

The index counts, for every line, the documents that hold it. Lines are dealt to shards by
hash, about ``SHARD_KEYS`` to each. A shard has a cuckoo filter of its common lines, those
in at least ``least`` documents: 16 bits a line, and a line can be taken out again. The
filter errs for about one in ten thousand other lines; since the exact counts name every
line of the corpus, those are listed beside the filter. So filter and list together answer
exactly for every document in the index, and a text is cleaned where it is read, without a
join. Removing documents from the index gives lines back.

Filters are sent to tasks in parts of at most ``FILTER_BYTES``, and texts pass once for each
part. Lines compare by 64 bits of hash, without outer white space and with A-Z as a-z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.llm import words as W
from datatrail.session import checkpoint_dir

SHARD_KEYS = 1 << 20
FILTER_BYTES = 128 << 20
SLOTS = 4
_SHARD_BIT = 24  # filters use the lower bits of a hash for buckets and its upper 16 as fingerprint


def _jump(prints: np.ndarray) -> np.ndarray:
    """What leads from one bucket of a fingerprint to the other."""
    return (prints.astype(np.int64) * 0x5BD1E995) & ((1 << _SHARD_BIT) - 1)


def _places(keys: np.ndarray, buckets: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint and first bucket of each key; ``buckets`` are powers of two."""
    prints = np.maximum(keys.view(np.uint64) >> np.uint64(48), 1).astype(np.uint16)
    return prints, keys & (buckets - 1)


def insert_keys(table: np.ndarray, keys: np.ndarray) -> bool:
    """Add keys to a (buckets, SLOTS) filter in place; False if it is too full."""
    prints, at = _places(keys, len(table))
    rng = np.random.default_rng(len(keys))
    for _ in range(200):
        if not len(prints):
            return True
        order = np.argsort(at, kind="stable")
        prints, at = prints[order], at[order]
        free = np.cumsum(table[at] == 0, axis=1)
        wanted = np.arange(len(at)) - np.searchsorted(at, at) + 1
        fits = free[:, -1] >= wanted
        table[at[fits], (free == wanted[:, None]).argmax(1)[fits]] = prints[fits]
        prints, at = prints[~fits], at[~fits]
        first = np.unique(at, return_index=True)[1]
        slot = rng.integers(SLOTS, size=len(first))
        evicted = table[at[first], slot]
        table[at[first], slot] = prints[first]
        prints[first] = evicted
        at ^= _jump(prints) & (len(table) - 1)
    return False


def delete_keys(table: np.ndarray, keys: np.ndarray) -> None:
    """Take keys that were inserted out of a filter, in place."""
    prints, at = _places(keys, len(table))
    while len(prints):
        other = at ^ (_jump(prints) & (len(table) - 1))
        now = np.unique((np.minimum(at, other) << 16) | prints, return_index=True)[1]
        mine = prints[now, None]
        bucket = np.where((table[at[now]] == mine).any(1), at[now], other[now])
        table[bucket, (table[bucket] == mine).argmax(1)] = 0
        prints, at = np.delete(prints, now), np.delete(at, now)


def new_filter(keys: np.ndarray) -> np.ndarray:
    """A filter of the given distinct keys, at most 80 percent full."""
    buckets = 1 << int(len(keys) / (0.8 * SLOTS)).bit_length()
    while True:
        table = np.zeros((buckets, SLOTS), np.uint16)
        if insert_keys(table, keys):
            return table
        buckets *= 2


def in_filter(table: np.ndarray, keys: np.ndarray, start: int | np.ndarray = 0, buckets: int | np.ndarray = 0) -> np.ndarray:
    """Whether each key may be in its filter: the whole table, or ``buckets`` of it from ``start``."""
    buckets = buckets if isinstance(buckets, np.ndarray) else len(table)
    prints, at = _places(keys, buckets)
    other = at ^ (_jump(prints) & (buckets - 1))
    return (table[start + at] == prints[:, None]).any(1) | (table[start + other] == prints[:, None]).any(1)


def line_keys(data: np.ndarray, offsets: np.ndarray, least_chars: int) -> tuple[np.ndarray, ...]:
    """(starts, ends, first, keys): byte spans of the lines of each text, its first line, and
    each line's hash, 0 for a line of fewer than ``least_chars`` characters."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((offsets[:-1], breaks + 1)))
    ends = np.sort(np.concatenate((offsets[1:], breaks)))
    first = np.searchsorted(breaks, offsets) + np.arange(len(offsets))
    word_starts, word_ends, _ = W.word_spans(data, offsets)
    a, b = np.searchsorted(word_starts, starts), np.searchsorted(word_starts, ends)
    full = np.flatnonzero(a < b)
    a, b = word_starts[a[full]], word_ends[b[full] - 1]
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    keys = np.zeros(len(starts), np.int64)
    keys[full] = np.where(chars[b] - chars[a] >= least_chars, W.span_hashes(data, a, b).view(np.int64), 0)
    return starts, ends, first, keys


def line_documents(docs: DataFrame, text_col: str, least_chars: int) -> DataFrame:
    """(key, n): in how many rows each line occurs."""

    def count(batches: Iterator[pa.RecordBatch]):
        held, size = [], 0
        for batch in batches:
            for _, _, data, offsets in W.text_slices(batch.column(0), 4 * W.SLICE_BYTES):
                _, _, first, keys = line_keys(data, offsets, least_chars)
                text = np.repeat(np.arange(len(first) - 1), np.diff(first))[keys != 0]
                keys = keys[keys != 0]
                order = np.lexsort((keys, text))
                keys, text = keys[order], text[order]
                again = (keys[1:] == keys[:-1]) & (text[1:] == text[:-1])
                held.append(np.unique(keys[np.concatenate(([True], ~again))[:len(keys)]], return_counts=True))
                size += len(held[-1][0])
                if size > 2_000_000:
                    yield merged(held)
                    held, size = [], 0
        if held:
            yield merged(held)

    def merged(held: list) -> pa.RecordBatch:
        keys, which = np.unique(np.concatenate([k for k, _ in held]), return_inverse=True)
        n = np.bincount(which, np.concatenate([n for _, n in held]), len(keys)).astype(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], ["key", "n"])

    return docs.select(F.col(text_col).cast("string")).mapInArrow(count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


@dataclass
class LineIndex:
    """``counts`` (key, documents) is exact. ``filters`` (shard, filter, lookalikes) has the
    common lines of each shard, and the other lines that its filter would take for one.
    Both can be stored as tables and read again."""

    counts: DataFrame
    filters: DataFrame
    shards: int
    least: int
    least_chars: int


def update_index(docs: DataFrame, index: LineIndex | None = None, remove: bool = False, text_col: str = "text",
                 least: int = 10, least_chars: int = 1) -> LineIndex:
    """The index with the rows of ``docs`` added, or removed if they were added before.

    Without an index a new one begins, whose common lines have ``least_chars`` characters or
    more and stand in ``least`` rows or more. The given index stays as it was.
    """
    checkpoint_dir(docs.sparkSession)
    if index:
        least, least_chars = index.least, index.least_chars
    counts = line_documents(docs, text_col, least_chars).select("key", F.lit(0).cast("long").alias("before"), (-F.col("n") if remove else F.col("n")).alias("after"))
    if index:
        counts = (counts.unionByName(index.counts.select("key", F.col("documents").alias("before"), F.col("documents").alias("after")))
                  .groupBy("key").agg(F.sum("before").alias("before"), F.sum("after").alias("after")))
    counts = counts.checkpoint()
    shards = 1 << min(_SHARD_BIT, (counts.count() // SHARD_KEYS).bit_length())
    old = index.filters if index and index.shards == shards else docs.sparkSession.createDataFrame([], "shard long, filter binary, lookalikes binary")

    def update(group: tuple, rows: pa.Table, filters: pa.Table) -> pa.Table:
        keys, before, after = (rows[c].to_numpy() for c in ("key", "before", "after"))
        common, ready = after >= least, False
        if filters.num_rows:
            table = np.frombuffer(filters["filter"][0].as_py(), np.uint16).reshape(-1, SLOTS).copy()
            delete_keys(table, keys[~common & (before >= least)])
            ready = insert_keys(table, keys[common & (before < least)])
        if not ready:
            table = new_filter(keys[common])
        others = keys[~common]
        return pa.table({"shard": pa.array([group[0].as_py()], pa.int64()), "filter": [table.tobytes()],
                         "lookalikes": [others[in_filter(table, others)].tobytes()]})

    shard = F.shiftrightunsigned("key", _SHARD_BIT).bitwiseAND(shards - 1)
    filters = (counts.withColumn("shard", shard).groupBy("shard").cogroup(old.groupBy("shard"))
               .applyInArrow(update, "shard long, filter binary, lookalikes binary").checkpoint())
    return LineIndex(counts.where("after > 0").select("key", F.col("after").alias("documents")), filters, shards, least, least_chars)


def _fetch(filters: DataFrame, shards: int) -> tuple[np.ndarray, ...]:
    """(table, start, buckets, lookalikes) of some shards; others have no buckets."""
    found = filters.toArrow()
    tables = [np.frombuffer(f.as_py(), np.uint16).reshape(-1, SLOTS) for f in found["filter"]]
    start, buckets = np.zeros(shards, np.int64), np.zeros(shards, np.int64)
    at = found["shard"].to_numpy()
    buckets[at] = [len(t) for t in tables]
    start[at] = np.cumsum([0, *(len(t) for t in tables)])[:-1]
    alike = np.sort(np.concatenate([np.zeros(0, np.int64), *(np.frombuffer(f.as_py(), np.int64) for f in found["lookalikes"])]))
    return np.concatenate([np.zeros((0, SLOTS), np.uint16), *tables]), start, buckets, alike


def drop_common_lines(docs: DataFrame, index: LineIndex, text_col: str = "text", filter_bytes: int = FILTER_BYTES) -> DataFrame:
    """Every row of ``docs`` without its text as a struct ``row``, the ``text`` without common
    lines, n_lines before and n_dropped. Other lines stay as they are, joined by \\n.

    Rows should be in the index; for others, one line in ten thousand that the index does
    not know is taken for a common one. A null or empty text has one empty line.
    """
    size = index.filters.agg(F.sum(F.length("filter") + F.length("lookalikes"))).first()[0] or 0
    parts = 1 << (size // filter_bytes).bit_length()
    zero = F.lit(0).cast("long")
    rows = docs.select(F.struct(*(c for c in docs.columns if c != text_col)).alias("row"),
                       F.col(text_col).cast("string").alias("text"), zero.alias("n_lines"), zero.alias("n_dropped"))

    shards, least_chars = index.shards, index.least_chars

    def clean(sent):
        def run(batches: Iterator[pa.RecordBatch]):
            table, start, buckets, alike = sent.value
            for batch in batches:
                for row, end, data, offsets in W.text_slices(batch.column(1), 4 * W.SLICE_BYTES):
                    starts, ends, first, keys = line_keys(data, offsets, least_chars)
                    shard = (keys >> _SHARD_BIT) & (shards - 1)
                    asked = np.flatnonzero((keys != 0) & (buckets[shard] > 0))
                    own, shard = keys[asked], shard[asked]
                    common = in_filter(table, own, start[shard], buckets[shard])
                    near = np.searchsorted(alike, own)
                    common[near < len(alike)] &= alike[near[near < len(alike)]] != own[near < len(alike)]
                    kept = np.ones(len(keys), bool)
                    kept[asked[common]] = False
                    lines = np.diff(first)
                    before = batch.column(2).to_numpy()[row:end]
                    dropped = batch.column(3).to_numpy()[row:end] + np.add.reduceat(~kept, first[:-1], dtype=np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).slice(row, end - row), join_lines(data, offsets, ends, first, kept),
                         pa.array(np.where(before > 0, before, lines)), pa.array(dropped)], names)
        return run

    names = ["row", "text", "n_lines", "n_dropped"]
    schema = f"row {rows.schema['row'].dataType.simpleString()}, text string, n_lines long, n_dropped long"
    for part in range(parts):
        if part:
            rows = rows.checkpoint()
        mine = _fetch(index.filters.where(F.col("shard") % parts == part), shards)
        rows = rows.mapInArrow(clean(docs.sparkSession.sparkContext.broadcast(mine)), schema)
    return rows


def join_lines(data: np.ndarray, offsets: np.ndarray, ends: np.ndarray, first: np.ndarray, kept: np.ndarray) -> pa.Array:
    """The texts with only the kept lines, joined by \\n."""
    number = np.arange(len(kept))
    final = np.zeros(len(kept), bool)  # the last line of a text, which no line break follows
    final[first[1:] - 1] = True
    starts = np.concatenate(([0], (ends + ~final)[:-1]))
    bytes_kept = np.repeat(kept, ends + ~final - starts)
    last = np.maximum.reduceat(np.where(kept, number, -1), first[:-1])
    last = last[last >= 0]
    bytes_kept[ends[last[~final[last]]]] = False
    places = np.concatenate(([0], np.cumsum(bytes_kept)))[offsets].astype(np.int32)
    return pa.Array.from_buffers(pa.string(), len(offsets) - 1, [None, pa.py_buffer(places), pa.py_buffer(data[bytes_kept])])
