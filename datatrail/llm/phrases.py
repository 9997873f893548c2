"""Phrases of two and three words that occur together far more often than their parts.

Every task turns its texts into word triples, sorts them and builds from them a weighted
acyclic automaton: a path is a phrase, and its weight says how often the phrase occurs.
States that share their first two words stand together, so the automaton is kept as three
sorted levels and needs no pointers. It is cut into ranges of two-word prefixes. The
automata of one range are united and their weights added, and a phrase's count is the sum
over the range of its prefix. Only phrases that are frequent leave this step. Composing
them with the frequent phrases and words that are their parts gives every part's count.

Counts are kept for each language by itself. Words compare by 64 bits of hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from datatrail.llm import words as W
from datatrail.session import checkpoint_dir

#: Triples of one automaton, whose words are numbered with 21 bits.
TRIPLES = 2_000_000
RANGE_WORDS = 1 << 20
LEVELS = ["first", "second", "fan", "third", "weight"]

_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[ord("A"):ord("Z") + 1] += 32
_PLAIN[[ord(c) for c in ".,;:!?"]] = 0x0A
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[0x0A:0x0E] = True


def read_words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(language, bytes, starts, ends, hashes, follows) of the words of a (lang, text) batch;
    follows tells how many words, up to two, come after a word in the same piece."""
    for lang in pc.unique(batch.column(0)):
        texts = batch.column(1).filter(pc.equal(batch.column(0), lang))
        for _, _, data, offsets in W.text_slices(texts):
            data = _PLAIN[data]
            starts, ends, first = W.word_spans(data, offsets)
            hashes = np.maximum(W.span_hashes(data, starts, ends, lower=False), 1).view(np.int64)
            piece = np.cumsum(_ENDS_PIECE[data])[starts]
            linked = np.zeros(len(starts) + 1, bool)
            linked[:-2] = piece[1:] == piece[:-1]
            linked[first[1:-1] - 1] = False  # a text ends a piece; index -1 is a spare
            yield lang.as_py(), data, starts, ends, hashes, linked[:-1] * (1 + linked[1:].astype(np.int8))


def word_table(texts: DataFrame) -> DataFrame:
    """(lang, word, spelling, n) over (lang, text) rows. Word 0 counts all words."""

    def count(batches: Iterator[pa.RecordBatch]):
        held, size = {}, 0
        for batch in batches:
            for lang, data, starts, ends, hashes, _ in read_words(batch):
                words, at, n = np.unique(hashes, return_index=True, return_counts=True)
                length = (ends - starts)[at]
                edges = np.concatenate(([0], np.cumsum(length)))
                letters = data[np.repeat(starts[at] - edges[:-1], length) + np.arange(edges[-1])]
                spelled = pa.Array.from_buffers(pa.string(), len(at), [None, pa.py_buffer(edges.astype(np.int32)), pa.py_buffer(letters)])
                held.setdefault(lang, []).append((words, n, spelled))
                size += len(words)
            if size > 1_000_000:
                yield from merged(held)
                held, size = {}, 0
        yield from merged(held)

    def merged(held: dict):
        for lang, parts in held.items():
            words, at, which = np.unique(np.concatenate([w for w, _, _ in parts]), return_index=True, return_inverse=True)
            n = np.bincount(which, np.concatenate([n for _, n, _ in parts]), len(words)).astype(np.int64)
            spelled = pa.concat_arrays([pa.array([""]), pa.concat_arrays([s for _, _, s in parts]).take(pa.array(at))])
            yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(words) + 1)), pa.array(np.append(0, words)), spelled,
                                              pa.array(np.append(n.sum(), n))], ["lang", "word", "spelling", "n"])

    counted = texts.mapInArrow(count, "lang string, word long, spelling string, n long")
    return counted.groupBy("lang", "word").agg(F.min("spelling").alias("spelling"), F.sum("n").alias("n"))


def build_automaton(words: np.ndarray, follows: np.ndarray) -> dict[str, np.ndarray]:
    """The levels of the automaton of all phrases. ``first`` and ``second`` name a prefix, which
    has ``fan`` arcs; an arc has its ``third`` word, or 0 where the piece ends, and its weight."""
    every, ids = np.unique(words, return_inverse=True)
    ids = np.concatenate((ids + 1, [0, 0]))
    codes = (ids[:-2] << 42 | np.where(follows > 0, ids[1:-1], 0) << 21 | np.where(follows > 1, ids[2:], 0))[follows > 0]
    codes, weight = np.unique(codes, return_counts=True)
    every, low = np.append(0, every), (1 << 21) - 1
    start = np.flatnonzero(np.diff(codes >> 21, prepend=-1))
    return {"first": every[codes[start] >> 42], "second": every[codes[start] >> 21 & low], "fan": np.diff(np.append(start, len(codes))),
            "third": every[codes & low], "weight": weight}


def _binary(values: np.ndarray, edges: np.ndarray) -> pa.Array:
    """Runs of ``values`` between the edges, as bytes."""
    values = np.ascontiguousarray(values)
    return pa.Array.from_buffers(pa.binary(), len(edges) - 1, [None, pa.py_buffer((edges * values.itemsize).astype(np.int32)), pa.py_buffer(values)])


def cut_automaton(levels: dict[str, np.ndarray], ranges: int) -> tuple[np.ndarray, list[pa.Array]]:
    """(ranges, levels): the parts of an automaton by range of prefixes."""
    prefix = W.mix(levels["first"].view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + levels["second"].view(np.uint64))
    part = (prefix % np.uint64(ranges)).astype(np.int64)
    order = np.argsort(part, kind="stable")
    part, fan = part[order], levels["fan"][order]
    arcs_before = np.concatenate(([0], np.cumsum(fan)))
    arcs = np.repeat((np.cumsum(levels["fan"]) - levels["fan"])[order] - arcs_before[:-1], fan) + np.arange(arcs_before[-1])
    edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
    return part[edges[:-1]], [
        _binary(levels["first"][order], edges), _binary(levels["second"][order], edges), _binary(fan.astype(np.int32), edges),
        _binary(levels["third"][arcs], arcs_before[edges]), _binary(levels["weight"][arcs].astype(np.int32), arcs_before[edges])]


def _runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, starts): an order that brings equal rows together, and where each run begins."""
    order = np.lexsort(keys[::-1])
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= np.diff(key[order]) != 0
    return order, np.flatnonzero(new)


def unite(automata: dict[str, np.ndarray], least: int) -> tuple[np.ndarray, ...]:
    """(first, second, third, n) of the phrases with a weight of ``least`` or more in the
    union of automata whose levels are given one after the other; third is 0 for pairs."""
    first, second, fan, third, weight = (automata[level] for level in LEVELS)
    if not len(first):
        return (np.zeros(0, np.int64),) * 4
    order, start = _runs(first, second)
    sums = np.add.reduceat(weight, np.cumsum(fan) - fan, dtype=np.int64)[order]
    n = np.add.reduceat(sums, start)
    prefix = np.empty(len(order), np.int64)
    prefix[order] = np.repeat(np.arange(len(start)), np.diff(np.append(start, len(order))))
    one = order[start]  # of each prefix
    pairs, arc_prefix = one[n >= least], np.repeat(prefix, fan)
    arcs = np.flatnonzero((n >= least)[arc_prefix] & (third != 0))
    found = [np.array([first[pairs], second[pairs], np.zeros_like(pairs), n[n >= least]])]
    if len(arcs):
        order, begin = _runs(arc_prefix[arcs], third[arcs])
        m = np.add.reduceat(weight[arcs][order], begin, dtype=np.int64)
        triples = arcs[order[begin[m >= least]]]
        of = one[arc_prefix[triples]]
        found.append(np.array([first[of], second[of], third[triples], m[m >= least]]))
    return tuple(np.concatenate(found, axis=1))


def frequent_phrases(texts: DataFrame, ranges: int, least: int) -> DataFrame:
    """(lang, first, second, third, n) of the phrases that occur ``least`` times or more."""

    def build(batches: Iterator[pa.RecordBatch]):
        held = {}
        for batch in batches:
            for lang, _, _, _, words, follows in read_words(batch):
                held.setdefault(lang, []).append((words, follows))
            if sum(len(words) for parts in held.values() for words, _ in parts) > TRIPLES:
                yield from automata(held)
                held = {}
        yield from automata(held)

    def automata(held: dict):
        for lang, parts in held.items():
            words, follows = (np.concatenate(p) for p in zip(*parts))
            for at in range(0, len(words), TRIPLES):
                end = at + TRIPLES
                # Two more words complete the last triples; they begin none of their own.
                own = np.concatenate((follows[at:end], np.zeros(len(words[end:end + 2]), np.int8)))
                part, levels = cut_automaton(build_automaton(words[at:end + 2], own), ranges)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(part), pa.string()), pa.array(part), *levels], ["lang", "range", *LEVELS])

    def united(group: tuple, rows: pa.Table) -> pa.Table:
        kinds = dict.fromkeys(LEVELS, np.int64) | {"fan": np.int32, "weight": np.int32}
        joined = {level: np.frombuffer(b"".join(rows[level].to_pylist()), kind) for level, kind in kinds.items()}
        columns = unite(joined, least)
        return pa.table([pa.array([group[0].as_py()] * len(columns[0]), pa.string()), *map(pa.array, columns)], ["lang", *names])

    names = ["first", "second", "third", "n"]
    parts = texts.mapInArrow(build, "lang string, range long, " + ", ".join(f"{level} binary" for level in LEVELS))
    return parts.groupBy("lang", "range").applyInArrow(united, "lang string, " + ", ".join(f"{c} long" for c in names))


def _score(a: Column, left: Column, right: Column) -> Column:
    """floor(1000000 a a / (left right)); products have up to 38 digits."""
    def wide(c: Column) -> Column:
        return c.cast("decimal(19,0)")
    return F.call_function("div", wide(a) * wide(a) * F.lit(1_000_000), wide(left) * wide(right))


def mine_phrases(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", least: int = 10, most: int = 2000,
                 inside_percent: int = 50) -> DataFrame:
    """The ``most`` best phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Words are runs of characters between blanks, tabs, line breaks and ``.,;:!?``, A-Z read as
    a-z; a phrase crosses only blanks and tabs. a counts a phrase's occurrences, l and r those
    of its first and last part, cut where the score 1000000 a a / (l r), rounded down, is
    lowest, and n all words of the language. A pair goes if a triple around it, ranked or not,
    occurs ``inside_percent`` as often or more. Phrases go by score, then a, then spelling.
    A null language counts as ``und``, a null text as empty.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    words = word_table(texts).where((F.col("n") >= least) | (F.col("word") == 0)).checkpoint()
    total = words.where("word = 0").select("lang", F.col("n").alias("all_words"))
    in_all = total.agg(F.sum("all_words")).first()[0] or 0
    phrases = frequent_phrases(texts, 1 + in_all // RANGE_WORDS, least).checkpoint()

    def part(side: str) -> DataFrame:
        return words.select("lang", F.col("word").alias(side), F.col("spelling").alias(f"{side}_word"), F.col("n").alias(f"{side}_n"))

    pairs = (phrases.where("third = 0").drop("third").join(part("first"), ["lang", "first"])
             .join(part("second"), ["lang", "second"]).checkpoint())
    triples = phrases.where("third != 0").select("lang", "first", "second", "third", F.col("n").alias("a"))
    around = (triples.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(
        F.col("second").alias("first"), F.col("third").alias("second")))).alias("pair"))
        .groupBy("lang", "pair.first", "pair.second").agg(F.max("a").alias("longer")))
    of_two = (pairs.join(around, ["lang", "first", "second"], "left")
              .where(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("n")))
              .select("lang", F.concat_ws(" ", "first_word", "second_word").alias("phrase"), F.col("n").alias("a"),
                      F.struct(_score(F.col("n"), F.col("first_n"), F.col("second_n")).alias("score"), F.lit(1).alias("k"),
                               F.col("first_n").alias("l"), F.col("second_n").alias("r")).alias("cut")))
    head = pairs.select("lang", "first", "second", F.col("n").alias("head_n"), "first_n", F.concat_ws(" ", "first_word", "second_word").alias("head_words"))
    tail = pairs.select("lang", F.col("first").alias("second"), F.col("second").alias("third"), F.col("n").alias("tail_n"),
                        F.col("second_n").alias("third_n"), F.col("second_word").alias("third_word"))
    cuts = [F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
            for k, (left, right) in enumerate([("first_n", "tail_n"), ("head_n", "third_n")], 1)]
    of_three = (triples.join(head, ["lang", "first", "second"]).join(tail, ["lang", "second", "third"])
                .select("lang", F.concat_ws(" ", "head_words", "third_word").alias("phrase"), "a", F.least(*cuts).alias("cut")))
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = of_two.unionByName(of_three).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.join(total, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r",
                                             F.col("all_words").alias("n"), F.col("cut.score").cast("long").alias("score"))
