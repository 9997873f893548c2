"""Phrase mining against plain Python counts. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from datatrail.llm import phrases
from datatrail.llm.phrases import LEVELS, build_automaton, mine_phrases, unite

SCHEMA = "doc_id long, lang string, text string, word int, first int, n int, score string"


def expected(docs: list[tuple], least: int, most: int) -> list[tuple]:
    """(lang, rank, phrase, a, l, r, n, score) by counting every phrase."""
    counts, result = defaultdict(Counter), []
    for lang, text in docs:
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    for lang, f in counts.items():
        rows = []
        for words, a in f.items():
            if len(words) == 1 or a < least:
                continue
            if len(words) == 2 and any(len(w) == 3 and words in (w[:2], w[1:]) and b >= least and 100 * b >= 50 * a for w, b in f.items()):
                continue
            score, _, left, right = min((1_000_000 * a * a // (f[words[:k]] * f[words[k:]]), k, f[words[:k]], f[words[k:]])
                                        for k in range(1, len(words)))
            rows.append((-score, -a, " ".join(words).encode(), a, left, right, score))
        n = sum(c for w, c in f.items() if len(w) == 1)
        result += [(lang, i, row[2].decode(), *row[3:6], n, row[6]) for i, row in enumerate(sorted(rows)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def docs() -> list[tuple]:
    rng = random.Random(8)
    words = ["New", "york", "city", "é", "É", "中文", "a", "the", "Of", "\x85", "x\x00y", *(f"w{n}" for n in range(12))]
    joins = [" "] * 12 + ["\t", "  ", ". ", ",", "\n", "\r\n", "?", "\v"]
    made = [(rng.choice(["en", "en", "de", None, ""]), "".join(rng.choice(words) + rng.choice(joins) for _ in range(rng.randint(0, 90))))
            for _ in range(160)]
    hot = ("en", "hot dog stand " * 30_000)
    return [("en", None), ("fr", ""), ("fr", "."), (None, "one"), hot, *made, *made[:20]]


@pytest.mark.parametrize(("least", "most", "triples"), [(10, 2000, 2_000_000), (3, 7, 50)])
def test_phrases_equal_plain_counts(spark, docs, monkeypatch, least, most, triples):
    monkeypatch.setattr(phrases, "TRIPLES", triples)
    monkeypatch.setattr(phrases, "RANGE_WORDS", 5000)
    table = spark.createDataFrame([(i, *d, 1, 2, 3, "x") for i, d in enumerate(docs)], SCHEMA).repartition(4)
    found = mine_phrases(table, least=least, most=most)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == expected(docs, least, most)


def test_no_documents(spark):
    assert mine_phrases(spark.createDataFrame([], SCHEMA)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    counts = [(4_000_000_007, 4_000_000_009, 4_000_000_011), (3_037_000_500, 9_000_000_000_000, 3_037_000_501)]
    rows = spark.createDataFrame(counts, "a long, l long, r long")
    found = rows.select(phrases._score(rows.a, rows.l, rows.r)).collect()
    assert [r[0] for r in found] == [1_000_000 * a * a // (left * right) for a, left, right in counts]


def test_united_automata_count_like_one():
    rng = np.random.default_rng(2)
    words, follows = rng.integers(1, 9, 4000), rng.integers(0, 3, 4000).astype(np.int8)
    follows[[1998, 1999, 3998, 3999]] = 0
    halves = [build_automaton(words[at:at + 2000], follows[at:at + 2000]) for at in (0, 2000)]
    united = unite({level: np.concatenate([h[level] for h in halves]) for level in LEVELS}, 5)
    whole = unite(build_automaton(words, follows), 5)
    assert sorted(zip(*united)) == sorted(zip(*whole)) and len(whole[0]) > 100
