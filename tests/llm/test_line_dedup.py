"""Line deduplication against plain Python. All texts are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from datatrail.llm import line_dedup
from datatrail.llm.line_dedup import delete_keys, drop_common_lines, in_filter, insert_keys, new_filter, update_index

SPACE = " \t\n\v\f\r"
SCHEMA = "doc_id long, text string, key int, n int, shard string, row string"


def key(line: str) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in line.strip(SPACE))


def expected(texts: list, corpus: list, least: int, least_chars: int = 1) -> list[tuple]:
    """(kept text, lines, dropped lines) of each text."""
    found = Counter(k for t in corpus for k in {key(line) for line in (t or "").split("\n")})
    result = []
    for text in texts:
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < least_chars or found[key(line)] < least]
        result.append(("\n".join(kept), len(lines), len(lines) - len(kept)))
    return result


def rows(spark, texts: list, start: int = 0):
    return spark.createDataFrame([(i + start, t, 1, 2, "s", "r") for i, t in enumerate(texts)], SCHEMA).repartition(3)


def cleaned(docs, index, **options) -> list[tuple]:
    return [(r.text, r.n_lines, r.n_dropped) for r in sorted(drop_common_lines(docs, index, **options).collect(), key=lambda r: r.row.doc_id)]


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(4)
    lines = ["Menu", "menu ", "\tMENU\r", "é", "É", "", " ", "Home", "\x85", "a  b", "a b", *(f"Line {n}" for n in range(40))]
    made = ["\n".join(rng.choice(lines) for _ in range(rng.randint(1, 12))) for _ in range(120)]
    return [None, "", "\n", "\n\n", "Menu", "Menu\nMenu\n", "x\nMenu", "Menu\nx\n", "long line " * 90_000 + "\nMenu\nend", *made, *made[:9]]


def test_common_lines_go_and_others_stay(spark, texts):
    docs = rows(spark, texts)
    for least, chars in ((10, 1), (20, 3), (1, 1)):
        assert cleaned(docs, update_index(docs, least=least, least_chars=chars)) == expected(texts, texts, least, chars)


def test_documents_join_and_leave_the_index(spark, texts):
    first, second = rows(spark, texts[:70]), rows(spark, texts[70:], 70)
    before = update_index(first)
    both = update_index(second, before)
    assert cleaned(first, both) == expected(texts[:70], texts, 10)
    assert cleaned(second, both) == expected(texts[70:], texts, 10)
    after = update_index(second, both, remove=True)
    assert cleaned(first, after) == expected(texts[:70], texts[:70], 10)
    assert sorted(after.counts.collect()) == sorted(before.counts.collect())


def test_many_shards_and_filters_sent_in_parts(spark, texts, monkeypatch):
    monkeypatch.setattr(line_dedup, "SHARD_KEYS", 5)
    docs = rows(spark, texts)
    index = update_index(docs)
    assert index.shards > 4
    assert cleaned(docs, index, filter_bytes=40) == expected(texts, texts, 10)


def test_no_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert drop_common_lines(docs, update_index(docs)).count() == 0


def test_filters_hold_what_was_inserted_and_not_deleted():
    keys = np.unique(np.random.default_rng(1).integers(-1 << 62, 1 << 62, 60_000))
    stay, leave, other = keys[:20_000], keys[20_000:40_000], keys[40_000:]
    table = new_filter(np.concatenate((stay, leave)))
    assert in_filter(table, stay).all() and in_filter(table, leave).all()
    assert in_filter(table, other).mean() < 1e-3
    delete_keys(table, leave)
    assert in_filter(table, stay).all() and in_filter(table, leave).mean() < 1e-3
    assert insert_keys(table, leave) and in_filter(table, leave).all()
    assert (table > 0).sum() == 40_000
