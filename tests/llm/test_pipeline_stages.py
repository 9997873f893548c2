"""What each stage of the corpus pipeline keeps of a small corpus that is made up here."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

GOOD, BAD = range(60), range(900, 910)
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def kept(spark, tmp_path_factory):
    """The rows that every stage leaves, by its name, and the columns."""
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(2000)]
    texts = {i: [rng.choice(words) for _ in range(90)] for i in GOOD}
    texts |= {100 + i: texts[0] for i in range(5)}  # exact copies
    texts |= {200 + i: [*texts[1][:40 + i], "changed", *texts[1][41 + i:]] for i in range(4)}  # near copies
    texts |= {i: ["too", "short"] for i in BAD}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(i, " ".join(t), "en", f"s{i % 3}", len(" ".join(t))) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs, found = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
        found[name] = docs.columns, docs.collect()
    return found


def ids(stage: tuple) -> list[int]:
    return sorted(row.doc_id for row in stage[1])


def test_all_but_the_last_stage_return_documents(kept):
    assert list(kept) == ["quality rules", "exact dedup", "near dedup", "mixing", "packing"]
    for name in list(kept)[:-1]:
        assert kept[name][0] == ["doc_id", "text", "lang", "source", "n_chars"]


def test_filters_drop_what_they_should_and_nothing_else(kept):
    near = [200 + i for i in range(4)]
    assert ids(kept["quality rules"]) == [*GOOD, *(100 + i for i in range(5)), *near]
    assert ids(kept["exact dedup"]) == [*GOOD, *near]
    assert ids(kept["near dedup"]) == [*GOOD]


def test_the_mix_is_packed_whole(kept):
    mixed, pieces = kept["mixing"], kept["packing"][1]
    assert set(ids(mixed)) <= set(GOOD) and mixed[1]
    assert len(pieces) == len(mixed[1])  # no text is longer than a sequence
    by_sequence = {}
    for piece in pieces:
        by_sequence.setdefault(piece.sequence_id, []).append((piece.offset, piece.length))
    for placed in by_sequence.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 2048
