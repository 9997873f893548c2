"""Pack tokenized documents into training sequences of a fixed capacity.

Hierarchical residual packing. Only documents longer than a sequence are cut: into
full pieces, the first of which takes the remainder. Full pieces are sequences of
their own. The others are packed best-fit-decreasing within partitions of bounded
size; nearly full sequences leave, and underfull ones are merged, as items that stay
together, into fewer partitions for another best-fit round, until one partition is
left or a round saves nothing.

A null or empty text is a document of its end token alone. Each row is a document of
its own, whatever its id; other columns are not read.
"""

from __future__ import annotations

import base64
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.session import checkpoint_dir

PIECES = "id long, piece int, start long, length long, ids_crc32 long"
#: How byte-level BPE splits text into words before merging.
SPLIT_PATTERN = (r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s""")
_UNEVEN_SPACE = re.compile(r"\s (?:\s|\Z)")
_encoders: dict[int, "TokenEncoder"] = {}


class TokenEncoder(dict):
    """Token ids (little-endian unsigned 32-bit) of whole texts.

    Byte-level BPE never merges across a space that starts a word, so a text can be
    encoded word by word and a repeated word only once. The cache holds at most twice
    ``CACHE`` words: when it is full, words that are not used again leave. Texts in which a space stands between other
    white space are encoded whole, because there a space may join what precedes it.
    """

    CACHE = 400_000

    def __init__(self, ranks: bytes):
        import tiktoken

        self.encoding = tiktoken.Encoding(
            "byte_level_bpe", pat_str=SPLIT_PATTERN, special_tokens={},
            mergeable_ranks={base64.b64decode(token): int(rank)
                             for token, rank in map(bytes.split, ranks.splitlines())})

        self.previous: dict[str, bytes] = {}

    def whole(self, text: str) -> bytes:
        return array("I", self.encoding.encode_ordinary(text)).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= self.CACHE:
            self.previous = dict(self)
            self.clear()
        ids = self[word] = self.previous.get(word) or self.whole(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if _UNEVEN_SPACE.search(text):
            return self.whole(text)
        head, *words = text.split(" ")
        return (self.whole(head) if head else b"") + b"".join(map(self.__getitem__, words))


def token_pieces(docs: DataFrame, token_ranks: bytes, capacity: int, end_id: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens of (id, text) rows, see ``PIECES``."""
    shared = docs.sparkSession.sparkContext.broadcast(token_ranks)
    end = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]):
        key = zlib.crc32(shared.value)
        if key not in _encoders:
            _encoders[key] = TokenEncoder(shared.value)
        encoder = _encoders[key]
        for batch in batches:
            rows = []
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                n = len(ids) // 4
                start, stop = 0, (n - 1) % capacity + 1
                for piece in range(-(-n // capacity)):
                    rows.append((i, piece, start, stop - start, zlib.crc32(ids[4 * start:4 * stop])))
                    start, stop = stop, stop + capacity
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows) if rows else [()] * 5, (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()))],
                ["id", "piece", "start", "length", "ids_crc32"])

    return docs.mapInArrow(cut, PIECES)


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each item, largest items first, each into the bin that it
    leaves the least room in."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, made = 0, 0  # bit r of rooms: some bin has room for exactly r tokens
    for item in np.argsort(-sizes, kind="stable").tolist():
        size = int(sizes[item])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, made = capacity, made, made + 1
        bins[item], offsets[item] = chosen, capacity - room
        if room > size:
            with_room[room - size].append(chosen)
            rooms |= 1 << (room - size)
    return bins, offsets


def pack_documents(docs: DataFrame, token_ranks: bytes, id_col: str = "doc_id",
                   text_col: str = "text", capacity: int = 2048, end_id: int = 0,
                   slack: int = 8, rows_per_task: int = 50_000) -> DataFrame:
    """(id_col, piece, start, length, ids_crc32, sequence_id, offset) for every piece.

    ``token_ranks`` is the content of a byte-level BPE vocabulary file: per line a token
    in base64 and its id, which is also its merge rank. A sequence
    with at most ``slack`` free tokens counts as nearly full. Every document ends with
    ``end_id``; the pieces of a sequence follow each other without gaps.
    """
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    pieces = (token_pieces(texts, token_ranks, capacity, end_id)
              .select("*", F.monotonically_increasing_id().alias("bin"), F.lit(0).cast("long").alias("offset"),
                      F.col("length").alias("filled")).checkpoint())

    def pack_round(number: int):
        def pack(frames: Iterator[pd.DataFrame]):
            rows = pd.concat(list(frames) or [pd.DataFrame()], ignore_index=True)
            if rows.empty:
                return
            rows = rows.sort_values(["bin", "offset"], ignore_index=True)
            items, of_item = np.unique(rows["bin"].to_numpy(), return_inverse=True)
            sizes = np.zeros(len(items), np.int64)
            sizes[of_item] = rows["filled"]
            bins, offsets = best_fit(sizes, capacity)
            # Bins of round r and task t are numbered apart from all others.
            rows["bin"] = (number << 56) + (TaskContext.get().partitionId() << 32) + bins[of_item]
            rows["offset"] += offsets[of_item]
            rows["filled"] = np.bincount(bins, sizes).astype(np.int64)[bins[of_item]]
            yield rows
        return pack

    def measure(frame: DataFrame):
        return frame.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("offset") == 0).alias("bins")).first()

    packed = pieces.where(F.col("length") == capacity)
    rest = pieces.where(F.col("length") < capacity)
    before, number = measure(rest), 0
    tasks = max(1, -(-before["rows"] // rows_per_task))
    while before["rows"]:
        number += 1
        merged = rest.repartition(tasks, "bin").mapInPandas(pack_round(number), rest.schema).checkpoint()
        nearly_full = F.col("filled") >= capacity - slack
        packed, rest = packed.unionByName(merged.where(nearly_full)), merged.where(~nearly_full)
        after = measure(rest)
        if tasks == 1 or after["bins"] > 0.99 * before["bins"]:
            break
        before, tasks = after, max(1, -(-after["rows"] // rows_per_task))
    return packed.unionByName(rest).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32",
        F.col("bin").alias("sequence_id"), "offset")
