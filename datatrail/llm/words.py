"""Hashes of words and word shingles, computed in numpy over Arrow buffers.

Texts stay UTF-8 bytes: the characters that separate words and the letters A-Z
are single bytes in UTF-8, so neither splitting nor lower-casing needs decoded
text. A prefix sum of a polynomial gives the hash of every word of many texts in
a few array operations; no Python code runs per word.

Memory follows ``SLICE_BYTES``, not the size of an Arrow batch: a batch is cut
into runs of whole texts of about that size (one longer text is a run of its own).
Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER_VALUES = _BYTE_VALUES.copy()
_LOWER_VALUES[ord("A"):ord("Z") + 1] = _BYTE_VALUES[ord("a"):ord("z") + 1]
_PLACE = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                   0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F,
                   0xEB44ACCAB455D165, 0x9C6E6877736C46E3], np.uint64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64; the longest table made so far is kept."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        table = np.full(max(n, 2 * SLICE_BYTES), base, np.uint64)
        table[0] = 1
        _powers[base] = table = np.multiply.accumulate(table)
    return table[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_slices(texts: pa.Array,
                limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for runs of rows of about ``limit``
    bytes; text i of a run is bytes[offsets[i]:offsets[i + 1]]. Null reads as empty."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type)
    _, where, content = texts.buffers()
    n = len(texts)
    if not n:
        return
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)
    offsets = offsets[texts.offset:texts.offset + n + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.zeros(0, np.uint8)
    row = 0
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, end, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(starts, ends, first): byte spans of all words, and the number of the
    first word of each text, with the number of words appended."""
    solid = ~IS_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    before[edges] = False
    after[edges - 1] = False
    starts = np.flatnonzero(solid & ~before)
    return starts, np.flatnonzero(solid & ~after) + 1, np.searchsorted(starts, offsets)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray,
                lower: bool = True) -> np.ndarray:
    """A 64-bit hash of each byte span; with ``lower``, A-Z count as a-z."""
    n = len(data)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_LOWER_VALUES if lower else _BYTE_VALUES)[data] * _power_table(_BASE, n),
              out=total[1:])
    return mix((total[ends] - total[starts]) * _power_table(_BASE_INVERSE, n + 1)[starts])


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of words[i : i + size] for every i where that many words follow."""
    n = max(0, len(words) - size + 1)
    out = np.zeros(n, np.uint64)
    for k in range(size):
        out += words[k:k + n] * _PLACE[k % len(_PLACE)] ^ np.uint64(k)
    return mix(out)


def shingle_sets(words: np.ndarray, first: np.ndarray, size: int) -> list[np.ndarray]:
    """Per text, the sorted distinct hashes of its shingles of ``size`` words. A
    text of fewer words has its whole sequence as one shingle; one without words
    has none."""
    everywhere = sequence_hashes(words, size)
    sets = []
    for a, b in zip(first[:-1], first[1:]):
        n = b - a
        if n >= size:
            h = np.sort(everywhere[a:b - size + 1])
            sets.append(h[np.concatenate(([True], h[1:] != h[:-1]))])
        else:
            sets.append(sequence_hashes(words[a:b], n) if n else words[:0])
    return sets
