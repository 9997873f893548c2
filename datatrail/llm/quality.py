"""Quality rules: counted text properties and a trained quality model.

``text_counts`` measures each whole text. Documents that pass the counted rules are
judged by a logistic regression over hashed words and character n-grams. It is
trained on a bounded sample of either label and calibrated on a part of the sample that
it was not fitted to, and to how often the labels occur, so that its output is a probability; documents are scored in
Arrow batches against a fixed threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from datatrail.llm import features as X
from datatrail.llm import words as W

FAMILIES: list[X.Family] = [("word", 1), ("char", 2), ("char", 3)]
BITS = 14
MIN_WORDS, REPEAT_WINDOW, MAX_REPEAT_PERCENT = 20, 8, 30
_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@dataclass
class QualityModel:
    """P(good) = 1 / (1 + exp(-(slope * score + shift)))."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, scores: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * scores + self.shift, -500, 500)))


def fit_logistic(row, column, value, good, width: int, steps: int = 120, rate: float = 4.0) -> np.ndarray:
    """Weights of a logistic regression with balanced classes, by Adam over all rows."""
    weights, mean, square = np.zeros((3, width))
    balance = np.where(good, 0.5 / max(1, good.sum()), 0.5 / max(1, (~good).sum()))
    for step in range(1, steps + 1):
        score = np.bincount(row, value * weights[column], len(good))
        error = balance * (1 / (1 + np.exp(-np.clip(score, -500, 500))) - good)
        gradient = np.bincount(column, value * error[row], width) + 1e-8 * weights
        mean = 0.9 * mean + 0.1 * gradient
        square = 0.99 * square + 0.01 * gradient**2
        weights -= rate * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-7)
    return weights


def calibrate(scores: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """(slope, shift) of Platt scaling, by Newton steps on smoothed targets."""
    target = np.where(good, (good.sum() + 1) / (good.sum() + 2), 1 / ((~good).sum() + 2))
    line, x = np.array([1.0, 0.0]), np.stack([scores, np.ones(len(scores))])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(line @ x, -500, 500)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        line = line - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-3 * (line - [1, 0])), -2, 2)
    return float(line[0]), float(line[1])


def train_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        label_col: str = "quality", sample_rows: int = 3000) -> QualityModel | None:
    """Fit on about ``sample_rows`` labelled documents, half of them good if there are
    enough; None when all labels have fewer than ten documents of either kind. Null labels
    and ids are left out."""
    labelled = labels.select(F.col(id_col).alias("id"), (F.col(label_col).cast("int") == 1).alias("label")).dropna()
    labelled = labelled.join(docs.select(F.col(id_col).alias("id")), "id", "left_semi")
    sample, counts = X.label_sample(labelled, "id", sample_rows)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    rows, row, column, value = X.as_matrix(X.sparse_rows(
        texts.join(F.broadcast(sample), "id").select("label", "text"), FAMILIES, BITS, lower=False))
    good = np.array(rows, bool)
    if min(good.sum(), (~good).sum()) < 10:
        return None
    apart = X.held_back(good, 4)
    number = np.cumsum(~apart) - 1
    fitted = ~apart[row]
    weights = fit_logistic(number[row[fitted]], column[fitted], value[fitted], good[~apart], len(FAMILIES) << BITS)
    scores = np.bincount(row, value * weights[column], len(rows))
    slope, shift = calibrate(scores[apart], good[apart])
    shift += float(np.log(counts[True] / counts[False] * (~good).sum() / good.sum()))
    return QualityModel(weights.reshape(len(FAMILIES), -1, 1), slope, shift)


def count_properties(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The ``COUNTS`` of each text."""
    texts = len(offsets) - 1
    starts, ends, first = W.word_spans(data, offsets)
    solid = ~W.IS_SPACE[data]

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(flags)))[offsets])

    # Lines that hold a word, less the distinct ones.
    breaks = np.flatnonzero(data == 0x0A)
    line_starts = np.unique(np.concatenate((offsets[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 0x0A) if len(line_starts) else line_ends[:0]
    worded = np.searchsorted(starts, line_starts) < np.searchsorted(starts, line_ends)
    line_starts, line_ends = line_starts[worded], line_ends[worded]
    of_text = np.searchsorted(offsets, line_starts, "right") - 1
    salt = W.mix(of_text.astype(np.uint64) + np.uint64(1))
    _, one_each = np.unique(W.span_hashes(data, line_starts, line_ends, lower=False) ^ salt, return_index=True)
    dup_lines = np.bincount(of_text, minlength=texts) - np.bincount(of_text[one_each], minlength=texts)

    # Words covered by a window of words that occurs twice or more in its text.
    words = W.span_hashes(data, starts, ends, lower=False)
    windows = W.sequence_hashes(words, REPEAT_WINDOW)
    word_text = np.repeat(np.arange(texts), np.diff(first))
    whole = np.flatnonzero(word_text[:len(windows)] == word_text[len(words) - len(windows):]) if len(windows) else np.zeros(0, np.int64)
    keys = windows[whole] ^ W.mix(word_text[whole].astype(np.uint64) + np.uint64(1))
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    again = whole[n[which] > 1] if len(whole) else whole
    edge = np.zeros(len(words) + 1, np.int64)
    np.add.at(edge, again, 1)
    np.add.at(edge, again + REPEAT_WINDOW, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edge[:-1]) > 0)))
    return [np.diff(first), per_text(solid & ((data & 0xC0) != 0x80)), per_text(_SYMBOL[data]),
            dup_lines, covered[first[1:]] - covered[first[:-1]]]


def judge_quality(docs: DataFrame, model: QualityModel | None, id_col: str = "doc_id",
                  text_col: str = "text", threshold: float = 0.5) -> DataFrame:
    """All columns of ``docs`` beside a struct ``verdict``: the ``COUNTS``,
    base_failed, quality (the model's probability, null without a model) and kept.

    base_failed: fewer than 20 words, or more than 30 percent of the words lie in an
    8-word window that occurs again in the text. Null text counts as empty and fails.
    """

    def judge(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row, end, data, offsets in W.text_slices(batch.column(batch.num_columns - 1)):
                counts = count_properties(data, offsets)
                failed = (counts[0] < MIN_WORDS) | (100 * counts[4] > MAX_REPEAT_PERCENT * counts[0])
                quality, kept = pa.nulls(end - row, pa.float64()), ~failed
                if model is not None:
                    p = model.probability(X.mean_weights(data, offsets, FAMILIES, BITS, model.weights, lower=False)[:, 0])
                    quality, kept = pa.array(p), kept & (p >= threshold)
                verdict = pa.StructArray.from_arrays(
                    [*(pa.array(c.astype(np.int64)) for c in counts), pa.array(failed), quality, pa.array(kept)],
                    [*COUNTS, "base_failed", "quality", "kept"])
                columns = [batch.column(i).slice(row, end - row) for i in range(batch.num_columns - 1)]
                yield pa.RecordBatch.from_arrays([*columns, verdict], names)

    row = docs.select(F.struct("*").alias("row"), F.col(text_col).cast("string").alias("judged_text"))
    names = ["row", "verdict"]
    schema = (f"row {row.schema['row'].dataType.simpleString()}, verdict struct<"
              + ", ".join(f"{c}: bigint" for c in COUNTS) + ", base_failed: boolean, quality: double, kept: boolean>")
    return row.mapInArrow(judge, schema)
