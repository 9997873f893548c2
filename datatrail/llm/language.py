"""Language identification by sparse multinomial logistic regression.

Features are TF-IDF weighted character n-grams. Document frequencies cover all
training texts; the weights are fitted to a bounded sample of each language with
follow-the-regularized-leader and elastic-net penalties, which leaves most at exactly
zero. A temperature, fitted to texts held back from training, makes the scores
probabilities.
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

FAMILIES: list[X.Family] = [("char", 1), ("char", 2), ("char", 3)]
BITS = 13
SCALE = 100.0
UNKNOWN = "und"


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # (families, 2**BITS, languages), IDF included
    temperature: float


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many of the (text) rows each column occurs, and the number of rows."""
    width = len(FAMILIES) << BITS

    def count(batches: Iterator[pa.RecordBatch]):
        total, rows = np.zeros(width, np.int64), 0
        for batch in batches:
            for row, end, data, offsets in W.text_slices(batch.column(0)):
                rows += end - row
                for f, family in enumerate(FAMILIES):
                    hashes, first = X.grams(data, offsets, family, lower=True)
                    seen = np.zeros((end - row, 1 << BITS), bool)
                    seen[np.repeat(np.arange(end - row), np.diff(first)), X.columns(hashes, BITS)] = True
                    total[f << BITS:(f + 1) << BITS] += seen.sum(0)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(at, -1)), pa.array(np.append(total[at], rows))], ["at", "n"])

    found = np.zeros(width + 1, np.int64)
    for at, n in texts.mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n")).collect():
        found[at] = n
    return found[:-1], int(found[-1])


def fit_ftrl(row, column, value, label, width: int, classes: int, epochs: int = 3, alpha: float = 0.5,
             beta: float = 1.0, l1: float = 0.02, l2: float = 0.01) -> np.ndarray:
    """(width, classes) weights by FTRL-proximal, one text at a time."""
    z, n = np.zeros((2, width, classes))
    bounds = np.searchsorted(row, np.arange(len(label) + 1))
    order = np.random.default_rng(0)

    def weights(z, n):
        return -np.sign(z) * np.maximum(np.abs(z) - l1, 0) / ((beta + np.sqrt(n)) / alpha + l2)

    for _ in range(epochs):
        for i in order.permutation(len(label)):
            at, x = column[bounds[i]:bounds[i + 1]], value[bounds[i]:bounds[i + 1]]
            w = weights(z[at], n[at])
            p = x @ w
            p = np.exp(p - p.max())
            p /= p.sum()
            p[label[i]] -= 1
            gradient = x[:, None] * p
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(z, n)


def fit_temperature(scores: np.ndarray, label: np.ndarray) -> float:
    """The temperature with the least log loss."""
    def loss(t: float) -> float:
        s = scores / t
        s = s - s.max(1, keepdims=True)
        return float((np.log(np.exp(s).sum(1)) - s[np.arange(len(label)), label]).mean())
    return float(min(np.geomspace(0.05, 20, 200), key=loss)) if len(label) else 1.0


def train_language_model(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                         sample_rows: int = 4000) -> LanguageModel | None:
    """Learn from all rows with a text and a language: document frequencies from
    every one, weights from about ``sample_rows`` distinct texts, shared equally by all
    languages. None without any such row."""
    known = docs.select(F.col(lang_col).cast("string").alias("label"), F.col(text_col).cast("string").alias("text")).dropna()
    frequency, texts = document_frequencies(known.select("text"))
    sample, _ = X.label_sample(known, "text", sample_rows)
    rows, row, column, value = X.as_matrix(X.sparse_rows(sample, FAMILIES, BITS, lower=True))
    languages = sorted(set(rows))
    if not languages:
        return None
    idf = np.log((1 + texts) / (1 + frequency)) + 0.05
    value = value * idf[column] * SCALE
    label = np.array([languages.index(label) for label in rows])
    apart = X.held_back(label, 5)
    number, fitted = np.cumsum(~apart) - 1, ~apart[row]
    weights = fit_ftrl(number[row[fitted]], column[fitted], value[fitted], label[~apart], len(idf), len(languages))
    scores = np.stack([np.bincount(row, value * weights[column, k], len(rows)) for k in range(len(languages))], 1)
    return LanguageModel(languages, (weights * idf[:, None] * SCALE).reshape(len(FAMILIES), -1, len(languages)),
                         fit_temperature(scores[apart], label[apart]))


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id_col, lang_pred, score) for every row: the likeliest language and its
    probability; ``und`` with score 0 if the text is null or has no letter, or if there
    is no model. Only the text is used."""

    def predict(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row, end, data, offsets in W.text_slices(batch.column(2)):
                lettered = batch.column(1).slice(row, end - row).to_numpy(zero_copy_only=False).astype(bool)
                name, best = np.full(end - row, UNKNOWN, object), np.zeros(end - row)
                if model is not None:
                    s = X.mean_weights(data, offsets, FAMILIES, BITS, model.weights, lower=True) / model.temperature
                    p = np.exp(s - s.max(1, keepdims=True))
                    p /= p.sum(1, keepdims=True)
                    name = np.where(lettered, np.array(model.languages, object)[p.argmax(1)], UNKNOWN)
                    best = np.where(lettered, p.max(1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), pa.array(name, pa.string()), pa.array(best)],
                    ["id", "lang_pred", "score"])

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.rlike(r"\p{L}").alias("lettered"), text.alias("text"))
    return (rows.mapInArrow(predict, f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))
