"""Score texts with a log-bilinear neural language model over the corpus vocabulary.

Frequent words are units of their own; their number grows with the cube root of the
corpus. Every other word belongs to the unit of its last letters. The embeddings of the
two previous units add up to a context. Units are dealt to groups by frequency, and
P(unit | context) = P(group | context) * P(unit | group, context), where both factors
have learned vectors. So two small matrix products normalise a probability exactly.

Every task trains on its share of the texts with noise-contrastive estimation, and the
results are averaged, each row by how often it was used. A rare word's probability is that
of its unit times its smoothed share of the unit's counts.

Counts of common words, at most ``common_words``, are sent to every task; rarer words
meet theirs in a join. A word is known by 58 bits of hash and 6 bits of its ending.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from datatrail.llm import words as W
from datatrail.session import checkpoint_dir

CLASSES = 64
SIZE, BATCH, NOISE = 23, 2048, 16
#: How often training goes over the texts, however many there are.
ROUNDS = 1
#: Training tokens of one task. Tasks follow the corpus, not the cluster.
TASK_TOKENS = 8_000_000
END = np.int64(-(1 << 40))


def token_ids(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(tokens, first): the words of each text and its end; text i has
    tokens[first[i]:first[i + 1]]. The low 6 bits are the class of the last letters."""
    starts, ends, words = W.word_spans(data, offsets)
    hashes = W.span_hashes(data, starts, ends)
    ending = W.span_hashes(data, np.maximum(starts, ends - 3), ends) >> np.uint64(58)
    texts = np.arange(len(offsets) - 1)
    first = words + np.arange(len(offsets))
    tokens = np.full(first[-1], END)
    tokens[np.arange(len(starts)) + np.repeat(texts, np.diff(words))] = (
        (hashes & ~np.uint64(CLASSES - 1)) | ending).view(np.int64)
    return tokens, first


def word_counts(texts: DataFrame) -> DataFrame:
    """(token, n) over all (text) rows."""

    def count(batches: Iterator[pa.RecordBatch]):
        tokens, counts, held = [], [], 0

        def merged():
            every, which = np.unique(np.concatenate(tokens), return_inverse=True)
            return every, np.bincount(which, np.concatenate(counts), len(every)).astype(np.int64)

        for batch in batches:
            for _, _, data, offsets in W.text_slices(batch.column(0), 4 * W.SLICE_BYTES):
                found, n = np.unique(token_ids(data, offsets)[0], return_counts=True)
                tokens.append(found)
                counts.append(n)
                held += len(found)
                if held > 4_000_000:
                    found, n = merged()
                    yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["token", "n"])
                    tokens, counts, held = [], [], 0
        if tokens:
            yield pa.RecordBatch.from_arrays([pa.array(a) for a in merged()], ["token", "n"])

    return texts.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))


@dataclass
class UnitModel:
    """Frequent words are units by falling frequency, then come the ``CLASSES`` endings of all
    others. Unit ``g * width + k`` is choice k of group g. ``rows`` holds vectors with their
    bias: of the unit before last, the last unit, the groups, and the units."""

    tokens: np.ndarray  # sorted
    units: np.ndarray  # of the tokens
    width: int
    share: np.ndarray  # of each group, then of each unit in its group
    rows: np.ndarray

    @property
    def groups(self) -> int:
        return len(self.share) // (self.width + 1)

    @property
    def contexts(self) -> int:
        return self.groups * self.width


def new_model(tokens: np.ndarray, mass: np.ndarray, class_mass: np.ndarray) -> UnitModel:
    """An untrained model, which knows frequencies only. ``tokens`` come by falling mass."""
    mass = np.concatenate((mass, class_mass))
    width = int(np.ceil(len(mass) ** 0.5))
    held = np.zeros(-(-len(mass) // width) * width)
    held[:len(mass)] = mass
    of_group = held.reshape(-1, width).sum(1)
    share = np.concatenate((of_group / of_group.sum(), held / np.repeat(of_group, width))).astype(np.float32)
    rows = np.zeros((2 * len(held) + len(share), SIZE + 1), np.float32)
    rows[:2 * len(held), :SIZE] = np.random.default_rng(3).normal(0, 0.3, (2 * len(held), SIZE))
    rows[2 * len(held):, SIZE] = np.log(np.maximum(share, 1e-30))
    order = np.argsort(tokens)
    return UnitModel(tokens[order], order, width, share, rows)


def _triples(tokens: np.ndarray, first: np.ndarray, model: UnitModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(unit before last, last unit, unit) of each token. Ends stand in for what precedes
    a text."""
    at = np.minimum(np.searchsorted(model.tokens, tokens), len(model.tokens) - 1)
    units = np.where(model.tokens[at] == tokens, model.units[at], len(model.tokens) + (tokens & (CLASSES - 1)))
    end = model.units[np.searchsorted(model.tokens, END)]
    last, before = np.full((2, len(units)), end)
    last[1:], before[2:] = units[:-1], units[:-2]
    last[first[:-1]] = before[first[:-1]] = end
    return before, last, units


def _groups(units: np.ndarray, model: UnitModel) -> tuple[np.ndarray, list[tuple[int, int, int]]]:
    """The group of each of the sorted units, and (group, from, to) of those that occur."""
    group = units // model.width
    edges = np.searchsorted(group, np.arange(model.groups + 1)).tolist()
    return group, [(g, i, j) for g, (i, j) in enumerate(zip(edges, edges[1:])) if i < j]


def unit_log10(model: UnitModel, before: np.ndarray, last: np.ndarray, units: np.ndarray) -> np.ndarray:
    """log10 P(unit | two previous units)."""
    far, near, top, words = np.split(model.rows, np.cumsum([model.contexts, model.contexts, model.groups]))
    result = np.empty(len(units), np.float32)
    for start in range(0, len(units), 8 * BATCH):
        order = start + np.argsort(units[start:start + 8 * BATCH])
        context = far[before[order]] + near[last[order]]
        context[:, SIZE] = 1
        group, parts = _groups(units[order], model)

        def log_share(context: np.ndarray, choices: np.ndarray, taken: np.ndarray) -> np.ndarray:
            score = context @ choices.T
            np.minimum(score, 80, out=score)
            chosen = score[np.arange(len(taken)), taken]
            return chosen - np.log(np.exp(score, out=score) @ np.ones(score.shape[1], np.float32))

        found = log_share(context, top, group)
        for g, i, j in parts:
            found[i:j] += log_share(context[i:j], words[g * model.width:(g + 1) * model.width], units[order[i:j]] - g * model.width)
        result[order] = found / np.float32(np.log(10))
    return result


def _sums(at: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(places, sums, counts) of the rows of ``values`` by their place."""
    order = np.argsort(at, kind="stable")
    at = at[order]
    edges = np.flatnonzero(np.concatenate(([True], at[1:] != at[:-1])))
    n = np.diff(np.append(edges, len(at)))
    sums = values[order[edges]]
    many = np.flatnonzero(n > 1)
    if len(many):
        inside = np.repeat(n > 1, n)
        starts = np.cumsum(n[many]) - n[many]
        sums[many] = np.add.reduceat(values[order[inside]], starts, axis=0)
    return at[edges], sums, n


@dataclass
class Learner:
    """A model in training. ``upto`` has the running sums of the shares of all choices, first
    of the groups and then of the units in each group. As the shares of a set of choices add
    up to 1, a number between k and k + 1 draws a choice of set k."""

    model: UnitModel
    rate: float = 0.3

    def __post_init__(self):
        self.upto = np.cumsum(self.model.share, dtype=float)
        self.odds = np.log(NOISE * np.maximum(self.model.share, 1e-30))
        self.squares, self.used = np.zeros((2, len(self.model.rows)), np.float32)

    def move(self, at: np.ndarray, steps: np.ndarray) -> None:
        """An Adagrad step of the rows ``at``, which may repeat."""
        at, gradient, n = _sums(at, steps)
        self.squares[at] += (gradient**2).mean(1)
        self.used[at] += n
        self.model.rows[at] -= np.float32(self.rate) * gradient / np.sqrt(self.squares[at] + 1e-6)[:, None]

    def learn(self, before: np.ndarray, last: np.ndarray, units: np.ndarray, rng: np.random.Generator) -> None:
        """One step of noise-contrastive estimation. A true group or unit is told from
        ``NOISE`` ones drawn by frequency, which the tokens of a group share."""
        model, groups, n = self.model, self.model.groups, len(units)
        order = np.argsort(units)
        before, last, units = before[order], last[order], units[order]
        group, parts = _groups(units, model)
        choices = model.rows[2 * model.contexts:]
        context = model.rows[before] + model.rows[model.contexts + last]
        context[:, SIZE] = 1

        # Every token makes two choices, of its group and of its unit in the group.
        true, seen = np.concatenate((group, groups + units)), np.concatenate((context, context))
        sets = np.array([0, *(g + 1 for g, _, _ in parts)])
        spans = [slice(0, n), *(slice(n + i, n + j) for _, i, j in parts)]
        noise = np.searchsorted(self.upto, sets[:, None] + rng.random((len(sets), NOISE)))
        noise = np.clip(noise, np.where(sets > 0, groups + (sets - 1) * model.width, 0)[:, None], (groups + sets * model.width - 1)[:, None])
        right, wrong, odds = choices[true], choices[noise], self.odds[noise]
        taken = np.empty((2 * n, NOISE), np.float32)
        for span, drawn, usual in zip(spans, wrong, odds):
            np.subtract(usual, seen[span] @ drawn.T, out=taken[span])
        taken = 1 / (1 + np.exp(np.clip(taken, -60, 60, out=taken), out=taken))
        missed = -1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", seen, right) - self.odds[true], -60, 60)))
        back, against = missed[:, None] * right, np.empty_like(wrong)
        for k, (span, drawn) in enumerate(zip(spans, wrong)):
            back[span] += taken[span] @ drawn
            against[k] = taken[span].T @ seen[span]
        back = back[:n] + back[n:]
        back[:, SIZE] = 0
        self.move(np.concatenate((before, model.contexts + last)), np.concatenate((back, back)))
        self.move(2 * model.contexts + np.concatenate((true, noise.ravel())),
                  np.concatenate((missed[:, None] * seen, against.reshape(-1, SIZE + 1))))


def train_model(texts: DataFrame, model: UnitModel, rounds: int, tasks: int) -> UnitModel:
    """Train on all (text) rows ``rounds`` times, dealt to at most ``tasks`` tasks."""
    context = texts.sparkSession.sparkContext
    shares = texts.coalesce(tasks)

    for turn in range(rounds):
        sent = context.broadcast(model)

        def train(batches: Iterator[pa.RecordBatch]):
            learner = Learner(replace(sent.value, rows=sent.value.rows.copy()))
            rng = np.random.default_rng(turn)
            for batch in batches:
                for _, _, data, offsets in W.text_slices(batch.column(0)):
                    triples = _triples(*token_ids(data, offsets), learner.model)
                    for start in range(0, len(triples[0]), BATCH):
                        learner.learn(*(t[start:start + BATCH] for t in triples), rng)
            at = np.flatnonzero(learner.used)
            used = learner.used[at, None]
            yield from packed(at, np.column_stack((learner.model.rows[at] * used, used)))

        def packed(at: np.ndarray, values: np.ndarray):
            ends = np.arange(0, values.size + 1, SIZE + 2, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int64)), pa.ListArray.from_arrays(
                pa.array(ends), pa.array(values.astype(np.float32).ravel()))], ["at", "sums"])

        def merge(batches: Iterator[pa.RecordBatch]):
            found = [(b.column(0).to_numpy(), b.column(1).flatten().to_numpy().reshape(-1, SIZE + 2)) for b in batches if b.num_rows]
            if found:
                yield from packed(*_sums(*map(np.concatenate, zip(*found)))[:2])

        schema = "at long, sums array<float>"
        merged = shares.mapInArrow(train, schema).repartition("at").mapInArrow(merge, schema).toArrow().combine_chunks()
        if merged.num_rows:
            sums = np.concatenate([c.flatten().to_numpy() for c in merged["sums"].chunks]).reshape(-1, SIZE + 2)
            rows = model.rows.copy()
            rows[merged["at"].to_numpy()] = sums[:, :-1] / sums[:, -1:]
            model = replace(model, rows=rows)
    return model


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                common_words: int = 300_000) -> DataFrame:
    """(id_col, held_out, n_tokens, n_known, train_tokens, base_score, score) per row.

    Learns from all rows that are not held out. Words are runs of characters other than
    ASCII white space, A-Z count as a-z, and each text ends with a token of its own. A
    null text counts as empty. n_known counts tokens that occur in training. base_score
    is the log10 probability under smoothed word frequencies, score under the model.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(held_out, F.lit(False)).alias("held_out"),
                       F.col(text_col).cast("string").alias("text"))
    training = rows.where(~F.col("held_out")).select("text")
    counts = word_counts(training).checkpoint()
    steps = [1 << k for k in range(48)]
    sums = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)),
                      *(F.count_if(F.col("n") >= step) for step in steps)).first()
    total, vocabulary = sums[0], sums[1]
    least = next(step for step, words in zip(steps, sums[2:]) if words <= common_words)
    mass = total + 0.5 * (vocabulary + 1)

    real, wanted = counts.where(F.col("token") != int(END)), int(24 * total ** (1 / 3))
    enough = max(step for step, words in zip(steps, sums[2:]) if words > wanted or step == 1)
    top = real.where(F.col("n") >= enough).orderBy(F.desc("n"), "token").limit(wanted).toArrow()
    tokens, often = np.append(top["token"].to_numpy(), END), np.append(top["n"].to_numpy(), training.count()) + 0.5
    class_mass = np.full(CLASSES, 0.5)
    for ending, n in real.groupBy(F.col("token").bitwiseAND(CLASSES - 1)).agg(F.sum(F.col("n") + 0.5)).collect():
        class_mass[ending] += n
    class_mass -= np.bincount(tokens[:-1] & (CLASSES - 1), often[:-1], CLASSES)
    order = np.argsort(-often, kind="stable")
    model = new_model(tokens[order], often[order], class_mass)
    model = train_model(training, model, ROUNDS, 1 + total // TASK_TOKENS)
    unit_mass = np.ones(model.contexts)
    unit_mass[:len(order)], unit_mass[len(order):len(order) + CLASSES] = often[order], class_mass
    usual = np.log10(unit_mass / mass)

    common = counts.where(F.col("n") >= least).toArrow().sort_by("token")
    sent = spark.sparkContext.broadcast((model, common["token"].to_numpy(), common["n"].to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]):
        model, known, often = sent.value
        known, often = np.append(known, np.iinfo(np.int64).max), np.append(often, 0)
        logs = np.log10((often + 0.5) / mass)
        for batch in batches:
            for row, end, data, offsets in W.text_slices(batch.column(2)):
                tokens, first = token_ids(data, offsets)
                at = np.searchsorted(known, tokens)
                found = known[at] == tokens
                triples = _triples(tokens, first, model)
                lift = unit_log10(model, *triples) - usual[triples[2]]
                rare = np.concatenate(([0], np.cumsum(~found)))[first].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row),
                     pa.array(np.diff(first)), pa.array(np.add.reduceat(found.astype(np.int64), first[:-1])),
                     pa.array(np.add.reduceat(np.where(found, logs[at], 0.0), first[:-1])),
                     pa.array(np.add.reduceat(lift, first[:-1])),
                     pa.ListArray.from_arrays(pa.array(rare), pa.array(tokens[~found]))],
                    ["id", "held_out", "n_tokens", "n_known", "base", "lift", "rare"])

    id_type = rows.schema["id"].dataType.simpleString()
    scored = (rows.mapInArrow(score, f"id {id_type}, held_out boolean, n_tokens long, n_known long, base double, "
                                     "lift double, rare array<bigint>")
              .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    seen = F.coalesce("n", F.lit(0))
    rare = (scored.select("row", F.explode("rare").alias("token"))
            .join(counts.where(F.col("n") < least), "token", "left").groupBy("row")
            .agg(F.sum(F.log10((seen + 0.5) / F.lit(mass))).alias("rare_base"), F.count("n").alias("rare_known")))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0))
    return scored.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (base + F.col("lift")).alias("score"))
