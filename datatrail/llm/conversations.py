"""Repair conversations so that roles alternate and no turn is blank, repeated or cut off.

A repaired conversation's role initials read ``(s?(ua)+)?``: nothing, or an optional system
turn and then pairs of user and assistant. For each length that such a string can have,
the turns are aligned with it as in edit distance (Wagner and Fischer). All lengths share
one table: its column k stands for the last k letters of the string, which are the same
for every length. Cells that would cost more than a repair already found are left out
(Ukkonen's band), so the work follows turns times damage. The cheapest repairs of all
lengths are then traced and compared.

A task reads its conversations as sorted rows, one conversation at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACE = "\x20\x09\x0a\x0b\x0c\x0d"
RELABEL, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
_FAR = np.int64(1 << 40)
_ROLES = {"u": "user", "a": "assistant"}


def _band(need: int, slack: int) -> tuple[int, int]:
    """Fewest and most letters that may be left when ``need`` keepable turns are. A system
    turn still to come is not among them."""
    return max(0, need - slack // DELETE - 1), need + slack // INSERT


def _align(turns: str, limit: int) -> tuple[int, list[str]]:
    """The least cost, and the edits of one repair for each length that has it. Repairs
    that cost up to ``limit`` are all considered. ``turns`` is as in ``repair_edits``."""
    need = np.append(np.cumsum([t != "x" for t in reversed(turns)])[::-1], 0).astype(int)
    slack = limit - DELETE * turns.count("x")
    size = _band(need[0], slack)[1] + 1
    letters = np.array(["u", "a"])[np.arange(size) % 2]  # column k begins with letter k
    inserts = INSERT * np.arange(size)
    plain, led = inserts.copy(), np.full(size, _FAR)  # without, and with a system turn to come
    plain[_band(0, slack)[1] + 1:] = _FAR
    moves = []
    for turn, left in zip(reversed(turns), reversed(need[:-1])):
        low, high = _band(left, slack)
        span, before = slice(low, high + 1), slice(max(low, 1) - 1, high)
        kept, extra = np.full(high + 1 - low, _FAR), CUT_OFF * (turn in "SUA_")
        if turn != "x":
            same = letters[max(low, 1):high + 1] == turn.lower()
            kept[max(low, 1) - low:] = plain[before] + extra + np.where(same, 0, RELABEL)
        deleted = plain[span] + DELETE
        best = np.minimum(deleted, kept)
        best = np.minimum.accumulate(best - inserts[span]) + inserts[span]
        added = np.append(_FAR, best[:-1] + INSERT)
        change = np.where(best == deleted, 0, np.where(best == added, 1, 2)).astype(np.int8)
        start = plain[span] + extra if turn.lower() == "s" else np.full(len(best), _FAR)
        first = np.minimum(led[span] + DELETE, start)
        moves.append((low, change, (first == led[span] + DELETE)))
        plain, led = np.full(size, _FAR), np.full(size, _FAR)
        plain[span], led[span] = best, first
    moves.reverse()

    def trace(k: int, system: bool) -> str:
        edits, i = [], 0
        while i < len(turns) or k:
            if i == len(turns):
                edits.append("I" * k)
                break
            low, change, skipped = moves[i]
            if system:
                system = bool(skipped[k - low])
                edits.append("D" if system else "K")
                i += 1
                continue
            edit = change[k - low]
            if edit == 1:
                edits.append("I")
            elif edit == 0:
                edits.append("D")
            else:
                edits.append("K" if letters[k] == turns[i].lower() else "R")
            i += edit != 1
            k -= edit != 0
        return "".join(edits)

    even = np.arange(size) % 2 == 0
    costs = np.where(even, plain, _FAR), np.where(even & (np.arange(size) > 0), led, _FAR)
    least = int(min(c.min() for c in costs))
    return least, [trace(int(k), bool(system)) for system, c in enumerate(costs) for k in np.flatnonzero(c == least)]


@lru_cache(maxsize=1 << 16)
def repair_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) of the cheapest repair; of several the one whose edits sort first.

    ``turns`` has a letter for each turn: ``x`` if it must go, else the initial of its role
    (``-`` for any but s, u and a), upper-case (``_``) if the text is cut off. Edits: Keep costs
    0, Relabel as user or assistant 1, Delete 2, Insert an empty user or assistant turn 5.
    A cut-off turn that stays costs 5 more.
    """
    limit = DELETE * turns.count("x") + 2 * INSERT
    while True:
        cost, found = _align(turns, limit)
        if cost <= limit:
            return cost, min(found)
        limit = min(cost, 2 * limit)


def repaired_turns(roles: list[str], texts: list[str], edits: str) -> tuple[list[str], list[str]]:
    """Roles and texts after the edits."""
    length = len(edits) - edits.count("D")
    at, left, new_roles, new_texts = 0, length, [], []
    for edit in edits:
        if edit != "D":
            new_roles.append(roles[at] if edit == "K" else _ROLES["ua"[left % 2]])
            new_texts.append("" if edit == "I" else texts[at])
            left -= 1
        at += edit != "I"
    return new_roles, new_texts


def _judge(roles: list[str], texts: list[str]) -> tuple[str, list[int]]:
    """The letters of ``repair_edits``, and how many turns are blank, repeated, cut off and
    out of order. A turn counts under its first fault."""
    seen, letters, faults = set(), [], [0, 0, 0, 0]
    for role, text in zip(roles, texts):
        solid, initial = text.rstrip(SPACE), role[:1] if role[:1] in ("s", "u", "a") else "-"
        if not solid:
            faults[0] += 1
            letters.append("x")
        elif (role, text) in seen:
            faults[1] += 1
            letters.append("x")
        elif solid[-1] not in ".!?":
            faults[2] += 1
            letters.append(initial.upper() if initial != "-" else "_")
        else:
            letters.append(initial)
        seen.add((role, text))
    initials = [role[:1] for role in roles]
    faults[3] = sum(pair not in (("s", "u"), ("u", "a"), ("a", "u")) for pair in zip(initials, initials[1:]))
    return "".join(letters), faults


def repair_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                         role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per conversation: its id, gaps (turn numbers missing between the first and the
    last), blank, duplicate, truncated, illegal (neighbours whose roles do not follow each
    other), cost, audit (the edits of ``repair_edits``) and ``repaired``, the new turns.

    Turns go by number, null numbers first, equal ones by role and text. A turn is blank
    without a character other than ASCII white space, a duplicate if role and text occur
    earlier, truncated if its last such character is not one of ``.!?``. A null role or text
    counts as empty, and all turns with a null id as one conversation.
    """
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"),
                        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    rows = rows.repartition("id").sortWithinPartitions("id", F.col("turn").asc_nulls_first(), "role", "text")
    names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]

    def repair(batches: Iterator[pa.RecordBatch]):
        kind = None

        def in_order():
            nonlocal kind
            for batch in batches:
                kind = batch.schema.field(0).type
                yield from zip(*(column.to_pylist() for column in batch.columns))

        ids, numbers, audits, new_roles, new_texts, ends = [], [], [], [], [], [0]

        def result():
            turns = pa.StructArray.from_arrays([pa.array(new_roles, pa.string()), pa.array(new_texts, pa.string())], ["role", "text"])
            columns = np.array(numbers, np.int64).reshape(-1, len(names)).T
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, kind), *(pa.array(c) for c in columns), pa.array(audits, pa.string()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), turns)], ["id", *names, "audit", "repaired"])

        for conversation, own in groupby(in_order(), key=lambda row: row[0]):
            _, turn, roles, texts = zip(*own)
            known = {t for t in turn if t is not None}
            letters, faults = _judge(roles, texts)
            cost, audit = repair_edits(letters)
            ids.append(conversation)
            numbers.append([max(known) - min(known) + 1 - len(known) if known else 0, *faults, cost])
            audits.append(audit)
            for new, all_of in zip(repaired_turns(roles, texts, audit), (new_roles, new_texts)):
                all_of.extend(new)
            ends.append(len(new_roles))
            if len(new_roles) > 5000:
                yield result()
                ids, numbers, audits, new_roles, new_texts, ends = [], [], [], [], [], [0]
        if ids:
            yield result()

    schema = (f"id {rows.schema['id'].dataType.simpleString()}, " + ", ".join(f"{c} long" for c in names)
              + ", audit string, repaired array<struct<role: string, text: string>>")
    return rows.mapInArrow(repair, schema).withColumnRenamed("id", id_col)
