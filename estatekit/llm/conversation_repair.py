"""Repair of conversations whose turns are missing, repeated, cut off or out of order.

A sound conversation is an optional system turn followed by user and assistant
in turn. The turns of each conversation are aligned with such role sequences
of every feasible length by Wagner-Fischer edit distance, and the cheapest
script of edits is applied. The script is kept as an audit trail.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
WHITE = " \t\n\v\f\r"
NEVER = 1 << 30

RESULT = ("gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string, "
          "repaired array<struct<role string, text string>>")


def _first_script(shape: str) -> int:
    """The cost of a script that is quick to find: every usable turn takes the next role."""
    cost, roles = 0, ""
    for turn in shape:
        if turn == "-":
            cost += DELETE
            continue
        cost += TRUNCATED * turn.isupper()
        wanted = "a" if roles.endswith("u") else "u"
        role = turn.lower() if turn.lower() == wanted or (turn in "sS" and not roles) else wanted
        cost += REROLE * (role != turn.lower())
        roles += role
    missing = 2 if roles == "s" else roles.endswith("u")
    return cost + INSERT * missing


@lru_cache(maxsize=1 << 16)
def cheapest_edits(shape: str) -> tuple[int, str]:
    """The least cost of making a conversation sound, and the edits in order.

    ``shape`` has one letter for each turn: ``-`` if it must go, else ``u``,
    ``a``, ``s`` or ``x`` for the initial of its role, in upper case if the
    text is cut off. Edits are D(elete), I(nsert), K(eep) and R(erole); of
    equally cheap scripts the first in ASCII order is taken.

    Role sequences end alike, so one table serves all lengths: row i holds what
    turns i onwards cost against the last r roles. A script no dearer than a
    known one deletes and inserts only so much, which leaves a band of r around
    the number of turns left (Ukkonen).
    """
    n, known = len(shape), _first_script(shape)
    below = known // DELETE
    width = below + known // INSERT + 1
    left = np.arange(width) - below  # r minus the turns left
    table = np.full((n + 1, width + 1), NEVER)
    swap = np.full((n, width), NEVER)
    for i in range(n, -1, -1):
        roles = left + n - i
        best = np.full(width, NEVER)
        if i == n:
            best[roles == 0] = 0
        else:
            if shape[i] != "-":
                same = np.where(roles % 2 == 1, "a", "u") == shape[i].lower()
                swap[i] = np.where(roles > 0, TRUNCATED * shape[i].isupper() + np.where(same, 0, REROLE), NEVER)
            best = np.minimum(table[i + 1, 1:] + DELETE, table[i + 1, :-1] + swap[i])
        best = np.where(roles < 0, NEVER, best)
        steps = INSERT * np.arange(width)
        table[i, :-1] = np.minimum(np.minimum.accumulate(best - steps) + steps, NEVER)

    def script(i: int, k: int) -> str:
        """The first of the cheapest scripts for turns i onwards against the roles of column k."""
        edits = []
        while i < n or left[k] + n - i > 0:
            cost = table[i, k]
            if i < n and cost == table[i + 1, k + 1] + DELETE:
                edits.append("D")
                i, k = i + 1, k + 1
            elif k > 0 and cost == table[i, k - 1] + INSERT:
                edits.append("I")
                k -= 1
            else:
                keeps = swap[i, k] < REROLE
                edits.append("K" if keeps else "R")
                i += 1
        return "".join(edits)

    # Where the alternating roles start: at once, or after the first turns went and a system turn stayed.
    starts = [(0, 0, "")] + [(i + 1, DELETE * i + TRUNCATED * shape[i].isupper(), "D" * i + "K")
                             for i in range(min(n, below + 1)) if shape[i] in "sS"]
    found = [(int(cost + table[i, k]), i, k, edits) for i, cost, edits in starts for k in range(width)
             if (left[k] + n - i) % 2 == 0 and left[k] + n - i >= (2 if edits else 0)]
    least = min(cost for cost, *_ in found)
    return least, min(edits + script(i, k) for cost, i, k, edits in found if cost == least)


def _repaired(rows: list[tuple[str, str]], audit: str) -> list[dict]:
    """The turns after the edits of ``audit``."""
    turns, at, last = [], 0, ""
    for edit in audit:
        if edit == "D":
            at += 1
            continue
        role = "assistant" if last == "u" else "user"
        text = ""
        if edit != "I":
            role, text = (rows[at][0] if edit == "K" else role), rows[at][1]
            at += 1
        turns.append({"role": role, "text": text})
        last = role[0]
    return turns


def _repair(conversation: pa.Table) -> pa.Table:
    rows = [(r["turn"], " " if r["role"] is None else r["role"], " " if r["text"] is None else r["text"])
            for r in conversation.to_pylist()]
    rows.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = {turn for turn, _, _ in rows if turn is not None}
    seen, shape, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        said = text.rstrip(WHITE)
        fault = ("blank" if not said else "duplicate" if (role, text) in seen
                 else "truncated" if said[-1] not in ".!?" else None)
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        initial = role[:1] if role[:1] in ("u", "a", "s") else "x"
        shape += "-" if fault in ("blank", "duplicate") else initial.upper() if fault else initial
    initials = [role[:1] for _, role, _ in rows]
    cost, audit = cheapest_edits(shape)
    return pa.Table.from_pydict({
        "conv_id": conversation.column("conv_id").slice(0, 1), "gaps": [max(turns) - min(turns) + 1 - len(turns) if turns else 0],
        **{name: [count] for name, count in faults.items()},
        "illegal": [sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))],
        "cost": [cost], "audit": [audit], "repaired": pa.array([_repaired([r[1:] for r in rows], audit)], pa.list_(pa.struct(
            [("role", pa.string()), ("text", pa.string())])))})


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    ``turns`` have ``conv_id``, ``turn`` (a whole number), ``role`` and
    ``text``. Rows are taken by turn, NULL first, and within a turn by role
    and text. Each row has at most one fault: ``blank`` without anything but
    white space, ``duplicate`` if role and text were there before,
    ``truncated`` if it does not end with one of ``.!?``. ``gaps`` counts turn
    numbers missing between the first and the last, ``illegal`` neighbours
    whose roles do not follow each other. Blank and duplicate rows are always
    deleted.

    A NULL role or text reads as one space, rows with a NULL ``conv_id`` form
    one conversation, and further columns are ignored. Conversations are
    spread over the tasks; one conversation is aligned, and therefore held, by
    one task.
    """
    plain = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), "role", "text")
    schema = f"conv_id {plain.schema['conv_id'].dataType.simpleString()}, {RESULT}"
    return plain.groupBy("conv_id").applyInArrow(_repair, schema)


def repair_report(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The repairs of all ``conversations`` (``conv_id``) with a hash of the repaired turns in place of them.

    ``repaired_sha256`` covers ``role:text`` of every turn, joined by line
    feeds. A conversation without turns needs no repair.
    """
    ids = conversations.select("conv_id").distinct()
    fixed = repair_conversations(turns)
    counts = [name for name, kind in fixed.dtypes if kind == "bigint" and name != "conv_id"]
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return ids.join(fixed.withColumnRenamed("conv_id", "_id"), F.col("conv_id").eqNullSafe(F.col("_id")), "left").select(
        "conv_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.sha2(F.coalesce(F.array_join(lines, "\n"), F.lit("")), 256).alias("repaired_sha256"))
