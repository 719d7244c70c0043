"""Repair the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn: ``(s?(ua)+)?`` in the roles' first letters.  The
turns are aligned to every length of this pattern that can still be cheapest
(edit distance within a band that a first, greedy repair bounds).  The edits
are K keep, R give another role, D delete and I insert an empty turn.

Only one letter per turn is needed to align; texts pass by in sorted order, one
Arrow batch at a time, to be hashed.  For one conversation, time and memory of
the alignment grow with its turns times its cost and the root of its turns times its cost.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, CUT_OFF = 2, 3, 2, 1  # costs; the last for each truncated turn that stays
SPACE = " \t\n\x0b\x0c\r"
SYSTEM, USER, ASSISTANT, OTHER = b"suax"
_FAR = 1 << 30

FOUND = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
REPAIRED = FOUND + ", repaired_sha256 string"


class _Costs:
    """Least cost of turning the turns from i on into the last k turns of the pattern.

    A row holds the k within the band around the number of turns left.  Every
    ``step``-th row is kept; the rows between are made again, a block at a time.
    """

    def __init__(self, roles: bytes, cut_off: bytes, most: int) -> None:
        self.roles, self.cut_off, self.n = roles, cut_off, len(roles)
        self.below, width = most // DELETE + 1, most // DELETE + most // INSERT + 3
        self.places = np.arange(width)
        self.step = max(64, math.isqrt(self.n))
        k = self.places - self.below
        row = np.where(k < 0, _FAR, INSERT * k)
        self.kept, self.block, self.at = {self.n: row}, {}, -1
        for i in range(self.n - 1, -1, -1):
            row = self._before(row, i)
            if i % self.step == 0:
                self.kept[i] = row

    def _before(self, row: np.ndarray, i: int) -> np.ndarray:
        k = self.places + (self.n - i - self.below)
        taken = row + REROLE + self.cut_off[i]
        if self.roles[i] in (USER, ASSISTANT):
            taken[(k % 2 == 1) == (self.roles[i] == ASSISTANT)] -= REROLE
        taken[k <= 0] = _FAR
        best = np.minimum(taken, np.append(row[1:], _FAR) + DELETE)
        best[k < 0] = _FAR
        return np.minimum(np.minimum.accumulate(best - INSERT * self.places) + INSERT * self.places, _FAR)

    def row(self, i: int) -> np.ndarray:
        if i in self.kept:
            return self.kept[i]
        if i // self.step != self.at:
            self.at, end = i // self.step, min((i // self.step + 1) * self.step, self.n)
            row, self.block = self.kept[end], {}
            for j in range(end - 1, self.at * self.step, -1):
                row = self.block[j] = self._before(row, j)
        return self.block[i]

    def cost(self, i: int, k: int) -> int:
        place = k - (self.n - i - self.below)
        return int(self.row(i)[place]) if 0 <= place < len(self.places) else _FAR

    def lengths(self, i: int, least: int) -> Iterator[tuple[int, int]]:
        """Even lengths k >= least within the band, with their costs."""
        row, first = self.row(i), self.n - i - self.below
        for place in range(len(row)):
            if (first + place) % 2 == 0 and first + place >= least and row[place] < _FAR:
                yield first + place, int(row[place])

    def edits(self, i: int, k: int) -> str:
        """The cheapest edits from (i, k) on; of equally cheap ones the first in alphabetical order."""
        letters = []
        while i < self.n or k:
            cost = self.cost(i, k)
            if i < self.n and self.cost(i + 1, k) + DELETE == cost:
                letters.append("D")
                i += 1
            elif k and self.cost(i, k - 1) + INSERT == cost:
                letters.append("I")
                k -= 1
            else:
                letters.append("K" if self.roles[i] == (ASSISTANT if k % 2 else USER) else "R")
                i, k = i + 1, k - 1
        return "".join(letters)


def _greedy_cost(roles: bytes, cut_off: bytes) -> int:
    """Cost of a simple repair: insert what is missing between turns, and never delete."""
    cost, wanted = sum(cut_off) * CUT_OFF, USER
    for i, role in enumerate(roles):
        if i == 0 and role == SYSTEM:
            continue
        if role in (USER, ASSISTANT) and role != wanted:
            cost += INSERT
        else:
            cost += 0 if role == wanted else REROLE
            wanted = ASSISTANT if wanted == USER else USER
    return cost + 2 * INSERT


@lru_cache(maxsize=10_000)
def cheapest_repair(roles: bytes, cut_off: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair; of equally cheap ones the first in alphabetical order.

    ``roles`` has a letter of ``suax`` (x for others) per turn, ``cut_off`` a 1
    for each truncated turn.
    """
    costs = _Costs(roles, cut_off, _greedy_cost(roles, cut_off))
    ends = [(cost, 0, k, "") for k, cost in costs.lengths(0, 0)]
    least = min((e[0] for e in ends), default=_FAR)
    for i in [i for i, role in enumerate(roles[: least // DELETE + 1]) if role == SYSTEM]:
        before = DELETE * i + CUT_OFF * cut_off[i]
        ends += [(before + cost, i + 1, k, "D" * i + "K") for k, cost in costs.lengths(i + 1, 2)]
    least = min(e[0] for e in ends)
    return least, min(start + costs.edits(i, k) for cost, i, k, start in ends if cost == least)


def _order() -> list[Column]:
    return [F.col("turn").asc_nulls_first(), F.col("role"), F.col("beginning"), F.col("digest")]


def _described(turns: DataFrame) -> DataFrame:
    """Turns with what tells their faults and order; a NULL role or text is one space."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit(" ")) for c in ("role", "text"))
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), role.alias("role"), text.alias("text"))
    last = F.right(F.rtrim(F.col("text"), F.lit(SPACE)), F.lit(1))
    return rows.select("*", last.alias("last"), F.substring("text", 1, 40).alias("beginning"),
                       F.unhex(F.sha2("text", 256)).alias("digest"))


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the faults of each conversation and find its repair; rows come in order."""
    def finish() -> tuple:
        gaps = turns[1] - turns[0] + 1 - turns[2] if turns else 0
        live, cut_off = bytes(c for c in codes if c != 0), bytes(cuts)
        cost, edits = cheapest_repair(live, cut_off)
        audit, rest = [], iter(edits)
        for code in codes:
            if code == 0:  # deleted whatever else happens, and D comes before I
                audit.append("D")
                continue
            for letter in rest:
                audit.append(letter)
                if letter != "I":
                    break
        return (conv, gaps, *counts, cost + DELETE * codes.count(0), "".join(audit) + "".join(rest))

    conv, started, done = None, False, []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "fault"))):
            if not started or row[0] != conv:
                if started:
                    done.append(finish())
                conv, started, turns, codes, cuts, counts, before = row[0], True, [], bytearray(), bytearray(), [0, 0, 0, 0], None
            _, turn, initial, fault = row
            if initial is None:  # only names the conversation
                continue
            if turn is not None:
                turns = [turns[0], turn, turns[2] + (turn != turns[1])] if turns else [turn, turn, 1]
            if fault:
                counts[fault - 1] += 1
            counts[3] += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            if fault in (1, 2):
                codes.append(0)
            else:
                codes.append(ord(initial) if initial in ("s", "u", "a") else OTHER)
                cuts.append(fault == 3)
        if len(done) >= 1000:
            yield _table(done, FOUND)
            done = []
    if started:
        done.append(finish())
    yield _table(done, FOUND)


def _table(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array(c, types[t]) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields])


class _Repaired:
    """SHA-256 of a repaired conversation, fed turn by turn."""

    def __init__(self, found: tuple, audit: str) -> None:
        self.found, self.edits, self.hash, self.before = found, iter(audit), hashlib.sha256(), ""

    def _add(self, role: str, text: str) -> None:
        self.hash.update((("\n" if self.before else "") + f"{role}:{text}").encode())
        self.before = role

    def _next_role(self) -> str:
        return "assistant" if self.before[:1] == "u" else "user"

    def turn(self, role: str, text: str) -> None:
        for edit in self.edits:
            if edit != "I":
                if edit != "D":
                    self._add(role if edit == "K" else self._next_role(), text)
                return
            self._add(self._next_role(), "")

    def finish(self) -> tuple:
        for _ in self.edits:
            self._add(self._next_role(), "")
        return (*self.found, self.hash.hexdigest())


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits, which come before its turns."""
    names, open_one = [f.split()[0] for f in FOUND.split(", ")], None
    for batch in batches:
        done = []
        for audit, role, text, *found in zip(*(batch.column(c).to_pylist() for c in ("audit", "role", "text", *names))):
            if audit is None:
                open_one.turn(role, text)
                continue
            if open_one:
                done.append(open_one.finish())
            open_one = _Repaired(tuple(found), audit)
        yield _table(done, REPAIRED)
    yield _table([open_one.finish()] if open_one else [], REPAIRED)


def repair(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Find the faults of each conversation and its cheapest repair.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.
    Turns are taken by number, NULL first, and those with one number by role and
    text.  A turn's first fault counts: blank, duplicate (role and text seen
    earlier in the conversation) or truncated (no end of sentence at its end).  Blank
    and duplicate turns are deleted.

    Returns per conv_id: gaps in the turn numbers, the faults, illegal
    (neighbouring roles that the pattern forbids), the repair's cost and edits
    (audit), and the SHA-256 of the repaired ``role:text`` lines.  With
    ``conversations``, each conv_id there gets a row, without turns one of
    zeros.  A NULL conv_id is a conversation of its own; a NULL role or text
    is one space; empty tables give no rows.
    """
    rows = _described(turns)
    seen = F.row_number().over(Window.partitionBy("conv_id", "role", "digest").orderBy(F.col("turn").asc_nulls_first()))
    fault = (F.when(F.col("last") == "", 1).when(F.col("seen") > 1, 2)
             .when(~F.col("last").isin(".", "!", "?"), 3).otherwise(0))
    initial = F.when(F.col("role") == "", " ").otherwise(F.left("role", F.lit(1)))
    lines = (rows.drop("text").withColumn("seen", seen)
             .select("conv_id", "turn", "role", "beginning", "digest", initial.alias("initial"), fault.alias("fault")))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long")).distinct()
        lines = lines.unionByName(ids, allowMissingColumns=True)
    found = (lines.repartition("conv_id").sortWithinPartitions("conv_id", *_order())
             .select("conv_id", "turn", "initial", "fault").mapInArrow(_find, FOUND))
    texts = rows.select("conv_id", "turn", "role", "beginning", "digest", "text")
    return (texts.unionByName(found, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("audit").isNull(), *_order())
            .drop("turn", "beginning", "digest").mapInArrow(_hash, REPAIRED))
