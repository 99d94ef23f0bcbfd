"""Repair of damaged conversations: the cheapest edits that make turns alternate between user and assistant.

A sound conversation is empty, or an optional system turn followed by user and assistant in turn, the
assistant last.  Its turns are aligned to the target string of every feasible length by edit distance.
All targets end alike, so one table of "cost of turning the last turns into the last letters" serves every
length.  A narrow band of that table gives a first solution; only cells that a cheaper one could pass are
then filled.  Among equally cheap solutions the one whose audit comes first in ASCII order counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import whole_runs
from .conversations import ordered_input

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"  # in ASCII order, as ties are decided
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 60
GONE = "-"  # the code of a turn that must be deleted; others are role initials, upper case if truncated
BLANK = re.compile(r"[\x20\x09-\x0D]*")
SPACES = " \t\n\v\f\r"


class _Costs:
    """Least cost of turning turns i.. into the last r letters of the target, within a band of cells.

    Every turn costs something whatever is done with it.  What a path pays beyond that grows with its distance
    from the path that drops just the faulty turns, by 3 or more on one side and 2 on the other.
    """

    def __init__(self, codes: str, spare: int):
        self.codes, size = codes, len(codes)
        self.sound = [0] * (size + 1)  # sound turns from i on
        for i in range(size - 1, -1, -1):
            self.sound[i] = self.sound[i + 1] + codes[i].islower()
        self.below, self.above = spare // 2 + 1, spare // 3 + 1
        self.plain = [[]] * (size + 1)
        self.system = [[]] * (size + 1)  # a system turn still has to come first
        for i in range(size, -1, -1):
            self.plain[i], self.system[i] = self._row(i)

    def low(self, i: int) -> int:
        return max(0, self.sound[i] - self.below)

    def cost(self, i: int, r: int, system: bool) -> int:
        row, at = (self.system if system else self.plain)[i], r - self.low(i)
        return row[at] if 0 <= at < len(row) else NEVER

    def turn_cost(self, i: int, r: int, system: bool) -> tuple[str, int]:
        """How turn i becomes the letter r from the end, and at what price."""
        code = self.codes[i]
        if code == GONE:
            return KEEP, NEVER
        price = 0 if code.islower() else TRUNCATED_COST
        if code.lower() == ("s" if system else "au"[r % 2 == 0]):
            return KEEP, price
        return REROLE, NEVER if system else price + REROLE_COST

    def _row(self, i: int) -> tuple[list[int], list[int]]:
        plain: list[int] = []
        system: list[int] = []
        last = i == len(self.codes)
        self.plain[i], self.system[i] = plain, system
        for r in range(self.low(i), self.sound[i] + self.above + 1):
            best = self.cost(i, r - 1, False) + INSERT_COST if r else NEVER
            first = NEVER
            if last:
                best = best if r else 0
            else:
                best = min(best, self.cost(i + 1, r, False) + DELETE_COST)
                if r:
                    best = min(best, self.cost(i + 1, r - 1, False) + self.turn_cost(i, r, False)[1])
                first = min(self.cost(i + 1, r, True) + DELETE_COST, self.cost(i + 1, r, False) + self.turn_cost(i, r, True)[1])
            plain.append(min(best, NEVER))
            system.append(min(first, NEVER))
        return plain, system

    def starts(self) -> Iterator[tuple[int, int, bool]]:
        """(cost, letters after a system turn, is there a system turn) for every feasible target."""
        low = self.low(0)
        for r in range(low + low % 2, low + len(self.plain[0]), 2):
            yield self.cost(0, r, False), r, False
            if r:
                yield self.cost(0, r, True), r, True

    def audit(self, r: int, system: bool) -> str:
        """The cheapest edits towards one target, the first in ASCII order if there are several."""
        edits, i = [], 0
        while i < len(self.codes) or r:
            cost = self.cost(i, r, system)
            if i < len(self.codes) and cost == self.cost(i + 1, r, system) + DELETE_COST:
                edits.append(DELETE)
                i += 1
            elif r and not system and cost == self.cost(i, r - 1, False) + INSERT_COST:
                edits.append(INSERT)
                r -= 1
            else:
                edits.append(self.turn_cost(i, r, system)[0])
                i, r, system = i + 1, r - (not system), False
        return "".join(edits)


@lru_cache(1 << 16)
def cheapest_edits(codes: str) -> tuple[int, str]:
    """(cost, audit) of the cheapest edits of turns given as one letter each.

    Letters are role initials, ``x`` for an initial that no sound conversation has; upper case marks a
    truncated turn and ``-`` one that has to go.  The audit has one letter per edit, in order.
    """
    unavoidable = DELETE_COST * sum(not code.islower() for code in codes)
    spare = 6
    while True:
        costs = _Costs(codes, spare)
        least = min(costs.starts())[0]
        if least - unavoidable <= spare:
            return least, min(costs.audit(r, system) for cost, r, system in costs.starts() if cost == least)
        spare = least - unavoidable


def _repair(rows: list[tuple]) -> tuple:
    """All result columns but the id for one conversation's (turn, role, text) in order."""
    numbers = [turn for turn, _, _ in rows if turn is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    faults = {"blank": 0, "duplicate": 0, "truncated": 0}
    seen: set[tuple[str, str]] = set()
    codes = []
    for _, role, text in rows:
        code = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = None
        if BLANK.fullmatch(text):
            fault = "blank"
        elif (role, text) in seen:
            fault = "duplicate"
        elif text.rstrip(SPACES)[-1] not in ".!?":
            fault = "truncated"
        seen.add((role, text))
        if fault:
            faults[fault] += 1
            code = code.upper() if fault == "truncated" else GONE
        codes.append(code)
    initials = [role[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    cost, audit = cheapest_edits("".join(codes))
    kept, i = [], 0
    left = sum(edit != DELETE for edit in audit)
    for edit in audit:
        wanted = "user" if left % 2 == 0 else "assistant"
        if edit == INSERT:
            kept.append({"role": wanted, "text": ""})
        elif edit != DELETE:
            kept.append({"role": rows[i][1] if edit == KEEP else wanted, "text": rows[i][2]})
        left -= edit != DELETE
        i += edit != INSERT
    return gaps, *faults.values(), illegal, cost, audit, kept


def repair_conversations(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: its faults, the cheapest repair, and the repaired turns.

    ``turns`` has conv_id, turn, role and text.  Turns are taken by number, those without one first, equal
    numbers by role and text; a null role or text counts as empty.  Each turn's first fault counts: ``blank``,
    ``duplicate`` (role and text seen before) or ``truncated`` (no full stop, exclamation or question mark at
    the end).  ``gaps`` counts missing numbers, ``illegal`` neighbours whose roles cannot follow each other.
    Keeping a turn is free, a new role costs 1, deletion 2, an inserted empty turn 5, a truncated turn that
    stays 5.  Blank and repeated turns are always deleted.  ``audit`` names the edits by initial, ``cost``
    sums them, ``repaired`` holds the (role, text) that result.

    ``conversations`` may name ids to report even without turns; these have zeros and nothing repaired.  Rows
    without a conv_id are left out and other columns ignored; an empty table gives no rows.  A conversation is
    handled as a whole: it has to fit into a task's memory.
    """
    kind = dict(turns.dtypes)["conv_id"]
    columns = {"role": F.coalesce("role", F.lit("")), "text": F.coalesce("text", F.lit(""))}
    rows = ordered_input(turns.withColumn("turn", F.col("turn").cast("long")), conversations, columns)
    schema = (f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
              "repaired array<struct<role string, text string>>")
    repaired = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, starts in whole_runs(batches, ["conv_id"]):
            ends = [*starts[1:].tolist(), len(table)]
            results = []
            for start, end in zip(starts.tolist(), ends, strict=True):
                part = table.slice(start, end - start)
                held = zip(*(part[name].to_pylist() for name in ("present", "turn", "role", "text")), strict=True)
                results.append(_repair([row[1:] for row in held if row[0]]))
            columns = list(zip(*results, strict=True))
            arrays = [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.string()), pa.array(columns[7], repaired)]
            yield pa.RecordBatch.from_arrays([table["conv_id"].combine_chunks().take(pa.array(starts)), *arrays],
                                             ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired"])

    placed = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return placed.mapInArrow(run, schema)
