"""Repair the turn structure of conversations at the least cost.

A repaired conversation is empty, or has user and assistant in turn, from a user
to an assistant, perhaps behind a system message.  Each row is kept, given the
role that is due, or deleted, and empty turns may be inserted.

The choice is a shortest path through a small graph of rows and roles.  A path's
weight is one integer: its cost in the high digits, and below them the letters
of its edits in order, each a digit, with zeros behind the last.  So the smallest
integer is the cheapest repair and, among equals, the first in letter order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import islice, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parkwing.llm.turns import conversations_of, in_turn_order

DELETE, INSERT, KEEP, REROLE = range(1, 5)
_LETTERS = " DIKR"  # ascending, as the digits are
_COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
_BITS = 3  # of one letter

_START, _SYSTEM, _USER, _ASSISTANT = range(4)  # the last role so far
_DUE = [_USER, _USER, _ASSISTANT, _USER]
_ROLE = ["", "system", "user", "assistant"]
_FITS = [{"s": _SYSTEM, "u": _USER}, {"u": _USER}, {"a": _ASSISTANT}, {"u": _USER}]

_VISIBLE = re.compile(r"[^\x20\x09-\x0D]")
_LAST_VISIBLE = re.compile(r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\Z")

_REPAIRED = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
             "repaired array<struct<role:string,text:string>>")


def repair_conversations(rows: DataFrame) -> DataFrame:
    """Faults and the cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Each row counts for its first fault: ``blank``, ``duplicate`` (role and text
    came before) or ``truncated`` (doesn't end in ``. ! ?``).  ``gaps`` are turn
    numbers that are missing, ``illegal`` neighbours whose roles don't follow each
    other.  Deleting costs 3 and is the only way with blank and duplicate rows;
    inserting an empty turn or changing a role costs 2; leaving a row truncated
    costs 1.  ``audit`` has a letter for each edit in order: Keep, Rerole, Delete,
    Insert.  ``repaired`` holds the resulting turns.

    Rows go by turn, null turns first, equal ones by role and text.  A null role
    or text is one space.  Other columns are ignored; an empty table gives no
    rows.  A conversation is repaired by one task, in time that grows with the
    square of its rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = ({"conv_id": conv, **repair(list(turns))} for conv, turns in conversations_of(batches))
        while some := list(islice(results, 1000)):
            yield pa.RecordBatch.from_pylist(some, schema)
    schema = pa.schema([("conv_id", pa.int64()), *((n, pa.int64()) for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                        ("audit", pa.string()), ("repaired", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())])))])
    space = F.lit(" ")
    return in_turn_order(rows, F.col("turn").cast("long"), F.coalesce("role", space), F.coalesce("text", space)).mapInArrow(run, _REPAIRED)


def repair(rows: list[tuple[int | None, str, str]]) -> dict:
    """The result for one conversation, given as (turn, role, text) in order."""
    turns = {turn for turn, _, _ in rows if turn is not None}
    faults, seen = [], set()
    for _, role, text in rows:
        last = _LAST_VISIBLE.search(text) if _VISIBLE.search(text) else None
        faults.append("blank" if last is None else "duplicate" if (role, text) in seen else "" if last[1] in ".!?" else "truncated")
        seen.add((role, text))
    cost, audit = cheapest_edits([role[:1] for _, role, _ in rows], faults)
    return {"gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)),
            "cost": cost, "audit": audit, "repaired": apply_edits(rows, audit)}


def cheapest_edits(initials: list[str], faults: list[str]) -> tuple[int, str]:
    """The least cost and the letters of its edits, for rows with these role initials and faults."""
    letters = _BITS * (2 * len(initials) + 4)  # room for an inserted turn beside every row
    low = (1 << letters) - 1

    def step(edit: int, then: int, extra: int = 0) -> int:
        """Put an edit before the path ``then``: add its cost and move the letters down by one."""
        return ((then >> letters) + _COST[edit] + extra) << letters | edit << letters - _BITS | (then & low) >> _BITS

    def with_inserts(weight: list[int]) -> list[int]:
        user, assistant = weight[_USER], weight[_ASSISTANT]
        user, assistant = min(user, step(INSERT, assistant)), min(assistant, step(INSERT, user))
        return [min(weight[_START], step(INSERT, user)), min(weight[_SYSTEM], step(INSERT, user)), user, assistant]

    never = 1 << letters + 64
    best = with_inserts([0, never, never, 0])
    for initial, fault in zip(reversed(initials), reversed(faults)):
        weight = [step(DELETE, best[last]) for last in range(4)]
        if fault not in ("blank", "duplicate"):
            extra = int(fault == "truncated")
            for last in range(4):
                weight[last] = min(weight[last], step(REROLE, best[_DUE[last]], extra))
                if initial in _FITS[last]:
                    weight[last] = min(weight[last], step(KEEP, best[_FITS[last][initial]], extra))
        best = with_inserts(weight)
    digits = (best[_START] >> at & (1 << _BITS) - 1 for at in range(letters - _BITS, -1, -_BITS))
    return best[_START] >> letters, "".join(_LETTERS[d] for d in digits if d)


def apply_edits(rows: list[tuple[int | None, str, str]], audit: str) -> list[dict]:
    """The turns that the edits leave; each letter's role follows from the turn before."""
    out, last, left = [], _START, iter(rows)
    for letter in audit:
        role, text = next(left)[1:] if letter != "I" else ("", "")
        if letter == "D":
            continue
        last = _FITS[last][role[:1]] if letter == "K" else _DUE[last]
        out.append({"role": role if letter == "K" else _ROLE[last], "text": text})
    return out
