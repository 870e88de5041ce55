"""Repairs the turn structure of conversations at the least cost.

A conversation is a sentence of a small grammar over roles: an optional
system turn, then exchanges of a user turn and an assistant turn. A
generalised LR parser reads the turns that are there. At each turn every live
stack may keep it, give it the other role or delete it, and between turns it
may insert missing ones; each edit has its price. Stacks with equal tops are
merged into the cheapest, so their number stays that of the parser's states.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Workers run these functions: ship them by value, so workers need no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACES = " \t\n\x0b\x0c\r"
ENDINGS = ".!?"
LEGAL_PAIRS = {"su", "ua", "au"}
ROLES = {"u": "user", "a": "assistant"}

RELABEL_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 2, 3, 2, 1

#: Grammar: talk = (nothing) | exchanges | "s" exchanges; exchanges = exchange | exchanges exchange; exchange = "u" "a".
#: Parser states: nothing read, after "s", after "u", and after exchanges without or with an "s" before them.
START, OPENED, ASKED, TALK, OPENED_TALK = range(5)
SHIFT = {
    (START, "s"): OPENED,
    (START, "u"): ASKED,
    (OPENED, "u"): ASKED,
    (TALK, "u"): ASKED,
    (OPENED_TALK, "u"): ASKED,
}
#: State after an exchange, by the state that lay below it.
AFTER_EXCHANGE = {START: TALK, OPENED: OPENED_TALK, TALK: TALK, OPENED_TALK: OPENED_TALK}
COMPLETE = (START, TALK, OPENED_TALK)

#: Turns after which the edits that all stacks share are put aside.
SETTLE_EVERY = 256

_RESULT = (
    "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, edits string, "
    "turns array<struct<role: string, text: string>>"
)


class Stack(NamedTuple):
    """One live parse: its cost and edits, the state below its top, and its turns as a linked list."""

    cost: int
    edits: str
    below: int
    turns: tuple | None


def _shift(top: int, stack: Stack, initial: str, cost: int, edit: str, turn: tuple[str, str]) -> tuple[int, Stack] | None:
    """The stack after reading a turn whose role starts with ``initial``, or None where it cannot stand."""
    edits, turns = stack.edits + edit, (stack.turns, turn)
    if top == ASKED:
        if initial != "a":
            return None
        return AFTER_EXCHANGE[stack.below], Stack(stack.cost + cost, edits, stack.below, turns)
    after = SHIFT.get((top, initial))
    return None if after is None else (after, Stack(stack.cost + cost, edits, top, turns))


def _merged(stacks: Iterable[tuple[int, Stack] | None]) -> dict[int, Stack]:
    """The cheapest stack for each top, of equal ones that with the smallest edits.

    What may follow depends on the top alone: whatever lies below a user turn,
    its exchange leads to a state that takes the same turns.
    """
    best: dict[int, Stack] = {}
    for found in stacks:
        if found and (found[0] not in best or found[1][:2] < best[found[0]][:2]):
            best[found[0]] = found[1]
    return best


def _with_inserts(live: dict[int, Stack]) -> dict[int, Stack]:
    """The live stacks and those that empty turns, inserted here, lead to."""
    while True:
        added = [
            _shift(top, stack, initial, INSERT_COST, "I", (role, ""))
            for top, stack in live.items()
            for initial, role in ROLES.items()
        ]
        merged = _merged([*live.items(), *added])
        if merged == live:
            return live
        live = merged


def _edited(live: dict[int, Stack], role: str, text: str, fault: str | None) -> Iterator[tuple[int, Stack] | None]:
    """Every edit of one turn on every live stack."""
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for top, stack in live.items():
        yield top, stack._replace(cost=stack.cost + DELETE_COST, edits=stack.edits + "D")
        if fault in ("blank", "duplicate"):
            continue
        yield _shift(top, stack, role[:1], extra, "K", (role, text))
        for initial, new_role in ROLES.items():
            yield _shift(top, stack, initial, RELABEL_COST + extra, "R", (new_role, text))


def _fault(role: str, text: str, seen: set[tuple[str, str]]) -> str | None:
    """The first fault of a turn: blank, duplicate or truncated."""
    said = text.strip(SPACES)
    if not said:
        return "blank"
    if (role, text) in seen:
        return "duplicate"
    return None if said[-1] in ENDINGS else "truncated"


def repaired(turns: list[tuple[str, str]]) -> dict:
    """The faults of a conversation's (role, text) turns, and its cheapest repair."""
    live = _with_inserts({START: Stack(0, "", START, None)})
    faults, seen, settled = defaultdict(int), set(), []
    for place, (role, text) in enumerate(turns, 1):
        fault = _fault(role, text, seen)
        faults[fault] += 1
        seen.add((role, text))
        live = _with_inserts(_merged(_edited(live, role, text, fault)))
        if place % SETTLE_EVERY == 0:
            shared = commonprefix([s.edits for s in live.values()])
            settled.append(shared)
            live = {top: s._replace(edits=s.edits[len(shared) :]) for top, s in live.items()}
    best = min((live[top] for top in COMPLETE if top in live), key=lambda s: s[:2])
    left, kept = best.turns, []
    while left:
        left, turn = left
        kept.append({"role": turn[0], "text": turn[1]})
    initials = [role[:1] for role, _ in turns]
    return {
        **{name: faults[name] for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(a + b not in LEGAL_PAIRS for a, b in zip(initials, initials[1:], strict=False)),
        "cost": best.cost,
        "edits": "".join(settled) + best.edits,
        "turns": kept[::-1],
    }


def _gaps(numbers: list[int | None]) -> int:
    known = {n for n in numbers if n is not None}
    return max(known) - min(known) + 1 - len(known) if known else 0


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, turns in enumerate(batch.column("turns").to_pylist()):
            row = repaired([(t["role"], t["text"]) for t in turns]) | {"gaps": _gaps([t["turn"] for t in turns])}
            result = pa.RecordBatch.from_pylist([row], _SCHEMA)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, 1), *result.columns], [batch.schema.names[0], *_SCHEMA.names])


_COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURN = pa.struct([("role", pa.string()), ("text", pa.string())])
_SCHEMA = pa.schema([*[(name, pa.int64()) for name in _COUNTS], ("edits", pa.string()), ("turns", pa.list_(_TURN))])


def turn(number: Column, role: Column, text: Column) -> Column:
    """A turn as ``repair`` takes it; a missing role or text is written as one space."""
    return F.struct(
        number.cast("long").alias("turn"),
        F.coalesce(role, F.lit(" ")).alias("role"),
        F.coalesce(text, F.lit(" ")).alias("text"),
    )


def repair(rows: DataFrame, id_col: str = "conv_id", turns: Column | None = None) -> DataFrame:
    """One row per conversation: its faults, and its turns after the cheapest repair.

    ``turns`` gives the array of turns (see ``turn``) that a row stands for,
    by default one from its columns turn, role and text; a conversation whose
    rows stand for none is an empty one. Turns are taken by number, missing
    numbers first, equal ones by role and text.

    ``blank`` turns have no text, ``duplicate`` ones say again what the same
    role has said before, ``truncated`` ones do not end a sentence; each turn
    counts for its first fault only. ``gaps`` counts missing numbers and
    ``illegal`` neighbours in an order that the grammar does not know. Blank
    and duplicate turns are always deleted. ``edits`` has one letter per edit:
    K keeps, R changes the role, D deletes, I inserts an empty turn; of equally
    cheap repairs it is the alphabetically first.

    A conversation, repaired or not, is one row and must fit into one.
    Conversations without an id are one conversation. An empty table gives
    no rows.
    """
    if turns is None:
        turns = F.array(turn(F.col("turn"), F.col("role"), F.col("text")))
    whole = rows.select(F.col(id_col).alias("id"), turns.alias("turns")).groupBy("id")
    whole = whole.agg(F.sort_array(F.flatten(F.collect_list("turns"))).alias("turns"))
    id_type = whole.schema["id"].dataType.simpleString()
    return whole.mapInArrow(_repaired, f"id {id_type}, {_RESULT}").withColumnRenamed("id", id_col)
