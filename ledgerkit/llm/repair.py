"""Repair of damaged conversations with the cheapest edits, and an audit of what was done.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an
assistant turn. Turns can be kept, given to the other side, deleted or inserted at a price. Equal
neighbouring turns (same role, same fault) form a run: the prices of going from each state of the
conversation to each other over one turn are a small matrix, and over a run of ``n`` turns its
``n``-th power, in which sums take the place of products and minima the place of sums. The powers
of two of each matrix are kept, so a run of any length costs a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
RETYPE, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
# States: nothing said yet, after the system turn, after a user turn, after an assistant turn.
_STATES = range(4)
_AFTER = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
_EXPECTED = ("user", "user", "assistant", "user")
# Price of the insertions that bring each state to a proper end.
_END = (0, 2 * INSERT, INSERT, 0)
_NEVER = 1 << 60

Symbol = tuple[str, str]
Prices = tuple[int, ...]


def turn_faults(turns: list[tuple[str, str]]) -> list[str]:
    """The first fault of each turn: ``blank``, ``duplicate`` (role and text were said before),
    ``truncated`` (doesn't end with a full stop, exclamation or question mark) or none."""
    seen, faults = set(), []
    for turn in turns:
        said = turn[1].strip(BLANKS)
        faults.append("blank" if not said else "duplicate" if turn in seen
                      else "" if said[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def edits_of(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """Edits that deal with a turn in ``state``: initial, price and next state, by initial."""
    initial, fault = symbol
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        extra = CUT_SHORT if fault == "truncated" else 0
        if initial in _AFTER[state]:
            found.append(("K", extra, _AFTER[state][initial]))
        found.append(("R", RETYPE + extra, _AFTER[state][_EXPECTED[state][0]]))
    return found


class RunPrices:
    """Prices of whole runs of equal turns, from powers of two of each symbol's matrix."""

    def __init__(self):
        self.powers: dict[Symbol, list[list[Prices]]] = {}

    def _one(self, symbol: Symbol) -> list[Prices]:
        rows = []
        for start in _STATES:
            row, state, paid = [_NEVER] * 4, start, 0
            for _ in _STATES:  # after some insertions; more than three only repeat the states
                for _, price, after in edits_of(symbol, state):
                    row[after] = min(row[after], paid + price)
                state, paid = _AFTER[state][_EXPECTED[state][0]], paid + INSERT
            rows.append(tuple(row))
        return rows

    def power(self, symbol: Symbol, k: int) -> list[Prices]:
        """The matrix of ``2 ** k`` turns."""
        known = self.powers.setdefault(symbol, [])
        while len(known) <= k:
            half = known[-1] if known else None
            known.append([tuple(min(row[m] + half[m][t] for m in _STATES) for t in _STATES) for row in half]
                         if half else self._one(symbol))
        return known[k]

    def before(self, symbol: Symbol, length: int, after: Prices) -> Prices:
        """Cheapest way to the end from each state before a run, given that after it."""
        k = 0
        while length >> k:
            if length >> k & 1:
                after = tuple(min(p + a for p, a in zip(row, after)) for row in self.power(symbol, k))
            k += 1
        return after

    def choices(self, symbol: Symbol, length: int, state: int, after: Prices) -> Iterator[tuple[str, int]]:
        """The cheapest edits of a run from ``state`` on, each with the state it leads to. The run
        is halved until single turns are left, so only a few price lists are held at a time."""
        if length > 1:
            first = length // 2
            for edit, state in self.choices(symbol, first, state, self.before(symbol, length - first, after)):
                yield edit, state
            yield from self.choices(symbol, length - first, state, after)
            return
        price = self.before(symbol, 1, after)
        while True:
            inserted = _AFTER[state][_EXPECTED[state][0]]
            options = [*edits_of(symbol, state), ("I", INSERT, inserted)]
            edit, _, to = min(o for o in options
                              if o[1] + (price[o[2]] if o[0] == "I" else after[o[2]]) == price[state])
            state = to
            yield edit, state
            if edit != "I":
                return


def repair(turns: list[tuple[str, str]], faults: list[str], prices: RunPrices) -> tuple[int, str, list[tuple[str, str]]]:
    """Price, edits (initials of keep, retype, delete and insert) and turns of the cheapest repair.
    Of equally cheap ones, the one whose initials come first in the alphabet."""
    symbols = [("", f) if f in ("blank", "duplicate") else (role[:1] if role[:1] in ("s", "u", "a") else "", f)
               for (role, _), f in zip(turns, faults)]
    runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
    after = [_END]
    for symbol, length in reversed(runs):
        after.append(prices.before(symbol, length, after[-1]))
    cost = after.pop()[0]
    state, edits, repaired, rest = 0, [], [], iter(turns)
    for symbol, length in runs:
        speaker = _EXPECTED[state]
        for edit, state in prices.choices(symbol, length, state, after.pop()):
            edits.append(edit)
            role, text = next(rest) if edit != "I" else (speaker, "")
            if edit != "D":
                repaired.append((role if edit == "K" else speaker, text))
            speaker = _EXPECTED[state]
    while _END[state]:
        edits.append("I")
        repaired.append((_EXPECTED[state], ""))
        state = _AFTER[state][_EXPECTED[state][0]]
    return cost, "".join(edits), repaired


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Repair each conversation of ``conv_id, turn, role, text`` rows, one output row for each.

    Returns ``gaps`` (turn numbers missing between the first and the last), how many turns are
    ``blank``, ``duplicate`` and ``truncated``, how many neighbours are ``illegal`` (not system and
    user, user and assistant or assistant and user), the ``cost`` of the repair, its ``audit`` of
    edit initials and the ``repaired`` turns.

    Turns are put in the order of ``turn`` (nulls first), then role and text; repeated rows are
    duplicates. Null roles and texts count as one blank, rows with a null ``conv_id`` form one
    conversation, and other columns are ignored. A conversation is held by one task.
    """

    def repair_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prices = RunPrices()
        names = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        turn_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            rows, audits, repairs = [], [], []
            for said in batch["turns"]:
                said = said.as_py()
                turns = [(t["role"], t["text"]) for t in said]
                faults = turn_faults(turns)
                cost, audit, repaired = repair(turns, faults, prices)
                numbers = {t["turn"] for t in said} - {None}
                initials = [role[:1] for role, _ in turns]
                rows.append((max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
                             faults.count("blank"), faults.count("duplicate"), faults.count("truncated"),
                             sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost))
                audits.append(audit)
                repairs.append([{"role": role, "text": text} for role, text in repaired])
            counts = [pa.array([row[i] for row in rows], pa.int64()) for i in range(len(names))]
            yield pa.record_batch([batch["conv_id"], *counts, pa.array(audits, pa.string()), pa.array(repairs, turn_type)],
                                  names=["conv_id", *names, "audit", "repaired"])

    blank = F.lit(" ")
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text")))).alias("turns"))
    return grouped.mapInArrow(repair_batch, f"conv_id {dict(turns.dtypes)['conv_id']}, gaps long, blank long, duplicate long, "
                                            "truncated long, illegal long, cost long, audit string, "
                                            "repaired array<struct<role: string, text: string>>")
