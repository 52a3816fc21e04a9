"""Conversation repair against a search over all edits. All turns are made up."""

import heapq
import random
import re

from ledgerkit.llm.repair import RunPrices, repair, repair_conversations, turn_faults

SOUND = re.compile(r"(s?(ua)+)?")
BEGUN = re.compile(r"s?(ua)*u?")


def cheapest(turns, faults):
    """Price and edits of the cheapest repair, by trying edits in order of price, then initials."""
    waiting, done = [(0, "", 0, "")], set()
    while True:
        price, edits, i, said = heapq.heappop(waiting)
        if i == len(turns) and SOUND.fullmatch(said):
            return price, edits
        if (i, said) in done or not BEGUN.fullmatch(said) or len(said) > 2 * len(turns) + 2:
            continue
        done.add((i, said))
        for role in "ua":
            heapq.heappush(waiting, (price + 2, edits + "I", i, said + role))
        if i < len(turns):
            heapq.heappush(waiting, (price + 3, edits + "D", i + 1, said))
            if faults[i] not in ("blank", "duplicate"):
                cut = int(faults[i] == "truncated")
                heapq.heappush(waiting, (price + cut, edits + "K", i + 1, said + (turns[i][0][:1] or "?")))
                for role in "ua":
                    heapq.heappush(waiting, (price + cut + 2, edits + "R", i + 1, said + role))


def test_cheapest_repairs():
    draw, prices = random.Random(5), RunPrices()
    roles, texts = ["user", "assistant", "system", "tool", ""], ["a.", "b!", "c", "", " \t", "d?", "e."]
    for n in range(1500):
        turns = [(draw.choice(roles), draw.choice(texts)) for _ in range(draw.randrange(6))]
        turns += [("user", f"{i}.") for i in range(n % 5)]  # a run of equal turns
        faults = turn_faults(turns)
        cost, audit, repaired = repair(turns, faults, prices)
        assert (cost, audit) == cheapest(turns, faults), turns
        assert SOUND.fullmatch("".join(role[:1] for role, _ in repaired))
        assert len(repaired) == len(audit) - audit.count("D")


def test_long_runs():
    prices = RunPrices()
    turns = [("user", f"{i}.") for i in range(20_001)]
    cost, audit, repaired = repair(turns, turn_faults(turns), prices)
    assert cost == 20_002 and len(repaired) % 2 == 0
    blank = [("user", " ")] * 20_000
    assert repair(blank, turn_faults(blank), prices) == (60_000, "D" * 20_000, [])


def test_conversations(spark):
    rows = [(1, 0, "user", "Hi.", "x"), (1, 1, "assistant", "Yes.", "x"),
            (2, None, "user", "Hi.", "x"), (2, 3, "user", "Hi.", "x"), (2, 6, None, None, "x"),
            (3, 4, "assistant", "So it is", "x"), (3, 4, "assistant", "So it is", "x"),
            (None, 0, "user", "Hi.", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    found = {r["conv_id"]: r for r in repair_conversations(turns).collect()}
    counts = {i: tuple(r[c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"))
              for i, r in found.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 0, 2, 8, "KDDI"), 3: (0, 0, 1, 1, 1, 6, "DD"),
                      None: (0, 0, 0, 0, 0, 2, "KI")}
    assert [tuple(t) for t in found[None]["repaired"]] == [("user", "Hi."), ("assistant", "")]
    assert repair_conversations(turns.limit(0)).count() == 0
