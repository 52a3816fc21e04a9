"""The tree of conversation openings against plain dictionaries. All turns are made up."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from ledgerkit.llm import conversation_tree as tree

SCHEMA = "conv_id long, turns array<struct<role: string, text: string>>, depth string"


def expected(rows):
    members = defaultdict(list)
    for conv_id, turns, _ in rows:
        said = tuple((r or "", t or "") for r, t in turns or [])
        for depth in range(len(said) + 1):
            members[said[:depth]].append((conv_id, depth == len(said)))
    children = Counter(node[:-1] for node in members if node)
    leaves, saved = Counter(), Counter()
    for node, own in members.items():
        for depth in range(len(node) + 1):
            leaves[node[:depth]] += node not in children
            saved[node[:depth]] += (len(own) - 1) * len(node[-1][1]) if node else 0
    return Counter((min(own)[0], len(node), min(members[node[:-1]])[0] if node else None, len(own), children[node],
                    leaves[node], saved[node],
                    hashlib.sha256(",".join(str(i) for i, ends in sorted(own) if ends).encode()).hexdigest())
                   for node, own in members.items())


@pytest.mark.parametrize("most_turns", [0, 7, 100_000])
def test_all_nodes(spark, monkeypatch, most_turns):
    monkeypatch.setattr(tree, "_MOST_TURNS", most_turns)
    draw = random.Random(most_turns)
    rows = [(i, [(draw.choice(["user", "assistant", None]), draw.choice(["a", "bb", "", None, "ü€"]))
                 for _ in range(draw.randrange(6))], "x") for i in range(200)]
    rows += [(20_000 + 9_000 * i, [("user", "same"), ("assistant", "again")], "x") for i in range(100)]  # copies in many blocks
    rows += [(5_000, None, "x"), (5_001, [("user", "long " * 500)] * 60, "x")]
    found = tree.conversation_tree(spark.createDataFrame(rows, SCHEMA)).collect()
    assert Counter(tuple(r) for r in found) == expected(rows)


def test_no_conversations(spark):
    rows = spark.createDataFrame([(None, [("user", "a")], "x")], SCHEMA)
    assert tree.conversation_tree(rows).count() == 0


def test_double_array():
    sequences = sorted({tuple(random.Random(i).choices(range(40), k=i % 5)) for i in range(300)})
    trie = tree.DoubleArrayTrie([list(s) for s in sequences])
    known = {s[:depth] for s in sequences for depth in range(len(s) + 1)}
    assert len(trie.order) == len(set(trie.order)) == len(known)
    for i in range(300):
        turns = random.Random(-i).choices(range(45), k=5)
        assert len(trie.walk(turns)) == max(depth for depth in range(6) if tuple(turns[:depth]) in known) + 1
