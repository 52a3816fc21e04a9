"""The tree of all conversation openings: which turns follow which, and how often.

Conversations are sorted by their turns and cut into shards of neighbours, so each shard holds one
stretch of the tree. A shard packs its stretch into a double-array trie: the node behind turn ``c``
of node ``s`` is ``base[s] + c``, and ``check`` holds ``s`` there. Only the path at either edge
of a shard also belongs to its neighbour; the figures of those upper nodes are added up globally.
However many conversations share an opening, no shard grows with them.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import counted_broadcast
from ledgerkit.session import checkpoint_root

_KEY = 16  # bytes that stand for a turn
_MOST_TURNS = 100_000  # in one shard
_ID_BLOCK = 10_000
_NODE = {"conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(),
         "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(),
         "node_key": pa.binary(), "parent_key": pa.binary()}


@dataclass
class Path:
    """A distinct sequence of turns and the conversations that consist of it."""

    turns: bytes
    chars: list[int]
    n_convs: int
    first: int
    ends: str


def shared_turns(one: bytes | None, other: bytes | None) -> int:
    """Turns that two sequences have in common at their start; -1 if there is only one."""
    if one is None or other is None:
        return -1
    turns = 0
    while turns * _KEY < min(len(one), len(other)) and one[turns * _KEY:][:_KEY] == other[turns * _KEY:][:_KEY]:
        turns += 1
    return turns


class DoubleArrayTrie:
    """A trie over sorted sequences of dense turn ids; node 0 is the root."""

    def __init__(self, sequences: list[list[int]]):
        self.base, self.check = [0], [-2]
        self.order = [0]  # every node after its parent
        self._free = 1
        waiting = [(0, 0, len(sequences), 0)]
        for node, lo, hi, depth in waiting:
            while lo < hi and len(sequences[lo]) == depth:
                lo += 1
            starts = [i for i in range(lo, hi) if i == lo or sequences[i][depth] != sequences[i - 1][depth]]
            if not starts:
                continue
            turns = [sequences[i][depth] for i in starts]
            self.base[node] = self._place(turns)
            for turn, a, b in zip(turns, starts, [*starts[1:], hi]):
                child = self.base[node] + turn
                self.check[child] = node
                self.order.append(child)
                waiting.append((child, a, b, depth + 1))

    def _place(self, turns: list[int]) -> int:
        """A base at which the places of all ``turns`` are free, near the first free place."""
        while self._free < len(self.check) and self.check[self._free] != -1:
            self._free += 1
        lowest, span = min(turns), max(turns)
        for at in range(self._free, self._free + 32):
            if all(self._is_free(at - lowest + turn) for turn in turns):
                break
        else:
            at = max(len(self.check), self._free)
        missing = at - lowest + span + 1 - len(self.check)
        self.base += [0] * missing
        self.check += [-1] * missing
        return at - lowest

    def _is_free(self, place: int) -> bool:
        return place >= len(self.check) or self.check[place] == -1

    def walk(self, turns: list[int]) -> list[int]:
        """The nodes from the root along ``turns``, as far as the trie has them."""
        nodes = [0]
        for turn in turns:
            place = self.base[nodes[-1]] + turn
            if not 0 < place < len(self.check) or self.check[place] != nodes[-1]:
                break
            nodes.append(place)
        return nodes


def _edge_keys(trie: DoubleArrayTrie, path: Path, turns: list[int], shared: int) -> dict[int, bytes]:
    """Global keys of the nodes on a shard's edge that its neighbour shares."""
    return {node: hashlib.md5(path.turns[:depth * _KEY]).digest()
            for depth, node in enumerate(trie.walk(turns)) if depth <= shared}


def shard_nodes(before: bytes | None, paths: list[Path], after: bytes | None) -> pa.RecordBatch:
    """The nodes of one shard of sorted paths, between the neighbours ``before`` and ``after``.

    Nodes that a neighbour shares have a ``node_key``; their figures add up over the shards. A turn
    is counted as new, and an end as a leaf, in one shard only.
    """
    dense: dict[bytes, int] = {}
    sequences = [[dense.setdefault(p.turns[i:i + _KEY], len(dense)) for i in range(0, len(p.turns), _KEY)] for p in paths]
    trie = DoubleArrayTrie(sequences)
    keys = (_edge_keys(trie, paths[0], sequences[0], shared_turns(before, paths[0].turns))
            | _edge_keys(trie, paths[-1], sequences[-1], shared_turns(paths[-1].turns, after)))
    convs, children, leaves, saved, depths = ([0] * len(trie.check) for _ in range(5))
    first: dict[int, int] = {}
    ends: dict[int, str] = {}
    followers = [p.turns for p in paths[1:]] + [after]
    for path, turns, follower in zip(paths, sequences, followers):
        nodes = trie.walk(turns)
        known = shared_turns(before, path.turns)
        for depth, (node, chars) in enumerate(zip(nodes, [0, *path.chars])):
            depths[node] = depth
            convs[node] += path.n_convs
            first[node] = min(first.get(node, path.first), path.first)
            saved[node] += (path.n_convs - (depth > known)) * chars
            if depth > max(known, 0):
                children[nodes[depth - 1]] += 1
        ends[nodes[-1]] = path.ends
        leaves[nodes[-1]] = int(shared_turns(path.turns, follower) < len(turns))
        before = path.turns
    for node in reversed(trie.order[1:]):
        leaves[trie.check[node]] += leaves[node]
        saved[trie.check[node]] += saved[node]
    parents = [trie.check[node] for node in trie.order]
    columns = [[first[n] for n in trie.order], [depths[n] for n in trie.order], [first.get(p) for p in parents],
               *[[figure[n] for n in trie.order] for figure in (convs, children, leaves, saved)],
               [ends.get(n) for n in trie.order], [keys.get(n) for n in trie.order], [keys.get(p) for p in parents]]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, _NODE.values())], names=list(_NODE))


def _read_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Path]]:
    """The distinct sequences of a sorted partition, with the digest of their conversations' ids."""
    path = digest = None
    for batch in batches:
        for row in batch.to_pylist():
            if path and row["path"] == path.turns:
                path.n_convs += row["n_convs"]
                path.first = min(path.first, row["first"])
                digest.update(b",")
            else:
                if path:
                    path.ends = digest.hexdigest()
                    yield part, path
                part, digest = row["part"], hashlib.sha256()
                path = Path(row["path"], row["chars"], row["n_convs"], row["first"], "")
            digest.update(row["ids"].encode())
    if path:
        path.ends = digest.hexdigest()
        yield part, path


def conversation_tree(conversations: DataFrame) -> DataFrame:
    """All nodes of the tree that the conversations' turns form, one row for each.

    ``conversations`` has an integer ``conv_id`` and ``turns``, an array of role and text. A node is a
    distinct sequence of first turns; the root has none. Returned are the node's smallest ``conv_id``,
    its ``depth``, the smallest id of its parent, the conversations that begin with it (``n_convs``),
    its ``n_children``, the childless nodes at or below it (``n_leaves``), ``saved_tokens`` (characters
    of last turns at or below it that repeat an earlier conversation's) and ``ends_sha256``, a digest
    of the ids of the conversations that end with it, in ascending order and joined by commas.

    Null or empty ``turns`` end at the root; null roles and texts are empty. Rows without ``conv_id``
    are left out, repeated rows count as conversations of their own, and an empty table has no
    nodes. The driver sees the first and the last sequence of each partition, as hashes.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    turns = F.coalesce("turns", F.array().cast(dict(conversations.dtypes)["turns"]))
    members = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, lambda t: F.md5(F.concat(
            F.length(role(t)).cast("string"), F.lit(":"), role(t), text(t)).cast("binary"))), "")).alias("path"),
        F.transform(turns, lambda t: F.length(text(t))).alias("chars"))
    # Conversations that say the same come as one row for each block of ids.
    same = members.groupBy("path", F.expr(f"conv_id div {_ID_BLOCK}").alias("block")).agg(
        F.any_value("chars").alias("chars"), F.count("*").alias("n_convs"), F.min("conv_id").alias("first"),
        F.array_join(F.sort_array(F.collect_list("conv_id")), ",").alias("ids"))
    paths = same.repartitionByRange("path").sortWithinPartitions("path", "block").checkpoint()
    paths = paths.withColumn("part", F.spark_partition_id())
    edges = sorted(paths.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high")).collect())
    parts, lows, highs = [e["part"] for e in edges], [bytes(e["low"]) for e in edges], [bytes(e["high"]) for e in edges]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, held, size, part = None, [], 0, None
        for part, path in _read_paths(batches):
            if not held and before is None and (at := bisect_left(parts, part)):
                before = highs[at - 1]
            if size > _MOST_TURNS:
                yield shard_nodes(before, held, path.turns)
                before, held, size = held[-1].turns, [], 0
            held.append(path)
            size += len(path.chars) + 1
        if held:
            at = bisect_right(parts, part)
            yield shard_nodes(before, held, lows[at] if at < len(parts) else None)

    kinds = {pa.int64(): "long", pa.string(): "string", pa.binary(): "binary"}
    nodes = paths.mapInArrow(build, ", ".join(f"{name} {kinds[kind]}" for name, kind in _NODE.items())).checkpoint()
    figures = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    merged = nodes.where("node_key is not null").groupBy("node_key").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent_key").alias("parent_key"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"), F.lit(None).cast("long").alias("parent_conv_id"))
    upper = counted_broadcast(merged.select(F.col("node_key").alias("_key"), F.col("conv_id").alias("_first")))
    found = nodes.where("node_key is null").select(*figures, "parent_key").unionByName(merged.select(*figures, "parent_key"))
    below = found.where("parent_key is not null").join(upper, F.col("parent_key") == F.col("_key"))
    return found.where("parent_key is null").select(*figures).union(
        below.withColumn("parent_conv_id", F.col("_first")).select(*figures)).withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
