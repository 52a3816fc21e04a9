"""Exact similarity join of documents on their word shingles.

Two sets whose Jaccard similarity reaches the threshold differ in a limited number of shingles,
at most H for sets of a given size. So the shingles are hashed into segments: with H + 1 of them,
at least one segment must be equal in both sets. A segment may also be indexed with each of its
shingles left out; it then stands for two differences, and fewer, larger segments are enough.
Which mix of the two is cheapest depends on the size band and on how many sets lie in it.

Sets that share an indexed segment are candidates. A parity sketch of each set bounds the
difference of two sets from below, which rules out those that share no more than a passage. What
remains hangs together in small clusters, within which the sets themselves are compared. Large
clusters are cut into blocks; a few sets of the cluster are compared with every block, which joins
most near copies in one part, and only sets outside it are then compared between blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.running import join_per_key
from ledgerkit.llm.words import mix, shingle_sets
from ledgerkit.session import checkpoint_root

_BLOCK = 1024
# Sets of each cluster that are compared with all its blocks.
_HEADS = 8
_MOST_RUNS = 1_000_000
# Cost of comparing two sketches, where sorting an index row costs 1.
_PAIR_COST = 0.02
# Longest run of sets with one index entry that is thinned out by sketches.
_LONGEST_RUN = 4096


def size_bands(largest: int) -> list[int]:
    """Lower bounds of the size bands, each a quarter wider than the one before."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(max(bounds[-1] + 1, bounds[-1] * 5 // 4))
    return bounds


def allocate(low: int, high: int, sets: int, percent: int) -> tuple[int, int]:
    """Segments of a band of sizes ``low`` to ``high``, and how many of them also get their
    one-deletion neighbours: the choice with the fewest index rows and expected false pairs
    among ``sets`` unrelated sets. No segments where only equal sets reach the threshold."""
    differences = high * (100 - percent) // percent
    if not differences:
        return 0, 0
    best = None
    for deleted in range((differences + 1) // 2 + 1):
        segments = differences + 1 - deleted
        blank = (1 - 1 / segments) ** low
        nearly = blank * (1 + low / max(segments - 1, 1)) if segments > 1 else 0.0
        rows = segments + deleted * low / segments
        pairs = sets / 2 * ((segments - deleted) * blank ** 2 + deleted * nearly ** 2)
        cost = rows + pairs * (_PAIR_COST if sets * blank <= _LONGEST_RUN else 1.0)
        if best is None or cost < best[0]:
            best = cost, segments, deleted
    return best[1], best[2]


def signatures(shingles: np.ndarray, band: int, segments: int, deleted: int) -> np.ndarray:
    """Index entries of one set: a hash of each segment's contents, and for the first
    ``deleted`` segments also of the contents without each one shingle."""
    values = mix(shingles)
    place = (shingles >> np.uint64(17)) % np.uint64(segments)
    sums = np.zeros(segments, dtype=np.uint64)
    np.add.at(sums, place, values)
    salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 32))
    entries = [mix(sums + salt)]
    if deleted:
        some = place < deleted
        entries.append(mix(sums[place[some]] - values[some] + salt[place[some]]))
    return np.concatenate(entries)


def parity_sketch(shingles: np.ndarray) -> bytes:
    """For each of some hash values, more than there are shingles, whether an odd number of
    shingles has it. Two sets differ in at least as many shingles as their sketches do in bits."""
    bits = max(256, 1 << len(shingles).bit_length())
    counts = np.bincount((shingles & np.uint64(bits - 1)).astype(np.int64), minlength=bits)
    return np.packbits(counts & 1).tobytes()


def fold_sketches(sketches: list[bytes]) -> np.ndarray:
    """Sketches as rows of the length of the shortest: halves of longer ones are added up."""
    width = min(map(len, sketches)) // 8
    rows = []
    for sketch in sketches:
        row = np.frombuffer(sketch, np.uint64)
        while len(row) > width:
            row = row[:len(row) // 2] ^ row[len(row) // 2:]
        rows.append(row)
    return np.array(rows)


def possible(sketches: np.ndarray, sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set but the last can reach the threshold with the last one."""
    apart = np.bitwise_count(sketches[:-1] ^ sketches[-1]).sum(axis=1, dtype=np.int64)
    apart = np.maximum(apart, np.abs(sizes[:-1] - sizes[-1]))
    return apart * (100 + percent) <= (100 - percent) * (sizes[:-1] + sizes[-1])


def group_possible(sketches: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """The group of each set, joined by chains of pairs that can reach the threshold."""
    group, rows = np.arange(len(sizes)), fold_sketches(sketches)
    for i in range(1, len(sizes)):
        joined = np.unique(group[:i][possible(rows[:i + 1], sizes[:i + 1], percent)])
        if len(joined):
            group[np.isin(group, joined)] = joined[0]
            group[i] = joined[0]
    return group


def group_sets(sets: list[np.ndarray], percent: int, known: np.ndarray | None = None) -> np.ndarray:
    """The group of each set, joined by chains of pairs that reach the threshold. Sets are taken by
    size; pairs that can't reach it or are already in one group, also one of ``known``, are skipped."""
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    sketches = [parity_sketch(sets[i]) for i in order]
    group = np.arange(len(order)) if known is None else np.unique(known, return_inverse=True)[1][order]
    start, rows = 0, None
    for i in range(1, len(order)):
        low = int(np.searchsorted(sizes[:i], -(-int(sizes[i]) * percent // 100)))
        if rows is None or len(sketches[low]) != len(sketches[start]):
            start, rows = low, fold_sketches(sketches[low:])
        near = possible(rows[low - start:i - start + 1], sizes[low:i + 1], percent)
        for j in low + np.flatnonzero(near & (group[low:i] != group[i])):
            if group[j] != group[i]:
                a, b = sets[order[i]], sets[order[j]]
                places = np.minimum(np.searchsorted(b, a), len(b) - 1)
                common = int((b[places] == a).sum())
                if 100 * common >= percent * (len(a) + len(b) - common):
                    group[group == group[i]] = group[j]
    out = np.empty(len(order), dtype=np.int64)
    out[order] = group
    return out


def _set_key(shingles: np.ndarray) -> int:
    """A 64-bit key of a set's contents."""
    return int(mix(mix(shingles ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64, keepdims=True)).view(np.int64)[0])


def similar_groups(docs: DataFrame, width: int = 4, percent: int = 85) -> DataFrame:
    """Join each document with all that share ``percent`` of their shingles of ``width`` words.

    Returns ``doc_id, n_shingles`` and ``component_id``, the smallest doc_id that is reached over
    links (its own if there are none). Texts with fewer than ``width`` words are one shingle;
    null texts and texts without words have none and no links. Equal texts are compared once.
    Rows with equal ``doc_id`` keep their own ``n_shingles`` but stand for one document; a null
    ``doc_id`` has a null component. Other columns are ignored.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(len(s), _set_key(s) if len(s) else None, parity_sketch(s))
                     for s in shingle_sets(batch["text"].to_pylist(), width)]
            yield pa.record_batch([batch["doc_id"], *[pa.array([f[i] for f in found], t) for i, t in enumerate(
                (pa.int64(), pa.int64(), pa.binary()))]], names=["doc_id", "n_shingles", "key", "sketch"])

    sets = texts.mapInArrow(measure, "doc_id long, n_shingles long, key long, sketch binary").checkpoint()
    firsts = (sets.where("doc_id is not null and key is not null").groupBy("key")
              .agg(F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n"),
                   F.first("sketch").alias("sketch")))
    bounds = size_bands(sets.agg(F.max("n_shingles")).first()[0] or 0)
    # One row per band: the bands grow with the logarithm of the largest set.
    band = F.expr(f"size(filter(array({','.join(map(str, bounds))}), b -> b <= n)) - 1")
    counts = dict(firsts.groupBy(band.alias("band")).agg(F.count("*")).collect())
    plan = [allocate(low, high - 1, counts.get(k, 0) + counts.get(k + 1, 0), percent)
            for k, (low, high) in enumerate(zip(bounds[:-1], bounds[1:]))]

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            keys, entries = [], []
            for shingles in shingle_sets(batch["text"].to_pylist(), width):
                key = _set_key(shingles) if len(shingles) else None
                if key is None or key in seen:
                    continue
                seen.add(key)
                smallest = -(-len(shingles) * percent // 100)
                for k in range(np.searchsorted(bounds, smallest, side="right") - 1,
                               np.searchsorted(bounds, len(shingles), side="right")):
                    if plan[k][0]:
                        entries.append(signatures(shingles, k, *plan[k]))
                        keys.append(np.full(len(entries[-1]), key))
            if entries:
                yield pa.record_batch([pa.array(np.concatenate(entries).view(np.int64)), pa.array(np.concatenate(keys))],
                                      names=["entry", "key"])

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Of rows sorted by entry, those whose entry occurs more than once."""
        last, alone = None, False
        for batch in batches:
            rows = np.column_stack([batch["entry"].to_numpy(), batch["key"].to_numpy()])
            if not len(rows):
                continue
            same = np.append(last is not None and rows[0, 0] == last[0, 0], rows[1:, 0] == rows[:-1, 0])
            out = rows[same | np.append(same[1:], False)]
            if same[0] and alone:
                out = np.concatenate([last, out])
            last, alone = rows[-1:], not same[-1]
            yield pa.record_batch([pa.array(out[:, 0]), pa.array(out[:, 1])], names=["entry", "key"])

    def link_possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Link the sets of each run of rows with one entry that can reach the threshold. A run too
        long to hold is linked as a whole; the sets are compared later in any case."""

        seen: set[bytes] = set()

        def links(keys: np.ndarray, sizes: np.ndarray, sketches: np.ndarray, whole: bool) -> np.ndarray:
            heads = keys[0] if whole else keys[group_possible(list(sketches), sizes, percent)]
            return np.column_stack([keys, np.broadcast_to(heads, keys.shape)])[keys != heads]

        held, whole = None, False
        for batch in chain(batches, [None]):
            if batch is not None:
                rows = [batch["entry"].to_numpy(), batch["key"].to_numpy(), batch["n"].to_numpy(),
                        np.array(batch["sketch"].to_pylist(), dtype=object)]
                held = rows if held is None else [np.concatenate(pair) for pair in zip(held, rows)]
            if held is None or not len(held[0]):
                continue
            starts = np.flatnonzero(np.append(True, held[0][1:] != held[0][:-1]))
            ends = np.append(starts[1:], len(held[0]))
            found = []
            for start, end in zip(starts[:-1] if batch is not None else starts, ends):
                members = held[1][start:end].tobytes()
                if whole or members not in seen:  # similar sets share many entries
                    seen.add(members)
                    found.append(links(*[column[start:end] for column in held[1:]], whole))
                whole = False
            if len(seen) > _MOST_RUNS:
                seen.clear()
            held = [column[starts[-1]:] for column in held]
            if batch is not None and len(held[0]) > _LONGEST_RUN:
                whole = True
                found.append(links(*held[1:], whole))
                held = [column[:1] for column in held]
            if found:
                pairs = np.unique(np.concatenate(found), axis=0)
                yield pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    entries = texts.where("doc_id is not null").mapInArrow(index, "entry long, key long")
    shared = (entries.repartition("entry").sortWithinPartitions("entry").mapInArrow(repeated, "entry long, key long")
              .join(firsts.select(F.col("key").alias("_key"), "n", "sketch"), F.col("key") == F.col("_key"))
              .select("entry", "key", "n", "sketch"))
    near = shared.repartition("entry").sortWithinPartitions("entry", "key").mapInArrow(link_possible, "a long, b long")
    clusters = connected_components(near)

    # Each cluster holds every link of its sets.
    sizes = (clusters.groupBy(F.col("component").alias("_cluster")).agg(F.count("*").alias("members"))
             .withColumn("blocks", F.ceil(F.col("members") / _BLOCK)))
    heads = (clusters.groupBy("component", F.pmod(F.xxhash64("node"), F.lit(_HEADS))).agg(F.min("node").alias("_head"))
             .select("_head"))
    total = clusters.count()
    members = (join_per_key(clusters, sizes, F.col("component") == F.col("_cluster"), "members", total)
               .join(heads, F.col("node") == F.col("_head"), "left")
               .join(firsts.select("key", "first_id"), F.col("node") == F.col("key"))
               .select("first_id", "key", "component", "blocks", F.pmod("key", "blocks").alias("block"),
                       F.col("_head").isNotNull().alias("head")).checkpoint())

    def compare(table: pa.Table) -> pa.Table:
        found = list(shingle_sets(table["text"].to_pylist(), width))
        right = [i for i, key in enumerate(table["key"].to_pylist()) if len(found[i]) and _set_key(found[i]) == key]
        ids, parts = table["first_id"].to_numpy()[right], table["part"].to_numpy()[right]
        groups = group_sets([found[i] for i in right], percent, parts) if right else np.zeros(0, dtype=np.int64)
        heads = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(heads, groups, ids)
        linked = heads[groups] != ids
        return pa.table({"a": ids[linked], "b": heads[groups][linked]})

    def compared(placed: DataFrame, *place: str) -> DataFrame:
        whole = placed.join(texts, F.col("first_id") == F.col("doc_id"))
        return (whole.select("component", "first_id", "key", "part", "text", F.explode("places").alias("_place"))
                .select("component", "first_id", "key", "part", "text", *[F.col(f"_place.{c}").alias(c) for c in place])
                .groupBy("component", *place).applyInArrow(compare, "a long, b long"))

    blocks = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    within = F.when(F.col("head"), blocks).otherwise(F.array("block"))
    links = compared(members.select("*", F.col("first_id").alias("part"),
                                    F.transform(within, lambda b: F.struct(b.alias("block"))).alias("places")), "block").checkpoint()
    groups = connected_components(links)
    if (members.agg(F.max("blocks")).first()[0] or 0) > 1:
        parts = (members.where("blocks > 1").join(groups.toDF("_node", "_part"), F.col("first_id") == F.col("_node"), "left")
                 .select("first_id", "key", "component", "blocks", "block", F.coalesce("_part", "first_id").alias("part")))
        # Sets outside the largest part of their cluster are dealt to blocks of their own.
        open_clusters = (parts.groupBy("component", "part").agg(F.count("*").alias("n"))
                         .groupBy(F.col("component").alias("_cluster")).agg(
                             F.max_by("part", F.struct("n", "part")).alias("main"), F.sum("n").alias("members"),
                             F.ceil((F.sum("n") - F.max("n")) / _BLOCK).alias("rests")).where("rests > 0"))
        left = join_per_key(parts, open_clusters, F.col("component") == F.col("_cluster"), "members", total)
        rest = F.pmod(F.xxhash64("key"), "rests")
        pair = lambda r, b: F.struct(r.alias("rest"), b.alias("block"))
        met = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rests") - 1), lambda r: pair(r, F.col("block")))
        sent = F.transform(F.filter(blocks, lambda b: b != F.col("block")), lambda b: pair(rest, b))
        places = F.when(F.col("part") == F.col("main"), met).otherwise(F.concat(met, sent))
        groups = connected_components(links.union(compared(left.withColumn("places", places), "rest", "block")))
    return (sets.join(firsts.select(F.col("key").alias("_key"), "first_id"), F.col("key") == F.col("_key"), "left")
            .join(groups, F.col("first_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(
                "component", "first_id", "doc_id")).alias("component_id")))


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The documents without near copies, with their columns unchanged: of each group the one
    with the smallest ``doc_id`` stays, and so do rows with a null ``doc_id``."""
    copies = similar_groups(docs, width, percent).where("doc_id != component_id").select(F.col("doc_id").alias("_copy"))
    return docs.join(copies, F.col("doc_id") == F.col("_copy"), "left_anti")
