"""Groups of nearly equal embedding vectors, found by search on a flat neighbour graph.

Vectors are dealt to the nearest of a set of cluster centres and, as overlap, to the next nearest.
No two centres lie within one dense group, and the overlap is as wide as the links of a sample need.
Each shard builds a graph in which robust pruning keeps, of the nearest vectors, those that aren't
already reached over a closer one. The lists that a vector gets in different shards are united.
Each vector is then sought in its home shard: greedily from the shard's medoid towards the vector,
and from there on to all neighbours of vectors within the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import connected_components
from ledgerkit.llm.running import join_per_key
from ledgerkit.session import checkpoint_root

SHARD_ROWS = 1_000
_BLOCK_ROWS = 4_096
_OVERLAP = 4
_SAMPLE_ROWS = 20_000
_DEGREE = 32
_AUDITED = 64
# Vectors whose links are sought in all shards to find the overlap.
_AUDITED_LINKS = 512
# Queries that are sought together.
_TOGETHER = 64
# Nearest neighbours of a row from which it is reached too, though they may not list it.
_BACKWARDS = 8


def unit_rows(column: pa.ChunkedArray) -> np.ndarray:
    """Equally long vectors as rows of length one, in double precision."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    rows = array.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(array), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres of a sample by spherical k-means."""
    centres = sample[np.random.default_rng(5).permutation(len(sample))[:count]]
    for _ in range(rounds):
        nearest = np.argmax(sample @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        lengths = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(lengths > 0, sums / np.maximum(lengths, 1e-12), centres)
    return centres


def distinct_centres(centres: np.ndarray, threshold: float) -> np.ndarray:
    """The centres without those that lie closer to an earlier one than twice the distance of vectors
    whose cosine is ``threshold``, as the centres within a group of vectors linked to one in its middle do."""
    kept: list[int] = []
    for i, centre in enumerate(centres):
        if not kept or (centres[kept] @ centre).max() < 1 - 4 * (1 - threshold):
            kept.append(i)
    return centres[kept]


def needed_overlap(rows: np.ndarray, kinds: np.ndarray, audited: np.ndarray, audited_kinds: np.ndarray,
                   centres: np.ndarray, threshold: float) -> int:
    """To how many of its nearest centres each row must be dealt to meet all audited vectors of its
    kind that it is linked with at their nearest centre."""
    home = np.argmax(audited @ centres.T, axis=1)
    ranks = np.argsort(np.argsort(-(rows @ centres.T), axis=1, kind="stable"), axis=1)
    row, other = np.nonzero((rows @ audited.T >= threshold) & (kinds[:, None] == audited_kinds))
    return int(ranks[row, home[other]].max(initial=0)) + 1


def pruned_graph(rows: np.ndarray, degree: int = _DEGREE, slack: float = 1.2) -> np.ndarray:
    """Neighbours of each row, padded with -1: the nearest ones, without those that lie closer,
    by the factor ``slack``, to a neighbour already kept than to the row itself."""
    pool = min(2 * degree, len(rows) - 1)
    graph = np.full((len(rows), degree), -1, dtype=np.int64)
    for lo in range(0, len(rows) if pool > 0 else 0, 256):
        own = np.arange(lo, min(lo + 256, len(rows)))
        likeness = rows[own] @ rows.T
        likeness[np.arange(len(own)), own] = -2
        near = np.argpartition(-likeness, pool - 1, axis=1)[:, :pool]
        order = np.argsort(-np.take_along_axis(likeness, near, axis=1), axis=1, kind="stable")
        near = np.take_along_axis(near, order, axis=1)
        away = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(likeness, near, axis=1), 0))
        between = np.sqrt(np.maximum(2 - 2 * rows[near] @ rows[near].transpose(0, 2, 1), 0))
        open_, kept = np.ones(near.shape, dtype=bool), np.zeros(len(own), dtype=np.int64)
        for i in range(pool):
            take = np.flatnonzero(open_[:, i] & (kept < degree))
            graph[own[take], kept[take]] = near[take, i]
            kept[take] += 1
            open_[take] &= slack * between[take, i] > away[take]
    return graph


def search(rows: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, threshold: float,
           beam: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of rows found for some queries, and for each query (one line each) whether its cosine
    with them is at least ``threshold``. The queries walk the graph together: neighbours are
    visited of every row that is within the threshold, or among the nearest ``beam``, of any query,
    and the rows that have it among their own nearest neighbours."""
    seen, expanded = np.zeros(len(rows), dtype=bool), np.zeros(len(rows), dtype=bool)
    seen[starts] = True
    found, likeness = starts, queries @ rows[starts].T
    while True:
        wanted = (likeness >= threshold).any(axis=0)
        nearest = min(beam, len(found))
        wanted[np.argpartition(-likeness, nearest - 1, axis=1)[:, :nearest]] = True
        new = found[wanted]
        new = new[~expanded[new]]
        if not len(new):
            return found, likeness >= threshold
        expanded[new] = True
        reached = np.zeros(len(rows) + 1, dtype=bool)
        reached[graph[new]] = True  # the padding, -1, marks the place after the last row
        left = np.zeros(len(rows) + 1, dtype=bool)
        left[new] = True
        reached[:-1] |= left[graph[:, :_BACKWARDS]].any(axis=1)
        new = np.flatnonzero(reached[:-1] & ~seen)
        seen[new] = True
        found, likeness = np.concatenate([found, new]), np.hstack([likeness, queries @ rows[new].T])


def search_all(rows: np.ndarray, graph: np.ndarray, queries: np.ndarray,
               threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Search every query, those near one another together: yields their positions and what
    ``search`` finds. The links of some queries are also found by comparing with all rows;
    while the search misses any of them, it is repeated with a wider beam from more starts."""
    medoid = int(np.argmax(rows @ rows.mean(axis=0)))
    audited = queries[np.linspace(0, len(queries) - 1, min(_AUDITED, len(queries))).astype(int)]
    true = (audited @ rows.T >= threshold).sum(axis=1)
    mixed = np.random.default_rng(11).permutation(len(rows))
    beam = 16
    while True:
        starts = np.unique(np.append(mixed[:beam], medoid))
        if beam >= len(rows) or all(search(rows, graph, starts, q[None], threshold, beam)[1].sum() == n
                                    for q, n in zip(audited, true)):
            break
        beam *= 2
    order = np.argsort(np.argmax(queries @ rows[starts].T, axis=1), kind="stable")
    for lo in range(0, len(order), _TOGETHER):
        some = order[lo:lo + _TOGETHER]
        yield some, *search(rows, graph, starts, queries[some], threshold, beam)


def adjacency(ids: np.ndarray, near: pa.ListArray) -> np.ndarray:
    """Lists of ids as positions in ``ids``, padded with -1. Ids that aren't there are left out."""
    order = np.argsort(ids, kind="stable")
    wanted = near.flatten().to_numpy()
    owner = np.repeat(np.arange(len(near)), near.value_lengths().to_numpy())
    place = order[np.minimum(np.searchsorted(ids[order], wanted), len(ids) - 1)]
    known = ids[place] == wanted
    owner, place = owner[known], place[known]
    counts = np.bincount(owner, minlength=len(near))
    out = np.full((len(near), max(1, counts.max(initial=0))), -1, dtype=np.int64)
    out[owner, np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)] = place
    return out


def near_groups(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Link vectors of equal label whose cosine is at least ``threshold``.

    Returns ``vec_id, n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reached over links, its own included) and ``kept`` (whether that is the vector itself).
    Vectors with a null label, or that are null, empty, all zero or hold null or non-finite
    values, have no links, and neither have vectors of different lengths with each other. Repeated rows
    count once; a null ``vec_id`` has no links. Other columns are ignored.

    Centres are fitted on at most 20,000 vectors; all vectors are indexed and searched. A shard with
    more than 4,096 vectors is cut into blocks, and each of its vectors is sought in all blocks.
    The links of 512 vectors are found by comparing with all vectors, and each vector is dealt to so
    many shards that none of these links is lost between shards.
    """
    checkpoint_root(vectors.sparkSession)
    usable = F.exists("embedding", lambda x: x != 0) & F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = (vectors.where("vec_id is not null and label is not null").where(usable)
            .select(F.col("vec_id").cast("long"), "label", "embedding").distinct()
            .withColumns({"width": F.size("embedding"), "_hash": F.xxhash64("label", "embedding"),
                          "_hash2": F.xxhash64(F.lit(1), "label", "embedding")}).checkpoint())
    # Equal vectors are sought once; the pair of hashes tells them apart.
    distinct = rows.groupBy("_hash", "_hash2").agg(
        F.min("vec_id").alias("vec_id"), F.count("*").alias("n"),
        *[F.first(c).alias(c) for c in ("label", "embedding", "width")]).checkpoint()
    by_label = distinct.groupBy("label", "width").agg(F.count("*").alias("vectors"))
    largest, total = by_label.agg(F.max("vectors")).first()[0] or 0, rows.count()
    widths = [r["width"] for r in distinct.groupBy("width").agg(F.count("*").alias("vectors"))
              .orderBy(F.desc("vectors")).limit(20).collect()]
    centres, audited = {}, {}
    for width in widths:
        sample = distinct.where(F.col("width") == width).orderBy(F.xxhash64("vec_id"), "vec_id").limit(_SAMPLE_ROWS)
        table = sample.select("embedding", F.xxhash64("label").alias("kind")).toArrow()
        units = unit_rows(table["embedding"])
        centres[width] = distinct_centres(fit_centres(units, min(-(-largest // SHARD_ROWS), _SAMPLE_ROWS // 5)), threshold)
        if len(centres[width]) > _OVERLAP:
            audited[width] = units[:_AUDITED_LINKS], table["kind"].to_numpy()[:_AUDITED_LINKS]

    def audit(batches):
        for batch in batches:
            lengths, kinds = batch["width"].to_numpy(), batch["kind"].to_numpy()
            for width in np.intersect1d(lengths, list(audited)):
                here = lengths == width
                units = unit_rows(batch.filter(pa.array(here))["embedding"])
                overlap = needed_overlap(units, kinds[here], *audited[width], centres[width], threshold)
                yield pa.record_batch([pa.array([width], pa.int32()), pa.array([overlap])], names=["width", "overlap"])

    needed = {}
    if audited:
        compared = distinct.select("width", "embedding", F.xxhash64("label").alias("kind")).mapInArrow(audit, "width int, overlap long")
        needed = {r["width"]: r["n"] for r in compared.groupBy("width").agg(F.max("overlap").alias("n")).collect()}

    def deal(batches):
        for batch in batches:
            lengths = batch["width"].to_numpy()
            for width in np.unique(lengths):
                part = batch.filter(pa.array(lengths == width))
                known = centres.get(int(width), np.zeros((1, int(width))))
                likeness = unit_rows(part["embedding"]) @ known.T
                order = np.argsort(-likeness, axis=1, kind="stable")[:, :max(_OVERLAP, needed.get(int(width), 0))]
                for rank in range(order.shape[1]):
                    yield pa.record_batch([*part.columns, pa.array(order[:, rank]), pa.array(np.full(len(order), rank == 0))],
                                          names=[*part.schema.names, "shard", "home"])

    kinds = dict(rows.dtypes)
    shards = (distinct.select("vec_id", "label", "embedding", "width", "_hash", "n")
              .mapInArrow(deal, f"vec_id long, label {kinds['label']}, embedding {kinds['embedding']}, width int, "
                                "_hash long, n long, shard long, home boolean"))
    key = ["label", "width", "shard"]
    blocks = shards.groupBy(*[F.col(k).alias(f"_{k}") for k in key]).agg(F.ceil(F.count("*") / _BLOCK_ROWS).alias("blocks"))
    placed = (shards.join(blocks, [F.col(k) == F.col(f"_{k}") for k in key]).drop(*[f"_{k}" for k in key])
              .withColumn("own", F.pmod(F.xxhash64("vec_id"), "blocks")))

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        lists = [ids[g[g >= 0]] for g in pruned_graph(unit_rows(table["embedding"]))]
        return pa.table({"_id": ids, "near": pa.array(lists, pa.list_(pa.int64()))})

    # Each vector has one list from each of the few shards that hold it.
    graph = (placed.groupBy(*key, "own").applyInArrow(build, "_id long, near array<long>")
             .groupBy("_id").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))
    everywhere = F.when(F.col("home"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).otherwise(F.array("own"))
    sought = placed.withColumn("block", F.explode(everywhere)).join(graph, F.col("vec_id") == F.col("_id"))

    def link(table: pa.Table) -> pa.Table:
        ids, copies, units = table["vec_id"].to_numpy(), table["n"].to_numpy(), unit_rows(table["embedding"])
        member = np.flatnonzero(table["own"].to_numpy() == table["block"].to_numpy())
        query = np.flatnonzero(table["home"].to_numpy(zero_copy_only=False))
        links, group = np.zeros(len(ids), dtype=np.int64), np.arange(len(ids))
        graph_here = adjacency(ids[member], table["near"].combine_chunks().take(pa.array(member)))
        for some, found, linked in search_all(units[member], graph_here, units[query], threshold) if len(member) else []:
            for i, near in zip(query[some], linked):
                others = member[found[near]]
                others = others[ids[others] != ids[i]]
                links[i] = copies[others].sum()
                if (group[others] != group[i]).any():
                    joined = np.unique(np.append(group[others], group[i]))
                    group[np.isin(group, joined)] = joined[0]
        heads = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(heads, group, ids)
        return pa.table({"_vec": ids, "_key": table["_hash"], "links": links, "head": heads[group]})

    found = sought.groupBy(*key, "block").applyInArrow(link, "_vec long, _key long, links long, head long").checkpoint()
    # A vector is linked with its copies and with all copies of what its first copy is linked with.
    others = found.groupBy("_vec", "_key").agg(F.sum("links").alias("links"))
    per_vector = (distinct.join(others, (F.col("vec_id") == F.col("_vec")) & (F.col("_hash") == F.col("_key")))
                  .select(F.col("_hash").alias("_a"), F.col("_hash2").alias("_b"), F.col("vec_id").alias("first_id"), "n",
                          (F.col("links") + F.col("n") - 1).alias("links")).checkpoint())
    members = join_per_key(rows.select("vec_id", "_hash", "_hash2"), per_vector,
                           (F.col("_hash") == F.col("_a")) & (F.col("_hash2") == F.col("_b")), "n", total).checkpoint()
    counts = members.groupBy(F.col("vec_id").alias("_vec")).agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("_vec", "head").union(members.select("vec_id", "first_id")))
    component = F.coalesce("component", F.col("vec_id").cast("long"))
    return (vectors.select("vec_id").join(counts, F.col("vec_id") == F.col("_vec"), "left")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
                    F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept")))
