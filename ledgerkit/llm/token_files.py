"""Files of token ids in a byte-aligned code with short codes for frequent ids.

Documents lie in ascending order of ``doc_id``. Each row of the Parquet files is a block of
whole documents with about a million ids. Ids are replaced by their rank by frequency within the
block, which the block lists in ``ranked``. A rank takes one to four bytes of ``data``; its
length less one takes two bits of ``control``, four ids to a byte, lowest bits first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.llm.tokens import WordEncoder

BLOCK_IDS = 1_000_000
# Lengths of the four codes that each control byte describes.
_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def encode_block(ids: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """The ``ranked`` ids, ``control`` bytes and ``data`` bytes of a block's ids."""
    counts = np.bincount(ids)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.empty(len(counts), dtype="<u4")
    rank[order] = np.arange(len(order))
    values = rank[ids]
    extra = (values >= 1 << 8).astype(np.uint8) + (values >= 1 << 16) + (values >= 1 << 24)
    padded = np.zeros(-(-len(values) // 4) * 4, dtype=np.uint8)
    padded[:len(values)] = extra
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], dtype=np.uint8)).sum(axis=1, dtype=np.uint8)
    data = values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return order.astype("<u4").tobytes(), control.tobytes(), data.tobytes()


def decode_block(ranked: bytes, control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` ids of a block."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:n]
    starts = np.cumsum(lengths) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = np.zeros(n, dtype=np.uint32)
    for i in range(4):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= raw[starts[longer] + i].astype(np.uint32) << np.uint32(8 * i)
    return np.frombuffer(ranked, "<u4")[values]


def write_token_files(docs: DataFrame, model: str, path: str, end_id: int) -> None:
    """Encode whole texts with the ``tokenizers`` file ``model`` (its text), append ``end_id``
    to each document, and write the blocks to ``path`` in ascending order of ``doc_id``.

    Null texts hold only the end id, null doc_ids come first, rows with equal doc_id follow
    one another, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of_worker(shared, np.ndarray.tobytes)
        end = np.array([end_id], dtype="<u4").tobytes()
        part, block, held = TaskContext.get().partitionId(), 0, []

        def packed() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(x for _, x in held), dtype="<u4")
            ranked, control, data = encode_block(ids)
            row = {"part": part, "block": block, "n_ids": len(ids), "doc_ids": [d for d, _ in held],
                   "lengths": [len(x) // 4 for _, x in held], "ranked": ranked, "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()),
                            ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
                            ("ranked", pa.binary()), ("control", pa.binary()), ("data", pa.binary())])
        size = 0
        for batch in batches:
            encoded = encoder.encode_texts([text or "" for text in batch["text"].to_pylist()])
            for doc_id, (_, words) in zip(batch["doc_id"].to_pylist(), encoded):
                ids = b"".join(words) + end
                held.append((doc_id, ids))
                size += len(ids) // 4
                if size >= BLOCK_IDS:
                    yield packed()
                    block, size, held = block + 1, 0, []
        if held:
            yield packed()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, "part int, block int, n_ids long, doc_ids array<long>, lengths array<long>, "
                               "ranked binary, control binary, data binary").write.parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files back: ``doc_id, start`` (ids of all documents before it), ``n_tokens``
    (with the end id) and ``ids`` (little-endian unsigned 32-bit integers)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = decode_block(row["ranked"], row["control"], row["data"], row["n_ids"])
                ends = np.cumsum(row["lengths"])
                starts = ends - row["lengths"]
                yield pa.record_batch([
                    pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"], pa.int64()),
                    pa.array(row["lengths"], pa.int64()),
                    pa.array([ids[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.parquet(path)
    earlier = Window.unboundedPreceding, -1
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("_n"))
             .select("part", F.coalesce(F.sum("_n").over(Window.orderBy("part").rowsBetween(*earlier)), F.lit(0)).alias("_part")))
    offsets = blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(
        Window.partitionBy("part").orderBy("block").rowsBetween(*earlier)), F.lit(0)).alias("_block"))
    before = offsets.join(parts, "part").select("part", "block", (F.col("_part") + F.col("_block")).alias("before"))
    return blocks.join(before, ["part", "block"]).mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary")


def checksums(decoded: DataFrame) -> DataFrame:
    """Replace ``ids`` by ``ids_crc32``, the unsigned checksum of their bytes."""
    return decoded.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
