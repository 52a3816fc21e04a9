"""Dealing documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.running import hashed_unit, running_totals
from ledgerkit.session import checkpoint_root


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 29) -> DataFrame:
    """Give every document a shard from 0 and a gap-free slot in it.

    Returns ``doc_id, source, size`` (UTF-8 bytes of the text plus 1), ``text_crc32, shard,
    slot``. Documents are shuffled within their source by a seeded hash; a document's place
    is its rank there as a fraction of the source. All documents in the order of their places
    interleave the sources in proportion, and equal cuts of that order give shards with
    equal mixtures whose row counts differ by one at most.

    A null text has size 1 and the checksum of an empty text; null sources are one source.
    Repeated rows get slots of their own. An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text).alias("text_crc32"), hashed_unit(seed, "doc_id").alias("_key"),
                       F.lit(1).alias("_one"))
    counts = docs.groupBy(F.col("source").alias("_source")).agg(F.count("*").alias("_rows"))
    ranked = running_totals(rows, ["source"], "_key", ["doc_id", "text_crc32"], "_one", "_rank")
    placed = (ranked.join(counts, F.col("source").eqNullSafe(F.col("_source")))
              .withColumn("_place", (F.col("_rank") + 0.5) / F.col("_rows")).drop("_source", "_rows", "_rank"))
    checkpoint_root(docs.sparkSession)
    placed = placed.checkpoint()
    total = placed.count()
    ordered = running_totals(placed, [], "_place", ["source", "_key", "doc_id", "text_crc32"], "_one", "_position")
    return (ordered.withColumn("shard", F.expr(f"int(_position * {shards} div {max(total, 1)})"))
            .withColumn("slot", F.expr(f"_position - (shard * {total}L + {shards - 1}) div {shards}"))
            .select("doc_id", "source", "size", "text_crc32", "shard", "slot"))


def sharded_documents(docs: DataFrame, shards: int = 8, seed: int = 29) -> DataFrame:
    """The documents with their columns, ``shard`` and ``slot`` (existing columns of these names
    are replaced). Rows with equal ``doc_id`` are numbered, and each gets a slot."""
    columns = [c for c in docs.columns if c not in ("shard", "slot")]
    copy = F.row_number().over(Window.partitionBy("doc_id").orderBy(F.xxhash64("text"), "text"))
    slots = assign_shards(docs, shards, seed)
    same = Window.partitionBy("_id").orderBy("shard", "slot")
    slots = slots.select(F.col("doc_id").alias("_id"), "shard", "slot").withColumn("_at", F.row_number().over(same))
    return (docs.select(*columns, copy.alias("_copy"))
            .join(slots, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_copy") == F.col("_at")))
            .select(*columns, "shard", "slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one folder of Parquet files per shard to ``path``, rows in the order of their slots."""
    (sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(path))
