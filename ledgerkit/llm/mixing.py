"""Mixing document sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.running import hashed_unit, running_totals
from ledgerkit.session import checkpoint_root

WORD = r"[^\x20\x09-\x0D]+"


def readable_share(text: Column) -> Column:
    """A simple quality weight from 0.05 to 1: the share of letters and white space."""
    letters = F.length(F.regexp_replace(text, r"[^\p{L}\s]+", ""))
    return F.coalesce(F.greatest(letters / F.nullif(F.length(text), F.lit(0)), F.lit(0.05)), F.lit(0.05))


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_epochs: int) -> DataFrame:
    """Words to take from each source (``source``, ``source_size``): ``share`` of all words
    dealt out by weight, at most ``max_epochs`` times a source's own size, with what is left
    over dealt out again by weight.

    The sources that reach their limit are those with the lowest limit for their weight. So
    with the sources in that order, each one's level is what the earlier limits leave over
    per unit of weight, and the highest level is the one that all other sources share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighted = sizes.select(
        "source", "source_size", (F.col("source_size") * float(max_epochs)).alias("_limit"),
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place + 1).alias("_weight"))
    everything = Window.partitionBy()
    earlier = (Window.orderBy(F.col("_limit") / F.col("_weight"), F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    left_over = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(earlier), F.lit(0.0))
    open_weight = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(earlier), F.lit(0.0))
    levels = weighted.withColumn("_level", left_over / open_weight)
    return levels.select("source", "source_size", F.least(
        F.col("_limit"), F.col("_weight") * F.max("_level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), share: float = 1.0,
                max_epochs: int = 3, quality: Column | None = None, seed: int = 17) -> DataFrame:
    """Say how many words of each document a mixture of the sources takes.

    Returns ``doc_id, size`` (words), ``source_size, target`` (of the document's source) and
    ``taken``. Sources in code point order weigh ``weights``, repeating, null last. A source
    whose target exceeds its size is first taken whole, as often as it fits. The rest comes
    from the documents with the smallest exponential keys ``-log(u) / quality``, ``u`` a hashed
    random number, until their running sum of words reaches the target; the last document is
    taken in part, so every source meets its target to the word. The keys are compared by their
    logarithms, which lie apart whatever the qualities are: no unit of them holds over 37% of the rows.

    Null texts and texts without words have size 0 and nothing taken. Rows with equal
    ``doc_id`` and text share one key and are taken one after another; other columns are
    ignored. An empty table gives an empty result.
    """
    weight = readable_share(F.col("text")) if quality is None else quality
    waiting = F.greatest(-F.log(hashed_unit(seed, "doc_id")), F.lit(2.0 ** -54))
    rows = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        (F.log(waiting) - F.log(weight)).alias("key"))
    checkpoint_root(docs.sparkSession)
    rows = rows.checkpoint()
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")),
                             weights, share, max_epochs).withColumnRenamed("source", "_source")
    ranked = running_totals(rows, ["source"], "key", ["doc_id", "size"], "size", "before")
    joined = ranked.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    wanted = F.round("target").cast("long")
    epochs = F.expr("coalesce(cast(round(target) as bigint) div nullif(source_size, 0), 0)")
    part = F.greatest(F.lit(0), F.least("size", wanted - epochs * F.col("source_size") - F.col("before")))
    return joined.select("doc_id", "size", "source_size", "target",
                         (epochs * F.col("size") + part).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mixture with their columns unchanged: each as often as the
    mixture takes it whole, the part of a last document rounded to all or nothing."""
    taken = (mix_sources(docs, **options).where("taken > 0")
             .groupBy("doc_id").agg(F.max(F.round(F.col("taken") / F.col("size"))).cast("int").alias("_copies")))
    repeated = docs.join(taken.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id")))
    return (repeated.where("_copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))).select(*docs.columns))
