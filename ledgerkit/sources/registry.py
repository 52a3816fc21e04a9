"""Registered sources: named functions returning the staging fact's rows, loaded
together into one staging table with gap-free ids, and audited per source."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerkit.functions.periods import ntz
from ledgerkit.sources.tables import conform

SourceFn = Callable[[SparkSession], DataFrame]


class SourceLoadError(RuntimeError):
    """A registered source failed; the load stops and names the source."""


def register_source(registry: dict, name: str, fn: SourceFn) -> dict:
    """Add a named, argument-free source function (a table function) to ``registry``."""
    registry[name] = fn
    return registry


def load_audit(loaded: DataFrame, sources: Sequence[str], source_col: str = "source") -> DataFrame:
    """Rows loaded per registered source (0 when none) plus a total row (``source``
    NULL, ``is_total`` true) over the registered sources; other sources are ignored."""
    spark = loaded.sparkSession
    # One row per given source name.
    names = F.broadcast(spark.createDataFrame([(s,) for s in sources], f"{source_col} string"))
    counts = (loaded.filter(F.col(source_col).isin(list(sources)))
              .groupBy(source_col).agg(F.count("*").alias("rows")))
    per = names.join(counts, source_col, "left").select(
        source_col, F.lit(False).alias("is_total"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    total = per.agg(F.sum("rows").cast("long").alias("rows")).select(
        F.lit(None).cast("string").alias(source_col), F.lit(True).alias("is_total"), "rows")
    return per.unionByName(total)
