"""Roll-ups over flattened level hierarchies as explicit grouping sets."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Hierarchy:
    """A flattened hierarchy: ordered ``(level name, label column)`` pairs plus an "all"
    level whose label is ``root``. ``guard`` lists levels whose groups are dropped when
    their label is NULL or blank."""
    prefix: str
    levels: Sequence[tuple[str, str]]
    root: str
    all_name: str = "ALL"
    guard: Sequence[str] = ()


def hierarchy_rollup(df: DataFrame, hierarchies: Sequence[Hierarchy], keys: Sequence[str],
                     value: str, grand_total: bool = False) -> DataFrame:
    """Sum ``value`` at every combination of one level (or "all") per hierarchy, each
    also grouped by ``keys``. Levels stand alone (this is not ``ROLLUP``), and the
    all-levels set is left out unless ``grand_total``.

    The input is first aggregated to its finest grain, then each row is expanded once
    per grouping set and re-aggregated, so the expansion multiplies the small
    pre-aggregate, not the fact. A real NULL label stays NULL and is told apart from a
    total by its level name.
    """
    label_cols = [c for h in hierarchies for _, c in h.levels]
    fine = df.groupBy(*dict.fromkeys(label_cols), *keys).agg(F.sum(value).alias(value))

    options = []
    for h in hierarchies:
        opts = [(name, F.col(col), name in h.guard) for name, col in h.levels]
        opts.append((h.all_name, F.lit(h.root), False))
        options.append(opts)

    sets = [[]]
    for opts in options:
        sets = [s + [o] for s in sets for o in opts]
    if not grand_total:
        sets = [s for s in sets if any(name != h.all_name for (name, _, _), h in zip(s, hierarchies))]

    structs = []
    for s in sets:
        fields = []
        keep: Column = F.lit(True)
        for (name, label, guarded), h in zip(s, hierarchies):
            fields += [F.lit(name).alias(f"{h.prefix}_level"), label.cast("string").alias(f"{h.prefix}_label")]
            if guarded:
                keep = keep & F.coalesce(F.length(F.trim(label)) > 0, F.lit(False))
        structs.append(F.when(keep, F.struct(*fields)))
    expanded = fine.select(F.explode(F.array(*structs)).alias("_set"), *keys, value) \
        .filter(F.col("_set").isNotNull())
    out_cols = [f"{h.prefix}_{p}" for h in hierarchies for p in ("level", "label")]
    return (expanded.select("_set.*", *keys, value)
            .groupBy(*out_cols, *keys).agg(F.sum(value).alias(value)))
