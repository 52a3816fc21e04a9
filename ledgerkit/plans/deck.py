"""The published reporting deck: each load replaces its own rows and leaves all others.

A step is a function from the deck to the deck. A load applies its steps in order and writes
the result once, to a new folder, so a step that fails leaves the published deck as it was.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.periods import ntz
from ledgerkit.operators.merge import replace_slice
from ledgerkit.plans.runlog import append_log, logged_write

DeckStep = Callable[[DataFrame], DataFrame]

GROWTH_KPI = "CSG"
ACCURACY_KPI, RANK_KPI = "FC_ACCU_HISTORICAL", "FC_ACCU_HISTORICAL_RANK"


def deck_rows(deck: DataFrame, rows: DataFrame, loaded_at: dt.datetime, **columns: str | Column) -> DataFrame:
    """``rows`` in the deck's columns and types, with constants or expressions for the given ones."""
    made = {name: F.lit(c) for name, c in columns.items()} | {"loaded_at": ntz(loaded_at)}
    return rows.select(*[made.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in deck.schema.fields])


def growth_step(growth: DataFrame, years: Sequence[int], versions: Mapping[str, str], loaded_at: dt.datetime) -> DeckStep:
    """Replace the growth rows (``CSG`` and ``CSG-<technology>``) of ``years`` by freshly loaded ones.
    ``versions`` maps a scenario to the deck's version label. Old rows go even if the load has none."""
    label = F.coalesce(*[F.when(F.col("data_type") == scenario, text) for scenario, text in versions.items()])
    kpi = F.when(F.col("technology") == "TOTAL", GROWTH_KPI).otherwise(F.concat(F.lit(f"{GROWTH_KPI}-"), "technology"))
    is_growth = (F.col("kpi") == GROWTH_KPI) | F.col("kpi").startswith(f"{GROWTH_KPI}-")

    def step(deck: DataFrame) -> DataFrame:
        new = deck_rows(deck, growth, loaded_at, source="GROWTH", kpi=kpi, data_type=label, calc_type="PER", currency="EUR")
        return replace_slice(deck, new, is_growth & F.col("years").isin(list(years)))
    return step


def accuracy_step(ranked: DataFrame, year: int, loaded_at: dt.datetime) -> DeckStep:
    """Replace the forecast accuracy and rank rows of ``year``: one row of each for every market and quarter."""
    measures = F.explode(F.array(*[
        F.struct(F.lit(kpi).alias("kpi"), F.lit(calc_type).alias("calc_type"), F.col(column).cast("decimal(26,6)").alias("value"))
        for kpi, calc_type, column in ((ACCURACY_KPI, "PER", "accuracy"), (RANK_KPI, "RANK", "accuracy_rank"))]))
    rows = ranked.select("oru", F.col("quarter").alias("period"), measures.alias("_m")).select("oru", "period", "_m.*")

    def step(deck: DataFrame) -> DataFrame:
        new = deck_rows(deck, rows, loaded_at, source="GROWTH", mru="MRU_ROOT", data_type="NONE", years=year,
                        type_period="ITQ", currency="NONE")
        return replace_slice(deck, new, F.col("kpi").isin(ACCURACY_KPI, RANK_KPI) & (F.col("years") == year))
    return step


def figures_step(rolled_up: DataFrame, year: int, versions: Mapping[str, str], loaded_at: dt.datetime) -> DeckStep:
    """Replace the monthly figures of ``year`` by rolled-up values of the scenarios in ``versions``.
    Rows without an organisation or product label aren't published."""
    label = F.coalesce(*[F.when(F.col("data_type") == scenario, text) for scenario, text in versions.items()])
    rows = rolled_up.where(F.col("data_type").isin(list(versions)) & (F.trim("org_label") != "") & (F.trim("prod_label") != ""))

    def step(deck: DataFrame) -> DataFrame:
        new = deck_rows(deck, rows, loaded_at, source=F.when(F.col("data_type") == "ACT", "FACTS").otherwise("PLAN"),
                        kpi=F.col("kpi_key"), oru=F.col("org_label"), mru=F.col("prod_label"), data_type=label, years=year,
                        period=F.col("months"), type_period="ITM", calc_type="VAL", currency="EUR")
        return replace_slice(deck, new, F.col("source").isin("FACTS", "PLAN") & (F.col("years") == year) & (F.col("type_period") == "ITM"))
    return step


def publish_deck(deck: DataFrame, steps: Sequence[DeckStep], root: str, job: str, loaded_at: dt.datetime) -> DataFrame:
    """Apply ``steps`` to the deck, write the new deck to ``root/deck`` and log the rows that this load
    inserted and its duration in ``root/log``. Returns the new deck."""
    target = f"{root}/deck"

    def write() -> str:
        new = deck
        for step in steps:
            new = step(new)
        new.write.parquet(target)
        return target
    append_log(logged_write(deck.sparkSession, job, "publish", write, F.col("loaded_at") == ntz(loaded_at)), f"{root}/log")
    return deck.sparkSession.read.parquet(target)
