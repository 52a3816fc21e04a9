"""Reporting-deck plans: roll-ups, measures, period derivations, growth and accuracy
loads, and traffic-light scoring over the long KPI fact and the wide extract."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.functions.periods import parse_scenario
from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.operators.reshape import unpivot

MONTH_COLUMNS = {f"p{m:02d}": m for m in range(1, 13)}


def attach_levels(kpi: DataFrame, units: DataFrame) -> DataFrame:
    """Inner-join the fact to the organisation and product master rows, adding the
    flattened level labels ``oru_lvl03/04`` and ``mru_lvl03/04``."""
    def side(kind, prefix):
        u = units.filter(F.col("unit_kind") == kind).select(
            F.col("unit_key").alias(f"_{prefix}_key"), F.col("lvl03").alias(f"{prefix}_lvl03"),
            F.col("lvl04").alias(f"{prefix}_lvl04"))
        return checked_broadcast(u)
    o, m = side("ORU", "oru"), side("MRU", "mru")
    j = kpi.join(o, kpi["oru_key"] == o["_oru_key"]).join(m, kpi["mru_key"] == m["_mru_key"])
    return j.drop("_oru_key", "_mru_key")


def kpi_long_rows(df: DataFrame, kpi_key: str, value: Column, keys: Sequence[str]) -> DataFrame:
    """Re-express a computed figure as long KPI rows (for the reporting deck)."""
    return df.select(*keys, F.lit(kpi_key).alias("kpi_key"), value.alias("value"))


def growth_rows(wide: DataFrame, year: int, versions: Mapping[str, str]) -> DataFrame:
    """Wide growth extract to long period rows, by selection only (never summing).

    ``versions`` maps a version label to its scenario. ITM rows give one ITM row per
    non-NULL month cell; YTD rows give YTD rows per non-NULL cell, an FY row (period 12)
    from December and YTQ rows (period q) from the cell of month 3q."""
    rows = wide.filter(F.col("query").isin(list(versions)))
    scen = F.coalesce(*[F.when(F.col("query") == k, F.lit(v)) for k, v in versions.items()])
    rows = rows.withColumn("_years", parse_scenario("query").year)
    itm = [F.struct(F.lit("ITM").alias("t"), F.lit(m).alias("p"), F.col(c).alias("v"))
           for c, m in MONTH_COLUMNS.items()]
    ytd = ([F.struct(F.lit("YTD").alias("t"), F.lit(m).alias("p"), F.col(c).alias("v"))
            for c, m in MONTH_COLUMNS.items()]
           + [F.struct(F.lit("FY").alias("t"), F.lit(12).alias("p"), F.col("p12").alias("v"))]
           + [F.struct(F.lit("YTQ").alias("t"), F.lit(q).alias("p"), F.col(f"p{3 * q:02d}").alias("v"))
              for q in range(1, 5)])
    is_itm, is_ytd = F.col("type_data") == "ITM", F.col("type_data") == "YTD"
    cells = F.array(*[F.when(is_itm, c) for c in itm], *[F.when(is_ytd, c) for c in ytd])
    out = rows.select("system", F.coalesce("technology", F.lit("TOTAL")).alias("technology"), "oru", "mru",
                      scen.alias("data_type"), F.col("_years").alias("years"), F.explode(cells).alias("_c"))
    return (out.filter(F.col("_c").isNotNull() & F.col("_c.v").isNotNull())
            .select("system", "technology", "oru", "mru", "data_type", "years",
                    F.col("_c.t").alias("type_period"), F.col("_c.p").alias("period"),
                    F.col("_c.v").alias("value")))


def quarter_actuals_forecasts(wide: DataFrame, year: int) -> DataFrame:
    """Per org, product and quarter of ``year``: actual ``A`` and the forecast made for
    that quarter ``F`` (sums of month-3q cells of total-technology ITM rows; NULL when
    no row contributes). One grouped aggregate, no self-join."""
    rows = wide.filter((F.col("type_data") == "ITM") & F.col("technology").isNull())
    fc_labels = {f"FC{year}{3 * q - 2:03d}": q for q in range(1, 5)}
    rows = rows.filter(F.col("query").isin([f"Actual{year}", *fc_labels]))
    q_cells = F.explode(F.array(*[F.struct(F.lit(q).alias("q"), F.col(f"p{3 * q:02d}").alias("v"))
                                  for q in range(1, 5)]))
    ex = rows.select("oru", "mru", "query", q_cells.alias("_c")).select(
        "oru", "mru", "query", F.col("_c.q").alias("quarter"), F.col("_c.v").alias("v"))
    made_for = F.coalesce(*[F.when(F.col("query") == k, F.lit(q)) for k, q in fc_labels.items()])
    return ex.groupBy("oru", "mru", "quarter").agg(
        F.sum(F.when(F.col("query") == f"Actual{year}", F.col("v"))).cast("decimal(38,6)").alias("actual"),
        F.sum(F.when(made_for == F.col("quarter"), F.col("v"))).cast("decimal(38,6)").alias("forecast"))


def forecast_accuracy(pairs: DataFrame, year: int) -> DataFrame:
    """Accuracy per org and quarter, ``1 - sum|A - F| / sum F`` over complete pairs
    (NULL when ``sum F = 0``), ranked within each quarter (highest first, gaps after
    ties, NULL last). The rank window runs over the small per-market result."""
    p = pairs.filter(F.col("actual").isNotNull() & F.col("forecast").isNotNull())
    acc = p.groupBy("oru", "quarter").agg(
        F.sum(F.abs(F.col("actual") - F.col("forecast"))).alias("_err"),
        F.sum("forecast").alias("_fc"))
    accuracy = F.lit(1.0) - F.col("_err").cast("double") / F.nullif(F.col("_fc").cast("double"), F.lit(0.0))
    acc = acc.select("oru", F.lit(year).alias("years"), "quarter", accuracy.alias("accuracy"))
    w = Window.partitionBy("quarter").orderBy(F.col("accuracy").desc_nulls_last())
    return acc.withColumn("accuracy_rank", F.rank().over(w).cast("int"))


def accuracy_kpi_rows(ranked: DataFrame, accuracy_kpi: str = "FC_ACCURACY",
                      rank_kpi: str = "FC_ACCURACY_RANK") -> DataFrame:
    """Accuracy and rank as long KPI rows (``stack``) for the reporting deck."""
    return ranked.select("oru", "years", "quarter", F.explode(F.array(
        F.struct(F.lit(accuracy_kpi).alias("kpi_key"), F.col("accuracy").alias("value")),
        F.struct(F.lit(rank_kpi).alias("kpi_key"), F.col("accuracy_rank").cast("double").alias("value"))
    )).alias("_k")).select("oru", "years", "quarter", "_k.kpi_key", "_k.value")


# The seven traffic-light comparisons: name -> (V1 side, V2 side), each side being
# (data_type, type, year offset from the reporting year, period).
def light_comparisons(rep_year: int, rep_month: int, rep_quarter: int) -> dict:
    ly = rep_year - 1
    return {
        "m_act_fc": (("ACT", "ITM", rep_year, rep_month), ("FC", "ITM", rep_year, rep_month)),
        "q_act_pfc": (("ACT", "ITQ", rep_year, rep_quarter), ("FC", "ITQ", rep_year, rep_quarter)),
        "q_act_tgt": (("ACT", "ITQ", rep_year, rep_quarter), ("TGT", "ITQ", rep_year, rep_quarter)),
        "ytd_act_tgt": (("ACT", "YTD", rep_year, 0), ("TGT", "YTQ", rep_year, 0)),
        "fy_fc_tgt": (("FC", "FY", rep_year, 12), ("TGT", "FY", rep_year, 12)),
        "lyq4_act_pfc": (("ACT", "ITQ", ly, 4), ("FC", "ITQ", ly, 4)),
        "lyq4_act_tgt": (("ACT", "ITQ", ly, 4), ("TGT", "ITQ", ly, 4)),
    }


def light_score(v1: Column, v2: Column, s: Column, tolerance: float = 0.05) -> Column:
    """1 / 0 / -1 against a comparator with polarity ``s`` and a relative band.

    ``V2 != 0``: g = s (V2 - V1) / |V2|; 1 if g <= 0, 0 if g <= tolerance, else -1 —
    compared by cross-multiplying, so decimals are never divided. ``V2 = 0``: the sign
    of s V1, or -s when V1 = 0. NULL when either side is NULL."""
    gap = s * (v2 - v1)
    band = F.lit(tolerance).cast("decimal(10,4)") * F.abs(v2)
    nonzero = F.when(gap <= 0, 1).when(gap <= band, 0).otherwise(-1)
    zero = F.when(s * v1 > 0, 1).when(s * v1 < 0, -1).otherwise(-s)
    return (F.when(v1.isNull() | v2.isNull(), F.lit(None))
            .when(v2 != 0, nonzero).otherwise(zero)).cast("int")


def traffic_lights(kpi: DataFrame, polarity: DataFrame, comparisons: Mapping, tolerance: float = 0.05,
                   keys: Sequence[str] = ("oru_key", "mru_key", "kpi_key")) -> DataFrame:
    """Score all comparisons in one pass: each fact row is tagged, through a broadcast
    table of (scenario, type, year, period) -> (comparison, side), with every side it
    feeds; one aggregate builds both sides; polarity (long: kpi_key, comparison, s)
    joins last. A pair exists when either side has rows and the polarity is set."""
    spark = kpi.sparkSession
    tags = [(dt, t, y, p, name, side) for name, sides in comparisons.items()
            for side, (dt, t, y, p) in zip((1, 2), sides)]
    # Two literal rows per comparison.
    tag_df = F.broadcast(spark.createDataFrame(
        tags, "data_type string, type string, years int, months int, comparison string, side int"))
    j = kpi.join(tag_df, ["data_type", "type", "years", "months"])
    sides = j.groupBy(*keys, "comparison").agg(
        F.sum(F.when(F.col("side") == 1, F.col("value"))).alias("v1"),
        F.sum(F.when(F.col("side") == 2, F.col("value"))).alias("v2"))
    pol = checked_broadcast(polarity.filter(F.col("s").isNotNull()))
    scored = sides.join(pol, ["kpi_key", "comparison"])
    return scored.select(*keys, "comparison", "v1", "v2",
                         light_score(F.col("v1"), F.col("v2"), F.col("s"), tolerance).alias("score"))


def polarity_long(catalog: DataFrame, comparisons: Sequence[str]) -> DataFrame:
    """KPI polarity columns ``pol_<comparison>`` as rows ``(kpi_key, comparison, s)``."""
    return unpivot(catalog, ["kpi_key"], {f"pol_{c}": c for c in comparisons}, "comparison", "s")


def publish_growth_rows(rows: DataFrame, deck_path: str, year: int) -> str:
    """Replace the deck's growth rows of ``year`` (partition ``years=<year>``), keeping
    other years; an empty load still clears the year."""
    from ledgerkit.sources.tables import overwrite_partition

    overwrite_partition(rows.filter(F.col("years") == year), deck_path, {"years": year})
    return f"{deck_path.rstrip('/')}/years={year}"


def append_scores(scores: DataFrame, report_path: str, run_id: str) -> str:
    """Append scored comparisons to the report table, tagged with the run."""
    scores.withColumn("run_id", F.lit(run_id)).write.mode("append").parquet(report_path)
    return report_path


def run_traffic_lights(kpi: DataFrame, polarity: DataFrame, comparisons: Mapping, report_path: str,
                       log_path: str, run_id: str) -> DataFrame:
    """Score the comparisons, append them to the report table and log the run's start,
    end, duration and rows added."""
    from ledgerkit.plans.runlog import append_log, logged_write

    spark = kpi.sparkSession
    scores = traffic_lights(kpi, polarity, comparisons)
    staged = f"{report_path.rstrip('/')}_runs/{run_id}"

    def write():
        scores.withColumn("run_id", F.lit(run_id)).write.mode("errorifexists").parquet(staged)
        return staged
    log = logged_write(spark, "traffic_lights", "score", write)
    spark.read.parquet(staged).write.mode("append").parquet(report_path)
    append_log(log, log_path)
    return log


def run_growth_load(wide: DataFrame, year: int, versions: Mapping[str, str], deck_path: str,
                    log_path: str) -> DataFrame:
    """Replace the deck's growth rows of every year in the load, the latest first, and log row
    count and duration of each. ``year`` is replaced even when the load has no rows of it."""
    from ledgerkit.plans.runlog import append_log, logged_write

    rows = growth_rows(wide, year, versions)
    loaded = {r["years"] for r in rows.select("years").distinct().collect()} | {year}
    logs = [logged_write(wide.sparkSession, "growth_load", "replace_year",
                         lambda y=y: publish_growth_rows(rows, deck_path, y))
            for y in sorted(loaded - {None}, reverse=True)]
    log = reduce(DataFrame.union, logs)
    append_log(log, log_path)
    return log


def light_column_key(keys: Sequence[str], column_key: str = "column_key", suffix: str = "5") -> Column:
    """Report column key of a traffic-light row: the first six characters of the smallest
    compared column key of its group, followed by ``suffix`` (``1000450`` and
    ``1000460`` give ``1000455``)."""
    smallest = F.min(column_key).over(Window.partitionBy(*keys))
    return F.concat(F.substring(smallest, 1, 6), F.lit(suffix))
