"""Traffic lights in the report table: scores of pairs of report columns, placed between them."""

from __future__ import annotations

import calendar
import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.joins import checked_broadcast, join_on_keys
from ledgerkit.plans.reporting import light_score
from ledgerkit.plans.runlog import append_log, logged_write

UNIT = ["kpi_key", "mru_key", "oru_key"]
LINE = [*UNIT, "comm_team", "currency"]


@dataclass(frozen=True)
class ReportComparisons:
    """The month-end of a report and its comparisons: name, the two report columns, polarity column."""

    prompt_date: dt.date
    columns: tuple[tuple[str, str, str, str], ...]


def report_comparisons(year: int, month: int) -> ReportComparisons:
    """The seven comparisons of a monthly report."""
    name, quarter = calendar.month_abbr[month], f"Q{(month + 2) // 3}"
    return ReportComparisons(dt.date(year, month, calendar.monthrange(year, month)[1]), (
        ("TL_ITM_ACTvsFC", f"{name} Act CY", f"{name} FC CY", "pol_m_act_fc"),
        ("TL_ITQ_ACTvsPFC", f"{quarter} Act CY", f"{quarter} PrevFC CY", "pol_q_act_pfc"),
        ("TL_ITQ_ACTvsTGT", f"{quarter} Act CY", f"{quarter} Tgt CY", "pol_q_act_tgt"),
        ("TL_YTD_ACTvsTGT", "YTD Act CY", "YTQ Tgt CY", "pol_ytd_act_tgt"),
        ("TL_FY_FCvsTGT", "FY FC CY", "FY Tgt CY", "pol_fy_fc_tgt"),
        ("TL_LY_Q4_ACTvsPFC", "Q4 Act LY", "Q4 PreFC LY", "pol_lyq4_act_pfc"),
        ("TL_LY_Q4_ACTvsTGT", "Q4 Act LY", "Q4 TGT LY", "pol_lyq4_act_tgt")))


def light_rows(report: DataFrame, catalog: DataFrame, comparisons: ReportComparisons) -> DataFrame:
    """One scored row for each report line and comparison with a value column on either side and a
    polarity, in the report's columns.

    Each report row is tagged with every comparison it takes part in, so one aggregate builds both
    sides of all of them. The new column key is the smaller one of the compared columns with 5 as its
    last digit, taken over all teams and currencies of a unit."""
    sides = F.filter(F.array(*[F.when(F.col("column_name") == column, F.struct(F.lit(name).alias("name"), F.lit(side).alias("side")))
                               for name, *pair, _ in comparisons.columns for side, column in enumerate(pair, 1)]),
                     lambda c: c.isNotNull())
    polarity = F.explode(F.array(*[F.struct(F.lit(name).alias("name"), F.col(column).alias("sign"))
                                   for name, _, _, column in comparisons.columns]))
    signs = catalog.select("kpi_key", polarity.alias("_p")).select("kpi_key", "_p.*").where("sign is not null")
    tagged = (report.where(F.col("prompt_date") == F.lit(comparisons.prompt_date))
              .select(*LINE, "column_key", "value", F.explode(sides).alias("_c")).select("*", "_c.*")
              .join(checked_broadcast(signs), ["kpi_key", "name"]))
    lines = tagged.groupBy("name", *LINE).agg(
        F.any_value("sign").alias("sign"), F.min("column_key").alias("_lowest"),
        *[F.max(F.when(F.col("side") == side, F.col("value"))).alias(f"v{side}") for side in (1, 2)])
    places = lines.groupBy("name", *UNIT).agg(F.min("_lowest").alias("_place"))
    found = join_on_keys(lines, places, ["name", *UNIT]).withColumns({
        "data_type": F.lit("TL"), "prompt_date": F.lit(comparisons.prompt_date), "column_name": F.col("name"),
        "column_key": F.concat(F.substring("_place", 1, 6), F.lit("5")),
        "value": light_score(F.col("v1"), F.col("v2"), F.col("sign"))})
    return found.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in report.schema.fields])


def append_lights(report: DataFrame, catalog: DataFrame, comparisons: ReportComparisons, root: str) -> DataFrame:
    """Write the scores to ``root/scores`` with start, end and row count in ``root/log``, and return the
    report table with them added."""
    target = f"{root}/scores"

    def write() -> str:
        light_rows(report, catalog, comparisons).write.parquet(target)
        return target
    append_log(logged_write(report.sparkSession, "traffic_lights", "append", write), f"{root}/log")
    return report.unionByName(report.sparkSession.read.parquet(target))
