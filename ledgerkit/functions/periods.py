"""Fiscal period expressions. Periods are integer (year, period, type) triples:
ITM month, ITQ quarter, FY full year (period 12), YTD/YTQ to-date sums (period 0)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_period(label, layout: str = "year_first") -> Column:
    """Parse a plan time label into ``struct(year int, period int, type_period string)``.

    ``year_first``: the whole label is four digits, a dot and a suffix; ``TOTAL`` gives
    FY/12, ``Qn`` (n 1-4) ITQ/n, two digits 01-12 ITM/month. Anything else (or NULL)
    gives a struct of NULLs. Case-sensitive, no trimming.
    ``period_first``: ``PPPYYYY`` labels such as ``0012024`` (month, then year).
    """
    c = _col(label)
    if layout == "period_first":
        ok = c.rlike(r"^[0-9]{3}[0-9]{4}\z")
        month = F.substring(c, 1, 3).try_cast("int")
        valid = ok & month.between(1, 12)
        return F.struct(
            F.when(valid, F.substring(c, 4, 4).try_cast("int")).alias("year"),
            F.when(valid, month).alias("period"),
            F.when(valid, F.lit("ITM")).alias("type_period"),
        )
    year = F.regexp_extract(c, r"^([0-9]{4})\.", 1)
    suffix = F.regexp_extract(c, r"^[0-9]{4}\.(.*)$", 1)
    full = c.rlike(r"^[0-9]{4}\.(TOTAL|Q[1-4]|0[1-9]|1[0-2])\z")
    type_period = (F.when(~full | c.isNull(), F.lit(None).cast("string"))
                   .when(suffix == "TOTAL", "FY")
                   .when(suffix.startswith("Q"), "ITQ")
                   .otherwise("ITM"))
    period = (F.when(~full | c.isNull(), F.lit(None).cast("int"))
              .when(suffix == "TOTAL", F.lit(12))
              .when(suffix.startswith("Q"), F.substring(suffix, 2, 1).try_cast("int"))
              .otherwise(suffix.try_cast("int")))
    return F.struct(
        F.when(full, year.try_cast("int")).alias("year"),
        period.alias("period"),
        type_period.alias("type_period"),
    )


# Forecast version month -> the quarter that forecast is made for (001 is made for
# quarter 1, 004 for quarter 2, 007 for quarter 3, 010 for quarter 4).
FORECAST_MONTH_QUARTER = {"001": 1, "004": 2, "007": 3, "010": 4}


def parse_scenario(label) -> Column:
    """Version label to ``struct(scenario, year, fc_quarter)``.

    ``Actual2024`` -> ACT 2024; ``A2025`` -> TGT 2025; ``FC2025004`` -> FC 2025 made for
    quarter 2 (only months 001/004/007/010). Case-sensitive whole-label match; anything
    else gives NULLs.
    """
    c = _col(label)
    is_act = c.rlike(r"^Actual[0-9]{4}\z")
    is_tgt = c.rlike(r"^A[0-9]{4}\z")
    is_fc = c.rlike(r"^FC[0-9]{4}(001|004|007|010)\z")
    scenario = (F.when(is_act, "ACT").when(is_tgt, "TGT").when(is_fc, "FC"))
    year = (F.when(is_act, F.substring(c, 7, 4)).when(is_tgt, F.substring(c, 2, 4))
            .when(is_fc, F.substring(c, 3, 4))).try_cast("int")
    fc_month = F.substring(c, 7, 3)
    fc_quarter = F.when(is_fc, ((fc_month.try_cast("int") - 1) / 3 + 1).cast("int"))
    return F.struct(scenario.alias("scenario"), year.alias("year"),
                    fc_quarter.alias("fc_quarter"))


def quarter_of_month(month) -> Column:
    """Quarter 1-4 of a month 1-12."""
    return F.ceil(_col(month) / F.lit(3)).cast("int")


def days_in_month(year, month) -> Column:
    return F.dayofmonth(F.last_day(F.make_date(_col(year), _col(month), F.lit(1))))


def period_end(year, period, type_period) -> Column:
    """Last day of a period: ITM month end, ITQ quarter end, FY 31 December; else NULL."""
    y, p, t = _col(year), _col(period), _col(type_period)
    month = (F.when((t == "ITM") & p.between(1, 12), p)
             .when((t == "ITQ") & p.between(1, 4), p * 3)
             .when((t == "FY") & (p == 12), F.lit(12)))
    return F.last_day(F.make_date(y, month, F.lit(1)))


def reporting_context(year, month) -> Column:
    """Reporting calendar of a month: quarter, the next forecast month/year/quarter with
    wrap-around, and the plan-rate slot (``year mod 3``, where 0 means slot 3)."""
    y, m = _col(year), _col(month)
    quarter = quarter_of_month(m)
    return F.struct(
        quarter.alias("quarter"),
        F.when(m == 12, y + 1).otherwise(y).alias("next_year"),
        (F.pmod(m, F.lit(12)) + 1).alias("next_month"),
        (F.pmod(quarter, F.lit(4)) + 1).alias("next_quarter"),
        plan_rate_slot(y).alias("rate_slot"),
    )


def plan_rate_slot(year) -> Column:
    slot = F.pmod(_col(year), F.lit(3))
    return F.when(slot == 0, F.lit(3)).otherwise(slot).cast("int")


def scenario_label(scenario, year, fc_quarter=None) -> Column:
    """The inverse of :func:`parse_scenario`: ``ACT`` -> ``Actual2024``, ``TGT`` ->
    ``A2025``, ``FC`` with forecast quarter q -> ``FC2025`` + month ``3q - 2`` as three
    digits (``FC2025004`` for quarter 2). Other scenarios give NULL."""
    s, y = _col(scenario), _col(year).cast("string")
    q = _col(fc_quarter) if fc_quarter is not None else F.lit(None)
    return (F.when(s == "ACT", F.concat(F.lit("Actual"), y))
            .when(s == "TGT", F.concat(F.lit("A"), y))
            .when((s == "FC") & q.between(1, 4), F.concat(F.lit("FC"), y, F.lpad((q * 3 - 2).cast("string"), 3, "0"))))


def version_styles(label, style: str, year=None) -> Column:
    """A version label in every style: ``struct(version_year, extract_label, deck_label, short_label)``.

    ``extract`` labels are ``ActualYYYY``, ``AYYYY`` (plan) and ``FCYYYYnnn`` (forecast made in month nnn),
    ``deck`` labels ``Actual``, ``AOP`` and ``RoFo(nnn)YYYY``, where ``year`` gives the year of the first two;
    short labels are ``Actual``, ``AOP`` and ``FC nn``. The whole label must fit its style, case included,
    and its year must have four digits; otherwise all fields are null."""
    c = _col(label)
    month = "(00[1-9]|01[0-2])"
    if style == "extract":
        kind = F.when(c.rlike(r"^Actual[0-9]{4}\z"), "Actual").when(c.rlike(r"^A[0-9]{4}\z"), "AOP").when(
            c.rlike(rf"^FC[0-9]{{4}}{month}\z"), "FC")
        text = F.when(kind == "Actual", F.substring(c, 7, 4)).when(kind == "AOP", F.substring(c, 2, 4)).otherwise(F.substring(c, 3, 4))
        made_in = F.substring(c, 7, 3)
    else:
        kind = F.when(c.isin("Actual", "AOP"), c).when(c.rlike(rf"^RoFo\({month}\)[0-9]{{4}}\z"), "FC")
        text = F.when(kind == "FC", F.substring(c, 10, 4)).otherwise(_col(year).cast("string"))
        made_in = F.substring(c, 6, 3)
    known = kind.isNotNull() & text.rlike(r"^[1-9][0-9]{3}\z")
    is_forecast = kind == "FC"
    return F.struct(
        F.when(known, text.try_cast("int")).alias("version_year"),
        F.when(known, F.when(is_forecast, F.concat(F.lit("FC"), text, made_in))
               .otherwise(F.concat(F.when(kind == "AOP", "A").otherwise(kind), text))).alias("extract_label"),
        F.when(known, F.when(is_forecast, F.concat(F.lit("RoFo("), made_in, F.lit(")"), text)).otherwise(kind)).alias("deck_label"),
        F.when(known, F.when(is_forecast, F.concat(F.lit("FC "), F.substring(made_in, 2, 2))).otherwise(kind)).alias("short_label"))


def ntz(value) -> Column:
    """A zone-less timestamp literal from a Python datetime (or ISO text), independent of
    the session time zone."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
