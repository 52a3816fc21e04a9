"""Monthly plan refresh: normalise plan uploads, add to-date totals and carve-out units,
blend closed forecast quarters with actuals, and publish the budget slice."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.periods import ntz, parse_period
from ledgerkit.functions.text import recode
from ledgerkit.operators import periods
from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.operators.merge import merge, replace_slice
from ledgerkit.sources.tables import FACT_COLUMNS, FACT_SCHEMA, conform

PLAN_KEY = ["kpi_key", "oru_key", "mru_key", "type", "years", "months", "currency"]
BLEND_SERIES = ["source", "kpi_key", "oru_key", "mru_key", "sls_mkt_key", "comm_team", "currency"]


@dataclass(frozen=True)
class PlanContext:
    """Reporting parameters of one refresh."""
    year: int
    month: int
    quarter: int
    budget_source: str = "SRC_BUDGET"
    loaded_at: dt.datetime = dt.datetime(2026, 1, 1)
    local_currency_kpis: Sequence[str] = ("K160", "K161")
    retired_units: tuple = (("BU-OLD-7", "BU21"), ("BU-OLD-9", "BU23"))
    this_year_kpi: str = "CS_CY"
    last_year_kpi: str = "CS_LY"

    @property
    def working_quarter(self) -> int:
        """The quarter after the reporting quarter, the first one that is still forecast."""
        return self.quarter % 4 + 1

    @property
    def working_year(self) -> int:
        return self.year + (self.quarter == 4)

    @property
    def rate_slot(self) -> str:
        slot = self.year % 3
        return f"PR{slot if slot else 3}"


def normalise_plan(raw: DataFrame, catalog: DataFrame, ctx: PlanContext) -> DataFrame:
    """Plan upload lines to long KPI rows (scenario TGT), summed per key.

    Lines of the plan version for ``ctx.year`` with a valid period label are kept.
    Plan-rate lines of this year's slot become comparable sales of this or last year in
    the base currency, stamped with the reporting year; other slots drop. Base and
    local currency lines map their item text to a KPI (ignoring case and trailing
    spaces); local currency stays only for day-count KPIs. Retired product codes are
    recoded. The catalog is a size-checked broadcast."""
    p = parse_period("time_label")
    cur = F.upper(F.trim("currency"))
    lines = (raw.filter(F.col("version") == f"A{ctx.year}")
             .select(p.alias("_p"), cur.alias("_cur"), "plan_item", "oru",
                     recode(F.upper(F.trim("business")), dict(ctx.retired_units), keep_unmatched=True)
                     .alias("mru_key"), "amount")
             .filter(F.col("_p.type_period").isNotNull()))
    label_year = F.col("_p.year")
    rate = lines.filter(F.col("_cur") == ctx.rate_slot).select(
        F.when(label_year == ctx.year, F.lit(ctx.this_year_kpi))
        .when(label_year == ctx.year - 1, F.lit(ctx.last_year_kpi)).alias("kpi_key"),
        F.col("oru").alias("oru_key"), "mru_key", F.col("_p.type_period").alias("type"),
        F.lit(ctx.year).alias("years"), F.col("_p.period").alias("months"),
        F.lit("EUR").alias("currency"), "amount").filter(F.col("kpi_key").isNotNull())
    cat = checked_broadcast(catalog.select(F.upper(F.rtrim("source_kpi")).alias("_item"), "kpi_key"))
    mapped = lines.filter(F.col("_cur").isin("EUR", "LC"))
    mapped = mapped.join(cat, F.upper(F.rtrim(mapped["plan_item"])) == cat["_item"])
    mapped = mapped.filter((F.col("_cur") == "EUR") | F.col("kpi_key").isin(list(ctx.local_currency_kpis)))
    mapped = mapped.select("kpi_key", F.col("oru").alias("oru_key"), "mru_key",
                           F.col("_p.type_period").alias("type"), label_year.alias("years"),
                           F.col("_p.period").alias("months"), F.col("_cur").alias("currency"), "amount")
    rows = rate.unionByName(mapped)
    out = rows.groupBy(*PLAN_KEY).agg(F.sum("amount").cast("decimal(38,6)").alias("value"))
    return out.select("kpi_key", "oru_key", "mru_key", F.lit("TGT").alias("data_type"), "type",
                      "years", "months", "currency", "value")


def as_fact_rows(rows: DataFrame, ctx: PlanContext, **constants) -> DataFrame:
    """Rows in the fact's columns and types, stamped as the budget source's load."""
    stamped = rows.withColumns({"source": F.lit(ctx.budget_source),
                                "loaded_at": ntz(ctx.loaded_at),
                                **{k: F.lit(v) for k, v in constants.items()}})
    return conform(stamped, FACT_SCHEMA)


def blend_actuals(kpi: DataFrame, ctx: PlanContext, kpis: Sequence[str]) -> DataFrame:
    """Working-year quarters of ``kpis``: actuals for quarters before the working quarter,
    forecast from it on; then ITQ per present quarter, YTQ (to the reporting quarter) and
    FY per series, as scenario FC."""
    q = F.col("months")
    rows = kpi.filter((F.col("years") == ctx.working_year) & (F.col("type") == "ITQ") & q.between(1, 4)
                      & F.col("kpi_key").isin(list(kpis))
                      & (((q < ctx.working_quarter) & (F.col("data_type") == "ACT"))
                         | ((q >= ctx.working_quarter) & (F.col("data_type") == "FC"))))
    out = periods.quarter_rollups(rows, BLEND_SERIES, ctx.quarter, always_ytq=True)
    return out.select(*BLEND_SERIES, F.lit("FC").alias("data_type"), "type",
                      F.lit(ctx.working_year).alias("years"), "months", "value")


def merge_blend(plan_fact: DataFrame, blended: DataFrame, kpis: Sequence[str]) -> DataFrame:
    """Merge blended rows into the plan fact, scoped to the blended KPIs' ITQ, YTQ and
    FY rows: matches update, new series insert, scoped rows no longer produced go."""
    scope = F.col("kpi_key").isin(list(kpis)) & F.col("type").isin("ITQ", "YTQ", "FY")
    keys = BLEND_SERIES + ["data_type", "type", "years", "months"]
    src = conform(blended, plan_fact.schema)
    return merge(plan_fact, src, keys, scope=scope,
                 update={"value": F.col("src.value")},
                 insert={c: F.col(f"src.{c}") for c in plan_fact.columns}, delete_missing=True)


def merge_plan_into_fact(fact: DataFrame, plan_rows: DataFrame, ctx: PlanContext) -> DataFrame:
    """Three-way merge of normalised plan rows into the published fact within the budget
    scope (budget source, scenario TGT, reporting year): update matches, insert new
    keys, delete scoped rows no longer planned. Other rows are returned unchanged."""
    scope = ((F.col("source") == ctx.budget_source) & (F.col("data_type") == "TGT")
             & (F.col("years") == ctx.year))
    src = plan_rows.filter(F.col("years") == ctx.year)
    stamp = ntz(ctx.loaded_at)
    insert = {c: F.col(f"src.{c}") for c in ["kpi_key", "oru_key", "mru_key", "type", "years",
                                             "months", "currency", "value"]}
    insert.update({"source": F.lit(ctx.budget_source), "data_type": F.lit("TGT"), "loaded_at": stamp})
    return merge(fact, src, PLAN_KEY, scope=scope,
                 update={"value": F.col("src.value"), "loaded_at": stamp},
                 insert=insert, delete_missing=True).select(*FACT_COLUMNS)


def replace_budget_slice(fact: DataFrame, new_rows: DataFrame, ctx: PlanContext) -> DataFrame:
    """Replace the budget source's rows of the reporting year with ``new_rows`` (fact
    columns); other rows, including those where the slice test is NULL, stay."""
    where = (F.col("source") == ctx.budget_source) & (F.col("years") == ctx.year)
    return replace_slice(fact, new_rows.filter(F.col("years") == ctx.year), where)


def refresh_rows(plan_rows: DataFrame, kpi: DataFrame, ctx: PlanContext,
                 carve_outs: DataFrame, blend_kpis: Sequence[str]) -> DataFrame:
    """The budget slice of one refresh, in fact columns. Each step sees the rows of the
    steps before it: plan rows, their to-date totals, carve-out units over both, and the
    actual/forecast blend of the working year."""
    step1 = as_fact_rows(plan_rows, ctx, entry_id=None, sls_mkt_key=None, comm_team=None)
    series = ["source", "kpi_key", "oru_key", "mru_key", "sls_mkt_key", "comm_team", "data_type",
              "currency", "years"]
    ptd = periods.to_date_totals(step1, series, ctx.month, ctx.quarter)
    step2 = step1.unionByName(as_fact_rows(ptd, ctx, entry_id=None))
    remap_keys = ["source", "kpi_key", "mru_key", "sls_mkt_key", "comm_team", "data_type", "type",
                  "years", "months", "currency"]
    remap = periods.signed_remap(step2, carve_outs, "oru_key", remap_keys)
    step3 = step2.unionByName(as_fact_rows(remap, ctx, entry_id=None))
    blended = blend_actuals(kpi, ctx, blend_kpis)
    return step3.unionByName(as_fact_rows(blended, ctx, entry_id=None))


PLAN_CURRENCIES = ("EUR", "LC", "PR1", "PR2", "PR3")


def upload_violations(raw: DataFrame, catalog: DataFrame, units: DataFrame, ctx: PlanContext) -> DataFrame:
    """Every fault of every plan upload line as ``line_id, check, value``, with the text as it was
    uploaded: a period label, currency or item that cannot be read, a product or organisation unit
    without master data, or a missing amount. Missing values fail, with a null ``value``.

    Texts are compared as :func:`normalise_plan` does. All checks run in one pass over the lines; the
    master keys are size-checked broadcasts."""
    cur = F.upper(F.trim("currency"))
    business = recode(F.upper(F.trim("business")), dict(ctx.retired_units), keep_unmatched=True)

    def known(keys: DataFrame, key: Column, name: str) -> DataFrame:
        return checked_broadcast(keys.select(key.alias(f"_{name}")).distinct().withColumn(f"_has_{name}", F.lit(True)))

    unit_key, kind = F.col("unit_key"), F.col("unit_kind")
    items = known(catalog, F.upper(F.rtrim("source_kpi")), "item")
    products, markets = known(units.where(kind == "MRU"), unit_key, "product"), known(units.where(kind == "ORU"), unit_key, "market")
    lines = (raw.join(items, F.upper(F.rtrim("plan_item")) == F.col("_item"), "left")
             .join(products, business == F.col("_product"), "left").join(markets, F.col("oru") == F.col("_market"), "left"))
    failed = {
        "time_label": parse_period("time_label").type_period.isNull(),
        "currency": cur.isNull() | ~cur.isin(*PLAN_CURRENCIES),
        "plan_item": cur.isin("EUR", "LC") & F.col("_has_item").isNull(),
        "business": F.col("_has_product").isNull(), "oru": F.col("_has_market").isNull(), "amount": F.col("amount").isNull()}
    checks = F.array(*[F.when(test, F.struct(F.lit(name).alias("check"), F.col(name).cast("string").alias("value")))
                       for name, test in failed.items()])
    return lines.select("line_id", F.explode(F.filter(checks, lambda c: c.isNotNull())).alias("_c")).select("line_id", "_c.*")


def quarantine_uploads(raw: DataFrame, violations: DataFrame, path: str) -> DataFrame:
    """Keep the faulty lines as uploaded, with the names of their failed checks, at ``path``."""
    failed = violations.groupBy(F.col("line_id").alias("_line")).agg(F.sort_array(F.collect_list("check")).alias("failed_checks"))
    raw.join(failed, F.col("line_id") == F.col("_line")).drop("_line").write.parquet(path)
    return raw.sparkSession.read.parquet(path)


def comparable_growth(plan_rows: DataFrame, ctx: PlanContext) -> DataFrame:
    """Growth of comparable sales, this year's over last year's at the same plan rates, per market and
    in total for each period. Totals are built from the markets' sums, never from their ratios; growth
    is null when either side is missing or last year's is zero. Periods are never added together."""
    kpi, value = F.col("kpi_key"), F.col("value")
    sums = plan_rows.where(kpi.isin(ctx.this_year_kpi, ctx.last_year_kpi)).groupBy("oru_key", "type", "months").agg(
        F.sum(F.when(kpi == ctx.this_year_kpi, value)).alias("sales_cy"), F.sum(F.when(kpi == ctx.last_year_kpi, value)).alias("sales_ly"))
    total = sums.groupBy("type", "months").agg(F.sum("sales_cy").alias("sales_cy"), F.sum("sales_ly").alias("sales_ly"))
    both = sums.withColumn("level", F.lit("MARKET")).unionByName(total.withColumns({"level": F.lit("TOTAL"), "oru_key": F.lit("ALL")}))
    growth = F.col("sales_cy").cast("double") / F.nullif(F.col("sales_ly").cast("double"), F.lit(0.0)) - 1
    return both.select("level", "oru_key", "type", "months", F.col("sales_cy").cast("decimal(38,6)").alias("sales_cy"),
                       F.col("sales_ly").cast("decimal(38,6)").alias("sales_ly"), growth.alias("growth"))


def publish_budget_slice(rows: DataFrame, fact_root: str, ctx: PlanContext) -> str:
    """Write the refreshed budget slice into a fact table stored partitioned by
    ``source`` and ``years``: only the ``source=<budget>/years=<year>`` partition is
    replaced, even when the new slice is empty."""
    from ledgerkit.sources.tables import overwrite_partition

    part = {"source": ctx.budget_source, "years": ctx.year}
    slice_rows = rows.filter((F.col("source") == ctx.budget_source) & (F.col("years") == ctx.year))
    overwrite_partition(slice_rows, fact_root, part)
    return f"{fact_root.rstrip('/')}/source={ctx.budget_source}/years={ctx.year}"
