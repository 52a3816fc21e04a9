"""One clean KPI fact from raw loads, and the months that sources failed to deliver."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators import quality as q
from ledgerkit.operators.temporal import latest_per_key
from ledgerkit.sources.tables import NATURAL_KEY

SERIES = ["source", "kpi_key", "oru_key"]


@dataclass(frozen=True)
class FactRules:
    """What a row must satisfy: columns with a value, allowed values, text lengths, number ranges."""

    required: Sequence[str]
    allowed: Mapping[str, Sequence[str]]
    lengths: Mapping[str, int]
    ranges: Mapping[str, tuple[int, int]]


def clean_text(column: str) -> Column:
    """Text without spaces at its ends and with a-z in capitals; empty text is null."""
    return F.nullif(F.translate(F.trim(column), ascii_lowercase, ascii_uppercase), F.lit(""))


def clean_texts(rows: DataFrame) -> DataFrame:
    """All text columns with :func:`clean_text` applied."""
    return rows.withColumns({name: clean_text(name) for name, kind in rows.dtypes if kind == "string"})


def judged_rows(rows: DataFrame, rules: FactRules, refs: Mapping[str, DataFrame]) -> DataFrame:
    """Cleaned rows with ``reasons``, everything that makes a row unusable. ``refs`` maps a column to its
    master keys; they are looked up in size-checked broadcasts, so the fact isn't shuffled."""
    cleaned = clean_texts(rows)
    for column, keys in refs.items():
        cleaned = q.orphan_flags(cleaned, {column: keys}, f"_orphan_{column}").drop("_hit0")
    tests = [(F.col(c).isNull(), f"{c} is missing") for c in rules.required]
    tests += [(~F.col(c).isin(list(values)), f"{c} is not allowed") for c, values in rules.allowed.items()]
    tests += [(F.col(f"_orphan_{c}"), f"{c} has no master record") for c in refs]
    tests += [(F.length(c) > most, f"{c} is too long") for c, most in rules.lengths.items()]
    tests += [(~F.col(c).between(*limits), f"{c} is out of range") for c, limits in rules.ranges.items()]
    reasons = F.filter(F.array(*[F.when(failed, reason) for failed, reason in tests]), lambda r: r.isNotNull())
    return cleaned.withColumn("reasons", reasons).select(*rows.columns, "reasons")


def curate_fact(rows: DataFrame, rules: FactRules, refs: Mapping[str, DataFrame], root: str) -> DataFrame:
    """Write the clean fact to ``root/fact`` and return it: of all usable loads of one value, the latest
    one, then the one with the highest id. Unusable rows go to ``root/quarantine`` as they were loaded,
    with every reason; they never displace a usable one."""
    spark = rows.sparkSession
    judged = judged_rows(rows, rules, refs)
    usable = F.size("reasons") == 0
    latest_per_key(judged.where(usable).drop("reasons"), NATURAL_KEY, ["loaded_at", "entry_id"]).write.parquet(f"{root}/fact")
    rejected = judged.where(~usable).select(F.col("entry_id").alias("_id"), "reasons")
    rows.join(rejected, F.col("entry_id") == F.col("_id")).drop("_id").write.parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/fact")


def missing_actuals(rows: DataFrame, first_year: int, year: int, month: int) -> DataFrame:
    """Runs of months without monthly actuals of a source, KPI and market, from the first month that was
    delivered to the reporting month. A run that includes the reporting month is open.

    Rows are reduced to the months of each series before these are gathered, so a series holds a
    dozen numbers a year, however many rows it has."""
    reporting = 12 * year + month - 1
    value = F.col("years") * 12 + F.col("months") - 1
    delivered = clean_texts(rows).where(
        (F.col("data_type") == "ACT") & (F.col("type") == "ITM") & F.col("years").between(first_year, year)
        & F.col("months").between(1, 12) & F.col("value").isNotNull() & (value <= reporting))
    for column in SERIES:
        delivered = delivered.where(F.col(column).isNotNull())
    months = delivered.groupBy(*SERIES).agg(F.sort_array(F.collect_set(value)).alias("m"))
    following = F.concat(F.slice("m", F.lit(2), F.size("m")), F.array(F.lit(reporting + 1)))
    gaps = F.filter(F.arrays_zip(F.col("m").alias("last"), following.alias("next")), lambda g: g["next"] - g["last"] > 1)

    def first_day(at: Column) -> Column:
        return F.make_date(F.floor(at / 12).cast("int"), (at % 12 + 1).cast("int"), F.lit(1))

    last, after = F.col("g.last"), F.col("g.next")
    return months.select(*SERIES, F.explode(gaps).alias("g")).select(
        *SERIES, first_day(last + 1).alias("missing_from"), first_day(after - 1).alias("missing_to"),
        (after - last - 1).cast("int").alias("months_missing"), (after == reporting + 1).alias("is_open"))
