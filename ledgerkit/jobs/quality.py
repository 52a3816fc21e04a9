"""Data checks on the loaded KPI fact, and their one-row-per-check summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators import quality as q
from ledgerkit.sources.tables import NATURAL_KEY, read_table

REQUIRED = ["source", "kpi_key", "oru_key", "data_type", "type", "years", "months",
            "currency", "value"]
# Allowed scenario, period type and currency codes.
ALLOWED = {
    "data_type": ["ACT", "TGT", "FC"],
    "type": ["ITM", "ITQ", "FY", "YTD", "YTQ"],
    "currency": ["EUR", "USD", "LC"],
}
# Declared staging column limits: text columns hold 50 characters, months two digits,
# years four digits.
TEXT_LIMITS = {c: 50 for c in ["source", "kpi_key", "sls_mkt_key", "mru_key", "oru_key",
                               "comm_team", "data_type", "type", "currency"]}
NUMBER_RANGES = {"months": (0, 99), "years": (0, 9999)}


def master_keys(spark: SparkSession, base_dir: str) -> dict:
    """The master keys that columns of the KPI fact refer to."""
    units = read_table(spark, base_dir, "units")
    catalog = read_table(spark, base_dir, "kpi_catalog")
    return {
        "oru_key": units.filter(F.col("unit_kind") == "ORU").select("unit_key"),
        "mru_key": units.filter(F.col("unit_kind") == "MRU").select("unit_key"),
        "kpi_key": catalog.select("kpi_key"),
    }


def check_unique_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Natural keys of the KPI fact held by more than one row."""
    return q.duplicate_keys(read_table(spark, base_dir, "kpi_entries"), NATURAL_KEY)


def check_required_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing required values, one row per entry and column."""
    return q.null_violations(read_table(spark, base_dir, "kpi_entries"), REQUIRED, "entry_id")


def check_allowed_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scenario, period type and currency values outside the allowed lists."""
    return q.domain_violations(read_table(spark, base_dir, "kpi_entries"), ALLOWED)


def check_orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation, product and KPI keys with no master record."""
    return q.orphans(read_table(spark, base_dir, "kpi_entries"), master_keys(spark, base_dir))


def check_column_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Values too long or out of range for the declared staging columns."""
    return q.limit_violations(read_table(spark, base_dir, "kpi_entries"), "entry_id",
                              TEXT_LIMITS, NUMBER_RANGES)


def data_quality_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Failing row counts of every check in one result; :func:`publish_if_clean` uses it
    to block a publish. Row-level checks run in one pass over the fact."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    dup = (q.duplicate_keys(kpi, NATURAL_KEY)
           .agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"))
           .select(F.lit("duplicate_keys").alias("check"), "rows"))
    allowed = F.lit(False)
    for col, values in ALLOWED.items():
        allowed = allowed | q.not_allowed(col, values)
    flagged = q.orphan_flags(kpi, master_keys(spark, base_dir))
    counts = flagged.agg(
        F.count_if(q.any_null(REQUIRED)).alias("required"),
        F.count_if(allowed).alias("allowed"),
        F.count_if(F.col("_orphan")).alias("orphans"),
        F.count_if(q.limit_failed(TEXT_LIMITS, NUMBER_RANGES)).alias("limits"))
    long = counts.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
        for c in ["required", "allowed", "orphans", "limits"]])).alias("s")).select("s.*")
    return dup.unionByName(long)


def publish_if_clean(df: DataFrame, summary: DataFrame, path: str) -> None:
    """Write ``df`` to ``path`` only when every check in ``summary`` counts zero rows."""
    q.require_clean(summary)
    df.write.mode("overwrite").parquet(path)


_KEY = "source, kpi_key, sls_mkt_key, mru_key, oru_key, comm_team, data_type, type, years, months, currency"

CHECK_UNIQUE_KEYS_SQL = f"""
SELECT {_KEY}, COUNT(*) AS n FROM kpi_entries GROUP BY ALL HAVING COUNT(*) > 1"""

CHECK_REQUIRED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT entry_id, '{c}' AS column_name FROM kpi_entries WHERE {c} IS NULL" for c in REQUIRED)

CHECK_ALLOWED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS rows FROM kpi_entries "
    f"WHERE {c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)}) GROUP BY {c}"
    for c, vals in ALLOWED.items())

CHECK_ORPHAN_REFERENCES_SQL = """
SELECT 'oru_key' AS column_name, oru_key AS value, COUNT(*) AS rows FROM kpi_entries
WHERE oru_key IS NOT NULL AND oru_key NOT IN (SELECT unit_key FROM units WHERE unit_kind = 'ORU')
GROUP BY oru_key
UNION ALL
SELECT 'mru_key', mru_key, COUNT(*) FROM kpi_entries
WHERE mru_key IS NOT NULL AND mru_key NOT IN (SELECT unit_key FROM units WHERE unit_kind = 'MRU')
GROUP BY mru_key
UNION ALL
SELECT 'kpi_key', kpi_key, COUNT(*) FROM kpi_entries
WHERE kpi_key IS NOT NULL AND kpi_key NOT IN (SELECT kpi_key FROM kpi_catalog)
GROUP BY kpi_key"""

CHECK_COLUMN_LIMITS_SQL = "\nUNION ALL\n".join(
    [f"SELECT entry_id, '{c}' AS column_name, CAST(length({c}) AS BIGINT) AS size FROM kpi_entries "
     f"WHERE length({c}) > {n}" for c, n in TEXT_LIMITS.items()]
    + [f"SELECT entry_id, '{c}', CAST({c} AS BIGINT) FROM kpi_entries WHERE {c} NOT BETWEEN {lo} AND {hi}"
       for c, (lo, hi) in NUMBER_RANGES.items()])

DATA_QUALITY_SUMMARY_SQL = f"""
WITH d AS (SELECT COUNT(*) AS n FROM kpi_entries GROUP BY {_KEY} HAVING COUNT(*) > 1),
f AS (
  SELECT
    ({' OR '.join(f'{c} IS NULL' for c in REQUIRED)}) AS req,
    ({' OR '.join(f"{c} IS NULL OR {c} NOT IN ({', '.join(repr(v) for v in vals)})" for c, vals in ALLOWED.items())}) AS alw,
    ((oru_key IS NOT NULL AND oru_key NOT IN (SELECT unit_key FROM units WHERE unit_kind = 'ORU'))
     OR (mru_key IS NOT NULL AND mru_key NOT IN (SELECT unit_key FROM units WHERE unit_kind = 'MRU'))
     OR (kpi_key IS NOT NULL AND kpi_key NOT IN (SELECT kpi_key FROM kpi_catalog))) AS orph,
    (COALESCE({' OR '.join(f'length({c}) > {n}' for c, n in TEXT_LIMITS.items())}, FALSE)
     OR COALESCE(months NOT BETWEEN 0 AND 99, FALSE) OR COALESCE(years NOT BETWEEN 0 AND 9999, FALSE)) AS lim
  FROM kpi_entries)
SELECT 'duplicate_keys' AS "check", CAST(COALESCE(SUM(n), 0) AS BIGINT) AS rows FROM d
UNION ALL SELECT 'required', CAST(COUNT(*) FILTER (WHERE req) AS BIGINT) FROM f
UNION ALL SELECT 'allowed', CAST(COUNT(*) FILTER (WHERE alw) AS BIGINT) FROM f
UNION ALL SELECT 'orphans', CAST(COUNT(*) FILTER (WHERE orph) AS BIGINT) FROM f
UNION ALL SELECT 'limits', CAST(COUNT(*) FILTER (WHERE lim) AS BIGINT) FROM f"""
