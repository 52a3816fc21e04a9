"""Organisation and product unit jobs: pattern filters, lookups, hierarchies, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerkit.functions.text import full_match, like_any
from ledgerkit.operators import hierarchy
from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.sources.tables import read_table

# Unit-key patterns with T-SQL wildcards and character classes.
UNIT_PATTERNS = ["OR[1-4]%", "_G0[1,3]", "%[_]%"]
# Product keys that start with a digit are excluded from product roll-ups.
DIGIT_LED_KEY = "[0-9].*"
DESCENDANT_SEEDS = ["RG02", "MG08"]


def like_class_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Units whose key matches any of the LIKE patterns (whole key, case-sensitive)."""
    units = read_table(spark, base_dir, "units")
    return units.filter(like_any("unit_key", UNIT_PATTERNS)).select("unit_id", "unit_key")


def regex_full_match_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Product units except those whose whole key starts with a digit."""
    units = read_table(spark, base_dir, "units").filter(F.col("unit_kind") == "MRU")
    return units.filter(~full_match("unit_key", DIGIT_LED_KEY)).select("unit_id", "unit_key")


def case_insensitive_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct loaded organisation key resolved to its master unit ignoring case."""
    keys = (read_table(spark, base_dir, "kpi_entries").filter(F.col("oru_key").isNotNull())
            .select("oru_key").distinct())
    units = (read_table(spark, base_dir, "units").filter(F.col("unit_kind") == "ORU")
             .groupBy(F.lower("unit_key").alias("_k")).agg(F.min("unit_id").alias("unit_id")))
    units = checked_broadcast(units)
    return (keys.join(units, F.lower(keys["oru_key"]) == units["_k"], "left")
            .select("oru_key", "unit_id"))


def hot_unit_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten organisation keys with most rows and their share of all rows (skew)."""
    kpi = read_table(spark, base_dir, "kpi_entries")
    counts = kpi.groupBy("oru_key").agg(F.count("*").alias("rows"))
    top = counts.orderBy(F.col("rows").desc(), F.col("oru_key").asc_nulls_last()).limit(10)
    total = kpi.agg(F.count("*")).scalar()
    w = Window.orderBy(F.col("rows").desc(), F.col("oru_key").asc_nulls_last())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "oru_key", "rows",
                      (F.col("rows") / total).alias("share"))


def _unit_edges(units: DataFrame) -> DataFrame:
    return hierarchy.edges_of(units, "unit_id", "parent_id")


def org_unit_descendants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Organisation units under the seed units, with depth below each seed."""
    units = read_table(spark, base_dir, "units").select("unit_id", "unit_kind", "unit_key", "parent_id")
    seeds = units.filter((F.col("unit_kind") == "ORU") & F.col("unit_key").isin(DESCENDANT_SEEDS)) \
        .select(F.col("unit_key").alias("seed"), F.col("unit_id").alias("node"))
    found = hierarchy.descendants(_unit_edges(units), seeds)
    keys = checked_broadcast(units.select(F.col("unit_id").alias("node"), "unit_key"))
    return (found.join(keys, "node")
            .select(F.col("seed").alias("seed_key"), F.col("node").alias("unit_id"), "unit_key",
                    F.col("depth").cast("int")))


def org_unit_closure(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every ancestor/descendant pair of both unit trees, with the distance."""
    units = read_table(spark, base_dir, "units").select("unit_id", "parent_id")
    out = hierarchy.closure(units, _unit_edges(units), "unit_id")
    return out.select(F.col("ancestor").alias("ancestor_id"), F.col("descendant").alias("descendant_id"),
                      F.col("depth").cast("int"))


def unit_root_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unit's depth below its root and the key path from the root down."""
    units = read_table(spark, base_dir, "units").select("unit_id", "unit_key", "parent_id")
    out = hierarchy.root_paths(units, _unit_edges(units), "unit_id", "unit_key")
    return out.select(F.col("node").alias("unit_id"), F.col("depth").cast("int"), "path")


LIKE_CLASS_FILTER_SQL = r"""
SELECT unit_id, unit_key FROM units
WHERE regexp_full_match(unit_key, 'OR[1-4].*') OR regexp_full_match(unit_key, '.G0[1,3]')
   OR regexp_full_match(unit_key, '.*_.*')"""

REGEX_FULL_MATCH_FILTER_SQL = """
SELECT unit_id, unit_key FROM units
WHERE unit_kind = 'MRU' AND NOT regexp_full_match(unit_key, '[0-9].*')"""

CASE_INSENSITIVE_LOOKUP_SQL = """
WITH k AS (SELECT DISTINCT oru_key FROM kpi_entries WHERE oru_key IS NOT NULL),
u AS (SELECT lower(unit_key) AS lk, MIN(unit_id) AS unit_id FROM units WHERE unit_kind = 'ORU' GROUP BY 1)
SELECT k.oru_key, u.unit_id FROM k LEFT JOIN u ON lower(k.oru_key) = u.lk"""

HOT_UNIT_SHARE_SQL = """
WITH c AS (SELECT oru_key, COUNT(*) AS rows FROM kpi_entries GROUP BY oru_key),
r AS (SELECT *, ROW_NUMBER() OVER (ORDER BY rows DESC, oru_key ASC NULLS LAST) AS rank FROM c)
SELECT CAST(rank AS INTEGER) AS rank, oru_key, rows,
       rows / (SELECT COUNT(*) FROM kpi_entries) AS share
FROM r WHERE rank <= 10"""

_EDGES = """e AS (SELECT c.unit_id AS child, c.parent_id AS parent FROM units c
          WHERE c.parent_id IN (SELECT unit_id FROM units))"""

ORG_UNIT_DESCENDANTS_SQL = f"""
WITH RECURSIVE {_EDGES},
d(seed_key, unit_id, depth) AS (
  SELECT unit_key, unit_id, 0 FROM units WHERE unit_kind = 'ORU' AND unit_key IN ('RG02', 'MG08')
  UNION ALL
  SELECT d.seed_key, e.child, d.depth + 1 FROM d JOIN e ON e.parent = d.unit_id)
SELECT d.seed_key, d.unit_id, u.unit_key, CAST(d.depth AS INTEGER) AS depth
FROM d JOIN units u ON u.unit_id = d.unit_id"""

ORG_UNIT_CLOSURE_SQL = f"""
WITH RECURSIVE {_EDGES},
c(ancestor_id, descendant_id, depth) AS (
  SELECT unit_id, unit_id, 0 FROM units
  UNION ALL
  SELECT e.parent, c.descendant_id, c.depth + 1 FROM c JOIN e ON e.child = c.ancestor_id)
SELECT ancestor_id, descendant_id, CAST(depth AS INTEGER) AS depth FROM c"""

UNIT_ROOT_PATHS_SQL = f"""
WITH RECURSIVE {_EDGES},
p(unit_id, depth, path) AS (
  SELECT unit_id, 0, unit_key FROM units WHERE unit_id NOT IN (SELECT child FROM e)
  UNION ALL
  SELECT u.unit_id, p.depth + 1, p.path || '/' || u.unit_key
  FROM p JOIN e ON e.parent = p.unit_id JOIN units u ON u.unit_id = e.child)
SELECT unit_id, CAST(depth AS INTEGER) AS depth, path FROM p"""
