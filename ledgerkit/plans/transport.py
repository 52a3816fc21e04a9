"""Schema transport between environments: compare object inventories, flag new and
changed definitions in release order, and produce the rewritten release plan."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.operators.diff import keyed_outer, signature_types
from ledgerkit.operators.keys import with_ids
from ledgerkit.operators.temporal import latest_per_key

# Release order of object types: file formats first, then tables, views, functions,
# procedures.
TYPE_ORDER = ["FILE FORMAT", "TABLE", "VIEW", "FUNCTION", "PROCEDURE"]
ROUTINES = ["FUNCTION", "PROCEDURE"]
KEY = ["obj_type", "obj_name", "arg_types"]


@dataclass(frozen=True)
class Environments:
    """Source and target environment labels, databases and the target schema."""
    source_env: str = "SRC"
    target_env: str = "TGT"
    source_db: str = "DB_DEV"
    target_db: str = "DB_PRD"
    target_schema: str = "FIN_CORE"


def _side(inv: DataFrame, env: str, prefix: str) -> DataFrame:
    rows = inv.filter((F.col("env") == env) & ~((F.col("obj_type") == "FILE FORMAT") & F.col("is_temporary")))
    rows = rows.withColumn("arg_types", F.when(F.col("obj_type").isin(ROUTINES),
                                               signature_types("argument_signature")))
    latest = latest_per_key(rows.select(*KEY, "created", "obj_id", "ddl"), KEY, ["created", "obj_id"])
    return latest.select(*KEY, F.col("created").alias(f"{prefix}_created"), F.col("ddl").alias(f"{prefix}_ddl"))


def diff_inventories(inv: DataFrame, envs: Environments = Environments()) -> DataFrame:
    """Per object key: NEW, DIFFERENT, SAME or TARGET_ONLY, numbered in release order.

    Definitions are SAME when they match ignoring case after the target database name
    is renamed to the source's; a NULL definition is always DIFFERENT. Target-only
    objects are listed, never dropped."""
    src, tgt = _side(inv, envs.source_env, "src"), _side(inv, envs.target_env, "tgt")
    j = keyed_outer(src, tgt, KEY)
    same = F.upper(F.replace(F.col("tgt_ddl"), F.lit(envs.target_db), F.lit(envs.source_db))) == F.upper("src_ddl")
    status = (F.when(F.col("_r").isNull(), "NEW").when(F.col("_l").isNull(), "TARGET_ONLY")
              .when(F.coalesce(same, F.lit(False)), "SAME").otherwise("DIFFERENT"))
    out = j.select(*KEY, status.alias("obj_status"), "src_ddl", "tgt_ddl",
                   F.col("_l").isNotNull().cast("int").alias("is_src"),
                   F.col("_r").isNotNull().cast("int").alias("is_tgt"),
                   F.coalesce("src_created", "tgt_created").alias("_created"))
    out = out.withColumn("is_to_transport", F.col("obj_status").isin("NEW", "DIFFERENT").cast("int"))
    type_rank = F.coalesce(*[F.when(F.col("obj_type") == t, F.lit(i)) for i, t in enumerate(TYPE_ORDER)],
                           F.lit(len(TYPE_ORDER)))
    ordered = with_ids(out.withColumn("_rank", type_rank),
                       [F.col("is_to_transport").desc(), "_rank", "_created", "obj_name",
                        F.col("arg_types").asc_nulls_first()], id_col="id")
    return ordered.select(F.col("id").cast("int"), *KEY, "obj_status", "is_to_transport", "is_src", "is_tgt",
                          "src_ddl", "tgt_ddl")


def release_plan(diff: DataFrame, envs: Environments = Environments()) -> DataFrame:
    """Definitions to deploy, in order, rewritten for the target: the source database
    name becomes the target's, and the first occurrence of the object's name not
    preceded by ``.`` is qualified with the target database and schema. Changed tables
    present on both sides are flagged for backup. Nothing is executed."""
    rows = diff.filter(F.col("is_to_transport") == 1)
    swapped = F.replace(F.col("src_ddl"), F.lit(envs.source_db), F.lit(envs.target_db))
    pattern = F.concat(F.lit(r"(?<!\.)\Q"), F.col("obj_name"), F.lit(r"\E"))
    pos = F.regexp_instr(swapped, pattern)
    prefix = f"{envs.target_db}.{envs.target_schema}."
    qualified = F.when(pos > 0, F.concat(F.substring(swapped, F.lit(1), pos - 1), F.lit(prefix),
                                         F.expr("substring(_swapped, _pos)"))).otherwise(swapped)
    rows = rows.withColumn("_swapped", swapped).withColumn("_pos", pos)
    backup = ((F.col("obj_type") == "TABLE") & (F.col("obj_status") == "DIFFERENT")).cast("int")
    return rows.select("id", *KEY, qualified.alias("transport_ddl"), backup.alias("needs_backup"))


def write_for_review(diff: DataFrame, path: str) -> str:
    """Write the diff table for review before any release step."""
    diff.orderBy("id").write.mode("errorifexists").parquet(path)
    return path


def backup_targets(plan: DataFrame, read_target, root: str, prefix: str = "BKP_") -> list[str]:
    """Copy each table flagged for backup into a prefixed snapshot under ``root`` before
    release. ``read_target(name)`` returns the target table as a DataFrame. Only the
    (short) list of flagged names comes to the driver; the copies run on the cluster."""
    from ledgerkit.sources.tables import snapshot

    names = [r.obj_name for r in plan.filter(F.col("needs_backup") == 1).select("obj_name").collect()]
    out = []
    for name in names:
        path = f"{root.rstrip('/')}/{prefix}{name}"
        snapshot(read_target(name), path)
        out.append(path)
    return out
