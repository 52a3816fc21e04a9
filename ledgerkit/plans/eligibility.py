"""Merit eligibility: who is eligible for each open review process at its cutoff, with
attributes and rating as of the data cutoff, kept in sync with the eligibility grid by
a scoped three-way merge followed by an update-only hidden-flag merge."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.periods import ntz
from ledgerkit.functions.text import optional_eq
from ledgerkit.operators.joins import checked_broadcast
from ledgerkit.operators.merge import merge_changes, update_from
from ledgerkit.operators.temporal import latest_per_key, point_in_time, valid_at

GRID_KEY = ["process_id", "employee_code"]
ATTRIBUTES = ["company_code", "country_code", "job_code", "nb_months"]


@dataclass(frozen=True)
class SyncOptions:
    """Run parameters: optional scope and process filters (None or -1 means all) and the
    time stamped on changed rows."""
    scope: int | None = None
    process: int | None = None
    stamp: dt.datetime = dt.datetime(2026, 1, 1)


def open_processes(processes: DataFrame, opts: SyncOptions) -> DataFrame:
    return processes.filter(~F.col("is_archived") & optional_eq("scope_id", opts.scope)
                            & optional_eq("process_id", opts.process))


def process_companies(processes: DataFrame) -> DataFrame:
    """One row per process and company of its scope."""
    return processes.select("*", F.explode("company_codes").alias("company_code")).drop("company_codes")


def history_as_of(keys: DataFrame, history: DataFrame, at: str) -> DataFrame:
    """For each ``(process_id, employee_code, <at>)`` row, the employee's history row valid
    at ``at`` (latest start, then highest id); rows without one are absent."""
    m = point_in_time(keys, history, ["employee_code"], at)
    cols = ["process_id", "employee_code", "start_date", "history_id", "status", *ATTRIBUTES, "annual_salary"]
    return latest_per_key(m.select(*cols), GRID_KEY, ["start_date", "history_id"])


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per employee and year, the rating with the latest time, then highest id (NULL
    ids last)."""
    return latest_per_key(ratings.select("employee_code", "year", "rated_at", "rating_id"),
                          ["employee_code", "year"], ["rated_at", "rating_id"])


def history_in_scope(processes: DataFrame, history: DataFrame) -> DataFrame:
    """History rows of each process's companies, with ``process_id``, ``scope_id``, ``year``
    and both cutoffs. The exploded process-company list is a size-checked broadcast, so the
    history is joined map-side even when one company holds most employees."""
    pc = checked_broadcast(process_companies(processes).select(
        "process_id", "scope_id", "year", "eligibility_cutoff", "data_cutoff", "company_code"))
    return history.join(pc, "company_code")


def employed_at(cutoff: str) -> F.Column:
    """The history row is valid on the day of ``cutoff``; false where a bound is null."""
    return F.coalesce(valid_at(F.col(cutoff), F.col("start_date"), F.col("end_date")), F.lit(False))


def not_terminated() -> F.Column:
    return F.col("termination_date").isNull() | (F.col("termination_date") >= F.col("eligibility_cutoff"))


def eligible_rows(processes: DataFrame, history: DataFrame, ratings: DataFrame,
                  opts: SyncOptions) -> DataFrame:
    """Eligible (process, employee) pairs with status, attributes, rating and salary.

    Eligible: a history row of a scope company valid at the eligibility cutoff, with a
    status and not terminated before the cutoff; it gives status and job. Company, country,
    months and salary come from a scope company's row valid at the data cutoff, whatever its
    status. Of several rows the latest start, then the highest id, wins. Both are picked by
    one aggregate, which combines before its shuffle."""
    rows = history_in_scope(open_processes(processes, opts), history)
    order = F.struct("start_date", "history_id")
    eligible = employed_at("eligibility_cutoff") & F.col("status").isNotNull() & not_terminated()
    picked = rows.groupBy(*GRID_KEY, "scope_id", "year").agg(
        F.max_by(F.struct("status", "job_code"), F.when(eligible, order)).alias("_e"),
        F.max_by(F.struct("company_code", "country_code", "nb_months", "annual_salary"),
                 F.when(employed_at("data_cutoff"), order)).alias("_a")).filter(F.col("_e").isNotNull())
    rating = latest_ratings(ratings).select("employee_code", "year", "rating_id")
    return picked.join(rating, ["employee_code", "year"], "left").select(
        *GRID_KEY, "scope_id", "_e.status", "_a.company_code",
        F.coalesce("_a.country_code", F.lit("")).alias("country_code"), "_e.job_code", "rating_id",
        F.coalesce("_a.nb_months", F.lit(12)).alias("nb_months"), "_a.annual_salary")


def exclusions(grid: DataFrame, processes: DataFrame, history: DataFrame,
               opts: SyncOptions = SyncOptions()) -> DataFrame:
    """Who is left out of each open process, and the first reason that applies.

    Candidates have a history row in the process's companies or a row in the grid. Reasons:
    ``NOT_IN_SCOPE`` (no history in these companies), ``NOT_EMPLOYED`` (none valid at the
    eligibility cutoff), ``NO_STATUS`` (no valid row has a status), ``TERMINATED`` (all of those
    ended before the cutoff). Rows with ``in_grid`` are those that :func:`sync_grid` deletes."""
    procs = open_processes(processes, opts)
    employed = employed_at("eligibility_cutoff")
    rated = employed & F.col("status").isNotNull()
    no = F.lit(False)
    found = history_in_scope(procs, history).select(
        *GRID_KEY, F.lit(True).alias("in_scope"), employed.alias("employed"), rated.alias("rated"),
        (rated & not_terminated()).alias("eligible"), no.alias("in_grid"))
    listed = grid.join(checked_broadcast(procs.select("process_id")), "process_id", "left_semi").select(
        *GRID_KEY, *[no.alias(c) for c in ("in_scope", "employed", "rated", "eligible")], F.lit(True).alias("in_grid"))
    flags = found.unionByName(listed).groupBy(*GRID_KEY).agg(
        *[F.bool_or(c).alias(c) for c in found.columns if c not in GRID_KEY])
    reason = (F.when(~F.col("in_scope"), "NOT_IN_SCOPE").when(~F.col("employed"), "NOT_EMPLOYED")
              .when(~F.col("rated"), "NO_STATUS").otherwise("TERMINATED"))
    return flags.filter(~F.col("eligible")).select(*GRID_KEY, reason.alias("reason"), "in_grid")


def hidden_flag(status: str = "status") -> F.Column:
    return F.when(F.col(status) == 0, F.lit(1)).cast("int")


def sync_changes(grid: DataFrame, processes: DataFrame, history: DataFrame, ratings: DataFrame,
                 opts: SyncOptions, eligible: DataFrame | None = None) -> DataFrame:
    """The first merge as rows of the new grid plus ``_action`` and ``_open`` (the row
    belongs to a process in the run's scope). Grid rows outside the scope keep
    ``_action`` NONE. ``eligible`` may pass in already computed :func:`eligible_rows`."""
    procs = checked_broadcast(open_processes(processes, opts).select(
        "process_id", F.lit(True).alias("_open")))
    g = grid.join(procs, "process_id", "left").withColumn("_open", F.coalesce("_open", F.lit(False)))
    if eligible is None:
        eligible = eligible_rows(processes, history, ratings, opts)
    src = eligible.drop("annual_salary")
    stamp = ntz(opts.stamp)
    upd = {c: F.col(f"src.{c}") for c in ["scope_id", "status", "company_code", "country_code", "job_code",
                                          "rating_id", "nb_months"]}
    upd["updated_at"] = stamp
    ins = {c: F.col(f"src.{c}") for c in src.columns}
    ins.update({"hidden_flag_frozen": F.lit(0), "hidden_flag": F.lit(None), "updated_at": stamp,
                "_open": F.lit(True)})
    in_scope = merge_changes(g.filter("_open"), src, GRID_KEY, update=upd, insert=ins, delete_missing=True)
    out_scope = g.filter(~F.col("_open")).withColumn("_action", F.lit("NONE"))
    return in_scope.unionByName(out_scope)


def apply_hidden_flags(synced: DataFrame) -> DataFrame:
    """Second merge (update only): hidden flag 1 for status 0, else NULL, on rows of the
    run's processes; frozen rows keep their flag."""
    keep = F.col("hidden_flag_frozen") == 1
    return synced.withColumn("hidden_flag", F.when(
        F.col("_open"), F.when(keep, F.col("hidden_flag")).otherwise(hidden_flag())).otherwise(F.col("hidden_flag")))


def sync_grid(grid: DataFrame, processes: DataFrame, history: DataFrame, ratings: DataFrame,
              opts: SyncOptions = SyncOptions(), eligible: DataFrame | None = None) -> DataFrame:
    """The eligibility grid after both merges. Running it again on its own output leaves
    the grid unchanged."""
    changes = sync_changes(grid, processes, history, ratings, opts, eligible)
    kept = changes.filter(F.col("_action") != "DELETE")
    return apply_hidden_flags(kept).select(*grid.columns)


def sync_action_counts(grid: DataFrame, processes: DataFrame, history: DataFrame, ratings: DataFrame,
                       opts: SyncOptions = SyncOptions()) -> DataFrame:
    """Rows inserted, updated and deleted per merge of one run (not cumulative)."""
    changes = sync_changes(grid, processes, history, ratings, opts)
    a = F.col("_action")
    counts = changes.agg(
        F.count_if(a == "INSERT").alias("s_ins"), F.count_if(a == "UPDATE").alias("s_upd"),
        F.count_if(a == "DELETE").alias("s_del"), F.count_if((a != "DELETE") & F.col("_open")).alias("h_upd"))
    rows = [("sync", "INSERT", "s_ins"), ("sync", "UPDATE", "s_upd"), ("sync", "DELETE", "s_del"),
            ("hidden_flag", "INSERT", None), ("hidden_flag", "UPDATE", "h_upd"), ("hidden_flag", "DELETE", None)]
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("merge_name"), F.lit(act).alias("action"),
                 (F.col(c) if c else F.lit(0)).cast("long").alias("rows")) for m, act, c in rows])).alias("r")
    ).select("r.*")


def refresh_status(grid: DataFrame, processes: DataFrame, history: DataFrame,
                   stamp: dt.datetime) -> DataFrame:
    """Update-only merge: each grid row whose employee has a history row valid at the
    process's eligibility cutoff takes its status and a recomputed hidden flag (frozen
    flags kept) and the stamp; other rows are unchanged; nothing is inserted or deleted."""
    cut = checked_broadcast(processes.select("process_id", "eligibility_cutoff"))
    keys = grid.select(*GRID_KEY).distinct().join(cut, "process_id")
    found = history_as_of(keys, history, "eligibility_cutoff").select(
        *GRID_KEY, F.col("status").alias("_status"), F.lit(True).alias("_hit"))
    j = grid.join(found, GRID_KEY, "left")
    hit = F.col("_hit").isNotNull()
    flag = F.when(F.col("hidden_flag_frozen") == 1, F.col("hidden_flag")).otherwise(hidden_flag("_status"))
    return j.withColumns({
        "status": F.when(hit, F.col("_status")).otherwise(F.col("status")),
        "hidden_flag": F.when(hit, flag).otherwise(F.col("hidden_flag")),
        "updated_at": F.when(hit, ntz(stamp)).otherwise(F.col("updated_at")),
    }).select(*grid.columns)


def refresh_ratings(grid: DataFrame, processes: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each grid row takes the latest rating of its process year when one exists (even
    a NULL rating); rows without a rating row keep theirs."""
    years = checked_broadcast(processes.select("process_id", "year"))
    best = latest_ratings(ratings).select("employee_code", "year", F.col("rating_id").alias("_rating"))
    keyed = grid.select(*GRID_KEY).distinct().join(years, "process_id").join(best, ["employee_code", "year"])
    return update_from(grid, keyed.select(*GRID_KEY, "_rating"), GRID_KEY, {"rating_id": "_rating"})


def run_sync(grid_path: str, processes: DataFrame, history: DataFrame, ratings: DataFrame,
             log_path: str, opts: SyncOptions = SyncOptions()) -> DataFrame:
    """One sync run against the stored grid: compute the new grid and the merge counts,
    write the grid to a new location and swap it in (the previous grid is kept beside
    it), and append the counts, stamped with the run time, to the log at ``log_path``."""
    import datetime as _dt

    from ledgerkit.sources.tables import swap_in

    spark = processes.sparkSession
    grid = spark.read.parquet(grid_path)
    counts = sync_action_counts(grid, processes, history, ratings, opts) \
        .withColumn("run_at", ntz(_dt.datetime.now())).persist()
    counts.count()
    swap_in(sync_grid(grid, processes, history, ratings, opts), grid_path)
    counts.write.mode("append").parquet(log_path)
    return counts
