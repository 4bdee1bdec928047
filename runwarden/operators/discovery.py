"""Discovery: which finished build attempts need capturing, as set operations.

Run history is a table of polled job-run snapshots; the staging area is a
listing table. Discovery joins the two instead of calling a job service and
walking folders one attempt at a time:

* ``completed_tasks``: build tasks of the latest completed snapshot of each run
  within the lookback, one row per task.
* ``staged_attempts`` / ``staged_artifacts``: attempt keys parsed from staging
  folder paths, and the bytes of each attempt's two artifact files.
* ``correlate_staging``: a staged attempt must belong to a build task or a
  repair of its run.
* ``evidence_gaps``: instrumented attempts that left no staging and have no
  terminal record.
* ``incomplete_attempts`` and ``rank_backlog``: what is left to capture, and
  what fits in one sweep's budget.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runwarden.functions.prefilter import possible_matches
from runwarden.functions.ranking import number_within
from runwarden.functions.text import enum_text
from runwarden.schemas import KEY, RUN, TASK_RUN

MAX_STAGED_BYTES = 100 * 1024 * 1024


class RuntimeParameterError(ValueError):
    """A job parameter is out of its allowed range (RUNTIME_PARAMETER_INVALID)."""

    code = "RUNTIME_PARAMETER_INVALID"

    def __init__(self, message: str) -> None:
        super().__init__(f"{self.code}: {message}")


def check_lookback(lookback_days: int) -> None:
    if isinstance(lookback_days, bool) or not isinstance(lookback_days, int) \
            or not 1 <= lookback_days <= 59:
        raise RuntimeParameterError("lookback_days must be an integer from 1 to 59")


def check_budget(budget: int | None) -> None:
    if budget is None:
        return
    if isinstance(budget, bool) or not isinstance(budget, int) or budget < 1:
        raise RuntimeParameterError("budget must be a positive integer")


def latest_snapshots(job_runs: DataFrame, completed_only: bool = True) -> DataFrame:
    """The latest snapshot of each (workspace_id, job_id, run_id).

    Ordered by ``observed_at``; on equal times a completed snapshot wins.
    Written as a ``max_by`` aggregate, so repeated snapshots of a run are
    reduced on the map side.
    """
    runs = job_runs.filter(F.col("completed")) if completed_only else job_runs
    cols = [c for c in job_runs.columns]
    order = F.struct(F.col("observed_at"), F.coalesce(F.col("completed"), F.lit(False)))
    picked = runs.groupBy("workspace_id", "job_id", "run_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), order).alias("_s"))
    return picked.select(*[F.col("_s")[c].alias(c) for c in cols])


def listed_runs(job_runs: DataFrame, now: datetime, lookback_days: int) -> DataFrame:
    """Latest completed snapshot of each run started within the lookback."""
    check_lookback(lookback_days)
    cutoff = now - timedelta(days=lookback_days)
    return latest_snapshots(job_runs).filter(F.col("start_time") >= F.lit(cutoff))


def runs_past_lookback(job_runs: DataFrame, now: datetime, lookback_days: int) -> DataFrame:
    """Latest completed snapshot of each run started before the lookback."""
    check_lookback(lookback_days)
    return latest_snapshots(job_runs).filter(F.col("start_time") < F.lit(now - timedelta(days=lookback_days)))


def completed_tasks(job_runs: DataFrame, now: datetime, lookback_days: int = 59,
                    task_key: str = "dbt_build") -> DataFrame:
    """Build-task runs of completed job runs within the lookback, one row per task.

    ``attempt_number`` null becomes 0; a negative one sets ``error_code``
    RUN_IDENTIFIER_INVALID. Result state, termination code and commands are raw.
    """
    return tasks_of(listed_runs(job_runs, now, lookback_days), task_key)


def tasks_of(runs: DataFrame, task_key: str | None = "dbt_build", more: Sequence[str] = ()) -> DataFrame:
    """The ``task_key`` tasks of ``runs`` (one snapshot per run), one row per task.

    None takes tasks of any key. ``more`` names further fields of the tasks to return.
    """
    tasks = runs.select(
        F.col("workspace_id"), F.col("job_id"), F.col("run_id").alias("job_run_id"),
        F.col("start_time").alias("run_start_time"), F.explode("tasks").alias("t"))
    tasks = tasks.filter(F.col("t.run_id").isNotNull())
    if task_key is not None:
        tasks = tasks.filter(F.col("t.task_key") == task_key)
    attempt = F.coalesce(F.col("t.attempt_number"), F.lit(0))
    return tasks.select(
        "workspace_id", "job_id", "job_run_id", "run_start_time",
        F.col("t.run_id").alias("task_run_id"), F.col("t.task_key").alias("task_key"),
        attempt.alias("attempt_number"), F.col("t.result_state").alias("result_state"),
        F.col("t.termination_code").alias("termination_code"),
        F.col("t.commands").alias("commands"),
        F.when(attempt < 0, F.lit("RUN_IDENTIFIER_INVALID")).alias("error_code"),
        *[F.col(f"t.{name}").alias(name) for name in more],
    )


def task_result_state(result_state: Column, termination_code: Column) -> Column:
    """One lowercase result state from the task's result, else its termination code."""
    code = enum_text(termination_code)
    mapped = (F.when(code == "run_execution_error", F.lit("failed"))
              .when(code == "timed_out", F.lit("timedout"))
              .when(code == "cancelled", F.lit("canceled"))
              .otherwise(code))
    return F.when(result_state.isNotNull(), enum_text(result_state)).otherwise(mapped)


KEY_LABELS = [f"{k}=" for k in KEY]


def is_instrumented(commands: Column, staging_root: str) -> Column:
    """True when one command names ``--target-path``, the staging root, all six labels and /target."""
    parts = ["--target-path", staging_root.rstrip("/") + "/", *KEY_LABELS, "/target"]

    def single(command: Column) -> Column:
        test = F.lit(True)
        for part in parts:
            test = test & command.contains(part)
        return test

    return F.coalesce(F.exists(commands, single), F.lit(False))


def assign_repair(tasks: DataFrame, runs: DataFrame) -> DataFrame:
    """Repair and execution counts of each build task with a valid attempt number.

    Anchors are (history position p, attempt number a) for each repair-history
    position holding a build task of the run. A task's repair count is the
    greatest p among anchors with a <= its attempt number, else 0. This is an
    as-of join: anchors and tasks are merged into one stream per run, ordered
    by attempt number with anchors first, and a running maximum carries p
    forward, so no pairs of tasks and anchors are formed.
    """
    history = runs.select(
        "workspace_id", "job_id", F.col("run_id").alias("job_run_id"),
        F.posexplode("repair_history").alias("p", "entry"))
    positions = history.select(*RUN, "p", F.explode("entry.task_run_ids").alias("task_run_id"))
    anchors = (positions.join(tasks.select(*TASK_RUN, "attempt_number"), TASK_RUN, "inner")
               .select(*RUN, F.col("attempt_number").alias("a"), "p")
               .groupBy(*RUN, "a").agg(F.max("p").alias("p")))
    events = (anchors.select(*RUN, "a", F.lit(0).alias("kind"), "p",
                             F.lit(None).cast("bigint").alias("task_run_id"))
              .unionByName(tasks.filter(F.col("error_code").isNull()).select(
                  *RUN, F.col("attempt_number").alias("a"), F.lit(1).alias("kind"),
                  F.lit(None).cast("int").alias("p"), "task_run_id")))
    running = Window.partitionBy(*RUN).orderBy("a", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (events.withColumn("repair_count", F.coalesce(F.max("p").over(running), F.lit(0)))
            .filter(F.col("kind") == 1)
            .select(*RUN, "task_run_id", F.col("repair_count").cast("int"),
                    (F.col("a") + 1).cast("int").alias("execution_count")))


def _leaf_pattern(staging_root: str) -> str:
    labels = "/".join(f"{k}=([0-9]+)" for k in KEY)
    return "\\A" + re.escape(staging_root.rstrip("/")) + "/" + labels + "\\z"


def staged_attempts(files: DataFrame, staging_root: str) -> DataFrame:
    """Attempt keys parsed from staging folder paths, with id and duplicate checks."""
    pattern = _leaf_pattern(staging_root)
    leaves = files.filter(F.col("is_dir") & F.col("path").rlike(pattern))
    types = {"repair_count": "int", "execution_count": "int"}
    values = [F.regexp_extract("path", pattern, i + 1).try_cast(types.get(k, "bigint")).alias(k)
              for i, k in enumerate(KEY)]
    parsed = leaves.select("path", *values)
    bad_ids = F.lit(False)
    for k in KEY:
        bad_ids = bad_ids | F.col(k).isNull()
    for k in ["workspace_id", "job_id", "job_run_id", "task_run_id"]:
        bad_ids = bad_ids | (F.col(k) < 1)
    # Leaves per key, counted with a partial aggregate and joined back, so a key
    # staged very many times is split by adaptive skew handling, not sent to one task.
    per_key = parsed.filter(~bad_ids).groupBy(*KEY).agg(F.count(F.lit(1)).alias("_leaves"))
    return parsed.join(per_key, KEY, "left").select(
        "path", *KEY,
        F.when(bad_ids, F.lit("RUN_IDENTIFIER_INVALID"))
        .when(F.col("_leaves") > 1, F.lit("DUPLICATE_ATTEMPT_STAGING")).alias("error_code"))


def staged_artifacts(files: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per valid staged attempt, the bytes of its manifest and run results files.

    Files are chosen by path and length first. Their bytes are read afterwards, and those
    of other attempts leave the scan no further. Either file may be absent (null bytes). Over 100 MiB for a
    file or the pair gives STAGED_ARTIFACT_SIZE_INVALID; neither file gives
    STAGED_ARTIFACT_NOT_PRODUCED.
    """
    suffix = "\\A(.*)/target/(manifest\\.json|run_results\\.json)\\z"
    leaves = attempts.filter(F.col("error_code").isNull()).select(F.col("path").alias("leaf"), *KEY)
    listed = files.filter(~F.col("is_dir") & F.col("path").rlike(suffix)).select(
        F.regexp_extract("path", suffix, 1).alias("leaf"), "path", "length")
    listed = possible_matches(listed, leaves, ["leaf"])
    is_manifest = F.col("path").endswith("manifest.json")
    found = leaves.join(listed, "leaf", "left").groupBy("leaf", *KEY).agg(
        *[F.max(F.when(chosen, F.col(column))).alias(f"{name}_{column}")
          for name, chosen in [("manifest", is_manifest), ("run_results", ~is_manifest)]
          for column in ["path", "length"]])
    ml, rl = F.coalesce("manifest_length", F.lit(0)), F.coalesce("run_results_length", F.lit(0))
    oversize = (ml > MAX_STAGED_BYTES) | (rl > MAX_STAGED_BYTES) | (ml + rl > MAX_STAGED_BYTES)
    absent = F.col("manifest_path").isNull() & F.col("run_results_path").isNull()
    judged = found.withColumn("error_code", F.when(oversize, F.lit("STAGED_ARTIFACT_SIZE_INVALID"))
                              .when(absent, F.lit("STAGED_ARTIFACT_NOT_PRODUCED")))
    wanted = judged.filter(F.col("error_code").isNull()).select(
        "leaf", F.explode(F.array_compact(F.array("manifest_path", "run_results_path"))).alias("path"))
    contents = possible_matches(files.select("path", "content"), wanted, ["path"]).join(wanted, "path")
    pairs = contents.groupBy("leaf").agg(
        *[F.max(F.when(chosen, F.coalesce("content", F.unhex(F.lit(""))))).alias(name)
          for name, chosen in [("manifest", is_manifest), ("run_results", ~is_manifest)]])
    return judged.join(pairs, "leaf", "left").select(*KEY, "manifest", "run_results", "error_code")


def correlate_staging(attempts: DataFrame, runs: DataFrame, tasks: DataFrame) -> DataFrame:
    """Valid staged attempts of listed runs, checked against the run's build tasks and repairs.

    ``runs`` are the listed runs (latest completed snapshot within the
    lookback); ``tasks`` their build tasks. A leaf whose task run id is neither
    a build task nor in the repair history gets STAGING_TASK_RUN_UNCORRELATED.
    """
    listed = runs.select("workspace_id", "job_id", F.col("run_id").alias("job_run_id"),
                         F.col("start_time").alias("run_start_time"))
    repaired = runs.select("workspace_id", "job_id", F.col("run_id").alias("job_run_id"),
                           F.explode_outer("repair_history").alias("entry")) \
        .select(*RUN, F.explode("entry.task_run_ids").alias("task_run_id"))
    # Normalize in a projection (common subexpressions are shared there), then aggregate.
    states = tasks.select(*TASK_RUN, task_result_state(
        F.col("result_state"), F.col("termination_code")).alias("_state")) \
        .groupBy(*TASK_RUN).agg(F.min("_state").alias("_state"))
    allowed = (tasks.select(*TASK_RUN).unionByName(repaired.select(*TASK_RUN)).distinct()
               .withColumn("_allowed", F.lit(True)))
    leaves = attempts.filter(F.col("error_code").isNull()).select(*KEY)
    joined = (leaves.join(listed, RUN, "inner")
              .join(allowed, TASK_RUN, "left")
              .join(states, TASK_RUN, "left"))
    return joined.select(
        *KEY, F.lit("dbt_build").alias("task_key"),
        F.coalesce(F.col("_state"), F.lit("unknown")).alias("upstream_result_state"),
        "run_start_time",
        F.when(F.col("_allowed").isNull(), F.lit("STAGING_TASK_RUN_UNCORRELATED"))
        .alias("error_code"))


def evidence_gaps(tasks: DataFrame, repairs: DataFrame, attempts: DataFrame,
                  state: DataFrame, staging_root: str) -> DataFrame:
    """Instrumented, finished build attempts with no staging and no terminal record."""
    staged = attempts.filter(F.col("error_code").isNull()).select(*TASK_RUN).distinct()
    terminal = state.filter(F.col("is_terminal")).select(*TASK_RUN).distinct()
    candidates = tasks.filter(F.col("error_code").isNull()
                              & is_instrumented(F.col("commands"), staging_root))
    gaps = (candidates.join(staged, TASK_RUN, "left_anti")
            .join(terminal, TASK_RUN, "left_anti")
            .join(repairs, TASK_RUN, "inner"))
    return gaps.select(
        "workspace_id", "job_id", "job_run_id", "repair_count", "task_run_id", "execution_count",
        F.lit("dbt_build").alias("task_key"),
        task_result_state(F.col("result_state"), F.col("termination_code"))
        .alias("upstream_result_state"), "run_start_time")


def incomplete_attempts(correlated: DataFrame, registry: DataFrame,
                        state: DataFrame) -> DataFrame:
    """Correlated staged attempts without a terminal record: never seen, or retry."""
    terminal = state.filter(F.col("is_terminal")).select(*KEY).distinct()
    seen = registry.groupBy(*KEY).agg(F.max("captured_at").alias("last_captured_at"),
                                      F.lit(True).alias("_seen"))
    rows = (correlated.filter(F.col("error_code").isNull())
            .join(terminal, KEY, "left_anti").join(seen, KEY, "left"))
    return rows.select(
        *KEY, F.when(F.col("_seen").isNull(), "unseen").otherwise("retry").alias("kind"),
        "last_captured_at", "upstream_result_state", "run_start_time")


def rank_backlog(gaps: DataFrame, incomplete: DataFrame, budget: int | None = 100) -> DataFrame:
    """Rank each job's backlog and select what fits in the budget; the rest is deferred.

    Gaps come first by run start, then never-seen attempts by run start and
    task run id, then retries by their oldest capture. Ranking is numbered
    by hour with ``number_within``, so one large job still spreads over many tasks.
    """
    check_budget(budget)
    backlog = (gaps.select(*KEY, F.lit("gap").alias("kind"), "run_start_time",
                           F.lit(None).cast("timestamp").alias("last_captured_at"))
               .unionByName(incomplete.select(*KEY, "kind", "run_start_time",
                                              "last_captured_at")))
    kind_order = F.when(F.col("kind") == "gap", 0).when(F.col("kind") == "unseen", 1) \
        .otherwise(2)
    backlog = backlog.withColumn("_kind", kind_order).withColumn(
        "_t1", F.when(F.col("_kind") == 2, F.col("last_captured_at"))
        .otherwise(F.col("run_start_time"))).withColumn(
        "_t2", F.when(F.col("_kind") == 1, F.col("task_run_id")))
    order = [F.col("_kind").asc(), F.col("_t1").asc_nulls_first(),
             F.col("_t2").asc_nulls_first(), *[F.col(k).asc_nulls_first() for k in KEY]]
    hour = F.struct("_kind", F.date_trunc("hour", "_t1").alias("hour"))
    ranked = number_within(backlog, ["workspace_id", "job_id"], hour, order, "backlog_rank")
    selected = F.lit(True) if budget is None else F.col("backlog_rank") <= budget
    return ranked.select(*KEY, "kind", "backlog_rank", selected.alias("selected"))


def cleanup_candidates(state: DataFrame) -> DataFrame:
    """Terminal attempts whose staging may be deleted (cleanup PENDING), in key order."""
    return (state.filter(F.col("is_terminal") & (F.col("staging_cleanup_status") == "PENDING"))
            .select(*KEY, "capture_status", "staging_cleanup_error_code")
            .orderBy(*[F.col(k).asc_nulls_first() for k in KEY]))
