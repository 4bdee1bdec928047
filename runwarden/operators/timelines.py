"""Run and task health from time slices, and the job health view.

A run has one or more slices (pauses leave gaps). A run's span, active time
and final result come from one aggregation per run: the latest terminal
slice is picked inside that same aggregation, so the slices are shuffled
once, and partial aggregation keeps a large run or job cheap.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runwarden.functions.ordering import asc, desc, first_by, first_by_column
from runwarden.functions.text import numeric_id
from runwarden.operators.facts import NODE_COUNTS

TIMELINE_DAYS = 365


def _cutoff(now: datetime, days: int = TIMELINE_DAYS) -> datetime:
    return now - timedelta(days=days)


def job_timeline_slices(timeline: DataFrame, now: datetime, workspace_id: int | None = None,
                        job_id: int | None = None) -> DataFrame:
    """Job-run slices started within 365 days of ``now`` whose ids are plain integers.

    The time filter reaches the Parquet scan; ids that are not an optional
    minus sign and ASCII digits within bigint range drop the row.
    """
    df = timeline.filter(F.col("period_start_time") >= F.lit(_cutoff(now)))
    ids = {c: numeric_id(F.col(c)) for c in ["workspace_id", "job_id", "run_id"]}
    df = df.select(*[ids[c].alias(c) for c in ids], "period_start_time", "period_end_time",
                   "result_state", "termination_code", "trigger_type", "run_type")
    df = df.filter(F.col("workspace_id").isNotNull() & F.col("job_id").isNotNull()
                   & F.col("run_id").isNotNull())
    if workspace_id is not None:
        df = df.filter(F.col("workspace_id") == workspace_id)
    if job_id is not None:
        df = df.filter(F.col("job_id") == job_id)
    return df


def task_timeline_slices(timeline: DataFrame, now: datetime, task_key: str = "dbt_build",
                         workspace_id: int | None = None, job_id: int | None = None) -> DataFrame:
    """Slices of ``task_key`` task runs within 365 days whose ids are plain integers."""
    df = timeline.filter((F.col("task_key") == task_key)
                         & (F.col("period_start_time") >= F.lit(_cutoff(now))))
    ids = {"workspace_id": "workspace_id", "job_id": "job_id", "job_run_id": "job_run_id",
           "task_run_id": "run_id"}
    df = df.select(*[numeric_id(F.col(src)).alias(dst) for dst, src in ids.items()], "task_key",
                   "period_start_time", "period_end_time", "result_state", "termination_code",
                   "termination_type")
    for c in ids:
        df = df.filter(F.col(c).isNotNull())
    if workspace_id is not None:
        df = df.filter(F.col("workspace_id") == workspace_id)
    if job_id is not None:
        df = df.filter(F.col("job_id") == job_id)
    return df


JOB_RESULT = ["result_state", "termination_code", "trigger_type", "run_type"]
TASK_RESULT = ["result_state", "termination_code", "termination_type"]
JOB_RUN = ["workspace_id", "job_id", "run_id"]
TASK_RUN = ["workspace_id", "job_id", "job_run_id", "task_run_id"]


def _terminal_order(result_cols: list[str]) -> list:
    return [desc("period_end_time"), desc("period_start_time"),
            *[asc(c, nulls="last") for c in result_cols]]


def latest_terminal_job_slice(slices: DataFrame) -> DataFrame:
    """Per job run, the slice with a result and the latest end (ties broken totally)."""
    return first_by(slices, JOB_RUN, _terminal_order(JOB_RESULT),
                    ["period_end_time", *JOB_RESULT], where=F.col("result_state").isNotNull())


def latest_terminal_task_slice(slices: DataFrame) -> DataFrame:
    """Per task run, the slice with a result and the latest end (ties broken totally)."""
    return first_by(slices, TASK_RUN, _terminal_order(TASK_RESULT),
                    ["period_end_time", *TASK_RESULT], where=F.col("result_state").isNotNull())


def _active_seconds():
    # Whole epoch seconds of each end, so pauses are left out and overlaps count twice.
    return F.sum(F.unix_seconds("period_end_time") - F.unix_seconds("period_start_time")) \
        .cast("bigint").alias("active_seconds")


def job_run_health(slices: DataFrame) -> DataFrame:
    """One row per job run: span, active seconds and the final result (null while running)."""
    final = first_by_column(slices, _terminal_order(JOB_RESULT), JOB_RESULT,
                            where=F.col("result_state").isNotNull())
    agg = slices.groupBy(*JOB_RUN).agg(
        F.min("period_start_time").alias("started_at"),
        F.max("period_end_time").alias("ended_at"),
        _active_seconds(), final.alias("_final"))
    return agg.select(*JOB_RUN, "started_at", "ended_at", "active_seconds",
                      *[F.col("_final")[c].alias(c) for c in JOB_RESULT])


def task_run_health(slices: DataFrame) -> DataFrame:
    """One row per build task run: span, active seconds and the final result."""
    final = first_by_column(slices, _terminal_order(TASK_RESULT), TASK_RESULT,
                            where=F.col("result_state").isNotNull())
    groups = [*TASK_RUN, "task_key"]
    agg = slices.groupBy(*groups).agg(
        F.min("period_start_time").alias("started_at"),
        F.max("period_end_time").alias("ended_at"),
        _active_seconds(), final.alias("_final"))
    return agg.select(*groups, "started_at", "ended_at", "active_seconds",
                      *[F.col("_final")[c].alias(c) for c in TASK_RESULT])


JOB_HEALTH_COLUMNS = [
    "workspace_id", "job_id", "job_run_id", "started_at", "ended_at", "active_seconds",
    "result_state", "termination_code", "trigger_type", "run_type", "native_task_run_id",
    "task_result_state", "task_termination_code", "task_termination_type", "repair_count",
    "task_run_id", "execution_count", "capture_status", "capture_error_code",
    "staging_cleanup_status", "staging_cleanup_error_code", "invocation_id", "invocation_status",
    "dbt_elapsed_seconds", *NODE_COUNTS, "evidence_status",
]


def job_health(job_runs: DataFrame, task_runs: DataFrame, run_health: DataFrame) -> DataFrame:
    """Job runs, their build task runs, and the evidence of that exact task run.

    One row per job run, task run and matching attempt; unmatched sides are
    null. ``evidence_status`` is the capture status when evidence matched,
    else MISSING once the job run has a result, else PENDING.
    """
    l = job_runs.alias("l")
    t = task_runs.alias("t")
    d = run_health.alias("d")
    joined = l.join(t, (F.col("l.workspace_id") == F.col("t.workspace_id"))
                    & (F.col("l.job_id") == F.col("t.job_id"))
                    & (F.col("l.run_id") == F.col("t.job_run_id")), "left")
    joined = joined.join(d, (F.col("d.workspace_id") == F.col("l.workspace_id"))
                         & (F.col("d.job_id") == F.col("l.job_id"))
                         & (F.col("d.job_run_id") == F.col("l.run_id"))
                         & (F.col("d.task_run_id") == F.col("t.task_run_id")), "left")
    evidence = (F.when(F.col("d.task_run_id").isNotNull(), F.col("d.capture_status"))
                .when(F.col("l.result_state").isNotNull(), F.lit("MISSING"))
                .otherwise(F.lit("PENDING")))
    return joined.select(
        F.col("l.workspace_id").alias("workspace_id"), F.col("l.job_id").alias("job_id"),
        F.col("l.run_id").alias("job_run_id"), F.col("l.started_at").alias("started_at"),
        F.col("l.ended_at").alias("ended_at"), F.col("l.active_seconds").alias("active_seconds"),
        *[F.col(f"l.{c}").alias(c) for c in JOB_RESULT],
        F.col("t.task_run_id").alias("native_task_run_id"),
        F.col("t.result_state").alias("task_result_state"),
        F.col("t.termination_code").alias("task_termination_code"),
        F.col("t.termination_type").alias("task_termination_type"),
        F.col("d.repair_count").alias("repair_count"), F.col("d.task_run_id").alias("task_run_id"),
        F.col("d.execution_count").alias("execution_count"),
        *[F.col(f"d.{c}").alias(c) for c in ["capture_status", "capture_error_code",
                                            "staging_cleanup_status",
                                            "staging_cleanup_error_code", "invocation_id",
                                            "invocation_status"]],
        F.col("d.elapsed_seconds").alias("dbt_elapsed_seconds"),
        *[F.col(f"d.{c}").alias(c) for c in NODE_COUNTS],
        evidence.alias("evidence_status"),
    )


def job_health_report(job_health_df: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most recently ended job health rows."""
    return job_health_df.orderBy(
        F.col("ended_at").desc_nulls_last(),
        *[F.col(c).asc_nulls_first() for c in ["workspace_id", "job_id", "job_run_id",
                                               "native_task_run_id", "task_run_id",
                                               "repair_count", "execution_count"]],
    ).limit(k)


def evidence_coverage(job_health_df: DataFrame) -> DataFrame:
    """Per job and evidence status, how many job health rows (task runs) there are."""
    return job_health_df.groupBy("workspace_id", "job_id", "evidence_status").agg(
        F.count(F.lit(1)).alias("task_runs"))
