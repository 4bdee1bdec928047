"""Discovery on hand-built run history and staging listings.

Run ids, paths and commands below are made up for the tests.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import rows, ts
from runwarden import schemas
from runwarden.operators import discovery, facts
from runwarden.schemas import KEY

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
ROOT = "/mnt/staging/transform-runs"
CMD = (f"dbt build --target-path {ROOT}/workspace_id=10/job_id=20/job_run_id={{{{job.run_id}}}}"
       "/repair_count={{job.repair_count}}/task_run_id={{task.run_id}}"
       "/execution_count={{task.execution_count}}/target")


def task(run_id, attempt, result="SUCCESS", code=None, commands=(CMD,), key="dbt_build"):
    return (key, run_id, attempt, result, code, list(commands) if commands is not None else None,
            None, None)


def runs(spark, data):
    return spark.createDataFrame(data, schemas.JOB_RUNS)


def run(run_id, tasks, history=None, completed=True, start="2026-12-20T00:00:00",
        observed="2026-12-20T05:00:00", job_id=20):
    return (run_id, 10, job_id, ts(start), None, completed, tasks,
            None if history is None else [{"task_run_ids": h} for h in history], ts(observed))


def test_completed_tasks_latest_snapshot_and_lookback(spark):
    df = runs(spark, [
        run(500, [task(11, None)], observed="2026-12-20T01:00:00"),
        run(500, [task(11, 0), task(12, -1), task(None, 0), task(13, 0, key="ingest")],
            observed="2026-12-20T02:00:00"),
        run(500, [task(99, 0)], completed=False, observed="2026-12-20T03:00:00"),
        run(501, [task(21, 0)], start="2026-10-01T00:00:00"),
    ])
    got = rows(discovery.completed_tasks(df, NOW, 59), "task_run_id", "attempt_number",
               "error_code")
    assert got == [(11, 0, None), (12, -1, "RUN_IDENTIFIER_INVALID")]


def test_result_state_normalization(spark):
    df = spark.createDataFrame(
        [(" Success\t", None), (None, "RUN_EXECUTION_ERROR"), (None, "timed_out"),
         (None, "CANCELLED"), ("", "SUCCESS"), ("bad\x01state", None), (None, None),
         ("x" * 129, None), ("\x1cFAILED\n", None)],
        "result_state string, termination_code string")
    got = [r[0] for r in df.select(discovery.task_result_state(
        F.col("result_state"), F.col("termination_code"))).collect()]
    assert got == ["success", "failed", "timedout", "canceled", "unknown", "unknown", "unknown",
                   "unknown", "failed"]


def test_is_instrumented_needs_one_command(spark):
    head, path = CMD.split(" --target-path ")
    df = spark.createDataFrame([([CMD],), ([head + " --target-path", path],), (None,),
                                ([],)], "commands array<string>")
    got = [r[0] for r in df.select(discovery.is_instrumented(F.col("commands"), ROOT)).collect()]
    assert got == [True, False, False, False]


def test_repair_counts_from_history(spark):
    df = runs(spark, [run(500, [task(30, 0, "FAILED"), task(31, 1, "FAILED"),
                                task(32, 2)], history=[[30], [32]])])
    listed = discovery.listed_runs(df, NOW, 59)
    tasks = discovery.tasks_of(listed)
    got = rows(discovery.assign_repair(tasks, listed), "task_run_id", "repair_count",
               "execution_count")
    assert got == [(30, 0, 1), (31, 0, 2), (32, 1, 3)]


def listing(spark, paths, files=()):
    data = [(p, True, 0, ts("2026-12-20T00:00:00"), None) for p in paths]
    data += [(p, False, len(c), ts("2026-12-20T00:00:00"), c) for p, c in files]
    return spark.createDataFrame(data, schemas.STAGED_FILES)


def leaf(task_run_id, repair="0", execution="1", job_run="500"):
    return (f"{ROOT}/workspace_id=10/job_id=20/job_run_id={job_run}/repair_count={repair}"
            f"/task_run_id={task_run_id}/execution_count={execution}")


def test_staged_attempts_parsing(spark):
    paths = [leaf(11), leaf(12, repair="1"), leaf(12, repair="01"), leaf(0),
             leaf(13, execution="99999999999"), f"{ROOT}/workspace_id=abc", leaf(14) + "/target",
             leaf(15).replace("task_run_id", "Task_run_id")]
    got = rows(discovery.staged_attempts(listing(spark, paths), ROOT), "task_run_id",
               "repair_count", "error_code")
    assert got == [(0, 0, "RUN_IDENTIFIER_INVALID"), (11, 0, None),
                   (12, 1, "DUPLICATE_ATTEMPT_STAGING"), (12, 1, "DUPLICATE_ATTEMPT_STAGING"),
                   (13, 0, "RUN_IDENTIFIER_INVALID")]


def test_staged_artifacts_codes(spark):
    files = [(leaf(11) + "/target/manifest.json", b"{}"),
             (leaf(11) + "/target/run_results.json", b""),
             (leaf(12) + "/target/manifest.json", b"{}"),
             (leaf(14) + "/target/other.json", b"{}")]
    staged = listing(spark, [leaf(11), leaf(12), leaf(13), leaf(14)], files)
    out = discovery.staged_artifacts(staged, discovery.staged_attempts(staged, ROOT))
    got = {r.task_run_id: (r.manifest, r.run_results, r.error_code) for r in out.collect()}
    assert got[11] == (bytearray(b"{}"), bytearray(b""), None)
    assert got[12] == (bytearray(b"{}"), None, None)
    assert got[13] == (None, None, "STAGED_ARTIFACT_NOT_PRODUCED")
    assert got[14] == (None, None, "STAGED_ARTIFACT_NOT_PRODUCED")


def registry_row(task_run_id, status, captured="2026-12-21T00:00:00", sha="a" * 64,
                 invocation=None, cleanup="PENDING", execution=1):
    values = dict(workspace_id=10, job_id=20, job_run_id=500, repair_count=0,
                  task_run_id=task_run_id, execution_count=execution, task_key="dbt_build",
                  upstream_result_state="success", capture_status=status,
                  captured_at=ts(captured), staging_cleanup_status=cleanup,
                  staging_cleanup_updated_at=ts(captured), archive_sha256=sha,
                  invocation_id=invocation, parser_version="1.0.0")
    return tuple(values.get(f.name) for f in schemas.REGISTRY.fields)


def empty(spark, schema):
    return spark.createDataFrame([], schema)


def test_gaps_and_correlation(spark):
    job = runs(spark, [run(500, [task(11, 0), task(12, 0), task(13, 0), task(14, 0),
                                 task(15, 0, commands=None)], history=[[11, 12, 13, 14, 15]])])
    staged = listing(spark, [leaf(11), leaf(77), f"{ROOT}/workspace_id=10/job_id=20"
                                                 "/job_run_id=500/repair_count=0/task_run_id=13"])
    registry = spark.createDataFrame([registry_row(14, "NOT_PRODUCED", sha=None)],
                                     schemas.REGISTRY)
    state = facts.capture_state(registry, empty(spark, schemas.INVOCATIONS),
                                empty(spark, schemas.NODE_RESULTS))
    listed = discovery.listed_runs(job, NOW, 59)
    tasks = discovery.tasks_of(listed)
    attempts = discovery.staged_attempts(staged, ROOT)
    gaps = discovery.evidence_gaps(tasks, discovery.assign_repair(tasks, listed), attempts,
                                   state, ROOT)
    assert rows(gaps, "task_run_id", "execution_count") == [(12, 1), (13, 1)]
    correlated = rows(discovery.correlate_staging(attempts, listed, tasks), "task_run_id",
                      "upstream_result_state", "error_code")
    assert correlated == [(11, "success", None), (77, "unknown", "STAGING_TASK_RUN_UNCORRELATED")]


def test_backlog_order_and_budget(spark):
    registry = spark.createDataFrame([
        registry_row(11, "RETRYABLE_ERROR", captured="2026-12-20T02:00:00", sha=None),
        registry_row(12, "UPLOAD_FAILED", captured="2026-12-20T01:00:00", sha=None),
    ], schemas.REGISTRY)
    state = facts.capture_state(registry, empty(spark, schemas.INVOCATIONS),
                                empty(spark, schemas.NODE_RESULTS))
    correlated = spark.createDataFrame(
        [(10, 20, 500, 0, t, 1, "dbt_build", "success", ts("2026-12-20T00:00:00"), None)
         for t in (11, 12, 13)],
        "workspace_id long, job_id long, job_run_id long, repair_count int, task_run_id long, "
        "execution_count int, task_key string, upstream_result_state string, "
        "run_start_time timestamp, error_code string")
    incomplete = discovery.incomplete_attempts(correlated, registry, state)
    gaps = spark.createDataFrame([], "workspace_id long, job_id long, job_run_id long, "
                                     "repair_count int, task_run_id long, execution_count int, "
                                     "run_start_time timestamp")
    ranked = discovery.rank_backlog(gaps, incomplete, budget=2)
    assert rows(ranked, "task_run_id", "kind", "backlog_rank", "selected") == [
        (11, "retry", 3, False), (12, "retry", 2, True), (13, "unseen", 1, True)]


def test_backlog_ranks_are_dense_at_any_size(spark):
    n = 100_000
    base = spark.range(n).select(
        F.lit(1).cast("long").alias("workspace_id"), F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 2).cast("long").alias("job_id"),
        F.col("id").alias("job_run_id"), F.lit(0).alias("repair_count"), (F.col("id") * 7919 % n).alias("task_run_id"),
        F.lit(1).alias("execution_count"),
        F.timestamp_seconds(F.lit(1_760_000_000) + F.col("id") * 104_729 % 5_000_000).alias("run_start_time"),
        F.when(F.col("id") % 5 < 2, "retry").otherwise("unseen").alias("kind"),
        F.timestamp_seconds(F.lit(1_770_000_000) + F.col("id") * 1_299_709 % 700_000).alias("last_captured_at"))
    gaps = base.filter("job_run_id % 11 = 0").drop("kind", "last_captured_at")
    ranked = discovery.rank_backlog(gaps, base.filter("job_run_id % 11 > 0"), budget=100).toPandas()
    full = ranked.merge(base.drop("kind").toPandas(), on=KEY)
    full["stage"] = full["kind"].map({"gap": 0, "unseen": 1, "retry": 2})
    full["time"] = full["last_captured_at"].where(full["kind"] == "retry", full["run_start_time"])
    full["tie"] = full["task_run_id"].where(full["kind"] == "unseen", 0)
    assert len(full) == n
    for _, job in full.groupby("job_id"):
        ordered = job.sort_values(["stage", "time", "tie", *KEY])
        assert ordered["backlog_rank"].tolist() == list(range(1, len(job) + 1))
        assert job["selected"].sum() == 100


def test_cleanup_candidates_only_terminal_pending(spark):
    registry = spark.createDataFrame([
        registry_row(1, "NOT_PRODUCED", sha=None), registry_row(2, "QUARANTINED"),
        registry_row(3, "QUARANTINED", sha=None), registry_row(4, "RETRYABLE_ERROR", sha=None),
        registry_row(5, "NOT_PRODUCED", sha=None, cleanup="pending"),
        registry_row(6, "NOT_PRODUCED", sha=None, cleanup="DELETED"),
    ], schemas.REGISTRY)
    state = facts.capture_state(registry, empty(spark, schemas.INVOCATIONS),
                                empty(spark, schemas.NODE_RESULTS))
    assert [r.task_run_id for r in discovery.cleanup_candidates(state).collect()] == [1, 2]
    assert KEY[0] in state.columns
