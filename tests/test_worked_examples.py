"""Timelines, health, audits, reports and capture outcomes on rows whose results were worked out by hand.

All ids, times and digests are made up.
"""

from __future__ import annotations

from datetime import datetime, timezone

import pytest

from helpers import key, rows
from runwarden import schemas
from runwarden.operators import  facts, models, reports, timelines
from runwarden.schemas import KEY

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
DIGEST = "ab" * 32


def at(day: int, hour: int = 0, minute: int = 0, second: float = 0) -> datetime:
    whole = int(second)
    return datetime(2026, 12, day, hour, minute, whole, int((second - whole) * 1e6), tzinfo=timezone.utc)


def table(spark, schema, *given: dict):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)


def naive(value: datetime) -> datetime:
    return value.replace(tzinfo=None)


@pytest.fixture(scope="module")
def job_slices(spark):
    run = {"workspace_id": "10", "job_id": "20", "trigger_type": "CRON", "run_type": "JOB"}
    return timelines.job_timeline_slices(table(
        spark, schemas.JOB_TIMELINE,
        # Two slices with a pause of an hour between them, then one without a result.
        {**run, "run_id": "500", "period_start_time": at(1, 1), "period_end_time": at(1, 2)},
        {**run, "run_id": "500", "period_start_time": at(1, 3, 0, 0.9), "period_end_time": at(1, 3, 0, 2.1), "result_state": "FAILED", "termination_code": "X"},
        {**run, "run_id": "500", "period_start_time": at(1, 3, 0, 5), "period_end_time": at(1, 3, 0, 6)},
        {**run, "run_id": "501", "period_start_time": at(2), "period_end_time": at(2, 1)},  # still running
        {**run, "run_id": "x1", "period_start_time": at(2), "period_end_time": at(2, 1)},
        {**run, "run_id": "502", "period_start_time": at(1).replace(year=2025), "period_end_time": at(2)},  # over 365 days old
    ), NOW)


@pytest.fixture(scope="module")
def task_slices(spark):
    task = {"workspace_id": "10", "job_id": "20", "job_run_id": "500", "task_key": "dbt_build"}
    return timelines.task_timeline_slices(table(
        spark, schemas.TASK_TIMELINE,
        {**task, "run_id": "7", "period_start_time": at(1, 1), "period_end_time": at(1, 1, 30), "result_state": "FAILED"},
        {**task, "run_id": "7", "period_start_time": at(1, 1, 20), "period_end_time": at(1, 1, 40), "result_state": "SUCCESS", "termination_type": "OK"},
        {**task, "run_id": "8", "period_start_time": at(1, 2), "period_end_time": at(1, 2, 1), "result_state": "SUCCESS"},
        {**task, "run_id": "9", "task_key": "other", "period_start_time": at(1, 2), "period_end_time": at(1, 3)},
    ), NOW)


def test_job_runs_from_their_slices(job_slices):
    assert sorted(row.run_id for row in job_slices.collect()) == [500, 500, 500, 501]
    (last,) = timelines.latest_terminal_job_slice(job_slices).collect()
    assert (last.run_id, last.result_state, last.period_end_time) == (500, "FAILED", naive(at(1, 3, 0, 2.1)))
    got = {row.run_id: row for row in timelines.job_run_health(job_slices).collect()}
    assert (got[500].started_at, got[500].ended_at) == (naive(at(1, 1)), naive(at(1, 3, 0, 6)))
    assert got[500].active_seconds == 3600 + 2 + 1  # seconds are cut before they are subtracted
    assert (got[500].result_state, got[500].termination_code, got[500].trigger_type) == ("FAILED", "X", "CRON")
    assert (got[501].active_seconds, got[501].result_state, got[501].trigger_type) == (3600, None, None)


def test_task_runs_from_their_slices(task_slices):
    got = {row.task_run_id: row for row in timelines.task_run_health(task_slices).collect()}
    assert sorted(got) == [7, 8]
    assert got[7].active_seconds == 50 * 60  # the overlap counts twice
    assert (got[7].result_state, got[7].termination_type) == ("SUCCESS", "OK")
    assert {row.task_run_id: row.result_state for row in timelines.latest_terminal_task_slice(task_slices).collect()} == {7: "SUCCESS", 8: "SUCCESS"}


@pytest.fixture(scope="module")
def registry(spark):
    row = {"task_key": "dbt_build", "upstream_result_state": "success", "staging_cleanup_status": "DELETED",
           "staging_cleanup_updated_at": NOW, "parser_version": "1.0.0", "archive_path": "p", "archive_sha256": DIGEST, "file_count": 2}
    return table(
        spark, schemas.REGISTRY,
        {**row, **key(7), "capture_status": "COMPLETE", "captured_at": at(3), "invocation_id": "a"},
        {**row, **key(8), "capture_status": "QUARANTINED", "capture_error_code": "BAD", "captured_at": at(5), "upstream_result_state": "failed"},
        {**row, **key(9), "capture_status": "COMPLETE", "captured_at": at(4), "invocation_id": "b", "staging_cleanup_status": "PENDING"},
        {**row, **key(9), "capture_status": "COMPLETE", "captured_at": at(4), "invocation_id": "b", "staging_cleanup_status": "PENDING"})


@pytest.fixture(scope="module")
def invocations(spark):
    row = {"invocation_status": "failed", "elapsed_seconds": 2.5, "total_nodes": 3, "success_nodes": 1, "warning_nodes": 1,
           "failed_nodes": 1, "skipped_nodes": 0}
    return table(spark, schemas.INVOCATIONS, {**row, **key(7), "invocation_id": "a", "generated_at": at(1)},
                 {**row, **key(9), "invocation_id": "b", "generated_at": at(2), "invocation_status": "success"})


@pytest.fixture(scope="module")
def nodes(spark):
    row = {**key(7), "invocation_id": "a", "execution_seconds": 1.0, "ingested_at": at(3)}
    return table(spark, schemas.NODE_RESULTS,
                 {**row, "unique_id": "s", "resource_type": "seed", "node_name": "s", "status": "success", "rows_affected": 100},
                 {**row, "unique_id": "m", "resource_type": "model", "node_name": "m", "status": "warn"},
                 {**row, "unique_id": "t", "resource_type": "test", "node_name": "t", "status": "fail", "failures": 4},
                 {**row, **key(9), "invocation_id": "b", "unique_id": "m", "resource_type": "model", "node_name": "m", "status": "error"})


def test_job_health_matches_evidence_to_the_exact_task_run(job_slices, task_slices, registry, invocations):
    runs = timelines.job_run_health(job_slices)
    health = timelines.job_health(runs, timelines.task_run_health(task_slices),
                                  facts.run_health(registry.filter("task_run_id = 7"), invocations))
    got = {(row.job_run_id, row.native_task_run_id): row for row in health.collect()}
    assert {place: row.evidence_status for place, row in got.items()} == {(500, 7): "COMPLETE", (500, 8): "MISSING", (501, None): "PENDING"}
    assert (got[500, 7].dbt_elapsed_seconds, got[500, 7].failed_nodes, got[500, 8].task_run_id) == (2.5, 1, None)
    assert [row.job_run_id for row in timelines.job_health_report(health, 1).collect()] == [501]
    assert rows(timelines.evidence_coverage(health), "evidence_status", "task_runs") == [("COMPLETE", 1), ("MISSING", 1), ("PENDING", 1)]


def test_reports_in_their_order(registry, invocations, nodes):
    health = facts.run_health(registry, invocations)
    assert [row.task_run_id for row in reports.recent_runs(health, 3).collect()] == [8, 9, 9]
    assert [row.task_run_id for row in reports.latest_invocations(health).collect()] == [9, 9, 7, 8]
    assert [row.task_run_id for row in reports.latest_invocations(health, 1).collect()] == [9]
    assert [row.task_run_id for row in reports.captures_needing_action(health).collect()] == [8, 9, 9]
    failed = [(row.task_run_id, row.evidence_captured) for row in reports.failed_attempt_evidence(health).collect()]
    assert failed == [(8, False), (7, True)]
    visible = facts.node_health(registry, invocations, nodes)  # attempt 9 lacks two of its three nodes
    assert [row.unique_id for row in reports.problem_nodes(visible).collect()] == ["m", "t"]
    assert rows(facts.attempt_shape(visible), "task_run_id", "seeds", "models", "tests", "seed_rows_affected") == [(7, 1, 1, 1, 100)]


def test_audits(registry, invocations, nodes):
    audit = facts.idempotency_audit(registry, invocations, nodes)
    assert rows(audit, "task_run_id", "registry_rows", "invocation_rows", "node_rows", "distinct_node_ids", "passed") == [
        (7, 1, 1, 3, 3, True), (9, 2, 1, 1, 1, False)]
    assert rows(facts.acceptance_check(registry), "task_run_id", "accepted") == [(7, True), (8, False), (9, False), (9, False)]
    assert [(row.capture_status, row.capture_error_code, row.staging_cleanup_status, row.attempts)
            for row in facts.error_breakdown(registry).collect()] == [
        ("COMPLETE", None, "PENDING", 2), ("COMPLETE", None, "DELETED", 1), ("QUARANTINED", "BAD", "DELETED", 1)]


def test_comparison_keeps_the_order_of_phases(spark, registry, invocations, nodes):
    phases = table(spark, schemas.COMPARISON_PHASES, {"phase_order": 2, "phase": "after", **key(7)}, {"phase_order": 1, "phase": "before", **key(77)})
    compared = reports.compare_attempts(phases, facts.run_health(registry, invocations)).collect()
    assert [(row.phase, row.match_status, row.failed_nodes) for row in compared] == [("before", "MISSING", None), ("after", "FOUND", 1)]
    by_node = reports.compare_nodes(phases, facts.node_health(registry, invocations, nodes)).collect()
    assert [(row.phase, row.node_name, row.failures) for row in by_node] == [("before", None, None), ("after", "m", None), ("after", "s", None), ("after", "t", 4)]


def test_station_report_is_ordered(spark):
    summary = spark.createDataFrame([("B", 2, 1.5, 0.5, 1, 9), ("A", 1, 3.0, None, 0, 9), (None, 1, 0.0, 0.0, 0, 9)],
                                    "station_id string, observation_days long, average_mean_temp_c double, total_precipitation_mm double, wet_days long, more int")
    assert [tuple(row) for row in models.station_report(summary).collect()] == [(None, 1, 0.0, 0.0, 0), ("A", 1, 3.0, None, 0), ("B", 2, 1.5, 0.5, 1)]
