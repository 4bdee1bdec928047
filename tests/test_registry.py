"""Registry state, merges, upserts and cleanup recording on hand-built rows."""

from __future__ import annotations

import itertools

import pytest

from helpers import ts
from runwarden import schemas
from runwarden.operators import facts, merges
from runwarden.schemas import CAPTURE_STATUSES, KEY


def reg(task_run_id, status, sha="a" * 64, invocation=None, cleanup="PENDING",
        captured="2026-12-21T00:00:00", execution=1, code=None, path=None):
    values = dict(workspace_id=10, job_id=20, job_run_id=500, repair_count=0,
                  task_run_id=task_run_id, execution_count=execution, task_key="dbt_build",
                  upstream_result_state="success", capture_status=status,
                  capture_error_code=code, captured_at=ts(captured),
                  staging_cleanup_status=cleanup, staging_cleanup_updated_at=ts(captured),
                  archive_sha256=sha, archive_path=path, invocation_id=invocation,
                  parser_version="1.0.0")
    return tuple(values.get(f.name) for f in schemas.REGISTRY.fields)


def inv(task_run_id, invocation, total):
    values = dict(workspace_id=10, job_id=20, job_run_id=500, repair_count=0,
                  task_run_id=task_run_id, execution_count=1, invocation_id=invocation,
                  total_nodes=total)
    return tuple(values.get(f.name) for f in schemas.INVOCATIONS.fields)


def node(task_run_id, invocation, unique_id, status="success", resource="model"):
    values = dict(workspace_id=10, job_id=20, job_run_id=500, repair_count=0,
                  task_run_id=task_run_id, execution_count=1, invocation_id=invocation,
                  unique_id=unique_id, status=status, resource_type=resource,
                  execution_seconds=1.0)
    return tuple(values.get(f.name) for f in schemas.NODE_RESULTS.fields)


def test_complete_facts_and_capture_state(spark):
    registry = spark.createDataFrame([
        reg(1, "COMPLETE", invocation="i1"), reg(2, "COMPLETE", invocation="i2"),
        reg(3, "COMPLETE", invocation="i3"), reg(4, "COMPLETE", invocation="i4", sha=None),
        reg(5, "QUARANTINED"), reg(6, "QUARANTINED", sha=None), reg(7, "NOT_PRODUCED", sha=None),
        reg(8, "RETRYABLE_ERROR"), reg(9, "COMPLETE", invocation=None),
    ], schemas.REGISTRY)
    invocations = spark.createDataFrame([inv(1, "i1", 2), inv(2, "i2", 2), inv(3, "i3", 0),
                                         inv(4, "i4", 0)], schemas.INVOCATIONS)
    nodes = spark.createDataFrame([node(1, "i1", "a"), node(1, "i1", "b"), node(2, "i2", "a")],
                                  schemas.NODE_RESULTS)
    complete = {r.task_run_id for r in facts.complete_facts(invocations, nodes).collect()}
    assert complete == {1, 3, 4}
    state = {r.task_run_id: r.is_terminal
             for r in facts.capture_state(registry, invocations, nodes).collect()}
    assert state == {1: True, 2: False, 3: True, 4: False, 5: True, 6: False, 7: True, 8: False,
                     9: False}
    health = facts.node_health(registry, invocations, nodes)
    assert sorted(r.unique_id for r in health.collect()) == ["a", "b"]
    repair = sorted((r.task_run_id, r.reason) for r in
                    facts.facts_needing_repair(registry, invocations, nodes).collect())
    assert repair == [(2, "NODE_COUNT_MISMATCH")]


def test_registry_violations_and_audits(spark):
    registry = spark.createDataFrame([
        reg(1, "COMPLETE", invocation="i1", cleanup="DELETED", path="p"),
        reg(1, "COMPLETE", invocation="i1", cleanup="pending"),
        reg(2, "NOT_PRODUCED", sha=None, cleanup="DELETING", code="STAGED_ARTIFACT_NOT_PRODUCED"),
    ], schemas.REGISTRY)
    got = sorted((r.task_run_id, r.error_code, r.rows)
                 for r in facts.registry_violations(registry).collect())
    assert got == [(1, "DUPLICATE_REGISTRY_KEY", 2), (1, "STAGING_CLEANUP_STATE_INVALID", 1),
                   (2, "STAGING_CLEANUP_STATE_INVALID", 1)]
    audit = {r.task_run_id: (r.rows, r.capture_status, r.capture_error_code)
             for r in facts.terminal_capture_audit(registry).collect()}
    assert audit == {1: (2, "COMPLETE", None), 2: (1, "NOT_PRODUCED",
                                                   "STAGED_ARTIFACT_NOT_PRODUCED")}
    assert facts.unresolved_count(registry).collect()[0].unresolved == 0


def test_merge_registry_every_status_pair(spark):
    statuses = CAPTURE_STATUSES
    target, source, expect = [], [], {}
    for n, (old, new) in enumerate(itertools.product(statuses, statuses)):
        for hashed_old, hashed_new in [(False, True), (True, True), (False, False)]:
            tid = n * 10 + hashed_old * 2 + hashed_new
            target.append(reg(tid, old, sha="o" * 64 if hashed_old else None, cleanup="DELETED"))
            source.append(reg(tid, new, sha="n" * 64 if hashed_new else None,
                              captured="2026-12-25T00:00:00"))
            replace = (not hashed_old and hashed_new) or old in ("RETRYABLE_ERROR",
                                                                 "UPLOAD_FAILED")
            expect[tid] = new if replace else old
    source.append(reg(9999, "COMPLETE"))
    expect[9999] = "COMPLETE"
    merged = merges.merge_registry(spark.createDataFrame(target, schemas.REGISTRY),
                                   spark.createDataFrame(source, schemas.REGISTRY)).collect()
    assert {r.task_run_id: r.capture_status for r in merged} == expect
    assert len(merged) == len(expect)
    replaced = [r for r in merged if r.captured_at == ts("2026-12-25T00:00:00")]
    assert all(r.staging_cleanup_status == "PENDING" for r in replaced)


def test_upsert_rejects_repeated_source_keys_and_keeps_target_repeats(spark):
    target = spark.createDataFrame([inv(1, "i1", 1), inv(1, "i1", 1), inv(2, "i2", 5)],
                                   schemas.INVOCATIONS)
    with pytest.raises(merges.DuplicateSourceKeyError):
        merges.upsert_invocations(target, spark.createDataFrame(
            [inv(3, "i3", 1), inv(3, "i3", 2)], schemas.INVOCATIONS))
    out = merges.upsert_invocations(target, spark.createDataFrame(
        [inv(1, "i1", 7), inv(4, "i4", 1)], schemas.INVOCATIONS)).collect()
    assert sorted((r.task_run_id, r.total_nodes) for r in out) == [(1, 7), (1, 7), (2, 5),
                                                                    (4, 1)]


def test_record_cleanup(spark):
    registry = spark.createDataFrame([
        reg(1, "COMPLETE", invocation="i1"), reg(2, "QUARANTINED"), reg(3, "RETRYABLE_ERROR"),
        reg(4, "NOT_PRODUCED", sha=None), reg(5, "NOT_PRODUCED", sha=None),
        reg(5, "NOT_PRODUCED", sha=None),
    ], schemas.REGISTRY)

    def report(task_run_id, deleted, code, at):
        values = dict(workspace_id=10, job_id=20, job_run_id=500, repair_count=0,
                      task_run_id=task_run_id, execution_count=1,
                      staging_deleted_at=None if deleted is None else ts(deleted),
                      cleanup_error_code=code, reported_at=ts(at))
        return tuple(values[f.name] for f in schemas.CLEANUP_RESULTS.fields)

    reports = spark.createDataFrame([
        report(1, "2026-12-22T00:00:00", None, "2026-12-22T01:00:00"),
        report(1, None, "STAGING_DELETE_FAILED", "2026-12-21T01:00:00"),
        report(2, None, "STAGING_DELETE_FAILED", "2026-12-22T01:00:00"),
        report(3, "2026-12-22T00:00:00", None, "2026-12-22T01:00:00"),
        report(4, "2026-12-22T00:00:00", "BOTH_SET", "2026-12-22T01:00:00"),
        report(4, None, "lower case", "2026-12-23T01:00:00"),
        report(5, "2026-12-22T00:00:00", None, "2026-12-22T01:00:00"),
    ], schemas.CLEANUP_RESULTS)
    out = merges.record_cleanup(registry, reports)
    assert out.columns == [f.name for f in schemas.REGISTRY.fields]
    got = sorted((r.task_run_id, r.staging_cleanup_status, r.staging_cleanup_error_code,
                  r.staging_deleted_at) for r in out.collect())
    deleted = ts("2026-12-22T00:00:00").replace(tzinfo=None)
    assert got == [(1, "DELETED", None, deleted), (2, "PENDING", "STAGING_DELETE_FAILED", None),
                   (3, "PENDING", None, None), (4, "PENDING", None, None),
                   (5, "DELETED", None, deleted), (5, "DELETED", None, deleted)]
    rejected = sorted((r.task_run_id, r.rejection)
                      for r in merges.rejected_cleanup_reports(reports).collect())
    assert rejected == [(4, "BOTH_OUTCOMES_SET"), (4, "CLEANUP_CODE_INVALID")]
    assert KEY[0] in out.columns


def test_fact_tables_read_with_fixed_schemas(spark, tmp_path):
    from runwarden.sources import tables

    root = str(tmp_path)
    assert tables.read_fact(spark, root, "invocation_facts").count() == 0
    registry = spark.createDataFrame([reg(1, "COMPLETE")], schemas.REGISTRY)
    registry.drop("archive_path").write.parquet(tables.table_path(root, "capture_registry"))
    read = tables.read_fact(spark, root, "capture_registry").collect()
    assert read[0].archive_path is None and read[0].capture_status == "COMPLETE"
    registry.drop("captured_at").write.parquet(tables.table_path(root, "node_result_facts"))
    with pytest.raises(ValueError):
        tables.read_fact(spark, root, "node_result_facts")
