"""Recoveries, incidents, the store's inventory and a restore, on hand-worked rows. All values are made up."""

from __future__ import annotations

import hashlib
from datetime import datetime, timezone

from pyspark.sql import functions as F

from helpers import key, rows, ts
from runwarden import schemas
from runwarden.operators import history, inventory
from runwarden.plans import artifacts, recovery
from runwarden.schemas import KEY
from runwarden.sources import tables

NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)
ROOT = "/mnt/evidence/transform-runs"


def table(spark, schema, *given: dict):
    return spark.createDataFrame([tuple(row.get(name) for name in schema.names) for row in given], schema)


def task(run_id, attempt, state, end=None):
    return {"task_key": "dbt_build", "run_id": run_id, "attempt_number": attempt, "result_state": state,
            "end_time": end and ts(f"2026-12-01T{end}")}


def run(run_id, *tasks, repairs=(), completed=True):
    return {"workspace_id": 10, "job_id": 20, "run_id": run_id, "completed": completed, "tasks": list(tasks),
            "repair_history": [{"task_run_ids": ids} for ids in repairs], "observed_at": ts("2026-12-02")}


def test_build_recoveries(spark):
    runs = table(
        spark, schemas.JOB_RUNS,
        run(1, task(11, 0, "SUCCESS", "01:00")),
        run(2, task(21, 0, "FAILED", "01:00"), task(22, 1, "SUCCESS", "01:00:02.5")),
        run(3, task(31, 0, "FAILED", "01:00"), task(32, 1, "SUCCESS"), repairs=[[31], [32]]),
        run(4, task(41, 0, "SUCCESS", "01:00"), task(42, 1, None, "02:00")),
        run(5, task(51, -1, "SUCCESS", "01:00")), run(6, task(61, 0, "SUCCESS"), completed=False))
    complete = {**key(22, job_run_id=2), "capture_status": "COMPLETE"}
    registry = table(spark, schemas.REGISTRY, complete, complete, {**key(21, job_run_id=2), "capture_status": "QUARANTINED"})
    found = history.build_recoveries(runs, registry, "dbt_build")
    assert rows(found.drop("workspace_id", "job_id")) == [
        (1, 1, "success", "success", "FIRST_TRY", 0.0, 0), (2, 2, "failed", "success", "RETRIED", 2.5, 1),
        (3, 2, "failed", "success", "REPAIRED", None, 0), (4, 2, "success", "unknown", "FAILED", 3600.0, 0)]


def test_node_incidents(spark):
    statuses = {1: "error", 2: "skipped", 3: "fail", 4: "success", 5: "warn", 6: "runtime error"}
    facts = [{**key(n), "invocation_id": f"i{n}", "generated_at": ts(f"2026-12-0{n}"), "total_nodes": 1, "unique_id": "model.a",
              "status": status, "capture_status": "COMPLETE", "archive_sha256": "d"} for n, status in statuses.items()]
    found = history.node_incidents(table(spark, schemas.REGISTRY, *facts), table(spark, schemas.INVOCATIONS, *facts),
                                   table(spark, schemas.NODE_RESULTS, *facts))
    day = [None, *(datetime(2026, 12, n) for n in range(1, 7))]
    assert rows(found, "unique_id", "incident", "failed_attempts", "started_at", "last_failed_at", "recovered_at") == [
        ("model.a", 1, 2, day[1], day[3], day[4]), ("model.a", 2, 1, day[6], day[6], None)]


def address(task_run_id, content, zone="raw"):
    labels = "/".join(f"{name}={value}" for name, value in key(task_run_id).items())
    return f"{ROOT}/{zone}/{labels}/sha256={hashlib.sha256(content).hexdigest()}/dbt-output.tar.gz"


def test_inventory_of_the_store(spark):
    paths = {name: address(n, name.encode()) for n, name in enumerate(["named", "replaced", "loose", "altered"], 1)}
    odd = {"zeros": paths["named"].replace("job_id=20", "job_id=020"), "line": paths["named"] + "\n", "none": "elsewhere"}
    store = spark.createDataFrame(
        [(path, None if name == "none" else b"x" if name == "altered" else name.encode(), NOW) for name, path in (paths | odd).items()],
        "archive_path string, content binary, stored_at timestamp")
    named = {**key(1), "archive_path": paths["named"]}
    registry = table(spark, schemas.REGISTRY, named, named, {**key(2), "archive_path": "newer"}, key(3))
    found = {row.archive_path: (row.task_run_id, row.zone, row.intact, row.registration)
             for row in inventory.evidence_inventory(store, registry, ROOT).collect()}
    assert found == {
        paths["named"]: (1, "raw", True, "REGISTERED"), paths["replaced"]: (2, "raw", True, "SUPERSEDED"),
        paths["loose"]: (3, "raw", True, "UNREGISTERED"), paths["altered"]: (4, "raw", False, "UNREGISTERED"),
        **{path: (None, None, False, "UNREGISTERED") for path in odd.values()}}


def test_restored_tables_agree_with_the_lost_ones(spark, small_root, tmp_path):
    store, runs = tables.archive_store(spark, small_root), tables.job_runs(spark, small_root)
    got = recovery.restore(store, runs, str(tmp_path / "restored"), NOW)
    intact = inventory.addressed(store, ROOT).filter("intact").select(*KEY).distinct()
    assert got.outcomes.count() == got.registry.count() == intact.count() > 0
    assert got.registry.columns == schemas.REGISTRY.names
    complete = got.outcomes.filter("capture_status = 'COMPLETE'")
    assert complete.filter("invocation_id IS NULL OR capture_error_code IS NOT NULL").isEmpty()
    assert got.nodes.count() == complete.agg(F.sum("total_nodes")).first()[0]
    lost = tables.registry(spark, small_root).select(*KEY, "archive_path", "invocation_id").filter("invocation_id IS NOT NULL")
    both = lost.join(complete.withColumnRenamed("invocation_id", "restored_id"), [*KEY, "archive_path"])
    assert both.count() > 0 and both.filter("invocation_id <> restored_id").isEmpty()


def test_ingested_facts_can_be_read_back(spark, small_root, tmp_path):
    got = artifacts.ingest(artifacts.staged_pairs(spark, small_root), str(tmp_path / "facts"), NOW)
    flattened = got.outcomes.filter("outcome = 'FLATTENED'")
    stored = spark.read.parquet(str(tmp_path / "facts" / "invocation_facts"))
    assert stored.count() == flattened.count() > 0
    assert got.nodes.count() == flattened.agg(F.sum("total_nodes")).first()[0]
    assert flattened.filter("node_rows <> total_nodes").isEmpty()
