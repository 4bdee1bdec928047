"""Repeated fact keys, changes between attempts and rebuilt facts, on hand-worked rows."""

from __future__ import annotations

import re

import pytest

from helpers import key, rows, ts
from runwarden.operators import discovery, facts
from runwarden.operators.merges import NODE_KEY
from runwarden.plans import health, sweep
from runwarden.schemas import KEY

NODE = ("workspace_id long, job_id long, job_run_id long, repair_count int, task_run_id long, execution_count int, "
        "invocation_id string, unique_id string, resource_type string, node_name string, status string, "
        "execution_seconds double, rows_affected long")
INVOCATION = ("workspace_id long, job_id long, job_run_id long, repair_count int, task_run_id long, execution_count int, "
              "invocation_id string, generated_at timestamp")


def node(task, unique_id, status="success", kind="model", seconds=1.0, loaded=None, name="n"):
    return (*key(task).values(), f"i{task}", unique_id, kind, name, status, seconds, loaded)


def test_repeats_and_contradictions_are_told_apart(spark):
    df = spark.createDataFrame([
        node(1, "a"), node(1, "a"), node(1, "b"), node(1, "b", "error"), node(1, "b"), node(1, "c"),
        node(1, None), node(1, None)], NODE)
    found = facts.repeated_keys(df, NODE_KEY)
    assert rows(found, "unique_id", "rows", "distinct_rows") == [("a", 2, 1), ("b", 3, 2), (None, 2, 1)]


def test_changes_from_one_attempt_to_the_next(spark):
    nodes = spark.createDataFrame([
        node(1, "a"), node(1, "gone"), node(1, "s", kind="seed", loaded=5), node(1, "t", kind="seed"),
        # the second attempt by time has the smaller task run id of the two later ones
        node(3, "a", "error"), node(3, "s", kind="seed", loaded=6), node(3, "t", kind="seed", loaded=0), node(3, "new"),
        node(2, "a", "error", seconds=9.0), node(2, "a", "error"), node(2, "s", kind="seed", loaded=6),
        node(2, "t", kind="seed", loaded=0), node(2, "new")], NODE)
    times = spark.createDataFrame([(*key(task).values(), f"i{task}", ts(at)) for task, at in [
        (1, "2026-01-01"), (3, "2026-01-01T05:00"), (2, "2026-02-01"), (2, "2026-01-15")]], INVOCATION)
    changes = facts.project_changes(nodes, times)
    assert rows(changes, "invocation_id", "previous_invocation_id", "nodes_added", "nodes_removed", "status_changed",
                "seed_rows_changed") == [
        ("i1", None, None, None, None, None), ("i2", "i3", 0, 0, 0, 0), ("i3", "i1", 1, 1, 1, 2)]


def test_changes_are_found_in_more_tasks_when_there_are_more_nodes(spark, small_root, monkeypatch):
    expected = sorted(health.project_changes(spark, small_root).collect(), key=str)
    nodes = health.tables.node_results(spark, small_root).count()
    monkeypatch.setattr(facts, "ROWS_PER_PARTITION", nodes // 6)
    changes = health.project_changes(spark, small_root)
    plan = changes._jdf.queryExecution().executedPlan().toString()
    parts = [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", plan)]
    assert len(parts) >= 2 and set(parts) <= {7, 8}
    assert sorted(changes.collect(), key=str) == expected


def test_stored_facts_compared_with_rebuilt_ones(spark):
    rebuilt = spark.createDataFrame([node(1, u) for u in ["equal", "close", "missing", "twice", "slow", "renamed"]], NODE)
    stored = spark.createDataFrame([
        node(1, "equal"), node(1, "close", seconds=1.0000005), node(1, "twice"), node(1, "twice", "error"),
        node(1, "slow", seconds=1.1), node(1, "renamed", name="other"), node(1, "extra"), node(1, "extra")], NODE)
    assert rows(facts.node_fact_differences(rebuilt, stored), "unique_id", "difference") == [
        ("extra", "UNEXPECTED"), ("missing", "MISSING"), ("renamed", "DIFFERENT"), ("slow", "DIFFERENT"),
        ("twice", "REPEATED")]


def test_backfill_takes_only_what_regular_sweeps_leave(spark, small_root):
    old = sweep.evidence_backfill(spark, small_root)
    assert old.count() > 0
    assert old.join(sweep.sweep_outcomes(spark, small_root), KEY, "left_semi").count() == 0


@pytest.mark.parametrize("budget", [None, 0, True])
def test_draining_needs_a_positive_budget(spark, small_root, budget):
    with pytest.raises(discovery.RuntimeParameterError):
        sweep.backlog_drain(spark, small_root, budget=budget)
