"""Backlog sizes per job and the detail of single attempts."""

from __future__ import annotations

from runwarden.plans import health
from runwarden.schemas import KEY


def test_attempt_detail_shows_the_newest_attempt_of_each_job(spark, root):
    detail = health.attempt_detail(spark, root).collect()
    newest: dict = {}
    for row in health.run_health(spark, root).collect():
        order = (row.captured_at, *[row[name] for name in KEY])
        newest[row.job_id, row.workspace_id] = max(newest.get((row.job_id, row.workspace_id), order), order)
    assert {tuple(row[name] for name in KEY) for row in detail} == {order[1:] for order in newest.values()}
    complete = [row for row in detail if row.nodes]
    assert complete and all(len(row.nodes) == row.total_nodes for row in complete)
    assert all(row.nodes == [] for row in detail if row.capture_status != "COMPLETE")
