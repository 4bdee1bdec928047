"""Versions of keyed tables, refreshed health tables, and a stream that stops between two batches."""

from __future__ import annotations

import pytest
from runwarden.plans import refresh, sweep
from runwarden.schemas import KEY
from runwarden.session import new_output_dir
from runwarden.sources import tables
from runwarden.streaming import capture as capture_stream


def same_rows(one, other) -> bool:
    other = other.select(one.columns)
    return one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0


@pytest.fixture(scope="module")
def swept(spark, small_root):
    return sweep.run_sweep(sweep.inputs_from_root(spark, small_root), new_output_dir(spark, "sweep"))


def test_refreshed_health_equals_a_full_rebuild(spark, small_root, swept):
    inputs, folder = sweep.inputs_from_root(spark, small_root), new_output_dir(spark, "health")
    stored = refresh.stored_views(inputs.registry, inputs.invocations, inputs.nodes, f"{folder}/0")
    changed = swept.outcomes.select(*KEY).unionByName(inputs.cleanup_reports.select(*KEY))
    current = swept.registry, swept.invocations, swept.nodes
    result = refresh.refresh(stored, changed, *current, f"{folder}/1")
    for name, view in refresh.VIEWS.items():
        assert same_rows(view(*current), result.tables[name].rows())
    assert result.changes.filter("view_name = 'run_health'").count() > 0
    assert refresh.refresh(result.tables, changed, *current, f"{folder}/2").changes.count() == 0
