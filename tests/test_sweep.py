"""Properties of the whole collector sweep and its streaming form."""

from __future__ import annotations

import pytest

from runwarden.operators import facts
from runwarden.plans import sweep
from runwarden.session import new_output_dir
from runwarden.sources import tables
from runwarden.streaming import capture as capture_stream


@pytest.fixture(scope="module")
def first(spark, small_root):
    return sweep.run_sweep(sweep.inputs_from_root(spark, small_root),
                           new_output_dir(spark, "sweep"))


def test_second_sweep_changes_nothing(spark, small_root, first):
    again = sweep.SweepInputs(
        job_runs=tables.job_runs(spark, small_root),
        staged_files=tables.staged_files(spark, small_root), registry=first.registry,
        invocations=first.invocations, nodes=first.nodes, store_parts=first.store_parts,
        cleanup_reports=tables.cleanup_results(spark, small_root))
    second = sweep.run_sweep(again, new_output_dir(spark, "sweep"))
    for a, b in [(first.registry, second.registry), (first.invocations, second.invocations),
                 (first.nodes, second.nodes)]:
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    summary = second.summary.collect()[0]
    assert summary.captured == 0 and summary.attempted == summary.gaps_recorded == 0

    s1 = first.summary.collect()[0]
    assert s1.attempted == s1.gaps_recorded + first.outcomes.filter("kind != 'gap'").count()
    assert s1.discovered >= s1.terminal_skipped
    # every selected attempt has one outcome; statuses sum to the attempts written
    assert first.outcomes.count() == first.backlog.filter("selected").count()
    # no planted secret reaches a fact table after a sweep
    for name, df in [("capture_registry", first.registry), ("invocation_facts",
                                                             first.invocations),
                     ("node_result_facts", first.nodes)]:
        assert facts.sentinel_hits(df, name, "canary-secret-").count() == 0
    # nothing captured is left needing repair
    repair = facts.facts_needing_repair(first.registry, first.invocations, first.nodes)
    captured = first.outcomes.filter("capture_status = 'COMPLETE'").select(*facts.KEY)
    assert repair.join(captured, facts.KEY, "left_semi").count() == 0


def test_views_show_the_new_tables(spark, small_root):
    result = sweep.run_sweep(sweep.inputs_from_root(spark, small_root), new_output_dir(spark, "sweep"))
    captured = result.outcomes.filter("capture_status = 'COMPLETE'").select(*facts.KEY)
    assert captured.count() > 0
    assert captured.join(spark.table("run_health"), facts.KEY, "left_anti").count() == 0
    assert spark.table("job_health").columns and spark.table("node_health").count() > 0
    # staging seen by this sweep isn't recorded as deleted by an older report
    deleted = result.registry.join(captured, facts.KEY, "left_semi").filter("staging_deleted_at < captured_at")
    assert deleted.count() == 0


def test_stream_equals_batch_sweep(spark, small_root, first):
    summaries = capture_stream.capture_stream(spark, small_root).collect()
    batch = first.summary.collect()[0]
    assert len(summaries) == 1
    streamed = summaries[0]
    for counter in sweep.COUNTERS:
        assert streamed[counter] == batch[counter], counter


def test_stream_restart_resumes_without_duplicates(spark, small_root):
    base = new_output_dir(spark, "capture_stream")
    first_run = capture_stream.capture_stream(spark, small_root, base_dir=base).collect()
    registry_before = spark.read.parquet(f"{base}/state/batch=0/capture_registry")
    rows_before = registry_before.count()
    again = capture_stream.capture_stream(spark, small_root, base_dir=base).collect()
    assert len(again) == len(first_run) == 1
    after = spark.read.parquet(f"{base}/state/batch=0/capture_registry")
    assert after.count() == rows_before
    assert after.exceptAll(registry_before).count() == 0
