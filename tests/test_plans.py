"""Physical-plan checks: filters reach the scan, Python runs only where it must."""

from __future__ import annotations

from runwarden.plans import health, models


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_window_is_pushed_to_the_scan(spark, root):
    text = plan_text(health.job_timeline_slices(spark, root))
    assert "PushedFilters: [IsNotNull(period_start_time), GreaterThanOrEqual(period_start_time" \
        in text


def test_task_key_and_window_are_pushed_to_the_scan(spark, root):
    text = plan_text(health.task_timeline_slices(spark, root))
    assert "EqualTo(task_key,dbt_build)" in text


def test_scans_read_only_needed_columns(spark, root):
    text = plan_text(health.unresolved_count(spark, root))
    schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "capture_status" in schema and "archive_path" not in schema
