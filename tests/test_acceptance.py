"""Two sweeps in a row over the small tables."""

from __future__ import annotations

from datetime import datetime, timezone

from runwarden.plans import acceptance, sweep
from runwarden.schemas import KEY


def test_only_attempts_left_open_are_taken_up_again(spark, small_root, tmp_path):
    now = datetime(2027, 1, 1, tzinfo=timezone.utc)
    got = acceptance.accept(sweep.inputs_from_root(spark, small_root), str(tmp_path / "run"), now)
    expected = sweep.sweep_outcomes(spark, small_root, now).select(*KEY, "capture_status")
    assert got.attempts.count() == expected.count() > 0
    assert got.attempts.select(expected.columns).exceptAll(expected).isEmpty()
    final = "capture_status IN ('COMPLETE', 'QUARANTINED', 'NOT_PRODUCED')"
    assert got.attempts.filter(final).filter("retaken").isEmpty()
    complete = got.attempts.filter("capture_status = 'COMPLETE'")
    assert complete.count() > 0 and complete.filter("NOT passed").isEmpty()
    assert got.attempts.filter("passed IS NULL").isEmpty()
    assert got.failed() == (got.attempts.filter("retaken OR registry_rows <> 1").count() > 0)
