"""Defaults of the bundled jobs.

Jobs that look back in time (run lookback, 365-day timeline window) or stamp
rows (``ingested_at``) take a ``now`` argument. When a caller omits it, they
use ``DEFAULT_NOW``, the reporting instant of the tables this repository is
tested against, so results are repeatable. Scheduled production runs pass
the current time.
"""

from __future__ import annotations

from datetime import datetime, timezone

DEFAULT_NOW = datetime(2027, 1, 1, tzinfo=timezone.utc)

# Days of run history a sweep looks back over (1 to 59).
DEFAULT_LOOKBACK_DAYS = 59
# Attempts one sweep may capture per job.
DEFAULT_BUDGET = 100
# The task whose runs produce build artifacts.
BUILD_TASK_KEY = "dbt_build"
# Where build tasks stage their artifacts, and where archives are stored.
STAGING_ROOT = "/mnt/staging/transform-runs"
EVIDENCE_ROOT = "/mnt/evidence/transform-runs"
# Artifact schema versions the parser accepts.
MANIFEST_SCHEMA = "https://schemas.example.org/dbt/manifest/v12.json"
RUN_RESULTS_SCHEMA = "https://schemas.example.org/dbt/run-results/v6.json"
