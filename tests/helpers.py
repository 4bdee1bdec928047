"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

import json
from datetime import datetime, timezone

from runwarden.schemas import KEY

UTC = timezone.utc


def key(task_run_id: int, execution_count: int = 1, repair_count: int = 0, job_run_id: int = 500,
        job_id: int = 20, workspace_id: int = 10) -> dict:
    return dict(zip(KEY, [workspace_id, job_id, job_run_id, repair_count, task_run_id,
                          execution_count]))


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def rows(df, *columns) -> list[tuple]:
    cols = columns or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)


def dumps(obj) -> bytes:
    return json.dumps(obj).encode()
