"""What a worker process keeps from one task to the next.

Workers outlive the tasks of many steps. Each step may keep what is costly to build, but
only until another step needs room for its own.
"""

from __future__ import annotations

from typing import Any

_KEPT: dict[str, dict[Any, Any]] = {}


def kept_for(step: str) -> dict[Any, Any]:
    """The objects kept for ``step``; those of any other step are dropped."""
    if step not in _KEPT:
        _KEPT.clear()
        _KEPT[step] = {}
    return _KEPT[step]
