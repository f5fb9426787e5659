"""What a Python worker process keeps between its tasks."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_KEPT: dict[Hashable, Any] = {}


def worker_memo(key: Hashable, build: Callable[[], Any]) -> Any:
    """The object that this worker process built for ``key``, kept for later tasks.

    Workers outlive a job and memos of words are large, so one is kept at a time: a worker that
    goes on to another kind of work gives up the memo of the one before.
    """
    if key not in _KEPT:
        _KEPT.clear()
        _KEPT[key] = build()
    return _KEPT[key]
