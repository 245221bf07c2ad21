"""What a Python worker process keeps from one task to the next."""

from __future__ import annotations

from collections.abc import Callable, Hashable
from typing import Any

_held: dict[Hashable, Any] = {}


def reused(key: Hashable, make: Callable[[], Any]) -> Any:
    """The result of ``make``, kept for later tasks that ask for the same ``key``.

    Spark hands one process to the tasks of many jobs, so only the last
    result stays: what an earlier job needed makes room for it.
    """
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]
