"""What a Python worker keeps from one task to the next.

Spark uses workers again for later stages.  A worker keeps one large object
at a time, so the needs of a job's stages don't add up.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_kept: dict[Any, Any] = {}


def keep_one(key: Any, make: Callable[[], Any]) -> Any:
    """The object that ``make`` built for ``key``, here or in an earlier task; any other object is let go."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]
