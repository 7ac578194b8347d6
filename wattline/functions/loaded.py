"""Things that a Python worker loads once and keeps for all its tasks."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

_LOADED: dict[str, Any] = {}


def loaded_once(key: str, load: Callable[[], Any]) -> Any:
    """What ``load()`` returned when this process first asked for ``key``; a new key takes the place of the last one."""
    if key not in _LOADED:
        _LOADED.clear()
        _LOADED[key] = load()
    return _LOADED[key]
