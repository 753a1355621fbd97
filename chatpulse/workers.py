"""State that Python workers keep between tasks."""

from __future__ import annotations

import sys
import types
from typing import Any


def worker_cache(name: str) -> dict[str, Any]:
    """A dictionary that lives as long as the Python worker process.

    Code is shipped to executors by value, so each task sees fresh module globals. What
    must outlive a task is kept beside the interpreter's modules instead, which also works
    where this package is not installed.
    """
    holder = sys.modules.setdefault("_chatpulse_worker_cache", types.ModuleType("_chatpulse_worker_cache"))
    return vars(holder).setdefault(name, {})
