"""Objects that a Python worker keeps from task to task.

Spark unpickles a task's functions anew, and their module's variables with them.
A module registered in the worker process outlives that.
"""

from __future__ import annotations

import sys
import types


def worker_cache() -> dict:
    """A dictionary that lasts as long as this process."""
    return sys.modules.setdefault("_shoplens_worker_cache", types.ModuleType("_shoplens_worker_cache")).__dict__
