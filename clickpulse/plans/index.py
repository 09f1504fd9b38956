"""Index of the named queries, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from clickpulse.plans import events, jobs, streams, telemetry

QueryFn = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, QueryFn]:
    """Every query that runs over a table folder, by name."""
    found: dict[str, QueryFn] = {}
    for module in (events, telemetry, streams, jobs):
        for name in getattr(module, "__all__", None) or dir(module):
            fn = getattr(module, name)
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p.name for p in params if p.default is inspect.Parameter.empty]
            if required == ["spark", "data_dir"]:
                found[name] = fn
    return dict(sorted(found.items()))
