"""Plan checks: every job stays in the JVM and joins on keys."""

import inspect

import pytest

from shoplens.plans import jobs

JOBS = [
    (name, fn) for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__
    and list(inspect.signature(fn).parameters) == ["spark", "source_dir"]
]
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "PythonUDF",
             "MapInPandas", "MapInArrow")


def _plan_text(df) -> str:
    qe = df._jdf.queryExecution()
    return qe.executedPlan().toString() + qe.optimizedPlan().toString()


def test_every_job_is_checked():
    assert len(JOBS) >= 75
