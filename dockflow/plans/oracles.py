"""Reference SQL of the jobs, as DuckDB statements over the feed tables.

Each job module keeps the reference statement of a job beside its code,
as a top-level constant ``<JOB>_SQL``. The statements state what a job
returns independently of the DataFrame code, and the test suite compares
the two.
"""

from __future__ import annotations

from types import ModuleType


def _modules() -> list[ModuleType]:
    from dockflow.plans import dimensions, loading, operations, quality
    from dockflow.streaming import monitors

    return [quality, operations, dimensions, loading, monitors]


def reference_sql() -> dict[str, str]:
    """Job name -> SQL text, for every job that has a reference statement."""
    out: dict[str, str] = {}
    for module in _modules():
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name.isupper() and isinstance(value, str):
                out[name[: -len("_SQL")].lower()] = value
    return out


def reference_jobs() -> dict[str, tuple[object, str]]:
    """Job name -> (job function, reference SQL), for every job with a statement."""
    out: dict[str, tuple[object, str]] = {}
    for module in _modules():
        for name, value in vars(module).items():
            if name.endswith("_SQL") and name.isupper() and isinstance(value, str):
                job = name[: -len("_SQL")].lower()
                out[job] = (getattr(module, job), value)
    return out
