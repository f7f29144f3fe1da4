"""DuckDB statements of what the queries return, kept as ``.sql`` files beside
the jobs in ``probeflow/plans/sql``.  They read the tables as views named
after them and are used by the tests to check the Spark jobs."""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    folder = resources.files("probeflow.plans") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
