"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file in this folder reads the telemetry tables as views
named after the tables and returns the query's rows. The test suite runs the
files with DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL, for every ``.sql`` file in this folder."""
    out = {}
    for item in resources.files(__name__).iterdir():
        if item.name.endswith(".sql"):
            out[item.name[: -len(".sql")]] = item.read_text()
    return dict(sorted(out.items()))
