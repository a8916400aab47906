"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``<name>.sql`` file computes the query of the same name over the tables
registered as views under their own names (``indicator_obs`` and so on).
The test suite runs them in DuckDB and compares the results with the Spark
plans; they are a second, independent statement of the semantics, not code
the library runs.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql")
    )
