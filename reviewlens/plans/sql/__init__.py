"""Reference SQL (DuckDB dialect) stating what several jobs return.

Each ``<name>.sql`` file computes the result of the job of the same name
over the input tables registered as views under their table names. The test
suite runs them in DuckDB and compares with the Spark jobs. White space
means Unicode White_Space, written in RE2 syntax as
``[\\t\\n\\x0B\\f\\r\\x{85}\\p{Z}]``.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
