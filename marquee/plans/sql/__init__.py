"""Reference SQL of the queries, in DuckDB's dialect, over the source tables by name.

Each ``<query>.sql`` follows the common table expressions of ``layers.sql``: either a
``SELECT`` over those layer views or, starting with a comma, further common table
expressions and then its ``SELECT``. A first line ``#include _part`` splices the shared
expressions of ``_part.sql`` in front of the rest. ``statement(name)`` returns the self-contained statement.
The test suite runs these in DuckDB and compares them with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def names() -> list[str]:
    files = resources.files(__package__).iterdir()
    return sorted(f.name[:-4] for f in files
                  if f.name.endswith(".sql") and f.name != "layers.sql" and not f.name.startswith("_"))


def statement(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    layers = "\n".join(line for line in _read("layers").splitlines() if not line.startswith("--"))
    body = _read(name).strip()
    lines = body.splitlines()
    if lines and lines[0].startswith("#include "):
        body = _read(lines[0].split()[1]).strip() + "\n" + "\n".join(lines[1:])
    return f"{layers}\n{body}"
