"""Reference SQL (DuckDB dialect) stating what several queries return, over the landed tables registered as
views under their own names. Tests run each statement and compare it with the Spark job's result."""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, one ``<name>.sql`` file per query."""
    out = {}
    for f in sorted(resources.files(__package__).iterdir(), key=lambda p: p.name):
        if f.name.endswith(".sql"):
            out[f.name[:-4]] = f.read_text(encoding="utf-8")
    return out
