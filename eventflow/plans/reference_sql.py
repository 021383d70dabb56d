"""DuckDB reference SQL for the batch plans, one ``.sql`` file per query in
``eventflow/plans/sql``.  Each statement reads the input tables as views
named after them, after a shared prefix that decodes and deduplicates the
events; tests compare the Spark plans with it."""

from __future__ import annotations

from importlib import resources

FOLDER = resources.files("eventflow.plans") / "sql"


def prefix() -> str:
    """The shared WITH clause: decoded messages and lines, kept events,
    windows and the trigger schedule."""
    return (FOLDER / "_events.sql").read_text()


def reference_sql() -> dict[str, str]:
    """Query name -> DuckDB SQL text."""
    out = {}
    for item in sorted(FOLDER.iterdir()):
        name = item.name
        if name.endswith(".sql") and not name.startswith("_"):
            out[name[:-4]] = prefix() + item.read_text()
    return out
