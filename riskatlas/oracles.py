"""Expected-result SQL (DuckDB dialect) stating what a job returns, for tests.

Each ``sql/<job>.sql`` file queries the delivered tables registered as views
under their own names.  Only jobs whose whole result SQL can state have one.
"""

from __future__ import annotations

from importlib import resources


def _load() -> dict[str, str]:
    folder = resources.files("riskatlas") / "sql"
    out = {}
    for entry in sorted(folder.iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return out


ORACLE_SQL: dict[str, str] = _load()
