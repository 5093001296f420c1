"""Reference SQL for DuckDB, used to test the Spark queries against an independent engine.

Each ``<query>.sql`` file beside the query's code is a SELECT over the raw
tables (registered as DuckDB views under their own names).  It may refer to
the conformed tables ``current_deals``, ``current_contacts``,
``current_engagements``, ``current_owners`` and ``stages``, and to the 2025
``period_activities`` and ``closed_meetings``, and to ``stage_changes``, whose definitions
live in ``revloom/sources/*.sql`` and are prepended as common table
expressions.
"""

from __future__ import annotations

from pathlib import Path

PACKAGE = Path(__file__).resolve().parent
SHARED = [
    "current_deals", "current_contacts", "current_engagements", "current_owners", "stages",
    "period_activities", "closed_meetings", "stage_changes",
]
QUERY_FOLDERS = ["operators", "plans", "sources", "streaming"]


def _strip_comments(text: str) -> str:
    return "\n".join(line for line in text.splitlines() if not line.lstrip().startswith("--")).strip()


def shared_ctes() -> str:
    return ",\n".join(_strip_comments((PACKAGE / "sources" / f"{name}.sql").read_text()) for name in SHARED)


def reference_sql(name: str) -> str:
    """The complete DuckDB query for ``name``."""
    for folder in QUERY_FOLDERS:
        path = PACKAGE / folder / f"{name}.sql"
        if path.exists():
            body = _strip_comments(path.read_text())
            if body[:4].upper() == "WITH":
                return f"WITH {shared_ctes()},\n{body[4:].lstrip()}"
            return f"WITH {shared_ctes()}\n{body}"
    raise KeyError(name)


def all_reference_sql() -> dict[str, str]:
    """Every query with reference SQL, by query name."""
    names = sorted(
        p.stem for folder in QUERY_FOLDERS for p in (PACKAGE / folder).glob("*.sql")
        if not (folder == "sources" and p.stem in SHARED)
    )
    return {n: reference_sql(n) for n in names}
