"""Reference SQL for the queries whose result plain SQL can state.

Each query's SQL is its own ``.sql`` file in the ``sql`` folder beside the
module that computes it, written for DuckDB over the input tables registered
as views under their table names.  A file may start with ``-- with: X.sql``
to begin with the shared steps in ``X.sql`` (a ``WITH`` list).  The tests
compare each job with its SQL.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_OPERATORS = _HERE / "operators" / "sql"
_SOURCES = _HERE / "sources" / "sql"

# Query name -> SQL file.
ORACLE_FILES = {
    name: _OPERATORS / f"{name}.sql"
    for name in [
        "high_water_mark", "new_today", "count_new_by_tier", "run_summary", "tier_notices",
        "evaluate_new_dashboards", "alert_rows", "alert_status", "alert_notifications",
        "alert_history_summary", "validate_inventory_keys", "inventory_by_tier",
        "mixed_workspace_rows", "audit_quarantine", "missed_creates", "workspace_activity_daily",
        "top_creators", "stale_dashboards", "trashed_after_create", "inventory_growth",
    ]
} | {
    name: _SOURCES / f"{name}.sql"
    for name in [
        "running_workspaces", "dedupe_workspaces", "normalize_workspaces", "classify_tier_seed",
        "audit_events",
        "lifecycle_events", "read_inventory", "create_inventory", "dedupe_audit_log",
        "resolve_workspace", "follow_listing_pages", "crawl_report", "flatten_listing",
        "parse_timestamps", "listing_quarantine", "stage_snapshot", "bootstrap_inventory",
        "inventory_count", "merge_snapshot", "seed_single_workspace", "seed_reconcile",
        "crawl_retry_waits",
    ]
}


def render(path: Path) -> str:
    """The SQL of ``path`` with its shared steps prepended."""
    text = path.read_text()
    prefix = ""
    for line in text.splitlines():
        if not line.startswith("--"):
            break
        if line.startswith("-- with:"):
            prefix = (path.parent / line.split(":", 1)[1].strip()).read_text()
    return prefix + "\n" + text


def oracle_sql(name: str) -> str:
    return render(ORACLE_FILES[name])


def oracle_queries() -> dict[str, str]:
    """Every query name with reference SQL, mapped to its rendered SQL."""
    return {name: render(path) for name, path in ORACLE_FILES.items()}
