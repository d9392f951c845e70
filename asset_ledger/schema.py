"""Fixed schemas and vocabulary of the dashboard inventory.

The inventory holds one row per dashboard across all workspaces.  Its 13
columns, their order and their types are fixed; every job that writes the
table projects onto :data:`INVENTORY_COLUMNS` in this order.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import types as T

# Column name, type, nullability and comment of the inventory, in table order.
_INVENTORY_FIELDS = [
    ("dashboard_id", T.StringType(), False, "32 hexadecimal digits naming one dashboard; repeats are reported, not refused"),
    ("creator_user_name", T.StringType(), True, "Who made it; null if no create was seen and the listing named nobody"),
    ("create_time", T.TimestampType(), True, "First create seen; null if the listing's time was unreadable"),
    ("update_time", T.TimestampType(), True, "Latest create, update or trash known so far"),
    ("parent_path", T.StringType(), True, "Path above it in the workspace tree; only a listing knows it"),
    ("lifecycle_status", T.StringType(), True, "TRASHED once the latest event is a trash, else ACTIVE"),
    ("workspace_name", T.StringType(), True, "Name of its workspace when the row was filled"),
    ("workspace_id", T.LongType(), True, "Joins to the workspaces table"),
    ("workspace_environment", T.StringType(), True,
     "Tier read from the workspace name, which decides the alert that reports it"),
    ("is_deprecated", T.BooleanType(), True, "Set where the workspace name marks a system that is being retired"),
    ("first_seen_date", T.DateType(), True, "UTC day of seed_timestamp"),
    ("source", T.StringType(), True, "API_SEED for rows from a listing, AUDIT_LOG for rows from events"),
    ("seed_timestamp", T.TimestampType(), True, "Start of the inserting run; the latest one of AUDIT_LOG rows is the sync's mark"),
]

INVENTORY_SCHEMA = T.StructType(
    [T.StructField(n, t, nullable, {"comment": c}) for n, t, nullable, c in _INVENTORY_FIELDS]
)
INVENTORY_COLUMNS = [f.name for f in INVENTORY_SCHEMA.fields]
INVENTORY_COMMENT = "Every known dashboard with its latest state, kept by listing seeds and the audit sync"

# Values of the `source` column.
SOURCE_SEED = "API_SEED"
SOURCE_AUDIT = "AUDIT_LOG"

# Values of the `lifecycle_status` column.
STATUS_ACTIVE = "ACTIVE"
STATUS_TRASHED = "TRASHED"

# Audit actions that change a dashboard's lifecycle, in tie-break order:
# at equal event times a later entry wins as "the last action".
ACTION_CREATE = "createDashboard"
ACTION_UPDATE = "updateDashboard"
ACTION_TRASH = "trashDashboard"
ACTION_VIEW = "getDashboard"
ACTION_PUBLISH = "publishDashboard"
LIFECYCLE_ACTIONS = [ACTION_CREATE, ACTION_UPDATE, ACTION_TRASH]

# Environment tiers the alerts report on, and the catch-all tier.
REPORTED_TIERS = ["SIT", "Test", "Dev", "Production"]
TIER_UNCLASSIFIED = "Unclassified"

# The audit path reads everything after this instant until it has inserted a row.
DEFAULT_FLOOR = datetime(2025, 9, 5, tzinfo=timezone.utc)

# Status of a running workspace in the workspace dimension.
WORKSPACE_RUNNING = "RUNNING"

# The service that logs dashboard actions in the audit log.
DASHBOARD_SERVICE = "dashboards"


def utc(year: int, month: int, day: int, hour: int = 0, minute: int = 0,
        second: int = 0) -> datetime:
    """A timezone-aware UTC instant, the form every run time takes."""
    return datetime(year, month, day, hour, minute, second, tzinfo=timezone.utc)


def utc_date(instant: datetime) -> date:
    """The UTC calendar date of an instant; naive datetimes are taken as UTC."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=timezone.utc)
    return instant.astimezone(timezone.utc).date()
