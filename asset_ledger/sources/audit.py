"""Reading the account audit log.

The log is the largest input.  Readers select only the columns they use, so
the parquet scan reads those columns (struct fields pruned; the request map is
read whole), and filters on action, service and time reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.schema import LIFECYCLE_ACTIONS

AUDIT_EVENT_COLUMNS = [
    "event_id", "dashboard_id", "user_email", "workspace_id", "action_name", "event_time",
]


def audit_events(audit_log: DataFrame) -> DataFrame:
    """Audit rows with the dashboard id, email and integer workspace id lifted out.

    One row per log row, repeats included.  ``dashboard_id`` is the value of
    the request key ``dashboard_id`` only (null when missing); ``workspace_id``
    is read as a 64-bit integer, so ``0`` (account level) gives 0, and text
    that is not a number (empty included) fails the job under ANSI casts.
    """
    return audit_log.select(
        F.col("event_id"),
        F.col("request_params").getItem("dashboard_id").alias("dashboard_id"),
        F.col("user_identity").getField("email").alias("user_email"),
        F.col("workspace_id").cast("long").alias("workspace_id"),
        F.col("action_name"),
        F.col("event_time"),
    )


def lifecycle_events(audit_log: DataFrame) -> DataFrame:
    """Create, update and trash events that carry a dashboard id.

    The action filter is applied on the raw log so it reaches the parquet
    scan; service and response status play no part.  Repeats stay.
    """
    events = audit_events(audit_log.where(F.col("action_name").isin(LIFECYCLE_ACTIONS)))
    return events.where(F.col("dashboard_id").isNotNull())


def dedupe_audit_log(audit_log: DataFrame) -> DataFrame:
    """One row per event id, laid out by day.

    Copies of an event are identical rows and share its date.  One shuffle deals
    the log into ranges of (``event_date``, ``event_id``) of similar size: copies meet in
    one task, a busy day spans several, and a table written by day gets few files.
    """
    return audit_log.repartitionByRange("event_date", "event_id").dropDuplicates(["event_date", "event_id"])
