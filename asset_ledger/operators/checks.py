"""Data-quality checks around the inventory and its inputs.

Each check is a grouped aggregate or a keyed join, never a driver-side loop:
rows that fail are returned (or written aside) for review, and the jobs keep
running on the rows that pass.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.functions.hosts import workspace_id_long
from asset_ledger.operators.audit import action_rank
from asset_ledger.schema import (
    ACTION_CREATE, ACTION_TRASH, ACTION_UPDATE, LIFECYCLE_ACTIONS, WORKSPACE_RUNNING,
)
from asset_ledger.sources.audit import audit_events, lifecycle_events


def validate_inventory_keys(inventory: DataFrame) -> DataFrame:
    """Ids stored more than once, and null ids (even once), with their row counts.

    Empty output means the unenforced primary key holds.
    """
    counts = inventory.groupBy("dashboard_id").agg(F.count(F.lit(1)).alias("n_rows"))
    return counts.where((F.col("n_rows") > 1) | F.col("dashboard_id").isNull())


def audit_quarantine(audit_log: DataFrame, workspaces: DataFrame,
                     inventory: DataFrame) -> DataFrame:
    """Lifecycle audit rows the sync cannot use, each with the first reason that applies.

    Reasons in order: missing_id, unknown_workspace (0 included),
    workspace_not_running, no_create (an update or trash of an id with no
    create anywhere in the log and no inventory row).  Copies of an event
    count once.  Only ids are looked up, each once; then the rows of the few
    ids without a create are picked out, so rows without an id never meet in
    one task.
    """
    rows = audit_log.where(F.col("action_name").isin(LIFECYCLE_ACTIONS))
    rows = audit_events(rows.dropDuplicates(["event_date", "event_id"]))
    ws = workspaces.select(workspace_id_long("workspace_id").alias("workspace_id"),
                           F.col("status").alias("_ws_status"))
    reason = (
        F.when(F.col("dashboard_id").isNull(), F.lit("missing_id"))
        .when(F.col("_ws_status").isNull(), F.lit("unknown_workspace"))
        .when(F.col("_ws_status") != WORKSPACE_RUNNING, F.lit("workspace_not_running"))
    )
    judged = rows.join(ws, "workspace_id", "left").select(
        "event_id", "dashboard_id", "action_name", "workspace_id", "event_time", reason.alias("reason"))
    lifecycle = lifecycle_events(audit_log)
    created = lifecycle.where(F.col("action_name") == ACTION_CREATE).select("dashboard_id")
    changes = F.col("action_name").isin(ACTION_UPDATE, ACTION_TRASH)
    orphans = lifecycle.where(changes).select("dashboard_id").distinct().join(
        created.union(inventory.select("dashboard_id")).distinct(), "dashboard_id", "left_anti")
    no_create = judged.where(F.col("reason").isNull() & changes).join(orphans, "dashboard_id", "left_semi").select(
        "event_id", "dashboard_id", "action_name", "workspace_id", "event_time", F.lit("no_create").alias("reason"))
    return judged.where(F.col("reason").isNotNull()).union(no_create)


def mixed_workspace_rows(inventory: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Inventory rows whose workspace id is unknown or whose stored name differs."""
    ws = workspaces.select(workspace_id_long("workspace_id").alias("workspace_id"),
                           F.col("workspace_name").alias("current_name"),
                           F.lit(True).alias("_known"))
    joined = inventory.where(F.col("workspace_id").isNotNull()).join(ws, "workspace_id", "left")
    issue = F.when(F.col("_known").isNull(), F.lit("unknown_workspace")).when(
        ~F.col("workspace_name").eqNullSafe(F.col("current_name")), F.lit("name_mismatch"))
    return joined.select("dashboard_id", "workspace_id",
                         F.col("workspace_name").alias("inventory_name"), "current_name",
                         issue.alias("issue")).where(F.col("issue").isNotNull())


def missed_creates(events: DataFrame, inventory: DataFrame, mark: datetime) -> DataFrame:
    """Ids created at or before the mark yet absent from the inventory.

    The sync reads only events after the mark, so it will never insert
    these from their early creates.  ``later_create`` tells whether a create
    after the mark will insert the id after all.
    """
    m = F.lit(mark)
    is_create = F.col("action_name") == ACTION_CREATE
    early = F.col("event_time") <= m
    per_id = events.groupBy("dashboard_id").agg(
        F.min(F.when(is_create & early, F.struct("event_time", "workspace_id"))).alias("_first"),
        F.count_if(early).alias("n_events"),
        F.max(is_create & ~early).alias("later_create"),
    ).where(F.col("_first").isNotNull())
    stored = inventory.select("dashboard_id").where(F.col("dashboard_id").isNotNull()).distinct()
    return per_id.join(stored, "dashboard_id", "left_anti").select(
        "dashboard_id", F.col("_first.event_time").alias("first_create"),
        F.col("_first.workspace_id").alias("workspace_id"),
        F.col("n_events").cast("long").alias("n_events"),
        F.coalesce(F.col("later_create"), F.lit(False)).alias("later_create"))


def discarded_audit_keys(new_events: DataFrame, inventory: DataFrame) -> DataFrame:
    """Ids the next sync reads but discards: no create among its events, not stored."""
    is_create = F.col("action_name") == ACTION_CREATE
    per_id = new_events.groupBy("dashboard_id").agg(
        F.count(F.lit(1)).alias("n_events"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
        F.max_by("action_name", F.struct("event_time", action_rank(F.col("action_name"))))
        .alias("last_action"),
        F.max(is_create).alias("_has_create"),
    ).where(~F.col("_has_create"))
    stored = inventory.select("dashboard_id").where(F.col("dashboard_id").isNotNull()).distinct()
    return per_id.join(stored, "dashboard_id", "left_anti").select(
        "dashboard_id", F.col("n_events").cast("long").alias("n_events"),
        "first_event", "last_event", "last_action")


def seed_reconcile(listed: DataFrame, scope_ids: DataFrame, inventory: DataFrame) -> DataFrame:
    """Compare one crawl's staged rows with the inventory.

    ``listed`` holds dashboard_id, workspace_id and lifecycle_status of the
    staged rows; ``scope_ids`` the workspace ids the crawl covered
    successfully.  Cases: missing_in_inventory (listed, not stored),
    missing_in_listing (stored in scope, not listed) and status_differs
    (stored and listed with another status; null equals only null).
    """
    lst = listed.select("dashboard_id", F.col("workspace_id").alias("_l_ws"),
                        F.col("lifecycle_status").alias("listed_status"),
                        F.lit(True).alias("_listed"))
    inv = inventory.select("dashboard_id", F.col("workspace_id").alias("_i_ws"),
                           F.col("lifecycle_status").alias("inventory_status"),
                           F.lit(True).alias("_stored"))
    scope = scope_ids.select(F.col("workspace_id").alias("_i_ws")).distinct() \
        .withColumn("_in_scope", F.lit(True))
    inv = inv.join(scope, "_i_ws", "left")
    both = inv.join(lst, "dashboard_id", "full_outer")
    side = (
        F.when(F.col("_stored").isNull(), F.lit("missing_in_inventory"))
        .when(F.col("_listed").isNull() & F.coalesce(F.col("_in_scope"), F.lit(False)),
              F.lit("missing_in_listing"))
        .when(F.col("_stored") & F.col("_listed")
              & ~F.col("inventory_status").eqNullSafe(F.col("listed_status")),
              F.lit("status_differs"))
    )
    return both.select(
        "dashboard_id",
        F.when(F.col("_listed").isNotNull(), F.col("_l_ws")).otherwise(F.col("_i_ws"))
        .alias("workspace_id"),
        side.alias("side"), "inventory_status", "listed_status",
    ).where(F.col("side").isNotNull())
