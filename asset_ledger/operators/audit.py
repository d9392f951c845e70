"""The audit path: from new lifecycle events to inventory-shaped rows.

mark -> events since the mark -> one rollup per dashboard -> running
workspace attributes -> inventory rows.  The rollup is the only shuffle
(on ``dashboard_id``); every aggregate in it is partial-aggregation friendly,
so a dashboard that draws a large share of all events is combined inside each
input split before it reaches its reducer.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from asset_ledger.schema import (
    ACTION_CREATE, ACTION_TRASH, DEFAULT_FLOOR, INVENTORY_COLUMNS, LIFECYCLE_ACTIONS,
    SOURCE_AUDIT, STATUS_ACTIVE, STATUS_TRASHED, utc_date,
)

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

ROLLUP_COLUMNS = [
    "dashboard_id", "creator_user_name", "create_time", "update_time", "last_action",
    "workspace_id",
]


def high_water_mark_frame(inventory: DataFrame, floor: datetime = DEFAULT_FLOOR) -> DataFrame:
    """One row, ``mark``: the latest run time among rows the audit path inserted.

    Rows seeded from the listing never move it; with no audit row it is the
    floor.
    """
    return inventory.where(F.col("source") == SOURCE_AUDIT).agg(
        F.coalesce(F.max("seed_timestamp"), F.lit(floor)).alias("mark")
    )


def high_water_mark(inventory: DataFrame, floor: datetime = DEFAULT_FLOOR) -> datetime:
    """The mark as a value, fetched before any event is read.

    As a literal in the event filter it reaches the parquet scan, which a
    subquery bound would not.
    """
    micros = high_water_mark_frame(inventory, floor).select(
        F.unix_micros("mark").alias("m")).first()["m"]
    return EPOCH + timedelta(microseconds=micros)


def action_rank(action: Column) -> Column:
    """Tie-break order of lifecycle actions at equal times: create < update < trash."""
    expr = None
    for rank, name in enumerate(LIFECYCLE_ACTIONS):
        cond = action == F.lit(name)
        expr = F.when(cond, F.lit(rank)) if expr is None else expr.when(cond, F.lit(rank))
    return expr.otherwise(F.lit(-1))


def events_since(events: DataFrame, mark: datetime, lookback: timedelta = timedelta(0),
                 until: datetime | None = None) -> DataFrame:
    """Lifecycle events strictly after ``mark - lookback``, optionally up to ``until``.

    ``until`` (inclusive) serves replays that run as of a past day; the daily
    job has no upper bound.
    """
    cond = F.col("event_time") > F.lit(mark - lookback)
    if until is not None:
        cond = cond & (F.col("event_time") <= F.lit(until))
    return events.where(cond)


def rollup_events(events: DataFrame, *by: str) -> DataFrame:
    """One row per dashboard id, and per value of further columns ``by``, from its lifecycle events.

    * creator: smallest email among creates (binary order), null without one;
    * create_time: earliest create; the two minima may come from different events;
    * update_time: latest event of any action;
    * last_action: action of the latest event, trash > update > create at ties;
    * workspace_id: that of the earliest event, the smallest at ties.

    Repeated rows change nothing: every aggregate is a min or a max.
    """
    is_create = F.col("action_name") == ACTION_CREATE
    latest_key = F.struct(F.col("event_time"), action_rank(F.col("action_name")))
    earliest_key = F.struct(F.col("event_time"), F.col("workspace_id"))
    return events.groupBy("dashboard_id", *by).agg(
        F.min(F.when(is_create, F.col("user_email"))).alias("creator_user_name"),
        F.min(F.when(is_create, F.col("event_time"))).alias("create_time"),
        F.max("event_time").alias("update_time"),
        F.max_by(F.col("action_name"), latest_key).alias("last_action"),
        F.min(earliest_key).getField("workspace_id").alias("workspace_id"),
    )


def enrich_workspace(rollup: DataFrame, running_dimension: DataFrame) -> DataFrame:
    """Attach name, tier and flag of the running workspace with the rollup's id.

    A miss (unknown, stopped or account-level workspace) leaves all three
    null; a null tier is not ``Unclassified``.  Workspace ids are unique in the
    dimension, so the left join neither repeats nor loses a rollup row.  Further
    columns of the rollup come last.
    """
    return rollup.join(running_dimension, "workspace_id", "left").select(
        *ROLLUP_COLUMNS, "workspace_name", "workspace_environment", "is_deprecated",
        *[c for c in rollup.columns if c not in ROLLUP_COLUMNS]
    )


def shape_audit_rows(enriched: DataFrame, run_ts: datetime | Column) -> DataFrame:
    """Inventory-shaped rows from enriched rollups.

    Status is TRASHED when the last action is a trash, else ACTIVE; the path
    is null; first_seen_date is the UTC date of ``run_ts``, source AUDIT_LOG,
    and seed_timestamp is ``run_ts`` only when a create was seen.  ``run_ts`` may
    be a column, if rows were first seen by different runs.
    """
    run = F.lit(run_ts)
    day = F.to_date(run) if isinstance(run_ts, Column) else F.lit(utc_date(run_ts))
    return enriched.select(
        "dashboard_id", "creator_user_name", "create_time", "update_time",
        F.lit(None).cast("string").alias("parent_path"),
        F.when(F.col("last_action") == ACTION_TRASH, F.lit(STATUS_TRASHED))
        .otherwise(F.lit(STATUS_ACTIVE)).alias("lifecycle_status"),
        "workspace_name", "workspace_id", "workspace_environment", "is_deprecated",
        day.alias("first_seen_date"),
        F.lit(SOURCE_AUDIT).alias("source"),
        F.when(F.col("create_time").isNotNull(), run).otherwise(
            F.lit(None).cast("timestamp")).alias("seed_timestamp"),
    ).select(INVENTORY_COLUMNS)
