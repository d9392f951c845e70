"""The status of dashboards over time, from their lifecycle events.

A dashboard may hold a large share of all events, so no window spans a whole
dashboard's events: they are compared within a day, and days are linked through
one row per dashboard and day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.operators.audit import enrich_workspace, rollup_events
from asset_ledger.schema import ACTION_TRASH, STATUS_ACTIVE, STATUS_TRASHED
from asset_ledger.sources.workspaces import running_workspace_dimension


def dashboard_status_history(events: DataFrame) -> DataFrame:
    """The periods in which each dashboard was active or trashed, numbered from 1.

    Events at the same instant act as one, a trash if any of them is.
    ``valid_to`` is the start of the next period, null for the last.
    """
    id_day = ["dashboard_id", "_day"]
    in_day = Window.partitionBy(*id_day).orderBy("event_time")
    by_day = Window.partitionBy("dashboard_id").orderBy("_day")
    instants = events.groupBy("dashboard_id", "event_time").agg(
        F.max(F.col("action_name") == ACTION_TRASH).alias("_trashed")).withColumn("_day", F.to_date("event_time"))
    carried = instants.groupBy(*id_day).agg(F.max_by("_trashed", "event_time").alias("_last")).select(
        *id_day, F.lag("_last").over(by_day).alias("_carried"))
    before = F.coalesce(F.lag("_trashed").over(in_day), F.col("_carried"))
    starts = instants.join(carried, id_day).withColumn("_before", before).where(
        ~F.col("_trashed").eqNullSafe(F.col("_before")))
    days = starts.groupBy(*id_day).agg(F.count(F.lit(1)).alias("_n"), F.min("event_time").alias("_first")).select(
        *id_day, (F.sum("_n").over(by_day) - F.col("_n")).alias("_earlier"),
        F.lead("_first").over(by_day).alias("_next"))
    return starts.join(days, id_day).select(
        "dashboard_id", (F.col("_earlier") + F.row_number().over(in_day)).cast("int").alias("period"),
        F.when(F.col("_trashed"), STATUS_TRASHED).otherwise(STATUS_ACTIVE).alias("lifecycle_status"),
        F.col("event_time").alias("valid_from"),
        F.coalesce(F.lead("event_time").over(in_day), F.col("_next")).alias("valid_to"))


def active_dashboards_daily(events: DataFrame, workspaces: DataFrame, first: date, last: date) -> DataFrame:
    """Active and trashed dashboards per tier at the end of each day from ``first`` to ``last``.

    A dashboard keeps the tier of the running workspace of its earliest event.
    Each period adds one on the day it starts and takes one away on the day it
    ends; running totals over the days give the counts, so no dashboard is
    repeated for every day.
    """
    tiers = enrich_workspace(rollup_events(events), running_workspace_dimension(workspaces)).select(
        "dashboard_id", F.col("workspace_environment").alias("tier"))

    def change(at: str, by: int):
        return F.struct(F.greatest(F.to_date(at), F.lit(first)).alias("day"), F.lit(by).alias("by"))

    steps = dashboard_status_history(events).select("dashboard_id", "lifecycle_status", F.explode(F.array(
        change("valid_from", 1), F.when(F.col("valid_to").isNotNull(), change("valid_to", -1)))).alias("s"))
    per_id = steps.where(F.col("s.day") <= F.lit(last)).groupBy("dashboard_id", F.col("s.day").alias("day")).agg(
        *[F.sum(F.when(F.col("lifecycle_status") == status, F.col("s.by")).otherwise(0)).alias(name)
          for status, name in ((STATUS_ACTIVE, "active"), (STATUS_TRASHED, "trashed"))])
    every_day = tiers.select("tier").distinct().select(
        F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"), "tier",
        F.lit(0).cast("long").alias("active"), F.lit(0).cast("long").alias("trashed"))
    changes = per_id.join(tiers, "dashboard_id").select("day", "tier", "active", "trashed").union(every_day) \
        .groupBy("day", "tier").agg(F.sum("active").alias("active"), F.sum("trashed").alias("trashed"))
    so_far = Window.partitionBy("tier").orderBy("day")
    return changes.select("day", "tier", F.sum("active").over(so_far).alias("active"),
                          F.sum("trashed").over(so_far).alias("trashed"))
