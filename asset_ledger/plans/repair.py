"""Repairing the inventory: repeated ids and missed creates."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from asset_ledger.operators.audit import enrich_workspace, high_water_mark, rollup_events, shape_audit_rows
from asset_ledger.operators.checks import missed_creates
from asset_ledger.schema import INVENTORY_COLUMNS
from asset_ledger.sources.audit import lifecycle_events
from asset_ledger.sources.inventory import read_inventory, write_version
from asset_ledger.sources.workspaces import running_workspace_dimension


@dataclass
class RepairResult:
    """The repaired table and how many rows the repair removed and added."""

    table: DataFrame
    removed: int
    added: int


def one_row_per_dashboard(inventory: DataFrame) -> DataFrame:
    """The row of each id with the latest update time, and ``_removed``, the number of others.

    Ties go to the first row in the order of all columns, nulls first.
    """
    latest_first = F.coalesce(-F.unix_micros("update_time"), F.lit(2**63 - 1)).alias("_age")
    return inventory.groupBy("dashboard_id").agg(
        F.min(F.struct(latest_first, *INVENTORY_COLUMNS)).alias("_row"),
        (F.count(F.lit(1)) - 1).alias("_removed")).select(
        *[F.col(f"_row.{c}").alias(c) for c in INVENTORY_COLUMNS], "_removed")


def missed_rows(events: DataFrame, inventory: DataFrame, workspaces: DataFrame, mark: datetime) -> DataFrame:
    """Rows for the ids created up to the mark that the inventory lacks, as of the mark."""
    missed = missed_creates(events, inventory, mark).select("dashboard_id")
    known = events.where(F.col("event_time") <= F.lit(mark))
    rollup = rollup_events(known).join(missed, "dashboard_id", "left_semi")
    return shape_audit_rows(enrich_workspace(rollup, running_workspace_dimension(workspaces)), mark)


def repair_inventory(spark: SparkSession, source_location: str, target_location: str,
                     audit_log: DataFrame, workspaces: DataFrame) -> RepairResult:
    """Write the inventory with one row per id and the missed dashboards added.

    Added rows carry the mark as their run time, so the next sync still reads
    every later event.  Both locations may be the same table; a failed run
    leaves it as it was.  The changes are stored with it.
    """
    current = read_inventory(spark, source_location)
    mark = high_water_mark(current)
    kept = one_row_per_dashboard(current).withColumn("_added", F.lit(0))
    added = missed_rows(lifecycle_events(audit_log), current, workspaces, mark).select(
        "*", F.lit(0).cast("long").alias("_removed"), F.lit(1).alias("_added"))
    counts = Observation("repair")
    rows = kept.select(INVENTORY_COLUMNS)
    changes = current.exceptAll(rows).withColumn("change_type", F.lit("delete")).union(
        added.select(*INVENTORY_COLUMNS, F.lit("insert"))).withColumn("commit_ts", F.lit(datetime.now(timezone.utc)))
    table = kept.union(added).observe(counts, F.sum("_removed").alias("removed"), F.sum("_added").alias("added"))
    write_version(table, target_location, changes=changes)
    return RepairResult(read_inventory(spark, target_location), counts.get["removed"] or 0, counts.get["added"] or 0)
