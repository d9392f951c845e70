"""Writing an upsert: the new table version, its change feed, its counts and its key report."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_ledger.operators.checks import validate_inventory_keys
from asset_ledger.operators.merge import change_feed, merge_plan, metrics_from_observation, observed_apply
from asset_ledger.schema import INVENTORY_COLUMNS
from asset_ledger.sources.inventory import (
    PART, folder, part_folders, read_inventory, write_update, write_version,
)

# Parts of a new table.  A part should hold some 100 MB, so a large inventory takes more.
PARTS = 64


def write_upsert(plan: DataFrame, policy: dict[str, str], location: str, run_ts: datetime,
                 with_changes: bool = True) -> tuple[str, dict[str, int]]:
    """Write the table an upsert plan gives, and the version's folder and merge counts.

    The change feed is stored first, from a second pass over the plan that reads
    only the ids in the source; pass a plan whose source is already materialised.
    A bad source key fails the first of the two writes, and the table stays as it was.
    """
    table, observation = observed_apply(plan, policy)
    changes = change_feed(plan, policy, run_ts) if with_changes else None
    path = write_version(table, location, changes=changes)
    return path, metrics_from_observation(observation)


def upsert_changed(spark: SparkSession, location: str, source: DataFrame, policy: dict[str, str], *,
                   insert_if: Column | None = None) -> tuple[str, dict[str, int]]:
    """Upsert ``source`` into the inventory at ``location``, storing only the rows of dashboards in the source.

    ``source`` is read twice, so pass stored rows.  If its ids are few, Spark sends them to the tasks
    that read the table, and only matching rows are shuffled.
    """
    stored = read_inventory(spark, location, ids=source.select("dashboard_id"))
    plan = merge_plan(stored, source, insert_if=insert_if)
    table, observation = observed_apply(plan, policy)
    path = write_update(table, location)
    return path, metrics_from_observation(observation)


def write_key_report(spark: SparkSession, table: DataFrame, location: str, version: str) -> DataFrame:
    """Store the ids that break the key of ``table`` beside it, and return them."""
    bad = validate_inventory_keys(table)
    bad.withColumn("version", F.lit(version)).write.mode("append").parquet(
        f"{folder(spark, location)}/_key_reports")
    return bad


def part_of(dashboard_id: str | Column, count: int) -> Column:
    """The part, of ``count``, that a dashboard belongs to."""
    return F.concat(F.pmod(F.xxhash64(dashboard_id), F.lit(count)).cast("string"), F.lit(f"-of-{count}"))


def touched_parts(spark: SparkSession, location: str, rows: DataFrame, parts: int = PARTS) -> tuple[int, list[str] | None]:
    """How many parts the table at ``location`` has, and those that the ids of ``rows`` belong to.

    A table that isn't in parts yet gets ``parts`` of them, and all of it has to be written.
    """
    stored = part_folders(spark, location)
    if not stored:
        return parts, None
    count = int(next(iter(stored)).rpartition("-")[2])
    return count, [r[0] for r in rows.select(part_of("dashboard_id", count)).distinct().collect()]


def write_parts(rows: DataFrame, location: str, count: int, changes: DataFrame | None = None) -> str:
    """Write whole parts as the next version; the other parts stay where they are."""
    return write_version(rows.withColumn(PART, part_of("dashboard_id", count)).hint("rebalance", PART), location,
                         columns=[*rows.columns, PART], partition_by=[PART], changes=changes)


def upsert_parts(spark: SparkSession, location: str, source: DataFrame, policy: dict[str, str], run_ts: datetime, *,
                 insert_if: Column | None = None, parts: int = PARTS) -> tuple[str | None, dict[str, int]]:
    """Upsert ``source`` into the inventory at ``location``, a path, reading and writing only the parts it touches.

    The result is that of the same upsert over the whole table.  ``source`` is read several
    times, so pass materialised rows.  Without rows nothing is written.
    """
    count, touched = touched_parts(spark, location, source, parts)
    if touched == []:
        return None, dict.fromkeys(["num_affected_rows", "num_updated_rows", "num_deleted_rows", "num_inserted_rows"], 0)
    plan = merge_plan(read_inventory(spark, location, touched), source, insert_if=insert_if)
    table, observation = observed_apply(plan, policy)
    path = write_parts(table.select(INVENTORY_COLUMNS), location, count, change_feed(plan, policy, run_ts))
    return path, metrics_from_observation(observation)
