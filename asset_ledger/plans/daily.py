"""The daily audit sync and its variants.

One run: read the current inventory, fetch the high-water mark (one small
action, so the time bound is a literal that reaches the audit scan), fold
the lifecycle events after it into the inventory with the audit upsert,
write the result as a new version, then report on what was written.

The write goes to a version no reader uses yet, so a run stopped at any
point leaves the previous table current, and a re-run of a completed run
finds the mark at its own run time and changes nothing.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_ledger.operators.alerts import (
    alert_outbox, count_new_by_tier, run_summary, tier_alert_run,
)
from asset_ledger.operators.audit import (
    enrich_workspace, events_since, high_water_mark, rollup_events, shape_audit_rows,
)
from asset_ledger.operators.merge import AUDIT_POLICY, merge_plan
from asset_ledger.plans.upsert import upsert_changed, upsert_parts, write_key_report, write_upsert
from asset_ledger.schema import DEFAULT_FLOOR, INVENTORY_SCHEMA, utc_date
from asset_ledger.session import new_location
from asset_ledger.sources.audit import lifecycle_events
from asset_ledger.sources.inventory import folder, is_named, read_inventory, write_version
from asset_ledger.sources.workspaces import running_workspace_dimension


@dataclass
class SyncResult:
    """What one sync run wrote and reported."""

    version_path: str
    table: DataFrame
    mark: datetime
    metrics: dict = field(default_factory=dict)
    counts: DataFrame | None = None
    summary: str | None = None
    key_report: DataFrame | None = None


def audit_source(events: DataFrame, workspaces: DataFrame, run_ts: datetime,
                 mark: datetime, lookback: timedelta = timedelta(0),
                 until: datetime | None = None,
                 dimension: DataFrame | None = None) -> DataFrame:
    """Inventory-shaped rows from the lifecycle events after the mark.

    ``dimension`` may pass the running-workspace dimension already built
    from ``workspaces`` (a replay builds it once for all days).
    """
    new_events = events_since(events, mark, lookback, until)
    dim = dimension if dimension is not None else running_workspace_dimension(workspaces)
    return shape_audit_rows(enrich_workspace(rollup_events(new_events), dim), run_ts)


def audit_plan(current: DataFrame, shaped: DataFrame) -> DataFrame:
    """The audit upsert's plan: insert ids seen created, update matched rows."""
    return merge_plan(current, shaped, insert_if=F.col("create_time").isNotNull())


def log_from(audit_log: DataFrame, start: datetime) -> DataFrame:
    """The log from the UTC day of ``start`` on, so that a log stored by day is read from there."""
    return audit_log.where(F.col("event_date") >= F.lit(utc_date(start)))


def daily_sync(spark: SparkSession, source_location: str, target_location: str,
               audit_log: DataFrame, workspaces: DataFrame, run_ts: datetime, *,
               rules: DataFrame | None = None, floor: datetime = DEFAULT_FLOOR,
               lookback: timedelta = timedelta(0), until: datetime | None = None,
               events: DataFrame | None = None, report: bool = True,
               mark: datetime | None = None, dimension: DataFrame | None = None,
               with_changes: bool = True, parts: int | None = None) -> SyncResult:
    """Run one sync from the inventory at ``source_location`` into ``target_location``.

    In production both locations are the same table.  ``lookback`` re-reads a
    margin before the mark to pick up late events; ``until`` bounds the
    events for replays that run as of a past day.  ``events`` may pass
    pre-selected lifecycle events (a replay reads them once for all days).
    With ``report`` the merge counts, per-tier counts for the UTC date of
    ``run_ts`` and the summary string are returned as well.  ``with_changes``
    stores the write's change feed and the key check of the written table.
    With ``parts`` the table, which must be both source and target, is kept in so
    many parts, and a sync reads and writes only those with new events.
    """
    if parts and source_location != target_location:
        raise ValueError("only a table synced in place can be kept in parts")
    current = read_inventory(spark, source_location)
    if mark is None:
        mark = high_water_mark(current, floor)
    lifecycle = events if events is not None else lifecycle_events(log_from(audit_log, mark - lookback))
    shaped = audit_source(lifecycle, workspaces, run_ts, mark, lookback, until, dimension)
    if with_changes or parts:
        shaped = shaped.checkpoint()  # read by the change feed and by the table
    if parts:
        path, metrics = upsert_parts(spark, target_location, shaped, AUDIT_POLICY, run_ts,
                                     insert_if=F.col("create_time").isNotNull(), parts=parts)
        path = path or folder(spark, target_location)
    else:
        path, metrics = write_upsert(audit_plan(current, shaped), AUDIT_POLICY, target_location, run_ts,
                                     with_changes)
    written = read_inventory(spark, target_location)
    result = SyncResult(version_path=path, table=written, mark=mark, metrics=metrics)
    if report or with_changes:
        result.key_report = write_key_report(spark, written, target_location, path)
    if report:
        if rules is not None:
            result.counts = count_new_by_tier(written, rules, utc_date(run_ts))
            result.summary = run_summary(result.counts).first()["summary"]
        write_run_report(spark, target_location, path, result, run_ts)
    return result


def write_messages(run: DataFrame, day: date, location: str) -> DataFrame:
    """Write the messages that an alert run sends for ``day`` and return them as stored.

    Each day has its own folder under ``location``; running a day again replaces its messages.
    """
    messages = alert_outbox(run, day)
    return run.sparkSession.read.parquet(write_version(
        messages, f"{location.rstrip('/')}/{day.isoformat()}", columns=messages.columns))


def daily_run(spark: SparkSession, source_location: str, target_location: str, messages_location: str,
              audit_log: DataFrame, workspaces: DataFrame, rules: DataFrame, evaluations: DataFrame,
              run_ts: datetime) -> DataFrame:
    """Sync the inventory, evaluate the alerts on the table just written, and write their messages."""
    synced = daily_sync(spark, source_location, target_location, audit_log, workspaces, run_ts, rules=rules)
    day = utc_date(run_ts)
    return write_messages(tier_alert_run(synced.table, rules, evaluations, day, run_ts), day, messages_location)


RUN_REPORT_SCHEMA = (
    "run_ts timestamp, mark timestamp, version string, num_affected_rows bigint, "
    "num_updated_rows bigint, num_deleted_rows bigint, num_inserted_rows bigint, "
    "summary string, bad_keys bigint"
)


def write_run_report(spark: SparkSession, location: str, version: str, result: SyncResult,
                     run_ts: datetime) -> None:
    """Append one row about the run to ``<location>/_reports``.

    The row holds the mark, the merge counts, the summary string and the
    number of ids that break the key in the written table.
    """
    bad = result.key_report.count() if result.key_report is not None else None
    m = result.metrics
    row = (run_ts, result.mark, version, m.get("num_affected_rows"), m.get("num_updated_rows"),
           m.get("num_deleted_rows"), m.get("num_inserted_rows"), result.summary, bad)
    spark.createDataFrame([row], RUN_REPORT_SCHEMA).write.mode("append").parquet(
        f"{folder(spark, location)}/_reports")


def read_run_reports(spark: SparkSession, location: str) -> DataFrame:
    """Every run report appended next to the table at ``location``."""
    return spark.read.schema(RUN_REPORT_SCHEMA).parquet(f"{folder(spark, location)}/_reports")


def replay_days(first: date, last: date) -> list[date]:
    """Every calendar day from ``first`` to ``last``, inclusive."""
    return [first + timedelta(days=i) for i in range((last - first).days + 1)]


def write_daily_sources(events: DataFrame, dimension: DataFrame, at: tuple[int, int, int],
                        location: str) -> dict[date, str]:
    """Write what each daily run folds in if the run of the day before set its mark, and the folders by day.

    These are the rows of :func:`audit_source` for each day's own events: those after the
    run time ``at`` of the day before, up to that of the day itself.
    """
    spark = events.sparkSession
    hours, minutes, seconds = at
    since_midnight = F.make_dt_interval(hours=F.lit(hours), mins=F.lit(minutes), secs=F.lit(seconds))
    day = F.date_add(F.to_date(F.col("event_time") - since_midnight - F.expr("INTERVAL '0.000001' SECOND")), 1)
    # All events of a day meet in one task, which rolls them up and writes the day's file.
    rollup = rollup_events(events.withColumn("day", day).repartition("day"), "day")
    run_ts = F.col("day").cast("timestamp") + since_midnight
    shaped = shape_audit_rows(enrich_workspace(rollup, dimension), run_ts)
    shaped.withColumn("day", F.col("first_seen_date")).write.mode("errorifexists").partitionBy("day").parquet(location)
    written = spark.read.schema("day date").parquet(location).distinct().collect()
    return {r["day"]: f"{location}/day={r['day']}" for r in written}


# A replay writes the whole table at least every so many runs, and updates in between.
WHOLE_EVERY = 30


def replay_daily_syncs(spark: SparkSession, location: str, audit_log: DataFrame,
                       workspaces: DataFrame, days: list[date], at: tuple[int, int, int],
                       floor: datetime = DEFAULT_FLOOR, work_location: str | None = None
                       ) -> DataFrame:
    """Apply the daily sync once per day, in order, to the table at ``location``.

    Each run sees only events at or before its run time and has its own
    mark.  The lifecycle events are selected once and rolled up once for all
    days; only a run whose mark is older than a day rolls its events up itself.
    Each day's table is written before the next day starts: mostly as an update with
    the dashboards that had events, and as a whole version on the first day, the last,
    every ``WHOLE_EVERY``-th and those with an older mark.  A table named in the catalog
    takes no updates and is written whole each day.

    The mark moves only when a run inserts rows, and then to that run's time,
    so after the first day it follows from each run's insert count instead of
    a scan.
    """
    work = (work_location or new_location(spark, "replay-work")).rstrip("/")
    lifecycle_events(audit_log).write.mode("errorifexists").parquet(f"{work}/lifecycle-events")
    events = spark.read.parquet(f"{work}/lifecycle-events")
    runs = [datetime.combine(day, time(*at), tzinfo=timezone.utc) for day in days]
    dimension = running_workspace_dimension(workspaces)
    mark = high_water_mark(read_inventory(spark, location), floor)
    sources = write_daily_sources(events_since(events, mark, until=max(runs, default=mark)), dimension, at,
                                  f"{work}/daily-sources")
    named = is_named(spark, location)
    for i, (day, run_ts) in enumerate(zip(days, runs)):
        ready = day in sources and mark == run_ts - timedelta(days=1)
        shaped = spark.read.schema(INVENTORY_SCHEMA).parquet(sources[day]) if ready else audit_source(
            events, workspaces, run_ts, mark, until=run_ts, dimension=dimension)
        if ready and not named and i % WHOLE_EVERY and i < len(runs) - 1:
            _, metrics = upsert_changed(spark, location, shaped, AUDIT_POLICY,
                                        insert_if=F.col("create_time").isNotNull())
        else:
            plan = audit_plan(read_inventory(spark, location), shaped)
            _, metrics = write_upsert(plan, AUDIT_POLICY, location, run_ts, with_changes=False)
        if metrics["num_inserted_rows"] > 0:
            mark = run_ts
    return read_inventory(spark, location)
