"""Runnable jobs: each takes a session and the folder holding the input tables.

Every job reads the tables it needs from ``root`` (``<root>/<table>.parquet``),
pins the session zone to UTC, and returns a DataFrame.  Jobs that write put
their tables in a fresh location under ``spark.checkpoint.dir`` and return
what they wrote.  Run parameters (run times, days, crawl runs) are keyword
arguments.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_ledger.operators import alerts, checks, compare, deliveries, history, merge, reports
from asset_ledger.operators.audit import (
    enrich_workspace, events_since, high_water_mark, high_water_mark_frame, rollup_events,
    shape_audit_rows,
)
from asset_ledger.plans import daily, repair, seed, upkeep
from asset_ledger.schema import DEFAULT_FLOOR, utc
from asset_ledger.session import checkpoint_root, new_location, new_table_name, use_utc
from asset_ledger.sources import audit as audit_src
from asset_ledger.sources import inventory as inv
from asset_ledger.sources import listing, workspaces as ws
from asset_ledger.sources.files import read_input
from asset_ledger.sources.tables import DASHBOARD_STATE, Tables

# Run parameters of the scheduled jobs over the stored tables.
SYNC_RUN_TS = utc(2027, 1, 1, 13, 0, 46)
CHECK_RUN_TS = utc(2026, 12, 1, 13, 0, 46)
REPORT_DAY = date(2026, 12, 1)
STALE_REF = utc(2026, 12, 1)
FIRST_CRAWL_RUN = 734118902337561
FIRST_CRAWL_TS = utc(2026, 6, 1, 12, 0, 0)
SECOND_CRAWL_RUN = 734118902998204
SECOND_CRAWL_TS = utc(2026, 10, 1, 12, 0, 3)
SINGLE_HOST = "https://ws-5456789100000000.cloud.example.net"
LOOKBACK = timedelta(hours=72)
NOTIFY_SECONDS = 3 * 24 * 3600
REPLAY_FIRST_DAY = date(2026, 6, 2)
REPLAY_LAST_DAY = date(2027, 1, 1)
REPLAY_TIME = (13, 0, 46)
HISTORY_FIRST_DAY = date(2026, 6, 1)
HISTORY_LAST_DAY = date(2026, 12, 31)


def _tables(spark: SparkSession, root: str) -> Tables:
    use_utc(spark)
    checkpoint_root(spark)
    return Tables(spark, root)


def _state(t: Tables) -> DataFrame:
    return inv.read_inventory(t.spark, t.path(DASHBOARD_STATE))


# --- workspaces -----------------------------------------------------------

def running_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return ws.running_workspaces(_tables(spark, root).workspaces)


def dedupe_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return ws.dedupe_workspaces(_tables(spark, root).workspaces)


def normalize_workspaces(spark: SparkSession, root: str) -> DataFrame:
    return ws.normalize_workspaces(_tables(spark, root).workspaces)


def classify_tier(spark: SparkSession, root: str) -> DataFrame:
    return ws.audit_tiers(_tables(spark, root).workspaces).drop("is_deprecated")


def flag_deprecated(spark: SparkSession, root: str) -> DataFrame:
    return ws.audit_tiers(_tables(spark, root).workspaces).drop("workspace_environment")


def classify_tier_seed(spark: SparkSession, root: str) -> DataFrame:
    return ws.seed_tiers(_tables(spark, root).workspaces)


def classifier_disagreement(spark: SparkSession, root: str) -> DataFrame:
    return ws.classifier_disagreement(_tables(spark, root).workspaces)


# --- audit path -----------------------------------------------------------

def audit_events(spark: SparkSession, root: str) -> DataFrame:
    return audit_src.audit_events(_tables(spark, root).audit_log)


def lifecycle_events(spark: SparkSession, root: str) -> DataFrame:
    return audit_src.lifecycle_events(_tables(spark, root).audit_log)


def dedupe_audit_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated log to its own table, partitioned by day, and return it."""
    t = _tables(spark, root)
    location = new_location(spark, "audit-log-deduplicated")
    path = inv.write_version(audit_src.dedupe_audit_log(t.audit_log), location,
                             columns=t.audit_log.columns, partition_by=["event_date"])
    return spark.read.parquet(path).select(t.audit_log.columns)


def high_water_mark_job(spark: SparkSession, root: str,
                        floor: datetime = DEFAULT_FLOOR) -> DataFrame:
    return high_water_mark_frame(_state(_tables(spark, root)), floor)


def events_since_job(spark: SparkSession, root: str, floor: datetime = DEFAULT_FLOOR) -> DataFrame:
    t = _tables(spark, root)
    mark = high_water_mark(_state(t), floor)
    return events_since(audit_src.lifecycle_events(t.audit_log), mark)


def rollup_events_job(spark: SparkSession, root: str) -> DataFrame:
    return rollup_events(events_since_job(spark, root))


def enrich_workspace_job(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return enrich_workspace(rollup_events_job(spark, root),
                            ws.running_workspace_dimension(t.workspaces))


def shape_audit_rows_job(spark: SparkSession, root: str,
                         run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    return shape_audit_rows(enrich_workspace_job(spark, root), run_ts)


def _audit_plan(spark: SparkSession, root: str, run_ts: datetime) -> DataFrame:
    t = _tables(spark, root)
    current = _state(t)
    return daily.audit_plan(current, shape_audit_rows_job(spark, root, run_ts))


def merge_plan_job(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    return merge.plan_actions(_audit_plan(spark, root, run_ts))


def merge_metrics_job(spark: SparkSession, root: str,
                      run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    return merge.merge_metrics(_audit_plan(spark, root, run_ts))


def change_feed_job(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    return merge.change_feed(_audit_plan(spark, root, run_ts), merge.AUDIT_POLICY, run_ts)


def change_feed_replay(spark: SparkSession, root: str,
                       run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    t = _tables(spark, root)
    changes = change_feed_job(spark, root, run_ts)
    return merge.replay_change_feed(_state(t), changes)


def merge_audit_job(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    """The audit upsert of the stored inventory, written to a new location."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-merge-audit")
    result = daily.daily_sync(spark, t.path(DASHBOARD_STATE), location, t.audit_log,
                              t.workspaces, run_ts, report=False)
    return result.table


def daily_audit_sync(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS,
                     lookback: timedelta = timedelta(0)) -> DataFrame:
    """The daily job over the stored inventory; returns the table it wrote."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-daily")
    result = daily.daily_sync(spark, t.path(DASHBOARD_STATE), location, t.audit_log,
                              t.workspaces, run_ts, rules=t.alert_rules, lookback=lookback)
    return result.table


def lookback_sync(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS,
                  lookback: timedelta = LOOKBACK) -> DataFrame:
    return daily_audit_sync(spark, root, run_ts, lookback)


def daily_sync_restart(spark: SparkSession, root: str,
                       run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    """Run the daily job, then start it again with the same run time.

    The second run reads the first run's table, finds the mark at its own
    run time and writes the same rows again.
    """
    t = _tables(spark, root)
    location = new_location(spark, "inventory-restart")
    daily.daily_sync(spark, t.path(DASHBOARD_STATE), location, t.audit_log, t.workspaces,
                     run_ts, report=False)
    again = daily.daily_sync(spark, location, location, t.audit_log, t.workspaces, run_ts,
                             report=False)
    return again.table


def audit_only_backfill(spark: SparkSession, root: str,
                        run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    """First sync into an empty inventory: the whole log, no listing seed."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-backfill")
    inv.create_inventory(spark, location)
    result = daily.daily_sync(spark, location, location, t.audit_log, t.workspaces, run_ts,
                              report=False)
    return result.table


def daily_sync_replay(spark: SparkSession, root: str) -> DataFrame:
    """Seed from the first crawl, then one daily sync per day over the whole log."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-replay")
    seed.bootstrap(spark, location, t.workspaces, t.listing_pages, FIRST_CRAWL_RUN,
                   FIRST_CRAWL_TS)
    days = daily.replay_days(REPLAY_FIRST_DAY, REPLAY_LAST_DAY)
    return daily.replay_daily_syncs(spark, location, t.audit_log, t.workspaces, days,
                                    REPLAY_TIME, work_location=location + "-work")


def daily_run(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    """Sync the stored inventory, then write and return the messages its alerts send."""
    t = _tables(spark, root)
    return daily.daily_run(spark, t.path(DASHBOARD_STATE), new_location(spark, "inventory-daily-run"),
                           new_location(spark, "alert-messages"), t.audit_log, t.workspaces, t.alert_rules,
                           t.alert_evaluations, run_ts)


def _written_inventory(t: Tables) -> str:
    """The name of a new inventory after its first seed, a re-seed and a sync."""
    spark, name = t.spark, new_table_name()
    seed.bootstrap(spark, name, t.workspaces, t.listing_pages, FIRST_CRAWL_RUN, FIRST_CRAWL_TS)
    seed.upsert_snapshot(spark, name, _staged(t, SECOND_CRAWL_RUN, SECOND_CRAWL_TS).checkpoint(), SECOND_CRAWL_TS)
    daily.daily_sync(spark, name, name, t.audit_log, t.workspaces, SYNC_RUN_TS, rules=t.alert_rules)
    return name


def inventory_change_history(spark: SparkSession, root: str) -> DataFrame:
    """The stored changes of a new named inventory: its first seed, a re-seed and a sync."""
    return inv.read_changes(spark, _written_inventory(_tables(spark, root)))


def repair_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return repair.repair_inventory(spark, t.path(DASHBOARD_STATE), new_location(spark, "inventory-repaired"),
                                   t.audit_log, t.workspaces).table


def refresh_workspace_fields(spark: SparkSession, root: str, run_ts: datetime = SYNC_RUN_TS) -> DataFrame:
    t = _tables(spark, root)
    return upkeep.refresh_workspace_fields(spark, t.path(DASHBOARD_STATE), new_location(spark, "inventory-refreshed"),
                                           t.workspaces, run_ts)


def archive_deleted_dashboards(spark: SparkSession, root: str, run_id: int = SECOND_CRAWL_RUN,
                               run_ts: datetime = SECOND_CRAWL_TS) -> DataFrame:
    """Move the dashboards that the latest crawl no longer found to an archive; return the others."""
    t = _tables(spark, root)
    return upkeep.archive_deleted(spark, t.path(DASHBOARD_STATE), new_location(spark, "inventory-remaining"),
                                  new_location(spark, "inventory-archive"), t.workspaces,
                                  seed.run_pages(t.listing_pages, run_id), run_ts)


def restore_inventory(spark: SparkSession, root: str, version: int = 1) -> DataFrame:
    """Write an inventory three times, then undo all writes after ``version``."""
    name = _written_inventory(_tables(spark, root))
    return upkeep.restore_inventory(spark, name, version, SYNC_RUN_TS + timedelta(days=1))


def rebuild_check(spark: SparkSession, root: str, run_ts: datetime = CHECK_RUN_TS) -> DataFrame:
    """Rebuild the inventory from listing and log as of ``run_ts``, and compare the stored one with it."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-rebuilt")
    seed.bootstrap(spark, location, t.workspaces, t.listing_pages, FIRST_CRAWL_RUN, FIRST_CRAWL_TS)
    rebuilt = daily.daily_sync(spark, location, location, t.audit_log, t.workspaces, run_ts, until=run_ts, report=False)
    return compare.compare_inventories(rebuilt.table, repair.one_row_per_dashboard(_state(t)).drop("_removed"))


# --- alerts ---------------------------------------------------------------

def new_today(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    return alerts.new_today(_state(_tables(spark, root)), day)


def count_new_by_tier(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.count_new_by_tier(_state(t), t.alert_rules, day)


def run_summary(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    return alerts.run_summary(count_new_by_tier(spark, root, day))


def tier_notices(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.tier_notices(alerts.count_new_by_tier(_state(t), t.alert_rules, day),
                               t.alert_rules)


def evaluate_new_dashboards(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.evaluate_new_dashboards(_state(t), t.alert_rules, day)


def alert_rows(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.alert_rows(_state(t), t.alert_rules, day)


def alert_status(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.alert_status(_state(t), t.alert_rules, day)


def alert_messages(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    t = _tables(spark, root)
    return alerts.alert_messages(_state(t), t.alert_rules, day).select(
        "alert_name", "status", "n_rows", "subject", "body")


def tier_alert_run(spark: SparkSession, root: str, day: date = REPORT_DAY) -> DataFrame:
    """The four tier alerts of a day; the messages they send are written to their own table."""
    t = _tables(spark, root)
    run = alerts.tier_alert_run(_state(t), t.alert_rules, t.alert_evaluations, day)
    daily.write_messages(run, day, new_location(spark, "alert-messages"))
    return run


def alert_delivery_log(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return deliveries.alert_delivery_log(t.mail_log, t.alert_evaluations)


def missed_notifications(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return deliveries.missed_notifications(t.alert_evaluations, t.alert_rules, t.mail_log)


def alert_notifications(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return alerts.alert_notifications(t.alert_evaluations, t.alert_rules)


def notifications_at_interval(spark: SparkSession, root: str, interval: int = NOTIFY_SECONDS) -> DataFrame:
    """Which evaluations would have sent mail if every alert kept ``interval`` seconds between mails."""
    t = _tables(spark, root)
    rules = t.alert_rules.withColumn("policy", F.lit(str(interval)))
    return alerts.alert_notifications(t.alert_evaluations, rules)


def alert_history_summary(spark: SparkSession, root: str) -> DataFrame:
    return alerts.alert_history_summary(_tables(spark, root).alert_evaluations)


# --- listing and seed -----------------------------------------------------

def follow_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    return listing.follow_listing_pages(_tables(spark, root).listing_pages).drop(
        "failed", "workspace_name")


def crawl_report(spark: SparkSession, root: str) -> DataFrame:
    return listing.crawl_report(_tables(spark, root).listing_pages)


def crawl_workspaces(spark: SparkSession, root: str) -> DataFrame:
    """Records of every workspace whose paging succeeded; failed ones are stored with their status."""
    pages = _tables(spark, root).listing_pages
    outcomes = listing.crawl_outcomes(listing.follow_listing_pages(pages))
    failures = listing.crawl_failures(outcomes)
    inv.write_version(failures, new_location(spark, "crawl-failures"), columns=failures.columns)
    return listing.crawl_workspaces(pages)


def flatten_listing(spark: SparkSession, root: str) -> DataFrame:
    return listing.flatten_listing(listing.crawl_workspaces(_tables(spark, root).listing_pages)).drop(
        "workspace_name")


def parse_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return listing.parse_timestamps(flatten_listing(spark, root))


def listing_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable listing records to their own table and return it."""
    q = listing.listing_quarantine(listing.flatten_listing(
        listing.crawl_workspaces(_tables(spark, root).listing_pages)))
    location = new_location(spark, "listing-quarantine")
    return spark.read.parquet(inv.write_version(q, location, columns=q.columns))


def _staged(t: Tables, run_id: int, run_ts: datetime) -> DataFrame:
    pages = t.listing_pages.where(F.col("run_id") == F.lit(run_id))
    flat = listing.flatten_listing(listing.crawl_workspaces(pages))
    return listing.staged_rows(flat, t.workspaces, run_ts)


def stage_snapshot(spark: SparkSession, root: str, run_id: int = FIRST_CRAWL_RUN,
                   run_ts: datetime = FIRST_CRAWL_TS) -> DataFrame:
    return listing.key_checked(_staged(_tables(spark, root), run_id, run_ts))


def merge_snapshot(spark: SparkSession, root: str, run_id: int = SECOND_CRAWL_RUN,
                   run_ts: datetime = SECOND_CRAWL_TS) -> DataFrame:
    """The seed upsert of one crawl into the stored inventory, written anew."""
    t = _tables(spark, root)
    location = new_location(spark, "inventory-merge-snapshot")
    staged = _staged(t, run_id, run_ts).checkpoint()
    table, _ = seed.upsert_snapshot(spark, location, staged, run_ts, t.path(DASHBOARD_STATE))
    return table


def bootstrap_inventory(spark: SparkSession, root: str, run_id: int = FIRST_CRAWL_RUN,
                        run_ts: datetime = FIRST_CRAWL_TS) -> DataFrame:
    t = _tables(spark, root)
    location = new_location(spark, "inventory-bootstrap")
    return seed.bootstrap(spark, location, t.workspaces, t.listing_pages, run_id, run_ts).table


def crawl_and_seed(spark: SparkSession, root: str, run_id: int = SECOND_CRAWL_RUN,
                   run_ts: datetime = SECOND_CRAWL_TS) -> DataFrame:
    """Re-seed the stored inventory from a crawl into a table named in the catalog."""
    t = _tables(spark, root)
    return seed.crawl_and_seed(spark, new_table_name(), t.workspaces, t.listing_pages, run_id, run_ts,
                               t.path(DASHBOARD_STATE)).table


def inventory_count(spark: SparkSession, root: str, run_id: int = FIRST_CRAWL_RUN,
                    run_ts: datetime = FIRST_CRAWL_TS) -> DataFrame:
    t = _tables(spark, root)
    location = new_location(spark, "inventory-bootstrap")
    result = seed.bootstrap(spark, location, t.workspaces, t.listing_pages, run_id, run_ts)
    return result.table.agg(F.count(F.lit(1)).alias("n_rows"))


def seed_single_workspace(spark: SparkSession, root: str, host: str = SINGLE_HOST,
                          run_id: int = SECOND_CRAWL_RUN,
                          run_ts: datetime = SECOND_CRAWL_TS) -> DataFrame:
    t = _tables(spark, root)
    location = new_location(spark, "inventory-single-seed")
    return seed.seed_single_workspace(spark, t.path(DASHBOARD_STATE), location, t.workspaces,
                                      t.listing_pages, host, run_id, run_ts)


def resolve_workspace(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    hosts = t.listing_pages.select(F.col("request_host").alias("host"))
    return listing.resolve_workspace(hosts, t.workspaces)


def seed_reconcile(spark: SparkSession, root: str, run_id: int = SECOND_CRAWL_RUN,
                   run_ts: datetime = SECOND_CRAWL_TS) -> DataFrame:
    t = _tables(spark, root)
    listed = _staged(t, run_id, run_ts)
    scope = seed.crawl_scope_ids(t.workspaces, t.listing_pages, run_id)
    return checks.seed_reconcile(listed, scope, _state(t))


# --- inventory table ------------------------------------------------------

def create_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Create-if-absent at the stored inventory's location: it exists, so nothing changes."""
    t = _tables(spark, root)
    return inv.create_inventory(spark, t.path(DASHBOARD_STATE))


def read_inventory(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return inv.read_inventory(spark, t.path(DASHBOARD_STATE))


def validate_inventory_keys(spark: SparkSession, root: str) -> DataFrame:
    return checks.validate_inventory_keys(_state(_tables(spark, root)))


def inventory_by_tier(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_by_tier(_state(_tables(spark, root)))


def mixed_workspace_rows(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return checks.mixed_workspace_rows(_state(t), t.workspaces)


# --- quality and reports over the log -------------------------------------

def audit_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Write unusable lifecycle audit rows to their own table and return it."""
    t = _tables(spark, root)
    q = checks.audit_quarantine(t.audit_log, t.workspaces, _state(t))
    location = new_location(spark, "audit-quarantine")
    return spark.read.parquet(inv.write_version(q, location, columns=q.columns))


def missed_creates(spark: SparkSession, root: str, floor: datetime = DEFAULT_FLOOR) -> DataFrame:
    t = _tables(spark, root)
    state = _state(t)
    mark = high_water_mark(state, floor)
    return checks.missed_creates(audit_src.lifecycle_events(t.audit_log), state, mark)


def discarded_audit_keys(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return checks.discarded_audit_keys(events_since_job(spark, root), _state(t))


def new_dashboards_by_day(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.new_dashboards_by_day(audit_src.lifecycle_events(t.audit_log), t.workspaces)


def dashboard_status_history(spark: SparkSession, root: str) -> DataFrame:
    return history.dashboard_status_history(audit_src.lifecycle_events(_tables(spark, root).audit_log))


def active_dashboards_daily(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return history.active_dashboards_daily(audit_src.lifecycle_events(t.audit_log), t.workspaces,
                                           HISTORY_FIRST_DAY, HISTORY_LAST_DAY)


def decommission_worklist(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.decommission_worklist(_state(t), t.audit_log)


def embedded_credentials_review(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.embedded_credentials_review(_state(t), t.audit_log)


def workspace_activity_daily(spark: SparkSession, root: str) -> DataFrame:
    return reports.workspace_activity_daily(_tables(spark, root).audit_log)


def top_creators(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_creators(audit_src.lifecycle_events(_tables(spark, root).audit_log))


def stale_dashboards(spark: SparkSession, root: str, ref: datetime = STALE_REF) -> DataFrame:
    t = _tables(spark, root)
    return reports.stale_dashboards(_state(t), t.audit_log, ref)


def trashed_after_create(spark: SparkSession, root: str) -> DataFrame:
    return reports.trashed_after_create(
        audit_src.lifecycle_events(_tables(spark, root).audit_log))


def approx_distinct_viewers(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_distinct_viewers(_tables(spark, root).audit_log)


def approx_first_update_quantiles(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return reports.approx_first_update_quantiles(audit_src.lifecycle_events(t.audit_log),
                                                 t.workspaces)


def approx_hot_dashboards(spark: SparkSession, root: str) -> DataFrame:
    return reports.approx_hot_dashboards(_tables(spark, root).audit_log)


def read_input_files(spark: SparkSession, json_path: str, csv_path: str) -> DataFrame:
    """Both files read by suffix and stacked, with the format name in ``fmt``."""
    return read_input(spark, json_path).select(F.lit("json").alias("fmt"), "*").unionByName(
        read_input(spark, csv_path).select(F.lit("csv").alias("fmt"), "*"),
        allowMissingColumns=True)



def listing_drift(spark: SparkSession, root: str) -> DataFrame:
    return listing.listing_drift(_tables(spark, root).listing_pages, FIRST_CRAWL_RUN, SECOND_CRAWL_RUN)


def crawl_retry_waits(spark: SparkSession, root: str) -> DataFrame:
    return listing.crawl_retry_waits(_tables(spark, root).listing_pages)


def inventory_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.inventory_growth(_state(_tables(spark, root)))
