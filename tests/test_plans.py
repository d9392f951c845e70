"""Physical plans: filters reach the scan, columns are pruned, no Python in batch jobs."""

from __future__ import annotations

from asset_ledger import jobs
from asset_ledger.operators.audit import events_since
from asset_ledger.sources.audit import dedupe_audit_log, lifecycle_events
from asset_ledger.sources.tables import Tables
from asset_ledger.schema import utc


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_bound_and_actions_reach_the_audit_scan(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    log = Tables(spark, sf0001).audit_log
    p = plan(events_since(lifecycle_events(log), utc(2026, 11, 1)))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "GreaterThan(event_time" in scan
    assert "In(action_name" in scan
    assert "source_ip_address" not in scan and "user_agent" not in scan


def test_report_day_is_a_pushed_timestamp_range(spark, sf0001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    scan = [line for line in plan(jobs.new_today(spark, sf0001)).split("\n")
            if "FileScan parquet" in line][0]
    assert "GreaterThanOrEqual(seed_timestamp" in scan and "LessThan(seed_timestamp" in scan


def test_dimension_join_is_broadcast_when_small(spark, sf0001):
    p = plan(jobs.enrich_workspace_job(spark, sf0001))
    assert "BroadcastHashJoin" in p


def test_batch_jobs_run_no_python(spark, sf0001):
    for job in (jobs.daily_audit_sync, jobs.alert_messages, jobs.stage_snapshot,
                jobs.workspace_activity_daily, jobs.approx_hot_dashboards, jobs.tier_alert_run):
        p = plan(job(spark, sf0001))
        for marker in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "MapInPandas",
                       "FlatMapGroupsInPandas"):
            assert marker not in p, (job.__name__, marker)


def test_tier_message_tables_limit_before_the_shuffle(spark, sf0001):
    p = plan(jobs.alert_messages(spark, sf0001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_the_sync_reads_a_log_stored_by_day_from_the_mark_on(spark, scratch, sf0001):
    from asset_ledger.plans.daily import log_from

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    Tables(spark, sf0001).audit_log.write.partitionBy("event_date").parquet(f"{scratch}/log")
    p = plan(lifecycle_events(log_from(spark.read.parquet(f"{scratch}/log"), utc(2026, 11, 1, 5))))
    assert "(event_date" in p.split("PartitionFilters:")[1].split("PushedFilters")[0]


def test_the_log_is_shuffled_once_to_drop_copies_and_lie_by_day(spark, sf0001):
    p = plan(dedupe_audit_log(Tables(spark, sf0001).audit_log))
    assert p.count("Exchange") == 1 and "Exchange rangepartitioning(event_date" in p
