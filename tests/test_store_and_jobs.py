"""The versioned table store, restarts of the daily job, and the replay."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from asset_ledger import jobs
from asset_ledger.plans import daily
from asset_ledger.schema import INVENTORY_COLUMNS, INVENTORY_SCHEMA
from asset_ledger.sources import inventory as inv
from asset_ledger.sources.tables import Tables
from builders import inventory
from compare import spark_rows

RUN = jobs.SYNC_RUN_TS


def test_create_inventory_is_idempotent_and_keeps_existing_tables(spark, scratch, sf0001):
    location = f"{scratch}/inv"
    first = inv.create_inventory(spark, location)
    assert first.count() == 0 and first.columns == INVENTORY_COLUMNS
    again = inv.create_inventory(spark, location)
    assert again.count() == 0 and inv.versions(spark, location) == [(0, True)]
    field = inv.read_inventory(spark, location).schema["dashboard_id"]
    assert field.metadata["comment"] == INVENTORY_SCHEMA["dashboard_id"].metadata["comment"]
    stored = Tables(spark, sf0001).path("dashboard_state")
    assert inv.create_inventory(spark, stored).count() == spark.read.parquet(stored).count()
    with pytest.raises(FileNotFoundError):
        inv.read_inventory(spark, f"{scratch}/nothing-here")


def test_failed_write_leaves_the_previous_version_current(spark, scratch):
    location = f"{scratch}/inv"
    inv.create_inventory(spark, location)
    rows = inventory(spark, [{"dashboard_id": str(i)} for i in range(3)])
    boom = rows.withColumn("dashboard_id", F.when(F.col("dashboard_id") == "2", F.raise_error(
        F.lit("stopped mid-write"))).otherwise(F.col("dashboard_id")))
    with pytest.raises(Exception):
        inv.write_version(boom, location)
    assert inv.current_version(spark, location) == 0
    assert inv.read_inventory(spark, location).count() == 0
    ok = inventory(spark, [{"dashboard_id": str(i)} for i in range(2)])
    inv.write_version(ok, location)
    assert inv.current_version(spark, location) == 2
    assert inv.read_inventory(spark, location).count() == 2


def test_daily_sync_rerun_after_completion_or_failure_changes_nothing(spark, scratch, sf0001):
    t = Tables(spark, sf0001)
    location = f"{scratch}/inv"
    first = daily.daily_sync(spark, t.path("dashboard_state"), location, t.audit_log,
                             t.workspaces, RUN, rules=t.alert_rules)
    assert first.metrics["num_deleted_rows"] == 0
    assert first.metrics["num_affected_rows"] == \
        first.metrics["num_updated_rows"] + first.metrics["num_inserted_rows"]
    assert isinstance(first.summary, str)
    reports = daily.read_run_reports(spark, location).collect()
    assert len(reports) == 1 and reports[0]["summary"] == first.summary
    assert reports[0]["num_inserted_rows"] == first.metrics["num_inserted_rows"]
    once = spark_rows(first.table)
    boom = first.table.withColumn("dashboard_id", F.raise_error(F.lit("stopped mid-write")))
    with pytest.raises(Exception):
        inv.write_version(boom, location)
    second = daily.daily_sync(spark, location, location, t.audit_log, t.workspaces, RUN)
    assert second.mark == RUN or first.metrics["num_inserted_rows"] == 0
    assert second.metrics["num_inserted_rows"] == 0
    assert spark_rows(second.table) == once


def test_lookback_zero_equals_the_daily_sync(spark, sf0001):
    a = jobs.lookback_sync(spark, sf0001, lookback=jobs.timedelta(0))
    b = jobs.daily_audit_sync(spark, sf0001)
    assert spark_rows(a) == spark_rows(b)


def test_replay_inserts_each_id_once_and_keeps_seed_rows(spark, sf0001):
    out = jobs.daily_sync_replay(spark, sf0001)
    ids = out.groupBy("dashboard_id").count().where("count > 1").count()
    assert ids == 0
    boot = jobs.bootstrap_inventory(spark, sf0001)
    assert boot.join(out, "dashboard_id", "left_anti").count() == 0
    audit_rows = out.where(F.col("source") == "AUDIT_LOG")
    assert audit_rows.where(F.col("create_time").isNull()).count() == 0
    assert audit_rows.where(F.to_date("seed_timestamp") != F.col("first_seen_date")).count() == 0


def test_replay_matches_a_naive_daily_loop(spark, scratch, odd):
    """Following the mark from insert counts gives the same table as reading it every day."""
    from datetime import date, datetime, time, timezone

    from asset_ledger.plans import seed

    t = Tables(spark, odd)
    days = daily.replay_days(date(2026, 6, 2), date(2026, 6, 21))
    fast, slow = f"{scratch}/fast", f"{scratch}/slow"
    for location in (fast, slow):
        seed.bootstrap(spark, location, t.workspaces, t.listing_pages, jobs.FIRST_CRAWL_RUN,
                       jobs.FIRST_CRAWL_TS)
    got = daily.replay_daily_syncs(spark, fast, t.audit_log, t.workspaces, days, (13, 0, 46))
    for day in days:
        run_ts = datetime.combine(day, time(13, 0, 46), tzinfo=timezone.utc)
        daily.daily_sync(spark, slow, slow, t.audit_log, t.workspaces, run_ts, until=run_ts,
                         report=False)
    assert spark_rows(got) == spark_rows(inv.read_inventory(spark, slow))


def test_the_newest_complete_version_is_current(spark, scratch):
    location = f"{scratch}/inv"
    rows = inventory(spark, [{"dashboard_id": "a"}])
    for _ in range(11):
        inv.write_version(rows, location)
    boom = rows.withColumn("dashboard_id", F.raise_error(F.lit("stopped mid-write")))
    with pytest.raises(Exception):
        inv.write_version(boom, location)
    listed = inv.versions(spark, location)
    assert [n for n, _ in listed] == list(range(1, 13)) and listed[-1] == (12, False)
    assert inv.current_version(spark, location) == 11


def test_a_creation_cut_short_is_repaired(spark, scratch):
    location = f"{scratch}/inv"
    broken = inventory(spark, [{"dashboard_id": "a"}]).withColumn(
        "dashboard_id", F.raise_error(F.lit("stopped mid-write")))
    with pytest.raises(Exception):
        inv.write_version(broken, location)
    with pytest.raises(FileNotFoundError):
        inv.read_inventory(spark, location)
    assert inv.create_inventory(spark, location).count() == 0
    assert inv.current_version(spark, location) == 2


def test_the_inventory_is_read_by_name(spark):
    inventory(spark, [{"dashboard_id": "a"}]).createOrReplaceTempView("inventory_by_name")
    assert inv.read_inventory(spark, "inventory_by_name").first()["dashboard_id"] == "a"
    with pytest.raises(FileNotFoundError):
        inv.read_inventory(spark, "no_such_inventory")


def test_syncs_return_the_table_they_wrote(spark, sf0001):
    for job in (jobs.merge_audit_job, jobs.audit_only_backfill, jobs.daily_sync_restart):
        files = job(spark, sf0001).inputFiles()
        assert files and all("/version-" in f for f in files), job.__name__
