"""Inventories under a catalog name, their stored changes, repairs and work lists."""

from datetime import timedelta

import pytest
from builders import ts, workspaces
from asset_ledger import jobs
from asset_ledger.operators.checks import audit_quarantine, missed_creates, validate_inventory_keys
from asset_ledger.operators.merge import replay_change_feed
from asset_ledger.plans import  seed
from asset_ledger.session import new_table_name
from asset_ledger.sources import inventory as inv
from asset_ledger.sources.audit import lifecycle_events
from asset_ledger.sources.live import crawl_targets_frame, crawl_to_table
from compare import spark_rows
from test_live_crawl import scripted_fetch

NOW = ts(2026, 7, 1)


def test_a_live_crawl_seeds_a_named_inventory(spark, scratch):
    ws = workspaces(spark, [("7", "ok-prod", "https://ok.x.test/", "RUNNING"),
                            ("8", "bad-dev", "https://broken.x.test", "RUNNING")])
    pages = crawl_to_table(crawl_targets_frame(ws), scripted_fetch(), 3, f"{scratch}/pages", sleep=lambda s: None)
    name = new_table_name()
    result = seed.crawl_and_seed(spark, name, ws, pages, 3, NOW)
    rows = spark.table(name).collect()
    assert rows and {(r["workspace_id"], r["workspace_name"]) for r in rows} == {(7, "ok-prod")}
    assert [(r["request_host"], r["error_status"]) for r in result.report.where("failed").collect()] == [
        ("https://broken.x.test", 500)]
    assert inv.read_changes(spark, name).count() == len(rows) == result.row_count


def test_the_daily_run_repeats_its_messages(spark, odd):
    first, second = (spark_rows(jobs.daily_run(spark, odd)) for _ in range(2))
    assert first == second and max(first.values(), default=1) == 1
