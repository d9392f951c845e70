"""Reports and checks over the audit log and the inventory, on made-up rows with known answers."""

from __future__ import annotations

import json

import pytest

from asset_ledger.operators import checks
from asset_ledger.plans import seed
from asset_ledger.sources import inventory as inv
from asset_ledger.sources.audit import lifecycle_events
from asset_ledger.sources.workspaces import classifier_disagreement
from builders import inventory, pages, ts, workspaces

CREATE, UPDATE, TRASH, VIEW = "createDashboard", "updateDashboard", "trashDashboard", "getDashboard"


def found(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_a_listing_is_compared_with_the_inventory(spark):
    listed = inventory(spark, [{"dashboard_id": i, "workspace_id": 1, "lifecycle_status": s} for i, s in (
        ("new", "ACTIVE"), ("same", None), ("changed", "TRASHED"), ("unknown", None))])
    stored = inventory(spark, [{"dashboard_id": i, "workspace_id": w, "lifecycle_status": s} for i, w, s in (
        ("same", 1, None), ("changed", 5, "ACTIVE"), ("changed", 1, "TRASHED"), ("unknown", 1, "ACTIVE"),
        ("unlisted", 1, "ACTIVE"), ("elsewhere", 5, "ACTIVE"), ("nowhere", None, "ACTIVE"))])
    scope = spark.createDataFrame([(1,), (1,)], "workspace_id long")
    assert found(checks.seed_reconcile(listed, scope, stored)) == [
        ("changed", 1, "status_differs", "ACTIVE", "TRASHED"), ("new", 1, "missing_in_inventory", None, "ACTIVE"),
        ("unknown", 1, "status_differs", "ACTIVE", None), ("unlisted", 1, "missing_in_listing", "ACTIVE", None)]


def test_one_workspace_is_seeded_or_nothing_is_written(spark, scratch):
    ws = workspaces(spark, [("7", "team-prod", "https://w.x.test/", "RUNNING")])
    body = json.dumps({"dashboards": [{"dashboard_id": "old", "parent_path": "/p", "lifecycle_status": "TRASHED"},
                                      {"dashboard_id": "new", "lifecycle_status": "ACTIVE"}]})
    crawl = pages(spark, [("https://w.x.test", 1, 1, 200, body), ("https://v.x.test", 1, 1, 403, "{}")])
    source = inv.write_version(inventory(spark, [{"dashboard_id": "old", "workspace_name": "kept", "source": "AUDIT_LOG"},
                                                 {"dashboard_id": "other"}]), f"{scratch}/source")
    run = ts(2026, 10, 1)
    seed.seed_single_workspace(spark, source, f"{scratch}/target", ws, crawl, "https://w.x.test", 1, run)
    got = inv.read_inventory(spark, f"{scratch}/target").select(
        "dashboard_id", "parent_path", "lifecycle_status", "workspace_name", "workspace_id", "source")
    assert found(got) == [("new", None, "ACTIVE", "team-prod", 7, "API_SEED"),
                          ("old", "/p", "TRASHED", "kept", None, "AUDIT_LOG"), ("other", None, None, None, None, None)]
    for host in ("https://v.x.test", "https://silent.x.test"):
        with pytest.raises(seed.CrawlFailed):
            seed.seed_single_workspace(spark, source, f"{scratch}/failed", ws, crawl, host, 1, run)
    assert not inv.exists(spark, f"{scratch}/failed")


def test_workspaces_that_both_rule_sets_treat_alike_are_left_out(spark):
    names = ["test-x", "sit-x-dev", "x-prod-sit", "x-prod", "dev-x", None]
    ws = workspaces(spark, [(str(i), n, None, "CANCELLED") for i, n in enumerate(names)])
    assert found(classifier_disagreement(ws).drop("workspace_id")) == [
        ("sit-x-dev", "SIT", True, "Dev", False), ("test-x", "Test", False, "Unclassified", False),
        ("x-prod-sit", "Production", True, "Production", False)]
