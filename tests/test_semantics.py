"""Edge cases of the update rules, paging, alerts and parsing, on hand-made rows."""

from __future__ import annotations

import json
from datetime import date, timedelta

import pytest

from asset_ledger.functions.tiers import classify_tier, classify_tier_seed, flag_deprecated
from asset_ledger.functions.tiers import flag_deprecated_seed
from asset_ledger.operators import alerts, merge
from asset_ledger.operators.audit import (
    enrich_workspace, events_since, rollup_events, shape_audit_rows,
)
from asset_ledger.schema import DEFAULT_FLOOR
from asset_ledger.sources import inventory as inv
from asset_ledger.sources import listing
from asset_ledger.sources.audit import lifecycle_events
from asset_ledger.sources.workspaces import dedupe_workspaces, running_workspace_dimension
from builders import inventory, pages, rules, ts, workspaces

RUN = ts(2027, 1, 1, 13, 0, 46)


def _tiers(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    seed_tier = classify_tier_seed("n")
    return [tuple(r) for r in df.select(
        classify_tier("n"), flag_deprecated("n"), seed_tier, flag_deprecated_seed(seed_tier)
    ).collect()]


def test_tier_rules_disagree_as_documented(spark):
    got = _tiers(spark, ["cat", "sit", "dev", "test-dev", "prod", "preprod", "x_prod", None,
                         "test-x", "sit-x-dev", "x-prod-sit", "X-DEV-WEST", "xdevsit",
                         " x-prod ", "x-prød", "dev-x"])
    assert [g[0] for g in got] == [
        "Test", "SIT", "Dev", "Test", "Production", "Unclassified", "Unclassified",
        "Unclassified", "Test", "SIT", "Production", "Dev", "SIT", "Unclassified",
        "Unclassified", "Dev"]
    assert [g[2] for g in got] == [
        "Unclassified", "Unclassified", "Unclassified", "Dev", "Production", "Unclassified",
        "Unclassified", "Unclassified", "Unclassified", "Dev", "Production", "Dev", "SIT",
        "Unclassified", "Unclassified", "Dev"]
    assert [g[1] for g in got][9:13] == [True, True, False, True]
    assert got[10][3] is False and got[12][3] is True and got[7][1] is False


def _sync_source(spark, events, ws, mark=DEFAULT_FLOOR):
    since = events_since(lifecycle_events(events), mark)
    return shape_audit_rows(enrich_workspace(rollup_events(since),
                                             running_workspace_dimension(ws)), RUN)


WS = [("100", "app-prod", "https://a.x.test", "RUNNING"),
      ("200", "old-dev", "https://b.x.test", "CANCELLED")]


def _by_id(df):
    return {r["dashboard_id"]: r for r in df.collect()}


def test_snapshot_upsert_overwrites_blindly_and_rejects_bad_keys(spark, scratch):
    target = inventory(spark, [{"dashboard_id": "d1", "parent_path": "/p",
                                "update_time": ts(2026, 5, 1), "source": "API_SEED",
                                "seed_timestamp": ts(2026, 1, 1)}])
    staged = inventory(spark, [{"dashboard_id": "d1", "parent_path": None,
                                "update_time": ts(2026, 1, 1), "source": "API_SEED",
                                "seed_timestamp": ts(2026, 6, 1)}])
    row = merge.merge_snapshot(target, staged).collect()[0]
    assert row["parent_path"] is None and row["update_time"].month == 1
    assert row["seed_timestamp"].month == 1
    for bad in (["d1", "d1"], [None]):
        staged = inventory(spark, [{"dashboard_id": k} for k in bad])
        location = f"{scratch}/t"
        with pytest.raises(Exception):
            inv.write_version(merge.merge_snapshot(target, staged), location)
        assert inv.current_version(spark, location) is None


def _flat(spark, records):
    body = json.dumps({"dashboards": records})
    p = pages(spark, [("https://a.x.test", 1, 1, 200, body)])
    return listing.flatten_listing(listing.crawl_workspaces(p))


def test_flatten_keeps_json_null_status_and_reads_creator_shapes(spark):
    recs = [{"dashboard_id": "a"},
            {"dashboard_id": "b", "lifecycle_status": None, "creator": {}},
            {"dashboard_id": "c", "creator": "plain@x.test", "lifecycle_status": "TRASHED"},
            {"dashboard_id": "d", "creator": {"user_name": "o@x.test"}, "extra": 1}]
    rows = {r["dashboard_id"]: r for r in _flat(spark, recs).collect()}
    assert rows["a"]["lifecycle_status"] == "ACTIVE"
    assert rows["b"]["lifecycle_status"] is None and rows["b"]["creator_user_name"] is None
    assert rows["c"]["creator_user_name"] == "plain@x.test"
    assert rows["d"]["creator_user_name"] == "o@x.test"


def test_paging_retries_and_stops(spark):
    ok = json.dumps({"dashboards": [{"dashboard_id": "x"}], "next_page_token": "t"})
    last = json.dumps({"dashboards": [{"dashboard_id": "y"}]})
    empty_with_token = json.dumps({"dashboards": [], "next_page_token": "t"})
    rl = json.dumps({"error_code": "REQUEST_LIMIT_EXCEEDED"})
    rows = [
        ("https://r.x.test", 1, 1, 429, rl), ("https://r.x.test", 1, 2, 429, rl),
        ("https://r.x.test", 1, 3, 200, last),
        *[("https://f.x.test", 1, a, 429, rl) for a in range(1, 6)],
        ("https://e.x.test", 1, 1, 500, "{}"),
        ("https://s.x.test", 1, 1, 200, ok), ("https://s.x.test", 2, 1, 200, empty_with_token),
        ("https://s.x.test", 3, 1, 200, ok),
        ("https://p.x.test", 1, 1, 200, ok), ("https://p.x.test", 2, 1, 500, "{}"),
    ]
    p = pages(spark, rows)
    followed = {(r["request_host"], r["page_no"]): r for r in
                listing.follow_listing_pages(p).collect()}
    assert followed[("https://r.x.test", 1)]["attempts"] == 3
    assert followed[("https://s.x.test", 2)]["final"] is True
    assert ("https://s.x.test", 3) not in followed
    report = {r["request_host"]: r for r in listing.crawl_report(p).collect()}
    assert report["https://f.x.test"]["failed"] and report["https://f.x.test"]["error_status"] == 429
    assert report["https://e.x.test"]["error_status"] == 500
    assert report["https://p.x.test"]["failed"] and report["https://p.x.test"]["records"] == 0
    assert report["https://s.x.test"]["pages"] == 2 and report["https://s.x.test"]["records"] == 1
    crawled = {r["request_host"] for r in listing.crawl_workspaces(p).collect()}
    assert crawled == {"https://r.x.test", "https://s.x.test"}


def test_new_today_boundaries_and_alert_rows(spark):
    day = date(2026, 12, 1)
    inv_rows = inventory(spark, [
        {"dashboard_id": "before", "lifecycle_status": "ACTIVE", "workspace_environment": "SIT",
         "create_time": ts(2026, 1, 1), "seed_timestamp": ts(2026, 11, 30, 23, 59, 59, 999999)},
        {"dashboard_id": "s1", "lifecycle_status": "ACTIVE", "workspace_environment": "SIT",
         "create_time": ts(2026, 1, 1, 5, 6, 59), "seed_timestamp": ts(2026, 12, 1)},
        {"dashboard_id": "s2", "lifecycle_status": "ACTIVE", "workspace_environment": "SIT",
         "create_time": None, "seed_timestamp": ts(2026, 12, 1, 8)},
        {"dashboard_id": "p1", "lifecycle_status": "ACTIVE",
         "workspace_environment": "Production", "create_time": ts(2026, 2, 1),
         "seed_timestamp": ts(2026, 12, 1, 9)},
        {"dashboard_id": "u1", "lifecycle_status": "ACTIVE",
         "workspace_environment": "Unclassified", "seed_timestamp": ts(2026, 12, 1, 9)},
    ])
    r = rules(spark)
    counts = {row["tier"]: row["new_dashboards"] for row in
              alerts.count_new_by_tier(inv_rows, r, day).collect()}
    assert counts == {"SIT": 2, "Test": 0, "Dev": 0, "Production": 1}
    summary = alerts.run_summary(alerts.count_new_by_tier(inv_rows, r, day)).first()[0]
    assert summary == "TRIGGERED: SIT=2, Production=1"
    ranked = alerts.alert_rows(inv_rows, r, day).collect()
    assert sorted((x["tier"], x["rank"], x["dashboard_id"]) for x in ranked) == [
        ("Production", 1, "p1"), ("SIT", 1, "s1")]
    assert [x["created_at"] for x in ranked if x["dashboard_id"] == "s1"] == ["2026-01-01 05:06"]
    empty = alerts.count_new_by_tier(inv_rows, r, date(2026, 12, 5))
    assert alerts.run_summary(empty).first()[0] == "OK"
    status = alerts.alert_status(inv_rows, r, date(2026, 12, 5)).collect()
    assert {s["status"] for s in status} == {"OK"} and len(status) == 4


def test_alert_messages_fill_every_placeholder(spark):
    rows = inventory(spark, [
        {"dashboard_id": f"d{i}", "lifecycle_status": "ACTIVE", "workspace_environment": "Dev",
         "create_time": ts(2026, 1, 1, 0, i), "seed_timestamp": ts(2026, 12, 1, 1),
         "workspace_name": "a|b"} for i in range(7)])
    msgs = {m["alert_name"]: m for m in
            alerts.alert_messages(rows, rules(spark), date(2026, 12, 1), max_rows=5).collect()}
    dev = msgs["new_dev"]
    assert dev["subject"] == "new_dev - TRIGGERED"
    assert "@ALERT" not in dev["body"] and "@QUERY" not in dev["body"]
    assert "and 2 more rows" in dev["body"] and "a\\|b" in dev["body"]
    assert dev["body"].index("d6") < dev["body"].index("d5")
    assert msgs["new_sit"]["subject"] == "new_sit - OK"


def test_notification_policies(spark):
    from builders import EVAL_SCHEMA
    ev = spark.createDataFrame(
        [(i, name, ts(2026, 6, i, 12, 30), s, 1)
         for name in ("new_sit", "new_dev")
         for i, s in enumerate(["TRIGGERED", "TRIGGERED", "OK", "TRIGGERED"], start=1)],
        EVAL_SCHEMA)
    r = rules(spark, {"new_dev": "once"})
    got = alerts.alert_notifications(ev, r).collect()
    days = {}
    for g in got:
        days.setdefault(g["alert_name"], set()).add(g["evaluated_at"].day)
    assert days == {"new_sit": {1, 2, 4}, "new_dev": {1, 4}}
    assert len(got) == 2 * 5


def test_resolve_and_dedupe_workspaces(spark):
    ws = workspaces(spark, [("5", "same", "https://a.x.test/", "RUNNING"),
                            ("12", "same", "https://b.x.test", "RUNNING"),
                            ("7", None, None, "RUNNING")])
    kept = {r["workspace_name"]: r["workspace_id"] for r in dedupe_workspaces(ws).collect()}
    assert kept == {"same": "12", None: "7"}
    hosts = spark.createDataFrame([("https://a.x.test",), ("https://abc.x.test",), ("",)],
                                  "host string")
    got = {r["host"]: r for r in listing.resolve_workspace(hosts, ws).collect()}
    assert got["https://a.x.test"]["workspace_id"] == 5
    assert got["https://abc.x.test"]["workspace_name"] == "abc"
    assert got["https://abc.x.test"]["workspace_id"] is None
    assert got[""]["workspace_name"] == "unknown"


@pytest.mark.parametrize("bad", [["d2", "d2"], [None]])
def test_upserts_reject_bad_keys_and_write_nothing(spark, scratch, bad):
    target = inventory(spark, [{"dashboard_id": "d1", "source": "API_SEED"}])
    staged = inventory(spark, [{"dashboard_id": k, "create_time": ts(2026, 1, 1)} for k in bad])
    for upsert in (merge.merge_snapshot, merge.merge_audit):
        location = f"{scratch}/{upsert.__name__}"
        with pytest.raises(Exception, match="null or repeated source key"):
            inv.write_version(upsert(target, staged), location)
        assert inv.current_version(spark, location) is None


def test_staged_keys_are_checked_even_by_a_count(spark):
    rows = inventory(spark, [{"dashboard_id": "d"}, {"dashboard_id": "d"}, {"dashboard_id": None}])
    with pytest.raises(Exception, match="null or repeated dashboard_id"):
        listing.key_checked(rows).count()


def test_a_crawl_that_stops_short_keeps_its_records(spark):
    body = '{"dashboards": [{"dashboard_id": "a"}], "next_page_token": "more"}'
    rows = pages(spark, [("https://w.x.test", 1, 1, 200, body), ("https://v.x.test", 1, 1, 200, body),
                         ("https://v.x.test", 2, 1, 500, "{}")])
    report = {r["request_host"]: r for r in listing.crawl_report(rows).collect()}
    assert (report["https://w.x.test"]["failed"], report["https://w.x.test"]["records"]) == (False, 1)
    assert (report["https://v.x.test"]["failed"], report["https://v.x.test"]["error_status"]) == (True, 500)
    assert [r["request_host"] for r in listing.crawl_workspaces(rows).collect()] == ["https://w.x.test"]
