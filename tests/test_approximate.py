"""Approximate reports are within their stated error of exact brute-force answers."""

from __future__ import annotations

import collections
import math

from asset_ledger import jobs
from asset_ledger.schema import ACTION_CREATE, ACTION_UPDATE
from asset_ledger.sources.tables import load
from asset_ledger.functions.tiers import classify_tier
from asset_ledger.functions.hosts import workspace_id_long


def _close(a, b, rel=0.05):
    return abs(a - b) <= rel * abs(b) + 1e-9


def test_distinct_viewers_within_five_percent(spark, odd):
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_viewers(spark, odd).collect()}
    log = load(spark, odd, "audit_log").where("action_name = 'getDashboard'").select(
        "workspace_id", "event_time", "user_identity.email").collect()
    exact = collections.defaultdict(set)
    for ws, t, email in log:
        if email is not None:
            exact[(ws, t.strftime("%Y-%m"))].add(email.lower())
    assert set(got) == set(exact)
    assert all(_close(got[k], len(v)) for k, v in exact.items())


def test_hot_dashboards_within_five_percent(spark, odd):
    got = {r[0]: (r[1], r[2]) for r in jobs.approx_hot_dashboards(spark, odd).collect()}
    rows = load(spark, odd, "audit_log").where("service_name = 'dashboards'").select(
        "event_id", "request_params").collect()
    events = {}
    for event_id, params in rows:
        if params and params.get("dashboard_id") is not None:
            events[event_id] = params["dashboard_id"]
    counts = collections.Counter(events.values())
    n = sum(counts.values())
    for dash, c in counts.items():
        if c >= 0.0025 * n:
            assert dash in got and _close(got[dash][0], c) and _close(got[dash][1], c / n)
        if c < 0.002 * n:
            assert dash not in got


def test_first_update_quantiles_within_five_percent(spark, odd):
    got = {r[0]: r for r in jobs.approx_first_update_quantiles(spark, odd).collect()}
    ws = load(spark, odd, "workspaces").where("status = 'RUNNING'").select(
        workspace_id_long("workspace_id").alias("id"),
        classify_tier("workspace_name").alias("tier")).collect()
    tier_of = {r[0]: r[1] for r in ws}
    rows = jobs.lifecycle_events(spark, odd).collect()
    creates, updates = {}, collections.defaultdict(list)
    for r in rows:
        if r["action_name"] == ACTION_CREATE:
            key = (r["event_time"], r["workspace_id"])
            creates[r["dashboard_id"]] = min(creates.get(r["dashboard_id"], key), key)
        elif r["action_name"] == ACTION_UPDATE:
            updates[r["dashboard_id"]].append(r["event_time"])
    delays = collections.defaultdict(list)
    for d, (t, w) in creates.items():
        later = [u for u in updates[d] if u > t]
        if later:
            delays[tier_of.get(w)].append((min(later) - t).total_seconds())
    assert set(got) == set(delays)
    for tier, ds in delays.items():
        ds.sort()
        q = {p: ds[max(math.ceil(p * len(ds)) - 1, 0)] for p in (0.5, 0.95)}
        assert got[tier]["n"] == len(ds)
        assert _close(got[tier]["p50"], q[0.5]) and _close(got[tier]["p95"], q[0.95])
