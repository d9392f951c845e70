"""Upkeep jobs on small tables with worked-out answers; all rows are made up for the tests."""

from __future__ import annotations

import json
from collections import Counter

from builders import inventory, pages, workspaces
from asset_ledger.operators.compare import compare_inventories
from asset_ledger.operators.merge import replay_change_feed
from asset_ledger.plans.repair import repair_inventory
from asset_ledger.schema import INVENTORY_COLUMNS
from asset_ledger.sources import inventory as inv
from asset_ledger.sources.listing import listing_drift


def rows(table):
    return Counter(map(tuple, table.select(INVENTORY_COLUMNS).collect()))


def stored(spark, scratch, table):
    place = f"{scratch}/inventory"
    inv.write_version(table, place)
    return place


def changes_lead_to(spark, place, before, after):
    return rows(replay_change_feed(before, inv.read_changes(spark, place))) == rows(after)


def test_inventories_are_compared_field_by_field(spark):
    same = [{"dashboard_id": f"s{i}", "parent_path": None if i % 2 else "/"} for i in range(50)]
    mine = inventory(spark, [*same, {"dashboard_id": "m"}, {"dashboard_id": "c", "creator_user_name": "A", "workspace_id": 1}])
    theirs = inventory(spark, [*same, {"dashboard_id": "e"}, {"dashboard_id": "c", "creator_user_name": "a", "source": "API_SEED"}])
    got = {tuple(map(str, r)) for r in compare_inventories(mine, theirs).collect()}
    assert got == {("m", "missing", "[]"), ("e", "extra", "[]"), ("c", "changed", "['creator_user_name', 'workspace_id']")}
    assert compare_inventories(mine, mine).count() == 0


def test_drift_of_listing_records(spark):
    old = [{"dashboard_id": "a", "creator": "u", "n": 1}, {"dashboard_id": "b", "creator": {"user_name": "u", "deep": {"x": [1]}}}]
    new = [{"dashboard_id": "a", "creator": {"user_name": None}, "n": 1.5, "tags": [], "on": True}, {"n": "1", "N": None}]
    runs = [pages(spark, [("https://h", 1, 1, 200, json.dumps({"dashboards": r}))]).selectExpr(
        "request_id", f"{n}L AS run_id", "* EXCEPT (request_id, run_id)") for n, r in ((1, old), (2, new))]

    def kinds(record, prefix=""):
        names = {str: "string", int: "number", float: "number", bool: "boolean", dict: "object", list: "array", type(None): "null"}
        for k, v in record.items():
            yield prefix + k, names[type(v)]
            if isinstance(v, dict):
                yield from kinds(v, f"{prefix}{k}.")

    a, b = (Counter(k for r in run for k in kinds(r)) for run in (old, new))
    want = {k: (a[k], b[k], "new" if not a[k] else "gone" if not b[k] else "kept") for k in a | b}
    got = listing_drift(runs[0].union(runs[1]), 1, 2).collect()
    assert {(r["key"], r["json_type"]): tuple(r)[2:] for r in got} == want and len(got) == len(want)
