"""Upserts of an inventory kept in parts; all rows are made up for the tests."""

from __future__ import annotations

from builders import inventory, workspaces
from asset_ledger.plans.daily import daily_sync
from asset_ledger.plans.seed import upsert_snapshot
from asset_ledger.sources import inventory as inv


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_a_stopped_write_leaves_all_parts(spark, scratch):
    from asset_ledger.plans.upsert import write_parts

    place = f"{scratch}/inventory"
    write_parts(inventory(spark, [{"dashboard_id": str(i)} for i in range(30)]), place, 4)
    first = inv.part_folders(spark, place)
    half = write_parts(inventory(spark, [{"dashboard_id": "1", "source": "lost"}]), place, 4)
    fs, path = inv._fs(spark, f"{half}/_SUCCESS")
    fs.delete(path, False)  # as if the write had been stopped
    assert inv.part_folders(spark, place) == first
    assert inv.read_inventory(spark, place).where("source is null").count() == 30
