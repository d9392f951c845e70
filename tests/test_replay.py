"""The day-by-day replay stores what each day changed; all rows are made up for the tests."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from asset_ledger.sources import inventory as inv
from builders import inventory, workspaces

FIRST = date(2026, 2, 1)
AT = (13, 0, 46)


def rows(table):
    return sorted(map(tuple, table.collect()), key=str)


def test_readers_see_updates_until_the_next_version(spark, scratch):
    place = f"{scratch}/inventory"
    inv.write_version(inventory(spark, [{"dashboard_id": i, "source": "first"} for i in "abc"]), place)
    for source in ("second", "third"):
        inv.write_update(inventory(spark, [{"dashboard_id": "b", "source": source}]), place)
    stopped = inv.write_update(inventory(spark, [{"dashboard_id": "a", "source": "lost"}]), place)
    fs, path = inv._fs(spark, f"{stopped}/_SUCCESS")
    fs.delete(path, False)  # as if the write had been stopped
    found = inv.read_inventory(spark, place)
    assert sorted((r["dashboard_id"], r["source"]) for r in found.collect()) == [("a", "first"), ("b", "third"), ("c", "first")]
    assert inv.write_version(found.where("dashboard_id <> 'c'"), place).endswith("version-0000000005")
    assert inv.read_inventory(spark, place).count() == 2
    with pytest.raises(ValueError, match="can't take updates"):
        inv.write_update(found, f"{scratch}/nothing")
