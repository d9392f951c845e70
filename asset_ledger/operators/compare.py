"""Comparing two inventories that should be alike."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.schema import INVENTORY_COLUMNS

# What a dashboard is like; the other columns record which run wrote its row.
STATE_COLUMNS = [c for c in INVENTORY_COLUMNS if c not in ("first_seen_date", "source", "seed_timestamp")]
RANGES = 4096


def _ranges(inventory: DataFrame) -> DataFrame:
    """A digest of the rows of each of ``RANGES`` ranges of hashed ids, whatever their order."""
    row = F.xxhash64(*[F.struct(c) for c in STATE_COLUMNS])  # a struct tells a null from the column after it
    return inventory.select(_range().alias("range"), row.alias("row")).groupBy("range").agg(
        F.count(F.lit(1)).alias("rows"), F.bit_xor("row").alias("xor"), F.sum(F.col("row") % 2_147_483_647).alias("sum"))


def _range():
    return F.pmod(F.xxhash64("dashboard_id"), F.lit(RANGES))


def compare_inventories(expected: DataFrame, actual: DataFrame) -> DataFrame:
    """One row for each id that differs: ``dashboard_id``, ``difference`` and ``fields``.

    ``difference`` is ``missing`` (only expected), ``extra`` (only actual) or ``changed``, with
    the differing columns in table order.  Ids must be unique.  Only ranges of ids whose digests
    differ are joined, so two tables that are nearly alike shuffle few rows.
    """
    mine, theirs = _ranges(expected), _ranges(actual).withColumnsRenamed({"rows": "rows2", "xor": "xor2", "sum": "sum2"})
    alike = F.struct("rows", "xor", "sum").eqNullSafe(F.struct(F.col("rows2").alias("rows"), F.col("xor2").alias("xor"),
                                                               F.col("sum2").alias("sum")))
    suspect = [r["range"] for r in mine.join(theirs, "range", "full").where(~alike).select("range").collect()]

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.where(_range().isin(suspect)).select("dashboard_id", F.struct(*STATE_COLUMNS).alias(name))

    both = side(expected, "e").join(side(actual, "a"), "dashboard_id", "full")
    fields = F.filter(F.array(*[F.when(~F.col(f"e.{c}").eqNullSafe(F.col(f"a.{c}")), c) for c in STATE_COLUMNS]),
                      lambda c: c.isNotNull())
    absent = F.array().cast("array<string>")
    return both.where(~F.col("e").eqNullSafe(F.col("a"))).select(
        "dashboard_id", F.when(F.col("a").isNull(), "missing").when(F.col("e").isNull(), "extra").otherwise("changed")
        .alias("difference"), F.when(F.col("a").isNull() | F.col("e").isNull(), absent).otherwise(fields).alias("fields"))
