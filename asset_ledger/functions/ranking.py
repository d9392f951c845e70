"""Row numbers within groups that stay balanced when one group is huge.

A ``row_number()`` window partitioned by a group key sorts each group in one
task, so a group holding a third of all rows lands on one executor.  Here the
rows are range-partitioned on (group, order) instead -- Spark samples the
keys, so a large group spans many partitions -- and sorted within each
partition.  ``monotonically_increasing_id`` then numbers each partition's
rows consecutively in sorted order; a small table of per-partition counts,
summed over earlier partitions of the same group, turns those local numbers
into ranks.  The numbered rows are checkpointed first so that a re-run task
sees exactly the same partition contents.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.session import checkpoint_root


def rank_within(df: DataFrame, group_cols: list[str], order: list[Column],
                rank_col: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... per group, following ``order``.

    ``order`` should make rows that tie distinguishable only when they are
    identical, for instance by ending with every remaining column; rows that
    tie on every sort key get consecutive ranks in an unspecified order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g).asc_nulls_first() for g in group_cols] + order
    numbered = (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    stats = numbered.groupBy("_pid", *group_cols).agg(
        F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = stats.select(
        F.col("_pid").alias("_o_pid"),
        *[F.col(g).alias(f"_o_{g}") for g in group_cols],
        "_first",
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"),
    )
    cond = reduce(lambda a, b: a & b,
                  [numbered["_pid"] == offsets["_o_pid"]]
                  + [numbered[g].eqNullSafe(offsets[f"_o_{g}"]) for g in group_cols])
    joined = numbered.join(offsets, cond, "inner")
    rank = (F.col("_mid") - F.col("_first") + F.col("_off") + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop(
        "_pid", "_mid", "_o_pid", "_first", "_off", *[f"_o_{g}" for g in group_cols])
