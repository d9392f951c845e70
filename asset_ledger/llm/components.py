"""Connected components of links, and groups whose rows are compared in blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from asset_ledger.llm.storage import store

BLOCK_ROWS = 1024
# Total weight of a block's rows, for callers that weigh them (shingles of a text, for instance).
BLOCK_WEIGHT = 1_500_000


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Every step points the larger neighbours of each node, then the smaller ones,
    at the smallest node they know of, until each component is a star around its
    smallest node.  Chains shrink by a constant factor in each step, and neighbours
    are combined before they are shuffled, so nodes may have any number of them.
    """
    edges = store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        before = state
        both = edges.union(edges.select("b", "a"))
        smallest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
        larger = (both.join(smallest, "a").where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b"))
                  .distinct())
        roots = larger.groupBy("a").agg(F.min("b").alias("root"))
        edges = store(larger.join(roots, "a").select(F.explode(F.array(
            F.struct("a", F.col("root").alias("b")), F.struct(F.col("b").alias("a"), F.col("root").alias("b"))
        )).alias("link")).select("link.*").where("a <> b").distinct(), "links")


def in_cells(rows: DataFrame, group: list[str], key: str, block_rows: int = BLOCK_ROWS,
             weight: str | None = None, more_than: int = 1) -> DataFrame:
    """Rows of groups of over ``more_than`` rows, laid out so that any two of a group meet in one task.

    A group is dealt into blocks of about ``block_rows`` rows, or fewer where the column
    ``weight`` adds up to more than BLOCK_WEIGHT, and each pair of blocks is a cell (``row_block``, ``column_block``).  Rows of the same block are to be
    compared in the cell where both numbers are equal, others across the cell.
    The cells of a partition are sorted, each with its rows together.
    """
    total = F.sum(weight) if weight else F.lit(0)
    blocks = (rows.groupBy(*group).agg(F.count(F.lit(1)).alias("n"), total.alias("weight")).where(
        F.col("n") > more_than).select(*group, F.greatest(
            F.ceil(F.col("n") / block_rows), F.ceil(F.col("weight") / BLOCK_WEIGHT)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64(key), F.col("blocks")).cast("int")
    cells = (rows.join(blocks, group).withColumn("block", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("row_block", F.least("block", "other"))
             .withColumn("column_block", F.greatest("block", "other")).drop("other", "blocks"))
    place = [*group, "row_block", "column_block"]
    return cells.repartition(*place).sortWithinPartitions(*place)


def cells(batches: Iterator[pa.RecordBatch], group: list[str]) -> Iterator[pa.Table]:
    """The rows of each cell of a partition laid out by ``in_cells``."""
    keys, held, last = [*group, "row_block", "column_block"], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        changes = np.zeros(batch.num_rows - 1, dtype=bool)
        for column in columns:
            changes |= column[1:] != column[:-1]
        starts = [0, *(np.flatnonzero(changes) + 1), batch.num_rows]
        for a, b in zip(starts[:-1], starts[1:], strict=True):
            now = tuple(column[a] for column in columns)
            if held and now != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, b - a))
            last = now
    if held:
        yield pa.Table.from_batches(held)


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node reachable from each of n nodes by the links a-b."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return label
        label = new
