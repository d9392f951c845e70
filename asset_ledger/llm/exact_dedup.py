"""Exact copies by sorting whole texts.

Spark samples splitters and range-partitions the texts by content; each
partition is sorted externally, so equal texts are neighbours, and every text is
compared in full with the one before it.  The splitters hold only the first
characters, a hash and the identifier, so that sampling long texts stays cheap
and a group of copies may spread over several partitions.  Parts of such a
group lie at the ends of neighbouring partitions; they are joined by SHA-256,
at most two parts a partition.

A null text counts as empty.  Of equal texts, exactly one row is kept: the one
with the smallest (or largest) identifier; null identifiers come last, and of
rows equal in both one is kept.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow
from asset_ledger.session import checkpoint_root

SPLITTER_CHARS = 32


def number_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the runs of equal neighbouring texts of one sorted partition."""
    run, before = -1, None
    for batch in batches:
        if not batch.num_rows:
            continue
        texts = batch.column("text")
        starts = np.ones(batch.num_rows, dtype=bool)
        starts[0] = before is None or not texts[0].equals(before)
        starts[1:] = pc.not_equal(texts[1:], texts[:-1]).to_numpy(zero_copy_only=False)
        runs = run + np.cumsum(starts)
        run, before = int(runs[-1]), texts[batch.num_rows - 1]
        columns = [c for c in batch.schema.names if c != "text"]
        yield pa.RecordBatch.from_arrays(
            [batch.column(c) for c in columns] + [pa.array(runs, pa.int64()), pa.array(starts)],
            names=[*columns, "run", "leads"])


def _sorted_runs(docs: DataFrame, doc_id: str, text: str, keep: str,
                 carried: list[str]) -> DataFrame:
    """Rows in content order: id, sha, part, run, leads and the carried columns c0, c1, ..."""
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    best_first = (F.asc_nulls_last if keep == "smallest" else F.desc_nulls_last)("id")
    rows = docs.select(
        F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"),
        *[F.col(c).alias(f"c{i}") for i, c in enumerate(carried)])
    splitter = [F.substring("text", 1, SPLITTER_CHARS), F.xxhash64("text")]
    ordered = (rows.repartitionByRange(*splitter, best_first)
               .sortWithinPartitions(*splitter, "text", best_first)
               .select("*", F.sha2("text", 256).alias("sha"),
                       F.spark_partition_id().alias("part")))
    schema = T.StructType([f for f in ordered.schema if f.name != "text"]
                          + [T.StructField("run", T.LongType()),
                             T.StructField("leads", T.BooleanType())])
    return map_arrow(ordered, number_runs, schema)


def _split_groups(runs: DataFrame) -> DataFrame:
    """Groups that lie in several partitions: at most two for each partition."""
    last = runs.groupBy("part").agg(F.max("run").alias("last_run"))
    ends = (runs.join(F.broadcast(last), "part").where("run = 0 or run = last_run")
            .groupBy("sha", "part").agg(F.count(F.lit(1)).alias("n"),
                                        F.max(F.when(F.col("leads"), F.struct("id"))).alias("id")))
    return (ends.groupBy("sha")
            .agg(F.sum("n").alias("whole_size"), F.min("part").alias("first_part"),
                 F.min_by("id.id", "part").alias("whole_keep"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1").drop("parts"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "smallest") -> DataFrame:
    """Every row with its group of equal texts.

    Columns: the identifier, ``keep_id`` (identifier of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256``.
    """
    runs = store(_sorted_runs(docs, doc_id, text, keep, []), "content-runs")
    group = Window.partitionBy("part", "run")
    sized = runs.select(
        "id", "sha", "part", "leads", F.count(F.lit(1)).over(group).alias("size"),
        F.max(F.when(F.col("leads"), F.struct("id"))).over(group)["id"].alias("keep"))
    joined = sized.join(F.broadcast(_split_groups(runs)), "sha", "left")
    whole = F.col("first_part").isNotNull()
    return joined.select(
        F.col("id").alias(doc_id),
        F.when(whole, F.col("whole_keep")).otherwise(F.col("keep")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & (~whole | (F.col("part") == F.col("first_part")))).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                keep: str = "smallest") -> DataFrame:
    """The rows that stay, with all their columns."""
    # A checkpoint holds whole texts only until the result has been used.
    checkpoint_root(docs.sparkSession)
    leaders = _sorted_runs(docs, doc_id, text, keep, docs.columns).where("leads").checkpoint()
    kept = (leaders.join(F.broadcast(_split_groups(leaders)), "sha", "left")
            .where("first_part is null or part = first_part"))
    return kept.select(*[F.col(f"c{i}").alias(c) for i, c in enumerate(docs.columns)])
