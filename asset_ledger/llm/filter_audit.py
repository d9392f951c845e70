"""How text filters interact: what each one removes, in every order in which they can run.

Five filters have 32 subsets.  A document becomes a 32-bit word whose bit ``s`` is set if
the document survives all filters of subset ``s``.  Counting the set bits of each position
over all documents of a part then tells how many survive each subset, and differences of
these counts answer every question about every order of the filters.  The bits are counted
with carry-save adders: three words of equal weight become one of that weight and one of
twice the weight, so that few words are left to be looked at bit by bit.

A null text counts as empty, a null part as the empty string.  Every row counts, also a
repeated one.  A document without a label is neither good nor toxic.  An empty table gives
an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow

LETTERS = "ABCDE"
SUBSETS = 1 << len(LETTERS)
FEWEST_WORDS = 200
SPACES = r"[\x20\x09-\x0D]+"

# The survival word of each combination of failed filters.
SURVIVAL = np.array([sum(1 << s for s in range(SUBSETS) if not s & failed) for failed in range(SUBSETS)],
                    dtype=np.uint32)


def text_failures(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """``doc_id``, ``part`` and, as bits of ``failed``, the filters that each text fails.

    A: under 200 words.  B: fewer than half of the words are distinct.  C: over 3% capital
    letters A-Z.  D: holds one of ``#$%&*|``.  E: equals the text of a smaller identifier; a
    row without an identifier is compared with none.
    """
    whole = F.coalesce(F.col(text), F.lit(""))
    split = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(part), F.lit("")).alias("part"),
                        whole.alias("text"), F.array_remove(F.split(whole, SPACES), "").alias("words"))
    conditions = [
        F.size("words") < FEWEST_WORDS,
        100 * F.size(F.array_distinct("words")) < 50 * F.size("words"),
        100 * F.length(F.regexp_replace("text", "[^A-Z]+", "")) > 3 * F.length("text"),
        F.col("text").rlike("[#$%&*|]"),
    ]
    bits = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(conditions)), F.lit(0))
    digests = store(split.select("doc_id", "part", bits.alias("own"), F.unhex(F.sha2("text", 256)).alias("sha")),
                    "filter-failures")
    # Joined on the identifier as well, a text with very many copies stays spread out.
    first = digests.groupBy("sha").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copy = F.col("first").isNull() & F.col("doc_id").isNotNull()
    return digests.join(first, ["doc_id", "sha"], "left").select(
        "doc_id", "part", (F.col("own") + F.when(copy, 1 << LETTERS.index("E")).otherwise(0)).alias("failed"))


def positional_counts(words: np.ndarray) -> np.ndarray:
    """How many of the words have each of the 32 bits set."""
    counts, weight = np.zeros(32, dtype=np.int64), 1
    while len(words):
        carries = []
        while len(words) > 2:
            third = len(words) // 3
            a, b, c = words[:third], words[third:2 * third], words[2 * third:3 * third]
            half = a ^ b
            carries.append(a & b | half & c)
            words = np.concatenate([half ^ c, words[3 * third:]])
        counts += weight * (words[:, None] >> np.arange(32, dtype=np.uint32) & 1).sum(axis=0, dtype=np.int64)
        words, weight = np.concatenate(carries) if carries else words[:0], 2 * weight
    return counts


def count_survivors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Survivors of every subset of filters, for each part and label of a batch."""
    for batch in batches:
        if not batch.num_rows:
            continue
        parts = batch.column("part").dictionary_encode()
        label = 2 * np.asarray(batch.column("good")).astype(np.int64) + np.asarray(batch.column("toxic"))
        group = 4 * np.asarray(parts.indices).astype(np.int64) + label
        order = np.argsort(group, kind="stable")
        groups, starts = np.unique(group[order], return_index=True)
        words = SURVIVAL[np.asarray(batch.column("failed"))[order]]
        alive = [positional_counts(w) for w in np.split(words, starts[1:])]
        yield pa.RecordBatch.from_arrays(
            [parts.dictionary.take(pa.array(groups // 4)), pa.array(groups & 2 > 0), pa.array(groups & 1 > 0),
             pa.array(alive, pa.list_(pa.int64()))], names=["part", "good", "toxic", "alive"])


def _subset(letters: Column) -> Column:
    """Number of the subset of filters that a string of letters names."""
    return sum((F.when(letters.contains(c), 1 << i).otherwise(0) for i, c in enumerate(LETTERS)), F.lit(0))


def audit_filters(failures: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step in it.

    ``failures`` comes from :func:`text_failures`; ``labels`` has ``doc_id``, ``quality`` (1 is
    good) and ``toxic`` (1 is toxic).  Columns: ``kept`` after the step, ``removed`` by it,
    ``redundant`` (fail its filter but went earlier), ``unique_fails`` (fail its filter only),
    ``good_lost``, ``toxic_lost``, and ``shapley``, what the filter removes over all orders.
    """
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"),
                                         F.max(F.col("toxic") == 1).alias("toxic"))
    marked = failures.join(marks, "doc_id", "left").select(
        "part", "failed", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("good", "toxic")])
    counted = map_arrow(marked, count_survivors, "part string, good boolean, toxic boolean, alive array<long>")

    def total(condition: str) -> Column:
        return F.array(*[F.sum(F.when(F.expr(condition), F.col("alive")[s]).otherwise(0)) for s in range(SUBSETS)])

    alive = counted.groupBy("part").agg(total("true").alias("all"), total("good").alias("good"),
                                        total("toxic").alias("toxic"))
    steps = (alive.withColumn("filter_order", F.explode(F.lit(["".join(p) for p in permutations(LETTERS)])))
             .withColumn("step", F.explode(F.lit(list(range(1, len(LETTERS) + 1)))))
             .withColumn("filter", F.expr("substr(filter_order, step, 1)"))
             .withColumn("before", _subset(F.expr("left(filter_order, step - 1)")))
             .withColumn("own", _subset(F.col("filter"))))

    def lost(group: str) -> Column:
        return F.get(group, F.col("before")) - F.get(group, F.col("before") + F.col("own"))

    everything, whole = F.lit(SUBSETS - 1), F.col("all")
    return steps.select(
        "part", "filter_order", "step", F.get(whole, F.col("before") + F.col("own")).alias("kept"),
        lost("all").alias("removed"), (whole[0] - F.get(whole, F.col("own")) - lost("all")).alias("redundant"),
        (F.get(whole, everything - F.col("own")) - F.get(whole, everything)).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"),
        F.sum(lost("all")).over(Window.partitionBy("part", "filter")).alias("shapley"))
