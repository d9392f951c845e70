"""Mix sources to target weights along a curriculum that changes over the training run.

Each source gets a word target by weight, no more than a multiple of its own
size; what a capped source cannot use goes to the others by weight.  A phase
table says which share of its target each source spends in each phase of the
training run.  Integrating these weights gives every source's cumulative
demand; inverting the demand turns a document's place within its source into a
position in the training run, by which the documents are range-sorted.

Within a source, documents are taken in the order of a hash of their
identifier, again from the start when the target exceeds the source.  The last
document taken is cut where the target is met.  Running totals are formed in
two steps, over hash buckets and inside each, so a large source is spread over
the cluster.  Everything is DataFrame expressions.

A null text has no words, a null source is a source of its own that sorts last,
and a source without words has target 0.  Rows equal in identifier count each
for itself.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from asset_ledger.llm.storage import store

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
# Share of its target that a source of each weight spends in each quarter of the run.
PHASES = ((0.4, 0.3, 0.2, 0.1), (0.25, 0.25, 0.25, 0.25), (0.1, 0.2, 0.3, 0.4))
BUCKETS = 4096


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, budget: float = 1.5,
                   most: float = 2.0, phases: Sequence[Sequence[float]] = PHASES) -> DataFrame:
    """Target and phase demand of each source; ``sizes`` has (no_source, source, source_size).

    With sources sorted by size for their weight, those before some point are
    capped and the rest share what is left by weight: sums over the sorted
    sources find that point.  The table has one row for each source.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy("no_source", "source")
    place = (F.row_number().over(by_name) - 1) % len(weights)
    ranked = sizes.select(
        "*", place.alias("place"), F.element_at(F.array(*map(F.lit, weights)), place + 1).alias("w"),
        (F.sum("source_size").over(everything) * budget).alias("total"),
        (F.col("source_size") * F.lit(float(most))).alias("cap"))
    fullest_last = Window.orderBy(F.col("cap") / F.col("w"), "no_source", "source")
    level = ((F.col("total") - F.coalesce(F.sum("cap").over(
        fullest_last.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
        / F.sum("w").over(fullest_last.rowsBetween(0, Window.unboundedFollowing)))
    shared = ranked.withColumn("level", level)
    rate = F.max(F.when(F.col("level") * F.col("w") <= F.col("cap"), F.col("level"))).over(everything)
    targets = shared.withColumn("target", F.least(
        "cap", F.coalesce(rate * F.col("w"), F.col("cap"))))
    spends = [F.col("target") * F.element_at(F.array(*[F.lit(p[j]) for p in phases]), F.col("place") + 1)
              for j in range(len(phases[0]))]
    demand = targets.select("*", *[s.alias(f"spend{j}") for j, s in enumerate(spends)])
    return demand.select(
        "no_source", "source", "source_size", "target",
        F.array(*[F.struct(F.col(f"spend{j}").alias("own"),
                           F.sum(f"spend{j}").over(everything).alias("everyone"))
                  for j in range(len(spends))]).alias("phases"))


def _position(offset: Column, phases: int) -> Column:
    """Words that all sources spend before this one has spent ``offset`` words."""
    position, spent = F.lit(0.0), F.lit(0.0)
    for j in range(phases):
        own, everyone = F.col("phases")[j]["own"], F.col("phases")[j]["everyone"]
        done = F.when(own > 0, F.greatest(F.lit(0.0), F.least(F.lit(1.0), (offset - spent) / own))
                      ).otherwise((offset >= spent).cast("double"))
        position, spent = position + done * everyone, spent + own
    return position


def plan_mix(docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text",
             weights: Sequence[float] = WEIGHTS, budget: float = 1.5, most: float = 2.0,
             phases: Sequence[Sequence[float]] = PHASES, carry: bool = False) -> DataFrame:
    """One row for each document: doc_id, size, source_size, target, taken, uses.

    ``uses`` lists each time that the mix takes the document: the words taken and
    the position in the training run.  With ``carry``, ``row`` holds the
    document's own columns.
    """
    row = [F.struct(*[F.col(c) for c in docs.columns]).alias("row")] if carry else []
    sized = docs.select(
        F.col(doc_id).alias("doc_id"), F.col(source).isNull().alias("no_source"),
        F.coalesce(F.col(source), F.lit("")).alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.col(doc_id)).alias("draw"), *row,
    ).withColumn("bucket", F.pmod("draw", F.lit(BUCKETS)))
    if not carry:
        sized = store(sized, "document-sizes")
    # Words before each bucket of a source: one small row for each bucket.
    buckets = sized.groupBy("no_source", "source", "bucket").agg(F.sum("size").alias("words"))
    earlier = (Window.partitionBy("no_source", "source").orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    targets = source_targets(
        buckets.groupBy("no_source", "source").agg(F.sum("words").alias("source_size")),
        weights, budget, most, phases)
    starts = (buckets.withColumn("bucket_start", F.coalesce(F.sum("words").over(earlier), F.lit(0)))
              .drop("words").join(targets, ["no_source", "source"]))
    before = (Window.partitionBy("no_source", "source", "bucket").orderBy("draw", "doc_id", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    placed = (sized.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
              .join(starts, ["no_source", "source", "bucket"])
              .withColumn("start", F.col("bucket_start") + F.col("inside")))
    uses, passes = [], int(-(-most // 1))
    for n in range(passes):
        offset = F.col("start") + n * F.col("source_size")
        words = F.greatest(F.lit(0), F.least(F.col("size"), F.round("target").cast("long") - offset))
        uses.append(F.struct(words.alias("words"),
                             _position(offset.cast("double"), len(phases[0])).alias("position")))
    return placed.select(
        "doc_id", "size", "source_size", "target",
        F.aggregate(F.array(*uses), F.lit(0).cast("long"), lambda t, u: t + u["words"]).alias("taken"),
        F.filter(F.array(*uses), lambda u: u["words"] > 0).alias("uses"),
        *(["row"] if carry else []))


def first_words(text: Column, n: Column) -> Column:
    """The text up to the end of its n-th word."""
    return F.array_join(F.slice(F.regexp_extract_all(
        text, F.lit(r"([\x20\x09-\x0D]*" + WORD + ")"), F.lit(1)), F.lit(1), n.cast("int")), "")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", source: str = "source",
                    text: str = "text", **options) -> DataFrame:
    """The mix itself: documents as often as they are taken, in training order.

    Has the columns of ``docs``; a document cut at its source's target ends
    after the words taken.  Documents that are not taken are left out.
    """
    plan = plan_mix(docs, doc_id, source, text, carry=True, **options)
    uses = plan.select("row", "size", F.explode("uses").alias("use"))
    whole = F.col("use.words") >= F.col("size")
    columns = [F.when(whole, F.col("row")[c]).otherwise(first_words(F.col("row")[c], F.col("use.words")))
               .alias(c) if c == text else F.col("row")[c].alias(c) for c in docs.columns]
    place = F.struct("use.position", F.xxhash64(f"row.{doc_id}"))
    return (uses.withColumn("place", place).repartitionByRange("place")
            .sortWithinPartitions("place").select(*columns))
