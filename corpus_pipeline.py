"""From raw documents to training sequences, in five stages.

Junk goes, then exact copies, then near copies; the rest is mixed to source weights
and packed into sequences.  Each stage takes all that the one before it kept, as a
table, so a run that stops can go on from the last table written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from asset_ledger.llm import exact_dedup, near_dedup, packing, quality, queries, source_mixing
from asset_ledger.llm.storage import store


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    labelled = queries.labelled_documents(queries.read(spark, sf_dir, "documents"),
                                          queries.read(spark, sf_dir, "labels"))
    return quality.drop_junk(docs, quality.learn_quality(labelled))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the source mix takes them, in training order."""
    return source_mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every piece, with its place in a training sequence."""
    return packing.assign_sequences(
        packing.token_pieces(docs, queries.tokenizer_file(), queries.END_TOKEN))


STAGES = [
    ("quality", drop_junk),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
