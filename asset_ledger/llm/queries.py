"""Jobs that apply each operator to a whole table of a folder of Parquet tables.

Every job takes a session and the folder with ``<table>.parquet`` per table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from asset_ledger.llm import (
    exact_dedup,
    filter_audit,
    language_id,
    near_dedup,
    packing,
    pii_surrogates,
    quality,
    sampling,
    source_mixing,
    text_likelihood,
    url_filter,
    vector_dedup,
)

# Every sequence of documents is separated by this token of the vocabulary.
END_TOKEN = 2
TOKENIZER = "word_bpe_49k.json"
SITE_RULES = (("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de/"),
              ("allow", "org/fr/"))


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def tokenizer_file(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that the training mix takes of each document, in training order."""
    plan = source_mixing.plan_mix(read(spark, root, "documents"))
    return (plan.withColumn("first_position", F.get("uses", F.lit(0))["position"])
            .drop("uses").orderBy("first_position", "doc_id"))


def pack_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Place of each piece of each document in sequences of 4096 tokens."""
    pieces = packing.token_pieces(read(spark, root, "documents"), tokenizer_file(), END_TOKEN)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_sequences(digests).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def filter_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether to crawl each page, by site rules and words that mark spam."""
    rules = [url_filter.site_rule(*r) for r in SITE_RULES]
    rules += url_filter.blocked_rules()
    return url_filter.judge_urls(read(spark, root, "pages").select("page_id", "url"), rules).drop("url")


def find_copies(spark: SparkSession, root: str) -> DataFrame:
    """Exact copies among all documents; the one with the largest doc_id stays."""
    return exact_dedup.mark_copies(read(spark, root, "documents"), keep="largest")


def _remainder(doc_id: str, parts: int):
    """Fold of a document: the checksum of its identifier's digits, modulo the number of folds."""
    return F.crc32(F.col(doc_id).cast("string")) % parts


def identify_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents")
    held_out = _remainder("doc_id", 4) == 2
    model = language_id.learn_languages(docs.where(~held_out))
    return language_id.name_languages(docs, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def labelled_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents outside the held-out fold that have a quality label, at most a sample's worth."""
    marks = sampling.sample_by_key(
        labels.where(F.col("quality").isin(0, 1) & (_remainder("doc_id", 3) != 1))
        .select("doc_id", "quality").dropDuplicates(["doc_id"]), "doc_id", "quality", quality.ROWS_PER_LABEL)
    return docs.select("doc_id", "text").join(F.broadcast(marks), "doc_id")


def score_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document, learned from two thirds of the labelled ones."""
    docs = read(spark, root, "documents")
    model = quality.learn_quality(labelled_documents(docs, read(spark, root, "labels")))
    return quality.score_quality(docs, model, ["doc_id"]).select(
        "doc_id", (_remainder("doc_id", 3) == 1).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def find_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word runs."""
    return near_dedup.near_copies(read(spark, root, "documents")).drop("text_hash")


def find_near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Embeddings of the same label with a cosine of 0.98 or more, and their groups."""
    return vector_dedup.near_vectors(read(spark, root, "embeddings"))


def replace_personal_data(spark: SparkSession, root: str, key: str = "change-this-key") -> DataFrame:
    """Every document with surrogates for personal data; pass a secret key of your own."""
    docs = read(spark, root, "documents").select("doc_id", "text")
    return pii_surrogates.replace_entities(docs, key)


def score_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """Log10 probability of every document, learned from six sevenths of them."""
    held_out = _remainder("doc_id", 7) == 2
    return text_likelihood.score_texts(read(spark, root, "documents"), ~held_out).select(
        "doc_id", (~F.col("learned_from")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def audit_filters(spark: SparkSession, root: str) -> DataFrame:
    """What five text filters remove from each language, in every order in which they can run."""
    return filter_audit.audit_filters(filter_audit.text_failures(read(spark, root, "documents")),
                                      read(spark, root, "labels"))
