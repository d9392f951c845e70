"""Name the language of texts by the nearest centroid.

A text is a vector of hashed three-byte sequences of its letters, weighted by
inverse document frequency and scaled to length one.  Each language has several
centroids, clustered from a bounded sample of its texts, so that different kinds
of text may share a language.  The nearest centroid by cosine names the
language; a text farther from it than nearly all sampled texts were from theirs
is marked as rejected.  Document frequencies cover all training rows.

A null text or one without a letter is ``und`` with score 0.  Without any
training row every text is ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm.sampling import sample_by_key
from asset_ledger.llm.words import count_matrix, small_batches, text_bytes
from asset_ledger.llm.workers import map_arrow

WIDTH = 4096
TEXTS_PER_LANGUAGE = 400
CENTROIDS_PER_LANGUAGE = 4
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)


def _letters() -> np.ndarray:
    """Lower-case letters and bytes of longer characters stay; all else is a blank."""
    table = np.full(256, 32, dtype=np.uint32)
    table[128:] = np.arange(128, 256)
    table[97:123] = table[65:91] = np.arange(97, 123)
    return table


_LETTERS = _letters()


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    centroids: np.ndarray
    weights: np.ndarray
    farthest: float


def gram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed three-byte sequences; ``texts`` begin and end with a blank."""
    data, bounds = text_bytes(texts)
    if len(data) < 3:
        return np.zeros((len(texts), WIDTH), dtype=np.float32)
    letters = _LETTERS[data]
    tokens = np.zeros(len(data), dtype=np.uint32)
    tokens[:-2] = letters[:-2] * _FACTORS[0] + letters[1:-1] * _FACTORS[1] + letters[2:] * _FACTORS[2]
    tokens >>= np.uint32(32 - WIDTH.bit_length() + 1)
    counts = count_matrix(tokens, bounds, WIDTH)
    # Sequences that run from one text into the next do not count.
    for back in (1, 2):
        at = bounds[1:] - back
        counts[np.arange(len(texts)), tokens[at]] -= 1
    return counts


def _unit(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    vectors = np.log1p(counts) * weights
    lengths = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.maximum(lengths, 1e-12)


def _padded(text: str):
    return F.concat(F.lit(" "), F.coalesce(F.lower(text), F.lit("")), F.lit(" ")).alias("text")


def _document_frequencies(rows: DataFrame) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(WIDTH, dtype=np.int64), 0
        for batch in small_batches(batches):
            total += (gram_counts(batch.column("text")) > 0).sum(axis=0)
            n += batch.num_rows
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(WIDTH + 1), pa.int32()), pa.array(np.append(total, n))], names=["gram", "texts"])

    schema = T.StructType([T.StructField("gram", T.IntegerType()), T.StructField("texts", T.LongType())])
    sums = map_arrow(rows.select("text"), count, schema).groupBy("gram").agg(F.sum("texts").alias("texts"))
    found = np.zeros(WIDTH + 1, dtype=np.int64)
    for row in sums.collect():
        found[row["gram"]] = row["texts"]
    return found[:WIDTH], int(found[WIDTH])


def cluster(vectors: np.ndarray, k: int, steps: int = 10) -> np.ndarray:
    """Up to k unit centroids by cosine, the first ones chosen far apart."""
    chosen = [0]
    nearest = vectors @ vectors[0]
    while len(chosen) < min(k, len(vectors)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, vectors @ vectors[chosen[-1]])
    centroids = vectors[chosen]
    for _ in range(steps):
        member = np.argmax(vectors @ centroids.T, axis=1)
        sums = np.stack([vectors[member == c].sum(axis=0) for c in np.unique(member)])
        centroids = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
    return centroids


def learn_languages(rows: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    language: str = "lang", per_language: int = TEXTS_PER_LANGUAGE,
                    centroids: int = CENTROIDS_PER_LANGUAGE) -> LanguageModel:
    """Learn from rows with a text and a language.

    About ``per_language`` texts of each language reach the driver, as vectors.
    """
    known = rows.where(F.col(text).isNotNull() & F.col(language).isNotNull()).select(
        F.col(doc_id).alias("doc_id"), F.col(language).alias("language"), _padded(text))
    frequency, n = _document_frequencies(known)
    weights = np.log((1 + n) / (1 + frequency)).astype(np.float32) + np.float32(1e-3)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            unit = _unit(gram_counts(batch.column("text")), weights).astype(np.float16)
            yield pa.RecordBatch.from_arrays(
                [batch.column("language"), pa.array([u.tobytes() for u in unit], pa.binary())],
                names=["language", "vector"])

    schema = T.StructType([T.StructField("language", T.StringType()), T.StructField("vector", T.BinaryType())])
    sample = map_arrow(sample_by_key(known, "doc_id", "language", per_language)
                       .select("language", "text"), vectors, schema).toPandas()
    names, found, distances = [], [], [np.zeros(1)]
    for name, group in sample.groupby("language", sort=True):
        own = np.stack([np.frombuffer(v, dtype=np.float16) for v in group["vector"]]).astype(np.float32)
        own = own[np.argsort(own @ own.sum(axis=0), kind="stable")]
        middle = cluster(own, centroids)
        names += [name] * len(middle)
        found.append(middle)
        distances.append(1 - (own @ middle.T).max(axis=1))
    return LanguageModel(names, np.concatenate(found) if found else np.zeros((0, WIDTH), np.float32),
                         weights, float(np.quantile(np.concatenate(distances), 0.999)))


def name_languages(docs: DataFrame, model: LanguageModel, doc_id: str = "doc_id",
                   text: str = "text") -> DataFrame:
    """doc_id, lang_pred, score (cosine to the nearest centroid) and rejected, for every row."""
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("lang_pred", T.StringType()),
        T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType())])
    names = np.array([*model.languages, "und"], dtype=object)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            known = batch.column("has_letter").to_numpy(zero_copy_only=False) & bool(model.languages)
            best, score = np.full(len(known), len(names) - 1), np.zeros(len(known))
            if known.any():
                near = _unit(gram_counts(batch.column("text")), model.weights) @ model.centroids.T
                best = np.where(known, near.argmax(axis=1), best)
                score = np.where(known, near.max(axis=1), 0).clip(0, 1).astype(np.float64)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score),
                 pa.array(1 - score > model.farthest)], names=schema.names)

    rows = docs.select(F.col(doc_id).alias("doc_id"), _padded(text),
                       F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    return map_arrow(rows, predict, schema)
