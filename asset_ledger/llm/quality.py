"""Score documents for quality from random-indexing word vectors and a small network.

Each word counts twice: by its letters, and by its shape (runs of capitals, small
letters, digits and single symbols, and whether it repeats the word before).
Every such token has a fixed random index vector; its word vector adds the index
vectors of its neighbours in a sample of labelled texts.  A document is the mean
of its word vectors.  A network of two layers turns that into a score, and a
temperature fitted on texts kept aside makes the scores probabilities.

A null text counts as empty; a text without words gets the score of a zero
vector.  Without labelled rows of both kinds every score is 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm import words as W
from asset_ledger.llm.sampling import sample_by_key
from asset_ledger.llm.workers import map_arrow

TOKENS = 4096
DIMENSIONS = 64
ROWS_PER_LABEL = 4000
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def _shapes() -> np.ndarray:
    """Capitals, small letters with all longer characters, and digits are one sign each."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91], table[97:123], table[128:], table[48:58] = 1, 97, 97, 48
    table[list(W.SPACES)] = 32
    return table


_SHAPES = _shapes()


def index_vectors() -> np.ndarray:
    """A sparse random vector of -1, 0 and 1 for each token number."""
    random = np.random.Generator(np.random.PCG64(21))
    return random.choice(np.array([-1, 0, 0, 0, 0, 1], dtype=np.float32), (TOKENS, DIMENSIONS))


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token numbers of the letters and of the shape of each word, and each text's range of words."""
    data, bounds = W.text_bytes(texts)
    starts, words = W.word_starts(data, bounds)
    if not len(starts):
        return np.empty(0, np.int64), np.empty(0, np.int64), words
    letters = W.word_hashes(data, starts)
    signs = _SHAPES[data]
    keep = np.ones(len(signs), dtype=bool)
    keep[1:] = signs[1:] != signs[:-1]
    keep[starts] = True
    at = np.cumsum(keep) - 1
    shapes = W.word_hashes(signs[keep], at[starts])
    again = np.zeros(len(letters), dtype=bool)
    again[1:] = letters[1:] == letters[:-1]
    shapes[again] = W.mix(shapes[again] ^ _REPEATED)
    half = np.uint64(TOKENS // 2)
    return (letters % half).astype(np.int64), (shapes % half + half).astype(np.int64), words


def pooled(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text."""
    letters, shapes, words = tokens_of(texts)
    counts = W.count_matrix(letters, words, TOKENS) + W.count_matrix(shapes, words, TOKENS)
    return (counts @ vectors) / np.maximum(np.diff(words), 1)[:, None]


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    center: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, np.ndarray, np.ndarray, float]
    temperature: float

    def score(self, features: np.ndarray) -> np.ndarray:
        hidden, bias, out, out_bias = self.layers
        x = (features - self.center) / self.scale
        logit = np.tanh(x @ hidden + bias) @ out + out_bias
        return 1 / (1 + np.exp(-np.clip(logit / self.temperature, -50, 50)))


def _word_vectors(sample: DataFrame) -> np.ndarray:
    """Index vector of each token plus the mean of its neighbours' index vectors."""
    index = index_vectors()

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        near = np.zeros((TOKENS, TOKENS), dtype=np.float32)
        for batch in W.small_batches(batches):
            letters, shapes, words = tokens_of(batch.column("text"))
            inside = np.ones(max(len(letters) - 1, 0), dtype=bool)
            ends = words[1:-1][(words[1:-1] > 0) & (words[1:-1] < len(letters))]
            inside[ends - 1] = False
            for own in (letters, shapes):
                for other in (letters, shapes):
                    np.add.at(near, (own[:-1][inside], other[1:][inside]), 1)
                    np.add.at(near, (own[1:][inside], other[:-1][inside]), 1)
        sums = np.column_stack([near @ index, near.sum(axis=1)])
        yield pa.RecordBatch.from_arrays([pa.array([sums.astype(np.float32).tobytes()], pa.binary())],
                                         names=["sums"])

    schema = T.StructType([T.StructField("sums", T.BinaryType())])
    total = np.zeros((TOKENS, DIMENSIONS + 1), dtype=np.float64)
    for row in map_arrow(sample.select("text").repartition(4), contexts, schema).collect():
        total += np.frombuffer(row["sums"], dtype=np.float32).reshape(total.shape)
    return (index + total[:, :-1] / np.maximum(total[:, -1:], 1)).astype(np.float32)


def _train(x: np.ndarray, y: np.ndarray, hidden: int = 32, steps: int = 400):
    """Two layers, fitted by Adam on all rows at a time."""
    random = np.random.Generator(np.random.PCG64(22))
    weights = [random.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)), np.zeros(hidden),
               random.normal(0, hidden ** -0.5, hidden), np.zeros(1)]
    mean, square = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    for step in range(1, steps + 1):
        inner = np.tanh(x @ weights[0] + weights[1])
        error = (1 / (1 + np.exp(-np.clip(inner @ weights[2] + weights[3], -50, 50))) - y) / len(y)
        back = np.outer(error, weights[2]) * (1 - inner ** 2)
        slopes = [x.T @ back + 1e-4 * weights[0], back.sum(axis=0),
                  inner.T @ error + 1e-4 * weights[2], error.sum(keepdims=True)]
        for w, g, m, s in zip(weights, slopes, mean, square, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= 0.02 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return weights[0], weights[1], weights[2], float(weights[3][0])


def learn_quality(rows: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  label: str = "quality", per_label: int = ROWS_PER_LABEL) -> QualityModel | None:
    """Learn from rows with label 0 or 1; about ``per_label`` rows of each label are used."""
    sample = sample_by_key(rows.where(F.col(label).isin(0, 1)).select(
        F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).alias("text"),
        F.col(label).cast("int").alias("label")), "doc_id", "label", per_label).cache()
    vectors = _word_vectors(sample)

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches):
            found = pooled(batch.column("text"), vectors)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.string()), batch.column("label"),
                 pa.array([f.astype(np.float32).tobytes() for f in found], pa.binary())],
                names=["doc_id", "label", "features"])

    schema = T.StructType([T.StructField("doc_id", T.StringType()), T.StructField("label", T.IntegerType()),
                           T.StructField("features", T.BinaryType())])
    found = map_arrow(sample, features, schema).toPandas().sort_values(["doc_id", "features"])
    sample.unpersist()
    y = found["label"].to_numpy(dtype=np.float64)
    if len(np.unique(y)) < 2:
        return None
    x = np.stack([np.frombuffer(f, dtype=np.float32) for f in found["features"]]).astype(np.float64)
    center, scale = x.mean(axis=0), x.std(axis=0) + 1e-3
    aside = np.arange(len(y)) % 5 == 0
    layers = _train((x[~aside] - center) / scale, y[~aside])
    best = None
    for temperature in np.geomspace(0.25, 8, 41):
        model = QualityModel(vectors, center, scale, layers, float(temperature))
        p = model.score(x[aside]).clip(1e-9, 1 - 1e-9)
        loss = -np.mean(np.where(y[aside] == 1, np.log(p), np.log(1 - p)))
        if best is None or loss < best[0]:
            best = (loss, model)
    return best[1]


def score_quality(docs: DataFrame, model: QualityModel | None, carry: list[str],
                  text: str = "text") -> DataFrame:
    """``score`` (0 to 1) of every row beside the carried columns, which come first."""
    named = {f"c{i}": c for i, c in enumerate(carry)}
    read = next((n for n, c in named.items() if c == text), "text")
    schema = T.StructType([T.StructField(n, docs.schema[c].dataType) for n, c in named.items()]
                          + [T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in W.small_batches(batches, read):
            found = (np.full(batch.num_rows, 0.5) if model is None
                     else model.score(pooled(batch.column(read), model.vectors)))
            yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in named], pa.array(found, pa.float64())],
                                             names=schema.names)

    rows = docs.select(*[F.col(c).alias(n) for n, c in named.items()],
                       *([F.col(text).alias("text")] if read == "text" else []))
    scored = map_arrow(rows, score, schema)
    return scored.select(*[F.col(n).alias(c) for n, c in named.items() if c != "score"], "score")


def drop_junk(docs: DataFrame, model: QualityModel | None, text: str = "text",
              least: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that score at least ``least``."""
    row = docs.select(F.struct(*[F.col(c) for c in docs.columns]).alias("row"), F.col(text).alias("text"))
    return score_quality(row, model, ["row"]).where(F.col("score") >= least).select("row.*")
