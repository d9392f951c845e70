"""Pack tokenised documents into fixed-length training sequences.

A document is cut into full sequences and one shorter rest.  The rests are
packed as a cutting-stock problem over the histogram of their lengths: a linear
program chooses how often to use each pattern of lengths, and a knapsack dynamic
program finds the patterns worth adding.  The rounded patterns are handed to the
documents of each length class by rank; what rounding leaves over is packed
largest first.  Only the histogram, whose size depends on the sequence length
alone, reaches the driver.

A null text counts as empty and yields just the end token; rows equal in
identifier are packed each for itself; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm.storage import store
from asset_ledger.llm.workers import map_arrow

SEQUENCE_LENGTH = 4096
LENGTH_STEP = 16
_CACHED_WORDS = 400_000


class WordTokenizer(dict):
    """Token ids of whole texts, as little-endian 32-bit numbers, by remembered words.

    The vocabulary is applied to each run of non-blank characters on its own, so
    a word met before need not be encoded again.  Words of ASCII and western
    European letters take a short path through the tokenizer's split pattern
    and its merge table; all others are encoded by the tokenizer itself.
    """

    _simple = re.compile(r"[!-~À-ÖØ-öø-ÿ]+")
    _pieces = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.pieces: dict[str, bytes] = {}
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.letters = {ord(c): to_bytes.pre_tokenize_str(c)[0][0] for c in map(chr, range(0xC0, 0x100))}

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode("utf-8", "replace")
        if self._simple.fullmatch(text) and "<|" not in text:
            ids = b"".join([self.pieces.get(p) or self.piece(p) for p in self._pieces.findall(text.lower())])
        else:
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        if len(self) >= _CACHED_WORDS:
            self.clear()
        if len(word) <= 64:
            self[word] = ids
        return ids

    def piece(self, piece: str) -> bytes:
        tokens = self.model.tokenize(piece if piece.isascii() else piece.translate(self.letters))
        ids = np.array([t.id for t in tokens], dtype="<u4").tobytes()
        if len(self.pieces) >= _CACHED_WORDS:
            self.pieces.clear()
        if len(piece) <= 64:
            self.pieces[piece] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.split()))


_tokenizers: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for each Python worker, kept from task to task."""
    if path not in _tokenizers:
        _tokenizers[path] = WordTokenizer(path)
    return _tokenizers[path]


def token_pieces(docs: DataFrame, tokenizer_file: str, end_token: int, doc_id: str = "doc_id",
                 text: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Pieces of at most ``length`` tokens: doc_id, start, length, doc_tokens, ids.

    ``ids`` are little-endian 32-bit numbers; the last piece of a document ends
    with ``end_token``.  ``task`` and ``nth`` say which task made the piece and
    how many pieces of its length class that task had made before.
    """
    schema = T.StructType([
        T.StructField("doc_id", docs.schema[doc_id].dataType), T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()), T.StructField("doc_tokens", T.LongType()),
        T.StructField("ids", T.BinaryType()), T.StructField("task", T.LongType()),
        T.StructField("nth", T.LongType())])
    end = np.array([end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, made = _tokenizer(tokenizer_file), defaultdict(int)
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                rows = batch.slice(part, 500)
                out: list[tuple] = []
                for at, value in enumerate(rows.column("text").to_pylist()):
                    ids = tokenizer.encode((value or "").encode()) + end
                    for start in range(0, len(ids), 4 * length):
                        piece = ids[start:start + 4 * length]
                        size = -(-len(piece) // (4 * LENGTH_STEP))
                        out.append((at, start // 4, len(piece) // 4, len(ids) // 4, piece, made[size]))
                        made[size] += 1
                at, start, n, total, ids, nth = zip(*out, strict=True)
                yield pa.RecordBatch.from_arrays([
                    rows.column("id").take(pa.array(at)), pa.array(start, pa.int64()),
                    pa.array(n, pa.int64()), pa.array(total, pa.int64()), pa.array(ids, pa.binary()),
                    rows.column("task").take(pa.array(at)), pa.array(nth, pa.int64())], names=schema.names)

    rows = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"),
                       F.spark_partition_id().cast("long").alias("task"))
    return map_arrow(rows, cut, schema)


def _best_pattern(values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Knapsack over lengths 1 to capacity: the most valuable multiset that fits."""
    best, last = np.zeros(capacity + 1), np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        options = values[1:room + 1] + best[room - 1::-1][:room]
        last[room] = np.argmax(options) + 1
        best[room] = options[last[room] - 1]
    pattern, room = np.zeros(capacity + 1, dtype=np.int64), capacity
    while room > 0:
        if values[last[room]] > 0:
            pattern[last[room]] += 1
        room -= last[room]
    return best[capacity], pattern


def packing_patterns(histogram: np.ndarray, gap: float = 5e-4) -> list[tuple[int, np.ndarray]]:
    """How often to use which pattern so that every piece gets a place.

    ``histogram[s]`` counts pieces of length class s; a pattern counts how many
    of each class fill one sequence.  Patterns are generated until the bound that
    the knapsack gives is within ``gap`` of the linear program's value.
    """
    capacity, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    sizes = np.flatnonzero(left)
    if not len(sizes):
        return []
    patterns = [np.where(np.arange(capacity + 1) == s, capacity // s, 0) for s in sizes]
    inverse = np.diag(1.0 / np.array([capacity // s for s in sizes]))
    uses = inverse @ left[sizes]
    for _ in range(20 * capacity):
        prices = np.zeros(capacity + 1)
        prices[sizes] = inverse.sum(axis=0)
        value, pattern = _best_pattern(np.maximum(prices, 0), capacity)
        if value <= 1 + gap:
            break
        column = inverse @ pattern[sizes]
        rising = np.flatnonzero(column > 1e-9)
        if not len(rising):
            break
        out = rising[np.argmin(uses[rising] / column[rising])]
        step = uses[out] / column[out]
        uses -= step * column
        uses[out] = step
        row = inverse[out] / column[out]
        inverse -= np.outer(column, row)
        inverse[out] = row
        patterns[out] = pattern
    plan = []
    for at in np.argsort(-uses):
        used = np.flatnonzero(patterns[at])
        times = min(int(uses[at] + 1e-6), int((left[used] // patterns[at][used]).min()))
        if times > 0:
            plan.append((times, patterns[at]))
            left -= times * patterns[at]
    while left.any():
        pattern, room = np.zeros(capacity + 1, dtype=np.int64), capacity
        while room and (fits := np.flatnonzero(left[:room + 1] > pattern[:room + 1])).size:
            size = fits[-1]
            n = min(left[size] - pattern[size], room // size)
            pattern[size] += n
            room -= n * size
        used = np.flatnonzero(pattern)
        times = int((left[used] // pattern[used]).min())
        plan.append((times, pattern))
        left -= times * pattern
    return plan


def assign_sequences(pieces: DataFrame, length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the pieces made by ``token_pieces``.

    Further columns of ``pieces`` pass through.
    """
    size = F.ceil(F.col("length") / LENGTH_STEP).cast("long")
    pieces = store(pieces.withColumn("size", size), "token-pieces")
    counts = pieces.groupBy("size", "task").agg(F.count(F.lit(1)).alias("n"))
    histogram = np.zeros(length // LENGTH_STEP + 1, dtype=np.int64)
    for row in counts.groupBy("size").agg(F.sum("n").alias("n")).collect():
        histogram[row["size"]] = row["n"]
    # For each class: rank of the first piece and first sequence of each pattern, and pieces a sequence.
    supply, first_sequence = defaultdict(lambda: ([], [], [])), 0
    ranks = np.zeros_like(histogram)
    for times, pattern in packing_patterns(histogram):
        for s in np.flatnonzero(pattern):
            for column, value in zip(supply[s], (ranks[s], first_sequence, pattern[s]), strict=True):
                column.append(value)
            ranks[s] += times * pattern[s]
        first_sequence += times
    places = {int(s): tuple(map(np.array, columns)) for s, columns in supply.items()}

    @F.pandas_udf("sequence_id long, slot long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, slot = np.zeros(len(size), np.int64), np.zeros(len(size), np.int64)
        classes = size.to_numpy()
        for s in np.unique(classes):
            rows = np.flatnonzero(classes == s)
            starts, sequences, each = places[int(s)]
            nth = rank.to_numpy()[rows]
            at = np.searchsorted(starts, nth, side="right") - 1
            sequence[rows] = sequences[at] + (nth - starts[at]) // each[at]
            slot[rows] = (nth - starts[at]) % each[at]
        return pd.DataFrame({"sequence_id": sequence, "slot": slot})

    earlier = Window.partitionBy("size").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("size", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    placed = (pieces.select("size", "task", "nth", "length").join(firsts, ["size", "task"])
              .withColumn("place", place("size", F.col("first") + F.col("nth"))).select("*", "place.*"))
    before = (Window.partitionBy("sequence_id").orderBy(F.desc("size"), "slot")
              .rowsBetween(Window.unboundedPreceding, -1))
    offset = F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset")
    # The token ids are shuffled once, to meet their places; all else works on lengths.
    return (pieces.join(placed.select("size", "task", "nth", "sequence_id", offset), ["size", "task", "nth"])
            .drop("size", "task", "nth"))
