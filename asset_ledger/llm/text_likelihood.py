"""How likely texts are under a context tree learned from a corpus.

A text is read as its lower-cased words (A-Z only), each followed by a blank, and an end
mark.  Each byte is eight binary decisions.  For every decision, a Krichevsky-Trofimov
estimate is kept for the byte contexts of every length from none to ``DEPTH``, and
context-tree weighting mixes them all: a node's weight against the nodes below it is how
well its own estimate would have coded all that was seen there.  The tree holds every
context of the corpus, so it grows with it.

Documents are dealt to blocks of about ``BLOCK_BYTES``.  Each block lists its distinct words
and byte sequences once; these are counted over the corpus, valued, and joined back to their
block, which then scores its documents.  So no table of all words or contexts has to fit
into one task.

A null text counts as empty and has only the end mark.  Repeated rows are scored, and
learned from, each time.  Words are told apart by 64-bit hashes.  With nothing to learn
from, all counts are zero; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from asset_ledger.llm.storage import store
from asset_ledger.llm.words import IS_SPACE, batches_by_size, text_bytes, word_hashes, word_starts
from asset_ledger.llm.workers import ready_workers

# Bytes of context; a sequence is a context and the byte after it, packed into one number.
DEPTH = 5
# Bytes at the end of a context that decide its branch of the tree, and sequences worked on together.
TAIL = 2
BRANCH_ITEMS = 100_000
BLOCK_BYTES = 24 << 20
# Text read at a time, so that the work arrays stay small.
SLICE_BYTES = 1 << 20
END = ord("\n")
END_WORD = np.uint64(0)
WORD, SEQUENCE = 0, 1

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def _read_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Tokens and byte sequences of texts that end in a blank and the end mark.

    Returns the hash of each token, the range of tokens of each text, each byte sequence,
    and the range of sequences of each text.
    """
    data, bounds = text_bytes(texts)
    starts, words = word_starts(data, bounds)
    tokens = np.insert(word_hashes(data, starts), words[1:], END_WORD)
    space = IS_SPACE[data]
    last = bounds[1:] - 1
    keep = ~space
    keep[1:] |= ~space[:-1]  # the first blank after a word
    keep[last] = True
    clean = np.where(space, np.uint8(32), _LOWER[data])
    clean[last] = END
    places = np.concatenate([[0], np.cumsum(np.add.reduceat(keep, bounds[:-1], dtype=np.int64))])
    symbols = clean[keep].astype(np.int64)
    sequences = symbols.copy()
    for back in range(1, DEPTH + 1):
        sequences[back:] |= symbols[:-back] << 8 * back
    # A text begins as if after end marks.
    for length in range(1, DEPTH + 1):
        first = places[:-1][np.diff(places) >= length] + length - 1
        ends = sum(END << 8 * back for back in range(length, DEPTH + 1))
        sequences[first] = sequences[first] % 256**length + ends
    return tokens, words + np.arange(len(words)), sequences, places


def _add_counts(parts: list[tuple[np.ndarray, np.ndarray]], new: tuple[np.ndarray, np.ndarray], last: bool = False):
    """Add distinct values with their counts; parts of like size are merged, so few repeats wait in memory."""
    parts.append(new)
    while len(parts) > 1 and (last or 2 * len(parts[-1][0]) > len(parts[-2][0])):
        (a, n), (b, m) = parts.pop(), parts.pop()
        values, at = np.unique(np.concatenate([a, b]), return_inverse=True)
        parts.append((values, np.bincount(at, np.concatenate([n, m]), len(values)).astype(np.int64)))


def _count_items(table: pa.Table) -> pa.Table:
    """Distinct words and sequences of a block, with how often the corpus part of it has them."""
    found = {WORD: [], SEQUENCE: []}
    for batch in table.combine_chunks().to_batches():
        for part in batches_by_size(batch, "text", SLICE_BYTES):
            tokens, words, sequences, places = _read_texts(part.column("text"))
            learn = np.asarray(part.column("learn"))
            for kind, items, ranges in ((WORD, tokens.view(np.int64), words), (SEQUENCE, sequences, places)):
                learned = np.repeat(learn, np.diff(ranges))
                _add_counts(found[kind], np.unique(items[learned], return_counts=True))
                others = np.unique(items[~learned])
                _add_counts(found[kind], (others, np.zeros(len(others), dtype=np.int64)))
    kinds, items, counts = [], [], []
    for kind, parts in found.items():
        _add_counts(parts, (np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)), last=True)
        (values, n), = parts
        items.append(values)
        counts.append(n)
        kinds.append(np.full(len(values), kind, dtype=np.int8))
    pa.default_memory_pool().release_unused()  # workers live on between blocks
    block = pa.repeat(table.column("block")[0], sum(map(len, items)))
    return pa.table({"block": block, "kind": np.concatenate(kinds), "item": np.concatenate(items),
                     "n": np.concatenate(counts)})


def _log_gamma(x: np.ndarray) -> np.ndarray:
    """Natural logarithm of the gamma function for positive numbers, by Stirling's series from eight up."""
    z = x + 8
    series = 1 / (12 * z) - 1 / (360 * z**3) + 1 / (1260 * z**5) - 1 / (1680 * z**7)
    return ((z - 0.5) * np.log(z) - z + 0.5 * math.log(2 * math.pi) + series
            - np.log(np.prod([x + i for i in range(8)], axis=0)))


def own_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural logarithm of the Krichevsky-Trofimov probability of so many zeros and ones, in any order."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - _log_gamma(zeros + ones + 1.0) - math.log(math.pi)


class _Level:
    """Nodes of contexts of one length: ``keys`` (context * 256 + prefix), sorted, and what was seen there.

    The prefix holds the earlier bits of a byte after a leading one.  ``below`` is how well the
    nodes one byte longer have coded what was seen, if there are any.
    """

    def __init__(self, keys: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None = None):
        self.keys, self.zeros, self.ones = keys, zeros, ones
        self.coded, self.weight = own_estimate(zeros, ones), 1.0
        if below is not None:
            own, self.coded = self.coded, np.logaddexp(self.coded, below) - math.log(2)
            self.weight = np.exp(own - math.log(2) - self.coded)

    def shorter(self, length: int) -> tuple[_Level, np.ndarray]:
        """The nodes of contexts of ``length`` bytes, and the one above each node of this level."""
        keys, up = np.unique(self.keys % 256**(length + 1), return_inverse=True)
        return _Level(keys, *[np.bincount(up, v, len(keys)) for v in (self.zeros, self.ones, self.coded)]), up

    def mixed(self, settled, rest, known) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Add this level to the estimates above it.

        ``settled`` is the part of the probability of a one settled so far, ``rest`` the weight
        left for longer contexts, ``known`` the estimate if no longer context was ever seen.
        """
        one = (self.ones + 0.5) / (self.zeros + self.ones + 1)
        # A context that the corpus lacks has nothing to add to the longest one that it has.
        known = np.where(self.zeros + self.ones > 0, settled + rest * one, known)
        return settled + rest * self.weight * one, rest * (1 - self.weight), known


def _branches(items: np.ndarray, counts: np.ndarray) -> tuple[list[_Level], list[np.ndarray], np.ndarray]:
    """Levels from ``DEPTH`` up to ``TAIL`` bytes of context, links between them, and each sequence's eight nodes."""
    prefixes = (items & 255 | 256) >> np.arange(8, 0, -1)[:, None]
    bits = items >> np.arange(7, -1, -1)[:, None] & 1
    keys, at = np.unique((items >> 8 << 8) + prefixes, return_inverse=True)
    at = at.reshape(bits.shape)
    levels, links = [_Level(keys, *[np.bincount(at.ravel(), (counts * (bits == b)).ravel(), len(keys)) for b in (0, 1)])], []
    for length in reversed(range(TAIL, DEPTH)):
        level, up = levels[-1].shorter(length)
        levels.append(level)
        links.append(up)
    return levels, links, at


def _code_branches(table: pa.Table) -> pa.Table:
    """What the contexts of ``TAIL`` bytes of one group of sequences have seen, and how well they code it."""
    levels, _, _ = _branches(np.asarray(table.column("item")), np.asarray(table.column("n")))
    top = levels[-1]
    return pa.table({"branch": pa.repeat(table.column("branch")[0], len(top.keys)), "node": top.keys, "zeros": top.zeros,
                     "ones": top.ones, "coded": top.coded})


def _mix_branches(table: pa.Table, above: pa.Table) -> pa.Table:
    """Log10 probability of the last byte of each sequence of a group, given those before it."""
    items = np.asarray(table.column("item"))
    levels, links, at = _branches(items, np.asarray(table.column("n")))
    above = above.sort_by("node")
    state = levels[-1].mixed(*[np.asarray(above.column(c)) for c in ("settled", "rest", "known")])
    for level, up in zip(levels[-2::-1], links[::-1]):
        state = level.mixed(*[v[up] for v in state])
    one = state[2][at]
    bits = items >> np.arange(7, -1, -1)[:, None] & 1
    return pa.table({"item": items, "value": np.log10(np.where(bits, one, 1 - one)).sum(axis=0).astype(np.float32)})


def _trunk(tops: pa.Table) -> pa.Table:
    """Estimates above the contexts of ``TAIL`` bytes, from those of all shorter contexts."""
    order = np.argsort(np.asarray(tops.column("node")))
    node, zeros, ones, coded = (np.asarray(tops.column(c))[order] for c in ("node", "zeros", "ones", "coded"))
    level = _Level(node, zeros, ones)
    level.coded = coded
    levels, links = [level], []
    for length in reversed(range(TAIL)):
        level, up = levels[-1].shorter(length)
        levels.append(level)
        links.append(up)
    state = np.zeros(len(level.keys)), np.ones(len(level.keys)), np.full(len(level.keys), 0.5)
    for level, up in zip(levels[:0:-1], links[::-1]):
        state = [v[up] for v in level.mixed(*state)]
    return pa.table({"branch": tops.column("branch").take(pa.array(order)), "node": node, "settled": state[0],
                     "rest": state[1], "known": state[2]})


def _code_sequences(sequences: DataFrame) -> DataFrame:
    """``item`` and ``value``, the log10 probability of its last byte, of each distinct sequence.

    ``n`` says how often the corpus has it, which may be never.  Branches of the tree, the
    contexts with the same last ``TAIL`` bytes, are dealt to groups; what is above them has at
    most 256**``TAIL`` contexts and is worked out in one task.
    """
    branch = F.pmod(F.xxhash64(F.shiftright("item", 8) % 256**TAIL), F.lit(sequences.count() // BRANCH_ITEMS + 1))
    dealt = sequences.withColumn("branch", branch)
    tops = dealt.groupBy("branch").applyInArrow(
        _code_branches, "branch long, node long, zeros double, ones double, coded double")
    above = store(tops.groupBy().applyInArrow(
        _trunk, "branch long, node long, settled double, rest double, known double"), "short-contexts")
    return dealt.groupBy("branch").cogroup(above.groupBy("branch")).applyInArrow(_mix_branches, "item long, value float")


def _valued(items: DataFrame) -> tuple[DataFrame, int, int]:
    """``n`` of each word and ``value`` of each sequence; and the corpus's tokens, all and distinct."""
    counts = store(items.groupBy("kind", "item").agg(F.sum("n").alias("n")), "item-counts")
    words = counts.where(F.col("kind") == WORD)
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    coded = _code_sequences(counts.where(F.col("kind") == SEQUENCE).select("item", "n"))
    return words.select("kind", "item", "n", F.lit(None).cast("float").alias("value")).union(
        coded.select(F.lit(SEQUENCE).cast("byte"), "item", F.lit(None).cast("long"), "value")), *total


def _finder(keys: np.ndarray):
    """A function that gives the places of items in sorted ``keys``, which must hold them all."""
    shift = np.uint64(64 - max(10, (4 * len(keys)).bit_length()))
    slots = np.zeros(1 << 64 - int(shift), dtype=np.int32)

    def slot(items: np.ndarray) -> np.ndarray:
        return items.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> shift

    slots[slot(keys)] = np.arange(len(keys))

    def find(items: np.ndarray) -> np.ndarray:
        at = slots[slot(items)]
        other = np.flatnonzero(keys[at] != items)  # shares its slot with another key
        at[other] = np.searchsorted(keys, items[other])
        return at

    return find


def _score_block(docs: pa.Table, items: pa.Table, tokens_in_all: int, distinct: int) -> pa.Table:
    """Token counts and both scores of a block's documents, from the values of all that is in them."""
    kind = np.asarray(items.column("kind"))
    (word, n), (sequence, value) = (
        [np.asarray(own.column(c)) for c in ("item", column)] for own, column in (
            (items.filter(pa.array(kind == k)).sort_by("item"), c) for k, c in ((WORD, "n"), (SEQUENCE, "value"))))
    value, base_value = value.astype(np.float64), np.log10((n + 1) / (tokens_in_all + distinct + 1))
    find_words, find_sequences = _finder(word), _finder(sequence)
    out = []
    for batch in docs.combine_chunks().to_batches():
        for part in batches_by_size(batch, "text", SLICE_BYTES):
            tokens, words, sequences, places = _read_texts(part.column("text"))
            at = find_words(tokens.view(np.int64))
            known = np.add.reduceat((n[at] > 0).astype(np.int64), words[:-1])
            base = np.add.reduceat(base_value[at], words[:-1])
            score = np.add.reduceat(value[find_sequences(sequences)], places[:-1])
            out.append(pa.table({"id": part.column("id"), "learn": part.column("learn"), "n_tokens": np.diff(words),
                                 "n_known": known, "base_score": base, "score": score}))
    pa.default_memory_pool().release_unused()
    return pa.concat_tables(out)


def score_texts(docs: DataFrame, learn: Column, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Log10 probability of every text, learned from the rows for which ``learn`` is true.

    Columns: the identifier, ``learned_from``, ``n_tokens`` (words and the end), ``n_known``
    (tokens that the corpus has), ``train_tokens`` (tokens of the corpus), ``base_score`` (by
    smoothed word frequencies alone) and ``score`` (by the context tree).
    """
    spark = docs.sparkSession
    ready_workers(spark)
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(learn, F.lit(False)).alias("learn"),
                       F.concat(F.coalesce(F.col(text), F.lit("")), F.lit(" \n")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = rows.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(size // BLOCK_BYTES + 1)))
    items = store(blocks.groupBy("block").applyInArrow(
        _count_items, "block long, kind byte, item long, n long"), "block-items")
    values, tokens, distinct = _valued(items)
    known = items.drop("n").join(values, ["kind", "item"])
    schema = T.StructType([rows.schema["id"]])
    scored = blocks.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(
        lambda docs, known: _score_block(docs, known, tokens, distinct), schema.add("learn", "boolean").add("n_tokens", "long").add("n_known", "long")
        .add("base_score", "double").add("score", "double"))
    return scored.select(F.col("id").alias(doc_id), F.col("learn").alias("learned_from"), "n_tokens", "n_known",
                         F.lit(tokens).cast("long").alias("train_tokens"), "base_score", "score")
