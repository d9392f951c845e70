"""Likelihoods against a plain context tree; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from asset_ledger.llm import text_likelihood
from asset_ledger.llm.text_likelihood import DEPTH, score_texts

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def tokens(text):
    return [*(text or "").encode().translate(LOWER).split(), b"\n"]


def decisions(text):
    """(context, prefix, bit) of every decision of a text."""
    data = b"\n" * DEPTH + b"".join(w + b" " for w in tokens(text)[:-1]) + b"\n"
    for i in range(DEPTH, len(data)):
        for k in range(8):
            yield data[i - DEPTH:i], 1 << k | data[i] >> 8 - k, data[i] >> 7 - k & 1


def own(a, b):
    return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)


def plain_scores(texts, corpus):
    seen, below = defaultdict(lambda: [0, 0]), defaultdict(set)
    for text in corpus:
        for context, prefix, bit in decisions(text):
            for start in range(DEPTH + 1):
                seen[context[start:], prefix][bit] += 1
                if start:
                    below[context[start:], prefix].add((context[start - 1:], prefix))

    coded, weight = {}, {}
    for node in sorted(seen, key=lambda n: -len(n[0])):
        mine, theirs = own(*seen[node]), sum(coded[n] for n in below[node])
        top = max(mine, theirs)
        full = len(node[0]) == DEPTH
        coded[node] = mine if full else top + math.log(math.exp(mine - top) / 2 + math.exp(theirs - top) / 2)
        weight[node] = 1 if full else math.exp(mine - top) / (math.exp(mine - top) + math.exp(theirs - top))

    def one(context, prefix, length=0):
        node = context[DEPTH - length:], prefix
        zeros, ones = seen.get(node, (0, 0))
        estimate = (ones + 0.5) / (zeros + ones + 1)
        if length == DEPTH or (context[DEPTH - length - 1:], prefix) not in seen:
            return estimate
        return weight[node] * estimate + (1 - weight[node]) * one(context, prefix, length + 1)

    return [sum(math.log10(one(c, p) if bit else 1 - one(c, p)) for c, p, bit in decisions(t)) for t in texts]


@pytest.mark.parametrize("block_bytes", [400, text_likelihood.BLOCK_BYTES])
def test_scores_equal_a_plain_tree_and_word_count(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(text_likelihood, "BLOCK_BYTES", block_bytes)
    r = random.Random(2)
    words = ["the", "THE", "cat", "Über", "é", "a-b", "123", "ruin", "rain", "İx"]
    texts = [None, "", " \x0b\n", "a", *[" ".join(r.choices(words, k=r.randint(1, 30))) for _ in range(40)],
             "cat  cat\tcat " * 300, "unseen \U0001f600"]
    rows = [(i, t, i % 3 > 0 and i < len(texts) - 1) for i, t in enumerate(texts)]
    rows += [(None, "the cat", None), (7, texts[7], True)]
    docs = spark.createDataFrame([(*x, 1, "x") for x in rows], "doc_id long, text string, use boolean, block int, item string")
    got = sorted(score_texts(docs, F.col("use")).collect(), key=lambda x: (x["doc_id"] is None, x["doc_id"]))
    rows.sort(key=lambda x: (x[0] is None, x[0]))
    corpus = [t for _, t, use in rows if use]
    counts = Counter(w for t in corpus for w in tokens(t))
    total = sum(counts.values())
    for x, (doc_id, text, use), score in zip(got, rows, plain_scores([t for _, t, _ in rows], corpus), strict=True):
        mine = tokens(text)
        assert (x["doc_id"], x["learned_from"], x["n_tokens"], x["n_known"], x["train_tokens"]) == (
            doc_id, bool(use), len(mine), sum(counts[w] > 0 for w in mine), total)
        assert x["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in mine))
        assert x["score"] == pytest.approx(score)


def test_nothing_to_learn_from_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "two words")], "doc_id long, text string")
    row = score_texts(docs, F.lit(False)).first()
    assert (row["n_tokens"], row["n_known"], row["train_tokens"], row["base_score"]) == (3, 0, 0, 0)
    assert row["score"] == pytest.approx(-8 * len("two words \n") * math.log10(2))
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0
