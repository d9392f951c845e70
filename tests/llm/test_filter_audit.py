"""The filter audit against running the filters one after the other; all texts are made up for the tests."""

from __future__ import annotations

import random
import re
from itertools import permutations

import numpy as np

from asset_ledger.llm.filter_audit import audit_filters, positional_counts, text_failures

SPACE = " \t\n\x0b\x0c\r"


def test_counted_bits_equal_a_plain_count():
    r = np.random.default_rng(3)
    for n in (0, 1, 2, 3, 4, 10, 1000, 4097):
        words = r.integers(0, 2**32, n, dtype=np.uint32)
        assert positional_counts(words).tolist() == [int((words >> b & 1).sum()) for b in range(32)]


def plain_audit(rows, labels):
    """(part, order, step) -> the counts, by running every order."""
    smallest = {}
    for doc_id, text, _ in rows:
        if doc_id is not None:
            smallest[text or ""] = min(smallest.get(text or "", doc_id), doc_id)
    docs = []
    for doc_id, text, lang in rows:
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), bool(set(text) & set("#$%&*|")),
                 doc_id is not None and smallest[text] < doc_id)
        docs.append((lang or "", {c for c, f in zip("ABCDE", fails) if f}, *labels.get(doc_id, (0, 0))))
    out, total = {}, {}
    for part in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == part]
        for order in map("".join, permutations("ABCDE")):
            alive = mine
            for step, f in enumerate(order, 1):
                gone, alive = [d for d in alive if f in d[1]], [d for d in alive if f not in d[1]]
                out[part, order, step] = (len(alive), len(gone), sum(f in d[1] for d in mine) - len(gone), sum(
                    d[1] == {f} for d in mine), sum(d[2] == 1 for d in gone), sum(d[3] == 1 for d in gone))
                total[part, f] = total.get((part, f), 0) + len(gone)
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def test_every_order_of_the_filters(spark):
    r = random.Random(5)
    pools = [[f"w{i}" for i in range(400)], ["a", "b", "Ä"], ["LOUD", "Text"] + [f"q{i}" for i in range(300)]]
    texts = [r.choice(["", "# ", "x\x0b"]) + " ".join(r.choices(r.choice(pools), k=r.choice([1, 199, 200, 450])))
             for _ in range(60)]
    texts += [None, "", "  \n", "a" * 300_000, *texts[:20], *[texts[0]] * 30]
    rows = [(i, t, r.choice(["en", "de", "", None])) for i, t in enumerate(texts)]
    rows += [(None, texts[0], "en"), (None, None, None), rows[3], rows[65]]
    labels = {i: (r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, len(texts), 2)}
    docs = spark.createDataFrame([(*x, "extra", 7) for x in rows], "doc_id long, text string, lang string, part string, failed int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    got = audit_filters(text_failures(docs), marks).collect()
    assert {tuple(x)[:3]: tuple(x)[3:] for x in got} == plain_audit(rows, labels)
    assert audit_filters(text_failures(docs.limit(0)), marks).count() == 0
