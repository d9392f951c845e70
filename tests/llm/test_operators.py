"""Every corpus operator on odd rows and against a plain computation.

All texts, addresses, numbers and keys here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from asset_ledger.llm import (
    exact_dedup, language_id, near_dedup, packing, pii_surrogates, quality, secret_scan, source_mixing,
    url_filter, vector_dedup, words, workers,
)
from asset_ledger.llm.components import connected_components, local_components

SCHEMA = "doc_id long, text string, lang string, source string, sha string, part string, row string, score double"
TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def documents(spark, texts, sources=itertools.repeat("s"), langs=itertools.repeat("en")):
    """Documents 0, 1, ... with further columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, lang, s, "x", "y", "z", 0.5) for i, (t, s, lang) in
                                  enumerate(zip(texts, sources, langs))], SCHEMA)


def prose(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdefghij", k=r.randint(2, 7))) for _ in range(n))


ODD = [None, "", "  \n", "a", "same text", "same text", "Same text", prose(1, 30_000), "é ß", "same text"]


def test_copies_keep_one_row_of_each_text(spark):
    docs = documents(spark, ODD)
    docs = docs.union(docs.where("doc_id = 3"))  # a repeated row
    for keep, best in (("largest", max), ("smallest", min)):
        got = exact_dedup.mark_copies(docs, keep=keep).collect()
        assert len(got) == 11
        groups = {}
        for r in docs.collect():
            groups.setdefault(r["text"] or "", []).append(r["doc_id"])
        for r in got:
            text = ODD[r["doc_id"]] or ""
            assert (r["keep_id"], r["group_size"]) == (best(groups[text]), len(groups[text]))
            assert r["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert sum(r["kept"] for r in got) == len(groups)
        kept = exact_dedup.drop_copies(docs, keep=keep)
        assert kept.columns == docs.columns
        assert sorted(r["text"] or "" for r in kept.collect()) == sorted(groups)
    assert exact_dedup.mark_copies(docs.limit(0)).count() == 0


def test_groups_of_copies_may_span_partitions(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.when(
        F.col("id") % 4 > 0, "copy").otherwise(F.col("id").cast("string")).alias("text")).repartition(7)
    got = exact_dedup.mark_copies(docs).where("group_size > 1").select("keep_id", "group_size").distinct()
    assert [tuple(r) for r in got.collect()] == [(1, 3000)]
    assert exact_dedup.drop_copies(docs).count() == 1001


def brute_components(texts):
    sets = []
    for t in texts:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    root = list(range(len(texts)))
    for i, j in itertools.combinations(range(len(texts)), 2):
        if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
            a, b = root[i], root[j]
            root = [min(a, b) if r in (a, b) else r for r in root]
    return [len(s) for s in sets], root


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    r, texts = random.Random(3), [*ODD, "x y z", "X  y\tz"]
    for base in range(12):
        text = prose(100 + base, 80).split()
        for changes in range(6):
            copy = list(text)
            for _ in range(changes):
                copy[r.randrange(len(copy))] = "changed"
            texts.append(" ".join(copy))
    docs = documents(spark, texts)
    got = {x["doc_id"]: x for x in near_dedup.near_copies(docs).collect()}
    sizes, root = brute_components(texts)
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == root
    kept = near_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert {x["doc_id"] for x in kept.collect()} == set(root)
    assert near_dedup.near_copies(docs.limit(0)).count() == 0


def test_near_copies_with_null_and_repeated_ids(spark):
    a, b, c, d, e = (prose(200 + i, 80) for i in range(5))
    rows = [(None, a), (None, b), (7, b + " end"), (None, b), (5, c), (5, d), (9, d + " end"), (4, c + " end"),
            (None, e), (None, e), (None, e + " end"), (None, None), (None, " "), (3, "one row"), (3, "one row")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_dedup.near_copies(docs).collect()
    assert len(got) == len(rows)
    assert sorted((x["doc_id"] or 0, x["component_id"] or 0) for x in got) == sorted(
        [(0, 0), (0, 7), (7, 7), (0, 7), (5, 4), (5, 5), (9, 5), (4, 4), *[(0, 0)] * 5, (3, 3), (3, 3)])
    assert sum(x["kept"] for x in got) == 8
    kept = [tuple(x) for x in near_dedup.drop_near_copies(docs).collect()]
    last = [x for x in kept if (x[1] or "").startswith(e)]
    assert len(last) == 1 and len(kept) == 8
    assert set(kept) - set(last) == {(None, a), (7, b + " end"), (5, d), (4, c + " end"), (None, None), (None, " "),
                                     (3, "one row")}


def test_chains_of_links_are_one_component(spark):
    links = spark.range(1, 300).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b")).union(
        spark.createDataFrame([(1000, 1001), (1002, 1001), (5, 5)], "a long, b long"))
    got = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(300)}, 1000: 1000, 1001: 1000, 1002: 1000}


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    random_ = np.random.Generator(np.random.PCG64(4))
    base = random_.normal(size=(40, 16))
    vectors = [(b + random_.normal(size=16) * s).tolist() for b in base for s in (0, 0.02, 0.06, 0.1)]
    rows = [(i, [float(x) for x in v], i % 3 if i % 10 else None) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, [None] * 16, 1),
             (904, [1.0, 0.0], 1), (905, [2.0, 0.0], 1), (906, [], 1)]
    got = {r["vec_id"]: r for r in vector_dedup.near_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    assert len(got) == len(rows)
    for i, v, label in rows[:160]:
        near = {j for j, w, other in rows[:160] if j != i and label is not None and label == other
                and np.dot(v, w) / np.linalg.norm(v) / np.linalg.norm(w) >= 0.98}
        assert got[i]["n_links"] == len(near)
    assert [got[i]["n_links"] for i in range(900, 907)] == [0, 0, 0, 0, 1, 1, 0]
    assert got[905]["component_id"] == 904 and got[904]["kept"] and not got[905]["kept"]


@settings(max_examples=150, deadline=None)
@given(st.text(st.one_of(st.sampled_from("aZ é'sß19.!  \n \x1c<|>"), st.characters(exclude_categories=["Cs"]))))
def test_remembered_words_give_the_tokenizers_ids(text):
    tokenizer = packing._tokenizer(TOKENIZER)
    want = np.array(tokenizer.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
    assert tokenizer.encode(text.encode()) == want


def test_packed_pieces_cover_every_token_once(spark):
    docs = documents(spark, [*ODD, *(prose(i, 40 * i) for i in range(60))])
    pieces = packing.assign_sequences(packing.token_pieces(docs, TOKENIZER, 2)).toPandas()
    tokenizer = packing._tokenizer(TOKENIZER)
    for doc in docs.collect():
        own = pieces[pieces.doc_id == doc["doc_id"]].sort_values("start")
        whole = tokenizer.encode((doc["text"] or "").encode()) + np.array([2], "<u4").tobytes()
        assert b"".join(own.ids) == whole and (own.doc_tokens == len(whole) // 4).all()
    placed = pieces.sort_values(["sequence_id", "offset"])
    assert (placed.groupby("sequence_id").length.cumsum() - placed.length == placed.offset).all()
    used = pieces.groupby("sequence_id").length.sum()
    assert used.max() <= 4096 and used.sum() / (4096 * len(used)) > 0.9
    assert packing.assign_sequences(packing.token_pieces(docs.limit(0), TOKENIZER, 2)).count() == 0


def test_patterns_place_every_piece_with_little_waste():
    histogram = np.random.Generator(np.random.PCG64(5)).integers(0, 400, 257)
    histogram[0] = histogram[129:] = 0  # pieces over half a sequence may lack partners
    plan = packing.packing_patterns(histogram)
    assert (sum(n * p for n, p in plan) == histogram).all()
    assert all((p * np.arange(257)).sum() <= 256 for _, p in plan)
    assert sum(n for n, _ in plan) <= 1.01 * (histogram * np.arange(257)).sum() / 256 + 2


def test_the_mix_meets_its_targets(spark):
    texts = [*ODD, *(prose(i, 20 + i) for i in range(90))]
    sources = [None, "b", "a", "c", "c", "a", None, "empty", "b", "b", *("abcd"[i % 4] for i in range(90))]
    texts[7] = " "
    docs = documents(spark, texts, sources)
    plan = source_mixing.plan_mix(docs).toPandas()
    plan["source"] = [sources[i] for i in plan.doc_id]
    assert len(plan) == 100 and (plan.taken <= 2 * plan["size"]).all()
    by = plan.groupby("source", dropna=False).agg({"size": "sum", "source_size": "first", "target": "first",
                                                   "taken": "sum"})
    assert (by["size"] == by.source_size).all() and (by.taken - by.target).abs().max() <= 0.5
    # Share out by weight again and again until no source is above twice its size.
    names = sorted(by.index.dropna()) + [None]
    size = {n: by["size"][by.index.isna() if n is None else by.index == n].iloc[0] for n in names}
    weight, target, left = dict(zip(names, itertools.cycle((5, 2, 1)))), {}, 1.5 * sum(size.values())
    while over := [n for n in names if n not in target and left * weight[n] / sum(
            weight[m] for m in names if m not in target) > 2 * size[n]]:
        target.update({n: 2 * size[n] for n in over})
        left = 1.5 * sum(size.values()) - sum(target.values())
    for n in names:
        want = target.get(n, left * weight[n] / max(1, sum(weight[m] for m in names if m not in target)))
        assert by.target[by.index.isna() if n is None else by.index == n].iloc[0] == pytest.approx(want)
    mixed = source_mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len((r["text"] or "").encode().split()) for r in mixed.collect()) == plan.taken.sum()
    assert source_mixing.plan_mix(docs.limit(0)).count() == 0


def test_url_rules(spark):
    rules = [url_filter.site_rule("block", "net/"), url_filter.site_rule("allow", "example.net/en/"),
             url_filter.word_rule("casino")]
    urls = {None: ("", "", None, "allow"), "no mark": ("", "", None, "allow"),
            "http://A.Example.NET/en/x?q#f": ("a.example.net", "/en/x", "example.net/en/", "allow"),
            "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
            "http://net": ("net", "", None, "allow"), "http://planet/": ("planet", "/", None, "allow"),
            "http://x.org/casino-win": ("x.org", "/casino-win", None, "block"),
            "http://x.org/casinos": ("x.org", "/casinos", None, "allow"),
            "http://x.org?casino": ("x.org", "", None, "allow")}
    pages = spark.createDataFrame([(u, "old") for u in urls], "url string, verdict string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"])
           for r in url_filter.judge_urls(pages, rules).collect()}
    assert got == urls


def test_unwanted_sites_are_blocked_in_any_spelling(spark):
    block = ["http://online-pills.example/", "http://a.example/adult-videos/1", "http://a.example/Poker",
             "http://bestcasino.com/", "http://a.example/Casino/", "http://onlinepills.example/", "http://ADS.b.example/",
             "http://a.example/buy_cheap_Meds", "http://a.example/payday%20loans"]
    allow = ["http://a.example/adult-education", "http://essex.example/alphabet", "http://a.example/specialist",
             "http://a.example/uploads/pharmacy", "http://a.example/x/1"]
    pages = spark.createDataFrame([(u,) for u in block + allow], "url string")
    got = {r["url"]: r["verdict"] for r in url_filter.judge_urls(pages, url_filter.blocked_rules()).collect()}
    assert got == {**dict.fromkeys(block, "block"), **dict.fromkeys(allow, "allow")}


def test_languages_and_quality_learn_from_rows(spark):
    r = random.Random(6)

    def text(letters, junk=False):
        return " ".join("".join(r.choices(letters, k=5)) + ("!!" if junk else "") for _ in range(40))

    texts = [text("abcde") if i % 2 else text("uvwxyz") for i in range(80)] + [None, "", "123", "ぁぁぁ"]
    docs = documents(spark, texts, langs=["xx" if i % 2 else "yy" for i in range(80)] + [None] * 4)
    got = {x["doc_id"]: x for x in language_id.name_languages(docs, language_id.learn_languages(docs)).collect()}
    assert all(got[i]["lang_pred"] == ("xx" if i % 2 else "yy") for i in range(80))
    assert [got[i]["lang_pred"] for i in (80, 81, 82)] == ["und"] * 3 and got[83]["lang_pred"] in ("xx", "yy")
    assert all(0 <= x["score"] <= 1 for x in got.values())
    nothing = language_id.learn_languages(docs.limit(0))
    assert {x["lang_pred"] for x in language_id.name_languages(docs, nothing).collect()} == {"und"}

    texts = [text("abcdeuvw", junk=i % 4 == 0) for i in range(200)] + [None, ""]
    docs = documents(spark, texts)
    labelled = docs.where("doc_id < 150").withColumn("quality", (F.col("doc_id") % 4 != 0).cast("int"))
    model = quality.learn_quality(labelled)
    scores = {x["doc_id"]: x["score"] for x in quality.score_quality(docs, model, ["doc_id"]).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 != 0) for i in range(150, 200)) and 0 <= scores[200] <= 1
    kept = quality.drop_junk(docs.where("doc_id < 200"), model)
    assert kept.columns == docs.columns and kept.where("doc_id >= 150").count() == 38
    assert quality.learn_quality(labelled.where("quality = 1")) is None


def test_surrogates_keep_kind_format_and_identity(spark):
    texts = ["Write to ann.b7@mail.example.com or +1 (555) 555-0199, 10.1.2.3.", "ann.b7@mail.example.com",
             "Card 4111111111111111, Frau Meier and Mr. John Smith; г-жа Иванова", None, "", "Version 2.0, 1999",
             "ann.b7@mail.example.com"]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r for r in pii_surrogates.replace_entities(docs, "k").collect()}
    assert [got[i]["n_entities"] for i in range(7)] == [3, 1, 4, 0, 0, 0, 1]
    assert [got[i]["text"] for i in (3, 4, 5)] == texts[3:6]
    email = got[1]["text"]
    assert email != texts[1] and email.endswith(".example") and got[6]["text"] == email
    assert got[0]["text"].startswith(f"Write to {email} or +1 (") and "555-0199" not in got[0]["text"]
    card = got[2]["text"].split()[1].strip(",")
    digits = [int(d) for d in reversed(card)]
    assert len(digits) == 16 and sum(sum(divmod(d * (i % 2 + 1), 10)) for i, d in enumerate(digits)) % 10 == 0
    assert "Frau " in got[2]["text"] and "Meier" not in got[2]["text"] and "Smith" not in got[2]["text"]
    woman = got[2]["text"].split("г-жа ")[1]
    assert woman[-1] == "а" and woman != "Иванова"
    values = spark.range(300).select(F.concat(F.lit("10.0.0."), F.col("id").cast("string")).alias("value"))
    assigned = pii_surrogates.assign_surrogates(values, "k")
    assert assigned.count() == assigned.select("surrogate").distinct().count() == 300


def test_crowded_regions_and_long_texts_are_compared_in_blocks(spark, monkeypatch):
    """Texts share half of their words, so that many regions are crowded; pairs share nearly all."""
    shared = prose(1, 150)
    texts = []
    for i in range(60):
        own = prose(100 + i, 150)
        texts += [f"{shared} {own}", f"{shared} {own} end{i}"]
    random.Random(3).shuffle(texts)
    docs = documents(spark, texts)
    want = [(r["component_id"], r["kept"]) for r in near_dedup.near_copies(docs).orderBy("doc_id").collect()]
    assert len({c for c, _ in want}) == 60 == sum(k for _, k in want)
    monkeypatch.setattr(near_dedup, "REGION_ROWS", 3)
    monkeypatch.setattr("asset_ledger.llm.components.BLOCK_WEIGHT", 400)
    got = [(r["component_id"], r["kept"]) for r in near_dedup.near_copies(docs).orderBy("doc_id").collect()]
    assert got == want


def test_all_agreeing_sketches_of_a_block_are_linked():
    values = np.random.default_rng(5).integers(0, 2**63, 11_000).astype(np.uint64)
    sets = [np.unique(values[a:a + 1000]) for a in (0, 9000, 20, 5000, 9010)]
    _, sketch = near_dedup.signatures(sets)
    a, b = near_dedup.agreeing_sketches(sketch)
    assert local_components(5, a, b).tolist() == [0, 1, 0, 3, 1]


def test_one_entity_keeps_one_surrogate_in_every_spelling(spark):
    texts = ["Mr John Smith met Dr. Anna Miller. Then John Smith left, and Miller's car with him. Mr. Smith called.",
             "Mr Smith wrote from ANN@Mail.example.com and ann@mail.example.com about Monday.",
             "Call (555) 555-0199, +1 555 555 0199 or 555-555-0199; abroad +44 20 7946 0958 and +33 1 23 45 67 89.",
             "Card 4111 1111 1111 1111 is 4111111111111111; on 01-02-2003 12:30 Smith paid 1,000 for 3.14 pies.",
             "John Smith without a title elsewhere", "plain words " * 50_000 + "Frau Meier"]
    got = {r["doc_id"]: r for r in pii_surrogates.replace_entities(documents(spark, texts), "k").collect()}
    new = [got[i]["text"] for i in range(6)]
    john, smith = new[0].split()[1:3]
    anna, miller = new[0].split()[5:7]
    assert not {"John", "Smith", "Anna", "Miller"} & set(re.findall(r"\w+", new[0]))
    assert new[0] == (f"Mr {john} {smith} met Dr. {anna} {miller} Then {john} {smith} left, and "
                      f"{miller[:-1]}'s car with him. Mr. {smith} called.")
    assert new[1].startswith(f"Mr {smith} wrote from ") and new[1].endswith(" about Monday.")
    loud, quiet = re.findall(r"\S+@\S+", new[1])
    assert loud.lower() == quiet != loud and "ann@" not in quiet
    phones = re.fullmatch(r"Call \((\d{3})\) (\d{3})-(\d{4}), \+1 (\d{3}) (\d{3}) (\d{4}) or (\d{3})-(\d{3})-(\d{4}); "
                          r"abroad \+44 (\d\d \d{4} \d{4}) and \+33 (\d \d\d \d\d \d\d \d\d)\.", new[2]).groups()
    assert phones[:3] == phones[3:6] == phones[6:9] != ("555", "555", "0199")
    assert phones[9] != "20 7946 0958" and phones[10] != "1 23 45 67 89"
    spaced, plain = re.fullmatch(r"Card (.{19}) is (\d{16}); on 01-02-2003 12:30 Smith paid 1,000 for 3.14 pies\.",
                                 new[3]).groups()
    assert spaced.replace(" ", "") == plain != "4111111111111111"
    assert new[4] == texts[4] and got[5]["n_entities"] == 1 and "Meier" not in new[5]
    # Words of a bare mention count one by one.
    assert [got[i]["n_entities"] for i in range(5)] == [6, 3, 5, 2, 0]
    empty = pii_surrogates.replace_entities(documents(spark, texts).limit(0), "k")
    assert empty.count() == 0


def test_short_addresses_never_run_out_of_surrogates(spark):
    values = spark.range(1000).select(F.concat(F.chr(F.col("id") % 26 + 97), F.lit("@"), F.chr(
        F.expr("id div 26 % 26 + 97")), F.lit(".c"), F.expr("id div 676").cast("string")).alias("value"))
    assigned = pii_surrogates.assign_surrogates(values, "k")
    assert assigned.count() == assigned.select("surrogate").distinct().count() == 1000


def test_the_forest_tells_secrets_from_look_alikes(spark):
    r = random.Random(7)
    rows = []
    for i in range(200):
        secret = i % 2 == 0
        value = "".join(r.choices("0123456789abcdef", k=32)) if secret else "".join(r.choices("abcdeinorst", k=20))
        rows.append(f"some words {'token = ' if secret else 'and '}{value} more words")
    docs = documents(spark, [*rows, None, "", "short"])
    found = secret_scan.candidates(docs)
    assert found.count() == 200
    labelled = found.where("doc_id < 120").withColumn("label", (F.col("doc_id") % 2 == 0).cast("int"))
    got = secret_scan.find_secrets(docs, secret_scan.learn_secrets(labelled)).collect()
    assert len(got) == 200 and all(x["is_secret"] == (x["doc_id"] % 2 == 0) for x in got)
    assert secret_scan.find_secrets(docs.limit(0), secret_scan.learn_secrets(labelled.limit(0))).count() == 0


def test_word_hashes_tell_words_apart():
    texts = ["A b\tc", "a  B c", "", None, "ab c", "x" * 300_000 + " y"]
    data, bounds = words.text_bytes(pa.array(texts))
    starts, ranges = words.word_starts(data, bounds)
    hashes = words.word_hashes(data, starts)
    assert np.diff(ranges).tolist() == [3, 3, 0, 0, 2, 2]
    assert hashes[:3].tolist() == hashes[3:6].tolist() and len(set(hashes.tolist())) == 6
    assert zlib.crc32(hashes.tobytes()) == zlib.crc32(words.word_hashes(data, starts).tobytes())


def test_batches_for_python_are_cut_by_bytes(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["bytes"])

    rows = spark.range(0, 600, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
    got = [r["bytes"] for r in workers.map_arrow(rows, sizes, "bytes long").collect()]
    assert sum(got) > 59_000_000 and max(got) < 2 * workers.BATCH_BYTES
