"""Operators on documents against plain rebuilds, exact round trips and held-out labels.

The small documents are made up for the tests; the rest come from the sample tables.
"""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from encore.llm import decontamination, language, near_duplicates, packing, quality_rules
from encore.llm.jobs import (check_quality, classify_quality, identify_language, pack_documents, score_toxicity,
                             tokenizer_file)
from encore.session import read_table

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING"


def _docs(spark, texts):
    return spark.createDataFrame([(k, t, None, None) for k, t in enumerate(texts)], DOCS)


def _set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    words = ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in words]
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_match_brute_force(spark):
    rnd = random.Random(4)
    base = [" ".join(f"w{rnd.randrange(5000)}" for _ in range(160)) for _ in range(12)]
    texts = [None, "", " \n ", "two words", "Two Words", "two  words\n", "é", "x" * 20_000]
    for text in base:
        for edits in (0, 0, 1, 1, 2, 2, 3, 4, 8, 20):
            words = text.split()
            for _ in range(edits):
                words[rnd.randrange(160)] = f"n{rnd.randrange(10 ** 6)}"
            texts.append(" ".join(words))
    sets, parent = [_set(t) for t in texts], list(range(len(texts)))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a in range(len(texts)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 85 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                parent[max(x, y)] = min(x, y)
    docs = _docs(spark, texts).withColumn("node", F.lit("x"))  # an extra column with a clashing name
    got = {r["doc_id"]: r for r in near_duplicates.near_duplicates(docs).collect()}
    assert [got[k]["n_shingles"] for k in range(len(texts))] == [len(s) for s in sets]
    assert [got[k]["component_id"] for k in range(len(texts))] == [find(k) for k in range(len(texts))]
    assert all(r["kept"] == (r["component_id"] == k) for k, r in got.items())


def test_near_duplicates_are_found_among_texts_of_one_template(spark):
    """Texts of the template are 0.84 similar to each other, the pairs 0.87."""
    frame = [f"t{k}" for k in range(187)]
    texts = [" ".join(frame[:90] + [f"{k}x{j}" for j in range(13)] + frame[90:]) for k in range(3000)]
    for k in range(60):
        texts.append(" ".join(frame[:90] + [f"{k}x{j}" for j in range(3)] + [f"{k}y{j}" for j in range(10)] + frame[90:]))
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(_docs(spark, texts)).collect()}
    assert got == {k: k if k < 3000 else k - 3000 for k in range(3060)}


def test_near_duplicates_of_an_empty_table(spark):
    assert near_duplicates.near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_similarity_estimate_is_close():
    codes = np.random.default_rng(1).integers(1, 2 ** 63, 1150, np.uint64)
    a, b = codes[:1000], codes[150:]
    found = near_duplicates.similarity_estimate(near_duplicates.registers(a)[None], near_duplicates.registers(b)[None],
                                                np.array([1000.0]), np.array([1000.0]))[0]
    assert abs(found - 850 / 1150) < 0.15


def test_window_search_matches_brute_force():
    rnd = random.Random(8)
    words = ["a", "b", "c"]
    items = [(str(k), " ".join(rnd.choice(words) for _ in range(n))) for k, n in enumerate((12, 14, 3, 1, 10, 0))]
    search = decontamination.WindowSearch(items[:3] + items[4:])
    for _ in range(60):
        text = [rnd.choice(words).encode() for _ in range(rnd.randrange(0, 60))]
        hits, found = set(), set()
        for windows in search.windows.values():
            for window, owners in windows.items():
                for k in range(len(text) - len(window) + 1):
                    if tuple(text[k:k + len(window)]) == window:
                        hits |= set(range(k, k + len(window)))
                        found |= owners
        got_hits, got_found = search.find(text)
        assert (set(got_hits.tolist()), got_found) == (hits, found)


def test_a_large_benchmark_is_searched_in_parts(spark, monkeypatch):
    items = spark.createDataFrame([(k, " ".join(f"{k}x{j}" for j in range(12))) for k in range(9)] + [(None, None)],
                                  "item_id LONG, text STRING")
    docs = _docs(spark, ["start " + " ".join(f"{k}X{j}" for j in range(11)) + " end" for k in range(9)] + [None, ""])
    whole = decontamination.benchmark_hits(docs, items).select("doc_id", "found").collect()
    monkeypatch.setattr(decontamination, "PASS_CHARS", 200)
    parts = decontamination.benchmark_hits(docs, items).select("doc_id", "found").collect()
    assert sorted(whole) == sorted(parts)
    assert [len(r["found"]["hits"]) for r in sorted(whole)] == [11] * 9 + [0, 0]


def test_rule_counts():
    text = "a b c a b c\nx # y\nx # y\n\n | z"
    words = text.encode().split()
    codes = quality_rules.word_codes(words)
    assert quality_rules.counts(text, words, codes) == (14, 14, 3, 1, 12)
    assert quality_rules.counts(None, [], codes[:0]) == (0, 0, 0, 0, 0)


def test_token_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer
    reference = Tokenizer.from_file(tokenizer_file())
    with open(tokenizer_file(), encoding="utf-8") as file:
        encode = packing.byte_level_encoder(file.read())
    for text in ["", " ", "a  b\n\n c ", "it's  'x Été 1234 ###", "<|endoftext|> x", "日本語 \t  ok", "x" * 3000, " " * 1_000_000 + "a"]:
        assert encode(text) == reference.encode(text, add_special_tokens=False).ids


def test_best_fit_keeps_every_limit_and_every_piece():
    rnd = random.Random(3)
    counts = Counter(rnd.randrange(1, 101) for _ in range(3000))
    limits = packing.Limits(tokens=100, documents=4, attention=6000)
    with pytest.raises(ValueError):
        packing.best_fit({90: 1}, limits)
    counts = {k: n for k, n in counts.items() if k * k <= 6000}
    packed = Counter()
    for lengths, many in packing.best_fit(counts, limits):
        assert sum(lengths) <= 100 and len(lengths) <= 4 and sum(n * n for n in lengths) <= 6000
        for n in lengths:
            packed[n] += many
    assert packed == counts


def test_packed_sequences_are_gapless(spark, small):
    rows = pack_documents(spark, small).collect()
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in sequences.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 1024
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= 1.02 * total / 1024 + 1
    assert {r["doc_id"] for r in rows} == {r["doc_id"] for r in read_table(spark, small, "documents").select("doc_id").collect()}


def test_language_edge_cases_and_held_out_accuracy(spark, data_dir):
    parser = language.CrossParser({"aa": "la casa de la", "bb": "the house of the"})
    assert parser.best([None, "", "12 !", "the house", "la casa"])[0] == ["und", "und", "und", "bb", "aa"]
    assert language.CrossParser({}).best(["x"])[0] == ["und"]
    texts = ["the house", "la casa", "oh the house", "of la la"]
    with_short = language.CrossParser({"aa": "la casa de la", "bb": "the house of the", "cc": "ok"})
    assert with_short.best(texts)[0] == parser.best(texts)[0]  # a tiny sample takes nothing over
    folder = os.path.join(data_dir, "sf0.01")
    truth = read_table(spark, folder, "documents").select("doc_id", "lang")
    found = identify_language(spark, folder).where("held_out").join(truth, "doc_id")
    assert found.where("lang_pred = lang").count() >= 0.95 * found.count()


def test_held_out_toxicity_and_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = read_table(spark, folder, "labels")
    # Junk rows keep the label of the text they replaced, so toxicity shows in readable rows only.
    toxic = (score_toxicity(spark, folder).where("held_out").join(labels.where("quality = 1"), "doc_id")
             .groupBy("toxic").agg(F.avg("predicted").alias("p")))
    rate = {r["toxic"]: r["p"] for r in toxic.collect()}
    assert rate[1] >= 0.9 and rate[0] <= 0.01
    for job in (classify_quality, check_quality):
        found = job(spark, folder)
        found = found.where("NOT base_failed") if "base_failed" in found.columns else found
        rate = {r["quality"]: r["k"] for r in found.select("doc_id", "kept").join(labels, "doc_id").groupBy("quality")
                .agg(F.avg(F.col("kept").cast("int")).alias("k")).collect()}
        assert rate[1] >= 0.99 and rate[0] <= 0.1
