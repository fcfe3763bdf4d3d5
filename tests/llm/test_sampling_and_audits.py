"""Importance sampling, licence notices and the source audit against plain rebuilds.

The documents are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from encore.llm.importance_sampling import Sampling, cutoff_key, importance_sample
from encore.llm.license_templates import compiled, license_notices, notices, words_of
from encore.llm.source_audit import source_audit

DOCS = "doc_id LONG, text STRING, lang STRING, source STRING, n STRING, value STRING"  # with clashing extra columns


def _lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _lower(text))


def _docs(spark, texts, langs=(None,), sources=(None,)):
    return spark.createDataFrame([(k, t, langs[k % len(langs)], sources[k % len(sources)], "x", "y")
                                  for k, t in enumerate(texts)], DOCS)


def _texts(seed, count):
    rnd = random.Random(seed)
    made = [" ".join(f"Wört{int(rnd.paretovariate(0.7)) % 300}" for _ in range(rnd.randrange(60))) for _ in range(count)]
    return [None, "", " .!\n", "ÄÖ x1 " * 30_000, made[0], made[0], *made]


def _sample(texts, target, how):
    def buckets(text):
        return [crc32(w.encode()) % how.buckets for w in _words(text)]

    own, wanted = (Counter(b for t in part for b in buckets(t)) for part in (texts, target))
    s, t = sum(own.values()) + how.buckets, sum(wanted.values()) + how.buckets
    rows = {}
    for k, text in enumerate(texts):
        at = buckets(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((own[b] + 1) * t))) for b in at]
        u = (int(sha256(f"{how.seed}:{k}".encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
        weight = sum(gains) // len(gains) if gains else 0
        rows[k] = [len(at), weight, weight + math.floor(-1000 * math.log(-math.log(u))), None]
    enough = [k for k in rows if rows[k][0] >= how.least_words]
    for rank, k in enumerate(sorted(enough, key=lambda k: (-rows[k][2], k))[:how.percent * len(enough) // 100], 1):
        rows[k][3] = rank
    return rows


@pytest.mark.parametrize("percent", [0, 10, 100])
def test_importance_sample_matches_a_plain_rebuild(spark, percent):
    texts, target, how = _texts(1, 400), _texts(2, 9), Sampling(percent=percent)
    found = importance_sample(_docs(spark, texts).repartition(7), _docs(spark, target), how).collect()
    assert {r["doc_id"]: [r["n_features"], r["weight"], r["score"], r["rank"]] for r in found} == _sample(texts, target, how)
    assert len(found) == len(texts)


def test_importance_sample_of_repeated_and_missing_ids_and_of_nothing(spark):
    docs = _docs(spark, ["one two " * 20] * 6).withColumn("doc_id", F.when(F.col("doc_id") > 1, 7))
    rows = importance_sample(docs, _docs(spark, []), Sampling(percent=50)).collect()
    assert len(rows) == 6 and sorted(r["rank"] for r in rows if r["rank"]) == [1, 2, 3]
    assert importance_sample(docs.limit(0), docs).count() == 0


def test_cutoff_key_among_ties(spark):
    rnd = random.Random(3)
    keys = [(rnd.randrange(5), rnd.randrange(-40, 40)) for _ in range(500)]
    table = spark.createDataFrame(keys, "a LONG, b LONG").repartition(6)
    for rank in (1, 2, 250, 499, 500):
        assert cutoff_key(table, rank) == sorted(keys)[rank - 1]


def test_license_notices(spark):
    texts = [None, "", "no terms here", "Licensed under the Apache License,\nVersion 2.0.", "Released under the MIT License.",
             "MIT licenses differ from the MIT license; see CC BY and cc-by.",
             "This work is licensed under the GNU General Public License, version 3.", "Licensed under CC BY-NC 4.0.",
             "Licensed under the Apache License, Version 2.1.", "word " * 200_000 + "apache license"]
    rows = _docs(spark, texts).select("doc_id", license_notices(spark, F.col("text")).alias("f")).select("doc_id", "f.*").collect()
    got = {r["doc_id"]: tuple(r)[1:] for r in rows}
    none = (None, None, "", "", 0.0)
    assert got == {
        0: (0, 0, *none), 1: (0, 0, *none), 2: (3, 0, *none),
        3: (8, 1, 3, 3, "apache", "Apache-2.0,apache", 1.0),
        4: (5, 1, 3, 3, "mit", "MIT,mit", 1.0),
        5: (13, 3, 5, 11, "cc-by,mit", "cc-by,mit", 0.5),
        6: (12, 1, 6, 6, "gpl", "GPL-3.0,gpl", 1.0),
        7: (7, 1, 2, 2, "cc-by", "CC-BY-NC-4.0,cc-by", 1.0),
        8: (8, 1, 3, 3, "apache", "apache", 0.5),
        9: (200_002, 1, 200_000, 200_000, "apache", "apache", 0.5)}


def test_template_automaton_equals_a_pattern_search():
    templates = [("A", "a <<beginOptional>>b <<beginOptional>>c<<endOptional>><<endOptional>> <<var;words=1-3>> d"), ("B", "b b <<var;words=0-2>> a")]
    patterns = [r"(?=\ba (?:b (?:c )?)?(?:\w ){1,3}d\b)", r"(?=\bb b (?:\w ){0,2}a\b)"]
    machine, rnd = compiled(templates, []), random.Random(5)
    for _ in range(400):
        text = " ".join(rnd.choice("abcdx") for _ in range(rnd.randrange(14)))
        assert {p for _, p in notices(words_of(text), machine)} == {k for k, p in enumerate(patterns) if re.search(p, text)}, text


def _audit(docs, least, top):
    counts, met, groups = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in docs:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(text))
        lang, source = lang or "", source or ""
        groups.add((lang, source))
        counts[lang, source].update(terms)
        met[lang].update(set(terms))
    rows = set()
    for lang in {g[0] for g in groups}:
        kept = [t for t, n in met[lang].items() if n >= least]
        sources = sorted(s for la, s in groups if la == lang)
        whole = sum((counts[lang, s] for s in sources), Counter())

        def p(found):
            total = sum(found[t] for t in kept)
            return {t: 1 + 10 ** 9 * (found[t] + 5) // (total + 5 * len(kept)) for t in kept}

        of, q = {s: p(counts[lang, s]) for s in sources}, p(whole)
        for s in sources:
            pairs = [(-sum(abs(of[s][t] - of[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(q[t] - of[s][t], t.encode()) for t in kept if counts[lang, s][t] and of[s][t] > q[t]]
            for part, found, most in (("pair", pairs, None), ("term", terms, top)):
                rows |= {(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(sorted(found)[:most], 1)}
    return rows


def test_source_audit_matches_a_plain_rebuild(spark):
    texts = [re.sub(r"\d+", lambda m: "abcdefghij"[int(m[0]) % 10] * (1 + int(m[0]) % 7), t) if t else t for t in _texts(6, 500)]
    langs, sources = ("en", "de", "en", None), ("s1", "s2", None, "ß", "s1", "s1", "s1")
    docs = _docs(spark, [*texts, "lonely"], langs, sources).withColumn("lang", F.when(F.col("doc_id") == len(texts), "xx").otherwise(F.col("lang")))
    plain = [(r["text"], r["lang"], r["source"]) for r in docs.collect()]
    for least, top in ((30, 50), (2, 4)):
        found = [tuple(r) for r in source_audit(docs.repartition(5), least, top).collect()]
        assert len(found) == len(set(found)) and set(found) == _audit(plain, least, top)
    assert source_audit(docs.limit(0)).count() == 0
