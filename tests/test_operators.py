"""Operators checked against brute-force versions on small generated inputs."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from encore.operators.graph import bipartite_components, connected_components, pagerank
from encore.operators.guards import not_in
from encore.operators.quantiles import exact_percentiles


def test_not_in_matches_sql(spark):
    cases = [([1, 2, None, 3], [2]), ([1, None], []), ([1, 2, None], [2, None]), ([None], [5])]
    for left, right in cases:
        l_df = spark.createDataFrame([(x,) for x in left], "k INT")
        r_df = spark.createDataFrame([(x,) for x in right], "k INT")
        l_df.createOrReplaceTempView("l")
        r_df.createOrReplaceTempView("r")
        want = sorted([r["k"] for r in spark.sql("SELECT k FROM l WHERE k NOT IN (SELECT k FROM r)").collect()],
                      key=lambda v: (v is None, v))
        got = sorted([r["k"] for r in not_in(l_df, r_df, "k").collect()], key=lambda v: (v is None, v))
        assert got == want, (left, right)


def _brute_sessions(rows, gap):
    out = {}
    for u in {r[0] for r in rows}:
        ts = sorted(t for uu, t in rows if uu == u)
        seq, prev, seqs = 0, None, []
        for t in ts:
            if prev is None or t - prev > gap:
                seq += 1
            seqs.append((t, seq))
            prev = t
        out[u] = sorted(seqs)
    return out


def test_exact_percentiles_match_numpy(spark):
    rnd = np.random.default_rng(1)
    vals = [("a", float(v)) for v in rnd.integers(0, 50, 999)] + [("b", float(v)) for v in rnd.exponential(10, 101)]
    df = spark.createDataFrame(vals, "g STRING, v DOUBLE")
    got = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"])
           for r in exact_percentiles(df, "g", "v", {"p50": 0.5, "p90": 0.9, "p99": 0.99}).collect()}
    for g in ["a", "b"]:
        xs = np.sort([v for gg, v in vals if gg == g])
        n = len(xs)
        want = tuple(float(xs[int(np.ceil(q * n)) - 1]) for q in (0.5, 0.9, 0.99))
        assert got[g] == (n, *want)


def test_pagerank_matches_dense_solution(spark):
    edges = [("a", "b", 1.0), ("b", "c", 2.0), ("c", "a", 1.0), ("a", "c", 3.0), ("d", "a", 1.0), ("c", "c", 1.0)]
    nodes = ["a", "b", "c", "d", "e"]  # e has no edges; d has no in-edges
    ranks = {r["id"]: r["rank"] for r in pagerank(
        spark.createDataFrame([(n,) for n in nodes], "id STRING"),
        spark.createDataFrame(edges, "src STRING, dst STRING, weight DOUBLE")).collect()}
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, d, w in edges:
        m[idx[d], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    g = 0.85 * m + 0.15 / n
    vals, vecs = np.linalg.eig(g)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    for node in nodes:
        assert abs(ranks[node] - v[idx[node]]) <= 1e-6 * v[idx[node]]
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_components_match_union_find(spark):
    rnd = random.Random(9)
    membership = [(g, f"A{rnd.randrange(60):02d}") for g in range(40) for _ in range(rnd.randrange(1, 4))]
    membership += [(999, "A99")]
    got = {r["item"]: r["component"] for r in bipartite_components(
        spark.createDataFrame(membership, "group INT, item STRING")).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x
    by_group = {}
    for g, i in membership:
        by_group.setdefault(g, []).append(i)
        find(i)
    for items in by_group.values():
        for i in items[1:]:
            a, b = find(items[0]), find(i)
            if a != b:
                parent[max(a, b)] = min(a, b)
    want = {i: min(j for j in parent if find(j) == find(i)) for i in parent}
    assert got == want


def test_long_chain_and_large_star_are_one_component_each(spark):
    chain = [(k, k + 1) for k in range(1, 1000)]
    star = [(5000, 5000 + k) for k in range(1, 500)]
    got = connected_components(spark.createDataFrame(chain + star + [(7, 7)], "src LONG, dst LONG"))
    sizes = {r["component"]: r["count"] for r in got.groupBy("component").count().collect()}
    assert sizes == {1: 1000, 5000: 500}



def _brute_top(users, k=5, min_similarity=0.2):
    out = {}
    for u in users:
        cands = []
        for v in users:
            if u != v:
                j = len(users[u] & users[v]) / len(users[u] | users[v])
                if j >= min_similarity:
                    cands.append((-j, v))
        out[u] = [(v, -nj) for nj, v in sorted(cands)[:k]]
    return out


def test_app_sessions_compared_with_gap_sessions(spark):
    from encore.plans.activity import compare_app_sessions
    from tests.builders import events
    minute = 60_000
    log = events(spark, [
        # listener 1: app session 10 spans a 40-minute pause (split); its second part
        # runs straight into app session 11 (merged); the repeated row counts once
        {"user_id": 1, "session_id": 10, "ts": 0},
        {"user_id": 1, "session_id": 10, "ts": 5 * minute},
        {"user_id": 1, "session_id": 10, "ts": 5 * minute},
        {"user_id": 1, "session_id": 10, "ts": 45 * minute},
        {"user_id": 1, "session_id": 11, "ts": 50 * minute},
        # listener 2: one app session, one gap session; exactly 30 minutes does not split
        {"user_id": 2, "session_id": 20, "ts": 0},
        {"user_id": 2, "session_id": 20, "ts": 30 * minute},
        # a row without a listener is left out
        {"user_id": None, "session_id": 30, "ts": 0},
    ])
    got = {(r["user_id"], r["session_id"]): (r["n_events"], r["n_gap_sessions"],
                                             r["max_app_sessions_per_gap"], r["verdict"])
           for r in compare_app_sessions(log).collect()}
    assert got == {
        (1, 10): (3, 2, 2, "split_and_merged"),
        (1, 11): (1, 1, 2, "merged"),
        (2, 20): (2, 1, 1, "same"),
    }


def test_row_numbers_follow_a_descending_order_across_partitions(spark):
    from encore.operators.ordering import row_numbers
    rnd = random.Random(11)
    rows = [(f"S{i:04d}", rnd.choice([1, 1, 2, 3, 50, 1000])) for i in range(500)]
    df = spark.createDataFrame(rows, "song_id STRING, plays BIGINT")
    got = [(r["song_id"], r["rank"]) for r in
           row_numbers(df, [F.desc("plays"), F.asc("song_id")], "rank").collect()]
    want = [(s, i + 1) for i, (s, _) in enumerate(sorted(rows, key=lambda r: (-r[1], r[0])))]
    assert sorted(got, key=lambda r: r[1]) == want


def test_next_play_crosses_hour_buckets_and_skips_count(spark):
    from encore.plans.activity import next_play_times
    from tests.builders import events
    minute = 60_000
    plays = events(spark, [
        # one session: a play near the end of an hour, the next in the following hour
        # (skipped: 30 s of a 200 s song), then one two hours later in the same session
        {"user_id": 1, "session_id": 5, "ts": 59 * minute, "item_session": 1, "song": "A"},
        {"user_id": 1, "session_id": 5, "ts": 59 * minute + 30_000, "item_session": 2, "song": "B"},
        {"user_id": 1, "session_id": 5, "ts": 180 * minute, "item_session": 3, "song": "C"},
        # another session of the same listener does not continue session 5
        {"user_id": 1, "session_id": 6, "ts": 61 * minute, "item_session": 1, "song": "D"},
    ]).select("user_id", "session_id", "ts", "item_session", "song", "artist", "length")
    got = {r["song"]: r["next_ts"] for r in next_play_times(plays).collect()}
    assert got == {"A": 59 * minute + 30_000, "B": 180 * minute, "C": None, "D": None}
