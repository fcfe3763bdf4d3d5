"""Laws of the incremental jobs: ledgered loads, upserts, streams with restarts."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

from pyspark.sql import functions as F

from encore.operators.star import build_songplays
from encore.plans.activity import latest_profile, level_versions, sessionize
from encore.plans.loads import LedgeredLogLoader
from encore.plans.staging import merge_songs
from encore.plans.tiers import LatestUsersTable
from encore.plans.warehouse import Warehouse
from encore.streaming import log_streams as ls
from encore.streaming.star_stream import log_rows_to_songplays
from tests.builders import catalogue, events
from tests.test_staging import LINES, PATHS

T0 = 1_725_000_000_000


def test_ledger_loads_each_file_once(spark):
    rows = [(f"log/f{i % 4}.json", i + 1, dt.datetime(2024, 9, 1 + i % 4), line) for i, line in enumerate(LINES)]
    lines = spark.createDataFrame(rows, "src_file STRING, line_no INT, landed_at TIMESTAMP_NTZ, line STRING")
    loader = LedgeredLogLoader(spark)
    assert loader.run(lines, PATHS, max_files=1) == 1
    assert loader.run(lines, PATHS, max_files=2) == 2
    assert loader.run(lines, PATHS) == 1
    assert loader.run(lines, PATHS) == 0  # a rerun finds nothing new
    ledger = loader.ledger().collect()
    assert len(ledger) == 4
    assert sum(r["n_staged"] for r in ledger) == loader.staged().count() == 8
    assert sum(r["n_rejected"] for r in ledger) == loader.quarantined().count() == 6
    assert loader.staged().select("event_id").distinct().count() == 8


def test_latest_users_upsert_laws(spark):
    plays = events(spark, [
        dict(user_id=1, level="free", ts=T0, item_session=0),
        dict(user_id=1, level="paid", ts=T0 + 10, item_session=1),
        dict(user_id=2, level="free", ts=T0 + 5),
        dict(user_id=2, level="paid", ts=T0 + 5),  # tie: paid wins
    ]).withColumn("landed_at", F.lit(None).cast("timestamp_ntz"))
    newer, older = plays.where("ts > %d" % T0), plays.where("ts = %d" % T0)
    table = LatestUsersTable(spark)
    table.upsert(newer)
    table.upsert(older)   # an older batch never overwrites a newer row
    table.upsert(newer)   # merging a batch twice changes nothing
    got = sorted(tuple(r) for r in table.table().select("user_id", "level").collect())
    want = sorted(tuple(r) for r in latest_profile(plays).select("user_id", "level").collect())
    assert got == want == [(1, "paid"), (2, "paid")]


def test_level_versions(spark):
    rows = events(spark, [dict(user_id=1, level=lv, ts=T0 + i * 1000, item_session=i)
                          for i, lv in enumerate(["free", "free", "paid", "paid", "free"])])
    got = level_versions(rows).orderBy("valid_from").collect()
    assert [(r["level"], r["is_current"]) for r in got] == [("free", False), ("paid", False), ("free", True)]
    assert got[0]["valid_to"] == got[1]["valid_from"] and got[2]["valid_to"] is None


def test_merge_songs_is_idempotent(spark):
    songs = catalogue(spark, [("SO1", "A", "AR1", "x", "", None, None, 1, 1.0),
                              ("SO1", "A", "AR1", "x", "", None, None, 2, 1.0),
                              ("SO2", "B", "AR1", "x", "", None, None, 3, 2.0)]).select(
        "song_id", "title", "artist_id", "year", "duration")
    delivered = spark.createDataFrame([
        ("SO1", "A", "AR1", 9, 9.0, dt.datetime(2024, 9, 2), "f1", 1),
        ("SO1", "A", "AR1", 8, 8.0, dt.datetime(2024, 9, 1), "f2", 1),
        ("SO3", "C", "AR2", 7, 7.0, dt.datetime(2024, 9, 1), "f3", 1)],
        "song_id STRING, title STRING, artist_id STRING, year INT, duration DOUBLE, landed_at TIMESTAMP_NTZ, "
        "src_file STRING, line_no INT")
    once = merge_songs(songs, delivered)
    twice = merge_songs(once, delivered)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [
        ("SO1", "A", "AR1", 9, 9.0), ("SO2", "B", "AR1", 3, 2.0), ("SO3", "C", "AR2", 7, 7.0)]


def _land(spark, df, landing, name):
    tmp = tempfile.mkdtemp(prefix="land-")
    df.coalesce(1).write.mode("overwrite").parquet(tmp + "/x")
    for i, f in enumerate(sorted(glob.glob(tmp + "/x/part-*.parquet"))):
        os.rename(f, f"{landing}/{name}-{i}.parquet")


def test_streams_survive_restart(spark):
    root = tempfile.mkdtemp(prefix="stream-test-")
    landing = root + "/landing"
    os.makedirs(landing)
    cat = catalogue(spark, [("SO1", "Alpha", "AR1", "Ann", "", None, None, 1, 1.0)])
    day = dt.datetime(2024, 9, 1)
    first = events(spark, [
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0),
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0),                 # exact repeat
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0 + 1_800_000),     # exactly 30 minutes later
        dict(user_id=2, song="Alpha", artist="Ann", ts=T0, location=None),
    ], landed_at=day)
    second = events(spark, [
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0),                 # replayed play: not added again
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0 + 5_000_000),     # new session
        dict(user_id=1, song="Alpha", artist="Ann", ts=T0 + 900_000, src_file="late.json"),  # late row
    ], landed_at=day + dt.timedelta(days=1))
    _land(spark, first, landing, "a")
    ls.dedup_events(spark, landing, root + "/dedup")
    log_rows_to_songplays(spark, landing, cat, root + "/sp")
    ls.gap_sessions(spark, landing, root + "/sess")
    _land(spark, second, landing, "b")   # restart after more files land
    ls.dedup_events(spark, landing, root + "/dedup")
    log_rows_to_songplays(spark, landing, cat, root + "/sp")
    ls.gap_sessions(spark, landing, root + "/sess")
    ls.dedup_events(spark, landing, root + "/dedup")  # nothing new: no repeats emitted
    both = first.unionByName(second)
    assert ls.deduped_rows(spark, root + "/dedup").count() == both.distinct().count() == 6
    sp = Warehouse(spark, root + "/sp").open().table("songplays")
    want = build_songplays(both, cat)
    assert sp.count() == want.count() == 5
    assert sp.select("songplay_id").distinct().count() == 5
    got = sorted(tuple(r) for r in ls.current_sessions(spark, root + "/sess").collect())
    expected = sorted(tuple(r) for r in sessionize(both.where("user_id IS NOT NULL").distinct()).collect())
    assert got == expected
    assert [r[1] for r in got if r[0] == 1] == [1, 2]


def test_level_history_merges_equal_one_pass(spark):
    from encore.plans.tiers import LevelHistoryTable
    levels = ["free", "free", "paid", "paid", "free", "paid", "paid", "free"]
    rows = events(spark, [dict(user_id=1 + i % 2, level=lv, ts=T0 + i * 1000, item_session=i)
                          for i, lv in enumerate(levels)])
    first, second = rows.where(f"ts < {T0 + 4000}"), rows.where(f"ts >= {T0 + 4000}")
    table = LevelHistoryTable(spark)
    table.merge(first)
    table.merge(second)   # in-order batch: closes open versions where the tier changes
    want = sorted(tuple(r) for r in level_versions(rows).collect())
    assert sorted(tuple(r) for r in table.table().collect()) == want
    late = LevelHistoryTable(spark)
    late.merge(second)
    late.merge(first, rows_so_far=rows)   # older rows: listeners rebuilt from all rows so far
    assert sorted(tuple(r) for r in late.table().collect()) == want


def test_level_history_moves_only_what_decides_a_version(spark, monkeypatch):
    from encore.plans import tiers
    merged = []
    monkeypatch.setattr(tiers.LevelHistoryTable, "merge", lambda self, rows, so_far: merged.append(rows))
    tiers.level_history_by_day(spark, events(spark, [dict(user_id=1, ts=T0)], landed_at=dt.datetime(2024, 9, 1)))
    assert {"user_id", "ts", "item_session", "level"} <= set(merged[0].columns)
    assert not {"user_agent", "location", "song", "registration"} & set(merged[0].columns)


def test_stream_sessions_rebuild_only_the_tail_yet_match_batch(spark):
    root = tempfile.mkdtemp(prefix="stream-tail-")
    landing = root + "/landing"
    os.makedirs(landing)
    minute = 60_000
    day = dt.datetime(2024, 9, 1)
    batches = [
        # sessions at 0-10 and 50-60 minutes; listener 2 on another day
        [dict(user_id=1, ts=T0), dict(user_id=1, ts=T0 + 10 * minute),
         dict(user_id=1, ts=T0 + 50 * minute), dict(user_id=1, ts=T0 + 60 * minute),
         dict(user_id=2, ts=T0 + 3 * 86_400_000)],
        # a late row at 30 minutes bridges both sessions into one
        [dict(user_id=1, ts=T0 + 30 * minute, src_file="late-1.json")],
        # a much later row opens a session; a row a day earlier inserts a first
        # session and renumbers the rest; an exact repeat counts once
        [dict(user_id=1, ts=T0 + 500 * minute), dict(user_id=1, ts=T0 - 86_400_000, src_file="late-2.json"),
         dict(user_id=1, ts=T0 + 5 * minute), dict(user_id=1, ts=T0 + 5 * minute)],
        [],
    ]
    frames = []
    for i, rows in enumerate(batches):
        if rows:
            df = events(spark, rows, landed_at=day + dt.timedelta(days=i))
            frames.append(df)
            _land(spark, df, landing, f"b{i}")
        else:  # a batch with no listener rows
            df = events(spark, [dict(user_id=None, ts=T0)], landed_at=day + dt.timedelta(days=i))
            frames.append(df)
            _land(spark, df, landing, f"b{i}")
        ls.gap_sessions(spark, landing, root + "/sess")
    every = frames[0]
    for f in frames[1:]:
        every = every.unionByName(f)
    got = sorted(tuple(r) for r in ls.current_sessions(spark, root + "/sess").collect())
    want = sorted(tuple(r) for r in sessionize(every.where("user_id IS NOT NULL").distinct()).collect())
    assert got == want
    assert [(r[1], r[4]) for r in got if r[0] == 1] == [(1, 1), (2, 6), (3, 1)]
