"""Star-schema rules on a hand-sized fixture, first load and a second load in both modes."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.functions.timefns import calendar_parts, start_time
from encore.plans.star import audience, top_songs_report
from encore.plans.warehouse import Warehouse
from tests.builders import catalogue, events, staged

CATALOGUE = [
    # song_id, title, artist_id, artist_name, location, lat, lon, year, duration
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.9, 10.7, 2001, 200.5),
    ("SO1", "Alpha", "AR1", "Ann", "Oslo", 59.9, 10.7, 2001, 200.5),      # exact repeat
    ("SO2", "Beta", "AR1", "Ann", "", None, None, 0, 152.92036),          # second artist variant
    ("SO3", "Alpha", "AR2", "Bo", "Lima", -12.0, -77.0, 1999, 180.0),     # same title, other artist
    ("SO4", "Alpha", "AR2", "Bo", "Lima", -12.0, -77.0, 2005, 240.0),     # two ids for one pair
    ("SO5", "Gamma", "AR3", "Cy", None, None, None, 2010, 90.0),          # never played
]


def batch1(spark):
    return staged(events(spark, [
        dict(user_id=1, gender="F", level="free", session_id=10, song="Alpha", artist="Ann", ts=1541990258796),
        dict(user_id=1, gender="F", level="free", session_id=10, song="Alpha", artist="Ann", ts=1541990258001),
        dict(user_id=1, gender="F", level="paid", session_id=11, song="Beta", artist="Ann", ts=1546214400000),
        dict(user_id=2, gender="M", level="free", session_id=20, song="Alpha", artist="Bo", ts=1541894400000),
        dict(user_id=3, gender="F", level="free", session_id=30, song="alpha", artist="Ann", ts=1542412800000),
        dict(user_id=None, level="free", session_id=90, page="Home", ts=1542412801000),
        dict(user_id=4, gender="M", level="free", session_id=40, page="Home", ts=1542412802000),
    ]))


def batch2(spark):
    return staged(events(spark, [
        dict(user_id=1, gender="F", level="free", session_id=10, song="Alpha", artist="Ann", ts=1541990258796),
        dict(user_id=2, gender="M", level="paid", session_id=21, song="Beta", artist="Ann", ts=1609459200000),
        dict(user_id=5, gender="M", level="paid", session_id=50, song="Alpha", artist="Ann", ts=1542412800000),
    ]))


def counts(wh):
    return {r["table_name"]: r["n_rows"] for r in wh.counts().collect()}


def test_first_load(spark):
    wh = Warehouse(spark, buckets=4).reset()
    wh.run(batch1(spark), catalogue(spark, CATALOGUE))
    assert counts(wh) == {"staging_events": 7, "staging_songs": 6, "songplays": 4, "users": 4,
                          "songs": 5, "artists": 4, "time": 3}
    got = {(r["gender"], r["level"]): r["count"] for r in audience(wh.table("users")).collect()}
    assert got == {("F", "free"): 2, ("F", "paid"): 1, ("M", "free"): 1}
    top = top_songs_report(wh.table("songplays"), wh.table("songs"), wh.table("artists"))
    assert [(r["song_id"], r["n_plays"]) for r in top.collect()] == [("SO1", 2), ("SO2", 2), ("SO3", 1), ("SO4", 1)]
    ids = wh.table("songplays").agg(F.count("songplay_id"), F.countDistinct("songplay_id"), F.min("songplay_id")).first()
    assert ids[0] == ids[1] == 4 and ids[2] >= 0


@pytest.mark.parametrize("mode,expected", [
    ("as_written", {"songplays": 5, "users": 5, "time": 7}),
    ("incremental", {"songplays": 6, "users": 5, "time": 5}),
])
def test_second_load(spark, mode, expected):
    wh = Warehouse(spark, buckets=4).reset()
    cat = catalogue(spark, CATALOGUE)
    wh.run(batch1(spark), cat, mode)
    wh.run(batch2(spark), cat, mode)
    got = counts(wh)
    assert got["staging_events"] == 10 and got["staging_songs"] == 12
    assert got["songs"] == 5 and got["artists"] == 4
    assert {k: got[k] for k in expected} == expected
    ids = wh.table("songplays").agg(F.count("songplay_id"), F.countDistinct("songplay_id")).first()
    assert ids[0] == ids[1]


def test_incremental_reload_is_idempotent(spark):
    wh = Warehouse(spark, buckets=4).reset()
    cat = catalogue(spark, CATALOGUE)
    wh.run(batch1(spark), cat)
    wh.run(batch2(spark), cat)
    before = counts(wh)
    wh.transform()  # a third load over the same staging
    after = counts(wh)
    assert before == after


def test_resume_after_stop_equals_full_load(spark):
    full = Warehouse(spark, buckets=4).reset()
    full.run(batch1(spark), catalogue(spark, CATALOGUE))
    stopped = Warehouse(spark, buckets=4).reset()
    stopped.stage(batch1(spark), catalogue(spark, CATALOGUE))
    stopped.transform(tables=["songplays"])
    assert stopped.unfinished() == ["users", "songs", "artists", "time"]
    stopped.resume()
    assert stopped.unfinished() == []
    assert counts(full) == counts(stopped)


def test_resume_leaves_committed_tables_alone(spark, monkeypatch):
    stopped = Warehouse(spark, buckets=4).reset()
    stopped.stage(batch1(spark), catalogue(spark, CATALOGUE))
    stopped.transform(tables=["songplays", "users"])
    built = []
    append = stopped.append
    monkeypatch.setattr(stopped, "append", lambda name, rows, *note: (built.append(name), append(name, rows, *note)))
    stopped.resume()
    assert built == ["songs", "artists", "time"]


def test_bucketed_writes_make_few_files(spark):
    wh = Warehouse(spark, buckets=4).reset()
    songs = spark.range(0, 4000, 1, 16).selectExpr(
        "concat('S', id) AS song_id", "'t' AS title", "'A' AS artist_id", "int(id % 50) AS year", "1.0D AS duration")
    wh.append("songs", songs)
    assert len(wh.table("songs").inputFiles()) <= 4 * 4
    assert wh.table("songs").count() == 4000


def test_failed_table_keeps_earlier_and_skips_later(spark):
    wh = Warehouse(spark, buckets=4).reset()
    # A play by a new user without gender: songplays commits, users fails.
    bad = staged(events(spark, [dict(user_id=7, gender=None, song="Alpha", artist="Ann", ts=1541990258796)]))
    wh.stage(bad, catalogue(spark, CATALOGUE))
    with pytest.raises(Exception, match="null in a required column of users"):
        wh.transform()
    got = counts(wh)
    assert got["songplays"] == 1 and got["users"] == 0 and got["songs"] == 0 and got["time"] == 0


def test_null_user_play_fails_fact_into_empty_table(spark):
    wh = Warehouse(spark, buckets=4).reset()
    bad = staged(events(spark, [dict(user_id=None, song="Alpha", artist="Ann", ts=1541990258796)]))
    wh.stage(bad, catalogue(spark, CATALOGUE))
    with pytest.raises(Exception, match="songplays"):
        wh.transform(tables=["songplays"])
    assert counts(wh)["songplays"] == 0


def test_calendar_parts_are_zone_free(spark):
    cases = [
        (1541894400000, dt.datetime(2018, 11, 11, 0, 0, 0), 0, 11, 45, 11, 2018, 0),
        (1541990258796, dt.datetime(2018, 11, 12, 2, 37, 38), 2, 12, 46, 11, 2018, 1),
        (1542412800000, dt.datetime(2018, 11, 17, 0, 0, 0), 0, 17, 46, 11, 2018, 6),
        (1546214400000, dt.datetime(2018, 12, 31, 0, 0, 0), 0, 31, 1, 12, 2018, 1),
        (1609459200000, dt.datetime(2021, 1, 1, 0, 0, 0), 0, 1, 53, 1, 2021, 5),
        (-1500, dt.datetime(1969, 12, 31, 23, 59, 58), 23, 31, 1, 12, 1969, 3),  # floor of -1.5 s
    ]
    df = spark.createDataFrame([(c[0],) for c in cases], "ts BIGINT")
    rows = df.select("ts", start_time("ts").alias("start_time")).select(
        "ts", "start_time", *calendar_parts("start_time")).orderBy("ts").collect()
    want = sorted(cases)
    assert [tuple(r) for r in rows] == [tuple(w) for w in want]


def test_odd_rows_fail_required_columns_and_write_nothing(spark, data_dir):
    import os
    from encore.operators.star import build_songplays
    from encore.sources.tables import listen_log, song_catalogue
    odd = os.path.join(data_dir, "odd")
    wh = Warehouse(spark, buckets=4).reset()
    with pytest.raises(Exception, match="null in a required column"):
        wh.append("songplays", build_songplays(listen_log(spark, odd), song_catalogue(spark, odd)))
    assert wh.table("songplays").count() == 0
