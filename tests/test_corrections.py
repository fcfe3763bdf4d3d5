"""Erasing, repairing, backfilling and taking back leave exactly the right rows, also after a stop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from encore.operators.star import build_songplays, unmatched_plays
from encore.plans import corrections, loads
from encore.plans.corrections import backfill, cancelled_listeners, erase_listeners, repair
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENT_COLUMNS, TABLE_ORDER
from encore.session import new_run_dir
from encore.sources.tables import listen_log, song_catalogue, staged_log
from tests.builders import catalogue, events, staged
from tests.oracle import assert_same

SONGS = [("SO1", "Alpha", "AR1", "Ann", "", None, None, 1, 1.0), ("SO2", "Beta", "AR2", "Ben", "", None, None, 2, 2.0)]


def _play(user, at, song="Alpha", artist="Ann", **more):
    return dict(user_id=user, ts=at * 1000, song=song, artist=artist, gender="F", **more)


def _counts(warehouse):
    return {r["table_name"]: r["n_rows"] for r in warehouse.counts().collect()}


def _rows(warehouse):
    return {name: sorted(map(str, warehouse.table(name).collect())) for name in TABLE_ORDER}


def _loaded(spark, root=None):
    wh = Warehouse(spark, root, buckets=2).reset()
    wh.run(staged(events(spark, [_play(1, 10), _play(2, 10), _play(2, 20), _play(3, 30)])), catalogue(spark, SONGS))
    wh.run(staged(events(spark, [_play(3, 40), dict(user_id=None, page="Home"),
                                 dict(user_id=2, page="Cancellation Confirmation", ts=50_000)])), None)
    return wh


def test_no_file_keeps_an_erased_row(spark):
    wh = _loaded(spark)
    untouched = wh.parts("songs")
    erase_listeners(wh, cancelled_listeners(wh.table("staging_events")))
    assert _counts(wh) == {"staging_events": 4, "staging_songs": 2, "songplays": 3, "users": 2, "songs": 2, "artists": 2, "time": 3}
    for name in ("staging_events", "songplays", "users"):
        files = spark.read.option("recursiveFileLookup", True).parquet(f"{wh.generation}/{name}")
        assert files.where("user_id = 2").count() == 0 and wh.table(name).where("user_id = 3").count() > 0
    assert wh.table("staging_events").where("user_id IS NULL").count() == 1
    assert wh.parts("songs") == untouched and wh.leftovers() == []
    before = _rows(wh)
    erase_listeners(wh, cancelled_listeners(wh.table("staging_events")))
    assert _rows(wh) == before


def test_a_stop_while_erasing_changes_no_table(spark, monkeypatch):
    root = new_run_dir(spark, "erase")
    wh = _loaded(spark, root)
    before = _rows(wh)
    gone = spark.createDataFrame([(2,)], "user_id INT")
    with monkeypatch.context() as stopped:
        def stop(*_, **__):
            raise RuntimeError("stopped")
        stopped.setattr(wh, "commit", stop)
        with pytest.raises(RuntimeError):
            erase_listeners(wh, gone)
    again = Warehouse(spark, root).open()
    assert _rows(again) == before
    erase_listeners(again, gone)
    assert again.table("songplays").where("user_id = 2").count() == 0 and again.table("songplays").count() == 3


def test_repair_twice_and_of_rows_that_do_not_belong(spark):
    wh = _loaded(spark)
    wh.transform("as_written", ["time"])
    wh.append("users", wh.table("users").where("user_id = 1").withColumn("level", F.lit("never seen")))
    kept = {r["songplay_id"] for r in wh.table("songplays").collect()}
    found = {r["table_name"]: tuple(r)[1:] for r in repair(wh).collect()}
    assert found == {"songplays": (5, 0, 0, 5), "users": (4, 0, 1, 3), "songs": (2, 0, 0, 2), "artists": (2, 0, 0, 2), "time": (8, 0, 4, 4)}
    assert {r["songplay_id"] for r in wh.table("songplays").collect()} == kept
    before = _rows(wh)
    assert all(r["n_added"] == r["n_removed"] == 0 for r in repair(wh).collect()) and _rows(wh) == before


def test_backfill(spark, data_dir):
    old, new = catalogue(spark, SONGS[:1]), catalogue(spark, [SONGS[1], ("SO3", "Beta", "AR2", "Ben", "", None, None, 3, 3.0), SONGS[0]])
    plays = staged(events(spark, [_play(1, 10), _play(1, 20, "Beta", "Ben"), _play(1, 20, "Beta", "Ben"), _play(2, 30, "beta", "Ben"),
                                  _play(2, 40, None, None)]))
    wh = Warehouse(spark, buckets=2).reset()
    wh.append("missed_plays", unmatched_plays(plays, old))
    wh.append("songplays", build_songplays(plays, old))
    added = wh.rows("songplays", [backfill(wh, new)]).collect()
    assert sorted((r["user_id"], r["song_id"]) for r in added) == [(1, "SO2"), (1, "SO3")]
    assert sorted(r["song_id"] for r in wh.table("songs").collect()) == ["SO2", "SO3"]
    assert wh.table("time").count() == wh.table("artists").count() == 1
    assert wh.table("songplays").select("songplay_id").distinct().count() == 3
    assert wh.rows("songplays", [backfill(wh, new)]).count() == 0
    sample = f"{data_dir}/sf0.01"
    assert_same(corrections.backfill_plays_for_new_songs(spark, sample).drop("songplay_id"), sample, corrections.BACKFILL_PLAYS_FOR_NEW_SONGS_SQL)


def test_taking_back_the_latest_load_restores_the_reports(spark, small):
    log, songs = listen_log(spark, small, STAGING_EVENT_COLUMNS + ["landed_at"]), song_catalogue(spark, small)
    september, october = dt.date(2024, 9, 1), dt.date(2024, 10, 1)
    wh = Warehouse(spark).reset()

    def load(month, songs=None):
        loads.load_with_reports(wh, month, loads.landed_in(log, month).select(*STAGING_EVENT_COLUMNS), songs)
        return sorted(map(str, wh.table("load_reports").collect())), _counts(wh)

    first = load(september, songs)
    second = load(october)
    assert load(october)[0] == second[0]
    loads.take_back_load(wh, october)
    assert (sorted(map(str, wh.table("load_reports").collect())), _counts(wh)) == first
    assert load(october) == second


def test_staged_events_stay_in_the_order_they_land_in(spark):
    wh = Warehouse(spark, buckets=2).reset()
    wh.stage(staged(events(spark, [dict(user_id=1, ts=ts) for ts in (3000, 1000, 2000)])).coalesce(1), None)
    assert [r["ts"] for r in wh.table("staging_events").collect()] == [3000, 1000, 2000]


def test_dropping_the_tables_deletes_their_files(spark):
    wh = _loaded(spark)
    old = wh.generation
    wh.reset()
    assert wh.leftovers() == [] and not wh._present(old) and sum(_counts(wh).values()) == 0


def test_resume_after_staging_from_files_twice(spark, small):
    log = staged_log(spark, small)
    whole, stopped = (Warehouse(spark, buckets=2).reset() for _ in range(2))
    for wh in (whole, stopped):
        wh.run(log.where("user_id % 2 = 0"), song_catalogue(spark, small))
        wh.append("staging_events", log.where("user_id % 2 = 1"))
    whole.transform()
    stopped.transform(tables=["songplays"])
    assert stopped.unfinished() == ["users", "songs", "artists", "time"]
    stopped.resume()
    assert _counts(stopped) == _counts(whole)
