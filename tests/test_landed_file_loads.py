"""Loads of raw files, monthly or as a stream, reach the same tables wherever they stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from encore.operators.star import build_artists, build_songplays, build_songs, build_time, build_users
from encore.plans import loads
from encore.plans.warehouse import Warehouse
from encore.session import new_run_dir
from encore.sources.json_lines import parse_log_lines, read_path_map
from encore.sources.tables import log_jsonpaths, log_lines, song_catalogue, song_files
from encore.streaming.log_streams import LINES_SCHEMA
from encore.streaming.star_stream import log_lines_to_star


def _counts(warehouse):
    return {r["table_name"]: r["n_rows"] for r in warehouse.counts().collect()}


class _Stop(Exception):
    pass


def _stop_at_commit(monkeypatch, number):
    """Let each process end just before its commit of this number."""
    commit, done = Warehouse.commit, []

    def counted(self, *args, **kwargs):
        done.append(1)
        if len(done) == number:
            raise _Stop
        commit(self, *args, **kwargs)

    monkeypatch.setattr(Warehouse, "commit", counted)


def _until_finished(monkeypatch, run, number=2):
    """Run again and again, each time stopped at a commit, until a run gets through; returns the number of stops."""
    for stops in range(40):
        with monkeypatch.context() as patched:
            _stop_at_commit(patched, number)
            try:
                run()
                return stops
            except Exception as error:
                if "_Stop" not in repr(error) and "_Stop" not in str(error):
                    raise
    raise AssertionError("no progress")


def test_monthly_loads_survive_stops_and_repeats(spark, small, monkeypatch):
    lines, files, songs = log_lines(spark, small), song_files(spark, small), song_catalogue(spark, small)
    paths = read_path_map(log_jsonpaths(spark, small))
    months = loads.months_landed(lines, files)[:2]

    def load(root, month):
        return loads.load_landed_files(spark, root, loads.landed_in(lines, month), paths, loads.landed_in(files, month), songs)

    whole, stopped = new_run_dir(spark, "monthly"), new_run_dir(spark, "monthly")
    want = [_counts(load(whole, month)) for month in months]
    assert _counts(load(whole, months[-1])) == _counts(load(whole, months[0])) == want[-1]
    assert _until_finished(monkeypatch, lambda: load(stopped, months[0])) > 4
    assert _counts(Warehouse(spark, stopped).open()) == want[0]


def test_star_stream_equals_one_batch_load_after_stops(spark, small, monkeypatch):
    lines = log_lines(spark, small).select(*LINES_SCHEMA.fieldNames())
    paths, songs = read_path_map(log_jsonpaths(spark, small)), song_catalogue(spark, small)
    landing, root = new_run_dir(spark, "landing"), new_run_dir(spark, "star")
    early = F.col("landed_at") < F.lit("2024-10-16").cast("timestamp_ntz")

    def run():
        log_lines_to_star(spark, landing, paths, songs, root)

    lines.where(early).coalesce(1).write.mode("append").parquet(landing)
    assert _until_finished(monkeypatch, run) > 5
    lines.where(~early).coalesce(1).write.mode("append").parquet(landing)
    _until_finished(monkeypatch, run, 3)
    run()  # nothing new
    events = parse_log_lines(lines, paths).where("reason IS NULL")
    plays = build_songplays(events, songs)
    wh = Warehouse(spark, root).open()
    assert _counts(wh) == {
        "staging_events": events.count(), "staging_songs": songs.count(), "songplays": plays.count(), "users": build_users(events).count(),
        "songs": build_songs(songs).count(), "artists": build_artists(songs).count(), "time": build_time(plays).count()}
    assert wh.table("songplays").drop("songplay_id").exceptAll(plays).count() == 0
    for name, key in (("staging_events", "event_id"), ("songplays", "songplay_id")):
        assert wh.table(name).select(key).distinct().count() == wh.table(name).count()
