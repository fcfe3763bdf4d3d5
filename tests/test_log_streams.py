"""Streams keep ids unique and good plays counted, whatever lands."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from encore.plans.warehouse import Warehouse
from encore.session import new_run_dir
from encore.streaming import log_streams
from encore.streaming.star_stream import log_rows_to_songplays
from tests.builders import catalogue, events

HOUR = 3_600_000


def _land(spark, folder, *batches):
    for rows in batches:
        rows.write.mode("append").parquet(folder)


def _songs(spark):
    return catalogue(spark, [("S1", "Home", "A1", "Ann", "", None, None, 2000, 200.0)])


def test_songplay_ids_are_unique_over_200_partitions(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "plays")
    plays = [{"user_id": k, "ts": k * 1000, "song": "Home", "artist": "Ann"} for k in range(600)]
    _land(spark, landing, events(spark, plays[:300]).repartition(1), events(spark, plays[300:]).repartition(1))
    keep = {k: spark.conf.get(k) for k in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")}
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        log_rows_to_songplays(spark, landing, _songs(spark), out)
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    ids = [r["songplay_id"] for r in Warehouse(spark, out).open().table("songplays").collect()]
    assert len(ids) == 600 == len(set(ids))


def test_null_in_a_required_column_stops_the_songplay_stream(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "plays")
    _land(spark, landing, events(spark, [{"user_id": None, "ts": 1000, "song": "Home", "artist": "Ann"}]))
    with pytest.raises(PySparkException):
        log_rows_to_songplays(spark, landing, _songs(spark), out)


def test_a_future_dated_play_drops_no_later_play(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "hours")
    day = [datetime(1970, 1, d) for d in (2, 3, 4)]
    _land(spark, landing,
          events(spark, [{"user_id": 1, "ts": 400 * 24 * HOUR}, {"user_id": 1, "ts": 23 * HOUR}], day[0]).coalesce(1),
          events(spark, [{"user_id": 2, "ts": 25 * HOUR}] * 2, day[1]).coalesce(1),
          events(spark, [{"user_id": 3, "ts": 49 * HOUR}, {"user_id": 3, "ts": 0}], day[2]).coalesce(1))
    log_streams.hourly_plays(spark, landing, out)
    rows = log_streams.hourly_plays_result(spark, out).collect()
    assert sorted((r["window_start"].day, r["window_start"].hour, r["n_plays"]) for r in rows if r["window_start"].year == 1970) == [
        (1, 23, 1), (2, 1, 2), (3, 1, 1)]
    assert sum(r["n_plays"] for r in rows) == 5
    assert log_streams.too_late_rows(spark, out) == 1


def test_a_backlog_of_many_small_files_is_one_batch(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "hours")
    _land(spark, landing, events(spark, [{"user_id": k, "ts": k} for k in range(12)], datetime(1970, 1, 1, 1)).repartition(6))
    log_streams.hourly_plays(spark, landing, out, files_per_batch=None)
    counts = log_streams.read_batches(spark, out, "counts", "n BIGINT")
    assert [r["batch"] for r in counts.where("n > 0").select("batch").distinct().collect()] == [0]
    assert log_streams.hourly_plays_result(spark, out).first()["n_plays"] == 12


def test_repeats_are_dropped_within_a_batch_and_between_batches_whatever_the_order(spark):
    landing, out = new_run_dir(spark, "landing"), new_run_dir(spark, "rows")
    late, early = datetime(1970, 1, 3), datetime(1970, 1, 2)
    new = events(spark, [{"user_id": 1, "ts": 1}, {"user_id": 1, "ts": 1}, {"user_id": None, "ts": 2}], late)
    _land(spark, landing, new.coalesce(1))
    log_streams.dedup_events(spark, landing, out)
    # An older file lands afterwards, and one repeats rows of the first.
    old = events(spark, [{"user_id": 1, "ts": 1}, {"user_id": 2, "ts": 3}], early)
    _land(spark, landing, old.coalesce(1), new.coalesce(1))
    log_streams.dedup_events(spark, landing, out)
    got = log_streams.deduped_rows(spark, out)
    assert got.count() == 4 == got.distinct().count()
    assert got.exceptAll(new.unionByName(old).distinct()).isEmpty()
