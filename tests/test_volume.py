"""Load reconciliation finds plays that a load lost."""

from __future__ import annotations

from encore.plans.volume import reconcile_load


def test_matched_plays_without_a_stored_row_are_lost(spark):
    events = spark.createDataFrame(
        [(1000, "NextSong", "Alpha", "Ann", 1, 7), (1500, "NextSong", "Alpha", "Ann", 1, 7),
         (9000, "NextSong", "Alpha", "Ann", 2, 8), (9000, "NextSong", None, None, 2, 8), (9000, None, None, None, None, 8)],
        "ts LONG, page STRING, song STRING, artist STRING, user_id INT, session_id INT")
    songs = spark.createDataFrame([("Alpha", "Ann"), ("Alpha", "Ann")], "title STRING, artist_name STRING")
    stored = spark.sql("SELECT TIMESTAMP_NTZ'1970-01-01 00:00:01' AS start_time, 1 AS user_id, 7 AS session_id")
    row = reconcile_load(events, songs, stored).first().asDict()
    row.pop("day")
    assert row == {"n_rows": 5, "n_other_pages": 1, "n_unmatched": 1, "n_matched": 3, "n_songplays": 1, "n_lost": 1}
