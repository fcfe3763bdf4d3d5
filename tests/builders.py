"""Small hand-built inputs for tests."""

from __future__ import annotations

from pyspark.sql import SparkSession

from encore.schemas import LOG_COLUMNS, STAGING_EVENT_COLUMNS, STAGING_SONG_COLUMNS
from encore.streaming.log_streams import LOG_SCHEMA

SONG_DDL = ("num_songs INT, artist_id STRING, artist_latitude DOUBLE, artist_longitude DOUBLE, "
            "artist_location STRING, artist_name STRING, song_id STRING, title STRING, duration DOUBLE, year INT")


def catalogue(spark: SparkSession, rows):
    """Rows as (song_id, title, artist_id, artist_name, location, lat, lon, year, duration)."""
    full = [(1, a, lat, lon, loc, an, s, t, d, y) for (s, t, a, an, loc, lat, lon, y, d) in rows]
    return spark.createDataFrame(full, SONG_DDL).select(*STAGING_SONG_COLUMNS)


def events(spark: SparkSession, rows, landed_at=None):
    """Rows as dicts of log columns; missing columns are derived or null."""
    out = []
    for r in rows:
        uid = r.get("user_id")
        base = {
            "artist": None, "auth": "Logged In" if uid is not None else "Logged Out",
            "first_name": f"First{uid}" if uid is not None else None,
            "gender": None, "item_session": 0,
            "last_name": f"Last{uid}" if uid is not None else None,
            "length": 200.0 if r.get("page") == "NextSong" else None, "level": "free",
            "location": f"Town {uid}, CA" if uid is not None else None, "method": "PUT", "page": "NextSong",
            "registration": None, "session_id": 1, "song": None, "status": 200, "ts": 0,
            "user_agent": f'"Agent/{uid}"' if uid is not None else None, "user_id": uid,
            "src_file": "log_data/2018/11/2018-11-01-events.json", "landed_at": landed_at,
        }
        base.update(r)
        out.append(tuple(base[c] for c in LOG_COLUMNS))
    return spark.createDataFrame(out, LOG_SCHEMA)


def staged(df):
    return df.select(*STAGING_EVENT_COLUMNS)
