"""Star-schema jobs over the landed log and catalogue: builds, stored tables, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import (build_artists, build_songplays, build_songs, build_time,
                                   build_users)
from encore.plans.warehouse import Warehouse
from encore.schemas import STAR_ORDER
from encore.sources.tables import listen_log, song_catalogue, staged_log

PLAY_COLUMNS = ["page", "ts", "user_id", "level", "session_id", "location", "user_agent",
                "song", "artist"]
USER_SOURCE_COLUMNS = ["page", "user_id", "first_name", "last_name", "gender", "level"]

# Expected result in SQL: the songplays fact without its generated id.
SONGPLAYS_SQL = """
SELECT DISTINCT make_timestamp((e.ts - (e.ts % 1000 + 1000) % 1000) * 1000) AS start_time,
       e.user_id, e.level, c.song_id, c.artist_id, e.session_id, e.location, e.user_agent
FROM listen_log e JOIN song_catalogue c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.page = 'NextSong'
"""

# Expected result in SQL: the users dimension of a first load.
USERS_DIMENSION_SQL = """
SELECT DISTINCT user_id, first_name, last_name, gender, level
FROM listen_log WHERE page = 'NextSong'
"""

# Expected result in SQL: the songs dimension of a first load.
SONGS_DIMENSION_SQL = """
SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue
"""

# Expected result in SQL: the artists dimension of a first load.
ARTISTS_DIMENSION_SQL = """
SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
       artist_latitude AS lattitude, artist_longitude AS longitude
FROM song_catalogue
"""

# Expected result in SQL: the calendar dimension of a first load.
TIME_DIMENSION_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), t AS (SELECT DISTINCT start_time FROM sp WHERE start_time IS NOT NULL)
SELECT start_time,
       CAST(hour(start_time) AS INTEGER) AS hour,
       CAST(day(start_time) AS INTEGER) AS day,
       CAST(weekofyear(start_time) AS INTEGER) AS week,
       CAST(month(start_time) AS INTEGER) AS month,
       CAST(year(start_time) AS INTEGER) AS year,
       CAST(dayofweek(start_time) AS INTEGER) AS weekday
FROM t
"""

# Expected result in SQL: audience report over the users dimension.
AUDIENCE_BY_GENDER_LEVEL_SQL = f"""
WITH users AS ({USERS_DIMENSION_SQL})
SELECT gender, level, count(user_id) AS count FROM users GROUP BY gender, level
"""

# Expected result in SQL: the five most played songs over the star tables.
TOP_SONGS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), songs AS ({SONGS_DIMENSION_SQL}), artists AS ({ARTISTS_DIMENSION_SQL})
SELECT s.song_id, s.title, a.name AS artist, count(sp.song_id) AS n_plays
FROM sp JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id
GROUP BY s.song_id, s.title, a.name
ORDER BY n_plays DESC, s.song_id ASC NULLS FIRST, s.title ASC NULLS FIRST, artist ASC NULLS FIRST
LIMIT 5
"""

# Expected result in SQL: plays joined to song and artist details.
PLAYS_WITH_SONG_DETAILS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}), songs AS ({SONGS_DIMENSION_SQL}), artists AS ({ARTISTS_DIMENSION_SQL})
SELECT sp.start_time, sp.user_id, sp.session_id, sp.level, sp.song_id, s.title, a.artist_id, a.name
FROM sp JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id
"""

# Expected result in SQL: fact plays per weekday and hour.
HOURLY_WEEKDAY_PROFILE_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL})
SELECT CAST(dayofweek(start_time) AS INTEGER) AS weekday, CAST(hour(start_time) AS INTEGER) AS hour,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners
FROM sp GROUP BY 1, 2
"""

# Expected result in SQL: artist reach over the fact table.
ARTIST_REACH_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL})
SELECT artist_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       count(DISTINCT song_id) AS n_songs, min(start_time) AS first_play, max(start_time) AS last_play
FROM sp GROUP BY artist_id
"""

# Expected result in SQL: song pairs played together in at least three sessions.
SONG_CO_LISTEN_PAIRS_SQL = f"""
WITH sp AS ({SONGPLAYS_SQL}),
ss AS (SELECT DISTINCT user_id, session_id, song_id FROM sp)
SELECT a.song_id AS song_a, b.song_id AS song_b, count(*) AS n_sessions
FROM ss a JOIN ss b ON a.user_id = b.user_id AND a.session_id = b.session_id AND a.song_id < b.song_id
GROUP BY 1, 2 HAVING count(*) >= 3
"""


def _plays(spark, source_dir):
    return listen_log(spark, source_dir, PLAY_COLUMNS)


def songplays(spark: SparkSession, source_dir: str) -> DataFrame:
    """The songplays fact of a first load, computed without storing it."""
    return build_songplays(_plays(spark, source_dir), song_catalogue(spark, source_dir))


def songplays_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the fact table into an empty warehouse and return the stored rows."""
    wh = Warehouse(spark).reset()
    wh.append("songplays", songplays(spark, source_dir))
    return wh.table("songplays")


def users_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the users dimension (every play event) into an empty warehouse."""
    wh = Warehouse(spark).reset()
    wh.append("users", build_users(listen_log(spark, source_dir, USER_SOURCE_COLUMNS)))
    return wh.table("users")


def songs_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the songs dimension (whole catalogue) into an empty warehouse."""
    wh = Warehouse(spark).reset()
    wh.append("songs", build_songs(song_catalogue(spark, source_dir)))
    return wh.table("songs")


def artists_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the artists dimension (catalogue, columns renamed) into an empty warehouse."""
    wh = Warehouse(spark).reset()
    wh.append("artists", build_artists(song_catalogue(spark, source_dir)))
    return wh.table("artists")


def time_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact table, then build the calendar from the stored fact rows."""
    wh = Warehouse(spark).reset()
    wh.append("songplays", songplays(spark, source_dir))
    wh.append("time", build_time(wh.table("songplays")))
    return wh.table("time")


def audience(users: DataFrame) -> DataFrame:
    """Users-dimension rows per gender and tier (a two-tier listener counts twice)."""
    return users.groupBy("gender", "level").agg(F.count("user_id").alias("count"))


def audience_by_gender_level(spark: SparkSession, source_dir: str) -> DataFrame:
    return audience(build_users(listen_log(spark, source_dir, USER_SOURCE_COLUMNS)))


def plays_with_details(songplays_df: DataFrame, songs: DataFrame, artists: DataFrame) -> DataFrame:
    """Fact rows joined to every songs row of their song_id and artists row of their artist_id.

    A task holds its songs in memory and lets the plays stream past, so it sorts no bucket of plays.
    """
    return (songplays_df.select("start_time", "user_id", "session_id", "level", "song_id", "artist_id")
            .join(songs.select("song_id", "title").hint("shuffle_hash"), "song_id")
            .join(artists.select("artist_id", "name"), "artist_id"))


def top_songs_report(songplays_df: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The k most played (song_id, title, artist) groups; ties by song_id, title, artist."""
    # Count first: the joins then see a row per song, not per play.
    counts = songplays_df.groupBy("song_id", "artist_id").agg(F.count("song_id").alias("plays"))
    return top_counted_songs(counts, songs, artists, k)


def top_counted_songs(counts: DataFrame, songs: DataFrame, artists: DataFrame, k: int = 5) -> DataFrame:
    """The same from plays counted per song_id and artist_id, in one row or several."""
    grouped = (counts.join(songs.select("song_id", "title"), "song_id")
               .join(artists.select("artist_id", "name"), "artist_id")
               .groupBy("song_id", "title", F.col("name").alias("artist")).agg(F.sum("plays").alias("n_plays")))
    return grouped.orderBy(F.desc("n_plays"), F.asc_nulls_first("song_id"),
                           F.asc_nulls_first("title"), F.asc_nulls_first("artist")).limit(k)


def top_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    catalogue = song_catalogue(spark, source_dir)
    return top_songs_report(songplays(spark, source_dir), build_songs(catalogue), build_artists(catalogue))


def plays_with_song_details(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store songplays, songs and artists, then join them over the stored tables.

    songplays and songs are bucketed by song_id with equal bucket counts, so the
    fact-to-song join reads matching buckets side by side without a shuffle.
    """
    catalogue = song_catalogue(spark, source_dir)
    wh = Warehouse(spark).reset()
    wh.append("songplays", songplays(spark, source_dir))
    wh.append("songs", build_songs(catalogue))
    wh.append("artists", build_artists(catalogue))
    detailed = plays_with_details(wh.table("songplays"), wh.table("songs"), wh.table("artists"))
    return detailed.select("start_time", "user_id", "session_id", "level", "song_id", "title",
                           "artist_id", "name")


def hourly_weekday_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact plays and listeners per weekday (Sunday 0) and hour of start_time."""
    sp = songplays(spark, source_dir)
    return (sp.groupBy((F.dayofweek("start_time") - 1).alias("weekday"),
                       F.hour("start_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_listeners")))


def artist_reach(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per artist in the fact table: plays, listeners, distinct songs, first and last play."""
    sp = songplays(spark, source_dir)
    return sp.groupBy("artist_id").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.countDistinct("song_id").alias("n_songs"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"))


def transform_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the landed log and catalogue, then build the five star tables in order.

    Returns one row per star table with its row count after the load.
    """
    wh = Warehouse(spark).reset()
    wh.stage(staged_log(spark, source_dir), song_catalogue(spark, source_dir))
    wh.transform()
    return wh.counts().where(F.col("table_name").isin(STAR_ORDER))
