"""Catalogue quality reports: gaps, ambiguous matches, repeated and split records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import play_events
from encore.sources.tables import listen_log, song_catalogue

UNMATCHED_PLAYS_SQL = """
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
u AS (SELECT * FROM p WHERE NOT EXISTS (SELECT 1 FROM song_catalogue c WHERE c.title = p.song AND c.artist_name = p.artist))
SELECT song, artist, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners, min(ts) AS first_ts, max(ts) AS last_ts
FROM u GROUP BY song, artist
"""


def unmatched_plays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Played (song, artist) pairs with no catalogue row, with plays and listeners.

    Plays are pre-aggregated per (song, artist, user) before the anti join, so the join
    sees one row per pair and listener and a very popular song costs little.
    """
    plays = play_events(listen_log(spark, source_dir, ["page", "song", "artist", "user_id", "ts"]))
    per_user = plays.groupBy("song", "artist", "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("ts").alias("_lo"), F.max("ts").alias("_hi"))
    cat = song_catalogue(spark, source_dir, ["title", "artist_name"]).distinct()
    unmatched = per_user.join(cat, (per_user["song"] == cat["title"]) & (per_user["artist"] == cat["artist_name"]),
                              "left_anti")
    return unmatched.groupBy("song", "artist").agg(
        F.sum("_n").cast("long").alias("n_plays"), F.count("user_id").alias("n_listeners"),
        F.min("_lo").alias("first_ts"), F.max("_hi").alias("last_ts"))


CATALOGUE_NEAR_MATCHES_SQL = """
WITH p AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
u AS (SELECT song, artist, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners FROM p
      WHERE NOT EXISTS (SELECT 1 FROM song_catalogue c WHERE c.title = p.song AND c.artist_name = p.artist)
      GROUP BY song, artist),
c AS (SELECT DISTINCT song_id, title, artist_name FROM song_catalogue)
SELECT u.song, u.artist, u.n_plays, u.n_listeners, c.song_id, c.title, c.artist_name
FROM u JOIN c
  ON lower(trim(regexp_replace(u.song, ' +', ' ', 'g'))) = lower(trim(regexp_replace(c.title, ' +', ' ', 'g')))
 AND lower(trim(regexp_replace(u.artist, ' +', ' ', 'g'))) = lower(trim(regexp_replace(c.artist_name, ' +', ' ', 'g')))
"""


def loose_text(c) -> F.Column:
    """Text with letter case, outer spaces and runs of inner spaces ignored."""
    return F.lower(F.trim(F.regexp_replace(c, " +", " ")))


def catalogue_near_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Catalogue songs that unmatched plays would match if case and spacing were ignored.

    Sizes what exact matching loses: each unmatched (song, artist) pair, with its
    plays and listeners, next to every catalogue (song_id, title, artist_name) whose
    loosened title and artist equal the pair's. Plays are aggregated to one row per
    pair before the join, so the join is pairs against catalogue rows and a popular
    song costs nothing extra.
    """
    pairs = unmatched_plays(spark, source_dir).select("song", "artist", "n_plays", "n_listeners")
    cat = song_catalogue(spark, source_dir, ["song_id", "title", "artist_name"]).distinct()
    left = pairs.withColumn("_t", loose_text("song")).withColumn("_a", loose_text("artist"))
    right = cat.withColumn("_t", loose_text("title")).withColumn("_a", loose_text("artist_name"))
    return left.join(right, ["_t", "_a"]).select("song", "artist", "n_plays", "n_listeners",
                                                 "song_id", "title", "artist_name")


AMBIGUOUS_CATALOGUE_MATCHES_SQL = """
WITH a AS (SELECT title, artist_name, count(DISTINCT song_id) AS n_song_ids, list_sort(list_distinct(list(song_id))) AS song_ids
           FROM song_catalogue GROUP BY 1, 2 HAVING count(DISTINCT song_id) >= 2),
p AS (SELECT song, artist, count(*) AS n FROM listen_log WHERE page = 'NextSong' GROUP BY 1, 2)
SELECT a.title, a.artist_name, a.n_song_ids, a.song_ids, coalesce(p.n, 0) AS n_plays
FROM a LEFT JOIN p ON p.song = a.title AND p.artist = a.artist_name
"""


def ambiguous_catalogue_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """(title, artist) pairs that map to several song ids, and the plays each pair doubles."""
    cat = song_catalogue(spark, source_dir, ["title", "artist_name", "song_id"])
    pairs = (cat.groupBy("title", "artist_name")
             .agg(F.countDistinct("song_id").alias("n_song_ids"),
                  F.array_sort(F.collect_set("song_id")).alias("song_ids"))
             .where(F.col("n_song_ids") >= 2))
    plays = (play_events(listen_log(spark, source_dir, ["page", "song", "artist"]))
             .groupBy("song", "artist").agg(F.count(F.lit(1)).alias("n")))
    joined = pairs.join(plays, (plays["song"] == pairs["title"]) & (plays["artist"] == pairs["artist_name"]), "left")
    return joined.select("title", "artist_name", "n_song_ids", "song_ids",
                         F.coalesce("n", F.lit(0)).cast("long").alias("n_plays"))


ARTIST_ATTRIBUTE_VARIANTS_SQL = """
SELECT artist_id, count(DISTINCT row(artist_name, artist_location, artist_latitude, artist_longitude)) AS n_variants,
       list_sort(list_distinct(list(artist_name))) AS names
FROM song_catalogue GROUP BY artist_id
HAVING count(DISTINCT row(artist_name, artist_location, artist_latitude, artist_longitude)) >= 2
"""


def artist_attribute_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Artist ids described in more than one way (name, place or coordinates)."""
    cat = song_catalogue(spark, source_dir, ["artist_id", "artist_name", "artist_location",
                                             "artist_latitude", "artist_longitude"])
    variants = cat.distinct()
    return (variants.groupBy("artist_id")
            .agg(F.count(F.lit(1)).alias("n_variants"),
                 F.array_sort(F.collect_set("artist_name")).alias("names"))
            .where(F.col("n_variants") >= 2))


CATALOGUE_REPEATS_SQL = """
WITH d AS (SELECT song_id, count(*) AS c FROM song_catalogue GROUP BY ALL),
g AS (SELECT song_id, count(*) AS n_rows, min(duration) AS min_duration, max(duration) AS max_duration
      FROM song_catalogue GROUP BY song_id HAVING count(*) >= 2),
v AS (SELECT song_id, count(*) AS n_versions FROM (SELECT DISTINCT * FROM song_catalogue) GROUP BY song_id)
SELECT g.song_id, g.n_rows, v.n_versions, g.min_duration, g.max_duration FROM g JOIN v USING (song_id)
"""


def catalogue_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Song ids found in several catalogue rows: rows, distinct versions, duration range."""
    cat = song_catalogue(spark, source_dir)
    versions = cat.groupBy(*cat.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy("song_id")
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"),
                 F.min("duration").alias("min_duration"), F.max("duration").alias("max_duration"))
            .where(F.col("n_rows") >= 2))
