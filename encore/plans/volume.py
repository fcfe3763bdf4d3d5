"""Reports on listening volume: subtotals, weekly trends, peak load and what a load kept."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timefns import event_time, millis_to_timestamp, start_time, week_start
from encore.operators.star import play_events
from encore.plans.warehouse import Warehouse
from encore.schemas import LOG_COLUMNS
from encore.sources.tables import listen_log, song_catalogue, staged_log

_HOUR = 3600

# DuckDB spelling of the zone-free event time, and of the play time cut to the second.
_ET = "make_timestamp(ts * 1000)"
_START = "make_timestamp((ts - (ts % 1000 + 1000) % 1000) * 1000)"

AUDIENCE_CUBE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
m AS (SELECT CAST(date_trunc('month', {_ET}) AS DATE) AS month, level, gender, user_id, length FROM p)
SELECT month, level, gender, grouping(month) = 1 AS all_months, grouping(level) = 1 AS all_levels,
       grouping(gender) = 1 AS all_genders, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       coalesce(sum(length), 0.0) AS listen_seconds
FROM m GROUP BY CUBE (month, level, gender)
"""


def audience_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, listeners and seconds by month, tier and gender, with every subtotal.

    Plays are first summed per listener, so the rows that the eight subtotals multiply
    are listeners, not plays.
    """
    plays = play_events(listen_log(spark, source_dir, LOG_COLUMNS)).distinct()
    month = F.date_trunc("month", event_time("ts")).cast("date")
    per_listener = plays.groupBy(month.alias("month"), "level", "gender", "user_id").agg(
        F.count(F.lit(1)).alias("_plays"), F.sum("length").alias("_seconds"))
    return per_listener.cube("month", "level", "gender").agg(
        (F.grouping("month") == 1).alias("all_months"), (F.grouping("level") == 1).alias("all_levels"),
        (F.grouping("gender") == 1).alias("all_genders"), F.sum("_plays").alias("n_plays"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.coalesce(F.sum("_seconds"), F.lit(0.0)).alias("listen_seconds"))


WEEKLY_SONG_TRENDS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
w AS (SELECT CAST(date_trunc('week', {_ET}) AS DATE) AS week_start, song, artist, count(*) AS n FROM p GROUP BY 1, 2, 3),
b AS (SELECT week_start, song, artist, n AS n_plays, 0 AS n_plays_before FROM w
      UNION ALL SELECT week_start + 7, song, artist, 0, n FROM w),
t AS (SELECT week_start, song, artist, CAST(sum(n_plays) AS BIGINT) AS n_plays,
             CAST(sum(n_plays_before) AS BIGINT) AS n_plays_before
      FROM b GROUP BY 1, 2, 3)
SELECT *, n_plays - n_plays_before AS change,
       rank() OVER (PARTITION BY week_start ORDER BY n_plays - n_plays_before DESC) AS rank
FROM t WHERE week_start > (SELECT min(week_start) FROM w) AND week_start <= (SELECT max(week_start) FROM w)
"""


def weekly_song_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each song's plays of a week against the week before, the strongest risers ranked first.

    Ranks come from the number of songs per change, a table that stays small however
    many songs there are, so no task orders a whole week's songs.
    """
    log = play_events(listen_log(spark, source_dir, LOG_COLUMNS))
    week = week_start(event_time("ts"))
    span = log.agg(F.min(week).alias("first"), F.max(week).alias("last")).first()
    weekly = log.distinct().groupBy(week.alias("_week"), "song", "artist").agg(F.count(F.lit(1)).alias("_n"))
    # A week's count is this week's number once and the next week's "before" once.
    both = weekly.select(F.explode(F.array(F.lit(0), F.lit(7))).alias("_later"), "*")
    trends = (both.groupBy(F.date_add("_week", F.col("_later")).alias("week_start"), "song", "artist")
              .agg(F.sum(F.when(F.col("_later") == 0, F.col("_n")).otherwise(0)).alias("n_plays"),
                   F.sum(F.when(F.col("_later") == 7, F.col("_n")).otherwise(0)).alias("n_plays_before"))
              .where((F.col("week_start") > F.lit(span["first"])) & (F.col("week_start") <= F.lit(span["last"])))
              .withColumn("change", F.col("n_plays") - F.col("n_plays_before")))
    above = Window.partitionBy("week_start").orderBy(F.desc("change")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (trends.groupBy("week_start", "change").agg(F.count(F.lit(1)).alias("_songs"))
             .select("week_start", "change", (F.coalesce(F.sum("_songs").over(above), F.lit(0)) + 1).alias("rank")))
    return trends.join(ranks, ["week_start", "change"]).select(
        "week_start", "song", "artist", "n_plays", "n_plays_before", "change", "rank")


PEAK_CONCURRENT_STREAMS_SQL = """
WITH p AS (SELECT session_id, CAST(floor(ts / 1000) AS BIGINT) AS b, CAST(ceil(length) AS BIGINT) AS n
           FROM listen_log WHERE page = 'NextSong' AND length > 0 AND isfinite(length)),
s AS (SELECT DISTINCT session_id, unnest(range(b, b + n)) AS second FROM p),
c AS (SELECT make_timestamp(second * 1000000) AS t, count(*) AS n FROM s GROUP BY 1),
r AS (SELECT CAST(t AS DATE) AS day, n, t, row_number() OVER (PARTITION BY CAST(t AS DATE) ORDER BY n DESC, t) AS r FROM c)
SELECT day, n AS peak_streams, t AS peak_time FROM r WHERE r = 1
"""


def _whole(value: Column, unit: int) -> Column:
    """``value`` divided by ``unit``, rounded down, in whole numbers."""
    return ((value - F.pmod(value, F.lit(unit))) / unit).cast("long")


def peak_concurrent_streams(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's greatest number of sessions playing music in the same second, and when.

    Plays are cut at full hours. Within an hour a session's overlapping plays are joined,
    then starts and ends are added up in time order. Both steps see one hour at most, so
    neither a long session nor the whole log is ever ordered in one task.
    """
    log = listen_log(spark, source_dir, ["page", "session_id", "ts", "length"])
    plays = play_events(log).where((F.col("length") > 0) & (F.col("length") < float("inf")))
    begin = _whole(F.col("ts"), 1000)
    plays = plays.select("session_id", begin.alias("_b"), (begin + F.ceil("length")).alias("_e"))
    hours = F.sequence(_whole(F.col("_b"), _HOUR), _whole(F.col("_e") - 1, _HOUR))
    parts = plays.select("session_id", "_b", "_e", F.explode(hours).alias("_hour"))
    parts = (parts.groupBy("session_id", "_hour", F.greatest("_b", F.col("_hour") * _HOUR).alias("_from"))
             .agg(F.max(F.least("_e", (F.col("_hour") + 1) * _HOUR)).alias("_to")))
    earlier = Window.partitionBy("session_id", "_hour").orderBy("_from").rowsBetween(Window.unboundedPreceding, -1)
    alone = (parts.withColumn("_from", F.greatest("_from", F.max("_to").over(earlier)))
             .where(F.col("_from") < F.col("_to")))
    steps = alone.select("_hour", F.explode(F.array(
        F.struct(F.col("_from").alias("second"), F.lit(1).alias("step")),
        F.struct(F.col("_to").alias("second"), F.lit(-1).alias("step")))).alias("_s"))
    steps = steps.groupBy("_hour", F.col("_s.second").alias("_second")).agg(F.sum("_s.step").alias("_step"))
    running = Window.partitionBy("_hour").orderBy("_second").rowsBetween(Window.unboundedPreceding, 0)
    streams = steps.withColumn("_streams", F.sum("_step").over(running)).where(F.col("_streams") > 0)
    time = millis_to_timestamp(F.col("_second") * 1000)
    peak = streams.groupBy(F.to_date(time).alias("day")).agg(
        F.max(F.struct("_streams", (-F.col("_second")).alias("_sooner"))).alias("_peak"))
    return peak.select("day", F.col("_peak._streams").alias("peak_streams"),
                       millis_to_timestamp(F.col("_peak._sooner") * -1000).alias("peak_time"))


LOAD_RECONCILIATION_SQL = f"""
WITH e AS (SELECT *, {_START} AS start_time FROM listen_log),
k AS (SELECT DISTINCT title, artist_name FROM song_catalogue),
f AS (SELECT DISTINCT e.start_time, e.user_id, e.level, c.song_id, c.artist_id, e.session_id, e.location, e.user_agent
      FROM e JOIN song_catalogue c ON e.song = c.title AND e.artist = c.artist_name WHERE e.page = 'NextSong'),
n AS (SELECT CAST(start_time AS DATE) AS day, count(*) AS n_songplays FROM f GROUP BY 1),
d AS (SELECT CAST(e.start_time AS DATE) AS day, count(*) AS n_rows,
             count(*) FILTER (WHERE e.page IS DISTINCT FROM 'NextSong') AS n_other_pages,
             count(*) FILTER (WHERE e.page = 'NextSong' AND k.title IS NULL) AS n_unmatched,
             count(*) FILTER (WHERE e.page = 'NextSong' AND k.title IS NOT NULL) AS n_matched
      FROM e LEFT JOIN k ON e.song = k.title AND e.artist = k.artist_name GROUP BY 1)
SELECT day, n_rows, n_other_pages, n_unmatched, n_matched, coalesce(n_songplays, 0) AS n_songplays, 0 AS n_lost
FROM d LEFT JOIN n USING (day)
"""


def reconcile_load(events: DataFrame, songs: DataFrame, songplays: DataFrame) -> DataFrame:
    """Per day: staged rows by what became of them, and stored plays.

    A matched play is lost if no stored play has its start time, listener and session.
    """
    rows = events.select(start_time("ts").alias("start_time"), "page", "song", "artist", "user_id", "session_id")
    day = F.to_date("start_time").alias("day")
    totals = rows.groupBy(day).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(~F.col("page").eqNullSafe("NextSong")).alias("n_other_pages"))
    known = songs.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    key = ["start_time", "user_id", "session_id"]
    matched = (play_events(rows).join(known, ["song", "artist"], "left_semi")
               .groupBy(*key).agg(F.count(F.lit(1)).alias("_n")))
    stored = songplays.select(*key).distinct().withColumn("_stored", F.lit(True))
    found = matched.join(stored, key, "left").groupBy(day).agg(
        F.sum("_n").alias("n_matched"), F.sum(F.when(F.col("_stored").isNull(), F.col("_n"))).alias("n_lost"))
    kept = songplays.groupBy(day).agg(F.count(F.lit(1)).alias("n_songplays"))
    out = totals.join(found, "day", "left").join(kept, "day", "left").na.fill(0)
    return out.select("day", "n_rows", "n_other_pages",
                      (F.col("n_rows") - F.col("n_other_pages") - F.col("n_matched")).alias("n_unmatched"),
                      "n_matched", "n_songplays", "n_lost")


def load_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the star tables, then account for every staged log row per day."""
    wh = Warehouse(spark).reset()
    wh.stage(staged_log(spark, source_dir), song_catalogue(spark, source_dir))
    wh.transform()
    return reconcile_load(wh.table("staging_events"), wh.table("staging_songs"), wh.table("songplays"))
