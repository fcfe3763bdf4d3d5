"""Reports over the landed activity log: volume, audience, sessions, churn, retention.

Unless a report says otherwise, rows are the distinct log rows (an exactly repeated
row counts once) and times are zone-free event times (epoch plus ts milliseconds).
Where a report only counts distinct listeners, de-duplication cannot change it and
is skipped; where it counts rows, the filter is applied before the distinct so only
the rows that matter are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.text import file_day, platform, states
from encore.functions.timefns import event_date, event_time, millis_to_timestamp, week_start
from encore.operators.quantiles import exact_percentiles
from encore.operators.sessions import change_points, gap_session_starts, next_in_group
from encore.operators.star import play_events
from encore.schemas import LOG_COLUMNS
from encore.sources.tables import listen_log

# DuckDB spelling of the zone-free event time and date.
_ET = "make_timestamp(ts * 1000)"
_DAY = f"CAST({_ET} AS DATE)"


def _log(spark, source_dir) -> DataFrame:
    return listen_log(spark, source_dir, LOG_COLUMNS)


def distinct_log(log: DataFrame) -> DataFrame:
    """Distinct log rows over all columns (exact repeats collapse)."""
    return log.distinct()


def distinct_plays(log: DataFrame) -> DataFrame:
    """Distinct log rows that are song plays."""
    return log.where(F.col("page") == "NextSong").distinct()


# --------------------------------------------------------------------------- daily volume
DAILY_PLAYS_BY_LEVEL_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
SELECT {_DAY} AS day, level, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners,
       sum(length) AS listen_seconds
FROM p GROUP BY 1, 2
"""


def daily_plays_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays, distinct listeners and seconds played per event day and tier."""
    plays = distinct_plays(_log(spark, source_dir))
    return plays.groupBy(event_date("ts").alias("day"), "level").agg(
        F.count(F.lit(1)).alias("n_plays"),
        F.countDistinct("user_id").alias("n_listeners"),
        F.sum("length").alias("listen_seconds"))


DAILY_ACTIVE_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL)
SELECT {_DAY} AS day, count(DISTINCT user_id) AS dau,
       count(DISTINCT CASE WHEN level = 'paid' THEN user_id END) AS paid_dau, count(*) AS n_events
FROM r GROUP BY 1
"""


def daily_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct active listeners per day, those on the paid tier, and their events."""
    rows = _log(spark, source_dir).where(F.col("user_id").isNotNull()).distinct()
    return rows.groupBy(event_date("ts").alias("day")).agg(
        F.countDistinct("user_id").alias("dau"),
        F.countDistinct(F.when(F.col("level") == "paid", F.col("user_id"))).alias("paid_dau"),
        F.count(F.lit(1)).alias("n_events"))


DAILY_NEW_LISTENERS_SQL = f"""
WITH a AS (SELECT DISTINCT user_id, {_DAY} AS day FROM listen_log WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS day FROM a GROUP BY user_id),
d AS (SELECT day, count(*) AS n_active FROM a GROUP BY day),
n AS (SELECT day, count(*) AS n_new FROM f GROUP BY day)
SELECT d.day, d.n_active, coalesce(n.n_new, 0) AS n_new, d.n_active - coalesce(n.n_new, 0) AS n_returning
FROM d LEFT JOIN n USING (day)
"""


def daily_new_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: active listeners, those active for the first time (new) and the rest
    (returning), over every log row with a listener.

    Works on distinct (listener, day) pairs; a listener's first day is a minimum that
    Spark combines map-side, so no listener's history gathers in one task.
    """
    active = (_log(spark, source_dir).where(F.col("user_id").isNotNull())
              .select("user_id", event_date("ts").alias("day")).distinct())
    per_day = active.groupBy("day").agg(F.count(F.lit(1)).alias("n_active"))
    firsts = active.groupBy("user_id").agg(F.min("day").alias("day"))
    new = firsts.groupBy("day").agg(F.count(F.lit(1)).alias("n_new"))
    n_new = F.coalesce("n_new", F.lit(0)).cast("long")
    return (per_day.join(new, "day", "left")
            .select("day", "n_active", n_new.alias("n_new"), (F.col("n_active") - n_new).alias("n_returning")))


DAILY_ERROR_RATE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log)
SELECT {_DAY} AS day, count(*) AS n_events, count(*) FILTER (WHERE status = 404) AS n_errors,
       count(*) FILTER (WHERE status = 404) / count(*) AS error_rate
FROM r GROUP BY 1
"""


def daily_error_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Share of requests per day that returned status 404."""
    rows = distinct_log(_log(spark, source_dir))
    out = rows.groupBy(event_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("status") == 404).alias("n_errors"))
    return out.withColumn("error_rate", F.col("n_errors") / F.col("n_events"))


ADVERT_EXPOSURE_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log),
free AS (SELECT {_DAY} AS day, count(DISTINCT user_id) AS n_free_listeners FROM r
         WHERE level = 'free' AND user_id IS NOT NULL GROUP BY 1),
ads AS (SELECT {_DAY} AS day, count(*) AS n_adverts FROM r WHERE page = 'Roll Advert' GROUP BY 1)
SELECT f.day, coalesce(a.n_adverts, 0) AS n_adverts, f.n_free_listeners,
       coalesce(a.n_adverts, 0) / f.n_free_listeners AS adverts_per_listener
FROM free f LEFT JOIN ads a ON a.day = f.day
"""


def advert_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Adverts served per free-tier listener per day."""
    log = _log(spark, source_dir)
    free = (log.where((F.col("level") == "free") & F.col("user_id").isNotNull())
            .groupBy(event_date("ts").alias("day"))
            .agg(F.countDistinct("user_id").alias("n_free_listeners")))
    ads = (log.where(F.col("page") == "Roll Advert").distinct()
           .groupBy(event_date("ts").alias("day")).agg(F.count(F.lit(1)).alias("n_adverts")))
    out = free.join(ads, "day", "left").withColumn("n_adverts", F.coalesce("n_adverts", F.lit(0)))
    return out.select("day", F.col("n_adverts").cast("long").alias("n_adverts"), "n_free_listeners",
                      (F.col("n_adverts") / F.col("n_free_listeners")).alias("adverts_per_listener"))


# --------------------------------------------------------------------------- log health
LATE_ARRIVALS_SQL = f"""
WITH r AS (SELECT {_DAY} AS event_day,
                  CAST(strptime(substr(regexp_extract(src_file, '[^/]*$'), 1, 10), '%Y-%m-%d') AS DATE)
                    AS file_day
           FROM listen_log)
SELECT event_day, file_day, CAST(file_day - event_day AS INTEGER) AS days_late, count(*) AS n_rows
FROM r WHERE file_day > event_day GROUP BY 1, 2
"""


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log rows (repeats included) that sit in a file dated after their event day."""
    rows = listen_log(spark, source_dir, ["ts", "src_file"]).select(
        event_date("ts").alias("event_day"), file_day("src_file").alias("file_day"))
    late = rows.where(F.col("file_day") > F.col("event_day"))
    return (late.groupBy("event_day", "file_day").agg(F.count(F.lit(1)).alias("n_rows"))
            .select("event_day", "file_day",
                    F.datediff("file_day", "event_day").cast("int").alias("days_late"), "n_rows"))


REPEATED_LOG_ROWS_SQL = """
WITH g AS (SELECT src_file, count(*) AS c FROM listen_log GROUP BY ALL)
SELECT src_file, sum(c)::BIGINT AS n_rows, count(*) AS n_distinct, (sum(c) - count(*))::BIGINT AS n_extra
FROM (SELECT src_file, count(*) AS c FROM listen_log
      GROUP BY artist, auth, first_name, gender, item_session, last_name, length, level, location,
               method, page, registration, session_id, song, status, ts, user_agent, user_id,
               src_file, landed_at) x
GROUP BY src_file HAVING sum(c) > count(*)
"""


def repeated_log_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Files holding exactly repeated rows, with their row and distinct-row counts."""
    log = _log(spark, source_dir)
    copies = log.groupBy(*LOG_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    per_file = copies.groupBy("src_file").agg(F.sum("_c").alias("n_rows"),
                                              F.count(F.lit(1)).alias("n_distinct"))
    return (per_file.where(F.col("n_rows") > F.col("n_distinct"))
            .select("src_file", F.col("n_rows").cast("long").alias("n_rows"), "n_distinct",
                    (F.col("n_rows") - F.col("n_distinct")).cast("long").alias("n_extra")))


# --------------------------------------------------------------------------- listeners
TIER_CONVERSION_FUNNEL_SQL = """
WITH r AS (SELECT * FROM listen_log WHERE user_id IS NOT NULL)
SELECT 1 AS step_order, 'free' AS step, count(DISTINCT user_id) AS n_listeners FROM r WHERE level = 'free'
UNION ALL
SELECT 2, 'saw_upgrade', count(DISTINCT user_id) FROM r WHERE page = 'Upgrade'
UNION ALL
SELECT 3, 'submitted_upgrade', count(DISTINCT user_id) FROM r WHERE page = 'Submit Upgrade'
"""


def tier_conversion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners on the free tier, who opened the upgrade page, and who submitted an upgrade."""
    r = listen_log(spark, source_dir, ["user_id", "level", "page"]).where(F.col("user_id").isNotNull())
    counts = r.agg(
        F.countDistinct(F.when(F.col("level") == "free", F.col("user_id"))).alias("free"),
        F.countDistinct(F.when(F.col("page") == "Upgrade", F.col("user_id"))).alias("saw_upgrade"),
        F.countDistinct(F.when(F.col("page") == "Submit Upgrade", F.col("user_id")))
        .alias("submitted_upgrade"))
    return counts.select(F.explode(F.array(
        F.struct(F.lit(1).alias("step_order"), F.lit("free").alias("step"), F.col("free").alias("n_listeners")),
        F.struct(F.lit(2).alias("step_order"), F.lit("saw_upgrade").alias("step"),
                 F.col("saw_upgrade").alias("n_listeners")),
        F.struct(F.lit(3).alias("step_order"), F.lit("submitted_upgrade").alias("step"),
                 F.col("submitted_upgrade").alias("n_listeners")))).alias("s")
    ).select("s.step_order", "s.step", "s.n_listeners")


USER_LISTENING_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL)
SELECT user_id,
       count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       count(DISTINCT CASE WHEN page = 'NextSong' THEN row(song, artist) END) AS n_songs,
       count(DISTINCT session_id) AS n_sessions,
       coalesce(sum(length) FILTER (WHERE page = 'NextSong'), 0.0) AS listen_seconds,
       min({_ET}) AS first_event, max({_ET}) AS last_event
FROM r GROUP BY user_id
"""


def user_listening_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per listener: plays, songs, sessions, seconds, first and last event."""
    rows = _log(spark, source_dir).where(F.col("user_id").isNotNull()).distinct()
    is_play = F.col("page") == "NextSong"
    return rows.groupBy("user_id").agg(
        F.count_if(is_play).alias("n_plays"),
        F.countDistinct(F.when(is_play, F.struct("song", "artist"))).alias("n_songs"),
        F.countDistinct("session_id").alias("n_sessions"),
        F.coalesce(F.sum(F.when(is_play, F.col("length"))), F.lit(0.0)).alias("listen_seconds"),
        event_time(F.min("ts")).alias("first_event"),
        event_time(F.max("ts")).alias("last_event"))


CHURNED_USERS_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL),
c AS (SELECT user_id, ts, level,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, CASE WHEN level = 'paid' THEN 0 ELSE 1 END) AS rn
      FROM r WHERE page = 'Cancellation Confirmation'),
f AS (SELECT user_id, ts AS cts, level FROM c WHERE rn = 1)
SELECT f.user_id, make_timestamp(f.cts * 1000) AS churn_time, f.level,
       count(*) FILTER (WHERE r.page = 'NextSong' AND r.ts < f.cts) AS n_plays_before,
       count(DISTINCT CASE WHEN r.ts <= f.cts THEN {_DAY.replace('ts', 'r.ts')} END) AS active_days
FROM f JOIN r ON r.user_id = f.user_id GROUP BY f.user_id, f.cts, f.level
"""


def churned_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners who confirmed a cancellation: when, at which tier, and prior activity."""
    rows = _log(spark, source_dir).where(F.col("user_id").isNotNull())
    cancel = (rows.where(F.col("page") == "Cancellation Confirmation")
              .groupBy("user_id")
              .agg(F.min(F.struct("ts", F.when(F.col("level") == "paid", 0).otherwise(1).alias("r"),
                                  "level")).alias("c"))
              .select("user_id", F.col("c.ts").alias("cts"), F.col("c.level").alias("level")))
    before = rows.join(cancel.select("user_id", "cts"), "user_id").where(F.col("ts") <= F.col("cts"))
    plays_before = (before.where((F.col("page") == "NextSong") & (F.col("ts") < F.col("cts")))
                    .distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_plays_before")))
    days = before.groupBy("user_id").agg(F.countDistinct(event_date("ts")).alias("active_days"))
    return (cancel.join(plays_before, "user_id", "left").join(days, "user_id", "left")
            .select("user_id", event_time("cts").alias("churn_time"), "level",
                    F.coalesce("n_plays_before", F.lit(0)).cast("long").alias("n_plays_before"),
                    F.coalesce("active_days", F.lit(0)).cast("long").alias("active_days")))


RETENTION_BY_COHORT_WEEK_SQL = f"""
WITH uw AS (SELECT DISTINCT user_id, CAST(date_trunc('week', {_DAY}) AS DATE) AS wk
            FROM listen_log WHERE user_id IS NOT NULL),
co AS (SELECT user_id, min(wk) AS cohort_week FROM uw GROUP BY user_id),
sz AS (SELECT cohort_week, count(*) AS cohort_size FROM co GROUP BY 1)
SELECT co.cohort_week, CAST((uw.wk - co.cohort_week) // 7 AS INTEGER) AS week_offset,
       sz.cohort_size, count(*) AS n_active
FROM uw JOIN co USING (user_id) JOIN sz USING (cohort_week)
GROUP BY 1, 2, 3
"""


def retention_by_cohort_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listeners grouped by the Monday week of first activity, active in each later week."""
    rows = listen_log(spark, source_dir, ["user_id", "ts"]).where(F.col("user_id").isNotNull())
    user_weeks = rows.select("user_id", week_start(event_date("ts")).alias("wk")).distinct()
    cohorts = user_weeks.groupBy("user_id").agg(F.min("wk").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = (user_weeks.join(cohorts, "user_id")
              .select("cohort_week", (F.datediff("wk", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("n_active")))
    return active.join(sizes, "cohort_week").select("cohort_week", "week_offset", "cohort_size", "n_active")


# --------------------------------------------------------------------------- sessions
SESSION_SUMMARY_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log)
SELECT session_id, max(user_id) AS user_id, min({_ET}) AS session_start, max({_ET}) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_plays,
       (max(ts) - min(ts)) / 1000.0 AS duration_seconds
FROM r GROUP BY session_id
"""


def sessions(log: DataFrame) -> DataFrame:
    """One row per session_id over distinct rows: listener, start, end, events, plays, duration."""
    rows = distinct_log(log)
    return rows.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        event_time(F.min("ts")).alias("session_start"),
        event_time(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("page") == "NextSong").alias("n_plays"),
        ((F.max("ts") - F.min("ts")) / F.lit(1000.0)).alias("duration_seconds"))


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per app session: listener, start, end, events, plays and duration."""
    return sessions(_log(spark, source_dir))


def listener_sessions(log: DataFrame) -> DataFrame:
    """Sessions with a listener, with the tier of their earliest row.

    The earliest row is the least ts, then least item_session, then 'free' first.
    """
    s = sessions(log).where(F.col("user_id").isNotNull())
    first = (distinct_log(log).groupBy("session_id")
             .agg(F.min(F.struct("ts", "item_session",
                                 F.when(F.col("level") == "free", 0).otherwise(1).alias("r"),
                                 "level")).alias("f"))
             .select("session_id", F.col("f.level").alias("level")))
    return s.join(first, "session_id")


SESSION_LENGTH_PERCENTILES_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log),
s AS (SELECT session_id, max(user_id) AS user_id, (max(ts) - min(ts)) / 1000.0 AS d,
             arg_min(level, row(ts, item_session, CASE WHEN level = 'free' THEN 0 ELSE 1 END)) AS level
      FROM r GROUP BY session_id)
SELECT level, count(*) AS n_sessions,
       quantile_disc(d, 0.5) AS p50, quantile_disc(d, 0.9) AS p90, quantile_disc(d, 0.99) AS p99
FROM s WHERE user_id IS NOT NULL GROUP BY level
"""


def session_length_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 50th, 90th and 99th percentiles of listener session duration per starting tier."""
    s = listener_sessions(_log(spark, source_dir))
    out = exact_percentiles(s, "level", "duration_seconds", {"p50": 0.5, "p90": 0.9, "p99": 0.99},
                            count_name="n_sessions")
    return out.select("level", "n_sessions", "p50", "p90", "p99")


def sessionize(rows: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """Listener sessions rebuilt from event times alone (distinct rows with a listener).

    A session starts at a listener's first row and at each row more than ``gap_ms``
    after the previous one. One row per (user_id, session_seq).
    """
    marked = gap_session_starts(rows.select("user_id", "ts", "page"), "user_id", "ts", gap_ms)
    return marked.groupBy("user_id", "session_seq").agg(
        event_time(F.min("ts")).alias("session_start"),
        event_time(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("n_events"),
        F.count_if(F.col("page") == "NextSong").alias("n_plays"))


SESSIONIZE_BY_GAP_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL),
g AS (SELECT user_id, ts, page,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
q AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g)
SELECT user_id, CAST(seq AS INTEGER) AS session_seq, min({_ET}) AS session_start, max({_ET}) AS session_end,
       count(*) AS n_events, count(*) FILTER (WHERE page = 'NextSong') AS n_plays
FROM q GROUP BY user_id, seq
"""


def sessionize_by_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listener sessions from event times, split at more than 30 minutes of inactivity."""
    rows = _log(spark, source_dir).where(F.col("user_id").isNotNull()).distinct()
    return sessionize(rows)


SESSION_GAP_VS_APP_SESSIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL),
g AS (SELECT user_id, session_id, ts,
             CASE WHEN lag(ts) OVER w IS NULL OR ts - lag(ts) OVER w > 1800000 THEN 1 ELSE 0 END AS st
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY ts)),
q AS (SELECT *, sum(st) OVER (PARTITION BY user_id ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seq FROM g),
p AS (SELECT user_id, session_id, seq, count(*) AS n FROM q GROUP BY ALL),
gs AS (SELECT user_id, seq, count(*) AS n_app FROM p GROUP BY ALL)
SELECT p.user_id, p.session_id, sum(p.n) AS n_events, count(*) AS n_gap_sessions,
       max(gs.n_app) AS max_app_sessions_per_gap,
       CASE WHEN count(*) > 1 AND max(gs.n_app) > 1 THEN 'split_and_merged'
            WHEN count(*) > 1 THEN 'split' WHEN max(gs.n_app) > 1 THEN 'merged' ELSE 'same' END AS verdict
FROM p JOIN gs USING (user_id, seq) GROUP BY p.user_id, p.session_id
"""


def session_gap_vs_app_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare each listener's app sessions with sessions rebuilt from 30-minute gaps."""
    return compare_app_sessions(_log(spark, source_dir))


def compare_app_sessions(log: DataFrame, gap_ms: int = 1_800_000) -> DataFrame:
    """App sessions against gap sessions: one row per (user_id, session_id) over
    distinct rows with a listener.

    ``n_gap_sessions`` gap sessions hold its rows (more than one: the app kept a
    session open across a pause longer than ``gap_ms``, "split");
    ``max_app_sessions_per_gap`` is the most app sessions sharing one of those gap
    sessions (more than one: the app started a new session without a pause,
    "merged"). The per-row scan is the skew-safe gap marker; everything after it
    works on (user, session, gap session) triples, which are few per listener.
    """
    rows = log.where(F.col("user_id").isNotNull()).distinct()
    marked = gap_session_starts(rows.select("user_id", "session_id", "ts"), "user_id", "ts", gap_ms)
    pairs = marked.groupBy("user_id", "session_id", "session_seq").agg(F.count(F.lit(1)).alias("_n"))
    per_gap = pairs.groupBy("user_id", "session_seq").agg(F.count(F.lit(1)).alias("_n_app"))
    out = (pairs.join(per_gap, ["user_id", "session_seq"])
           .groupBy("user_id", "session_id")
           .agg(F.sum("_n").alias("n_events"), F.count(F.lit(1)).alias("n_gap_sessions"),
                F.max("_n_app").alias("max_app_sessions_per_gap")))
    split, merged = F.col("n_gap_sessions") > 1, F.col("max_app_sessions_per_gap") > 1
    verdict = (F.when(split & merged, "split_and_merged").when(split, "split")
               .when(merged, "merged").otherwise("same"))
    return out.withColumn("verdict", verdict)


SONG_SKIP_RATES_SQL = """
WITH p AS (SELECT DISTINCT user_id, session_id, ts, item_session, song, artist, length
           FROM listen_log WHERE page = 'NextSong' AND user_id IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY user_id, session_id
                               ORDER BY ts, item_session, song NULLS FIRST, artist NULLS FIRST, length NULLS FIRST) AS next_ts
      FROM p)
SELECT song, artist, count(*) AS n_plays, count(next_ts) AS n_followed,
       count(*) FILTER (WHERE next_ts - ts < 500 * length) AS n_skipped,
       CAST(count(*) FILTER (WHERE next_ts - ts < 500 * length) AS DOUBLE) / nullif(count(next_ts), 0) AS skip_rate
FROM n GROUP BY song, artist
"""


def next_play_times(plays: DataFrame, bucket_ms: int = 3_600_000) -> DataFrame:
    """Adds ``next_ts``: the time of the next play of the same (user_id, session_id).

    Plays are ordered by ts, item_session, song, artist and length, and scanned per
    (user, session, hour bucket), so a session holding a large share of the log is
    never one task.
    """
    bucket = F.floor(F.col("ts") / F.lit(bucket_ms)).cast("long")
    return next_in_group(plays, ["user_id", "session_id"], ["ts", "item_session", "song", "artist", "length"],
                         "ts", bucket, "next_ts")


def song_skip_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each song is skipped: the listener's next play in the same session
    starts before half of the song's length has passed.

    Plays are distinct (user_id, session_id, ts, item_session, song, artist, length)
    rows with a listener. ``n_followed`` counts plays with a next play in their
    session; ``skip_rate`` = n_skipped / n_followed (null when nothing followed).
    """
    plays = (play_events(_log(spark, source_dir)).where(F.col("user_id").isNotNull())
             .select("user_id", "session_id", "ts", "item_session", "song", "artist", "length").distinct())
    nxt = next_play_times(plays)
    skipped = F.col("next_ts") - F.col("ts") < F.lit(500) * F.col("length")
    return (nxt.groupBy("song", "artist")
            .agg(F.count(F.lit(1)).alias("n_plays"), F.count("next_ts").alias("n_followed"),
                 F.count_if(skipped).alias("n_skipped"))
            .withColumn("skip_rate", F.when(F.col("n_followed") > 0,
                                            F.col("n_skipped").cast("double") / F.col("n_followed"))))


# --------------------------------------------------------------------------- tiers
USER_LEVEL_HISTORY_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log WHERE user_id IS NOT NULL),
o AS (SELECT user_id, ts, item_session, level,
             lag(level) OVER (PARTITION BY user_id ORDER BY ts, item_session) AS prev,
             row_number() OVER (PARTITION BY user_id ORDER BY ts, item_session) AS rn FROM r),
v AS (SELECT user_id, level, ts FROM o WHERE rn = 1 OR prev IS DISTINCT FROM level)
SELECT user_id, level, make_timestamp(ts * 1000) AS valid_from,
       make_timestamp(lead(ts) OVER (PARTITION BY user_id ORDER BY ts) * 1000) AS valid_to,
       lead(ts) OVER (PARTITION BY user_id ORDER BY ts) IS NULL AS is_current
FROM v
"""


def level_versions(rows: DataFrame) -> DataFrame:
    """Tier validity intervals per listener (a type-2 history) from log rows.

    A version starts at a listener's first row and wherever the tier differs from the
    previous row (order: ts, then item_session); it is valid until the next version.
    """
    starts = change_points(rows.select("user_id", "ts", "item_session", "level"),
                           "user_id", ["ts", "item_session"], "level", "ts")
    return versions_from_starts(starts.select("user_id", "level", "ts"))


def versions_from_starts(starts: DataFrame) -> DataFrame:
    """Close each version at the next start of the same listener.

    The window runs over version starts only, which are few per listener.
    """
    w = Window.partitionBy("user_id").orderBy("ts")
    nxt = F.lead("ts").over(w)
    return starts.select("user_id", "level", millis_to_timestamp("ts").alias("valid_from"),
                         millis_to_timestamp(nxt).alias("valid_to"), nxt.isNull().alias("is_current"))


def user_level_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tier history per listener as validity intervals, merged batch by landed day."""
    from encore.plans.tiers import level_history_by_day
    return level_history_by_day(spark, _log(spark, source_dir))


USERS_LATEST_LEVEL_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, item_session DESC,
                 CASE WHEN level = 'paid' THEN 1 ELSE 0 END DESC, coalesce(first_name, '') DESC,
                 coalesce(last_name, '') DESC, coalesce(gender, '') DESC) AS rn
           FROM listen_log WHERE page = 'NextSong' AND user_id IS NOT NULL)
SELECT user_id, first_name, last_name, gender, level, make_timestamp(ts * 1000) AS last_play FROM p WHERE rn = 1
"""


def latest_profile(plays: DataFrame) -> DataFrame:
    """Per listener, the profile of their latest play (greatest ts, then item_session,
    then 'paid' before 'free', then greater names and gender), as a users row with last_play.

    The latest play wins through one max over a struct, a mergeable aggregate, so
    merging batches in any order, or a batch twice, gives the same table.
    """
    key = F.struct("ts", "item_session", F.when(F.col("level") == "paid", 1).otherwise(0).alias("p"),
                   *[F.coalesce(c, F.lit("")).alias("_" + c) for c in ("first_name", "last_name", "gender")],
                   "first_name", "last_name", "gender", "level")
    best = plays.groupBy("user_id").agg(F.max(key).alias("b"))
    return best.select("user_id", F.col("b.first_name").alias("first_name"),
                       F.col("b.last_name").alias("last_name"), F.col("b.gender").alias("gender"),
                       F.col("b.level").alias("level"), millis_to_timestamp("b.ts").alias("last_play"))


def users_latest_level_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """One users row per listener holding the tier and profile of their latest play."""
    from encore.plans.tiers import upsert_latest_by_day
    return upsert_latest_by_day(spark, listen_log(spark, source_dir))


# --------------------------------------------------------------------------- place, client
PLAYS_BY_STATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
s AS (SELECT p.*, CASE WHEN position(', ' IN location) > 0
                       THEN list_distinct(list_transform(string_split(regexp_extract(location, '.*, (.*)$', 1), '-'), lambda x: trim(x, ' ')))
                       ELSE [NULL] END AS sts FROM p),
e AS (SELECT user_id, unnest(CASE WHEN len(sts) = 0 THEN [NULL] ELSE sts END) AS state FROM s)
SELECT state, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners FROM e GROUP BY state
"""


def plays_by_state(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per state code of the listener location (multi-state places count per state)."""
    plays = distinct_plays(_log(spark, source_dir))
    per_state = plays.select("user_id", F.explode(states("location")).alias("state"))
    return per_state.groupBy("state").agg(F.count(F.lit(1)).alias("n_plays"),
                                          F.countDistinct("user_id").alias("n_listeners"))


PLATFORM_SHARE_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong')
SELECT CASE WHEN position('(' IN user_agent) > 0
            THEN trim(regexp_extract(substr(user_agent, position('(' IN user_agent) + 1), '^([^;)]*)', 1), ' ') END AS platform,
       count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners
FROM p GROUP BY 1
"""


def platform_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plays and listeners per client platform named in the user agent."""
    plays = distinct_plays(_log(spark, source_dir))
    return plays.groupBy(platform("user_agent").alias("platform")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_listeners"))


# --------------------------------------------------------------------------- songs and artists
SONG_FEEDBACK_SQL = """
WITH r AS (SELECT DISTINCT * FROM listen_log),
g AS (SELECT session_id, ts, item_session,
             max(CASE WHEN page = 'NextSong' THEN row(coalesce(song, ''), coalesce(artist, ''), song, artist) END) AS play,
             count(*) FILTER (WHERE page = 'Thumbs Up') AS up, count(*) FILTER (WHERE page = 'Thumbs Down') AS down
      FROM r GROUP BY session_id, ts, item_session),
o AS (SELECT up, down,
             last(play IGNORE NULLS) OVER (PARTITION BY session_id ORDER BY ts, item_session
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS credited
      FROM g)
SELECT credited[3] AS song, credited[4] AS artist, sum(up)::BIGINT AS n_up, sum(down)::BIGINT AS n_down
FROM o WHERE credited IS NOT NULL AND up + down > 0 GROUP BY 1, 2
"""


def song_feedback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Thumbs up and down per song, each credited to the latest earlier play of its session.

    Rows are ordered by (ts, item_session) within a session; a play at the same
    position as the rating is not earlier, and of several plays at one position the
    greatest (song, artist) counts, a null compared as empty text. The window runs per session_id over positions; a
    session is one visit of one listener, so its rows are few.
    """
    rows = distinct_log(_log(spark, source_dir))
    positions = rows.groupBy("session_id", "ts", "item_session").agg(
        F.max(F.when(F.col("page") == "NextSong", F.struct(
            F.coalesce("song", F.lit("")).alias("k1"), F.coalesce("artist", F.lit("")).alias("k2"),
            "song", "artist"))).alias("play"),
        F.count_if(F.col("page") == "Thumbs Up").alias("up"),
        F.count_if(F.col("page") == "Thumbs Down").alias("down"))
    w = (Window.partitionBy("session_id").orderBy("ts", "item_session")
         .rowsBetween(Window.unboundedPreceding, -1))
    rated = (positions.withColumn("c", F.last("play", ignorenulls=True).over(w))
             .where(F.col("c").isNotNull() & ((F.col("up") + F.col("down")) > 0)))
    return rated.groupBy(F.col("c.song").alias("song"), F.col("c.artist").alias("artist")).agg(
        F.sum("up").cast("long").alias("n_up"), F.sum("down").cast("long").alias("n_down"))


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k as ``rank``.

    Spark plans ``row_number() <= k`` with a per-partition group limit before the
    shuffle, so each task forwards at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


WEEKLY_TOP_ARTISTS_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
c AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, artist, count(*) AS n_plays FROM p GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, artist ASC NULLS LAST) AS rank FROM c)
SELECT week_start, CAST(rank AS INTEGER) AS rank, artist, n_plays FROM r WHERE rank <= 10
"""


def weekly_top_artists(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played artists of each Monday-started week."""
    plays = distinct_plays(_log(spark, source_dir))
    counts = plays.groupBy(week_start(event_date("ts")).alias("week_start"), "artist").agg(
        F.count(F.lit(1)).alias("n_plays"))
    top = top_k_per_group(counts, ["week_start"], [F.desc("n_plays"), F.asc_nulls_last("artist")], 10)
    return top.select("week_start", F.col("rank").cast("int"), "artist", "n_plays")


WEEKLY_DISCOVERY_SHARE_SQL = f"""
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong' AND user_id IS NOT NULL),
f AS (SELECT user_id, song, artist, min(ts) AS ts FROM p GROUP BY ALL),
w AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, count(*) AS n_plays,
             count(DISTINCT user_id) AS n_listeners FROM p GROUP BY 1),
d AS (SELECT CAST(date_trunc('week', {_DAY}) AS DATE) AS week_start, count(*) AS n_discoveries FROM f GROUP BY 1)
SELECT w.week_start, w.n_plays, w.n_listeners, coalesce(d.n_discoveries, 0) AS n_discoveries,
       CAST(coalesce(d.n_discoveries, 0) AS DOUBLE) / w.n_plays AS discovery_share
FROM w LEFT JOIN d USING (week_start)
"""


def weekly_discovery_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per Monday-started week: plays, listeners, and discoveries, the plays that are a
    listener's first play of a (song, artist) pair, with their share of the week's plays.

    Plays are distinct log rows with a listener. A listener's first play of a pair is
    a minimum per (user, song, artist), which Spark combines map-side, so a song or a
    listener with a large share of the log never gathers in one task.
    """
    plays = distinct_plays(_log(spark, source_dir)).where(F.col("user_id").isNotNull())
    weekly = plays.groupBy(week_start(event_date("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_listeners"))
    firsts = plays.groupBy("user_id", "song", "artist").agg(F.min("ts").alias("ts"))
    found = firsts.groupBy(week_start(event_date("ts")).alias("week_start")).agg(
        F.count(F.lit(1)).alias("n_discoveries"))
    n_disc = F.coalesce("n_discoveries", F.lit(0)).cast("long")
    return (weekly.join(found, "week_start", "left")
            .select("week_start", "n_plays", "n_listeners", n_disc.alias("n_discoveries"),
                    (n_disc.cast("double") / F.col("n_plays")).alias("discovery_share")))


TOP_SONGS_BY_LEVEL_SQL = """
WITH p AS (SELECT DISTINCT * FROM listen_log WHERE page = 'NextSong'),
c AS (SELECT level, song, artist, count(*) AS n_plays, count(DISTINCT user_id) AS n_listeners FROM p GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY level ORDER BY n_plays DESC, song ASC NULLS LAST, artist ASC NULLS LAST) AS rank FROM c)
SELECT level, CAST(rank AS INTEGER) AS rank, song, artist, n_plays, n_listeners FROM r WHERE rank <= 10
"""


def top_songs_by_level(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten most played (song, artist) pairs of each tier, with their listeners."""
    plays = distinct_plays(_log(spark, source_dir))
    counts = plays.groupBy("level", "song", "artist").agg(
        F.count(F.lit(1)).alias("n_plays"), F.countDistinct("user_id").alias("n_listeners"))
    top = top_k_per_group(counts, ["level"], [F.desc("n_plays"), F.asc_nulls_last("song"),
                                              F.asc_nulls_last("artist")], 10)
    return top.select("level", F.col("rank").cast("int"), "song", "artist", "n_plays", "n_listeners")
