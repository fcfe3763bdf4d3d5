"""Repeat and incremental loads of the warehouse, and the monthly fact export.

Two load modes differ only on a filled warehouse:

* ``incremental``: a fact row is appended unless a stored row has the same user,
  start time and session; time rows only for new start times. Reloading the same
  data changes nothing.
* ``as_written``: guards that look at the listener only: once a listener has any fact row, their
  later plays are dropped, and every load appends all stored start times to time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.plans.staging import StagingRun
from encore.plans.star import audience, top_counted_songs
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENT_COLUMNS, STAR_ORDER
from encore.session import ensure_checkpoint_dir, new_run_dir
from encore.sources.json_lines import read_path_map
from encore.sources.tables import listen_log, log_jsonpaths, log_lines, song_catalogue, song_files

BATCH_CUTOFF = "2024-10-16 00:00:00"


def split_batches(log: DataFrame, cutoff: str = BATCH_CUTOFF) -> tuple[DataFrame, DataFrame]:
    """Rows landed before ``cutoff`` and the rest."""
    first = F.col("landed_at") < F.lit(cutoff).cast("timestamp_ntz")
    return log.where(first), log.where(~first)


def twice_loaded(spark: SparkSession, source_dir: str, mode: str) -> Warehouse:
    """A warehouse with batch 1 loaded into it, then batch 2 on top."""
    log = listen_log(spark, source_dir, STAGING_EVENT_COLUMNS + ["landed_at"])
    songs = song_catalogue(spark, source_dir)
    batch1, batch2 = split_batches(log)
    wh = Warehouse(spark).reset()
    wh.run(batch1.select(*STAGING_EVENT_COLUMNS), songs, mode)
    wh.run(batch2.select(*STAGING_EVENT_COLUMNS), songs, mode)
    return wh


def reload_as_written(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two loads with the listener-only guards: blocked users and repeated time rows."""
    return twice_loaded(spark, source_dir, "as_written").counts()


def reload_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Two loads adding only new plays, users, songs, artists and times."""
    return twice_loaded(spark, source_dir, "incremental").counts()


def resume_after_stop(spark: SparkSession, source_dir: str) -> DataFrame:
    """Finish a load that stopped after committing songplays; counts equal an uninterrupted load."""
    wh = Warehouse(spark).reset()
    wh.stage(listen_log(spark, source_dir, STAGING_EVENT_COLUMNS), song_catalogue(spark, source_dir))
    wh.transform(tables=["songplays"])  # the load stops here
    wh.resume()
    return wh.counts().where(F.col("table_name").isin(STAR_ORDER))


# --------------------------------------------------------------------------- files, each once
class LedgeredLogLoader:
    """Stage log files once each, with a ledger of loaded files in the warehouse.

    Every run takes files that the ledger lacks (in landed_at order, optionally at most
    ``max_files``) and stages all their lines together. Staged rows, rejected lines and
    ledger entries take effect at once, so a run stopped anywhere has loaded its files
    completely or not at all, and the next run redoes them.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        ensure_checkpoint_dir(spark)
        self.staging = StagingRun(Warehouse(spark, root).open())

    def ledger(self) -> DataFrame:
        return self.staging.warehouse.table("loaded_files").drop("feed")

    def staged(self) -> DataFrame:
        return self.staging.warehouse.table("staging_events")

    def quarantined(self) -> DataFrame:
        return self.staging.quarantine("log_lines")

    def run(self, lines: DataFrame, paths, max_files: int | None = None) -> int:
        """Stage the next files; returns how many files were loaded (0 when up to date)."""
        files = self.staging.unloaded(lines.groupBy("src_file").agg(F.min("landed_at").alias("landed_at")), "log_lines")
        if max_files is not None:
            files = files.orderBy("landed_at", "src_file").limit(max_files)
        files = files.checkpoint()
        n_files = files.count()
        if n_files:
            self.staging.stage_events(lines.join(files.select("src_file"), "src_file", "left_semi"), paths)
        return n_files


def incremental_load_new_files(spark: SparkSession, source_dir: str, steps: int = 3) -> DataFrame:
    """Stage the raw log in several runs of new files, plus a rerun that must find none.

    Returns the ledger: one row per file with its landed_at and staged and rejected lines.
    """
    lines = log_lines(spark, source_dir)
    paths = read_path_map(log_jsonpaths(spark, source_dir))
    loader = LedgeredLogLoader(spark)
    n_files = lines.select("src_file").distinct().count()
    per_run = max(1, -(-n_files // steps))
    while loader.run(lines, paths, per_run):
        pass
    return loader.ledger()


def load_landed_files(spark: SparkSession, root: str, lines: DataFrame, paths, files: DataFrame,
                      catalogue: DataFrame | None = None) -> Warehouse:
    """Load what has landed into the warehouse stored at ``root`` and bring its star tables up to date.

    Everything about earlier runs is read from the stored files. Log lines and song files that
    the ledger has are skipped; ``catalogue`` is staged by the first run only. A run that
    stopped anywhere is finished by the next one, and repeating a finished run changes nothing.
    """
    ensure_checkpoint_dir(spark)
    run = StagingRun(Warehouse(spark, root).open())
    if catalogue is not None and not run.warehouse.added("catalogue", "staging_songs"):
        run.warehouse.append("staging_songs", catalogue, "catalogue")
    lines, files = run.unloaded(lines, "log_lines"), run.unloaded(files, "song_files")
    if not lines.isEmpty():
        run.stage_events(lines, paths)
    if not files.isEmpty():
        run.stage_songs(files)
    run.warehouse.resume()
    return run.warehouse


def months_landed(*tables: DataFrame) -> list[dt.date]:
    """First days of the months in which any row landed: a list as short as the time span."""
    month = F.trunc(F.to_date("landed_at"), "month").alias("month")
    return sorted({r["month"] for table in tables for r in table.select(month).distinct().collect()})


def landed_in(table: DataFrame, month: dt.date) -> DataFrame:
    start = F.lit(month).cast("timestamp_ntz")
    return table.where((F.col("landed_at") >= start) & (F.col("landed_at") < start + F.expr("INTERVAL 1 MONTH")))


def monthly_loads_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load each month's newly landed raw files into one stored warehouse; its row counts after every run."""
    lines, files = log_lines(spark, source_dir), song_files(spark, source_dir)
    paths, root = read_path_map(log_jsonpaths(spark, source_dir)), new_run_dir(spark, "monthly")
    counts = []
    for month in months_landed(lines, files):
        wh = load_landed_files(spark, root, landed_in(lines, month), paths, landed_in(files, month), song_catalogue(spark, source_dir))
        counts += [(month, r["table_name"], r["n_rows"]) for r in wh.counts().collect()]
    return spark.createDataFrame(counts, "load_month DATE, table_name STRING, n_rows BIGINT")


# --------------------------------------------------------------------------- reports kept current
def load_with_reports(warehouse: Warehouse, month: dt.date, events: DataFrame, songs: DataFrame | None) -> None:
    """Load one month and store both reports as they stand after it.

    Plays are counted per song for this load's fact rows alone and added to the counts that
    earlier loads stored, whose plays are not read again.
    """
    note = f"load {month}"
    warehouse.run(events, songs, note=note)
    new_plays = warehouse.rows("songplays", warehouse.added(note, "songplays"))
    counted = [("song_play_counts", part) for part in warehouse.added(note, "song_play_counts")]
    counts = new_plays.groupBy("song_id", "artist_id").agg(F.count("song_id").alias("plays"))
    warehouse.commit([("song_play_counts", warehouse.write("song_play_counts", counts))], counted, note)
    top = top_counted_songs(warehouse.table("song_play_counts"), warehouse.table("songs"), warehouse.table("artists"))
    none = F.lit(None).cast("string")
    reports = (audience(warehouse.table("users"))
               .select(F.lit("audience").alias("report"), "gender", "level", none.alias("song_id"), none.alias("title"),
                       none.alias("artist"), F.col("count").alias("n"))
               .unionByName(top.select(F.lit("top_songs").alias("report"), none.alias("gender"), none.alias("level"),
                                       "song_id", "title", "artist", F.col("n_plays").alias("n"))))
    before = [("load_reports", part) for part in warehouse.added(note, "load_reports")]
    warehouse.commit([("load_reports", warehouse.write("load_reports", reports.withColumn("load_month", F.lit(month))))], before, note)


def take_back_load(warehouse: Warehouse, month: dt.date) -> None:
    """Undo the latest load: its staged rows, star rows, counts and reports go in one step."""
    warehouse.take_back(f"load {month}")


def reports_after_each_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audience and top songs after each month's load."""
    log, songs = listen_log(spark, source_dir, STAGING_EVENT_COLUMNS + ["landed_at"]), song_catalogue(spark, source_dir)
    wh = Warehouse(spark).reset()
    for month in months_landed(log):
        load_with_reports(wh, month, landed_in(log, month).select(*STAGING_EVENT_COLUMNS), songs)
        songs = None  # staged once, with the first load
    return wh.table("load_reports")


# --------------------------------------------------------------------------- export
def export_by_month(songplays: DataFrame, path: str) -> None:
    """Write the fact as Parquet folders year=/month=, replacing only the months written."""
    out = songplays.withColumn("year", F.year("start_time")).withColumn("month", F.month("start_time"))
    # Ranges of time, not months: a busy month is written by many tasks, a task by few months.
    (out.repartitionByRange("start_time").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("year", "month").parquet(path))


def songplays_export_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact, export it by year and month, and count rows per folder written."""
    from encore.plans.star import songplays as songplay_rows
    wh = Warehouse(spark).reset()
    wh.append("songplays", songplay_rows(spark, source_dir))
    path = new_run_dir(spark, "songplays-by-month")
    export_by_month(wh.table("songplays"), path)
    back = spark.read.parquet(path)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")) \
        .agg(F.count(F.lit(1)).alias("n_rows"))


# Expected-result SQL building blocks: staged candidates of each batch.
_CANDIDATES = """
SELECT DISTINCT make_timestamp((e.ts - (e.ts % 1000 + 1000) % 1000) * 1000) AS start_time,
       e.user_id, e.level, c.song_id, c.artist_id, e.session_id, e.location, e.user_agent
FROM {log} e JOIN song_catalogue c ON e.song = c.title AND e.artist = c.artist_name
WHERE e.page = 'NextSong'
"""
_BATCHES = f"""
b1 AS (SELECT * FROM listen_log WHERE landed_at < TIMESTAMP '{BATCH_CUTOFF}'),
sp1 AS ({_CANDIDATES.format(log="b1")}),
cand2 AS ({_CANDIDATES.format(log="listen_log")}),
u1 AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM b1 WHERE page = 'NextSong'),
uall AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_log WHERE page = 'NextSong'),
n_songs AS (SELECT count(*) AS n FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue)),
n_artists AS (SELECT count(*) AS n FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalogue))
"""

# Expected result in SQL: table counts after two loads with the listener-only guards.
RELOAD_AS_WRITTEN_SQL = f"""
WITH {_BATCHES},
sp2 AS (SELECT * FROM cand2 WHERE user_id NOT IN (SELECT user_id FROM sp1)),
sp AS (SELECT * FROM sp1 UNION ALL SELECT * FROM sp2),
t1 AS (SELECT DISTINCT start_time FROM sp1),
t2 AS (SELECT DISTINCT start_time FROM sp)
SELECT * FROM (VALUES
  ('staging_events', (SELECT count(*) FROM listen_log)),
  ('staging_songs', (SELECT 2 * count(*) FROM song_catalogue)),
  ('songplays', (SELECT count(*) FROM sp)),
  ('users', (SELECT count(*) FROM u1) + (SELECT count(*) FROM uall WHERE user_id NOT IN (SELECT user_id FROM u1))),
  ('songs', (SELECT n FROM n_songs)),
  ('artists', (SELECT n FROM n_artists)),
  ('time', (SELECT count(*) FROM t1) + (SELECT count(*) FROM t2))) v(table_name, n_rows)
"""

# Expected result in SQL: table counts after two incremental loads.
RELOAD_INCREMENTAL_SQL = f"""
WITH {_BATCHES},
sp2 AS (SELECT * FROM cand2 c WHERE NOT EXISTS (SELECT 1 FROM sp1 s WHERE s.user_id = c.user_id
          AND s.start_time = c.start_time AND s.session_id = c.session_id)),
sp AS (SELECT * FROM sp1 UNION ALL SELECT * FROM sp2)
SELECT * FROM (VALUES
  ('staging_events', (SELECT count(*) FROM listen_log)),
  ('staging_songs', (SELECT 2 * count(*) FROM song_catalogue)),
  ('songplays', (SELECT count(*) FROM sp)),
  ('users', (SELECT count(*) FROM u1) + (SELECT count(*) FROM uall WHERE user_id NOT IN (SELECT user_id FROM u1))),
  ('songs', (SELECT n FROM n_songs)),
  ('artists', (SELECT n FROM n_artists)),
  ('time', (SELECT count(DISTINCT start_time) FROM sp))) v(table_name, n_rows)
"""

# Expected result in SQL: star-table counts of one load into an empty warehouse.
STAR_COUNTS_SQL = f"""
WITH sp AS ({_CANDIDATES.format(log="listen_log")})
SELECT * FROM (VALUES
  ('songplays', (SELECT count(*) FROM sp)),
  ('users', (SELECT count(*) FROM (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM listen_log WHERE page = 'NextSong'))),
  ('songs', (SELECT count(*) FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue))),
  ('artists', (SELECT count(*) FROM (SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude FROM song_catalogue))),
  ('time', (SELECT count(DISTINCT start_time) FROM sp))) v(table_name, n_rows)
"""

# Expected result in SQL: rows per year and month folder of the fact export.
SONGPLAYS_EXPORT_BY_MONTH_SQL = f"""
WITH sp AS ({_CANDIDATES.format(log="listen_log")})
SELECT CAST(year(start_time) AS INTEGER) AS year, CAST(month(start_time) AS INTEGER) AS month, count(*) AS n_rows
FROM sp GROUP BY 1, 2
"""

# Expected result in SQL: both reports after each month's load. A play or listener is added by the
# first load that brings it, so later variants of the same play or listener are not.
REPORTS_AFTER_EACH_LOAD_SQL = """
WITH log AS (SELECT *, CAST(date_trunc('month', landed_at) AS DATE) AS m FROM listen_log),
months AS (SELECT DISTINCT m AS load_month FROM log),
u AS (SELECT DISTINCT user_id, first_name, last_name, gender, level, m FROM log WHERE page = 'NextSong'),
users AS (SELECT * FROM u WHERE m = (SELECT min(m) FROM u f WHERE f.user_id = u.user_id)),
cand AS (
  SELECT DISTINCT make_timestamp((e.ts - (e.ts % 1000 + 1000) % 1000) * 1000) AS start_time,
         e.user_id, e.level, c.song_id, c.artist_id, e.session_id, e.location, e.user_agent, e.m
  FROM log e JOIN song_catalogue c ON e.song = c.title AND e.artist = c.artist_name WHERE e.page = 'NextSong'),
sp AS (SELECT * FROM cand QUALIFY m = min(m) OVER (PARTITION BY user_id, start_time, session_id)),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalogue),
artists AS (SELECT DISTINCT artist_id, artist_name AS name, artist_location, artist_latitude, artist_longitude FROM song_catalogue),
top AS (
  SELECT load_month, s.song_id, s.title, a.name AS artist, count(*) AS n
  FROM months JOIN sp ON sp.m <= load_month JOIN songs s ON s.song_id = sp.song_id JOIN artists a ON a.artist_id = sp.artist_id
  GROUP BY load_month, s.song_id, s.title, a.name QUALIFY row_number() OVER (PARTITION BY load_month ORDER BY count(*) DESC, s.song_id, s.title, a.name) <= 5)
SELECT load_month, 'audience' AS report, gender, level, NULL AS song_id, NULL AS title, NULL AS artist, count(user_id) AS n
FROM months JOIN users ON users.m <= load_month GROUP BY ALL
UNION ALL SELECT load_month, 'top_songs', NULL, NULL, song_id, title, artist, n FROM top
"""
