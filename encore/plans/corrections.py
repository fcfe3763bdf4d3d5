"""Corrections of a filled warehouse: erase listeners, repair repeat loads, backfill plays.

Each writes the corrected rows as new parts and switches the tables to them, so a stop on the
way leaves every table readable, and repeating a finished correction changes nothing. Only
parts that hold a row to change are written again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.operators.guards import compared, lacking
from encore.operators.star import (SONGPLAY_COLUMNS, build_artists, build_songplays, build_songs, build_time, build_users,
                                   unmatched_plays)
from encore.plans.loads import RELOAD_AS_WRITTEN_SQL, STAR_COUNTS_SQL, twice_loaded
from encore.plans.staging import complete_songs
from encore.plans.star import SONGPLAYS_SQL, USERS_DIMENSION_SQL
from encore.plans.warehouse import Warehouse
from encore.schemas import STAR_ORDER, TABLE_SPECS
from encore.session import ensure_checkpoint_dir
from encore.sources.json_lines import parse_song_files
from encore.sources.tables import song_catalogue, song_files, staged_log


def remove_rows(warehouse: Warehouse, gone: dict[str, tuple[DataFrame, str]]) -> None:
    """Remove, from several tables at once, all rows whose key is among the given ones.

    ``gone`` maps a table to (table of keys, key column). Rows with a null key stay. The keys
    may come from the tables themselves: nothing changes before all new parts are written.
    """
    added, removed = [], []
    for name, (keys, key) in gone.items():
        keys = keys.select(key).where(F.col(key).isNotNull()).distinct()
        rows = warehouse.rows(name, warehouse.parts(name))
        # One row per part, so the list is as short as the log of loads.
        touched = [r["part"] for r in rows.join(keys, key, "left_semi").select("part").distinct().collect()]
        if touched:
            added.append((name, warehouse.write(name, warehouse.rows(name, touched).join(keys, key, "left_anti"), keep_ids=True)))
            removed += [(name, part) for part in touched]
    warehouse.commit(added, removed, note="removal")


def cancelled_listeners(events: DataFrame) -> DataFrame:
    """user_id of every listener who confirmed a cancellation."""
    return events.where(F.col("page") == "Cancellation Confirmation").select("user_id").where("user_id IS NOT NULL").distinct()


def erase_listeners(warehouse: Warehouse, listeners: DataFrame) -> None:
    """Erase listeners from events, plays, missed plays and users, and times that nobody else played at.

    All tables change in one step. Files this process wrote are deleted with it; after a load by
    another process, ``Warehouse.leftovers`` lists the replaced folders that still hold erased
    rows, to be deleted by whoever keeps the storage.
    """
    ensure_checkpoint_dir(warehouse.spark)
    listeners = listeners.checkpoint()
    staying = warehouse.table("songplays").join(listeners, "user_id", "left_anti").select("start_time").distinct()
    idle = warehouse.table("time").select("start_time").join(staying, "start_time", "left_anti")
    remove_rows(warehouse, {name: (listeners, "user_id") for name in ("staging_events", "songplays", "missed_plays", "users")}
                | {"time": (idle, "start_time")})


def _compared(before: DataFrame, after: DataFrame, removed: str, left: str) -> DataFrame:
    return (before.withColumnRenamed("n_rows", "_before").join(after, "table_name")
            .select("table_name", (F.col("_before") - F.col("n_rows")).alias(removed), F.col("n_rows").alias(left)))


def erase_cancelled_listeners(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill a warehouse, then erase everyone who cancelled; rows erased and left per table."""
    wh = Warehouse(spark).reset()
    wh.run(staged_log(spark, source_dir), song_catalogue(spark, source_dir))
    ensure_checkpoint_dir(spark)
    before = wh.counts().checkpoint()  # the old files are gone afterwards
    erase_listeners(wh, cancelled_listeners(wh.table("staging_events")))
    return _compared(before, wh.counts(), "n_erased", "n_left")


# --------------------------------------------------------------------------- repair
def repair_table(warehouse: Warehouse, name: str) -> int:
    """Make a star table hold each row that the star rules give over all of staging exactly once.

    Stored rows that are right stay with their ids, the first copy of repeated ones. Missing
    rows are added; further copies and rows that the rules do not give are removed. Returns
    the number of rows added.
    """
    events, songs = warehouse.table("staging_events"), warehouse.table("staging_songs")
    if name == "songplays":
        expected = build_songplays(events, songs)
    elif name == "users":
        expected = build_users(events)
    elif name == "songs":
        expected = build_songs(songs)
    elif name == "artists":
        expected = build_artists(songs)
    else:
        expected = build_time(warehouse.table("songplays"))
    expected = expected.checkpoint()
    spec = TABLE_SPECS[name]
    values = [c for c in spec.columns if c != spec.id_column]
    stored = warehouse.rows(name, warehouse.parts(name))
    first_copy = Window.partitionBy(*values).orderBy("part", *([spec.id_column] if spec.id_column else []))
    copies = stored.withColumn("_copy", F.row_number().over(first_copy))
    surplus = copies.where("_copy > 1").select("part").unionByName(lacking(stored, expected, values).select("part"))
    touched = [r["part"] for r in surplus.distinct().collect()]
    added = [(name, warehouse.write(name, lacking(expected, stored, values)))]
    n_added = warehouse.rows(name, [added[0][1]]).count()
    if touched:
        right = compared(copies.where((F.col("_copy") == 1) & F.col("part").isin(touched)), expected, values, "left_semi")
        added.append((name, warehouse.write(name, right, keep_ids=True)))
    if touched or n_added:
        warehouse.commit(added, [(name, part) for part in touched], note="repair")
    return n_added


def repair(warehouse: Warehouse) -> DataFrame:
    """Repair the star tables in load order, each on its own; rows before, added, removed and after."""
    ensure_checkpoint_dir(warehouse.spark)
    found = []
    for name in STAR_ORDER:
        before = warehouse.table(name).count()
        added = repair_table(warehouse, name)
        after = warehouse.table(name).count()
        found.append((name, before, added, before + added - after, after))
    return warehouse.spark.createDataFrame(
        found, "table_name STRING, n_before BIGINT, n_added BIGINT, n_removed BIGINT, n_after BIGINT")


def repair_reloaded_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load twice with the guards that block known listeners and repeat times, then repair the result."""
    return repair(twice_loaded(spark, source_dir, "as_written"))


# --------------------------------------------------------------------------- backfill
def backfill(warehouse: Warehouse, delivered: DataFrame) -> int:
    """Add the missed plays that newly delivered songs match, and the songs, artists and times they refer to.

    ``delivered`` has the columns of staged songs, all required ones filled. Only plays kept in
    ``missed_plays`` are looked at. All tables change in one step; returns the part of the new plays.
    """
    keys = delivered.select("title", "artist_name", "song_id", "artist_id").distinct()
    plays = warehouse.table("missed_plays")
    found = plays.join(keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]))
    new = lacking(found.select(*SONGPLAY_COLUMNS).distinct(), warehouse.table("songplays"), SONGPLAY_COLUMNS)
    part = warehouse.write("songplays", new)
    added = warehouse.rows("songplays", [part])
    songs = delivered.join(added.select("song_id").distinct(), "song_id", "left_semi")
    artists = delivered.join(added.select("artist_id").distinct(), "artist_id", "left_semi")
    others = {"songs": build_songs(songs, warehouse.table("songs")), "artists": build_artists(artists, warehouse.table("artists")),
              "time": build_time(added, warehouse.table("time"))}
    warehouse.commit([("songplays", part), *((name, warehouse.write(name, rows)) for name, rows in others.items())], note="backfill")
    return part


def backfill_plays_for_new_songs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the fact and its missed plays, then add those that delivered song files explain; returns them."""
    ensure_checkpoint_dir(spark)
    catalogue, events = song_catalogue(spark, source_dir), staged_log(spark, source_dir)
    wh = Warehouse(spark).reset()
    wh.append("missed_plays", unmatched_plays(events, catalogue))
    wh.append("songplays", build_songplays(events, catalogue))
    for name, rows in (("songs", build_songs(catalogue)), ("artists", build_artists(catalogue)), ("time", build_time(wh.table("songplays")))):
        wh.append(name, rows)
    delivered = complete_songs(parse_song_files(song_files(spark, source_dir))).checkpoint()
    return wh.rows("songplays", [backfill(wh, delivered)]).drop("part")


# Expected result in SQL: rows erased and left per table after everyone who cancelled is erased.
ERASE_CANCELLED_LISTENERS_SQL = f"""
WITH gone AS (SELECT DISTINCT user_id FROM listen_log WHERE page = 'Cancellation Confirmation' AND user_id IS NOT NULL),
sp AS ({SONGPLAYS_SQL}), u AS ({USERS_DIMENSION_SQL}),
t AS (SELECT start_time, bool_and(user_id IN (FROM gone)) AS only_gone FROM sp GROUP BY start_time),
counts AS (
  SELECT 'staging_events' AS table_name, count(*) AS n, count(*) FILTER (user_id IN (FROM gone)) AS n_erased FROM listen_log
  UNION ALL SELECT 'songplays', count(*), count(*) FILTER (user_id IN (FROM gone)) FROM sp
  UNION ALL SELECT 'users', count(*), count(*) FILTER (user_id IN (FROM gone)) FROM u
  UNION ALL SELECT 'time', count(*), count(*) FILTER (only_gone) FROM t
  UNION ALL SELECT 'staging_songs', count(*), 0 FROM song_catalogue
  UNION ALL SELECT table_name, n_rows, 0 FROM ({STAR_COUNTS_SQL}) WHERE table_name IN ('songs', 'artists'))
SELECT table_name, n_erased, n - n_erased AS n_left FROM counts
"""

# Expected result in SQL: only the calendar holds repeated rows after the second load.
REPAIR_RELOADED_WAREHOUSE_SQL = f"""
WITH loaded AS ({RELOAD_AS_WRITTEN_SQL}), right_rows AS ({STAR_COUNTS_SQL}),
first_times AS (
  SELECT count(DISTINCT make_timestamp((e.ts - (e.ts % 1000 + 1000) % 1000) * 1000)) AS n
  FROM listen_log e JOIN song_catalogue c ON e.song = c.title AND e.artist = c.artist_name
  WHERE e.page = 'NextSong' AND e.landed_at < TIMESTAMP '2024-10-16 00:00:00'),
compared AS (
  SELECT table_name, l.n_rows AS n_before, r.n_rows AS n_after,
         CASE WHEN table_name = 'time' THEN (SELECT n FROM first_times) ELSE 0 END AS n_removed
  FROM loaded l JOIN right_rows r USING (table_name))
SELECT table_name, n_before, n_after - n_before + n_removed AS n_added, n_removed, n_after FROM compared
"""

# Expected result in SQL, without the generated id: plays without a catalogue song that a delivered song explains.
BACKFILL_PLAYS_FOR_NEW_SONGS_SQL = """
WITH lines AS (SELECT unnest(string_split(body, chr(10))) AS line FROM song_files),
songs AS (
  SELECT line->>'song_id' AS song_id, line->>'title' AS title, line->>'artist_id' AS artist_id, line->>'artist_name' AS artist_name
  FROM lines WHERE json_valid(line) AND TRY_CAST(line->>'year' AS INTEGER) IS NOT NULL AND TRY_CAST(line->>'duration' AS DOUBLE) IS NOT NULL),
missed AS (
  SELECT * FROM listen_log e WHERE page = 'NextSong'
  AND NOT EXISTS (SELECT 1 FROM song_catalogue c WHERE e.song = c.title AND e.artist = c.artist_name))
SELECT DISTINCT make_timestamp((e.ts - (e.ts % 1000 + 1000) % 1000) * 1000) AS start_time,
       e.user_id, e.level, s.song_id, s.artist_id, e.session_id, e.location, e.user_agent
FROM missed e JOIN songs s ON e.song = s.title AND e.artist = s.artist_name
WHERE s.song_id IS NOT NULL AND s.artist_id IS NOT NULL
"""
