"""Star-schema builders: pure functions from staged rows to the rows to append.

Rules shared by all builders:

* a play is a staged event with page = 'NextSong';
* it matches every catalogue row whose title and artist name equal the play's song
  and artist, exact text (case, spaces and Unicode form count; null matches nothing);
* each table keeps whole-row distinct rows, nulls comparing equal;
* a null in a required column fails the job (see ``require_not_null``).

``existing`` is the stored target table, or None for an empty one. ``mode`` picks the
fact guard: "incremental" skips plays already stored (by user, time and session);
"as_written" uses a guard that blocks every user already present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.timefns import calendar_parts, start_time
from encore.operators.guards import known_users_guard, new_plays_guard, not_in
from encore.operators.integrity import require_not_null
from encore.schemas import ARTISTS, SONGPLAYS, SONGS, TIME, USERS

SONGPLAY_COLUMNS = ["start_time", "user_id", "level", "song_id", "artist_id",
                    "session_id", "location", "user_agent"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]
SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "lattitude", "longitude"]
TIME_COLUMNS = ["start_time", "hour", "day", "week", "month", "year", "weekday"]
#: Fact rows that one task compares with each other, roughly 100 MB.
ROWS_PER_TASK = 400_000


def _required(schema, exclude=()):
    return [f.name for f in schema.fields if not f.nullable and f.name not in exclude]


def play_events(events: DataFrame) -> DataFrame:
    """Staged events that are song plays."""
    return events.where(F.col("page") == "NextSong")


def catalogue_keys(catalogue: DataFrame) -> DataFrame:
    """The distinct (title, artist_name) -> (song_id, artist_id) pairs used to match plays."""
    return catalogue.select("title", "artist_name", "song_id", "artist_id").distinct()


def match_catalogue(plays: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Inner equi-join of plays to catalogue rows on (song, artist) = (title, artist_name).

    Unmatched plays vanish and a pair with several song ids multiplies the play. The
    join key is skewed (one song can hold a large share of all plays). A task keeps only
    its part of the catalogue in memory and lets the plays stream past, so a hot song's
    plays are never sorted or held together.
    """
    keys = catalogue_keys(catalogue).hint("shuffle_hash")
    return plays.join(keys, (plays["song"] == keys["title"]) & (plays["artist"] == keys["artist_name"]),
                      "inner")


def distinct_facts(rows: DataFrame, n_rows: int) -> DataFrame:
    """Distinct rows of plays, compared in as many tasks as about ``n_rows`` rows need.

    Repeats are rare, so rows are dealt out before they are compared: looking for repeats
    in each task first would hold most of its rows in memory for nothing.
    """
    n_tasks = -(-n_rows // ROWS_PER_TASK)
    # Without a number Spark joins partitions by their compressed size, which says little about
    # the memory their rows take. Few rows are left to it, so that every core has some.
    numbered = [n_tasks] if n_tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    return rows.repartition(*numbered, *rows.columns).distinct()


def songplay_candidates(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct fact rows (without id) for every matched play, truncated to the second."""
    plays = play_events(events).select(
        start_time("ts").alias("start_time"), "user_id", "level", "session_id",
        "location", "user_agent", "song", "artist")
    matched = match_catalogue(plays, catalogue)
    return distinct_facts(matched.select(*SONGPLAY_COLUMNS), play_events(events).count())


def unmatched_plays(events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Distinct plays whose song and artist no catalogue row has, with what a fact row needs.

    Plays without a song or artist are left out: no later song can match them.
    """
    plays = play_events(events).select(
        "song", "artist", start_time("ts").alias("start_time"), "user_id", "level", "session_id",
        "location", "user_agent").dropna(subset=["song", "artist"])
    known = catalogue.select(F.col("title").alias("song"), F.col("artist_name").alias("artist")).distinct()
    missed = plays.join(known.hint("shuffle_hash"), ["song", "artist"], "left_anti")
    return distinct_facts(missed, play_events(events).count())


def build_songplays(events: DataFrame, catalogue: DataFrame, existing: DataFrame | None = None,
                    mode: str = "incremental") -> DataFrame:
    """Fact rows to append to ``songplays`` (ids are added by the writer)."""
    rows = songplay_candidates(events, catalogue)
    if existing is not None:
        if mode == "as_written":
            rows = known_users_guard(rows, existing)
        elif mode == "incremental":
            rows = new_plays_guard(rows, existing)
        else:
            raise ValueError(f"unknown load mode: {mode}")
    return require_not_null(rows, _required(SONGPLAYS, exclude={"songplay_id"}), "songplays")


def build_users(events: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Users seen in any play event, matched to the catalogue or not.

    A listener seen on both tiers gets two rows, so user_id is not unique.
    """
    rows = play_events(events).select(*USER_COLUMNS).distinct()
    if existing is not None:
        rows = not_in(rows, existing, "user_id")
    return require_not_null(rows, _required(USERS), "users")


def build_songs(catalogue: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Songs of the whole catalogue, played or not; a song id with two tuples keeps both."""
    rows = catalogue.select(*SONG_COLUMNS).distinct()
    if existing is not None:
        rows = not_in(rows, existing, "song_id")
    return require_not_null(rows, _required(SONGS), "songs")


def build_artists(catalogue: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Artists from the catalogue, one row per distinct attribute variant."""
    rows = catalogue.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("lattitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()
    if existing is not None:
        rows = not_in(rows, existing, "artist_id")
    return require_not_null(rows, _required(ARTISTS), "artists")


def build_time(songplays: DataFrame, existing: DataFrame | None = None,
               mode: str = "incremental") -> DataFrame:
    """Calendar rows for the distinct start times of the stored fact table.

    In "as_written" mode every load appends all stored times again; "incremental"
    appends only times the table lacks.
    """
    times = songplays.select("start_time").where(F.col("start_time").isNotNull()).distinct()
    if existing is not None and mode == "incremental":
        times = times.join(existing.select("start_time").distinct(), "start_time", "left_anti")
    rows = times.select("start_time", *calendar_parts("start_time"))
    return require_not_null(rows, _required(TIME), "time")
