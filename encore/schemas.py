"""Table layouts of the warehouse: staging, star schema and side tables."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Columns of the staged activity log, in load order (the path map binds by position).
STAGING_EVENT_FIELDS = [
    ("artist", T.StringType()),
    ("auth", T.StringType()),
    ("first_name", T.StringType()),
    ("gender", T.StringType()),
    ("item_session", T.IntegerType()),
    ("last_name", T.StringType()),
    ("length", T.DoubleType()),
    ("level", T.StringType()),
    ("location", T.StringType()),
    ("method", T.StringType()),
    ("page", T.StringType()),
    ("registration", T.StringType()),
    ("session_id", T.IntegerType()),
    ("song", T.StringType()),
    ("status", T.IntegerType()),
    ("ts", T.LongType()),
    ("user_agent", T.StringType()),
    ("user_id", T.IntegerType()),
]
STAGING_EVENT_COLUMNS = [n for n, _ in STAGING_EVENT_FIELDS]

# Columns of the staged song catalogue; JSON keys equal these names.
STAGING_SONG_FIELDS = [
    ("num_songs", T.IntegerType()),
    ("artist_id", T.StringType()),
    ("artist_latitude", T.DoubleType()),
    ("artist_longitude", T.DoubleType()),
    ("artist_location", T.StringType()),
    ("artist_name", T.StringType()),
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("duration", T.DoubleType()),
    ("year", T.IntegerType()),
]
STAGING_SONG_COLUMNS = [n for n, _ in STAGING_SONG_FIELDS]

# The activity log as landed: the staged columns plus file provenance.
LOG_COLUMNS = STAGING_EVENT_COLUMNS + ["src_file", "landed_at"]


def struct(fields, required=()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


STAGING_EVENTS = struct([("event_id", T.LongType())] + STAGING_EVENT_FIELDS, required={"event_id"})
STAGING_SONGS = struct(STAGING_SONG_FIELDS)

SONGPLAYS = struct([
    ("songplay_id", T.LongType()),
    ("start_time", T.TimestampNTZType()),
    ("user_id", T.IntegerType()),
    ("level", T.StringType()),
    ("song_id", T.StringType()),
    ("artist_id", T.StringType()),
    ("session_id", T.IntegerType()),
    ("location", T.StringType()),
    ("user_agent", T.StringType()),
], required={"songplay_id", "start_time", "user_id", "level", "song_id", "artist_id", "session_id"})

USERS = struct([
    ("user_id", T.IntegerType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("gender", T.StringType()),
    ("level", T.StringType()),
], required={"user_id", "first_name", "last_name", "gender", "level"})

SONGS = struct([
    ("song_id", T.StringType()),
    ("title", T.StringType()),
    ("artist_id", T.StringType()),
    ("year", T.IntegerType()),
    ("duration", T.DoubleType()),
], required={"song_id", "title", "artist_id", "year", "duration"})

# The column "lattitude" keeps the warehouse's published spelling.
ARTISTS = struct([
    ("artist_id", T.StringType()),
    ("name", T.StringType()),
    ("location", T.StringType()),
    ("lattitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
], required={"artist_id"})

TIME = struct([
    ("start_time", T.TimestampNTZType()),
    ("hour", T.IntegerType()),
    ("day", T.IntegerType()),
    ("week", T.IntegerType()),
    ("month", T.IntegerType()),
    ("year", T.IntegerType()),
    ("weekday", T.IntegerType()),
], required={"start_time", "hour", "day", "week", "month", "year", "weekday"})


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: schema, generated id, required columns and file layout.

    ``bucket_by`` clusters rows by key into a fixed number of files so joins on that
    key between tables with equal bucket counts need no shuffle; ``sort_by`` orders
    rows inside each file so Parquet min/max statistics skip blocks on range filters.
    """

    name: str
    schema: T.StructType
    id_column: str | None = None
    bucket_by: str | None = None
    sort_by: str | None = None
    required: tuple = field(default=())

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


def _required(schema: T.StructType) -> tuple:
    return tuple(f.name for f in schema.fields if not f.nullable)


STAR_SPECS = {
    # Log rows keep the order in which they land. That is nearly the order of ts, so statistics can skip
    # blocks as it is, and a load holds no input split in memory to sort it.
    "staging_events": TableSpec("staging_events", STAGING_EVENTS, id_column="event_id",
                                required=_required(STAGING_EVENTS)),
    "staging_songs": TableSpec("staging_songs", STAGING_SONGS),
    "songplays": TableSpec("songplays", SONGPLAYS, id_column="songplay_id", bucket_by="song_id",
                           sort_by="start_time", required=_required(SONGPLAYS)),
    "users": TableSpec("users", USERS, sort_by="user_id", required=_required(USERS)),
    "songs": TableSpec("songs", SONGS, bucket_by="song_id", sort_by="year", required=_required(SONGS)),
    "artists": TableSpec("artists", ARTISTS, sort_by="artist_id", required=_required(ARTISTS)),
    "time": TableSpec("time", TIME, sort_by="start_time", required=_required(TIME)),
}

# What loads keep beside the seven tables: lines set aside, files read, plays that found no song
# in the catalogue, plays per song that a load added, and the reports after each load.
SIDE_SPECS = {
    "rejected_lines": TableSpec("rejected_lines", struct([
        ("feed", T.StringType()), ("src_file", T.StringType()), ("line_no", T.IntegerType()),
        ("reason", T.StringType()), ("line", T.StringType())])),
    "loaded_files": TableSpec("loaded_files", struct([
        ("feed", T.StringType()), ("src_file", T.StringType()), ("landed_at", T.TimestampNTZType()),
        ("n_staged", T.LongType()), ("n_rejected", T.LongType())])),
    "missed_plays": TableSpec("missed_plays", struct([
        ("song", T.StringType()), ("artist", T.StringType()), ("start_time", T.TimestampNTZType()),
        ("user_id", T.IntegerType()), ("level", T.StringType()), ("session_id", T.IntegerType()),
        ("location", T.StringType()), ("user_agent", T.StringType())]), sort_by="song"),
    "song_play_counts": TableSpec("song_play_counts", struct([
        ("song_id", T.StringType()), ("artist_id", T.StringType()), ("plays", T.LongType())])),
    "load_reports": TableSpec("load_reports", struct([
        ("load_month", T.DateType()), ("report", T.StringType()), ("gender", T.StringType()), ("level", T.StringType()),
        ("song_id", T.StringType()), ("title", T.StringType()), ("artist", T.StringType()), ("n", T.LongType())])),
}
TABLE_SPECS = STAR_SPECS | SIDE_SPECS

# Load order of the warehouse: staging first, then the fact, then the dimensions.
TABLE_ORDER = ["staging_events", "staging_songs", "songplays", "users", "songs", "artists", "time"]
STAR_ORDER = ["songplays", "users", "songs", "artists", "time"]
