"""Continuous jobs over activity-log files as they land.

Every job reads a landing folder of Parquet files with a fixed schema (no
inference), keeps its progress in a checkpoint folder, and writes each micro-batch
into a folder named by the batch id with overwrite. Spark replays an unfinished
batch under the same id after a restart, so a replay rewrites the same folder and
nothing is added twice. Readers union the batch folders.

Jobs run with ``trigger(availableNow=True)``: each call processes what has landed
and stops, so a scheduler can call them repeatedly; stopping and restarting between
calls resumes from the checkpoint.

``files_per_batch`` sets how many files a micro-batch takes. Each batch has fixed costs, so a
backlog of many files is read sooner with None: a batch then takes files up to ``BATCH_BYTES``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from encore.functions.timefns import event_time, instant_to_ntz, ntz_to_instant
from encore.operators.guards import lacking
from encore.operators.sessions import gap_session_starts
from encore.schemas import LOG_COLUMNS, STAGING_EVENT_FIELDS
from encore.session import ensure_checkpoint_dir, read_if_present

LOG_SCHEMA = T.StructType(
    [T.StructField(n, t) for n, t in STAGING_EVENT_FIELDS]
    + [T.StructField("src_file", T.StringType()), T.StructField("landed_at", T.TimestampNTZType())])
LINES_SCHEMA = T.StructType([
    T.StructField("src_file", T.StringType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("landed_at", T.TimestampNTZType()), T.StructField("line", T.StringType())])
BATCH_BYTES = 512 * 1024 * 1024


def read_landing(spark: SparkSession, landing: str, schema: T.StructType = LOG_SCHEMA,
                 files_per_batch: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option("maxBytesPerTrigger", BATCH_BYTES)
    return reader.parquet(landing)


def _batch_dir(root: str, part: str, batch_id: int) -> str:
    return f"{root}/{part}/batch={batch_id:012d}"


def read_batches(spark: SparkSession, root: str, part: str, schema: str) -> DataFrame:
    """All batch folders of one output, with the batch id as a column."""
    return read_if_present(spark, f"{root}/{part}", schema + ", batch BIGINT")


def _run(stream_writer, checkpoint: str) -> None:
    q = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


# --------------------------------------------------------------------------- dedup
def without_repeats(rows: DataFrame, folder: str) -> DataFrame:
    """``rows`` with one copy of each exactly repeated row, moving only rows that may be repeats.

    Hashes that occur more than once are kept in ``folder``; only rows with such a hash are
    compared in full. ``rows`` is read twice.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(*rows.columns))
    hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("_hash").write.mode("overwrite").parquet(folder)
    repeated = rows.sparkSession.read.schema("_hash BIGINT").parquet(folder)
    once = hashed.join(repeated, "_hash", "left_anti")
    return once.unionByName(hashed.join(repeated, "_hash", "left_semi").distinct()).drop("_hash")


def dedup_events(spark: SparkSession, landing: str, out_root: str, files_per_batch: int | None = 1) -> None:
    """Keep one copy of each exactly repeated log row.

    Exact repeats share their landed_at. So a batch's rows are compared with each other, and
    only those landed no later than a stored row with the rows stored for the same times.
    """
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in LOG_SCHEMA)

    def process(df: DataFrame, batch_id: int) -> None:
        unique = without_repeats(df, _batch_dir(out_root, "repeats", batch_id))
        stored = read_batches(spark, out_root, "rows", columns).where(F.col("batch") < batch_id)
        if not stored.isEmpty():
            last, first = (F.lit(None if t is None else str(t)).cast("timestamp_ntz") for t in (
                stored.agg(F.max("landed_at")).first()[0], df.agg(F.min("landed_at")).first()[0]))
            again = F.coalesce(F.col("landed_at") <= last, F.lit(True))
            near = stored.where(F.col("landed_at").isNull() | (F.col("landed_at") >= first))
            unique = unique.where(~again).unionByName(lacking(unique.where(again), near, LOG_COLUMNS))
        unique.write.mode("overwrite").parquet(_batch_dir(out_root, "rows", batch_id))

    _run(read_landing(spark, landing, files_per_batch=files_per_batch).writeStream.foreachBatch(process), f"{out_root}/_checkpoint")


def deduped_rows(spark: SparkSession, out_root: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(f"{out_root}/rows").select(*LOG_COLUMNS)


# --------------------------------------------------------------------------- hourly plays
def hourly_plays(spark: SparkSession, landing: str, out_root: str, cutoff_hours: int = 48,
                 files_per_batch: int | None = 1) -> None:
    """Plays per event hour, tier and listener, dropping rows landed too long after their event.

    A play counts if landed_at <= event time + ``cutoff_hours``. The aggregation keeps
    state only for hours newer than the watermark (event time minus the cutoff plus
    one hour); as files land in landed_at order, a counted play is never older than
    that. Plays dated after their own file landed would push the watermark past good
    plays, so they are counted per batch beside the stream's state. Updated counts are
    written per batch; rows dropped as too late are counted per batch in a side output.
    """
    rows = read_landing(spark, landing, files_per_batch=files_per_batch).where(F.col("page") == "NextSong")
    rows = rows.withColumn("event_time", F.timestamp_millis("ts"))
    on_time = (ntz_to_instant("landed_at") <= F.col("event_time") + F.expr(f"INTERVAL {cutoff_hours} HOURS"))
    early = F.col("event_time") > ntz_to_instant("landed_at")
    counted = (rows.where(on_time & ~early).withWatermark("event_time", f"{cutoff_hours + 1} hours")
               .groupBy(F.window("event_time", "1 hour"), "level", "user_id")
               .agg(F.count(F.lit(1)).alias("n")))

    def write_counts(df: DataFrame, batch_id: int) -> None:
        (df.select(instant_to_ntz("window.start").alias("window_start"), "level", "user_id", "n")
         .write.mode("overwrite").parquet(_batch_dir(out_root, "counts", batch_id)))

    _run(counted.writeStream.outputMode("update").foreachBatch(write_counts), f"{out_root}/_checkpoint")

    def write_others(df: DataFrame, batch_id: int) -> None:
        hour = instant_to_ntz(F.date_trunc("hour", "event_time")).alias("window_start")
        (df.where(early).groupBy(hour, "level", "user_id").agg(F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(_batch_dir(out_root, "early", batch_id)))
        (df.where(~on_time).agg(F.count(F.lit(1)).alias("n_too_late"))
         .write.mode("overwrite").parquet(_batch_dir(out_root, "too_late", batch_id)))

    _run(rows.where(~on_time | early).writeStream.foreachBatch(write_others), f"{out_root}/_checkpoint_late")


def hourly_plays_result(spark: SparkSession, out_root: str) -> DataFrame:
    """Final counts: the latest update of each (hour, tier, listener) and early plays, per hour and tier."""
    columns = "window_start TIMESTAMP_NTZ, level STRING, user_id INT, n BIGINT"
    key = ["window_start", "level", "user_id"]
    latest = read_batches(spark, out_root, "counts", columns).groupBy(*key).agg(F.max_by("n", "batch").alias("n"))
    early = read_batches(spark, out_root, "early", columns).select(*key, "n")
    every = latest.unionByName(early).groupBy(*key).agg(F.sum("n").alias("n"))
    return every.groupBy("window_start", "level").agg(
        F.sum("n").cast("long").alias("n_plays"), F.count("user_id").alias("n_listeners"))


def too_late_rows(spark: SparkSession, out_root: str) -> int:
    late = read_batches(spark, out_root, "too_late", "n_too_late BIGINT")
    return int(late.agg(F.sum("n_too_late")).first()[0] or 0)


# --------------------------------------------------------------------------- sessions
DAY_MS = 86_400_000
SESSIONS_DDL = ("user_id INT, session_seq INT, session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ, "
                "n_events BIGINT, n_plays BIGINT, first_ts BIGINT, last_ts BIGINT")


def _session_rows(rows: DataFrame, gap_ms: int) -> DataFrame:
    """Sessions of ``rows`` numbered from 1 per listener, with their first and last ts."""
    marked = gap_session_starts(rows.select("user_id", "ts", "page"), "user_id", "ts", gap_ms)
    return marked.groupBy("user_id", "session_seq").agg(
        event_time(F.min("ts")).alias("session_start"), event_time(F.max("ts")).alias("session_end"),
        F.count(F.lit(1)).alias("n_events"), F.count_if(F.col("page") == "NextSong").alias("n_plays"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


def gap_sessions(spark: SparkSession, landing: str, out_root: str, files_per_batch: int | None = 1,
                 gap_ms: int = 1_800_000) -> None:
    """Listener sessions (30-minute gap) kept current as rows land, late rows included.

    Each batch appends its distinct rows to an event store partitioned by event day.
    For every listener it touches, the sessions that end more than ``gap_ms`` before
    the listener's earliest fresh row cannot change: they are kept with their
    numbers. Only the stored rows from the first session that can change onwards are
    sessionized again, numbered after the kept sessions, so a late row reopens,
    merges or renumbers sessions while the work follows the fresh rows, not the
    listener's whole history; the day partitions older than any rebuilt span are
    never read. The store lives in files, not in executor memory.
    """
    ensure_checkpoint_dir(spark)
    rows = read_landing(spark, landing, files_per_batch=files_per_batch)

    def process(df: DataFrame, batch_id: int) -> None:
        fresh = (df.where(F.col("user_id").isNotNull()).distinct()
                 .withColumn("_day", F.floor(F.col("ts") / F.lit(DAY_MS)).cast("long")))
        fresh.write.mode("overwrite").partitionBy("_day").parquet(_batch_dir(out_root, "events", batch_id))
        earliest = fresh.groupBy("user_id").agg(F.min("ts").alias("_lo"))
        prior = (read_batches(spark, out_root, "sessions", SESSIONS_DDL).where(F.col("batch") < batch_id)
                 .join(earliest, "user_id", "left_semi"))
        prior = _latest_per_user(prior)
        # First ts each touched listener's rebuild starts from: the start of its first
        # session ending within gap_ms of the earliest fresh row, else that row.
        touching = prior.join(earliest, "user_id").where(F.col("last_ts") >= F.col("_lo") - F.lit(gap_ms))
        reach = (earliest.join(touching.groupBy("user_id").agg(F.min("first_ts").alias("_s")), "user_id", "left")
                 .select("user_id", F.least("_lo", F.coalesce("_s", "_lo")).alias("_from")))
        reach = reach.checkpoint()
        oldest = reach.agg(F.min("_from")).first()[0]
        if oldest is None:
            return  # no listener rows in this batch: no session changes
        kept = prior.join(reach, "user_id").where(F.col("first_ts") < F.col("_from")).drop("_from", "batch")
        offsets = kept.groupBy("user_id").agg(F.max("session_seq").alias("_offset"))
        stored = (read_batches(spark, out_root, "events", "x INT")
                  .where((F.col("batch") <= batch_id) & (F.col("_day") >= F.lit(oldest // DAY_MS)))
                  .drop("batch", "_day"))
        tail = stored.join(reach, "user_id").where(F.col("ts") >= F.col("_from")).drop("_from").distinct()
        rebuilt = (_session_rows(tail, gap_ms).join(offsets, "user_id", "left")
                   .withColumn("session_seq", (F.col("session_seq") + F.coalesce("_offset", F.lit(0))).cast("int"))
                   .drop("_offset"))
        out = kept.select(*rebuilt.columns).unionByName(rebuilt)
        out.write.mode("overwrite").parquet(_batch_dir(out_root, "sessions", batch_id))

    _run(rows.writeStream.foreachBatch(process), f"{out_root}/_checkpoint")


def _latest_per_user(sessions: DataFrame) -> DataFrame:
    latest = sessions.groupBy("user_id").agg(F.max("batch").alias("batch"))
    return sessions.join(latest, ["user_id", "batch"])


def current_sessions(spark: SparkSession, out_root: str) -> DataFrame:
    """Each listener's sessions from the latest batch that wrote them."""
    s = read_batches(spark, out_root, "sessions", SESSIONS_DDL)
    return _latest_per_user(s).drop("batch", "first_ts", "last_ts")
