"""Staging jobs: load raw JSON Lines feeds into typed staging tables.

Good lines are appended to the warehouse's staging tables; rejected lines go to its table
``rejected_lines`` (feed, src_file, line_no, reason, line) so they can be fixed and
replayed. In strict mode the first rejected line fails the job, which then appends
nothing, matching a bulk load with no error tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.star import build_songs
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENT_COLUMNS, STAGING_SONG_COLUMNS
from encore.session import ensure_checkpoint_dir
from encore.sources.json_lines import (fail_on_rejects, parse_log_lines, parse_song_files,
                                       parsed_object, read_path_map)
from encore.sources.tables import log_jsonpaths, log_lines, song_catalogue, song_files

QUARANTINE_COLUMNS = ["src_file", "line_no", "reason", "line"]


class StagingRun:
    """Staging loads into a warehouse, with the lines they set aside and the files they have read.

    Staged rows, rejected lines and the list of files are committed together, so a file is
    either loaded with all of its lines or not at all.
    """

    def __init__(self, warehouse: Warehouse):
        self.warehouse = warehouse

    def _load(self, source: DataFrame, parsed: DataFrame, table: str, columns, strict: bool, feed: str, note: str) -> None:
        if strict:
            # One job checks every line and appends; any reject aborts it before commit.
            self.warehouse.append(table, fail_on_rejects(parsed, feed).select(*columns), note)
            return
        parsed = parsed.checkpoint()  # parse once; all outputs read the same rows
        feed_name = F.lit(feed).alias("feed")
        landed = F.min("landed_at") if "landed_at" in source.columns else F.lit(None).cast("timestamp_ntz")
        per_file = parsed.groupBy("src_file").agg(F.count_if(F.col("reason").isNull()).alias("n_staged"),
                                                  F.count_if(F.col("reason").isNotNull()).alias("n_rejected"))
        # Files without a line to stage are read too.
        files = (source.groupBy("src_file").agg(landed.alias("landed_at")).join(per_file, "src_file", "left")
                 .na.fill(0, ["n_staged", "n_rejected"]).withColumn("feed", feed_name))
        rejected = parsed.where(F.col("reason").isNotNull()).select(feed_name, *QUARANTINE_COLUMNS)
        outputs = {table: parsed.where(F.col("reason").isNull()).select(*columns), "rejected_lines": rejected, "loaded_files": files}
        self.warehouse.commit([(name, self.warehouse.write(name, rows)) for name, rows in outputs.items()], note=note)

    def stage_events(self, lines: DataFrame, paths, strict: bool = False, note: str = "") -> None:
        self._load(lines, parse_log_lines(lines, paths), "staging_events", STAGING_EVENT_COLUMNS, strict, "log_lines", note)

    def stage_songs(self, files: DataFrame, strict: bool = False, note: str = "") -> None:
        self._load(files, parse_song_files(files), "staging_songs", STAGING_SONG_COLUMNS, strict, "song_files", note)

    def quarantine(self, feed: str) -> DataFrame:
        return self.warehouse.table("rejected_lines").where(F.col("feed") == feed).drop("feed")

    def unloaded(self, rows: DataFrame, feed: str) -> DataFrame:
        """Rows of files that no committed load has read."""
        done = self.warehouse.table("loaded_files").where(F.col("feed") == feed).select("src_file").distinct()
        return rows.join(done, "src_file", "left_anti")


def stage_log_lines(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Stage raw log lines through the path map into staging_events; return the staged rows."""
    ensure_checkpoint_dir(spark)
    run = StagingRun(Warehouse(spark).reset())
    run.stage_events(log_lines(spark, source_dir), read_path_map(log_jsonpaths(spark, source_dir)), strict)
    return run.warehouse.table("staging_events")


def quarantine_log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log lines a staging load rejects, with the reason."""
    ensure_checkpoint_dir(spark)
    run = StagingRun(Warehouse(spark).reset())
    run.stage_events(log_lines(spark, source_dir), read_path_map(log_jsonpaths(spark, source_dir)))
    return run.quarantine("log_lines")


def stage_song_files(spark: SparkSession, source_dir: str, strict: bool = False) -> DataFrame:
    """Stage delivered song files by key name into staging_songs; return the staged rows."""
    ensure_checkpoint_dir(spark)
    run = StagingRun(Warehouse(spark).reset())
    run.stage_songs(song_files(spark, source_dir), strict)
    return run.warehouse.table("staging_songs")


def quarantine_song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The song-file lines a staging load rejects, with the reason."""
    ensure_checkpoint_dir(spark)
    run = StagingRun(Warehouse(spark).reset())
    run.stage_songs(song_files(spark, source_dir))
    return run.quarantine("song_files")


def key_profile(lines: DataFrame) -> DataFrame:
    """Top-level keys of lines holding exactly one JSON object, with value kinds."""
    objs = lines.select(parsed_object(F.col("line")).alias("o")).where(F.col("o").isNotNull())
    kv = objs.select(F.explode(F.try_variant_get("o", "$", "map<string,variant>")).alias("key", "value"))
    kind = F.schema_of_variant("value")
    is_num = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return kv.groupBy(F.col("key").alias("json_key")).agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(kind == "STRING").alias("n_string"),
        F.count_if(is_num).alias("n_number"),
        F.count_if(kind == "VOID").alias("n_null"),
        F.count_if(~((kind == "STRING") | is_num | (kind == "VOID"))).alias("n_other"))


def log_key_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and value kinds found in raw log JSON, to catch schema drift before staging."""
    return key_profile(log_lines(spark, source_dir))


def complete_songs(parsed: DataFrame) -> DataFrame:
    """Staged song rows that have every column the songs table requires."""
    return parsed.where(F.col("reason").isNull()).dropna(subset=SONG_TUPLE)


SONG_TUPLE = ["song_id", "title", "artist_id", "year", "duration"]


def delivery_diff(delivered: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Classify each distinct delivered song tuple as new, unchanged or changed."""
    tuples = delivered.select(*SONG_TUPLE).distinct()
    known_ids = catalogue.select("song_id").distinct().withColumn("_known", F.lit(True))
    same = catalogue.select(*SONG_TUPLE).distinct().withColumn("_same", F.lit(True))
    out = tuples.join(known_ids, "song_id", "left").join(same, SONG_TUPLE, "left")
    status = (F.when(F.col("_known").isNull(), F.lit("new"))
              .when(F.col("_same").isNotNull(), F.lit("unchanged"))
              .otherwise(F.lit("changed")))
    return out.select(*SONG_TUPLE, status.alias("status"))


def song_delivery_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Classify every delivered song version against the current catalogue."""
    return delivery_diff(complete_songs(parse_song_files(song_files(spark, source_dir))), song_catalogue(spark, source_dir))


def latest_deliveries(delivered: DataFrame) -> DataFrame:
    """Per song_id, the delivered row of the latest landed_at (ties: greater src_file, later line)."""
    order = F.struct("landed_at", "src_file", "line_no")
    best = delivered.groupBy("song_id").agg(F.max_by(F.struct(*SONG_TUPLE[1:]), order).alias("b"))
    return best.select("song_id", *[F.col(f"b.{c}").alias(c) for c in SONG_TUPLE[1:]])


def merge_songs(songs: DataFrame, delivered: DataFrame) -> DataFrame:
    """Songs after an upsert: a delivered id replaces all its old rows; others stay."""
    winners = latest_deliveries(delivered)
    kept = songs.join(winners.select("song_id"), "song_id", "left_anti")
    return kept.select(*SONG_TUPLE).unionByName(winners.select(*SONG_TUPLE))


def songs_merge_new_releases(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert delivered song files into the stored songs dimension.

    The merged rows are written beside the stored ones, then the table switches to them.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark).reset()
    wh.append("songs", build_songs(song_catalogue(spark, source_dir)))
    parsed = parse_song_files(song_files(spark, source_dir)).checkpoint()
    rejected = parsed.where(F.col("reason").isNotNull())
    wh.append("rejected_lines", rejected.select(F.lit("song_files").alias("feed"), *QUARANTINE_COLUMNS))
    wh.replace("songs", merge_songs(wh.table("songs"), complete_songs(parsed)))
    return wh.table("songs")


def first_load_from_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """The project's entry point: reset, stage both raw feeds, then build the star tables.

    Returns one row per warehouse table with its row count.
    """
    ensure_checkpoint_dir(spark)
    wh = Warehouse(spark).reset()
    run = StagingRun(wh)
    run.stage_events(log_lines(spark, source_dir), read_path_map(log_jsonpaths(spark, source_dir)))
    run.stage_songs(song_files(spark, source_dir))
    wh.transform()
    return wh.counts()


def stage_from_folders(spark: SparkSession, warehouse: Warehouse, log_path: str, jsonpaths_file: str,
                       song_path: str, strict: bool = False) -> StagingRun:
    """Stage every log file under ``log_path`` (through the JSONPaths file), then every
    song file under ``song_path``; folders may nest to any depth."""
    from encore.sources.json_files import json_lines_from_files, path_map_from_file
    ensure_checkpoint_dir(spark)
    run = StagingRun(warehouse)
    run.stage_events(json_lines_from_files(spark, log_path), path_map_from_file(spark, jsonpaths_file), strict)
    run.stage_songs(json_lines_from_files(spark, song_path), strict)
    return run
