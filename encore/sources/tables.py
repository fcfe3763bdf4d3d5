"""Readers for the landed tables, pruned to the columns each job needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.schemas import LOG_COLUMNS, STAGING_EVENT_COLUMNS, STAGING_SONG_COLUMNS
from encore.session import read_table


def listen_log(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """The landed activity log (staged columns plus src_file and landed_at)."""
    return read_table(spark, source_dir, "listen_log").select(*(columns or LOG_COLUMNS))


def staged_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """The log's 18 staged columns, as a load of the raw feed would give them."""
    return listen_log(spark, source_dir, STAGING_EVENT_COLUMNS)


def song_catalogue(spark: SparkSession, source_dir: str, columns=None) -> DataFrame:
    """The song catalogue, one row per catalogue record."""
    return read_table(spark, source_dir, "song_catalogue").select(*(columns or STAGING_SONG_COLUMNS))


def log_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_lines")


def log_jsonpaths(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "log_jsonpaths")


def song_files(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "song_files")
