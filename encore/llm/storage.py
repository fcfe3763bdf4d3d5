"""Intermediate tables in the shared folder, so lost executors cost no finished stage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from encore.session import new_run_dir


def stored(frame: DataFrame, label: str) -> DataFrame:
    """Write a table below the session's shared folder and read it back.

    Later steps read the files instead of repeating the work, and the plan starts afresh.
    """
    path = new_run_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)
