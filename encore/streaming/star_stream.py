"""Append to the warehouse's tables while log files land: staged lines, plays, or all of it.

Each micro-batch adds to its tables what the new rows bring. Every
table's step is committed in the warehouse's log under the batch's number. Spark repeats an
unfinished batch after a restart; the steps that it had finished are then recognised and
skipped, so stops at any moment lose and repeat nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.functions.timefns import start_time
from encore.operators.guards import lacking
from encore.operators.star import SONGPLAY_COLUMNS, USER_COLUMNS, build_songplays, build_time, build_users
from encore.plans.staging import StagingRun
from encore.plans.warehouse import Warehouse
from encore.session import ensure_checkpoint_dir
from encore.streaming.log_streams import LINES_SCHEMA, read_landing


def played_on_days_of(events: DataFrame) -> Column:
    """Condition on start_time for the days that ``events`` touch, as ranges that Parquet can skip by.

    The list of days is as short as the time span of one batch.
    """
    days = events.select(F.to_date(start_time("ts")).alias("day")).where("day IS NOT NULL").distinct()
    condition = F.lit(False)
    for row in days.orderBy("day").collect():
        start = F.lit(row["day"]).cast("timestamp_ntz")
        condition = condition | ((F.col("start_time") >= start) & (F.col("start_time") < start + F.expr("INTERVAL 1 DAY")))
    return condition


def new_plays(warehouse: Warehouse, events: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Fact rows of new events that songplays lacks, compared in all columns but the id."""
    recent = warehouse.table("songplays").where(played_on_days_of(events))
    return lacking(build_songplays(events, catalogue), recent, SONGPLAY_COLUMNS)


def new_star_rows(warehouse: Warehouse, name: str, events: DataFrame, note: str) -> DataFrame:
    """Rows that newly staged events add to songplays, users or time.

    They are those the star rules give for the new events alone and the table lacks, compared
    in all columns. With a fixed catalogue the tables then equal one load of all events: a
    listener seen on a second tier gets a second row.
    """
    if name == "songplays":
        return new_plays(warehouse, events, warehouse.table("staging_songs"))
    if name == "users":
        return lacking(build_users(events), warehouse.table("users"), USER_COLUMNS)
    added = warehouse.rows("songplays", warehouse.added(note, "songplays"))
    recent = warehouse.table("time").where(played_on_days_of(events))
    return build_time(added, recent)


def stage_batch(warehouse: Warehouse, lines: DataFrame, paths, note: str) -> None:
    """Stage a micro-batch's lines and set bad ones aside, unless an earlier try has."""
    if not warehouse.added(note, "staging_events"):
        StagingRun(warehouse).stage_events(lines, paths, note=note)


def load_batch(warehouse: Warehouse, lines: DataFrame, paths, note: str) -> None:
    """Bring one micro-batch into all tables, skipping the tables that an earlier try has finished."""
    stage_batch(warehouse, lines, paths, note)
    events = warehouse.rows("staging_events", warehouse.added(note, "staging_events"))
    for name in ("songplays", "users", "time"):
        if not warehouse.added(note, name):
            warehouse.append(name, new_star_rows(warehouse, name, events, note), note)


def _follow(warehouse: Warehouse, rows: DataFrame, label: str, process: Callable[[DataFrame, str], None]) -> Warehouse:
    """Process all that has landed; the stream's progress is kept beside the tables."""
    query = (rows.writeStream.foreachBatch(lambda batch, number: process(batch, f"{label} {number}"))
             .option("checkpointLocation", f"{warehouse.generation}/{label}-progress")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return warehouse


def log_lines_to_staging(spark: SparkSession, landing: str, paths, root: str, files_per_batch: int | None = 1) -> Warehouse:
    """Stage the raw log lines that have landed since the last call."""
    ensure_checkpoint_dir(spark)
    warehouse = Warehouse(spark, root).open()
    return _follow(warehouse, read_landing(spark, landing, LINES_SCHEMA, files_per_batch), "staged-lines",
                   lambda lines, note: stage_batch(warehouse, lines, paths, note))


def log_rows_to_songplays(spark: SparkSession, landing: str, catalogue: DataFrame, root: str,
                          files_per_batch: int | None = 1) -> Warehouse:
    """Add the plays among the typed log rows that have landed since the last call; a stored play is never added again."""
    warehouse = Warehouse(spark, root).open()

    def process(events: DataFrame, note: str) -> None:
        if not warehouse.added(note, "songplays"):
            warehouse.append("songplays", new_plays(warehouse, events, catalogue), note)

    return _follow(warehouse, read_landing(spark, landing, files_per_batch=files_per_batch), "log-rows", process)


def log_lines_to_star(spark: SparkSession, landing: str, paths, catalogue: DataFrame, root: str,
                      files_per_batch: int | None = 1) -> Warehouse:
    """Load what has landed since the last call into the warehouse stored at ``root``.

    The catalogue fills staging_songs, songs and artists before the first batch. A lost executor
    or a stop costs the current batch's unfinished step; call again to go on.
    """
    ensure_checkpoint_dir(spark)
    warehouse = Warehouse(spark, root).open()
    if not warehouse.added("catalogue", "staging_songs"):
        warehouse.append("staging_songs", catalogue, "catalogue")
    for name in ("songs", "artists"):
        if not warehouse.added("catalogue", name):
            warehouse.append(name, warehouse.build(name), "catalogue")
    return _follow(warehouse, read_landing(spark, landing, LINES_SCHEMA, files_per_batch), "log-lines",
                   lambda lines, note: load_batch(warehouse, lines, paths, note))
