"""Listener tier tables kept up to date batch by batch.

* ``users_latest``: one row per listener with the profile of their latest play. A
  merge keeps, per listener, the greater of the stored row and the batch's latest
  play, so older batches never overwrite newer rows and merging a batch twice
  changes nothing.
* tier history: validity intervals per listener (see ``activity.level_versions``);
  a merge appends new versions and closes the open one when the tier changes.

Stored tables are written as numbered snapshots below a run folder: a merge reads
snapshot n and writes snapshot n + 1, so a failed merge leaves the last good snapshot
and no path is ever read and overwritten by the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timefns import millis_to_timestamp
from encore.plans.activity import latest_profile
from encore.session import new_run_dir

_PROFILE = ["first_name", "last_name", "gender", "level"]


def _latest_key(ts="ts", item="item_session"):
    """Ordering of plays for "latest": ts, item_session, 'paid' first, then names and gender."""
    return F.struct(F.col(ts).alias("ts"), F.col(item).alias("item_session"),
                    F.when(F.col("level") == "paid", 1).otherwise(0).alias("p"),
                    *[F.coalesce(c, F.lit("")).alias("_" + c) for c in ("first_name", "last_name", "gender")],
                    *[F.col(c) for c in _PROFILE])


def _as_key(df: DataFrame) -> DataFrame:
    """Stored users rows as (user_id, ordering key) so they merge with batch rows."""
    ts = F.expr("timestampdiff(MILLISECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', last_play)")
    return df.withColumn("_ts", ts).select("user_id", _latest_key("_ts", "_item").alias("b"))


def merge_latest(stored: DataFrame | None, batch_plays: DataFrame) -> DataFrame:
    """Merge a batch of plays into stored latest-profile rows (with hidden ``_item``)."""
    incoming = batch_plays.select("user_id", _latest_key().alias("b"))
    if stored is not None:
        incoming = incoming.unionByName(_as_key(stored))
    best = incoming.groupBy("user_id").agg(F.max("b").alias("b"))
    return best.select("user_id", *[F.col(f"b.{c}").alias(c) for c in _PROFILE],
                       millis_to_timestamp("b.ts").alias("last_play"),
                       F.col("b.item_session").alias("_item"))


class LatestUsersTable:
    """A users table keyed by user_id, upserted from batches of plays."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, "users-latest")
        self.version = 0

    def current(self) -> DataFrame | None:
        if self.version == 0:
            return None
        return self.spark.read.parquet(f"{self.root}/v{self.version}")

    def upsert(self, batch_plays: DataFrame) -> None:
        merged = merge_latest(self.current(), batch_plays)
        merged.write.parquet(f"{self.root}/v{self.version + 1}")
        self.version += 1

    def table(self) -> DataFrame:
        cur = self.current()
        if cur is None:
            raise ValueError("no batch merged yet")
        return cur.drop("_item")


def upsert_latest_by_day(spark: SparkSession, log: DataFrame, n_merges: int = 2) -> DataFrame:
    """Merge all plays into a latest-profile users table in landed-day batches.

    Each landed day's latest play per listener is found in one aggregation (the
    per-day summaries are what day-by-day merges would bring in); the summaries are
    then upserted into the stored table in ``n_merges`` ordered groups of days.
    """
    plays = log.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
    day = F.to_date("landed_at")
    daily = (plays.groupBy("user_id", day.alias("landed_day")).agg(F.max(_latest_key()).alias("b"))
             .select("user_id", "landed_day", *[F.col(f"b.{c}").alias(c) for c in
                                                ["ts", "item_session", *_PROFILE]]))
    # Split the landed days into ordered groups by rank of day (a small distinct set).
    days = daily.select("landed_day").distinct()
    days = days.withColumn("_grp", F.ntile(n_merges).over(Window.orderBy("landed_day")))
    staged = daily.join(days, "landed_day")
    table = LatestUsersTable(spark)
    for g in range(1, n_merges + 1):
        table.upsert(staged.where(F.col("_grp") == g).drop("_grp", "landed_day"))
    return table.table()


def one_merge_latest(log: DataFrame) -> DataFrame:
    """The latest-profile users table from all plays at once (what the merges must equal)."""
    plays = log.where((F.col("page") == "NextSong") & F.col("user_id").isNotNull())
    return latest_profile(plays)


# --------------------------------------------------------------------------- tier history
_HISTORY_DDL = ("user_id INT, level STRING, _from_ms BIGINT, _item INT, _to_ms BIGINT, "
                "is_current BOOLEAN, _last_ms BIGINT")


def _versions(rows: DataFrame) -> DataFrame:
    """Version rows (stored form) from log rows (user_id, ts, item_session, level)."""
    from encore.operators.sessions import change_points
    starts = change_points(rows.select("user_id", "ts", "item_session", "level"),
                           "user_id", ["ts", "item_session"], "level", "ts")
    last = rows.groupBy("user_id").agg(F.max("ts").alias("_last_ms"))
    w = Window.partitionBy("user_id").orderBy("ts", "item_session")
    nxt = F.lead("ts").over(w)
    return (starts.select("user_id", "level", F.col("ts").alias("_from_ms"), F.col("item_session").alias("_item"),
                          nxt.alias("_to_ms"), nxt.isNull().alias("is_current"))
            .join(last, "user_id"))


class LevelHistoryTable:
    """Tier validity intervals per listener, merged batch by batch.

    A merge rebuilds the versions of the listeners in the batch. When every batch row
    of a listener is newer than their last seen row, the stored version starts stand
    in for their earlier rows (consecutive starts always differ in tier), so the open
    version is closed exactly where the tier changes. A listener whose batch brings
    older rows is rebuilt from ``rows_so_far``.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = root or new_run_dir(spark, "tier-history")
        self.version = 0

    def stored(self) -> DataFrame:
        if self.version == 0:
            return self.spark.createDataFrame([], _HISTORY_DDL)
        return self.spark.read.parquet(f"{self.root}/v{self.version}")

    def merge(self, batch_rows: DataFrame, rows_so_far: DataFrame | None = None) -> None:
        rows = (batch_rows.where(F.col("user_id").isNotNull())
                .select("user_id", "ts", "item_session", "level").distinct())
        stored = self.stored()
        seen = stored.groupBy("user_id").agg(F.max("_last_ms").alias("_seen"))
        firsts = rows.groupBy("user_id").agg(F.min("ts").alias("_first"))
        touched = firsts.join(seen, "user_id", "left")
        late = touched.where(F.col("_first") <= F.col("_seen")).select("user_id")
        in_order = touched.where(F.col("_seen").isNull() | (F.col("_first") > F.col("_seen"))).select("user_id")
        if rows_so_far is None and not late.isEmpty():
            raise ValueError("batch holds rows older than stored history; pass rows_so_far")
        pseudo = (stored.join(in_order, "user_id", "left_semi")
                  .select("user_id", F.col("_from_ms").alias("ts"), F.col("_item").alias("item_session"), "level"))
        merged = _versions(pseudo.unionByName(rows.join(in_order, "user_id", "left_semi")))
        parts = [stored.join(touched.select("user_id"), "user_id", "left_anti"), merged]
        if rows_so_far is not None:
            redo = (rows_so_far.where(F.col("user_id").isNotNull())
                    .select("user_id", "ts", "item_session", "level").distinct()
                    .join(late, "user_id", "left_semi"))
            parts.append(_versions(redo))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        out.write.parquet(f"{self.root}/v{self.version + 1}")
        self.version += 1

    def table(self) -> DataFrame:
        s = self.stored()
        return s.select("user_id", "level", millis_to_timestamp("_from_ms").alias("valid_from"),
                        millis_to_timestamp("_to_ms").alias("valid_to"), "is_current")


def level_history_by_day(spark: SparkSession, log: DataFrame, n_merges: int = 2) -> DataFrame:
    """Merge the log into a tier-history table in ordered groups of landed days."""
    # Only what decides a version travels; each merge removes repeated rows.
    rows = (log.where(F.col("user_id").isNotNull())
            .select("user_id", "ts", "item_session", "level", F.to_date("landed_at").alias("landed_day")))
    days = rows.select("landed_day").distinct()
    days = days.withColumn("_grp", F.ntile(n_merges).over(Window.orderBy("landed_day")))
    grouped = rows.join(F.broadcast(days), "landed_day").drop("landed_day")
    table = LevelHistoryTable(spark)
    for g in range(1, n_merges + 1):
        table.merge(grouped.where(F.col("_grp") == g), grouped.where(F.col("_grp") <= g))
    return table.table()
