"""Append guards: keep only rows a target table does not hold yet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def not_in(df: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` passes ``key NOT IN (SELECT key FROM target)``.

    SQL's NOT IN is null-aware: with an empty target every row passes (a null key
    too); otherwise a null key never passes, and nothing passes once the target holds
    a null key. A plain left-anti join keeps null keys, so the null rules are applied
    from a one-row summary of the target. The anti join itself is an ordinary
    shuffle or size-checked broadcast join chosen by Spark, never a forced broadcast
    of the target's keys.
    """
    summary = target.agg(F.count(F.lit(1)).alias("n"),
                         F.count_if(F.col(key).isNull()).alias("n_null")).first()
    if summary["n"] == 0:
        return df
    if summary["n_null"] > 0:
        return df.limit(0)
    keys = target.select(key).where(F.col(key).isNotNull()).distinct()
    return df.where(F.col(key).isNotNull()).join(keys, key, "left_anti")


def known_users_guard(candidates: DataFrame, songplays: DataFrame) -> DataFrame:
    """Legacy fact guard: a user with any stored play is skipped.

    Its correlated subquery compares each stored column with itself, so it reduces to
    ``user_id NOT IN (stored user ids)``: once a listener has a fact row, every later
    play of theirs is dropped.
    """
    return not_in(candidates, songplays, "user_id")


def new_plays_guard(candidates: DataFrame, songplays: DataFrame) -> DataFrame:
    """Fact guard by play identity: skip candidates whose (user, time, session) is stored."""
    stored = songplays.select("user_id", "start_time", "session_id").distinct()
    return candidates.join(stored, ["user_id", "start_time", "session_id"], "left_anti")


def compared(rows: DataFrame, stored: DataFrame, columns: list[str], how: str) -> DataFrame:
    """Rows that ``stored`` lacks ("left_anti") or holds ("left_semi") by the values in ``columns``; nulls are equal."""
    same = [F.col(f"_new.{c}").eqNullSafe(F.col(f"_old.{c}")) for c in columns]
    return rows.alias("_new").join(stored.select(*columns).alias("_old"), same, how)


def lacking(rows: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Rows that ``stored`` does not hold yet."""
    return compared(rows, stored, columns, "left_anti")
