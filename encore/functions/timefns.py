"""Zone-free time columns.

Log times are epoch milliseconds. They are turned into ``TIMESTAMP_NTZ`` by adding
them to the epoch wall clock, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def millis_to_timestamp(ms) -> Column:
    """Epoch milliseconds to ``TIMESTAMP_NTZ``, keeping the milliseconds."""
    return F.timestamp_add("MILLISECOND", _col(ms), F.expr(_EPOCH))


def event_time(ts="ts") -> Column:
    """The event time of a log row: epoch plus ``ts`` milliseconds, no zone."""
    return millis_to_timestamp(ts)


def start_time(ts="ts") -> Column:
    """The play time stored in the fact table: epoch plus floor(ts / 1000) seconds."""
    ms = _col(ts)
    return millis_to_timestamp(ms - F.pmod(ms, F.lit(1000)))


def event_date(ts="ts") -> Column:
    """Calendar date of the event time."""
    return F.to_date(event_time(ts))


def week_start(date_col) -> Column:
    """The Monday on or before a date."""
    return F.date_trunc("week", _col(date_col)).cast("date")


def calendar_parts(ts_col="start_time") -> list[Column]:
    """Hour, day, ISO week, month, calendar year and weekday (Sunday 0 to Saturday 6)."""
    c = _col(ts_col)
    return [
        F.hour(c).alias("hour"),
        F.dayofmonth(c).alias("day"),
        F.weekofyear(c).alias("week"),
        F.month(c).alias("month"),
        F.year(c).alias("year"),
        (F.dayofweek(c) - 1).alias("weekday"),
    ]


def ntz_to_instant(c) -> Column:
    """A zone-free wall-clock time as the instant of that wall clock in UTC (TIMESTAMP).

    Streaming watermarks and windows need TIMESTAMP; converting through epoch
    milliseconds keeps the result independent of the session time zone.
    """
    return F.timestamp_millis(F.timestamp_diff("MILLISECOND", F.expr(_EPOCH), _col(c)))


def instant_to_ntz(c) -> Column:
    """The UTC wall clock of an instant, as TIMESTAMP_NTZ."""
    return millis_to_timestamp(F.unix_millis(_col(c)))
