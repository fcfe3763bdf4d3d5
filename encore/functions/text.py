"""Fields taken from log text: client platform, state codes and file dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def platform(user_agent="user_agent") -> Column:
    """Text after the first '(' of the agent up to the next ';' or ')', trimmed.

    A null agent, or one without '(', gives null.
    """
    ua = F.col(user_agent) if isinstance(user_agent, str) else user_agent
    pos = F.instr(ua, "(")
    tail = F.substring(ua, pos + 1, 1 << 30)
    head = F.regexp_extract(tail, r"^([^;)]*)", 1)
    return F.when(pos > 0, F.trim(head))


def states(location="location") -> Column:
    """Distinct state codes of a "City, ST" or "A-B, ST1-ST2" location, as an array.

    Text after the last ', ' is split on '-', each part trimmed. A null location, or
    one without ', ', gives an array holding one null.
    """
    loc = F.col(location) if isinstance(location, str) else location
    tail = F.substring_index(loc, ", ", -1)
    parts = F.array_distinct(F.transform(F.split(tail, "-"), lambda p: F.trim(p)))
    return F.when(F.instr(loc, ", ") > 0, parts).otherwise(F.array(F.lit(None).cast("string")))


def file_day(src_file="src_file") -> Column:
    """The yyyy-mm-dd date that starts the last path element of a log file name."""
    f = F.col(src_file) if isinstance(src_file, str) else src_file
    name = F.substring_index(f, "/", -1)
    return F.to_date(F.substring(name, 1, 10), "yyyy-MM-dd")
