"""Row identity and required-column checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def require_not_null(df: DataFrame, columns, table: str = "table") -> DataFrame:
    """Fail the job evaluating ``df`` if any of ``columns`` is null in any row.

    The check is a filter, so it cannot be pruned away, and it runs inside the job
    that writes the rows: a failing check aborts that write and commits nothing.
    """
    columns = list(columns)
    if not columns:
        return df
    any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])
    message = F.concat(
        F.lit(f"null in a required column of {table}: "),
        F.to_json(F.struct(*[F.col(c) for c in columns])))
    return df.where(F.when(any_null, F.raise_error(message)).otherwise(F.lit(True)))


def with_row_id(df: DataFrame, name: str, start: int = 0) -> DataFrame:
    """Add a unique, non-negative BIGINT id column starting at ``start``.

    Ids are unique within one write (each task owns a disjoint id range, so a retried
    task regenerates the same range) and have gaps. Callers add ids last, write once
    and read the table back, since a recomputation may assign other values.
    """
    return df.select((F.monotonically_increasing_id() + F.lit(start)).alias(name), "*")
