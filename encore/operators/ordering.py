"""Positions in a total order without sending the whole order through one task.

``Window.orderBy`` with no partition moves every row into a single partition. Here
the rows are range partitioned on the order instead; a table with one row per
partition gives each partition its starting offset, and a window inside each
partition numbers its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def row_numbers(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... following ``order``, which must be a total order
    (ties get arbitrary but distinct numbers)."""
    ensure_checkpoint_dir(df.sparkSession)
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = df.repartitionByRange(n_parts, *order).withColumn("_pid", F.spark_partition_id())
    # Checkpointing fixes the range bounds and partition ids across recomputations.
    ranged = ranged.checkpoint()
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_pc"))
    offsets = counts.select("_pid", F.coalesce(F.sum("_pc").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_pid").orderBy(*order)
    return (ranged.join(offsets, "_pid")
            .withColumn(name, F.col("_before") + F.row_number().over(within))
            .drop("_pid", "_before"))
