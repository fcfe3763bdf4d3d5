"""Exact percentiles without gathering a group into one task.

Values are first collapsed to a histogram of (group, value, count), then range
partitioned on (group, value). Per-partition totals (a table with one row per
partition and group) give each partition's starting rank, so the running count of
every histogram row is known without one task ever seeing a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.session import ensure_checkpoint_dir


def exact_percentiles(df: DataFrame, group: str, value: str, qs: dict[str, float],
                      count_name: str = "n") -> DataFrame:
    """Per group: the row count and, for each output name q, the smallest value v such
    that at least a share q of the group's rows have ``value <= v`` (nulls ignored).
    """
    ensure_checkpoint_dir(df.sparkSession)
    vals = df.where(F.col(value).isNotNull())
    hist = vals.groupBy(group, value).agg(F.count(F.lit(1)).alias("_c"))
    n_parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = (hist.repartitionByRange(n_parts, group, value)
              .withColumn("_pid", F.spark_partition_id()))
    # Checkpointing fixes the range bounds and partition ids across recomputations.
    ranged = ranged.checkpoint()
    totals = ranged.groupBy("_pid", group).agg(F.sum("_c").alias("_pc"))
    totals = totals.withColumn(
        "_before", F.coalesce(F.sum("_pc").over(
            Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0)))
    sizes = totals.groupBy(group).agg(F.sum("_pc").alias(count_name))
    within = Window.partitionBy("_pid", group).orderBy(value)
    cum = (ranged.join(totals.select("_pid", group, "_before"), ["_pid", group])
           .withColumn("_cum", F.col("_before") + F.sum("_c").over(
               within.rangeBetween(Window.unboundedPreceding, 0)))
           .join(sizes, group))
    aggs = [F.min(F.when(F.col("_cum") >= F.ceil(F.lit(q) * F.col(count_name) - F.lit(1e-9)),
                         F.col(value))).alias(name) for name, q in qs.items()]
    return cum.groupBy(group).agg(F.first(count_name).alias(count_name), *aggs)
