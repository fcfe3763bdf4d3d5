"""Mergeable approximate summaries: distinct counts (HLL) and quantiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of HLL buckets: 2^14 buckets give about 0.8% relative standard error, so a
# 5% bound holds with a wide margin; small sets are counted exactly by the sketch.
HLL_LG_K = 14


def distinct_sketch(col, lg_k: int = HLL_LG_K) -> Column:
    """Aggregate: an HLL sketch of the distinct non-null values of ``col`` (binary)."""
    return F.hll_sketch_agg(col, lg_k)


def merged_sketch(sketch_col) -> Column:
    """Aggregate: the union of HLL sketches (sketches may differ in lg_k)."""
    return F.hll_union_agg(sketch_col, True)


def sketch_estimate(sketch_col) -> Column:
    return F.hll_sketch_estimate(sketch_col).cast("double")


def approx_quantiles(df: DataFrame, group: str, value: str, qs: dict[str, float],
                     accuracy: int = 10_000) -> DataFrame:
    """One pass, bounded memory: per group, values whose rank is within 1/accuracy of q."""
    probs = list(qs.values())
    out = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"),
                                F.percentile_approx(value, probs, accuracy).alias("_q"))
    return out.select(group, "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(qs)])
