"""Draw documents that look like a target set: importance resampling without replacement.

Words (or runs of words) fall into hash buckets. A bucket's gain says how much more common it
is in the target texts than in the documents; a document's weight is the mean gain of its
features. Adding Gumbel noise, fixed by the document's id, to every weight and keeping the
highest scores draws documents in proportion to their importance.

The lowest score that is still drawn is found without sorting all scores: each partition
reports the median of its remaining keys, the median of those medians, weighted by how many
keys remain, splits the rest, and the side that cannot hold the cutoff is discarded. At least
a quarter goes in each round, so the rounds grow with the logarithm of the rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.storage import stored
from encore.llm.words import LOWER_WORD_CHARS, encoded
from encore.operators.ordering import row_numbers

#: Where rows without a doc_id stand among equal scores: last.
_LAST = (1 << 63) - 1
_SIDES = "n_before BIGINT, n_equal BIGINT, n_after BIGINT, before ARRAY<BIGINT>, after ARRAY<BIGINT>"


@dataclass(frozen=True)
class Sampling:
    """How to draw: feature runs of 1 to ``longest`` words in ``buckets`` hash buckets, a ``seed``
    for the noise, and ``percent`` of the documents that have at least ``least_words`` words."""

    buckets: int = 10_000
    longest: int = 1
    seed: int = 2024
    least_words: int = 20
    percent: int = 10


def features(text: str | None, how: Sampling) -> tuple[int, np.ndarray]:
    """Number of words of a text, and the bucket of each of its features, repeats included."""
    words = encoded(text).translate(LOWER_WORD_CHARS).split()
    runs = words
    for width in range(2, how.longest + 1):
        runs = runs + [b" ".join(words[k:k + width]) for k in range(len(words) - width + 1)]
    return len(words), np.fromiter(map(crc32, runs), np.int64, len(runs)) % how.buckets


def bucket_counts(texts: DataFrame, how: Sampling) -> np.ndarray:
    """Features of all texts per bucket. Tasks send one row per bucket, however many texts there are."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(how.buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(features(text, how)[1], minlength=how.buckets)
        met = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": met, "n": total[met]})

    counts = np.zeros(how.buckets, np.int64)
    for row in texts.select("text").mapInPandas(count, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(own: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log-ratio of the smoothed bucket shares in the target texts and in the documents."""
    n = len(own)
    own_size, target_size = float(own.sum() + n), float(target.sum() + n)
    return np.array([math.floor(1000 * math.log((t + 1.0) * own_size / ((s + 1.0) * target_size)))
                     for s, t in zip(own.tolist(), target.tolist())], np.int64)


def noise(doc_id: Column, seed: int) -> Column:
    """Gumbel noise of a document, in thousandths; it follows from the id, so every run draws alike."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256), 1, 8)
    uniform = (F.conv(digits, 16, 10).cast("long") + 0.5) / 4294967296
    return F.floor(-1000 * F.log(-F.log(uniform)))


def document_weight(spark: SparkSession, gains: np.ndarray, text: Column, how: Sampling) -> Column:
    """Struct of n_words, n_features and weight (mean gain, rounded down; 0 without features)."""
    shared = spark.sparkContext.broadcast(gains)  # one number per bucket

    @F.pandas_udf("n_words BIGINT, n_features BIGINT, weight BIGINT")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for value in texts:
                n_words, at = features(value, how)
                rows.append((n_words, len(at), int(shared.value[at].sum()) // len(at) if len(at) else 0))
            yield pd.DataFrame(rows, columns=["n_words", "n_features", "weight"], dtype="int64")

    return weigh(text)


def _sides(batches: Iterator[pd.DataFrame], low, pivot, high) -> Iterator[pd.DataFrame]:
    """Keys of one partition between ``low`` and ``high``: how many lie on each side of the pivot, and each side's median."""
    parts = [batch.to_numpy(np.int64) for batch in batches]
    keys = np.concatenate(parts) if parts else np.empty((0, 2), np.int64)

    def compared(key) -> np.ndarray:
        """-1, 0 or 1 for every key before, at or after the given one."""
        first = np.sign(keys[:, 0] - key[0])
        return np.where(first, first, (keys[:, 1] > key[1]).astype(int) - (keys[:, 1] < key[1]))

    if low is not None:
        keys = keys[compared(low) > 0]
    if high is not None:
        keys = keys[compared(high) < 0]
    side_of = compared(pivot)
    row = [int((side_of == side).sum()) for side in (-1, 0, 1)]
    for side in (keys[side_of < 0], keys[side_of > 0]):
        row.append(side[np.lexsort((side[:, 1], side[:, 0]))[(len(side) - 1) // 2]].tolist() if len(side) else None)
    yield pd.DataFrame([row], columns=["n_before", "n_equal", "n_after", "before", "after"])


def _weighted_median(medians: list[tuple[list[int], int]]) -> tuple[int, int]:
    medians = sorted(medians)
    half, seen = sum(n for _, n in medians) / 2, 0
    for key, n in medians:
        seen += n
        if seen >= half:
            return tuple(key)
    raise ValueError("no keys remain")


def cutoff_key(keys: DataFrame, rank: int) -> tuple[int, int]:
    """The ``rank``-th smallest pair (1 is the least) of a table of two BIGINT columns without nulls.

    The driver sees one row per partition and round. Files sorted by the first column are
    read only where the remaining range lies.
    """
    first = keys.columns[0]
    low, high, pivot = None, None, (0, 0)  # any first pivot will do: the medians come with its answer
    while True:
        rest = keys
        if low is not None:
            rest = rest.where(F.col(first) >= low[0])
        if high is not None:
            rest = rest.where(F.col(first) <= high[0])
        found = rest.mapInPandas(partial(_sides, low=low, pivot=pivot, high=high), _SIDES).collect()
        n_before, n_equal = sum(r["n_before"] for r in found), sum(r["n_equal"] for r in found)
        if rank <= n_before:
            high, side, size = pivot, "before", "n_before"
        elif rank <= n_before + n_equal:
            return pivot
        else:
            low, side, size = pivot, "after", "n_after"
            rank -= n_before + n_equal
        pivot = _weighted_median([(r[side], r[size]) for r in found if r[size]])


def importance_sample(docs: DataFrame, target: DataFrame, how: Sampling = Sampling()) -> DataFrame:
    """Every document's doc_id, n_features, weight and score, and its rank if it is drawn.

    ``docs`` has doc_id (a whole number) and text, ``target`` has text; other columns are
    ignored. A null text is empty: no features, weight 0, never drawn. Equal scores go to the
    smaller doc_id; rows without one come last. Repeated rows count as documents of their own
    and get ranks of their own. Without target texts all gains still follow the smoothed
    shares; without documents the result is empty.
    """
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs, how), bucket_counts(target, how))
    scored = (docs.select("doc_id", document_weight(spark, gains, F.col("text"), how).alias("_w"))
              .select("doc_id", "_w.*", (F.col("_w.weight") + noise(F.col("doc_id"), how.seed)).alias("score"))
              .withColumn("_order", -F.col("score")).withColumn("_tie", F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST))))
    scored = stored(scored.sortWithinPartitions("_order", "_tie"), "importance-scores")
    enough = F.col("n_words") >= how.least_words
    drawn = scored.where(enough).count() * how.percent // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not drawn:
        return scored.select(*result, F.lit(None).cast("long").alias("rank"))
    order, tie = cutoff_key(scored.where(enough).select("_order", "_tie"), drawn)
    inside = enough & ((F.col("_order") < order) | ((F.col("_order") == order) & (F.col("_tie") <= tie)))
    ranked = row_numbers(scored.where(inside), [F.col("_order"), F.col("_tie")], "rank")
    # Copies of the last key may exceed the number to draw.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank").cast("long")))
    return ranked.select(*result, "rank").unionByName(
        scored.where(~inside).select(*result, F.lit(None).cast("long").alias("rank")))
