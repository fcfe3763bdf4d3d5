"""Quality classifier by co-training two views of a document.

One classifier sees the text's n-grams, the other the page's metadata: source, language,
size and layout. Starting from labelled documents, both judge every unlabelled document; each
then learns from documents that the other one is sure of, and so on for a few rounds. Both are
calibrated on labelled rows kept apart, and their log-odds are averaged to score every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import linear
from encore.llm.labelled import labelled_sample, trained
from encore.llm.quality_rules import BUCKET_BITS, ngram_buckets, ngram_row
from encore.llm.storage import stored
from encore.llm.words import encoded, word_codes

#: Most labelled documents that a model learns from, and about as many pseudo-labels of each value.
LABELLED_ROWS, PSEUDO_ROWS = 5_000, 1_000
ROUNDS = 2
#: A pseudo-label needs at least this probability.
SURE = 0.98
METADATA_BITS = 14
KEEP_FROM = 0.5

_LETTERS_UP = bytes(range(65, 91))
_MARKS = b"!#$%&*<>|{}[]\\^~=+@_"
_DIGITS = b"0123456789"


def metadata_buckets(data: bytes, words: list[bytes], lang: str | None, source: str | None) -> np.ndarray:
    """Buckets of a page's source, language, size and layout; missing values have their own."""
    size, n = max(len(data), 1), max(len(words), 1)
    lines = [line for line in data.split(b"\n") if line.strip()]

    def share(chars: bytes) -> int:
        return round(20 * (len(data) - len(data.translate(None, chars))) / size)

    traits = (f"lang {lang}", f"source {source}", f"size {size.bit_length()}",
              f"lines {len(lines).bit_length()}", f"word {min(size // n, 30)}", f"capitals {share(_LETTERS_UP)}",
              f"marks {share(_MARKS)}", f"digits {share(_DIGITS)}",
              f"distinct {round(10 * len(set(words)) / n)} of {min(n, 1 << 12).bit_length()}",
              f"distinct lines {round(10 * len(set(lines)) / max(len(lines), 1))}")
    return np.unique(np.array([crc32(t.encode()) >> (32 - METADATA_BITS) for t in traits], np.int32))


def views(text: str | None, lang: str | None, source: str | None) -> tuple:
    data = encoded(text)
    about = metadata_buckets(data, data.split(), lang, source)
    return ngram_row(text), (about, np.ones(len(about), np.float32))


def _fit(view: int, rows: list, labels: np.ndarray) -> linear.LinearModel:
    if view == 0:
        return linear.fit(rows, labels, BUCKET_BITS, passes=2, alpha=0.3, l1=0.2, l2=0.01)
    return linear.fit(rows, labels, METADATA_BITS, passes=4, alpha=0.3, l1=0.2, l2=0.01)


def fit_views(rows: pd.DataFrame) -> tuple[linear.LinearModel, linear.LinearModel] | None:
    """Text and metadata models from rows of (text, lang, source, label, for_text, for_about).

    Rows without a label carry pseudo-labels for one view or both. Without labelled rows
    there is no model. Every fifth labelled row only calibrates.
    """
    known = rows["label"].notna().to_numpy(bool)
    if not known.any():
        return None
    seen = [views(*r) for r in zip(rows["text"], rows["lang"], rows["source"])]
    labels = rows["label"].to_numpy(float)
    check = np.flatnonzero(known)[4::5]
    models = []
    for view, taught in enumerate(("for_text", "for_about")):
        target = np.where(known, labels, rows[taught].to_numpy(float))
        target[check] = np.nan
        at = np.flatnonzero(~np.isnan(target))
        model = _fit(view, [seen[k][view] for k in at], target[at])
        models.append(linear.calibrate(model, linear.margins(model, [seen[k][view] for k in check]), labels[check]))
    return models[0], models[1]


def pseudo_labels(spark: SparkSession, models, docs: DataFrame, labels: DataFrame, most: int) -> DataFrame:
    """doc_id with labels for_text and for_about, from all unlabelled documents that the other view is sure of.

    About ``most`` documents of each view and label are taken, spread evenly by a hash of their
    ids. Only ids and labels are joined and shuffled, never texts.
    """
    p = docs.select("doc_id", view_probabilities(spark, models, F.col("text"), F.col("lang"), F.col("source")).alias("_p"))
    both = p.where("doc_id IS NOT NULL").select("doc_id", F.explode(F.array(
        F.struct(F.lit("for_about").alias("pupil"), F.col("_p.content").alias("p")),
        F.struct(F.lit("for_text").alias("pupil"), F.col("_p.about").alias("p")))).alias("_v")).select("doc_id", "_v.*")
    sure = (both.where((F.col("p") >= SURE) | (F.col("p") <= 1 - SURE))
            .select("doc_id", "pupil", (F.col("p") >= 0.5).cast("double").alias("label")))
    sure = stored(sure.join(labels.select("doc_id"), "doc_id", "left_anti"), "sure-labels")
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    taken = F.lit(False)
    for row in sure.groupBy("pupil", "label").count().collect():  # four rows at most
        taken = taken | ((F.col("pupil") == row["pupil"]) & (F.col("label") == row["label"]) & (place < 1_000_000 * most / row["count"]))
    return sure.where(taken).groupBy("doc_id").agg(
        *(F.max(F.when(F.col("pupil") == pupil, F.col("label"))).alias(pupil) for pupil in ("for_text", "for_about")))


def train_quality_views(docs: DataFrame, labels: DataFrame, labelled: int = LABELLED_ROWS, most: int = PSEUDO_ROWS):
    """Co-train on a bounded sample of labelled documents and on pseudo-labels drawn from all others."""
    spark = docs.sparkSession
    own = docs.select("doc_id", "text", "lang", "source")
    none = F.lit(None).cast("double")
    rated = (labelled_sample(own, labels, "quality", labelled).withColumn("for_text", none).withColumn("for_about", none))
    models = trained(rated, fit_views)
    for _ in range(ROUNDS if models else 0):
        # About four times ``most`` ids, so their broadcast is bounded.
        chosen = stored(pseudo_labels(spark, models, own, labels, most).withColumnRenamed("doc_id", "_id"), "pseudo-labels")
        taught = (own.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
                  .select(*own.columns, F.lit(None).cast("int").alias("label"), "for_text", "for_about"))
        models = trained(rated.unionByName(taught), fit_views)
    return models


def view_probabilities(spark: SparkSession, models, text: Column, lang: Column, source: Column) -> Column:
    """Struct of the probabilities of good quality by content and by metadata of a whole document."""
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("content DOUBLE, about DOUBLE")
    def score(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        tables = [m.dense() for m in shared.value]
        for texts, langs, sources in batches:
            content, about = np.zeros(len(texts)), np.zeros(len(texts))
            for k, (value, lang_, source_) in enumerate(zip(texts, langs, sources)):
                data = encoded(value)
                words = data.split()
                about[k] = tables[1][metadata_buckets(data, words, lang_, source_)].sum()
                if words:
                    content[k] = 100.0 * tables[0][ngram_buckets(data, word_codes(words))].mean()
            yield pd.DataFrame({"content": shared.value[0].probability(content), "about": shared.value[1].probability(about)})

    return score(text, lang, source)


def quality_score(spark: SparkSession, models, text: Column, lang: Column, source: Column) -> Column:
    """Probability of good quality from both views of a whole document: the mean of their log-odds.

    Null and empty texts are judged by their metadata; without a model every score is 1.
    """
    if models is None:
        return F.lit(1.0)
    p = view_probabilities(spark, models, text, lang, source)

    def odds(view: str) -> Column:
        sure = F.greatest(F.lit(1e-9), F.least(F.lit(1 - 1e-9), p.getField(view)))
        return F.log(sure / (1 - sure))

    return 1 / (1 + F.exp(-(odds("content") + odds("about")) / 2))
