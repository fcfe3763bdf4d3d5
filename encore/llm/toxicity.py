"""Toxicity scores from word n-grams and skip-grams.

A document's features are its distinct words, word stems, word pairs and pairs with one
word between, hashed into buckets. Stems (the first letters) let one weight cover all the
inflected forms of an insult. FTRL-proximal logistic regression leaves few non-zero weights, which
are broadcast; scoring is then a table lookup per n-gram, with no shuffle.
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
from encore.llm.words import LOWER_WORD_CHARS, combine, encoded, word_codes

BUCKET_BITS = 20
#: Most labelled documents that a model learns from.
TRAINING_ROWS = 8_000
#: First bytes of a word that count as its stems.
STEMS = (5, 7)


def word_features(text: str | None) -> np.ndarray:
    """Buckets (with repeats) of a whole text's words, stems, pairs and one-word skips."""
    words = encoded(text).translate(LOWER_WORD_CHARS).split()
    word = word_codes(words)
    parts = [combine(word)]
    for size in STEMS:
        stem = np.fromiter([crc32(w[:size]) for w in words if len(w) > size], np.uint64)
        parts.append(combine(stem, np.full(len(stem), size, np.uint64)))
    if len(word) > 1:
        parts.append(combine(word[:-1], word[1:]))
    if len(word) > 2:
        parts.append(combine(word[:-2], word[2:], word[2:]))
    return (np.concatenate(parts) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def train(rows: pd.DataFrame) -> linear.LinearModel | None:
    """Weights from rows of (text, label); every fifth row only calibrates. No rows: None."""
    if rows.empty:
        return None
    features = [np.unique(word_features(t)).astype(np.int32) for t in rows["text"]]
    features = [(f, np.ones(len(f), np.float32)) for f in features]
    labels = rows["label"].to_numpy(float)
    check = np.arange(len(labels)) % 5 == 4
    model = linear.fit([f for f, c in zip(features, check) if not c], labels[~check], BUCKET_BITS,
                       passes=3, alpha=1.0, l1=4.0, l2=0.1)
    return linear.calibrate(model, linear.margins(model, [f for f, c in zip(features, check) if c]), labels[check])


def train_toxicity(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                   rows: int = TRAINING_ROWS) -> linear.LinearModel | None:
    """Learn ``labels.toxic`` from a bounded sample of labelled documents."""
    return trained(labelled_sample(docs.select("doc_id", "text"), labels, "toxic", rows, usable), train)


def toxicity_score(spark: SparkSession, model: linear.LinearModel | None, text: Column) -> Column:
    """Probability that a whole text is toxic; 0 for every text if nothing was learned.

    Null and empty texts have no n-grams and get the model's base rate.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        learned = shared.value
        weights = learned.dense() if learned else None
        for texts in batches:
            if learned is None:
                yield pd.Series(np.zeros(len(texts)))
                continue
            margin = np.zeros(len(texts))
            for k, value in enumerate(texts):
                buckets = word_features(value)
                buckets = np.unique(buckets[weights[buckets] != 0])
                margin[k] = weights[buckets].sum()
            yield pd.Series(learned.probability(margin))

    return score(text)
