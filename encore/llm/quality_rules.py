"""Document quality: countable rules, then a classifier of word and character n-grams.

The rules need whole-text counts (words, symbols, repeated lines, repeated three-word
windows). Texts that pass them are judged by a logistic regression over hashed word pairs
and four-byte character windows, trained on labelled documents and calibrated on labelled
rows that it did not learn from.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import linear
from encore.llm.labelled import labelled_sample, trained
from encore.llm.words import combine, encoded, word_codes

BUCKET_BITS = 18
#: Most labelled documents that a model learns from.
TRAINING_ROWS = 6_000
#: Smallest probability of good quality that keeps a document.
KEEP_FROM = 0.5
#: Fewest words, and largest percentage of words in repeated windows, of a usable text.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SPACES = re.compile(r"[\t-\r ]")
_SYMBOLS = re.compile(r"[#*$%&|<>]")

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(codes: np.ndarray, width: int = 3) -> int:
    """Words inside a ``width``-word window that occurs at least twice, first one included."""
    if len(codes) <= width:
        return 0
    windows = len(codes) - width + 1
    _, number, count = np.unique(combine(*(codes[k:windows + k] for k in range(width))),
                                 return_inverse=True, return_counts=True)
    repeated = np.append(count[number] > 1, np.zeros(width - 1, bool))
    covered = repeated.copy()
    for k in range(1, width):
        covered[k:] |= repeated[:-k]
    return int(covered.sum())


def counts(text: str | None, words: list[bytes], codes: np.ndarray) -> tuple[int, int, int, int, int]:
    """The five rule counts of a whole text; a missing text has none of anything."""
    if not isinstance(text, str) or not words:
        return 0, 0, len(_SYMBOLS.findall(text)) if isinstance(text, str) else 0, 0, 0
    lines = [line for line in encoded(text).split(b"\n") if line and not line.isspace()]
    return (len(words), len(text) - len(_SPACES.findall(text)), len(_SYMBOLS.findall(text)),
            len(lines) - len(set(lines)), repeated_words(codes))


def ngram_buckets(data: bytes, codes: np.ndarray) -> np.ndarray:
    """Buckets (with repeats) of a text's words, word pairs and four-byte windows."""
    parts = [(combine(codes) >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32)]
    if len(codes) > 1:
        pair = combine(codes[:-1], codes[1:])
        pair[codes[:-1] == codes[1:]] = 0  # a word said twice is one feature, whatever the word
        parts.append((pair >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32))
    for start in range(min(4, max(len(data) - 3, 0))):
        windows = np.frombuffer(data, "<u4", (len(data) - start) // 4, start)
        parts.append((windows * np.uint32(0x9E3779B1)) >> np.uint32(32 - BUCKET_BITS))
    return np.concatenate(parts)


def ngram_row(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """A text as distinct buckets with their percentage of all its n-grams."""
    data = encoded(text)
    buckets, count = np.unique(ngram_buckets(data, word_codes(data.split())), return_counts=True)
    return buckets.astype(np.int32), (100.0 * count / max(count.sum(), 1)).astype(np.float32)


def train(rows: pd.DataFrame) -> linear.LinearModel | None:
    """Weights from rows of (text, label); every fifth row only calibrates. No rows: None."""
    if rows.empty:
        return None
    features, labels = [ngram_row(t) for t in rows["text"]], rows["label"].to_numpy(float)
    check = np.arange(len(labels)) % 5 == 4
    model = linear.fit([f for f, c in zip(features, check) if not c], labels[~check], BUCKET_BITS,
                       passes=2, alpha=0.3, l1=0.2, l2=0.01)
    return linear.calibrate(model, linear.margins(model, [f for f, c in zip(features, check) if c]), labels[check])


def train_quality(docs: DataFrame, labels: DataFrame, usable: Column | None = None,
                  rows: int = TRAINING_ROWS) -> linear.LinearModel | None:
    """Learn ``labels.quality`` from a bounded sample of labelled documents."""
    return trained(labelled_sample(docs.select("doc_id", "text"), labels, "quality", rows, usable), train)


def assess(spark: SparkSession, model: linear.LinearModel | None, text: Column) -> Column:
    """Struct of the rule counts and ``quality``, the calibrated probability of good quality.

    Null and empty texts count zero of everything. If nothing was learned, ``quality`` is 1
    and the rules alone decide.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(f"{COUNTS}, quality double")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        learned = shared.value
        weights = learned.dense() if learned else None
        for texts in batches:
            found, margin = [], np.zeros(len(texts))
            for k, value in enumerate(texts):
                data = encoded(value)
                words = data.split()
                codes = word_codes(words)
                found.append(counts(value, words, codes))
                if learned and words:
                    margin[k] = 100.0 * weights[ngram_buckets(data, codes)].mean()
            table = pd.DataFrame(found, columns=[c.split()[0] for c in COUNTS.split(", ")])
            table["quality"] = learned.probability(margin) if learned else 1.0
            yield table

    return judge(text)


def base_failed(n_words: Column, n_repeat_words: Column) -> Column:
    """Whether the rules alone reject a text: too short, or mostly repeated windows."""
    return (n_words < LEAST_WORDS) | (100 * n_repeat_words > MOST_REPEATED * n_words)
