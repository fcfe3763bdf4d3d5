"""Bounded samples of labelled documents, and models trained on them in one task."""

from __future__ import annotations

import pickle
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column | str, folds: int) -> Column:
    """Fold of a document, 0 to ``folds`` - 1, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % folds


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int, usable: Column | None = None) -> DataFrame:
    """At most ``rows`` labelled documents, spread evenly by a hash of their ids.

    A label counts if it is 0 or 1; an id labelled twice takes the larger label. Only the
    chosen ids (``rows`` at most, so their broadcast is bounded) meet the texts.
    """
    chosen = labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
    if usable is not None:
        chosen = chosen.where(usable)
    chosen = (chosen.groupBy("doc_id").agg(F.max(label).cast("int").alias("_label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    chosen = chosen.select(F.col("doc_id").alias("_id"), "_label")
    return (docs.join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))
            .select(*docs.columns, F.col("_label").alias("label")))


def trained(sample: DataFrame, train: Callable[[pd.DataFrame], object]):
    """Run ``train`` over a bounded sample in one task and bring back its small result.

    An empty sample may have no task at all; ``train`` then gets an empty table here.
    """
    def work(batches):
        parts = list(batches)
        rows = pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(columns=columns)
        yield pd.DataFrame({"model": [pickle.dumps(train(rows))]})

    columns = sample.columns
    ordered = sample.repartition(1).sortWithinPartitions(F.xxhash64("doc_id"), F.xxhash64("text"))
    found = ordered.mapInPandas(work, "model binary").first()
    return train(pd.DataFrame(columns=columns)) if found is None else pickle.loads(found["model"])
