"""From raw documents to packed training sequences.

Each stage takes (spark, docs, source_dir), works on all that the stage before it kept and
returns the columns of ``documents``; the last returns where every token piece goes.
Between stages the documents are written to the shared folder and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import decontamination, near_duplicates, packing, quality_cotraining, toxicity
from encore.llm.jobs import tokenizer_file
from encore.llm.storage import stored
from encore.session import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the co-trained quality classifier rejects."""
    models = quality_cotraining.train_quality_views(docs, read_table(spark, source_dir, "labels"))
    score = quality_cotraining.quality_score(spark, models, docs["text"], docs["lang"], docs["source"])
    return docs.where(score >= quality_cotraining.KEEP_FROM)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that the toxicity model flags."""
    model = toxicity.train_toxicity(docs, read_table(spark, source_dir, "labels"))
    return docs.where(toxicity.toxicity_score(spark, model, docs["text"]) < 0.5)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of every group of near duplicates, from a similarity of 0.8.

    Rows that repeat a doc_id are one document; rows without a doc_id stay.
    """
    found = near_duplicates.near_duplicates(docs, percent=80)
    dropped = found.where(~F.col("kept")).select(F.col("doc_id").alias("_dropped")).distinct()
    repeated = found.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select(F.col("doc_id").alias("_repeated"))
    stay = docs.join(dropped, docs["doc_id"] == F.col("_dropped"), "left_anti")
    once = stay.join(repeated, docs["doc_id"] == F.col("_repeated"), "left_anti")
    more = stay.join(repeated, docs["doc_id"] == F.col("_repeated"), "left_semi").dropDuplicates(["doc_id"])
    return once.unionByName(more)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    found = decontamination.benchmark_hits(docs, read_table(spark, source_dir, "benchmark"), name="_benchmark_hits")
    return found.where(F.size("_benchmark_hits.hits") == 0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return packing.packed_documents(docs, tokenizer_file())


STAGES = [
    ("quality classifier", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
