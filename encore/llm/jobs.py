"""Jobs over the landed ``documents``, ``pages``, ``labels`` and ``benchmark`` tables.

Each takes (spark, source_dir), applies one operator to the whole table and returns one
row per document or page (per piece for packing).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm import (decontamination, html_text, importance_sampling, language, license_templates, near_duplicates,
                        packing, quality_cotraining, quality_rules, source_audit, toxicity, url_rules, warc)
from encore.llm.labelled import fold
from encore.session import read_table

#: Host and path rules of the crawl filter.
CRAWL_RULES = (
    url_rules.Rule("allow", "com"),
    url_rules.Rule("block", "example.com", "/en/"),
    url_rules.Rule("allow", "www.example.com", "/en/"),
    url_rules.Rule("block", "net", "/es/"),
    url_rules.Rule("block", "net", "/fr/"),
)


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def extract_main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Article text of every page, for building a document table from a crawl."""
    pages = read_table(spark, source_dir, "pages")
    return (pages.select("page_id", "url", html_text.main_text_of(F.col("html")).alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))


def archive_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives, read them back, and list the records found."""
    files = warc.write_archives(read_table(spark, source_dir, "pages"))
    return (warc.read_archives(spark, files, payloads=False)
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"))


def score_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out to measure it."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 5) == 0
    model = toxicity.train_toxicity(docs, read_table(spark, source_dir, "labels"), usable=~held_out)
    scored = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                         toxicity.toxicity_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def identify_language(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; a quarter of the languages given is held out to measure it."""
    docs = read_table(spark, source_dir, "documents")
    held_out = fold("doc_id", 4) == 2
    samples = language.language_samples(docs, usable=~held_out)
    found = language.language_of(spark, samples, F.col("text"))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("_found"))
            .select("doc_id", "held_out", "_found.lang_pred", "_found.score"))


def check_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule counts and the keep decision of every document."""
    docs = read_table(spark, source_dir, "documents")
    model = quality_rules.train_quality(docs, read_table(spark, source_dir, "labels"))
    found = docs.select("doc_id", quality_rules.assess(spark, model, F.col("text")).alias("_found")).select("doc_id", "_found.*")
    failed = quality_rules.base_failed(F.col("n_words"), F.col("n_repeat_words"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"),
                        (~failed & (F.col("quality") >= quality_rules.KEEP_FROM)).alias("kept"), "quality")


def pack_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Places of all documents' token pieces in training sequences of 1024 tokens."""
    return packing.packed_documents(read_table(spark, source_dir, "documents"), tokenizer_file())


def filter_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block every crawled URL."""
    return url_rules.judge_urls(read_table(spark, source_dir, "pages"), CRAWL_RULES)


def find_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and the one to keep of each."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def find_benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = read_table(spark, source_dir, "documents").select("doc_id", "text")
    found = decontamination.benchmark_hits(docs, read_table(spark, source_dir, "benchmark")).select("doc_id", "found.*")
    return found.select(
        "doc_id", "n_words", F.size("hits").cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))


def classify_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by its text and its metadata together."""
    docs = read_table(spark, source_dir, "documents")
    models = quality_cotraining.train_quality_views(docs, read_table(spark, source_dir, "labels"))
    score = quality_cotraining.quality_score(spark, models, F.col("text"), F.col("lang"), F.col("source"))
    return (docs.select("doc_id", score.alias("score"))
            .withColumn("kept", F.col("score") >= quality_cotraining.KEEP_FROM))


def sample_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weight every document by its likeness to the benchmark texts and draw a tenth of them."""
    return importance_sampling.importance_sample(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))


def scan_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document names or is released under."""
    docs = read_table(spark, source_dir, "documents")
    return docs.select("doc_id", license_templates.license_notices(spark, F.col("text")).alias("_found")).select("doc_id", "_found.*")


def audit_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the wording of each source differs from the rest of its language."""
    return source_audit.source_audit(read_table(spark, source_dir, "documents"))
