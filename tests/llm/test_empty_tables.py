"""Every training-data job and the corpus pipeline on empty tables and without labels."""

from __future__ import annotations

import pytest

import corpus_pipeline
from encore.llm import jobs
from encore.session import new_run_dir, read_table

JOBS = [jobs.extract_main_text, jobs.archive_pages, jobs.score_toxicity, jobs.identify_language, jobs.check_quality,
        jobs.pack_documents, jobs.filter_urls, jobs.find_near_duplicates, jobs.find_benchmark_leaks, jobs.classify_quality,
        jobs.sample_like_benchmark, jobs.scan_licenses, jobs.audit_sources, corpus_pipeline.run]


def _copy(spark, small, keep=()):
    folder = new_run_dir(spark, "tables")
    for name in ("documents", "pages", "labels", "benchmark"):
        table = read_table(spark, small, name)
        (table if name in keep else table.limit(0)).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture(scope="module")
def empty(spark, small):
    return _copy(spark, small)


@pytest.fixture(scope="module")
def unlabelled(spark, small):
    return _copy(spark, small, ("documents", "benchmark"))


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_empty_tables_give_no_rows(spark, empty, job):
    assert job(spark, empty).count() == 0


def test_without_labels_nothing_is_rejected(spark, small, unlabelled):
    total = read_table(spark, small, "documents").count()
    assert jobs.score_toxicity(spark, unlabelled).where("predicted = 0").count() == total
    assert jobs.classify_quality(spark, unlabelled).where("kept").count() == total
    checked = jobs.check_quality(spark, unlabelled)
    assert checked.count() == total and checked.where("kept = base_failed").count() == 0
    assert corpus_pipeline.run(spark, unlabelled).count() > 0
