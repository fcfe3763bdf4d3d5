"""Approximate and stateful jobs meet their stated bounds and laws on sample data."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F
from encore.plans import loads, staging


def test_ledger_staging_equals_one_staging(spark, small):
    ledger = loads.incremental_load_new_files(spark, small).collect()
    staged = staging.stage_log_lines(spark, small).count()
    assert sum(r["n_staged"] for r in ledger) == staged
    assert sum(r["n_rejected"] for r in ledger) == staging.quarantine_log_lines(spark, small).count()


def test_delivery_diff_statuses(spark, data_dir):
    d = os.path.join(data_dir, "sf0.01")
    diff = staging.song_delivery_diff(spark, d).collect()
    cat = spark.read.parquet(os.path.join(d, "song_catalogue.parquet")).collect()
    ids = {r["song_id"] for r in cat}
    tuples = {(r["song_id"], r["title"], r["artist_id"], r["year"], r["duration"]) for r in cat}
    assert diff
    for r in diff:
        t = (r["song_id"], r["title"], r["artist_id"], r["year"], r["duration"])
        want = "new" if r["song_id"] not in ids else ("unchanged" if t in tuples else "changed")
        assert r["status"] == want
    assert len({tuple(r[:5]) for r in diff}) == len(diff)


def test_monthly_export_replaces_only_written_months(spark, small):
    from encore.plans.star import songplays
    from encore.session import new_run_dir
    sp = songplays(spark, small).withColumn("songplay_id", F.lit(1).cast("long"))
    path = new_run_dir(spark, "export-test")
    loads.export_by_month(sp, path)
    first = spark.read.parquet(path).groupBy("year", "month").count().collect()
    one_day = sp.where(F.to_date("start_time") == F.lit("2024-10-15").cast("date"))
    n_day = one_day.count()
    loads.export_by_month(one_day, path)
    after = {(r[0], r[1]): r[2] for r in spark.read.parquet(path).groupBy("year", "month").count().collect()}
    for r in first:
        assert after[(r[0], r[1])] == (n_day if r[1] == 10 else r[2])
