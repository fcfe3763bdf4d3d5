"""A stored warehouse is found again by a process whose catalog knows nothing of it."""

from __future__ import annotations

from encore.plans.warehouse import Warehouse
from encore.schemas import TABLE_ORDER
from encore.session import new_run_dir
from encore.sources.tables import song_catalogue, staged_log


def test_open_registers_stored_tables_and_appends(spark, small):
    root = new_run_dir(spark, "reopened")
    first = Warehouse(spark, root=root, buckets=4).reset()
    first.run(staged_log(spark, small), song_catalogue(spark, small))
    before = {r["table_name"]: r["n_rows"] for r in first.counts().collect()}
    assert before["songplays"] > 0
    for name in TABLE_ORDER:
        spark.sql(f"DROP TABLE {first.qualified(name)}")
    spark.sql(f"DROP DATABASE `{first.database}` CASCADE")

    again = Warehouse(spark, root=root).open()
    assert again.buckets == 4
    assert {r["table_name"]: r["n_rows"] for r in again.counts().collect()} == before

    again.run(staged_log(spark, small), song_catalogue(spark, small))
    after = {r["table_name"]: r["n_rows"] for r in again.counts().collect()}
    assert after["staging_events"] == 2 * before["staging_events"]
    assert after["songplays"] == before["songplays"]


def test_open_creates_tables_where_none_are_stored(spark):
    fresh = Warehouse(spark, root=new_run_dir(spark, "fresh")).open()
    assert all(r["n_rows"] == 0 for r in fresh.counts().collect())
