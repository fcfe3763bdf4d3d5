"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

from encore.operators import star as operators_star
from encore.operators.star import build_songs, build_songplays
from encore.plans import activity, star
from encore.plans.warehouse import Warehouse
from encore.sources.tables import listen_log, song_catalogue


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bucketed_fact_to_song_join_needs_no_shuffle(spark, small):
    wh = Warehouse(spark, buckets=4).reset()
    wh.append("songplays", star.songplays(spark, small))
    wh.append("songs", build_songs(song_catalogue(spark, small)))
    joined = wh.table("songplays").join(wh.table("songs"), "song_id")
    joined.collect()
    p = plan(joined)
    assert "SortMergeJoin" in p or "BroadcastHashJoin" in p
    assert "Exchange hashpartitioning(song_id" not in p


def test_filters_and_columns_reach_the_scan(spark, small):
    p = plan(build_songplays(listen_log(spark, small), song_catalogue(spark, small)))
    assert "PushedFilters: [IsNotNull(page), EqualTo(page,NextSong)" in p
    late = plan(activity.late_arrivals(spark, small))
    assert "ReadSchema: struct<ts:bigint,src_file:string>" in late


def test_top_k_limits_before_the_shuffle(spark, small):
    assert "WindowGroupLimit" in plan(activity.top_songs_by_level(spark, small))


def test_the_fact_build_holds_no_hot_song_in_memory(spark, small):
    keep = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        p = plan(star.songplays(spark, small))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", keep)
    assert "ShuffledHashJoin" in p and "SortMergeJoin" not in p


def test_more_plays_are_compared_in_more_tasks(spark, small, monkeypatch):
    monkeypatch.setattr(operators_star, "ROWS_PER_TASK", 50)
    facts = star.songplays(spark, small)
    n_plays = listen_log(spark, small).where("page = 'NextSong'").count()
    assert n_plays > 50 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert f", {-(-n_plays // 50)}), REPARTITION_BY_NUM" in plan(facts)
    assert facts.count() == facts.distinct().count()


def test_rows_per_task_hold_with_many_shuffle_partitions(spark):
    facts = spark.range(100).selectExpr(*[f"id AS {c}" for c in operators_star.SONGPLAY_COLUMNS])
    n_tasks = spark.sparkContext.defaultParallelism + 1
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "200")
        p = plan(operators_star.distinct_facts(facts, n_tasks * operators_star.ROWS_PER_TASK))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    assert f", {n_tasks}), REPARTITION_BY_NUM" in p


def test_missed_plays_are_dealt_out_before_they_are_compared(spark, small):
    p = plan(operators_star.unmatched_plays(listen_log(spark, small), song_catalogue(spark, small)))
    assert "REPARTITION_BY_COL" in p and "ShuffledHashJoin" in p and "SortMergeJoin" not in p


def test_details_join_stored_buckets_without_sorting_or_shuffling_plays(spark, small):
    wh = Warehouse(spark, buckets=4).reset()
    wh.append("songplays", star.songplays(spark, small))
    wh.append("songs", build_songs(song_catalogue(spark, small)))
    artists = spark.createDataFrame([("A1", "Ann")], "artist_id STRING, name STRING")
    p = plan(star.plays_with_details(wh.table("songplays"), wh.table("songs"), artists))
    assert "ShuffledHashJoin [song_id" in p
    assert "Exchange hashpartitioning(song_id" not in p
