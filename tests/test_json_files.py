"""Staging from folders of raw JSON files equals staging from the landed line tables."""

from __future__ import annotations

import json
import os
import tempfile

from pyspark.sql import functions as F

from encore.plans.staging import StagingRun, stage_from_folders
from encore.plans.warehouse import Warehouse
from encore.schemas import STAGING_EVENT_COLUMNS, STAGING_SONG_COLUMNS
from encore.sources.json_files import json_lines_from_files
from encore.sources.json_lines import read_path_map
from encore.sources.tables import log_jsonpaths, log_lines, song_files
from tests.test_staging import PATHS


def _write_tree(spark, small, root):
    """Write the sample's raw lines and song bodies back out as nested files."""
    lines = log_lines(spark, small).orderBy("src_file", "line_no").collect()
    files = {}
    for r in lines:
        files.setdefault(r["src_file"], []).append(r["line"])
    for name, body in files.items():
        p = os.path.join(root, "logs", name)
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write("\n".join(body) + "\n")
    for r in song_files(spark, small).dropDuplicates(["src_file"]).collect():
        p = os.path.join(root, "songs", r["src_file"])
        os.makedirs(os.path.dirname(p), exist_ok=True)
        with open(p, "w", encoding="utf-8") as fh:
            fh.write(r["body"])
    paths = [p for _, p in read_path_map(log_jsonpaths(spark, small))]
    with open(os.path.join(root, "jsonpaths.json"), "w") as fh:
        json.dump({"jsonpaths": paths}, fh)


def test_folders_stage_like_tables(spark, small):
    root = tempfile.mkdtemp(prefix="json-tree-")
    _write_tree(spark, small, root)
    from_files = stage_from_folders(spark, Warehouse(spark, buckets=4).reset(), f"{root}/logs",
                                    f"{root}/jsonpaths.json", f"{root}/songs")
    from_tables = StagingRun(Warehouse(spark, buckets=4).reset())
    from_tables.stage_events(log_lines(spark, small), read_path_map(log_jsonpaths(spark, small)))
    from_tables.stage_songs(song_files(spark, small).dropDuplicates(["src_file"]))
    for table, cols in (("staging_events", STAGING_EVENT_COLUMNS), ("staging_songs", STAGING_SONG_COLUMNS)):
        a = from_files.warehouse.table(table).select(*cols)
        b = from_tables.warehouse.table(table).select(*cols)
        assert a.count() == b.count() > 0
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    qa = from_files.quarantine("log_lines").select("reason", "line")
    qb = from_tables.quarantine("log_lines").select("reason", "line")
    assert qa.exceptAll(qb).count() == 0 and qb.exceptAll(qa).count() == 0
    assert from_files.quarantine("log_lines").where(F.col("src_file").contains("/logs/")).count() == qa.count()


def test_lines_of_split_files_keep_their_numbers(spark):
    root = tempfile.mkdtemp(prefix="split-lines-")
    bodies = {"a/long.json": [f"{k} " + "é" * (k % 90) for k in range(3_000)], "b.json": ["", "x\ty", "", "last"], "empty.json": []}
    for name, lines in bodies.items():
        os.makedirs(os.path.dirname(os.path.join(root, name)), exist_ok=True)
        with open(os.path.join(root, name), "w", encoding="utf-8", newline="") as fh:
            fh.write("".join(line + ("\r\n" if k % 3 else "\n") for k, line in enumerate(lines)))
    keep = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
        read = json_lines_from_files(spark, root)
        assert read.select("src_file").where("src_file LIKE '%long%'").rdd.getNumPartitions() > 5
        got = {(r["src_file"].split(root + "/")[1], r["line_no"]): r["line"] for r in read.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", keep)
    assert got == {(name, k): line for name, lines in bodies.items() for k, line in enumerate(lines, 1)}


def test_a_file_of_blank_lines_is_listed_as_loaded(spark):
    lines = spark.createDataFrame([("f", 1, "  "), ("f", 2, "")], "src_file STRING, line_no INT, line STRING")
    run = StagingRun(Warehouse(spark, buckets=4).reset())
    run.stage_events(lines, PATHS)
    assert [tuple(r)[1:] for r in run.warehouse.table("loaded_files").collect()] == [("f", None, 0, 0)]
    assert run.unloaded(lines, "log_lines").isEmpty()
