"""Raw JSON feeds read straight from a folder tree of files.

``json_lines_from_files`` reads every file below a prefix (nested folders included,
no schema inference) and returns one row per line with the file path, its 1-based
line number and the file's modification time as landed_at; these rows feed the
staging jobs exactly like a landed ``log_lines`` table. Large files are read in splits by
many tasks, so a file may be larger than the memory of any of them.

``path_map_from_file`` reads a JSONPaths file: one object whose "jsonpaths" key lists
the paths in staged column order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.functions.timefns import instant_to_ntz


def json_lines_from_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of every file under ``path``: src_file, line_no, landed_at, line.

    A task numbers the rows it reads, so a line's place in its split follows from the split's
    first number. The lines of a file's earlier splits are added from a table with one row
    per split. Lines end with a line feed; a carriage return before it is dropped.
    """
    read = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(path)
            .select(F.col("_metadata.file_path").alias("src_file"), F.col("_metadata.file_block_start").alias("_split"),
                    instant_to_ntz(F.col("_metadata.file_modification_time")).alias("landed_at"),
                    F.monotonically_increasing_id().alias("_at"), F.regexp_replace("value", "\r$", "").alias("line")))
    splits = read.groupBy("src_file", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
    earlier = Window.partitionBy("src_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.withColumn("_before", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)))
    return (read.join(splits, ["src_file", "_split"])
            .select("src_file", (F.col("_before") + F.col("_at") - F.col("_first") + 1).cast("int").alias("line_no"), "landed_at", "line"))


def path_map_from_file(spark: SparkSession, path: str) -> list[tuple[int, str]]:
    """(position, path) pairs from a JSONPaths file; it holds a handful of entries."""
    doc = spark.read.option("wholetext", True).text(path).select(
        F.from_json("value", "jsonpaths ARRAY<STRING>").alias("d")).first()
    if doc is None or doc["d"] is None or doc["d"]["jsonpaths"] is None:
        raise ValueError(f"no jsonpaths list in {path}")
    return [(i + 1, p) for i, p in enumerate(doc["d"]["jsonpaths"])]
