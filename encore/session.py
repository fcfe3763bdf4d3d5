"""Session-level helpers: where jobs keep shared files, and reading source tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Warehouse tables, checkpoints, ledgers and models live below it, so every
    executor can reach them and they survive the loss of any one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and spark.sparkContext.master.startswith("local"):
        # A single-machine session (tests, a laptop) may leave the setting unset;
        # its one process can then share a fresh folder of its own. A cluster
        # session must name a folder every executor reaches.
        root = tempfile.mkdtemp(prefix="encore-run-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: jobs need a shared folder for "
            "tables and checkpoints")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder below the shared root for one run of a job."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


#: Folders that this process has written, the only ones it may delete.
_written: set[str] = set()


def remember_folder(path: str) -> None:
    """Note a folder that this process writes, so ``delete_folder`` may remove it later."""
    _written.add(path.rstrip("/"))


def delete_folder(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this process wrote it; False leaves it to whoever keeps the storage."""
    if path.rstrip("/") not in _written:
        return False
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    _written.discard(path.rstrip("/"))
    return True


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext`` checkpoints at the shared root (for ``DataFrame.checkpoint``)."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/rdd-checkpoints")


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored Parquet folder with its partition columns; empty with ``schema`` if nothing is there.

    Only a missing or still empty folder counts as empty; any other failure is raised.
    """
    try:
        return spark.read.option("basePath", path).parquet(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return spark.createDataFrame([], schema)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
