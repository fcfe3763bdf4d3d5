"""The warehouse: seven Parquet catalog tables, loaded by staging then transforming.

Tables live in one Spark database whose folder is below the shared root
(``spark.checkpoint.dir``). ``songplays`` and ``songs`` are bucketed by song_id with
equal bucket counts, so joining them needs no shuffle; tables with a sort key are
written sorted so Parquet statistics can skip blocks.

Every write gives a table a new *part*: a partition with a folder of its own that no later
write touches. A log says which parts each table consists of. One entry of it, one small
file, takes effect at once for all tables it names, so a stop at any moment leaves every
table as it was before or after the entry, and a new process finds that state in the files.
Loads commit table by table: a failing table keeps earlier ones and stops later ones.
Corrections write new parts and switch to them in one entry. One process writes at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from encore.operators.integrity import require_not_null, with_row_id
from encore.operators.star import (build_artists, build_songplays, build_songs, build_time,
                                   build_users)
from encore.schemas import STAR_ORDER, TABLE_ORDER, TABLE_SPECS, TableSpec
from encore.session import delete_folder, new_run_dir, read_if_present, remember_folder


_GENERATIONS = "number INT, folder STRING, buckets INT"
_LOG = "entry INT, note STRING, table_name STRING, part INT, live BOOLEAN, last_id BIGINT"
STAGING = ("staging_events", "staging_songs")


def _ddl_type(dt) -> str:
    return dt.simpleString().upper()


class Warehouse:
    """A star-schema warehouse in its own database below ``root``.

    ``buckets`` is the bucket count of the clustered tables; size it so one bucket of
    the fact table stays near a few hundred megabytes at the target scale.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, buckets: int | None = None,
                 database: str | None = None):
        self.spark = spark
        self.root = (root or new_run_dir(spark, "warehouse")).rstrip("/")
        self.buckets = int(buckets or spark.conf.get("spark.sql.shuffle.partitions"))
        self.database = database or f"warehouse_{uuid.uuid4().hex[:12]}"
        self.generation = None
        self._log: list[Row] = []
        self._last_part = 0

    # -- catalog ---------------------------------------------------------------------
    def qualified(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.rows(name, self.parts(name)).select(*TABLE_SPECS[name].columns)

    def rows(self, name: str, parts: Iterable[int]) -> DataFrame:
        """Rows of some parts of a table, with the column ``part``."""
        return self.spark.table(self.qualified(name)).where(F.col("part").isin(sorted(parts)))

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name, self.database)

    def _create(self, spec: TableSpec) -> None:
        cols = ", ".join(
            f"`{f.name}` {_ddl_type(f.dataType)}" for f in spec.schema.fields)
        layout = ""
        if spec.bucket_by:
            layout = f" CLUSTERED BY (`{spec.bucket_by}`)"
            if spec.sort_by:
                layout += f" SORTED BY (`{spec.sort_by}`)"
            layout += f" INTO {self.buckets} BUCKETS"
        self.spark.sql(f"CREATE TABLE {self.qualified(spec.name)} ({cols}, part INT) USING parquet "
                       f"PARTITIONED BY (part){layout} LOCATION '{self.generation}/{spec.name}'")

    def reset(self) -> "Warehouse":
        """Drop the tables with their data and create them empty in a new generation folder.

        Data that another process wrote is only dropped from the catalog: this one deletes
        nothing that it did not write, and ``leftovers`` lists what remains.
        """
        number = self._generations().agg(F.max("number")).first()[0] or 0
        before, self._log, self._last_part = self.generation, [], 0
        self._register(f"{self.root}/gen-{uuid.uuid4().hex[:8]}")
        remember_folder(self.generation)
        (self.spark.createDataFrame([(number + 1, self.generation, self.buckets)], _GENERATIONS)
         .coalesce(1).write.mode("append").parquet(f"{self.root}/generations"))
        if before:
            delete_folder(self.spark, before)
        return self

    def open(self) -> "Warehouse":
        """Register the tables stored below ``root``; create them only if there are none.

        The folder keeps a list of its generations, and each generation its log, so a new
        process with an empty catalog finds the tables that an earlier one filled.
        """
        last = self._generations().orderBy(F.desc("number")).first()
        if last is None:
            return self.reset()
        self.buckets = last["buckets"]
        self._log = read_if_present(self.spark, f"{last['folder']}/log", _LOG).orderBy("entry").collect()
        # Numbers of parts that were written but never committed are not used again.
        self._last_part = max((r["part"] for r in self._log), default=0) + 1_000
        self._register(last["folder"])
        return self

    def _generations(self) -> DataFrame:
        return read_if_present(self.spark, f"{self.root}/generations", _GENERATIONS)

    def _register(self, generation: str) -> None:
        """Point the catalog at a generation's folders. Tables are external: no file is touched."""
        # Dropping a database may delete its folder, so no table lies in there.
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION '{self.root}/database'")
        self.generation = generation
        for name, spec in TABLE_SPECS.items():
            self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(name)}")
            self._create(spec)
            parts = " ".join(f"PARTITION (part={part})" for part in self.parts(name))
            if parts:
                self.spark.sql(f"ALTER TABLE {self.qualified(name)} ADD IF NOT EXISTS {parts}")

    def counts(self) -> DataFrame:
        """One row per table with its row count (one small aggregate per table)."""
        parts = [self.table(n).agg(F.count(F.lit(1)).alias("n_rows"))
                 .select(F.lit(n).alias("table_name"), "n_rows") for n in TABLE_ORDER]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    # -- parts and their log ---------------------------------------------------------
    def parts(self, name: str) -> list[int]:
        """The parts a table consists of."""
        live = {}
        for row in self._log:
            if row["table_name"] == name:
                live[row["part"]] = row["live"]
        return sorted(part for part, kept in live.items() if kept)

    def added(self, note: str, name: str) -> list[int]:
        """The parts of a table that entries with this note added and no later entry removed."""
        given = {r["part"] for r in self._log if r["note"] == note and r["table_name"] == name and r["live"]}
        return [part for part in self.parts(name) if part in given]

    def write(self, name: str, rows: DataFrame, keep_ids: bool = False) -> int:
        """Write rows as a new part, which no table shows before it is committed.

        Ids, checks and layout come from the table's spec. Rows of a bucketed table are first
        gathered by bucket, so a load writes few files per bucket, not one per task and bucket;
        large buckets, such as a hot song's, are split by their measured size. New ids come
        last, after every shuffle; ``keep_ids`` keeps those the rows have.
        """
        spec = TABLE_SPECS[name]
        if spec.bucket_by:
            gathered = rows.withColumn("_bucket", F.pmod(F.hash(spec.bucket_by), F.lit(self.buckets)))
            rows = gathered.hint("rebalance", "_bucket").drop("_bucket")
        elif spec.sort_by:
            # The other columns share the rows of a very frequent key out among tasks.
            others = [c for c in spec.columns if c not in (spec.sort_by, spec.id_column)]
            rows = rows.repartitionByRange(spec.sort_by, *others).sortWithinPartitions(spec.sort_by)
        if spec.id_column and not keep_ids:
            known = [r["last_id"] for r in self._log if r["table_name"] == name and r["last_id"] is not None]
            rows = with_row_id(rows, spec.id_column, max(known, default=-1) + 1)
        rows = require_not_null(rows.select(*spec.columns), spec.required, name)
        self._last_part += 1
        remember_folder(self._folder(name, self._last_part))
        rows.withColumn("part", F.lit(self._last_part)).write.insertInto(self.qualified(name))
        return self._last_part

    def _folder(self, name: str, part: int) -> str:
        return f"{self.generation}/{name}/part={part}"

    def commit(self, added: list[tuple[str, int]], removed: Iterable[tuple[str, int]] = (), note: str = "") -> None:
        """Switch tables to new parts, and away from old ones, in one entry of the log.

        Both lists hold (table, part). Files of removed parts are deleted afterwards.
        """
        removed = list(removed)
        entry = self._log[-1]["entry"] + 1 if self._log else 1
        lines = [(entry, note, name, part, False, None) for name, part in removed]
        for name, part in added:
            key = TABLE_SPECS[name].id_column
            last = self.rows(name, [part]).agg(F.max(key)).first()[0] if key else None
            lines.append((entry, note, name, part, True, last))
        if not lines:
            return
        table = self.spark.createDataFrame(lines, _LOG).coalesce(1)
        table.write.mode("append").parquet(f"{self.generation}/log")
        self._log += [Row(**dict(zip(table.columns, line))) for line in lines]
        for name, part in removed:
            self.spark.sql(f"ALTER TABLE {self.qualified(name)} DROP IF EXISTS PARTITION (part={part})")
            delete_folder(self.spark, self._folder(name, part))

    def leftovers(self) -> list[str]:
        """Folders of replaced parts and dropped generations that other processes wrote.

        A process deletes only what it wrote itself. Whoever keeps the storage deletes these.
        """
        old = [r["folder"] for r in self._generations().where(F.col("folder") != self.generation).collect()]
        gone = {(r["table_name"], r["part"]) for r in self._log} - {(n, p) for n in TABLE_SPECS for p in self.parts(n)}
        folders = old + sorted(self._folder(name, part) for name, part in gone)
        return [f for f in folders if self._present(f)]

    def _present(self, folder: str) -> bool:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path)

    # -- writing ---------------------------------------------------------------------
    def append(self, name: str, rows: DataFrame, note: str = "") -> None:
        """Append rows to a table in one job and commit them."""
        self.commit([(name, self.write(name, rows))], note=note)

    def replace(self, name: str, rows: DataFrame) -> None:
        """Let ``rows``, which may read the table itself, take the place of all its rows."""
        old = [(name, part) for part in self.parts(name)]
        self.commit([(name, self.write(name, rows, keep_ids=True))], old)

    def take_back(self, note: str) -> None:
        """Remove all that the entries with this note added, in one step."""
        self.commit([], [(name, part) for name in TABLE_SPECS for part in self.added(note, name)])

    # -- loading ---------------------------------------------------------------------
    def stage(self, events: DataFrame, songs: DataFrame | None, note: str = "") -> None:
        """Append typed events and catalogue rows to staging (staging is never cleared)."""
        tables = {"staging_events": events} | ({} if songs is None else {"staging_songs": songs})
        self.commit([(name, self.write(name, rows)) for name, rows in tables.items()], note=note)

    def unfinished(self) -> list[str]:
        """Star tables not committed since staging last grew, in build order."""
        last = {r["table_name"]: r["entry"] for r in self._log if r["live"]}
        staged = max(last.get(name, 0) for name in STAGING)
        return [name for name in STAR_ORDER if last.get(name, -1) < staged]

    def build(self, name: str, mode: str = "incremental") -> DataFrame:
        """The rows one star table would append, from current staging and stored tables."""
        events, songs = self.table("staging_events"), self.table("staging_songs")
        existing = self.table(name)
        if name == "songplays":
            return build_songplays(events, songs, existing, mode)
        if name == "users":
            return build_users(events, existing)
        if name == "songs":
            return build_songs(songs, existing)
        if name == "artists":
            return build_artists(songs, existing)
        if name == "time":
            return build_time(self.table("songplays"), existing, mode)
        raise ValueError(name)

    def transform(self, mode: str = "incremental", tables=STAR_ORDER, note: str = "") -> None:
        """Build and append the star tables in order, each in its own committed job."""
        for name in tables:
            self.append(name, self.build(name, mode), note)

    def run(self, events: DataFrame, songs: DataFrame | None, mode: str = "incremental", note: str = "") -> None:
        """A full load: stage both feeds, then transform."""
        self.stage(events, songs, note)
        self.transform(mode, note=note)

    def resume(self) -> None:
        """Finish an incremental load that stopped between tables, however it was staged.

        Tables committed since staging last grew are left alone. A write that stopped before
        its entry in the log is as if it had never been, so the result equals an uninterrupted load.
        """
        self.transform("incremental", self.unfinished())
