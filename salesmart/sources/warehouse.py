"""Warehouse storage: staging and mart tables as versioned Parquet folders under one root.

Parquet has no MERGE, and a plan must not overwrite the folder it reads.
Every table therefore lives in numbered version folders
(``{table}/v=00000001``, ``v=00000002``, ...).  Replacing a table writes
the next version while the current one is still being read, and readers
only ever see versions whose commit marker (``_SUCCESS``) exists, so a
replace is atomic for them.  Appends go into the current version.  Nothing
a load writes deletes earlier data: old versions stay on the store until
an operator prunes them.

Staging tables are partitioned by ``load_date`` and by ``run``: staging a
batch writes a new run folder under that load date, and a batch reads as
its latest run, so restaging a day replaces it without removing the old
files.  The sales fact is partitioned by month.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .. import schemas
from ..operators.calendar import build_calendar

STAGING_TABLES = {**schemas.STAGED, "events_log": schemas.EVENTS_LOG, "quarantined_orders": schemas.QUARANTINE}
MART_TABLES = {
    "d_city": schemas.D_CITY,
    "d_customer": schemas.D_CUSTOMER,
    "d_item": schemas.D_ITEM,
    "f_sales": schemas.F_SALES,
    "f_customer_retention": schemas.F_RETENTION,
    "load_history": schemas.LOAD_HISTORY,
    "sequences": schemas.SEQUENCES,
    "open_days": schemas.OPEN_DAYS,
    "weekly_city_revenue": schemas.WEEKLY_CITY_REVENUE,
}
#: Tables that only ever grow; they are never rewritten by a load.
APPEND_ONLY = {"events_log", "load_history", "f_sales"}
BATCHED = {*schemas.STAGED, "quarantined_orders"}
PARTITIONS = {"f_sales": ["month"], **{name: ["load_date", "run"] for name in BATCHED}}


class Warehouse:
    """The staging and mart namespaces under ``root`` (any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Sortable and unique per instance: later runs sort after earlier ones.
        self.run_id = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        self._runs = 0
        # Looked up once: each access to a Java class by its name takes several calls.
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- layout
    def namespace(self, table: str) -> str:
        if table in MART_TABLES or table == "d_calendar":
            return "mart"
        return "staging"

    def table_root(self, table: str) -> str:
        return f"{self.root}/{self.namespace(table)}/{table}"

    def schema(self, table: str):
        """Declared schema of ``table``; None for the calendar and staged tables that keep their own."""
        return MART_TABLES.get(table) or STAGING_TABLES.get(table)

    def _fs_path(self, path: str):
        hpath = self._hadoop_path(path)
        return hpath.getFileSystem(self._hadoop_conf), hpath

    def _children(self, folder: str, prefix: str) -> list[str]:
        fs, hpath = self._fs_path(folder)
        if not fs.exists(hpath):
            return []
        return sorted(s.getPath().getName() for s in fs.listStatus(hpath)
                      if s.isDirectory() and s.getPath().getName().startswith(prefix))

    def _committed(self, folder: str) -> bool:
        fs, hpath = self._fs_path(f"{folder}/_SUCCESS")
        return bool(fs.exists(hpath))

    def version(self, table: str) -> int | None:
        """Number of the table's current (latest committed) version, if any."""
        root = self.table_root(table)
        for name in reversed(self._children(root, "v=")):
            if self._committed(f"{root}/{name}"):
                return int(name[2:])
        return None

    def path(self, table: str, version: int | None = None) -> str:
        """Folder of a version of ``table`` (the current one by default)."""
        version = self.version(table) if version is None else version
        return f"{self.table_root(table)}/v={(version or 1):08d}"

    def exists(self, table: str) -> bool:
        return self.version(table) is not None

    # -- create
    def init(self, reset: bool = False) -> "Warehouse":
        """Make sure the calendar exists; with ``reset`` start every table afresh.

        Tables never written read as empty, so a new warehouse needs no
        other writes.  ``reset`` gives every table a new, empty version
        (audit history included); earlier versions are left on the store.
        """
        if reset:
            for table, schema in {**STAGING_TABLES, **MART_TABLES}.items():
                self._write_version(table, self.spark.createDataFrame([], schema))
        if reset or not self.exists("d_calendar"):
            self._write_version("d_calendar", build_calendar(self.spark))
        return self

    # -- read
    def read(self, table: str) -> DataFrame:
        schema = self.schema(table)
        version = self.version(table)
        if version is None:
            if schema is None:
                raise KeyError(f"the warehouse has no table {table!r}")
            return self.spark.createDataFrame([], schema)
        if table in BATCHED:
            return self._read_runs(table, version, None)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table, version))

    def read_batches(self, table: str, load_dates) -> DataFrame:
        """Rows of the given batches of a staging table (each batch's latest run).

        Only those batches' folders are listed, however many the table holds.
        """
        version = self.version(table)
        if version is None:
            return self.spark.createDataFrame([], self.schema(table))
        return self._read_runs(table, version, sorted({str(d) for d in load_dates}))

    def _read_runs(self, table: str, version: int, dates: list[str] | None) -> DataFrame:
        base = self.path(table, version)
        if dates is None:
            dates = [name[len("load_date="):] for name in self._children(base, "load_date=")]
        folders, done = [], set(self._children(f"{base}/_runs", "run="))
        for day in dates:
            runs = [run for run in self._children(f"{base}/load_date={day}", "run=") if run in done]
            if runs:
                folders.append(f"{base}/load_date={day}/{runs[-1]}")  # run names sort by time
        schema = self.schema(table)
        if not folders:
            return self.spark.createDataFrame([], schema)
        with_run = T.StructType(schema.fields + [T.StructField("run", T.StringType())])
        df = self.spark.read.schema(with_run).option("basePath", base).parquet(*folders)
        return df.select(*schema.names)

    def calendar(self) -> DataFrame:
        return self.read("d_calendar")

    # -- write
    def _write_version(self, table: str, df: DataFrame) -> None:
        # Past every existing folder: an interrupted write may have left one.
        version = max([int(name[2:]) for name in self._children(self.table_root(table), "v=")], default=0) + 1
        writer = df.write.mode("errorifexists")
        if table in PARTITIONS and table not in BATCHED:
            writer = writer.partitionBy(*PARTITIONS[table])
        writer.parquet(self.path(table, version))

    def replace(self, table: str, df: DataFrame) -> None:
        """Replace rows of ``table`` with ``df`` as a new version.

        ``df`` may read the table's current version: the new one is written
        beside it and becomes current only once committed.
        """
        schema = self.schema(table)
        self._write_version(table, df.select(*schema.names) if schema is not None else df)

    def append(self, table: str, df: DataFrame) -> None:
        """Add rows to the current version of an append-only table."""
        schema = self.schema(table)
        version = self.version(table) or 1
        writer = df.select(*schema.names).write.mode("append")
        if table in PARTITIONS:
            writer = writer.partitionBy(*PARTITIONS[table])
        writer.parquet(self.path(table, version))

    def replace_batches(self, table: str, df: DataFrame, dates=()) -> None:
        """Replace the batches of a staging table that ``df`` holds, and those of ``dates`` even without rows.

        The rows are written as a new run of each of their load dates;
        other batches are untouched and the previous runs stay on the store.
        Readers see the run once its marker under ``_runs`` exists.
        """
        self._runs += 1
        run = f"{self.run_id}-{self._runs:04d}"
        schema = self.schema(table)
        version = self.version(table) or 1
        (df.select(*schema.names).withColumn("run", F.lit(run))
         .write.mode("append").partitionBy(*PARTITIONS[table]).parquet(self.path(table, version)))
        base = self.path(table, version)
        for folder in [*(f"load_date={day}" for day in dates), "_runs"]:
            fs, path = self._fs_path(f"{base}/{folder}/run={run}")
            fs.mkdirs(path)

    def scratch(self, name: str) -> str:
        """Folder for an intermediate result of a load step (private to this run)."""
        return f"{self.root}/_scratch/{self.run_id}/{name}"

    def materialise(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` to a scratch folder of this run and read it back, cutting its lineage."""
        path = self.scratch(name)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    # -- sequences
    def last_id(self, table: str) -> int:
        """Highest surrogate id handed out for ``table`` (0 when none)."""
        row = (self.read("sequences").where(F.col("table_name") == table)
               .agg(F.max("last_id")).first())
        return int(row[0] or 0)

    def reserve_ids(self, table: str, last_id: int) -> None:
        """Record that ids up to ``last_id`` are taken for ``table``."""
        current = self.read("sequences").where(F.col("table_name") != table)
        row = self.spark.createDataFrame([(table, int(last_id))], schemas.SEQUENCES)
        self.replace("sequences", current.unionByName(row))

