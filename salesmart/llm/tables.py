"""Reading input tables and cutting lineage through the cluster's shared folder."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import fresh_dir

#: While a table is written: shuffle files go when the query ends, and Python workers get batches of about 2 MB.
_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true", "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
             "spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

#: Folders written since the innermost call of `settled` began.
_scopes: list[list[str]] = []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(frame: DataFrame, label: str) -> DataFrame:
    """`frame` computed once into a new folder under the shared checkpoint folder.

    Later steps read the files, so a lost executor costs no recomputation of
    what led to them, and the shuffles of this step free their disk at once.
    """
    spark, path = frame.sparkSession, fresh_dir(frame.sparkSession, label)
    if _scopes:
        _scopes[-1].append(path)
    before = {key: spark.conf.get(key, None) for key in _SETTINGS}
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    try:
        frame.write.parquet(path)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    return spark.read.schema(frame.schema).parquet(path)


def settled(make: Callable[[], DataFrame], label: str) -> DataFrame:
    """What `make` returns, written; the tables that were written on the way to it are deleted."""
    _scopes.append([])
    try:
        frame = make()
        made = list(_scopes[-1])
        out = written(frame, label)
    finally:
        _scopes.pop()
    hadoop, conf = out.sparkSession._jvm.org.apache.hadoop, out.sparkSession._jsc.hadoopConfiguration()
    for path in made:
        folder = hadoop.fs.Path(path)
        folder.getFileSystem(conf).delete(folder, True)
    return out


def numbered(docs: DataFrame) -> DataFrame:
    """Each row whole in `doc`, beside a number `row` that tells rows apart even if their ids are null or repeated.

    The numbers are stored with the rows: made anew by each job, they would
    change with the way that job's scan is split.
    """
    return written(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")), "numbered-rows")
