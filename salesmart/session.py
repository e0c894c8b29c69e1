"""Session helpers: a configured SparkSession and a shared work folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every salesmart job expects.  Timestamps in the extracts carry
#: no zone, so the session zone is pinned to UTC; adaptive execution
#: re-plans joins and coalesces shuffle partitions from runtime sizes.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "salesmart",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a SparkSession with the salesmart defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, conf[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables.

    It is the folder the session names in ``spark.checkpoint.dir``.  When
    the setting is absent and Spark runs in local mode, a private
    temporary folder is created and set; on a cluster a missing setting
    is an error, since a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="salesmart-")
        spark.conf.set("spark.checkpoint.dir", folder)
        sc.setCheckpointDir(folder)
        return folder
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run."""
    root = shared_dir(spark).rstrip("/")
    return f"{root}/salesmart-runs/{label}-{uuid.uuid4().hex[:12]}"
