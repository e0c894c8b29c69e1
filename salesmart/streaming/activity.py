"""Activity extract files appended to staging as they arrive.

The stream tracks files.  Each micro-batch stages its files with the declared
schema beside the lines that their days already have, then audits them.  A file
with an audit row is done, so a micro-batch that runs again after a stop or a
lost executor repeats no line and no audit row, and skips no file either.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..plans.staging import stage_extracts
from ..schemas import staging_table
from ..sources.extracts import file_label
from ..sources.warehouse import Warehouse
from .orders import MAX_FILES, new_files

TABLE = "user_activity_log"


def append_files(wh: Warehouse, paths: list[str], relabel: tuple[str, str] | None = None) -> None:
    """Stage and audit the activity files among ``paths`` that aren't audited yet, those without rows too.

    Raises :class:`salesmart.plans.staging.StagingFailed` once the others are
    staged when a file could not be read, so the next start tries it again.
    """
    files = {file_label(p, relabel): p for p in paths if staging_table(p) == TABLE}
    if not files:
        return
    listed = wh.spark.createDataFrame([(label,) for label in files], "source_file string")
    audited = wh.read("events_log").where((F.col("target_table") == TABLE) & (F.col("status") == "Success"))
    done = {r.source_file for r in listed.join(audited, "source_file", "left_semi").collect()}
    if new := [(TABLE, path) for label, path in files.items() if label not in done]:
        stage_extracts(wh, new, relabel=relabel, add=True)


def stream_activity(wh: Warehouse, folder: str, checkpoint: str, relabel: tuple[str, str] | None = None,
                    max_files: int = MAX_FILES, available_now: bool = True) -> StreamingQuery:
    """Start the stream that appends arriving activity files to staging."""
    writer = (new_files(wh, folder, max_files).writeStream
              .foreachBatch(lambda batch, epoch_id: append_files(wh, [r.path for r in batch.collect()], relabel))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def staged_activity_per_batch(wh: Warehouse) -> DataFrame:
    """Files and lines staged per load date."""
    return wh.read(TABLE).groupBy("load_date").agg(
        F.count_distinct("source_file").alias("files"), F.count(F.lit(1)).alias("lines"))
