"""Audit trails: one row per staged file (events_log) and per load step (load_history)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ..schemas import MESSAGE_LIMIT
from ..sources.warehouse import Warehouse


def cut_message(msg: str | None) -> str | None:
    """Audit messages longer than the column are cut to fit."""
    return None if msg is None else msg[:MESSAGE_LIMIT]


def _numbered(wh: Warehouse, table: str, rows: DataFrame, order: list[str]) -> DataFrame:
    # Audit tables grow by a handful of rows per batch, so numbering them
    # after the current maximum with one ordered window is cheap.
    base = wh.read(table).agg(F.max("id")).first()[0] or 0
    w = Window.orderBy(*order)
    return rows.withColumn("id", (F.lit(base) + F.row_number().over(w)).cast("long"))


def append_load_history(wh: Warehouse, rows: DataFrame, proc_name: str) -> None:
    """Append step rows (target_table, source_table, target_date, rows, status, msg, duration_ms)."""
    full = rows.select(
        F.localtimestamp().alias("datetime"), F.lit(proc_name).alias("proc_name"),
        "target_table", "source_table", F.col("duration_ms").cast("long").alias("duration_ms"),
        F.col("rows").cast("long").alias("rows"), "status",
        F.substring("msg", 1, MESSAGE_LIMIT).alias("msg"), "target_date")
    wh.append("load_history", _numbered(wh, "load_history", full, ["target_date", "target_table"]))


def append_events(wh: Warehouse, rows: DataFrame, proc_name: str = "Upload") -> None:
    """Append file rows (target_table, source_file, rows, status, msg, duration_ms, target_date)."""
    full = rows.select(
        F.localtimestamp().alias("datetime"), F.lit(proc_name).alias("proc_name"),
        "target_table", "source_file",
        F.col("duration_ms").cast("int").alias("duration_ms"),
        F.col("rows").cast("long").alias("rows"), "status",
        F.substring("msg", 1, MESSAGE_LIMIT).alias("msg"), "target_date")
    wh.append("events_log", _numbered(wh, "events_log", full, ["target_date", "source_file"]))


def observed_write(df: DataFrame, write) -> int:
    """Run ``write(df_observed)`` and return the number of rows it wrote.

    The count rides along the write as an observed metric, so the data is
    scanned once.
    """
    obs = Observation("rows_written")
    write(df.observe(obs, F.count(F.lit(1)).alias("rows")))
    return int(obs.get["rows"])
