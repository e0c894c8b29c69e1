"""The calendar dimension: one row per day with 29 attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import calendar_columns
from ..schemas import CALENDAR_END, CALENDAR_START


def date_series(spark: SparkSession, start: str, end: str, column: str = "d") -> DataFrame:
    """Inclusive daily series from ``start`` to ``end`` (ISO dates)."""
    return spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"),
                             F.expr("INTERVAL 1 DAY"))).alias(column))


def build_calendar(spark: SparkSession, start: str = CALENDAR_START,
                   end: str = CALENDAR_END) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive (29,220 by default).

    The table is bounded by its span, not by the data, which is why the
    joins against it may broadcast it.
    """
    return date_series(spark, start, end).select(*calendar_columns(F.col("d")))


def mondays(calendar: DataFrame) -> DataFrame:
    """``date_id`` and ``date_actual`` of the calendar's Mondays."""
    return calendar.where(F.col("day_of_week") == 1).select("date_id", "date_actual")


def period_start(calendar: DataFrame, period: str) -> DataFrame:
    """Map each calendar ``date_id`` to the start of its report period.

    ``period`` is ``"monday"`` (only Mondays, each its own period),
    ``"week"`` (Monday-to-Sunday weeks) or ``"month"`` (calendar months).
    """
    if period == "monday":
        return mondays(calendar).withColumnRenamed("date_actual", "start_date")
    column: Column
    if period == "week":
        column = F.col("first_day_of_week")
    elif period == "month":
        column = F.col("first_day_of_month")
    else:
        raise ValueError(f"unknown period {period!r}")
    return calendar.select("date_id", column.alias("start_date"))
