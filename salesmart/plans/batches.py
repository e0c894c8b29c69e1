"""Inspections of the raw batches: late lines, re-sent lines, renames, touched weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import in_calendar, is_monday, week_start
from ..sources.tables import activity_log, order_log

ORDER_CONTENT = ["date_time", "city_id", "city_name", "customer_id", "first_name", "last_name",
                 "item_id", "item_name", "quantity", "payment_amount", "status"]
ACTIVITY_CONTENT = ["date_time", "action_id", "customer_id", "quantity"]


def _digest(rows: DataFrame, columns: list[str]) -> Column:
    """SHA-256 of the values of ``columns``, each text with its length, NULL apart from an empty text.

    Rows with equal values have equal digests, and no two different inputs with one digest are known.
    """
    def value(name: str, kind: str) -> Column:
        text = F.col(name).cast("string")
        return F.coalesce(F.concat(F.length(text), F.lit(":"), text) if kind == "string" else text, F.lit("~"))

    kinds = dict(rows.dtypes)
    return F.unhex(F.sha2(F.concat_ws("|", *[value(c, kinds[c]) for c in columns]), 256))


def _repeats(rows: DataFrame, content: list[str]) -> DataFrame:
    """Per (content, load_date): row count and the first load date of the content.

    Only a digest of each row's content moves, and only once.  Rows are counted
    per content and batch before the window, so the window sees at most one row
    per batch for each distinct content.
    """
    digests = rows.select(_digest(rows, content).alias("content"), "load_date").repartition("content")
    per_batch = digests.groupBy("content", "load_date").agg(F.count(F.lit(1)).alias("n"))
    return per_batch.withColumn("first_load_date", F.min("load_date").over(Window.partitionBy("content")))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: lines, lines repeating an earlier batch's line, and in-batch copies."""
    tagged = _repeats(order_log(spark, tables_dir), ORDER_CONTENT)
    return tagged.groupBy("load_date").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(F.col("load_date") > F.col("first_load_date"), F.col("n"))),
                   F.lit(0)).alias("resent"),
        F.sum(F.col("n") - 1).alias("copies"))


def activity_resent_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per activity batch: rows, rows repeating an earlier batch, and new contents."""
    tagged = _repeats(activity_log(spark, tables_dir), ACTIVITY_CONTENT)
    return tagged.groupBy("load_date").agg(
        F.sum("n").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("load_date") > F.col("first_load_date"), F.col("n"))),
                   F.lit(0)).alias("resent"),
        F.count_if(F.col("load_date") == F.col("first_load_date")).alias("new_contents"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines arriving more than a day after their order date, per batch and order date.

    The earliest batch (the full extract) is left out.
    """
    orders = order_log(spark, tables_dir)
    first_batch = orders.agg(F.min("load_date")).first()[0]
    order_date = F.to_date("date_time")
    late = orders.where((F.col("load_date") > F.lit(first_batch)) & F.col("date_time").isNotNull()
                        & (F.datediff("load_date", order_date) > 1))
    return late.groupBy("load_date", order_date.alias("order_date")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.first(F.datediff("load_date", order_date)).cast("int").alias("days_late"))


def touched_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: the report weeks its lines fall in, with all and Monday line counts."""
    orders = order_log(spark, tables_dir)
    day = F.to_date("date_time")
    inside = orders.where(F.col("date_time").isNotNull() & in_calendar(day))
    return inside.groupBy("load_date", week_start(day).alias("start_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(is_monday(day)).alias("monday_lines"))


def item_name_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every name an item carried, with first/last order time and batch, and line count."""
    orders = order_log(spark, tables_dir).where(F.col("item_name").isNotNull())
    return orders.groupBy("item_id", "item_name").agg(
        F.min("date_time").alias("first_seen"), F.max("date_time").alias("last_seen"),
        F.min("load_date").alias("first_load_date"), F.max("load_date").alias("last_load_date"),
        F.count(F.lit(1)).alias("lines"))


def activity_daily_actions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity rows, distinct customers and units per day and action code."""
    rows = activity_log(spark, tables_dir)
    return rows.groupBy(F.to_date("date_time").alias("activity_date"), "action_id").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("customers"),
        F.sum("quantity").alias("units"))
