"""Price log reports: latest price, price changes, prices as of each sale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_id
from ..operators.asof import asof_by_day
from ..operators.dimensions import latest_per_key
from ..schemas import FACT_KEY
from ..sources.tables import price_log
from .analytics import _facts


def observed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price rows that name an item and a price (headerless rows carry no item)."""
    return price_log(spark, tables_dir).where(F.col("item_id").isNotNull() & F.col("price").isNotNull())


def latest_prices(prices: DataFrame) -> DataFrame:
    """Per item: the latest observation time, its (greatest) price and category."""
    return latest_per_key(prices, ["item_id"],
                          [F.col("datetime"), F.col("price"), F.col("category_id")],
                          ["datetime", "price", "category_id"]).withColumnRenamed("datetime", "observed_at")


def latest_price_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_prices(observed_prices(spark, tables_dir)).select(
        "item_id", "observed_at", "price", "category_id")


def price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an item's day price differs from its previous observed day."""
    prices = observed_prices(spark, tables_dir).where(F.col("datetime").isNotNull())
    daily = prices.groupBy("item_id", F.to_date("datetime").alias("day")).agg(
        F.max("price").alias("price"))
    # One row per item and observed day: an item's window is bounded by the span.
    w = Window.partitionBy("item_id").orderBy("day")
    chained = daily.select("item_id", "day", "price", F.lag("price").over(w).alias("old_price"),
                           F.lag("day").over(w).alias("old_day"))
    return chained.where(F.col("old_day").isNotNull() & (F.col("old_price") != F.col("price"))).select(
        "item_id", F.col("day").alias("change_date"), "old_price", F.col("price").alias("new_price"),
        F.datediff("day", "old_day").alias("days_since"))


def price_asof_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each sales fact with the item's latest price observed before the end of its day."""
    facts = _facts(spark, tables_dir).select(*FACT_KEY, "sale_date")
    prices = observed_prices(spark, tables_dir).where(F.col("datetime").isNotNull())
    resolved = asof_by_day(facts.select("item_id", "sale_date"), prices, "item_id", "sale_date",
                           "datetime", ["price"], [])
    return facts.join(resolved, ["item_id", "sale_date"], "left").select(
        *FACT_KEY, F.col("__obs.price").alias("list_price"), F.col("__obs.__t").alias("observed_at"))
