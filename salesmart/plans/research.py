"""Market research reports and our market share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import date_of_id, week_start
from ..sources.tables import research_log
from .analytics import _facts
from .prices import latest_price_per_item

RESEARCH_CONTENT = ["date_id", "category_id", "geo_id", "sales_qty", "sales_amt"]


def research_weekly_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market units and revenue per Monday-based week and category, re-deliveries once."""
    cells = research_log(spark, tables_dir).select(*RESEARCH_CONTENT).distinct()
    return cells.groupBy(week_start(F.to_date("date_id")).alias("week_start"), "category_id").agg(
        F.count_distinct("geo_id").alias("geos"), F.sum("sales_qty").alias("market_qty"),
        F.sum("sales_amt").cast("decimal(24,2)").alias("market_amt"))


def research_vs_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Our weekly units per category against the market's units; items without a category are left out."""
    categories = latest_price_per_item(spark, tables_dir).select("item_id", "category_id").dropna()
    facts = _facts(spark, tables_dir)
    ours = (facts.groupBy(week_start(F.col("sale_date")).alias("week_start"), "item_id")
            .agg(F.sum("quantity").alias("units"))
            .join(categories, "item_id")
            .groupBy("week_start", "category_id").agg(F.sum("units").alias("our_units")))
    market = research_weekly_by_category(spark, tables_dir).select("week_start", "category_id",
                                                                   "market_qty")
    both = ours.join(market, ["week_start", "category_id"], "full_outer")
    share = F.when(F.col("market_qty") != 0,
                   F.col("our_units").cast("double") / F.col("market_qty").cast("double"))
    return both.select("week_start", "category_id", F.col("our_units").cast("long").alias("our_units"),
                       F.col("market_qty").cast("long").alias("market_qty"), share.alias("share"))
