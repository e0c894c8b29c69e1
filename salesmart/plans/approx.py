"""Approximate reports: sketches instead of exact distinct counts and sorts.

Each aggregate keeps a bounded sketch per group (HyperLogLog++ registers,
Greenwald-Khanna summaries, frequent-item counters), so memory per group
does not grow with the data and the partial aggregates merge map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import week_start
from ..sources.tables import order_log
from .analytics import _facts

#: Relative standard deviation of the distinct-count sketch: 4,096
#: registers per group, accurate to a unit for small groups.
DISTINCT_RSD = 0.02
#: Quantile sketch accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def approx_weekly_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct buyers per (week, city) and per week over all cities."""
    facts = _facts(spark, tables_dir).withColumn("week_start", week_start(F.col("sale_date")))
    est = (facts.rollup("week_start", "city_id")
           .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double")
                .alias("estimated_buyers"),
                F.grouping("week_start").alias("__gw")))
    return est.where(F.col("__gw") == 0).select("week_start", "city_id", "estimated_buyers")


def approx_basket_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of fact amounts per week."""
    facts = _facts(spark, tables_dir).where(F.col("payment_amount").isNotNull())
    q = F.percentile_approx(F.col("payment_amount").cast("double"), [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    per_week = facts.groupBy(week_start(F.col("sale_date")).alias("week_start")).agg(q.alias("__q"))
    return per_week.select("week_start", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"),
                           F.col("__q")[2].alias("p99"))


def approx_top_items(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Items holding at least ``share`` of all order lines, with their line counts.

    A one-pass frequent-items sketch proposes candidates (every item above
    the support is among them, plus possibly some below); the candidates,
    at most ``1 / support`` ids, are then counted in a second pass through
    a broadcast semi join, and those under the share are dropped.
    """
    lines = order_log(spark, tables_dir).select("item_id")
    support = share * 0.9
    candidates = lines.stat.freqItems(["item_id"], support).first()[0]
    total = lines.count()
    wanted = spark.createDataFrame([(int(c),) for c in candidates if c is not None], "item_id bigint")
    counts = (lines.join(F.broadcast(wanted), "item_id", "left_semi")
              .groupBy("item_id").agg(F.count(F.lit(1)).cast("double").alias("estimated_lines")))
    return counts.where(F.col("estimated_lines") >= F.lit(share * total))
