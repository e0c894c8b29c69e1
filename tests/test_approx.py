"""Approximate reports within their stated error bounds of the exact answers."""

import math

from pyspark.sql import functions as F

from salesmart.functions.dates import week_start
from salesmart.plans import analytics, approx
from salesmart.sources.tables import order_log


def test_weekly_buyers_within_bounds(spark, tables_dir):
    facts = analytics._facts(spark, tables_dir).withColumn("week_start", week_start(F.col("sale_date")))
    exact = {(r.week_start, r.city_id): r.n for r in
             facts.groupBy("week_start", "city_id").agg(F.countDistinct("customer_id").alias("n")).collect()}
    exact.update({(r.week_start, None): r.n for r in
                  facts.groupBy("week_start").agg(F.countDistinct("customer_id").alias("n")).collect()})
    got = {(r.week_start, r.city_id): r.estimated_buyers for r in approx.approx_weekly_buyers(spark, tables_dir).collect()}
    assert set(got) == set(exact)
    for key, n in exact.items():
        bound = 1 if n < 20 else 0.15 * n
        assert abs(got[key] - n) <= bound, (key, n, got[key])


def test_basket_quantiles_within_rank_bounds(spark, tables_dir):
    facts = analytics._facts(spark, tables_dir).where(F.col("payment_amount").isNotNull())
    amounts = {}
    for r in facts.select(week_start(F.col("sale_date")).alias("w"), "payment_amount").collect():
        amounts.setdefault(r.w, []).append(float(r.payment_amount))
    for r in approx.approx_basket_quantiles(spark, tables_dir).collect():
        values = sorted(amounts[r.week_start])
        n = len(values)
        for q, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
            assert got in values
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_top_items_bounds(spark, tables_dir):
    lines = order_log(spark, tables_dir)
    n = lines.count()
    exact = {r.item_id: r["count"] for r in lines.groupBy("item_id").count().collect()}
    got = {r.item_id: r.estimated_lines for r in approx.approx_top_items(spark, tables_dir).collect()}
    assert {i for i, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[i] >= 0.005 * n and abs(exact[i] - est) <= 0.005 * n for i, est in got.items())
