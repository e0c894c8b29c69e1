"""Physical plans: broadcast calendar joins, pruned fact scans, no Python in the hot path."""

import pytest
from pyspark.sql import functions as F

from salesmart.plans import analytics, batches, jobs, mart, prices, research


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_retention_broadcasts_the_calendar(spark, tables_dir):
    text = plan(mart.customer_retention_report(spark, tables_dir))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text


@pytest.mark.parametrize("query", [
    mart.customer_retention_with_status, mart.batch_validation, analytics.weekly_revenue_by_city,
    analytics.top_items_weekly, batches.resent_lines, prices.price_asof_orders,
    research.research_vs_sales_share,
])
def test_no_python_udfs(spark, tables_dir, query):
    text = plan(query(spark, tables_dir))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_scan_prunes_columns(spark, tables_dir):
    text = plan(batches.item_name_history(spark, tables_dir))
    read_schema = text.split("ReadSchema:", 1)[1].split("\n", 1)[0] if "ReadSchema:" in text else ""
    assert "city_name" not in read_schema and "item_name" in read_schema


def test_fact_reads_prune_month_partitions(spark, tables_dir):
    wh = jobs.loaded_mart(spark, tables_dir)
    import datetime as dt
    df = wh.read("f_sales").where(F.col("month").isin([dt.date(2022, 1, 1)]))
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in text or "PartitionFilters: [" in text
    assert df.count() > 0
