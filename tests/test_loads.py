"""The load path over the sf0.01 tables: it must reach the state the set-wise reports define."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans import jobs, mart, mart_sql
from salesmart.plans.loads import backfill, RejectedBatches
from salesmart.sources.tables import order_log
from salesmart.sources.warehouse import Warehouse

from .compare import assert_same, duck


def same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_loaded_mart_matches_reports(spark, tables_dir):
    con = duck(tables_dir)
    assert_same(jobs.city_dimension(spark, tables_dir), con, mart_sql.CITY_DIMENSION)
    assert_same(jobs.customer_dimension(spark, tables_dir), con, mart_sql.CUSTOMER_DIMENSION)
    assert_same(jobs.item_dimension(spark, tables_dir), con, mart_sql.ITEM_DIMENSION)
    assert_same(jobs.sales_fact(spark, tables_dir), con, mart_sql.SALES_FACT)
    assert_same(jobs.customer_retention(spark, tables_dir), con, mart_sql.CUSTOMER_RETENTION)


def test_split_backfill_equals_whole(spark, tables_dir, tmp_path):
    orders = order_log(spark, tables_dir)
    split = Warehouse(spark, str(tmp_path / "split")).init()
    for start, end in [(None, "2021-09-30"), ("2021-10-01", "2022-06-30"), ("2022-07-01", None)]:
        try:
            backfill(split, orders, start, end)
        except RejectedBatches:
            pass
    whole = jobs.loaded_mart(spark, tables_dir)
    for table in ["d_city", "d_customer", "d_item", "f_customer_retention"]:
        cols = [c for c in whole.read(table).columns if c != "id"]
        same(split.read(table).select(*cols), whole.read(table).select(*cols))
    cols = ["date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount", "status"]
    same(split.read("f_sales").select(*cols), whole.read("f_sales").select(*cols))
    history = split.read("load_history").groupBy("target_table", "target_date").count()
    assert history.where("count > 1").count() == 0


def test_surrogate_id_laws(spark, tables_dir):
    ids = jobs.surrogate_ids(spark, tables_dir).collect()
    assert all(r.id > 0 for r in ids)
    assert len({r.id for r in ids}) == len(ids)
    by_date = {}
    for r in ids:
        lo, hi = by_date.get(r.first_load_date, (r.id, r.id))
        by_date[r.first_load_date] = (min(lo, r.id), max(hi, r.id))
    days = sorted(by_date)
    assert all(by_date[a][1] < by_date[b][0] for a, b in zip(days, days[1:]))
    facts = jobs.loaded_mart(spark, tables_dir).read("f_sales")
    assert facts.select("id").distinct().count() == facts.count()
    per_day = facts.groupBy("first_load_date").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).orderBy(
        "first_load_date").collect()
    assert all(a.hi < b.lo for a, b in zip(per_day, per_day[1:]))


def test_refresh_equals_full_recompute(spark, tables_dir):
    orders = order_log(spark, tables_dir)
    day = dt.date(2022, 3, 15)
    assert quality.batch_validation(orders).where(F.col("load_date") == day).first().accepted
    refreshed = jobs.refresh_retention(spark, tables_dir, str(day))
    upto = orders.where(F.col("load_date") <= day)
    from salesmart.operators.calendar import build_calendar
    from salesmart.operators.dimensions import dimension_state
    from salesmart.operators.facts import sales_fact
    from salesmart.operators.retention import customer_retention
    lines = quality.accepted_lines(upto)
    calendar = build_calendar(spark)
    full = customer_retention(sales_fact(lines, calendar), calendar, dimension_state("d_customer", lines))
    same(refreshed, full)


def test_replay_changes_nothing(spark, tables_dir):
    rows = jobs.replay_increment(spark, tables_dir).collect()
    assert len(rows) == 5 and all(r.rows_after_first == r.rows_after_replay for r in rows)


def test_dimension_upsert_actions(spark, tables_dir):
    day = dt.date(2022, 3, 15)
    merged = jobs.dimension_upsert(spark, tables_dir, str(day))
    orders = order_log(spark, tables_dir)
    batch_customers = {r.customer_id for r in orders.where(F.col("load_date") == day).select("customer_id").collect()}
    actions = {r.customer_id: r.action for r in merged.collect()}
    assert {c for c, a in actions.items() if a != "kept"} == batch_customers
    assert merged.select("customer_id").distinct().count() == merged.count()
