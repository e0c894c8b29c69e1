"""Load jobs end to end: full load, daily increment, backfill, replay, refresh.

``full_load`` and ``load_increment`` start from extract files (a manifest
of ``(key, path)`` pairs): they stage the files, validate the order
batch and merge it into the mart.  The other jobs start from a table of
already staged order lines (every batch with its ``load_date``) and take
``(spark, tables_dir)``; each runs in a fresh warehouse under the
session's shared folder and returns the table the job is about.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators import quality
from ..session import fresh_dir
from ..sources.tables import order_log
from ..sources.warehouse import Warehouse
from .loads import LoadResult, RejectedBatches, apply_batches, backfill, merge_dimension
from .staging import stage_extracts

MART_TABLES = ["d_city", "d_customer", "d_item", "f_sales", "f_customer_retention"]


# ---------------------------------------------------------------- from files

def _batch_dates(files: list[tuple[str, str]], load_date) -> list[dt.date]:
    import re
    from ..sources.extracts import DATE_IN_PATH
    if load_date is not None:
        return [dt.date.fromisoformat(str(load_date))]
    return sorted({dt.date.fromisoformat(m.group(1)) for _, p in files
                   if (m := re.search(DATE_IN_PATH, p))})


def full_load(wh: Warehouse, files: list[tuple[str, str]], load_date=None,
              relabel: tuple[str, str] | None = None) -> DataFrame:
    """Initial load: stage every extract, validate, merge dimensions and facts, build the report.

    The mart is merged into, never cleared, so running it twice over the
    same files changes nothing.  A rejected batch leaves the mart as it
    was and raises after its 'Error' audit rows are written.
    """
    stage_extracts(wh, files, load_date, relabel)
    dates = _batch_dates(files, load_date)
    orders = wh.read_batches("user_orders_log", dates)
    apply_batches(wh, orders, proc_name="upload_once")
    return wh.read("f_customer_retention")


def load_increment(wh: Warehouse, files: list[tuple[str, str]], load_date,
                   relabel: tuple[str, str] | None = None) -> DataFrame:
    """Apply one day's extract; return the facts this batch inserted.

    The date picks the staged batch and labels the audit rows; it never
    filters by order time, so late lines land in their own week.
    """
    stage_extracts(wh, files, load_date, relabel)
    day = dt.date.fromisoformat(str(load_date))
    orders = wh.read_batches("user_orders_log", [day])
    result = apply_batches(wh, orders, proc_name="upload_inc")
    if result.inserted_facts is None:  # a day without orders
        return wh.read("f_sales").select(*schemas.FACT_KEY, "status").limit(0)
    return result.inserted_facts.select(*schemas.FACT_KEY, "status")


# ---------------------------------------------------------------- from staged lines

def new_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(spark, fresh_dir(spark, label)).init()


def run_backfill(wh: Warehouse, orders: DataFrame, start=None, end=None, **options) -> LoadResult:
    """Backfill that records rejected batches instead of raising (they are audited)."""
    try:
        return backfill(wh, orders, start, end, **options)
    except RejectedBatches as rejected:
        return rejected.result


def latest_accepted_batch(orders: DataFrame, at_once: int = 14) -> dt.date | None:
    """The most recent load date whose batch passes validation.

    Batches are validated from the newest back, ``at_once`` of them at a time,
    until one passes; the lines of older ones aren't read.
    """
    # One row per load date: bounded by the calendar.
    days = sorted((r.load_date for r in orders.select("load_date").distinct().collect() if r.load_date), reverse=True)
    for k in range(0, len(days), at_once):
        recent = orders.where(F.col("load_date").isin(days[k:k + at_once]))
        if accepted := quality.accepted_dates(recent):
            return accepted[-1]
    return None


def backfill_report(spark: SparkSession, tables_dir: str, start=None, end=None) -> DataFrame:
    """Backfill every batch of the range into an empty mart; return the retention report."""
    wh = new_warehouse(spark, "backfill")
    run_backfill(wh, order_log(spark, tables_dir), start, end)
    return wh.read("f_customer_retention")


def mart_load_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart audit trail of a backfill over all load dates."""
    wh = new_warehouse(spark, "history")
    run_backfill(wh, order_log(spark, tables_dir))
    return wh.read("load_history").select("target_table", "source_table", "target_date", "rows", "status")


def surrogate_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's surrogate id after a full backfill, with its first accepted batch."""
    orders = order_log(spark, tables_dir)
    wh = new_warehouse(spark, "ids")
    accepted = run_backfill(wh, orders).accepted
    first = (orders.where(F.col("load_date").isin(accepted)).groupBy("customer_id")
             .agg(F.min("load_date").alias("first_load_date")))
    return wh.read("d_customer").select("customer_id", "id").join(first, "customer_id", "left")


def _mart_up_to(spark: SparkSession, tables_dir: str, label: str, load_date):
    orders = order_log(spark, tables_dir)
    day = dt.date.fromisoformat(str(load_date)) if load_date else latest_accepted_batch(orders)
    wh = new_warehouse(spark, label)
    run_backfill(wh, orders, end=day - dt.timedelta(days=1))
    return wh, orders, day


def replay_increment(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Load batch D twice; per mart table, the row counts after each run (they must agree)."""
    orders = order_log(spark, tables_dir)
    day = dt.date.fromisoformat(str(load_date)) if load_date else latest_accepted_batch(orders)
    wh = new_warehouse(spark, "replay")
    run_backfill(wh, orders, end=day)
    first = {t: wh.read(t).count() for t in MART_TABLES}
    run_backfill(wh, orders, day, day)
    again = {t: wh.read(t).count() for t in MART_TABLES}
    return spark.createDataFrame([(t, first[t], again[t]) for t in MART_TABLES],
                                 "table_name string, rows_after_first bigint, rows_after_replay bigint")


def refresh_retention(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Report after applying batch D to the mart of all earlier batches, touched weeks only."""
    wh, orders, day = _mart_up_to(spark, tables_dir, "refresh", load_date)
    run_backfill(wh, orders, day, day)
    return wh.read("f_customer_retention")


def dimension_upsert(spark: SparkSession, tables_dir: str, load_date=None) -> DataFrame:
    """Merge batch D's customers into the customer dimension of all earlier batches."""
    wh, orders, day = _mart_up_to(spark, tables_dir, "upsert", load_date)
    batch = quality.accepted_lines(orders.where(F.col("load_date") == F.lit(day)))
    merged = merge_dimension(wh, "d_customer", batch)
    return merged.select("customer_id", "first_name", "last_name", "city_id", "action")


# ---------------------------------------------------------------- the loaded mart

_LOADED: dict[tuple[str, str], str] = {}


def loaded_mart(spark: SparkSession, tables_dir: str) -> Warehouse:
    """The mart after backfilling every batch of ``tables_dir`` (loaded once per session).

    The load upserts dimensions on their natural keys with stable ids,
    inserts only absent fact keys into month partitions and upserts the
    report rows of the touched periods.
    """
    key = (spark.sparkContext.applicationId, tables_dir)
    if key not in _LOADED:
        wh = new_warehouse(spark, "mart")
        run_backfill(wh, order_log(spark, tables_dir))
        _LOADED[key] = wh.root
    return Warehouse(spark, _LOADED[key])


def city_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_mart(spark, tables_dir).read("d_city").select("city_id", "city_name")


def customer_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_mart(spark, tables_dir).read("d_customer").select(
        "customer_id", "first_name", "last_name", "city_id")


def item_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_mart(spark, tables_dir).read("d_item").select("item_id", "item_name")


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_mart(spark, tables_dir).read("f_sales").select(*schemas.FACT_KEY, "status")


def customer_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loaded_mart(spark, tables_dir).read("f_customer_retention")
