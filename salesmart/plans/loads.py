"""Mart loads: apply order batches to the star schema.

A *batch* is every order line with one ``load_date``.  Loading batches
one by one in load_date order is the defined behaviour; this module
computes the same end state for any set of batches in one pass of
set-based Spark jobs instead of one job per day:

* dimensions: per key, the values of the latest accepted batch holding
  it (``max(struct(load_date, ...))``), merged into the stored table;
* facts: per fact key, the earliest accepted batch carrying it; keys
  already stored are skipped, so the first stored row wins;
* report: recomputed only for the periods the batches touch.

Audit rows are still produced per batch and step, from per-batch counts.
A full load, a daily increment, a backfill and each streaming
micro-batch all go through :func:`apply_batches`.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.dates import month_start, week_start
from ..operators.dimensions import dimension_state
from ..operators.facts import fact_lines
from ..operators.merge import assign_ids, insert_absent, upsert
from ..operators.quality import batch_checks
from ..operators.retention import PERIOD_NAMES, customer_retention
from ..sources.warehouse import Warehouse
from .audit import append_load_history

#: Order in which the steps run and are audited.
STEPS = ["d_item", "d_customer", "d_city", "f_sales", "f_customer_retention"]


@dataclass
class LoadResult:
    """What one application of batches did."""

    accepted: list[dt.date] = field(default_factory=list)
    rejected: list[dt.date] = field(default_factory=list)
    inserted_facts: DataFrame | None = None
    touched_periods: list[dt.date] = field(default_factory=list)


class RejectedBatches(RuntimeError):
    """Raised after a load when one or more batches failed validation."""

    def __init__(self, result: LoadResult):
        super().__init__(f"{len(result.rejected)} batch(es) rejected: "
                         + ", ".join(str(d) for d in result.rejected[:10]))
        self.result = result


def period_of(day, period: str):
    if period == "monday":
        return F.when(F.weekday(day) == 0, day)
    if period == "week":
        return week_start(day)
    if period == "month":
        return month_start(day)
    raise ValueError(period)


def _new_facts(stored: DataFrame, lines: DataFrame, calendar: DataFrame, carry_status: bool,
               null_safe: bool) -> DataFrame:
    """Distinct fact keys of ``lines`` that ``stored`` lacks, with the batch that first carries each.

    With ``null_safe=False`` a key holding a NULL never matches a stored
    one, so it is kept once per batch rather than once overall.
    """
    keyed = fact_lines(lines, calendar, carry_status).withColumnRenamed("load_date", "first_load_date")
    if not carry_status:  # a stored fact then matches whatever its status
        stored = stored.withColumn("status", F.lit("shipped"))
    return (insert_absent(stored, keyed, schemas.FACT_KEY + ["status"], "first_load_date", null_safe)
            .withColumn("month", month_start(F.date_from_unix_date((F.col("date_id") - 1).cast("int")))))


@dataclass
class Steps:
    """The steps of one load and their audit rows.

    ``before`` is called with each step's name before the step runs; what it
    raises fails that step, so a caller can hold a load back.
    """

    wh: Warehouse
    proc_name: str
    dates: list[dt.date]
    before: Callable[[str], None] | None = None
    rows: list[tuple] = field(default_factory=list)

    def run(self, table: str, step: Callable[[], tuple[object, dict]]):
        """Run ``step``, which returns its outcome and the rows it wrote per batch; note both or its failure."""
        t0 = time.monotonic()
        try:
            if self.before:
                self.before(table)
            outcome, written = step()
        except Exception as error:
            self.note(table, dict.fromkeys(self.dates), "Error", f"{type(error).__name__}: {error}", t0)
            raise
        self.note(table, {d: written.get(d, 0) for d in self.dates}, "Success", None, t0)
        return outcome

    def note(self, table: str, rows: dict, status: str, msg: str | None, t0: float | None = None) -> None:
        ms = int((time.monotonic() - t0) * 1000) if t0 else 0
        source = "f_sales" if table == "f_customer_retention" else "user_orders_log"
        self.rows.extend((table, source, d, n, status, msg, ms) for d, n in rows.items())

    def write(self) -> None:
        if self.rows:
            append_load_history(self.wh, self.wh.spark.createDataFrame(
                self.rows, "target_table string, source_table string, target_date date, rows bigint, status string, "
                "msg string, duration_ms bigint"), self.proc_name)


def apply_batches(wh: Warehouse, orders: DataFrame, proc_name: str = "upload_inc",
                  carry_status: bool = False, null_safe: bool = True,
                  period: str = "monday", raise_on_reject: bool = True,
                  before_step: Callable[[str], None] | None = None) -> LoadResult:
    """Apply every batch in ``orders`` to the mart, as if one by one in load_date order.

    The dimensions are loaded first, then the facts, then the report.  A step
    that fails is audited and ends the load: later steps don't run.  Applying
    the same batches again completes it, since every step leaves alone what an
    earlier attempt has stored.

    Rejected batches change no mart table and get 'Error' audit rows for
    every step; the others still apply.  Raises :class:`RejectedBatches`
    at the end when any batch was rejected (unless ``raise_on_reject`` is
    false), after the accepted ones are written and audited.
    """
    result = LoadResult()
    # One row per load date: bounded by the calendar, safe to bring to the driver.
    verdicts = batch_checks(orders).select("load_date", "accepted", "customers", "cities").collect()
    result.accepted = sorted(r.load_date for r in verdicts if r.accepted)
    result.rejected = sorted(r.load_date for r in verdicts if not r.accepted)
    steps = Steps(wh, proc_name, result.accepted, before_step)
    for table in STEPS:
        steps.note(table, dict.fromkeys(result.rejected, 0), "Error", "batch rejected by validation")
    try:
        if result.accepted:
            keys = {r.load_date: {"d_customer": r.customers, "d_city": r.cities} for r in verdicts}
            _apply_accepted(wh, orders, keys, result, steps, carry_status, null_safe, period)
    finally:
        steps.write()
    if result.rejected and raise_on_reject:
        raise RejectedBatches(result)
    return result


def _apply_accepted(wh: Warehouse, orders: DataFrame, keys: dict[dt.date, dict[str, int]], result: LoadResult,
                    steps: Steps, carry_status: bool, null_safe: bool, period: str) -> None:
    """Apply the accepted batches; ``keys`` has each batch's number of distinct customers and cities."""
    # One row per accepted batch: a small local table, broadcast.
    accepted = wh.spark.createDataFrame([(d,) for d in result.accepted], "load_date date")
    lines = orders.join(F.broadcast(accepted), "load_date", "left_semi")

    def dimension(table: str) -> tuple[object, dict]:
        # Each batch upserts its distinct natural keys; those of items are counted here, one row per batch.
        items = lines.groupBy("load_date").agg(F.countDistinct("item_id").alias(table)).collect() if table == "d_item" else []
        written = keys | {r.load_date: r for r in items}
        return merge_dimension(wh, table, lines), {d: written[d][table] for d in result.accepted}

    def report() -> tuple[object, dict]:
        touched, per_batch = periods.result()
        refresh_report(wh, touched, period, carry_status)
        return touched, per_batch

    # The dimensions don't depend on each other, and finding the touched periods only reads:
    # their Spark jobs are submitted side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        periods = pool.submit(touched_periods, wh, lines, period)
        dimensions = [pool.submit(steps.run, table, partial(dimension, table)) for table in STEPS[:3]]
    for done in dimensions:
        done.result()
    result.inserted_facts = steps.run("f_sales", lambda: insert_facts(wh, lines, wh.calendar(), carry_status, null_safe))
    result.touched_periods = steps.run("f_customer_retention", report)


def insert_facts(wh: Warehouse, lines: DataFrame, calendar: DataFrame, carry_status: bool = False,
                 null_safe: bool = True) -> tuple[DataFrame, dict]:
    """Append the facts of ``lines`` whose key is not stored yet.

    Returns the inserted facts and their count per first load date.  Ids
    are reserved in the sequence table before the facts are written, so a
    retried load never hands out an id twice.
    """
    keys = schemas.FACT_KEY + (["status"] if carry_status else [])
    # Months are bounded by the calendar; listing them prunes the stored
    # fact partitions that the lines are compared with.  A first load has none.
    months = [r.month for r in lines.select(F.trunc(F.to_date("date_time"), "month").alias("month"))
              .distinct().collect()] if wh.exists("f_sales") else []
    stored = wh.read("f_sales").where(F.col("month").isin(months))
    new = wh.materialise("fact_new", _new_facts(stored, lines, calendar, carry_status, null_safe))
    per_batch = {r.first_load_date: r["count"] for r in new.groupBy("first_load_date").count().collect()}
    base = wh.last_id("f_sales")
    wh.reserve_ids("f_sales", base + sum(per_batch.values()))
    wh.append("f_sales", assign_ids(new, base, "first_load_date", keys, buckets=8, stored_by=("month",)))
    return new, per_batch


def touched_periods(wh: Warehouse, lines: DataFrame, period: str) -> tuple[list, dict]:
    """Report periods the lines fall in, overall and counted per batch."""
    by_batch = (lines.select("load_date", period_of(F.to_date("date_time"), period).alias("start_date"))
                .where(F.col("start_date").isNotNull()).distinct())
    by_batch = wh.materialise("touched_periods", by_batch)
    rows = by_batch.collect()   # one row per batch and period: bounded by the calendar
    per_batch: dict = {}
    for r in rows:
        per_batch[r.load_date] = per_batch.get(r.load_date, 0) + 1
    return sorted({r.start_date for r in rows}), per_batch


def merge_dimension(wh: Warehouse, table: str, lines: DataFrame) -> DataFrame:
    """Upsert the state ``lines`` give dimension ``table`` into the stored table.

    Returns the merged rows with their ``action`` ('kept', 'inserted',
    'updated'), read back from the copy the table was replaced from.
    """
    key, attrs, _ = schemas.DIMENSIONS[table]
    stored = wh.read(table)
    base = stored.agg(F.max("id")).first()[0] or 0
    # The merge looks at the new state several times, so it is found once and kept: one row per key, not per line.
    state = wh.materialise(f"state_{table}", dimension_state(table, lines))
    merged = wh.materialise(f"merge_{table}", upsert(stored, state, key, attrs, base))
    wh.replace(table, merged)
    return merged


def refresh_report(wh: Warehouse, touched: list[dt.date], period: str = "monday",
                   carry_status: bool = False) -> None:
    """Recompute the report rows of the ``touched`` periods and upsert them.

    Only fact partitions of the months those periods span are read.
    """
    if not touched:
        return
    spark = wh.spark
    name = PERIOD_NAMES[period]
    span = 6 if period == "week" else (31 if period == "month" else 0)
    months = sorted({d.replace(day=1) for d in touched}
                    | {(d + dt.timedelta(days=span)).replace(day=1) for d in touched})
    periods = spark.createDataFrame([(d,) for d in touched], "start_date date")
    facts = wh.read("f_sales").where(F.col("month").isin(months))
    calendar = wh.calendar()
    fresh = customer_retention(facts, calendar, wh.read("d_customer"), period)
    fresh = fresh.join(F.broadcast(periods), "start_date", "left_semi")
    stored = wh.read("f_customer_retention")
    keep = stored.join(F.broadcast(periods.withColumn("period_name", F.lit(name))),
                       ["start_date", "period_name"], "left_anti")
    wh.replace("f_customer_retention", wh.materialise("report_next", keep.unionByName(fresh)))


def backfill(wh: Warehouse, orders: DataFrame, start: dt.date | str | None = None,
             end: dt.date | str | None = None, **options) -> LoadResult:
    """Apply every batch with ``start <= load_date <= end`` (inclusive, either open)."""
    batches = orders
    if start is not None:
        batches = batches.where(F.col("load_date") >= F.lit(str(start)).cast("date"))
    if end is not None:
        batches = batches.where(F.col("load_date") <= F.lit(str(end)).cast("date"))
    return apply_batches(wh, batches, proc_name=options.pop("proc_name", "backfill"), **options)
