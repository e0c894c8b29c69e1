"""The customer-retention report: new, returning and refunded customers per period."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.money import whole_units
from .calendar import period_start

PERIOD_NAMES = {"monday": "weekly", "week": "weekly", "month": "monthly"}

REPORT_COLUMNS = [
    "start_date", "period_name", "new_customers_count", "returning_customers_count",
    "refunded_customers_count", "new_customers_revenue", "returning_customers_revenue",
    "refunded_customers_revenue",
]


def customer_period_totals(facts: DataFrame, calendar: DataFrame, customers: DataFrame,
                           period: str = "monday") -> DataFrame:
    """Groups (start_date, customer_id, status) with fact count ``n`` and ``amount``.

    ``period='monday'`` keeps only facts dated on a Monday (the report the
    warehouse has always produced); ``'week'`` counts all seven days of a
    Monday-to-Sunday week, ``'month'`` a calendar month.  Facts are
    aggregated before the semi join with the customer dimension, so the
    join sees one row per group instead of one per fact, and a customer
    with a large share of the facts adds one row per period.
    """
    periods = F.broadcast(period_start(calendar, period).select(
        F.col("date_id").cast("long").alias("date_id"), "start_date"))
    groups = (facts.join(periods, "date_id")
              .groupBy("start_date", "customer_id", "status")
              .agg(F.count(F.lit(1)).alias("n"), F.sum("payment_amount").alias("amount")))
    return groups.join(customers.select("customer_id"), "customer_id", "left_semi").select(
        "start_date", "customer_id", "status", "n", "amount")


def retention_report(groups: DataFrame, period_name: str = "weekly") -> DataFrame:
    """Second-level aggregate of the groups: one row per start_date.

    new = groups with one fact (any status); returning = shipped groups
    with more than one; refunded = refunded groups.  Segments overlap
    when statuses differ.  New and returning revenue are NULL when their
    segment has no amount; refunded revenue sums zero for other groups.
    Exact decimal sums are rounded half away from zero once, at the end.
    """
    new = F.col("n") == 1
    returning = (F.col("n") > 1) & (F.col("status") == "shipped")
    refunded = F.col("status") == "refunded"
    return groups.groupBy("start_date").agg(
        F.lit(period_name).alias("period_name"),
        F.count_if(new).alias("new_customers_count"),
        F.count_if(returning).alias("returning_customers_count"),
        F.count_if(refunded).alias("refunded_customers_count"),
        whole_units(F.sum(F.when(new, F.col("amount")))).alias("new_customers_revenue"),
        whole_units(F.sum(F.when(returning, F.col("amount")))).alias("returning_customers_revenue"),
        whole_units(F.sum(F.when(refunded, F.col("amount")).otherwise(F.lit(0))))
        .alias("refunded_customers_revenue"),
    ).select(*REPORT_COLUMNS)


def customer_retention(facts: DataFrame, calendar: DataFrame, customers: DataFrame,
                       period: str = "monday") -> DataFrame:
    """The retention report over ``facts`` for one period kind."""
    groups = customer_period_totals(facts, calendar, customers, period)
    return retention_report(groups, PERIOD_NAMES[period])
