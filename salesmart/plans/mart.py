"""Report plans over the source tables: validation, dimensions, facts, retention.

Each public function takes ``(spark, tables_dir)`` and returns a lazy
DataFrame.  "Facts" and "dimensions" here are the state the mart reaches
after loading every accepted batch in load_date order, computed set-wise
from the order log without writing anything; the load jobs in
:mod:`salesmart.plans.loads` reach the same state through upserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import quality
from ..operators.calendar import build_calendar
from ..operators.dimensions import dimension_changes, dimension_state
from ..operators.facts import null_unsafe_copies, sales_fact
from ..operators.retention import customer_period_totals, customer_retention
from ..schemas import FACT_KEY
from ..sources.tables import order_log

FACT_COLUMNS = FACT_KEY + ["status"]


# ------------------------------------------------------------ building blocks

def accepted_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order lines of every batch that passes validation."""
    return quality.accepted_lines(order_log(spark, tables_dir))


def facts(spark: SparkSession, tables_dir: str, carry_status: bool = False) -> DataFrame:
    """The sales fact after all accepted batches (with first_load_date and month)."""
    return sales_fact(accepted_orders(spark, tables_dir), build_calendar(spark), carry_status)


def dimension(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return dimension_state(name, accepted_orders(spark, tables_dir))


# ------------------------------------------------------------ checks

def batch_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: line count, violation counts and whether it is accepted."""
    return quality.batch_validation(order_log(spark, tables_dir))


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.null_violations(order_log(spark, tables_dir))


def domain_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.domain_violations(order_log(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_keys(order_log(spark, tables_dir))


# ------------------------------------------------------------ dimensions

def city_dimension_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension(spark, tables_dir, "d_city").select("city_id", "city_name")


def customer_dimension_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension(spark, tables_dir, "d_customer").select(
        "customer_id", "first_name", "last_name", "city_id")


def item_dimension_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dimension(spark, tables_dir, "d_item").select("item_id", "item_name")


def dimension_changes_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per accepted batch and dimension: keys inserted, changed, unchanged."""
    return dimension_changes(accepted_orders(spark, tables_dir))


# ------------------------------------------------------------ facts

def sales_fact_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return facts(spark, tables_dir).select(*FACT_COLUMNS)


def sales_fact_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts keeping each line's status (NULL read as 'shipped')."""
    return facts(spark, tables_dir, carry_status=True).select(*FACT_COLUMNS)


def fact_insert_absent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored facts with the earliest accepted batch that carried each key."""
    return facts(spark, tables_dir).select(*FACT_KEY, "first_load_date")


def fact_insert_null_unsafe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored copies per key when NULL never matches a stored key."""
    return null_unsafe_copies(accepted_orders(spark, tables_dir), build_calendar(spark))


# ------------------------------------------------------------ retention

def _retention(spark: SparkSession, tables_dir: str, carry_status: bool, period: str) -> DataFrame:
    lines = accepted_orders(spark, tables_dir)
    calendar = build_calendar(spark)
    customers = dimension_state("d_customer", lines)
    return customer_retention(sales_fact(lines, calendar, carry_status), calendar, customers, period)


def customer_period_totals_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday groups (start_date, customer_id, status) with n and amount, status carried."""
    lines = accepted_orders(spark, tables_dir)
    calendar = build_calendar(spark)
    return customer_period_totals(sales_fact(lines, calendar, True), calendar,
                                  dimension_state("d_customer", lines), "monday")


def customer_retention_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Monday retention report, every fact 'shipped'."""
    return _retention(spark, tables_dir, False, "monday")


def customer_retention_with_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _retention(spark, tables_dir, True, "monday")


def customer_retention_full_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _retention(spark, tables_dir, True, "week")


def customer_retention_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _retention(spark, tables_dir, True, "month")


def collapsed_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact keys that more than one distinct order line collapses into.

    Lines meet once, by their fact key, before any are counted, so a task holds
    only its own keys.  Lines with equal (source_file, id) are copies of one line.
    """
    from ..operators.facts import date_lookup
    from ..schemas import FACT_AMOUNT
    lines = date_lookup(accepted_orders(spark, tables_dir), build_calendar(spark)).select(
        "date_id", "item_id", "customer_id", "city_id", "quantity",
        F.col("payment_amount").try_cast(FACT_AMOUNT).alias("payment_amount"),
        "source_file", "id", "date_time")
    return (lines.repartition(*FACT_KEY).distinct()
            .groupBy(*FACT_KEY, "date_time").agg(F.count(F.lit(1)).alias("n"))
            .groupBy(*FACT_KEY).agg(F.sum("n").alias("lines"), F.count("date_time").alias("times"))
            .where(F.col("lines") > 1))


def orphan_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity customers and price items that never reached the mart's dimensions."""
    from ..sources.tables import activity_log, price_log
    lines = accepted_orders(spark, tables_dir)
    customers = dimension_state("d_customer", lines).select("customer_id")
    items = dimension_state("d_item", lines).select("item_id")
    activity = (quality.orphans(activity_log(spark, tables_dir), "customer_id", customers)
                .groupBy(F.col("customer_id").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit("user_activity_log").alias("table_name"), "key_value", "rows"))
    prices = (quality.orphans(price_log(spark, tables_dir), "item_id", items)
              .groupBy(F.col("item_id").alias("key_value")).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit("price_log").alias("table_name"), "key_value", "rows"))
    return activity.unionByName(prices)
