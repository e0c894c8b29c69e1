"""The sales fact: one row per distinct fact key, dated through the calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import date_of_id, month_start
from ..schemas import FACT_AMOUNT, FACT_KEY


def date_lookup(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the calendar's ``date_id`` for each line's order date (left join).

    The calendar has one row per day of a fixed span, so it is broadcast;
    a line dated outside the span gets a NULL ``date_id``.
    """
    cal = F.broadcast(calendar.select(F.col("date_id").cast("long").alias("date_id"),
                                      F.col("date_actual").alias("__day")))
    return (lines.join(cal, F.to_date(lines["date_time"]) == cal["__day"], "left")
            .drop("__day"))


def fact_lines(lines: DataFrame, calendar: DataFrame, carry_status: bool = False) -> DataFrame:
    """Each order line as its fact key, status and load date.

    The amount is cast to the fact's decimal(10,2) before any comparison.
    Without ``carry_status`` every fact is 'shipped'; with it the line's
    status is kept, NULL read as 'shipped'.
    """
    status = F.coalesce(F.col("status"), F.lit("shipped")) if carry_status else F.lit("shipped")
    return date_lookup(lines, calendar).select(
        "date_id", "item_id", "customer_id", "city_id", "quantity",
        # try_cast: filters may be evaluated below the batch semi join, on
        # lines of rejected batches whose amount does not fit.
        F.col("payment_amount").try_cast(FACT_AMOUNT).alias("payment_amount"),
        status.alias("status"), "load_date")


def sales_fact(lines: DataFrame, calendar: DataFrame, carry_status: bool = False) -> DataFrame:
    """Distinct facts of ``lines`` with the first load date that carried them.

    Grouping treats NULL as equal to NULL, so repeated, re-sent and
    same-day equal purchases give one fact.  With ``carry_status`` the
    status is part of the key, so a sale and a refund stay two facts.
    """
    key = FACT_KEY + ["status"]
    return (fact_lines(lines, calendar, carry_status)
            .groupBy(*key).agg(F.min("load_date").alias("first_load_date"))
            .withColumn("month", month_start(date_of_id(F.col("date_id")))))


def null_unsafe_copies(lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """Stored copies per fact key when NULL key values never match.

    Batches applied in order to an empty table: a key without NULLs is
    stored once; a key with a NULL quantity or amount is stored again by
    every batch that carries it (within one batch, equal keys are one).
    """
    per_batch = fact_lines(lines, calendar).select(*FACT_KEY, "load_date").distinct()
    has_null = F.col("quantity").isNull() | F.col("payment_amount").isNull()
    return (per_batch.groupBy(*FACT_KEY)
            .agg(F.count(F.lit(1)).alias("__batches"))
            .select(*FACT_KEY, F.when(has_null, F.col("__batches")).otherwise(F.lit(1))
                    .cast("long").alias("copies")))
