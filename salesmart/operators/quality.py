"""Data-quality checks that stand in for the mart's constraints.

Parquet tables enforce no keys and no NOT NULL, so each constraint is an
operator returning the offending rows; a load step fails before writing
when any come back.  A *batch* is every order line with one
``load_date``; it is accepted only when it breaks no constraint.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.dates import in_calendar
from ..schemas import AMOUNT_LIMIT, TEXT_LIMITS

#: Order columns the mart requires (date_time also has to fall inside the calendar).
REQUIRED_ORDER_COLUMNS = ["date_time", "city_id", "customer_id", "item_id"]
LINE_ID = ["source_file", "id"]


def _first_failure_names(checks: list[tuple[str, Column]]) -> Column:
    """Array of the names whose check is true, NULL checks counting as false."""
    return F.filter(F.array(*[F.when(cond, F.lit(name)) for name, cond in checks]),
                    lambda x: x.isNotNull())


def required_checks() -> list[tuple[str, Column]]:
    date_ok = in_calendar(F.to_date("date_time"))
    return [("date_time", F.col("date_time").isNull() | ~date_ok)] + [
        (c, F.col(c).isNull()) for c in REQUIRED_ORDER_COLUMNS[1:]]


def limit_checks() -> list[tuple[str, Column]]:
    checks = [(c, F.length(F.col(c)) > n) for c, n in TEXT_LIMITS.items()]
    checks.append(("payment_amount", F.abs(F.col("payment_amount")) >= F.lit(AMOUNT_LIMIT)))
    return [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]


def null_violations(orders: DataFrame) -> DataFrame:
    """One row per order line and required column it misses.

    Lines are identified by ``(source_file, id)``; exact copies collapse.
    A line dated outside the calendar counts as missing its date.
    """
    failing = orders.select(*LINE_ID, "load_date",
                            F.explode(_first_failure_names(required_checks())).alias("column_name"))
    return failing.select(*LINE_ID, "column_name", "load_date").distinct()


def domain_violations(orders: DataFrame) -> DataFrame:
    """One row per order line and column whose value does not fit the mart.

    Texts longer than their column (Unicode code points) and amounts that
    do not fit decimal(10,2); ``length`` is NULL for the amount.
    """
    failing = orders.select(*LINE_ID, "load_date", *TEXT_LIMITS,
                            F.explode(_first_failure_names(limit_checks())).alias("column_name"))
    length = reduce(lambda acc, c: acc.when(F.col("column_name") == c, F.length(F.col(c))),
                    list(TEXT_LIMITS)[1:],
                    F.when(F.col("column_name") == list(TEXT_LIMITS)[0],
                           F.length(F.col(list(TEXT_LIMITS)[0]))))
    return (failing.select(*LINE_ID, "column_name", "load_date", length.cast("int").alias("length"))
            .distinct())


def key_variants(orders: DataFrame) -> DataFrame:
    """Per batch, dimension and key: how many values the batch gives the key.

    ``d_customer`` keys on customer_id with the (first_name, last_name)
    pair, ``d_city`` on city_id with city_name.  NULL keys are skipped;
    NULL attributes equal each other; text compares exactly.  A batch has few
    lines per customer, so these meet by customer first and move only once.
    """
    def variants(dimension: str, key: str, attrs: list[str]) -> DataFrame:
        named = orders.where(F.col(key).isNotNull()).select("load_date", F.col(key).alias("key_value"), *attrs)
        if dimension == "d_customer":
            named = named.repartition("load_date", "key_value")
        per_value = named.distinct()
        return (per_value.groupBy("load_date", "key_value").agg(F.count(F.lit(1)).alias("variants"))
                .select("load_date", F.lit(dimension).alias("dimension"), "key_value", "variants"))

    return variants("d_customer", "customer_id", ["first_name", "last_name"]).unionByName(
        variants("d_city", "city_id", ["city_name"]))


def duplicate_keys(orders: DataFrame) -> DataFrame:
    """Keys a single batch would write to a dimension with several values (see :func:`key_variants`)."""
    return key_variants(orders).where(F.col("variants") > 1)


def batch_validation(orders: DataFrame) -> DataFrame:
    """One row per batch (load_date) with its violation counts and verdict."""
    return batch_checks(orders).drop("customers", "cities")


def batch_checks(orders: DataFrame) -> DataFrame:
    """:func:`batch_validation` with each batch's number of distinct ``customers`` and ``cities``."""
    null_any = reduce(lambda a, b: a | b, [c for _, c in required_checks()])
    limit_any = reduce(lambda a, b: a | b, [c for _, c in limit_checks()])
    lines = orders.groupBy("load_date").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.coalesce(null_any, F.lit(True))).alias("null_lines"),
        F.count_if(limit_any).alias("limit_lines"))
    customer, city, several = F.col("dimension") == "d_customer", F.col("dimension") == "d_city", F.col("variants") > 1
    keys = key_variants(orders).groupBy("load_date").agg(
        F.count_if(customer & several).alias("customer_conflicts"), F.count_if(city & several).alias("city_conflicts"),
        F.count_if(customer).alias("customers"), F.count_if(city).alias("cities"))
    counts = ["null_lines", "limit_lines", "customer_conflicts", "city_conflicts"]
    # Both sides hold one row per load date, so the join is small at any scale.
    return (lines.join(keys, "load_date", "left")
            .select("load_date", "lines", "null_lines", "limit_lines",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("customer_conflicts", "city_conflicts", "customers", "cities")])
            .withColumn("accepted", reduce(lambda a, b: a & b, [F.col(c) == 0 for c in counts])))


def line_faults(orders: DataFrame) -> DataFrame:
    """Every order line with ``faults``, the names of what bars it from the mart (an empty array: nothing).

    These are the columns that it misses or that don't fit, and customer_id or
    city_id where the line's own batch gives that key several names.
    """
    conflicts, marked = duplicate_keys(orders), orders
    for dimension, key in (("d_customer", "customer_id"), ("d_city", "city_id")):
        several = conflicts.where(F.col("dimension") == dimension).select(
            "load_date", F.col("key_value").alias(key), F.lit(f"{key} with several names").alias(f"__{key}"))
        marked = marked.join(several, ["load_date", key], "left")
    own = _first_failure_names(required_checks() + limit_checks())
    faults = F.concat(own, F.array_compact(F.array("__customer_id", "__city_id")))
    return marked.select(*orders.columns, faults.alias("faults"))


def accepted_dates(orders: DataFrame, validation: DataFrame | None = None) -> list:
    """Load dates of the batches that pass :func:`batch_validation`.

    The verdicts hold one row per load date, a number bounded by the days
    of the calendar, so they are brought to the driver.
    """
    validation = batch_validation(orders) if validation is None else validation
    return sorted(r.load_date for r in validation.where("accepted").select("load_date").collect())


def accepted_lines(orders: DataFrame, validation: DataFrame | None = None) -> DataFrame:
    """Order lines of the batches that pass :func:`batch_validation`.

    The accepted load dates are computed first and joined back as a small
    local table (one row per batch), broadcast into a semi join; on a log
    partitioned by load date the join prunes partitions dynamically, and
    the plan that uses the lines does not repeat the validation.
    """
    dates = accepted_dates(orders, validation)
    accepted = orders.sparkSession.createDataFrame([(d,) for d in dates], "load_date date")
    return orders.join(F.broadcast(accepted), "load_date", "left_semi")


def orphans(rows: DataFrame, key: str, dimension: DataFrame, dim_key: str | None = None) -> DataFrame:
    """Rows whose ``key`` is absent from ``dimension`` (NULL keys are skipped)."""
    dim_key = dim_key or key
    keys = dimension.select(F.col(dim_key).alias("__key"))
    return rows.where(F.col(key).isNotNull()).join(keys, F.col(key) == F.col("__key"), "left_anti")
