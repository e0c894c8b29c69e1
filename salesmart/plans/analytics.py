"""Sales analytics over the mart's facts and dimensions.

Every report aggregates the facts first and joins dimension attributes
afterwards, so joins see one row per group rather than one per fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_id, month_start, week_start
from ..operators.calendar import build_calendar
from ..operators.dimensions import dimension_state
from ..operators.facts import sales_fact
from ..operators.ranking import strictly_better
from ..schemas import FACT_KEY
from ..session import shared_dir
from .mart import accepted_orders

MONEY = "decimal(20,2)"


def _facts(spark: SparkSession, tables_dir: str, carry_status: bool = False) -> DataFrame:
    lines = accepted_orders(spark, tables_dir)
    return sales_fact(lines, build_calendar(spark), carry_status).withColumn(
        "sale_date", date_of_id(F.col("date_id")))


def weekly_revenue_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue, units and fact count per Monday-based week and city, current city name."""
    lines = accepted_orders(spark, tables_dir)
    return weekly_city_totals(sales_fact(lines, build_calendar(spark)), dimension_state("d_city", lines))


def weekly_city_totals(facts: DataFrame, cities: DataFrame) -> DataFrame:
    totals = (facts.groupBy(week_start(date_of_id(F.col("date_id"))).alias("week_start"), "city_id")
              .agg(F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
                   F.sum("payment_amount").cast(MONEY).alias("revenue")))
    return totals.join(cities.select("city_id", "city_name"), "city_id").select(
        "week_start", "city_id", "city_name", "facts", "units", "revenue")


def daily_item_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per day and item, with the item's current name."""
    lines = accepted_orders(spark, tables_dir)
    facts = sales_fact(lines, build_calendar(spark))
    totals = (facts.groupBy(date_of_id(F.col("date_id")).alias("sale_date"), "item_id")
              .agg(F.count(F.lit(1)).alias("facts"), F.sum("quantity").alias("units"),
                   F.sum("payment_amount").cast(MONEY).alias("revenue")))
    items = dimension_state("d_item", lines).select("item_id", "item_name")
    return totals.join(items, "item_id").select("sale_date", "item_id", "item_name", "facts",
                                                "units", "revenue")


def top_items_weekly(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` items with the highest shipped revenue in each Monday-to-Sunday week."""
    lines = accepted_orders(spark, tables_dir)
    facts = sales_fact(lines, build_calendar(spark), carry_status=True)
    revenue = (facts.where((F.col("status") == "shipped") & F.col("payment_amount").isNotNull())
               .groupBy(week_start(date_of_id(F.col("date_id"))).alias("week_start"), "item_id")
               .agg(F.sum("payment_amount").cast(MONEY).alias("revenue")))
    # One row per (week, item) after the aggregate, so each window
    # partition holds at most the number of items; the filter on
    # row_number lets Spark keep only the top rows per partition.
    w = Window.partitionBy("week_start").orderBy(F.col("revenue").desc(), F.col("item_id").asc())
    top = revenue.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    items = dimension_state("d_item", lines).select("item_id", "item_name")
    return top.join(items, "item_id", "left").select("week_start", "rank", "item_id", "item_name",
                                                     "revenue")


def refund_rate_by_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per item: shipped and refunded facts, refunded amount and refunded share."""
    facts = _facts(spark, tables_dir, carry_status=True)
    refunded = F.col("status") == "refunded"
    per_item = facts.groupBy("item_id").agg(
        F.count_if(F.col("status") == "shipped").alias("shipped"),
        F.count_if(refunded).alias("refunded"),
        F.coalesce(F.sum(F.when(refunded, F.col("payment_amount"))), F.lit(0))
        .cast(MONEY).alias("refunded_amount"))
    total = F.col("shipped") + F.col("refunded")
    return per_item.withColumn(
        "refund_share", F.when(total > 0, F.col("refunded").cast("double") / total.cast("double")))


def cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the week of their first purchase and how many buy in each later week."""
    facts = _facts(spark, tables_dir)
    weeks = facts.select("customer_id", week_start(F.col("sale_date")).alias("week")).distinct()
    # One row per customer and active week, so a customer's window holds
    # at most the number of weeks in the span.
    first = Window.partitionBy("customer_id")
    tagged = weeks.withColumn("cohort_week", F.min("week").over(first))
    cells = (tagged.groupBy("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int")
                            .alias("weeks_since"))
             .agg(F.count(F.lit(1)).alias("customers")))
    sizes = cells.where(F.col("weeks_since") == 0).select("cohort_week",
                                                          F.col("customers").alias("cohort_size"))
    return cells.join(sizes, "cohort_week").select("cohort_week", "weeks_since", "customers",
                                                   "cohort_size")


def customer_lifetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer with facts: first/last date, facts, active weeks, revenue."""
    lines = accepted_orders(spark, tables_dir)
    facts = sales_fact(lines, build_calendar(spark)).withColumn("sale_date", date_of_id(F.col("date_id")))
    per_customer = facts.groupBy("customer_id").agg(
        F.min("sale_date").alias("first_date"), F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).alias("facts"),
        F.count_distinct(week_start(F.col("sale_date"))).alias("active_weeks"),
        F.sum("payment_amount").cast(MONEY).alias("revenue"))
    customers = dimension_state("d_customer", lines).select("customer_id", "first_name", "last_name")
    return per_customer.join(customers, "customer_id").select(
        "customer_id", "first_name", "last_name", "first_date", "last_date", "facts",
        "active_weeks", "revenue")


def rfm_segments(spark: SparkSession, tables_dir: str, as_of: str = "2022-12-31") -> DataFrame:
    """Recency, frequency and money scores 1 to 5 per customer, and the segment label.

    For each value, p is the number of customers strictly better and the
    score is ``5 - floor(5 * p / N)``; ties share a score.
    """
    shared_dir(spark)  # the checkpoint below needs the session's shared folder
    base = customer_lifetime(spark, tables_dir).select(
        "customer_id", F.datediff(F.lit(as_of).cast("date"), "last_date").alias("recency_days"),
        F.col("facts").alias("frequency"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).alias("monetary")).checkpoint()
    n = base.count()
    ranges = 64 + n // 200_000  # a ranked range holds about 200,000 distinct values at most
    ranked = (base.join(strictly_better(base, "recency_days", False, "__pr", ranges), "recency_days")
              .join(strictly_better(base, "frequency", True, "__pf", ranges), "frequency")
              .join(strictly_better(base, "monetary", True, "__pm", ranges), "monetary"))

    def score(col: str):
        return (F.lit(5) - F.floor(F.lit(5) * F.col(col) / F.lit(max(n, 1)))).cast("int")

    return ranked.select(
        "customer_id", F.col("recency_days").cast("int").alias("recency_days"), "frequency",
        "monetary", score("__pr").alias("r_score"), score("__pf").alias("f_score"),
        score("__pm").alias("m_score")).withColumn(
        "segment", F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"),
                            F.col("m_score").cast("string")))


def sales_calendar_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Facts and revenue by year, quarter and month with subtotals and a grand total."""
    calendar = build_calendar(spark).select(F.col("date_id").cast("long").alias("date_id"),
                                            "year_actual", "quarter_actual", "month_actual")
    facts = _facts(spark, tables_dir).join(F.broadcast(calendar), "date_id")
    return (facts.rollup("year_actual", "quarter_actual", "month_actual")
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.sum("payment_amount").cast(MONEY).alias("revenue")))


def weekend_sales_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month: weekend and weekday revenue and the weekend share."""
    calendar = build_calendar(spark).select(F.col("date_id").cast("long").alias("date_id"),
                                            "weekend_indr", "first_day_of_month")
    facts = _facts(spark, tables_dir).join(F.broadcast(calendar), "date_id")
    zero = F.lit(0).cast(MONEY)
    per_month = facts.groupBy(F.col("first_day_of_month").alias("month")).agg(
        F.coalesce(F.sum(F.when(F.col("weekend_indr"), F.col("payment_amount"))), zero)
        .cast(MONEY).alias("weekend_revenue"),
        F.coalesce(F.sum(F.when(~F.col("weekend_indr"), F.col("payment_amount"))), zero)
        .cast(MONEY).alias("weekday_revenue"))
    total = F.col("weekend_revenue") + F.col("weekday_revenue")
    return per_month.withColumn(
        "weekend_share",
        F.when(total != 0, F.col("weekend_revenue").cast("double") / total.cast("double")))


def weekly_active_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per week: customers who bought, who were active, and who did both."""
    from ..sources.tables import activity_log
    facts = _facts(spark, tables_dir)
    buyers = facts.select(week_start(F.col("sale_date")).alias("week_start"), "customer_id",
                          F.lit(True).alias("bought")).distinct()
    active = (activity_log(spark, tables_dir)
              .select(week_start(F.to_date("date_time")).alias("week_start"), "customer_id",
                      F.lit(True).alias("acted"))
              .where(F.col("week_start").isNotNull()).distinct())
    both = buyers.join(active, ["week_start", "customer_id"], "full_outer")
    return both.groupBy("week_start").agg(
        F.count_if(F.col("bought")).alias("buyers"), F.count_if(F.col("acted")).alias("active"),
        F.count_if(F.col("bought") & F.col("acted")).alias("both"))


def activity_to_purchase(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Per week of activity: active customers and those who bought within ``days`` after acting.

    A customer active on day d converts when they have a fact dated d to
    d + days.  The range condition becomes an equi-join: each distinct
    (customer, activity day) is expanded to the ``days + 1`` days it
    covers and joined to the distinct (customer, sale day) pairs, so the
    join is on (customer, day) and its size grows by a fixed factor only.
    """
    from ..sources.tables import activity_log
    acted = (activity_log(spark, tables_dir)
             .select("customer_id", F.to_date("date_time").alias("activity_date")).distinct())
    covered = acted.select("customer_id", "activity_date",
                           F.explode(F.sequence("activity_date", F.date_add("activity_date", days)))
                           .alias("day"))
    bought = _facts(spark, tables_dir).select("customer_id", F.col("sale_date").alias("day")).distinct()
    converted = (covered.join(bought, ["customer_id", "day"], "left_semi")
                 .select("customer_id", "activity_date").distinct()
                 .withColumn("converted", F.lit(True)))
    per_activity = acted.join(converted, ["customer_id", "activity_date"], "left")
    weekly = per_activity.groupBy(week_start(F.col("activity_date")).alias("week_start")).agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct(F.when(F.col("converted"), F.col("customer_id"))).alias("converted_customers"))
    return weekly.withColumn("conversion_rate",
                             F.col("converted_customers").cast("double") / F.col("active_customers"))
