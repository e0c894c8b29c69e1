"""What customers buy together, who they were at any time, and who is likely to leave."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import date_of_id
from ..session import fresh_dir
from .mart import accepted_orders, facts

#: Items of one customer that a task pairs with all others of that customer.
BASKET_PART = 256


def pairs_of_items(bought: DataFrame, percent: int = 1) -> DataFrame:
    """Ordered pairs of items that at least ``percent`` % of all customers buy both of.

    ``bought`` has one row per customer_id and item_id.  A pair can't be more
    frequent than its items, so rare items leave before pairs are formed.  A
    customer with very many items is split among tasks: each takes some of the
    items and pairs them with all.
    """
    everyone = bought.select("customer_id").distinct().count()
    enough = lambda n: F.col(n) * 100 >= percent * everyone
    items = bought.groupBy("item_id").agg(F.count(F.lit(1)).alias("buyers")).where(enough("buyers"))
    kept = bought.join(items.select("item_id"), "item_id")
    sizes = kept.groupBy("customer_id").agg(F.ceil(F.count(F.lit(1)) / BASKET_PART).cast("int").alias("parts"))
    kept = kept.join(sizes, "customer_id")
    left = kept.select("customer_id", F.pmod(F.xxhash64("item_id"), F.col("parts")).cast("int").alias("part"), "item_id")
    right = kept.select("customer_id", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), F.col("item_id").alias("other_item_id"))
    once = (left.join(right, ["customer_id", "part"]).where(F.col("item_id") < F.col("other_item_id"))
            .groupBy("item_id", "other_item_id").agg(F.count(F.lit(1)).alias("customers")).where(enough("customers")))
    both = once.select(F.explode(F.array(F.struct("item_id", "other_item_id"), F.struct(F.col("other_item_id").alias("item_id"), F.col("item_id").alias("other_item_id")))).alias("pair"), "customers")
    return (both.select("pair.*", "customers").join(items, "item_id").join(items.toDF("other_item_id", "others"), "other_item_id")
            .select("item_id", "other_item_id", "customers", (F.col("customers") / F.col("buyers")).alias("confidence"),
                    (F.col("customers") * everyone / (F.col("buyers") * F.col("others"))).alias("lift")))


def items_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items that the same customers buy, with confidence and lift, for cross-selling."""
    path = fresh_dir(spark, "baskets")
    facts(spark, tables_dir).select("customer_id", "item_id").distinct().write.parquet(path)
    return pairs_of_items(spark.read.parquet(path))


def versions_of_customers(lines: DataFrame) -> DataFrame:
    """Every version of a customer's names and city with the load dates from which and until which it holds.

    A batch gives a customer the values that the customer dimension takes from
    it.  The current version has no end.
    """
    values = ["first_name", "last_name", "city_id"]
    per_batch = lines.where("customer_id IS NOT NULL").groupBy("customer_id", "load_date").agg(F.max(F.struct(*values)).alias("now"))
    # At most one row per customer and batch is left, however many lines a customer has.
    order = Window.partitionBy("customer_id").orderBy("load_date")
    changed = per_batch.withColumn("before", F.lag("now").over(order)).where(F.col("before").isNull() | ~F.col("now").eqNullSafe(F.col("before")))
    return changed.select("customer_id", F.col("load_date").alias("valid_from"), F.lead("load_date").over(order).alias("valid_to"), "now.*")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer over all accepted batches."""
    return versions_of_customers(accepted_orders(spark, tables_dir))


#: Days after a date without any purchase that make a customer a lost one.
CHURN_DAYS = 28
#: Earlier dates, that many days apart, on which the model learns who left.
LESSONS = 6


def _habits(sales: DataFrame, dates: list[dt.date]) -> DataFrame:
    """Per date and customer known by then: bands of purchases, of recent ones and of days since the last, and whether they left."""
    day, found = F.col("sale_date"), []
    for k, date in enumerate(dates):
        at = F.lit(date)
        found += [F.count_if(day <= at).alias(f"all{k}"), F.count_if((day <= at) & (day > F.date_sub(at, 2 * CHURN_DAYS))).alias(f"recent{k}"),
                  F.max(F.when(day <= at, day)).alias(f"last{k}"), F.count_if((day > at) & (day <= F.date_add(at, CHURN_DAYS))).alias(f"next{k}")]
    band = lambda n: F.round(4 * F.log2(n + F.lit(1.0))).cast("int")
    rows = [F.struct(F.lit(k).alias("date"), F.col(f"all{k}").alias("n"), band(F.col(f"all{k}")).alias("often"), band(F.col(f"recent{k}")).alias("lately"),
                     band(F.datediff(F.lit(date), f"last{k}")).alias("since"), (F.col(f"next{k}") == 0).alias("churned")) for k, date in enumerate(dates)]
    return sales.groupBy("customer_id").agg(*found).select("customer_id", F.explode(F.array(*rows)).alias("seen")).where("seen.n > 0").select("customer_id", "seen.*")


def _features(bands: np.ndarray) -> np.ndarray:
    x = bands / 10.0
    return np.column_stack([np.ones(len(x)), x, x[:, 0] * x[:, 2], x[:, 0] ** 2, x[:, 2] ** 2])


def fit_churn(bands: np.ndarray, lost: np.ndarray, stayed: np.ndarray) -> np.ndarray:
    """Logistic weights from counts of lost and staying customers per combination of bands, by Newton's method."""
    x, n = _features(bands), lost + stayed
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        curve = (x * (n * p * (1 - p))[:, None]).T @ x + np.eye(len(weights))
        weights = weights + np.linalg.solve(curve, x.T @ (lost - n * p) - weights)
    return weights


def churn_probabilities(sales: DataFrame, date: dt.date) -> DataFrame:
    """Per customer with a purchase by ``date``: customer_id, churn_probability and whether they bought nothing in the four weeks after.

    ``sales`` has customer_id and sale_date.  The model learns on earlier dates,
    whose following four weeks end by ``date``, so later purchases change no
    probability.  It sees whole counts per combination of bands, a table whose
    size depends on the bands alone.  Without anything to learn from, all
    probabilities are one half.
    """
    dates = [date - dt.timedelta(days=CHURN_DAYS * k) for k in range(LESSONS + 1)]
    seen = _habits(sales, dates)
    names = ["often", "lately", "since"]
    cells = seen.where("date > 0").groupBy(*names).agg(F.count_if("churned").alias("lost"), F.count_if(~F.col("churned")).alias("stayed")).orderBy(*names).collect()
    table = np.array(cells, dtype=float).reshape(-1, 5)
    weights = fit_churn(table[:, :3], table[:, 3], table[:, 4])
    often, lately, since = (F.col(c) / 10 for c in names)
    score = sum((F.lit(float(w)) * x for w, x in zip(weights, [F.lit(1.0), often, lately, since, often * since, often * often, since * since])), F.lit(0.0))
    return seen.where("date = 0").select("customer_id", (1 / (1 + F.exp(-score))).alias("churn_probability"), "churned")


def churn_risk(spark: SparkSession, tables_dir: str, date: str = "2022-12-03") -> DataFrame:
    """How likely each customer is to stop buying in the four weeks after ``date``."""
    sales = facts(spark, tables_dir).select("customer_id", date_of_id(F.col("date_id")).alias("sale_date"))
    return churn_probabilities(sales, dt.date.fromisoformat(str(date)))
