"""Customer reports on small rows made up here, and the churn model on the tables."""

import datetime as dt
import random
from collections import Counter
from itertools import permutations

import numpy as np
from pyspark.sql import functions as F

from salesmart.plans import customers, mart
from salesmart.functions.dates import date_of_id


def test_pairs_with_a_split_basket(spark, monkeypatch):
    monkeypatch.setattr(customers, "BASKET_PART", 3)
    draw = random.Random(1)
    baskets = {c: set(draw.sample(range(12), draw.randint(1, 5))) for c in range(1, 40)} | {0: set(range(12))}
    rows = spark.createDataFrame([(c, i) for c, items in baskets.items() for i in items], "customer_id long, item_id long")
    both = Counter(pair for items in baskets.values() for pair in permutations(items, 2))
    buyers = Counter(i for items in baskets.values() for i in items)
    got = {(r.item_id, r.other_item_id): r for r in customers.pairs_of_items(rows, 10).collect()}
    assert {pair: r.customers for pair, r in got.items()} == {pair: n for pair, n in both.items() if n >= 4}
    for (a, b), r in got.items():
        assert np.isclose(r.confidence, both[a, b] / buyers[a]) and np.isclose(r.lift, both[a, b] / buyers[a] / (buyers[b] / 40))


def test_versions_meet_without_gaps_and_end_in_the_dimension(spark, tables_dir):
    history = customers.customer_history(spark, tables_dir)
    current = history.where("valid_to IS NULL").select("customer_id", "first_name", "last_name", "city_id")
    dimension = mart.customer_dimension_state(spark, tables_dir)
    assert current.exceptAll(dimension).count() == 0 and dimension.exceptAll(current).count() == 0


def test_churn_is_told_as_well_as_by_habit_and_later_sales_change_nothing(spark, tables_dir):
    sales = mart.facts(spark, tables_dir).select("customer_id", date_of_id(F.col("date_id")).alias("sale_date"))
    date = dt.date(2022, 12, 3)
    found = customers.churn_probabilities(sales, date).toPandas().set_index("customer_id").sort_index()
    counts = sales.where(F.col("sale_date") <= F.lit(date)).groupBy("customer_id").count().toPandas().set_index("customer_id")["count"]
    assert set(found.index) == set(counts.index) and found.churn_probability.between(0, 1).all()

    def area(score):
        ranks = score.rank()
        lost = found.churned
        return (ranks[lost].sum() - lost.sum() * (lost.sum() + 1) / 2) / (lost.sum() * (~lost).sum())

    assert area(found.churn_probability) >= area(-counts.reindex(found.index)) - 0.02
    assert abs(found.churn_probability.mean() - found.churned.mean()) < 0.1
    known = customers.churn_probabilities(sales.where(F.col("sale_date") <= F.lit(date)), date).toPandas().set_index("customer_id").sort_index()
    assert (known.churn_probability == found.churn_probability).all() and known.churned.all()


def test_nothing_to_learn_from(spark):
    sales = spark.createDataFrame([(1, dt.date(2022, 12, 1))], "customer_id long, sale_date date")
    assert [tuple(r) for r in customers.churn_probabilities(sales, dt.date(2022, 12, 3)).collect()] == [(1, 0.5, True)]
