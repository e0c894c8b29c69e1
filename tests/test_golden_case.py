"""The two-batch golden case through the load path, in every mode."""

import datetime as dt

import pytest

from salesmart.plans.loads import apply_batches, backfill
from salesmart.sources.warehouse import Warehouse

from .fixtures import BATCH_1, BATCH_2, DAY_1, DAY_2, batch

MONDAY_1 = dt.date(2022, 5, 30)
MONDAY_2 = dt.date(2022, 6, 6)


def warehouse(spark, tmp_path, name="wh"):
    return Warehouse(spark, str(tmp_path / name)).init()


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def report(wh):
    return {r.start_date: (r.new_customers_count, r.returning_customers_count, r.refunded_customers_count,
                           r.new_customers_revenue, r.returning_customers_revenue,
                           r.refunded_customers_revenue)
            for r in wh.read("f_customer_retention").collect()}


def test_batch_one_then_two(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    apply_batches(wh, batch(spark, BATCH_1, DAY_1))
    assert rows(wh.read("d_city"), "city_id", "city_name") == [(1, "Alder"), (2, "Birch")]
    assert rows(wh.read("d_customer"), "customer_id", "first_name", "last_name", "city_id") == [
        (10, "Ada", "Lin", 1), (20, "Bo", "Ray", 2), (30, "Cy", "Oak", 2)]
    assert rows(wh.read("d_item"), "item_id", "item_name") == [(100, "Green tea"), (200, "Mug")]
    assert wh.read("f_sales").count() == 6
    ids_before = dict(rows(wh.read("d_customer"), "customer_id", "id"))

    apply_batches(wh, batch(spark, BATCH_2, DAY_2))
    assert rows(wh.read("d_city"), "city_id", "city_name") == [(1, "Alderton"), (2, "Birch"), (3, "Cedar")]
    assert rows(wh.read("d_customer"), "customer_id", "first_name", "last_name", "city_id") == [
        (10, "Ada", "Lin", 1), (20, "Bo", "Reed", 1), (30, "Cy", "Oak", 2), (40, "Di", "Elm", 3)]
    assert rows(wh.read("d_item"), "item_id", "item_name") == [
        (100, "Green tea"), (200, "Big mug"), (300, "Pen")]
    assert wh.read("f_sales").count() == 8
    ids_after = dict(rows(wh.read("d_customer"), "customer_id", "id"))
    assert all(ids_after[k] == v for k, v in ids_before.items())
    assert ids_after[40] > max(ids_before.values())
    assert report(wh) == {MONDAY_1: (2, 1, 0, 41, 51, 0), MONDAY_2: (2, 0, 0, 36, None, 0)}

    # Replaying batch 2 changes nothing, surrogate ids included.
    before = {t: sorted(map(tuple, wh.read(t).collect()), key=repr)
              for t in ["d_city", "d_customer", "d_item", "f_sales", "f_customer_retention"]}
    apply_batches(wh, batch(spark, BATCH_2, DAY_2))
    after = {t: sorted(map(tuple, wh.read(t).collect()), key=repr) for t in before}
    assert before == after


@pytest.mark.parametrize("period,expected", [
    ("monday", {MONDAY_1: (2, 1, 1, 41, 51, 30), MONDAY_2: (2, 0, 0, 36, None, 0)}),
    ("week", {MONDAY_1: (2, 2, 2, 35, 92, 35), MONDAY_2: (2, 0, 0, 36, None, 0)}),
])
def test_status_modes(spark, tmp_path, period, expected):
    wh = warehouse(spark, tmp_path)
    apply_batches(wh, batch(spark, BATCH_1, DAY_1), carry_status=True, period=period)
    apply_batches(wh, batch(spark, BATCH_2, DAY_2), carry_status=True, period=period)
    assert report(wh) == expected


def test_null_unsafe_replay_stores_null_keys_again(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    apply_batches(wh, batch(spark, BATCH_1, DAY_1), null_safe=False)
    apply_batches(wh, batch(spark, BATCH_2, DAY_2), null_safe=False)
    apply_batches(wh, batch(spark, BATCH_2, DAY_2), null_safe=False)
    assert wh.read("f_sales").count() == 9
    assert report(wh)[MONDAY_2] == (1, 1, 0, 31, 9, 0)


def test_both_batches_as_one_backfill(spark, tmp_path):
    one_by_one = warehouse(spark, tmp_path, "a")
    apply_batches(one_by_one, batch(spark, BATCH_1, DAY_1))
    apply_batches(one_by_one, batch(spark, BATCH_2, DAY_2))
    together = warehouse(spark, tmp_path, "b")
    backfill(together, batch(spark, BATCH_1, DAY_1).unionByName(batch(spark, BATCH_2, DAY_2)))
    for table, cols in [("d_city", ["city_id", "city_name"]),
                        ("d_customer", ["customer_id", "first_name", "last_name", "city_id"]),
                        ("d_item", ["item_id", "item_name"]),
                        ("f_sales", ["date_id", "item_id", "customer_id", "quantity", "payment_amount"])]:
        assert rows(one_by_one.read(table), *cols) == rows(together.read(table), *cols)
    assert report(one_by_one) == report(together)
    history = together.read("load_history").collect()
    per_step = {(r.target_table, r.target_date): r.rows for r in history}
    assert per_step[("f_sales", DAY_1)] == 6 and per_step[("f_sales", DAY_2)] == 2
    assert per_step[("d_customer", DAY_1)] == 3 and per_step[("d_customer", DAY_2)] == 2
    assert per_step[("f_customer_retention", DAY_2)] == 1
