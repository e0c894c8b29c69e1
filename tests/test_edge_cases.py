"""Edge cases of validation, merges and the report, on rows built here (made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.operators.dimensions import item_state, latest_per_key
from salesmart.plans.loads import RejectedBatches, apply_batches
from salesmart.schemas import staging_table
from salesmart.sources.warehouse import Warehouse

from .fixtures import BATCH_1, DAY_1, DAY_2, batch, line


def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "wh")).init()


# Each line breaks one constraint of the mart (made up for the test).
@pytest.mark.parametrize("bad", [
    line(9, "2022-05-30T09:00:00", 1, "Alder", 10, "Ada", "Lee", 100, "Tea", 1, "1.00"),      # second name
    line(9, "2022-05-30T09:00:00", 1, "ALDER ", 11, "Ed", "Fox", 100, "Tea", 1, "1.00"),      # second city name
    line(9, "2050-01-01T00:00:00", 1, "Alder", 11, "Ed", "Fox", 100, "Tea", 1, "1.00"),       # beyond calendar
    line(9, None, 1, "Alder", 11, "Ed", "Fox", 100, "Tea", 1, "1.00"),                        # no time
    line(9, "2022-05-30T09:00:00", None, "Alder", 11, "Ed", "Fox", 100, "Tea", 1, "1.00"),    # no city
    line(9, "2022-05-30T09:00:00", 1, "Alder", 11, "Abcdefghijklmnop", "Fox", 100, "Tea", 1, "1.00"),
    line(9, "2022-05-30T09:00:00", 1, "Alder", 11, "Ed", "Fox", 100, "Tea", 1, "100000000.00"),
])
def test_bad_line_rejects_whole_batch(spark, tmp_path, bad):
    wh = warehouse(spark, tmp_path)
    with pytest.raises(RejectedBatches):
        apply_batches(wh, batch(spark, BATCH_1 + [bad], DAY_1))
    for table in ["d_city", "d_customer", "d_item", "f_sales", "f_customer_retention"]:
        assert wh.read(table).count() == 0
    history = wh.read("load_history").collect()
    assert {r.status for r in history} == {"Error"} and len(history) == 5


def test_rejected_batch_is_skipped_and_later_ones_apply(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    bad = batch(spark, [line(1, None, 1, "Alder", 11, "Ed", "Fox", 100, "Tea", 1, "1.00")], DAY_1)
    good = batch(spark, BATCH_1, DAY_2)
    with pytest.raises(RejectedBatches) as info:
        apply_batches(wh, bad.unionByName(good))
    assert info.value.result.rejected == [DAY_1] and info.value.result.accepted == [DAY_2]
    assert wh.read("f_sales").count() == 6


def test_validation_counts(spark):
    rows = BATCH_1 + [
        line(8, "2022-05-30T09:00:00", 1, "Alder", 10, "Ada", None, 100, "Tea", 1, "1.00"),
        line(9, None, 5, "x" * 51, 11, "Ed", "Fox", 100, "Tea", 1, "-100000000.00"),
    ]
    v = quality.batch_validation(batch(spark, rows, DAY_1)).collect()[0]
    assert (v.lines, v.null_lines, v.limit_lines, v.customer_conflicts, v.city_conflicts, v.accepted) == (
        9, 1, 1, 1, 0, False)
    nulls = quality.null_violations(batch(spark, rows, DAY_1)).collect()
    assert [(r.id, r.column_name) for r in nulls] == [(9, "date_time")]
    domain = sorted((r.id, r.column_name, r.length) for r in
                    quality.domain_violations(batch(spark, rows, DAY_1)).collect())
    assert domain == [(9, "city_name", 51), (9, "payment_amount", None)]


def test_latest_item_name_ties_and_null_time(spark):
    rows = [line(1, "2022-05-30T09:00:00", 1, "A", 10, "Ada", "Lin", 100, "Apple", 1, "1.00"),
            line(2, "2022-05-30T09:00:00", 1, "A", 10, "Ada", "Lin", 100, "Banana", 1, "1.00"),
            line(3, "2022-05-29T09:00:00", 1, "A", 10, "Ada", "Lin", 200, "Old", 1, "1.00"),
            line(4, None, 1, "A", 10, "Ada", "Lin", 200, "Undated", 1, "1.00")]
    names = {r.item_id: r.item_name for r in item_state(batch(spark, rows, DAY_1)).collect()}
    assert names == {100: "Banana", 200: "Undated"}


def test_latest_per_key_keeps_null_values(spark):
    df = spark.createDataFrame([(1, 2, None), (1, 1, "x")], "k int, r int, v string")
    assert latest_per_key(df, ["k"], [F.col("r")], ["v"]).collect()[0].v is None


def test_null_name_update_keeps_id(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    apply_batches(wh, batch(spark, BATCH_1, DAY_1))
    before = {r.customer_id: r.id for r in wh.read("d_customer").collect()}
    update = [line(1, "2022-06-06T09:00:00", 1, "Alder", 10, "Ada", None, 100, "Tea", 1, "2.00")]
    apply_batches(wh, batch(spark, update, DAY_2))
    after = {r.customer_id: (r.id, r.last_name) for r in wh.read("d_customer").collect()}
    assert after[10] == (before[10], None)


def test_week_without_monday_sale(spark, tmp_path):
    rows = [line(1, "2022-06-07T09:00:00", 1, "A", 10, "Ada", "Lin", 100, "Tea", 1, "1.00")]
    default = warehouse(spark, tmp_path)
    apply_batches(default, batch(spark, rows, DAY_2))
    assert default.read("f_customer_retention").count() == 0
    weekly = Warehouse(spark, str(tmp_path / "weeks")).init()
    apply_batches(weekly, batch(spark, rows, DAY_2), period="week")
    assert [r.start_date for r in weekly.read("f_customer_retention").collect()] == [dt.date(2022, 6, 6)]


def test_late_order_changes_only_its_week(spark, tmp_path):
    wh = warehouse(spark, tmp_path)
    first = [line(1, "2022-05-23T09:00:00", 1, "A", 10, "Ada", "Lin", 100, "Tea", 1, "1.00"),
             line(2, "2022-05-30T09:00:00", 1, "A", 20, "Bo", "Ray", 100, "Tea", 1, "2.00")]
    apply_batches(wh, batch(spark, first, DAY_1))
    before = {r.start_date: tuple(r) for r in wh.read("f_customer_retention").collect()}
    late = [line(1, "2022-05-23T10:00:00", 1, "A", 30, "Cy", "Oak", 100, "Tea", 1, "3.00")]
    apply_batches(wh, batch(spark, late, DAY_2))
    after = {r.start_date: tuple(r) for r in wh.read("f_customer_retention").collect()}
    assert after[dt.date(2022, 5, 30)] == before[dt.date(2022, 5, 30)]
    assert after[dt.date(2022, 5, 23)] != before[dt.date(2022, 5, 23)]
    assert after[dt.date(2022, 5, 23)][2] == 2


def test_sale_and_refund_equal_otherwise(spark, tmp_path):
    rows = [line(1, "2022-05-30T09:00:00", 1, "A", 10, "Ada", "Lin", 100, "Tea", 1, "1.00"),
            line(2, "2022-05-30T09:30:00", 1, "A", 10, "Ada", "Lin", 100, "Tea", 1, "1.00", "refunded")]
    plain = warehouse(spark, tmp_path)
    apply_batches(plain, batch(spark, rows, DAY_1))
    assert plain.read("f_sales").count() == 1
    status = Warehouse(spark, str(tmp_path / "status")).init()
    apply_batches(status, batch(spark, rows, DAY_1), carry_status=True)
    assert status.read("f_sales").count() == 2


def test_orphans(spark):
    facts = spark.createDataFrame([(1, 100), (2, 999), (3, None)], "id int, item_id bigint")
    items = spark.createDataFrame([(100,)], "item_id bigint")
    assert [r.id for r in quality.orphans(facts, "item_id", items).collect()] == [2]


@pytest.mark.parametrize("key,table", [
    ("user_order_log_inc", "user_orders_log"), ("user_orders_log", "user_orders_log"),
    ("s3://b/2022-06-01/x/user_order_log_inc.csv", "user_orders_log"),
    ("price_log_inc.csv", "price_log"), ("customer_research", "customer_research"),
])
def test_manifest_keys(key, table):
    assert staging_table(key) == table
