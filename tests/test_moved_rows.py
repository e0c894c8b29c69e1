"""How often operators over every order line move, copy or sort these lines (made-up rows)."""

import re

from salesmart.operators.dimensions import dimension_state
from salesmart.operators.merge import assign_ids, insert_absent
from salesmart.plans.batches import resent_lines
from salesmart.plans.mart import collapsed_order_lines

from .fixtures import BATCH_1, BATCH_2, DAY_1, DAY_2, batch, line


def plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]


def stored(spark, tmp_path, rows) -> str:
    rows.write.parquet(f"{tmp_path}/user_orders_log.parquet")
    return str(tmp_path)


def test_dimensions_are_summed_up_without_sorting_lines(spark):
    lines = batch(spark, BATCH_1, DAY_1).unionByName(batch(spark, BATCH_2, DAY_2))
    for name in ("d_city", "d_customer", "d_item"):
        nearest_to_lines = re.findall(r"(\w*Aggregate)\(", plan(dimension_state(name, lines)))[-1]
        assert nearest_to_lines == "HashAggregate", name


def test_an_items_latest_line_may_lack_its_time(spark):
    rows = [line(1, "2022-05-30T09:00:00.000001", 1, "Alder", 10, "Ada", "Lin", 100, "Tea", 1, "1.00"),
            line(2, "2022-05-30T09:00:00.000002", 1, "Alder", 10, "Ada", "Lin", 100, "Green tea", 1, "1.00"),
            line(3, "2022-05-30T09:00:00", 1, "Alder", 10, "Ada", "Lin", 200, "Mug", 1, "1.00"),
            line(4, None, 1, "Alder", 10, "Ada", "Lin", 200, "Cup", 1, "1.00")]
    names = {r.item_id: r.item_name for r in dimension_state("d_item", batch(spark, rows, DAY_1)).collect()}
    assert names == {100: "Green tea", 200: "Cup"}


def test_numbered_rows_are_sorted_as_they_are_stored(spark):
    rows = spark.createDataFrame([(1, 1, 5), (2, 1, 6), (1, 2, 7), (2, 2, 8)], "month int, day int, key int")
    numbered = assign_ids(rows, 10, "day", ["key"], stored_by=("month",))
    assert re.search(r"Sort \[month", physical(numbered))
    ids = {(r.day, r.id) for r in numbered.collect()}
    assert {i for d, i in ids if d == 1} == {11, 12} and {i for d, i in ids if d == 2} == {13, 14}


def test_repeats_move_lines_once_and_tell_null_from_empty(spark, tmp_path):
    other = [line(7, "2022-05-30T09:00:00", 1, "Alder", 10, "", None, 100, "Tea", 1, "10.25"),
             line(8, "2022-05-30T09:00:00", 1, "Alder", 10, None, "", 100, "Tea", 1, "10.25")]
    again = [(9,) + r[1:] for r in BATCH_1[:1] * 2]
    tables = stored(spark, tmp_path, batch(spark, BATCH_1 + other[:1], DAY_1).unionByName(batch(spark, again + other[1:], DAY_2)))
    got = resent_lines(spark, tables)
    assert {(r.load_date, r.lines, r.resent, r.copies) for r in got.collect()} == {(DAY_1, 8, 0, 0), (DAY_2, 3, 2, 1)}
    assert physical(got).count("Exchange hashpartitioning(content") == 1


def test_collapsed_lines_are_not_copied_for_each_count(spark, tmp_path):
    tables = stored(spark, tmp_path, batch(spark, BATCH_1 + BATCH_1[:1], DAY_1))
    got = collapsed_order_lines(spark, tables)
    assert [(r.customer_id, r.lines, r.times) for r in got.collect()] == [(10, 2, 2)]
    assert "Expand" not in plan(got)


def test_new_keys_are_told_from_stored_ones_by_moving_both_once(spark):
    stored = spark.createDataFrame([(1, 1), (2, None)], "a int, b int")
    rows = spark.createDataFrame([(1, 1, 5), (2, None, 5), (3, None, 7), (3, None, 6), (4, 4, 6)], "a int, b int, day int")
    new = insert_absent(stored, rows, ["a", "b"], "day")
    assert sorted(map(tuple, new.collect())) == [(3, None, 6), (4, 4, 6)]
    text = physical(new)
    assert text.count("Exchange") == 1 and "Join" not in text and "Sort" not in text
    again = insert_absent(stored, rows, ["a", "b"], "day", null_safe=False).collect()
    assert sorted((r.a, r.day) for r in again) == [(2, 5), (3, 6), (3, 7), (4, 6)]
