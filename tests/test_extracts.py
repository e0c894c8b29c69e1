"""CSV extract reading and staging on small files written here (made-up rows)."""

import datetime as dt
from decimal import Decimal

import pytest

from salesmart.plans import loads
from salesmart.plans.jobs import load_increment
from salesmart.sources.warehouse import Warehouse

from .fixtures import BATCH_1, DAY_1, batch

ORDER_HEADER = "id,date_time,city_id,city_name,customer_id,first_name,last_name,item_id,item_name,quantity,payment_amount"


def write(tmp_path, rel, lines):
    path = tmp_path / rel
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\r\n" for line in lines).encode("utf-8"))
    return str(path)


def test_undated_paths_take_the_load_date(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    orders = write(tmp_path, "in/user_order_log_inc.csv", [ORDER_HEADER, "1,2022-05-30T09:00:00,1,A,10,A,B,1,T,1,1.00"])
    facts = load_increment(wh, [("user_order_log_inc", orders)], "2022-06-01")
    assert facts.count() == 1
    assert [r.load_date for r in wh.read("user_orders_log").collect()] == [dt.date(2022, 6, 1)]


def test_a_day_without_orders_adds_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    orders = write(tmp_path, "r/2022-06-01/u/user_order_log_inc.csv", [ORDER_HEADER])
    assert load_increment(wh, [("user_order_log_inc", orders)], "2022-06-01").count() == 0


def test_a_failing_step_is_audited(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    orders = write(tmp_path, "r/2022-06-01/u/user_order_log_inc.csv", [ORDER_HEADER, "1,2022-05-30T09:00:00,1,A,10,A,B,1,T,1,1.00"])

    def broken(*_):
        raise OSError("the store is away")

    monkeypatch.setattr(loads, "refresh_report", broken)
    with pytest.raises(OSError):
        load_increment(wh, [("user_order_log_inc", orders)], "2022-06-01")
    history = {r.target_table: r.status for r in wh.read("load_history").collect()}
    assert history == {"d_city": "Success", "d_customer": "Success", "d_item": "Success", "f_sales": "Success", "f_customer_retention": "Error"}


def test_a_failed_load_is_audited_and_completed_by_the_next(spark, tmp_path):
    """Facts fail at first, then the report; ids and facts stay as one undisturbed load makes them."""
    orders = batch(spark, BATCH_1, DAY_1)
    broken, calm = (Warehouse(spark, str(tmp_path / name)).init() for name in ("broken", "calm"))
    for step in ("f_sales", "f_customer_retention", None):
        def hold(table, step=step):
            if table == step:
                raise OSError("the store is away")
        if step:
            with pytest.raises(OSError):
                loads.apply_batches(broken, orders, before_step=hold)
        else:
            loads.apply_batches(broken, orders, before_step=hold)
    loads.apply_batches(calm, orders)
    history = [(r.target_table, r.source_table, r.rows, r.status) for r in broken.read("load_history").orderBy("id").collect()]
    dims = [("d_city", "user_orders_log", 2, "Success"), ("d_customer", "user_orders_log", 3, "Success"), ("d_item", "user_orders_log", 2, "Success")]
    facts, report = (lambda n, status: ("f_sales", "user_orders_log", n, status)), (lambda n, status: ("f_customer_retention", "f_sales", n, status))
    assert history[:4] == [*dims, facts(None, "Error")]
    assert sorted(history[4:9]) == sorted([*dims, facts(6, "Success"), report(None, "Error")])
    assert sorted(history[9:]) == sorted([*dims, facts(0, "Success"), report(1, "Success")])
    assert "the store is away" in broken.read("load_history").where("status = 'Error'").first().msg
    for table in ("d_city", "d_customer", "d_item", "f_sales", "f_customer_retention"):
        assert sorted(map(str, broken.read(table).collect())) == sorted(map(str, calm.read(table).collect()))
