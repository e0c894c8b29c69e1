"""Versioned storage: replaces add versions, staging runs replace batches, reset starts afresh."""

import datetime as dt
import os

from salesmart import schemas
from salesmart.sources.warehouse import Warehouse

from .fixtures import BATCH_1, BATCH_2, DAY_1, DAY_2, batch


def test_replace_writes_a_new_version(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    assert wh.read("d_city").count() == 0
    first = spark.createDataFrame([(1, 1, "Alder")], schemas.D_CITY)
    wh.replace("d_city", first)
    wh.replace("d_city", wh.read("d_city").unionByName(
        spark.createDataFrame([(2, 2, "Birch")], schemas.D_CITY)))
    assert wh.version("d_city") == 2
    assert sorted(r.city_name for r in wh.read("d_city").collect()) == ["Alder", "Birch"]
    assert os.path.isdir(wh.path("d_city", 1))


def test_staging_run_replaces_only_its_batch(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    wh.replace_batches("user_orders_log", batch(spark, BATCH_1, DAY_1).unionByName(batch(spark, BATCH_2, DAY_2)))
    wh.replace_batches("user_orders_log", batch(spark, BATCH_2[:1], DAY_2))
    assert wh.read_batches("user_orders_log", [DAY_1]).count() == len(BATCH_1)
    assert wh.read_batches("user_orders_log", [DAY_2]).count() == 1
    assert wh.read("user_orders_log").count() == len(BATCH_1) + 1
    assert wh.read_batches("user_orders_log", [dt.date(2030, 1, 1)]).count() == 0


def test_reset_starts_every_table_afresh(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    wh.replace("d_item", spark.createDataFrame([(1, 100, "Tea")], schemas.D_ITEM))
    wh.append("load_history", spark.createDataFrame([], schemas.LOAD_HISTORY))
    wh.init(reset=True)
    assert wh.read("d_item").count() == 0
    assert wh.calendar().count() == 29220
    assert os.path.isdir(wh.path("d_item", 1))


def test_leftovers_of_interrupted_writes_are_passed_over(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    wh.replace("d_city", spark.createDataFrame([(1, 1, "Alder")], schemas.D_CITY))
    os.makedirs(wh.path("d_city", 2))
    wh.replace("d_city", spark.createDataFrame([(1, 1, "Birch")], schemas.D_CITY))
    assert [r.city_name for r in wh.read("d_city").collect()] == ["Birch"]
    wh.replace_batches("user_orders_log", batch(spark, BATCH_1, DAY_1))
    os.makedirs(f"{wh.path('user_orders_log')}/load_date={DAY_1}/run=9999-torn")
    assert wh.read_batches("user_orders_log", [DAY_1]).count() == len(BATCH_1)


def test_restaging_a_day_without_rows_empties_it(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path / "wh")).init()
    wh.replace_batches("user_orders_log", batch(spark, BATCH_1, DAY_1))
    wh.replace_batches("user_orders_log", batch(spark, BATCH_1, DAY_1).limit(0), [DAY_1])
    assert wh.read("user_orders_log").count() == 0
