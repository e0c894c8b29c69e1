"""Small order batches built in the tests (made-up rows, not real data)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from salesmart import schemas

COLUMNS = [n for n, _ in schemas.ORDER_COLUMNS] + ["status"]


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def line(id_, when, city_id, city, customer, first, last, item, name, qty, amount, status="shipped"):
    return (id_, ts(when) if isinstance(when, str) else when, city_id, city, customer, first, last, item, name,
            qty, None if amount is None else Decimal(amount), status)


BATCH_1 = [
    line(1, "2022-05-30T09:00:00", 1, "Alder", 10, "Ada", "Lin", 100, "Tea", 1, "10.25"),
    line(2, "2022-05-30T17:00:00", 1, "Alder", 10, "Ada", "Lin", 100, "Tea", 1, "10.25"),
    line(3, "2022-05-30T10:00:00", 1, "Alder", 20, "Bo", "Ray", 100, "Tea", 2, "20.25"),
    line(4, "2022-05-30T11:00:00", 2, "Birch", 20, "Bo", "Ray", 200, "Mug", 1, "30.25"),
    line(5, "2022-05-30T12:00:00", 2, "Birch", 30, "Cy", "Oak", 200, "Mug", 1, "30.25", "refunded"),
    line(6, "2022-05-31T08:00:00", 1, "Alder", 10, "Ada", "Lin", 100, "Green tea", 3, "30.75"),
    line(7, "2022-06-05T23:59:59", 1, "Alder", 20, "Bo", "Ray", 200, "Mug", 1, "5.00", "refunded"),
]
BATCH_2 = [
    line(1, "2022-06-06T09:00:00", 1, "Alderton", 20, "Bo", "Reed", 200, "Big mug", 1, "31.00"),
    line(2, "2022-06-06T10:00:00", 3, "Cedar", 40, "Di", "Elm", 300, "Pen", None, "4.50"),
]
DAY_1 = dt.date(2022, 6, 1)
DAY_2 = dt.date(2022, 6, 7)


def batch(spark, rows, load_date: dt.date, name: str = "user_orders_log_inc.csv"):
    source = f"s3://landing/reports/{load_date}/{name}"
    data = [r + (load_date, source) for r in rows]
    return spark.createDataFrame(data, schemas.ORDERS_STAGED)
