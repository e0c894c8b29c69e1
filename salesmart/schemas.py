"""Declared schemas, keys and limits of the staging and mart tables."""

from __future__ import annotations

from pyspark.sql import types as T

# ---------------------------------------------------------------- staging

ORDER_COLUMNS = [
    ("id", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("city_id", T.LongType()),
    ("city_name", T.StringType()),
    ("customer_id", T.LongType()),
    ("first_name", T.StringType()),
    ("last_name", T.StringType()),
    ("item_id", T.LongType()),
    ("item_name", T.StringType()),
    ("quantity", T.LongType()),
    ("payment_amount", T.DecimalType(12, 2)),
]
ORDER_STATUS = ("status", T.StringType())

ACTIVITY_COLUMNS = [
    ("id", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("action_id", T.LongType()),
    ("customer_id", T.LongType()),
    ("quantity", T.LongType()),
]

RESEARCH_COLUMNS = [
    ("date_id", T.TimestampNTZType()),
    ("category_id", T.IntegerType()),
    ("geo_id", T.IntegerType()),
    ("sales_qty", T.IntegerType()),
    ("sales_amt", T.DecimalType(14, 2)),
]

PRICE_COLUMNS = [
    ("id", T.LongType()),
    ("datetime", T.TimestampNTZType()),
    ("category_id", T.IntegerType()),
    ("category_name", T.StringType()),
    ("item_id", T.LongType()),
    ("item_name", T.StringType()),
    ("price", T.IntegerType()),
    ("batch_id", T.IntegerType()),
]
#: The short, headerless price file form: item name and price only.
PRICE_SHORT_COLUMNS = [("item_name", T.StringType()), ("price", T.IntegerType())]

LINEAGE_COLUMNS = [("load_date", T.DateType()), ("source_file", T.StringType())]


def struct(columns) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in columns])


ORDERS = struct(ORDER_COLUMNS + [ORDER_STATUS])
ORDERS_STAGED = struct(ORDER_COLUMNS + [ORDER_STATUS] + LINEAGE_COLUMNS)
ACTIVITY = struct(ACTIVITY_COLUMNS)
ACTIVITY_STAGED = struct(ACTIVITY_COLUMNS + LINEAGE_COLUMNS)
#: Order lines kept out of the mart, with the faults that bar them.
QUARANTINE = struct([("faults", T.ArrayType(T.StringType()))] + ORDER_COLUMNS + [ORDER_STATUS] + LINEAGE_COLUMNS)
RESEARCH = struct(RESEARCH_COLUMNS)
RESEARCH_STAGED = struct(RESEARCH_COLUMNS + LINEAGE_COLUMNS)
PRICES = struct(PRICE_COLUMNS)
PRICES_STAGED = struct(PRICE_COLUMNS + LINEAGE_COLUMNS)

#: Extract layouts by staging table name.
EXTRACTS = {
    "user_orders_log": ORDER_COLUMNS + [ORDER_STATUS],
    "user_activity_log": ACTIVITY_COLUMNS,
    "customer_research": RESEARCH_COLUMNS,
    "price_log": PRICE_COLUMNS,
}
STAGED = {
    "user_orders_log": ORDERS_STAGED,
    "user_activity_log": ACTIVITY_STAGED,
    "customer_research": RESEARCH_STAGED,
    "price_log": PRICES_STAGED,
}

#: Spellings of the order log's manifest key that all mean user_orders_log.
TABLE_ALIASES = {"user_order_log": "user_orders_log"}


def staging_table(manifest_key: str) -> str:
    """Staging table for a manifest key or file name.

    The key is the file's last path segment without ``.csv``; a trailing
    ``_inc`` (daily increment) is dropped and ``user_order_log`` is read
    as ``user_orders_log``.
    """
    key = manifest_key.rstrip("/").rsplit("/", 1)[-1]
    if key.endswith(".csv"):
        key = key[: -len(".csv")]
    if key.endswith("_inc"):
        key = key[: -len("_inc")]
    return TABLE_ALIASES.get(key, key)


# ------------------------------------------------------------------- mart

#: Natural key of the sales fact.  It carries no order id or time of day,
#: so equal purchases of one day collapse into one fact.
FACT_KEY = ["date_id", "item_id", "customer_id", "city_id", "quantity", "payment_amount"]
FACT_AMOUNT = T.DecimalType(10, 2)

D_CITY = struct([("id", T.LongType()), ("city_id", T.LongType()), ("city_name", T.StringType())])
D_CUSTOMER = struct([
    ("id", T.LongType()), ("customer_id", T.LongType()), ("first_name", T.StringType()),
    ("last_name", T.StringType()), ("city_id", T.LongType()),
])
D_ITEM = struct([("id", T.LongType()), ("item_id", T.LongType()), ("item_name", T.StringType())])
F_SALES = struct([
    ("id", T.LongType()), ("date_id", T.LongType()), ("item_id", T.LongType()),
    ("customer_id", T.LongType()), ("city_id", T.LongType()), ("quantity", T.LongType()),
    ("payment_amount", FACT_AMOUNT), ("status", T.StringType()),
    ("first_load_date", T.DateType()), ("month", T.DateType()),
])
F_RETENTION = struct([
    ("start_date", T.DateType()), ("period_name", T.StringType()),
    ("new_customers_count", T.LongType()), ("returning_customers_count", T.LongType()),
    ("refunded_customers_count", T.LongType()), ("new_customers_revenue", T.LongType()),
    ("returning_customers_revenue", T.LongType()), ("refunded_customers_revenue", T.LongType()),
])
EVENTS_LOG = struct([
    ("id", T.LongType()), ("datetime", T.TimestampNTZType()), ("proc_name", T.StringType()),
    ("target_table", T.StringType()), ("source_file", T.StringType()),
    ("duration_ms", T.IntegerType()), ("rows", T.LongType()), ("status", T.StringType()),
    ("msg", T.StringType()), ("target_date", T.DateType()),
])
LOAD_HISTORY = struct([
    ("id", T.LongType()), ("datetime", T.TimestampNTZType()), ("proc_name", T.StringType()),
    ("target_table", T.StringType()), ("source_table", T.StringType()),
    ("duration_ms", T.LongType()), ("rows", T.LongType()), ("status", T.StringType()),
    ("msg", T.StringType()), ("target_date", T.DateType()),
])
WEEKLY_CITY_REVENUE = struct([
    ("week_start", T.DateType()), ("city_id", T.LongType()), ("facts", T.LongType()),
    ("units", T.LongType()), ("revenue", T.DecimalType(20, 2)),
])
OPEN_DAYS = struct([("load_date", T.DateType())])
SEQUENCES = struct([("table_name", T.StringType()), ("last_id", T.LongType())])

#: Dimension definitions: natural key and attribute columns.
DIMENSIONS = {
    "d_city": ("city_id", ["city_name"], D_CITY),
    "d_customer": ("customer_id", ["first_name", "last_name", "city_id"], D_CUSTOMER),
    "d_item": ("item_id", ["item_name"], D_ITEM),
}

#: Column length limits of the mart (characters) and the largest amount
#: a decimal(10,2) holds.  Audit messages are cut to MESSAGE_LIMIT.
TEXT_LIMITS = {"first_name": 15, "last_name": 15, "city_name": 50, "item_name": 50, "status": 20}
AMOUNT_LIMIT = 100_000_000  # |amount| must stay below this to fit decimal(10,2)
MESSAGE_LIMIT = 1000

#: The calendar's fixed span.
CALENDAR_START = "1970-01-01"
CALENDAR_END = "2049-12-31"
