"""Plain SQL statements of the mart reports, for DuckDB over the same tables.

They state each report's result directly from the order log (tables
registered as views under their own names) and serve as an independent
check of the Spark plans in :mod:`salesmart.plans.mart`.
"""

# Batch verdicts, the accepted lines, and the state every accepted batch
# leaves behind: facts (with and without status), customers, items, cities.
PRELUDE = """
WITH batch_lines AS (
  SELECT load_date, count(*) AS lines,
    count(*) FILTER (WHERE date_time IS NULL OR city_id IS NULL OR customer_id IS NULL OR item_id IS NULL
                      OR CAST(date_time AS DATE) < DATE '1970-01-01'
                      OR CAST(date_time AS DATE) > DATE '2049-12-31') AS null_lines,
    count(*) FILTER (WHERE length(first_name) > 15 OR length(last_name) > 15 OR length(city_name) > 50
                      OR length(item_name) > 50 OR length(status) > 20
                      OR abs(payment_amount) >= 100000000) AS limit_lines
  FROM user_orders_log GROUP BY load_date
),
customer_conflicts AS (
  SELECT load_date, count(*) AS n FROM (
    SELECT load_date, customer_id FROM (
      SELECT DISTINCT load_date, customer_id, first_name, last_name FROM user_orders_log
      WHERE customer_id IS NOT NULL)
    GROUP BY load_date, customer_id HAVING count(*) > 1)
  GROUP BY load_date
),
city_conflicts AS (
  SELECT load_date, count(*) AS n FROM (
    SELECT load_date, city_id FROM (
      SELECT DISTINCT load_date, city_id, city_name FROM user_orders_log WHERE city_id IS NOT NULL)
    GROUP BY load_date, city_id HAVING count(*) > 1)
  GROUP BY load_date
),
validation AS (
  SELECT b.load_date, b.lines, b.null_lines, b.limit_lines,
    coalesce(cu.n, 0) AS customer_conflicts, coalesce(ci.n, 0) AS city_conflicts,
    (b.null_lines = 0 AND b.limit_lines = 0 AND coalesce(cu.n, 0) = 0 AND coalesce(ci.n, 0) = 0) AS accepted
  FROM batch_lines b
  LEFT JOIN customer_conflicts cu USING (load_date)
  LEFT JOIN city_conflicts ci USING (load_date)
),
accepted AS (
  SELECT * FROM user_orders_log WHERE load_date IN (SELECT load_date FROM validation WHERE accepted)
),
fact_lines AS (
  SELECT CAST(date_diff('day', DATE '1970-01-01', CAST(date_time AS DATE)) + 1 AS BIGINT) AS date_id,
    item_id, customer_id, city_id, quantity, CAST(payment_amount AS DECIMAL(10,2)) AS payment_amount,
    coalesce(status, 'shipped') AS line_status, load_date, CAST(date_time AS DATE) AS sale_date
  FROM accepted
),
facts AS (
  SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, 'shipped' AS status,
    min(load_date) AS first_load_date, min(sale_date) AS sale_date
  FROM fact_lines GROUP BY date_id, item_id, customer_id, city_id, quantity, payment_amount
),
status_facts AS (
  SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, line_status AS status,
    min(load_date) AS first_load_date, min(sale_date) AS sale_date
  FROM fact_lines GROUP BY date_id, item_id, customer_id, city_id, quantity, payment_amount, line_status
),
customer_batch AS (
  SELECT customer_id, max(load_date) AS load_date FROM accepted GROUP BY customer_id
),
customers AS (
  SELECT a.customer_id, max(a.first_name) AS first_name, max(a.last_name) AS last_name,
    max(a.city_id) AS city_id, min(cb.load_date) AS last_load_date
  FROM accepted a JOIN customer_batch cb USING (customer_id, load_date) GROUP BY a.customer_id
),
city_batch AS (
  SELECT city_id, max(load_date) AS load_date FROM accepted GROUP BY city_id
),
cities AS (
  SELECT a.city_id, max(a.city_name) AS city_name
  FROM accepted a JOIN city_batch cb USING (city_id, load_date) GROUP BY a.city_id
),
item_batch AS (
  SELECT item_id, max(load_date) AS load_date FROM accepted GROUP BY item_id
),
items AS (
  SELECT item_id, item_name FROM (
    SELECT a.item_id, a.item_name,
      row_number() OVER (PARTITION BY a.item_id
                         ORDER BY a.date_time DESC NULLS FIRST, a.item_name DESC NULLS LAST) AS rn
    FROM accepted a JOIN item_batch ib USING (item_id, load_date))
  WHERE rn = 1
)
"""


def _retention(source: str, period_expr: str, where: str = "TRUE", name: str = "weekly") -> str:
    return PRELUDE + f""",
groups AS (
  SELECT {period_expr} AS start_date, customer_id, status, count(*) AS n, sum(payment_amount) AS amount
  FROM {source} WHERE {where}
  GROUP BY 1, customer_id, status
)
SELECT start_date, '{name}' AS period_name,
  count(*) FILTER (WHERE n = 1) AS new_customers_count,
  count(*) FILTER (WHERE n > 1 AND status = 'shipped') AS returning_customers_count,
  count(*) FILTER (WHERE status = 'refunded') AS refunded_customers_count,
  CAST(round(sum(CASE WHEN n = 1 THEN amount END), 0) AS BIGINT) AS new_customers_revenue,
  CAST(round(sum(CASE WHEN n > 1 AND status = 'shipped' THEN amount END), 0) AS BIGINT)
    AS returning_customers_revenue,
  CAST(round(sum(CASE WHEN status = 'refunded' THEN amount ELSE 0 END), 0) AS BIGINT)
    AS refunded_customers_revenue
FROM groups WHERE customer_id IN (SELECT customer_id FROM customers)
GROUP BY start_date
"""


BATCH_VALIDATION = PRELUDE + "SELECT * FROM validation"

NULL_VIOLATIONS = """
SELECT DISTINCT source_file, id, column_name, load_date FROM (
  SELECT source_file, id, load_date, 'date_time' AS column_name FROM user_orders_log
    WHERE date_time IS NULL OR CAST(date_time AS DATE) NOT BETWEEN DATE '1970-01-01' AND DATE '2049-12-31'
  UNION ALL SELECT source_file, id, load_date, 'city_id' FROM user_orders_log WHERE city_id IS NULL
  UNION ALL SELECT source_file, id, load_date, 'customer_id' FROM user_orders_log WHERE customer_id IS NULL
  UNION ALL SELECT source_file, id, load_date, 'item_id' FROM user_orders_log WHERE item_id IS NULL)
"""

DOMAIN_VIOLATIONS = """
SELECT DISTINCT source_file, id, column_name, load_date, CAST(length AS INTEGER) AS length FROM (
  SELECT source_file, id, load_date, 'first_name' AS column_name, length(first_name) AS length
    FROM user_orders_log WHERE length(first_name) > 15
  UNION ALL SELECT source_file, id, load_date, 'last_name', length(last_name)
    FROM user_orders_log WHERE length(last_name) > 15
  UNION ALL SELECT source_file, id, load_date, 'city_name', length(city_name)
    FROM user_orders_log WHERE length(city_name) > 50
  UNION ALL SELECT source_file, id, load_date, 'item_name', length(item_name)
    FROM user_orders_log WHERE length(item_name) > 50
  UNION ALL SELECT source_file, id, load_date, 'status', length(status)
    FROM user_orders_log WHERE length(status) > 20
  UNION ALL SELECT source_file, id, load_date, 'payment_amount', NULL
    FROM user_orders_log WHERE abs(payment_amount) >= 100000000)
"""

DUPLICATE_KEYS = """
SELECT load_date, 'd_customer' AS dimension, customer_id AS key_value, count(*) AS variants
FROM (SELECT DISTINCT load_date, customer_id, first_name, last_name FROM user_orders_log
      WHERE customer_id IS NOT NULL)
GROUP BY load_date, customer_id HAVING count(*) > 1
UNION ALL
SELECT load_date, 'd_city', city_id, count(*)
FROM (SELECT DISTINCT load_date, city_id, city_name FROM user_orders_log WHERE city_id IS NOT NULL)
GROUP BY load_date, city_id HAVING count(*) > 1
"""

CITY_DIMENSION = PRELUDE + "SELECT city_id, city_name FROM cities"
CUSTOMER_DIMENSION = PRELUDE + "SELECT customer_id, first_name, last_name, city_id FROM customers"
ITEM_DIMENSION = PRELUDE + "SELECT item_id, item_name FROM items"

SALES_FACT = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, status FROM facts"""
SALES_FACT_WITH_STATUS = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, status FROM status_facts"""
FACT_INSERT_ABSENT = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, first_load_date FROM facts"""
FACT_INSERT_NULL_UNSAFE = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount,
  CASE WHEN quantity IS NULL OR payment_amount IS NULL THEN count(DISTINCT load_date) ELSE 1 END AS copies
FROM fact_lines GROUP BY date_id, item_id, customer_id, city_id, quantity, payment_amount"""

CUSTOMER_PERIOD_TOTALS = PRELUDE + """
SELECT sale_date AS start_date, customer_id, status, count(*) AS n,
  CAST(sum(payment_amount) AS DECIMAL(20,2)) AS amount
FROM status_facts
WHERE isodow(sale_date) = 1 AND customer_id IN (SELECT customer_id FROM customers)
GROUP BY sale_date, customer_id, status"""

CUSTOMER_RETENTION = _retention("facts", "sale_date", "isodow(sale_date) = 1")
CUSTOMER_RETENTION_WITH_STATUS = _retention("status_facts", "sale_date", "isodow(sale_date) = 1")
CUSTOMER_RETENTION_FULL_WEEK = _retention("status_facts", "CAST(date_trunc('week', sale_date) AS DATE)")
CUSTOMER_RETENTION_MONTHLY = _retention("status_facts", "CAST(date_trunc('month', sale_date) AS DATE)",
                                        name="monthly")

COLLAPSED_ORDER_LINES = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount,
  count(DISTINCT (source_file, id)) AS lines, count(DISTINCT date_time) AS times
FROM (SELECT CAST(date_diff('day', DATE '1970-01-01', CAST(date_time AS DATE)) + 1 AS BIGINT) AS date_id,
        item_id, customer_id, city_id, quantity, CAST(payment_amount AS DECIMAL(10,2)) AS payment_amount,
        source_file, id, date_time FROM accepted)
GROUP BY date_id, item_id, customer_id, city_id, quantity, payment_amount
HAVING count(DISTINCT (source_file, id)) > 1"""

DIMENSION_CHANGES = PRELUDE + """,
per_batch AS (
  SELECT 'd_city' AS dimension, load_date, city_id AS key,
    [max(city_name)] AS vals FROM accepted GROUP BY load_date, city_id
  UNION ALL
  SELECT 'd_customer', load_date, customer_id,
    [max(first_name), max(last_name), CAST(max(city_id) AS VARCHAR)] FROM accepted GROUP BY load_date, customer_id
  UNION ALL
  SELECT 'd_item', load_date, item_id, [item_name] FROM (
    SELECT load_date, item_id, item_name, row_number() OVER (PARTITION BY load_date, item_id
        ORDER BY date_time DESC NULLS FIRST, item_name DESC NULLS LAST) AS rn FROM accepted) WHERE rn = 1
),
chained AS (
  SELECT dimension, load_date, vals,
    lag(vals) OVER (PARTITION BY dimension, key ORDER BY load_date) AS prev,
    row_number() OVER (PARTITION BY dimension, key ORDER BY load_date) AS seq
  FROM per_batch
)
SELECT load_date, dimension,
  count(*) FILTER (WHERE seq = 1) AS inserted,
  count(*) FILTER (WHERE seq > 1 AND prev IS DISTINCT FROM vals) AS changed,
  count(*) FILTER (WHERE seq > 1 AND prev IS NOT DISTINCT FROM vals) AS unchanged
FROM chained GROUP BY load_date, dimension"""
