"""Plain SQL statements of the analytics, price, research and batch reports (DuckDB).

Each one states its report directly over the source tables, reusing the
accepted-batch state of :data:`salesmart.plans.mart_sql.PRELUDE`, as an
independent check of the Spark plans.
"""

from .mart_sql import PRELUDE

WEEK = "CAST(date_trunc('week', {}) AS DATE)"

WEEKLY_REVENUE_BY_CITY = PRELUDE + f"""
SELECT {WEEK.format('f.sale_date')} AS week_start, f.city_id, c.city_name, count(*) AS facts,
  CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS revenue
FROM facts f JOIN cities c USING (city_id)
GROUP BY 1, f.city_id, c.city_name"""

DAILY_ITEM_SALES = PRELUDE + """
SELECT f.sale_date, f.item_id, i.item_name, count(*) AS facts, CAST(sum(f.quantity) AS BIGINT) AS units,
  CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS revenue
FROM facts f JOIN items i USING (item_id)
GROUP BY f.sale_date, f.item_id, i.item_name"""

TOP_ITEMS_WEEKLY = PRELUDE + f""",
weekly AS (
  SELECT {WEEK.format('sale_date')} AS week_start, item_id,
    CAST(sum(payment_amount) AS DECIMAL(20,2)) AS revenue
  FROM status_facts WHERE status = 'shipped' AND payment_amount IS NOT NULL
  GROUP BY 1, item_id
),
ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY week_start ORDER BY revenue DESC, item_id ASC) AS INTEGER)
    AS rank FROM weekly
)
SELECT r.week_start, r.rank, r.item_id, i.item_name, r.revenue
FROM ranked r LEFT JOIN items i USING (item_id) WHERE r.rank <= 10"""

REFUND_RATE_BY_ITEM = PRELUDE + """
SELECT item_id, count(*) FILTER (WHERE status = 'shipped') AS shipped,
  count(*) FILTER (WHERE status = 'refunded') AS refunded,
  CAST(coalesce(sum(payment_amount) FILTER (WHERE status = 'refunded'), 0) AS DECIMAL(20,2)) AS refunded_amount,
  CAST(count(*) FILTER (WHERE status = 'refunded') AS DOUBLE)
    / nullif(count(*) FILTER (WHERE status IN ('shipped', 'refunded')), 0) AS refund_share
FROM status_facts GROUP BY item_id"""

COHORT_RETENTION = PRELUDE + f""",
customer_weeks AS (SELECT DISTINCT customer_id, {WEEK.format('sale_date')} AS week FROM facts),
cohorts AS (SELECT customer_id, min(week) AS cohort_week FROM customer_weeks GROUP BY customer_id),
cells AS (
  SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_since,
    count(*) AS customers
  FROM customer_weeks JOIN cohorts USING (customer_id) GROUP BY 1, 2
)
SELECT c.cohort_week, c.weeks_since, c.customers, s.customers AS cohort_size
FROM cells c JOIN cells s ON s.cohort_week = c.cohort_week AND s.weeks_since = 0"""

_LIFETIME = f"""
lifetime AS (
  SELECT f.customer_id, c.first_name, c.last_name, min(f.sale_date) AS first_date,
    max(f.sale_date) AS last_date, count(*) AS facts,
    count(DISTINCT {WEEK.format('f.sale_date')}) AS active_weeks,
    CAST(sum(f.payment_amount) AS DECIMAL(20,2)) AS revenue
  FROM facts f JOIN customers c USING (customer_id)
  GROUP BY f.customer_id, c.first_name, c.last_name
)"""

CUSTOMER_LIFETIME_SUMMARY = PRELUDE + "," + _LIFETIME + """
SELECT * FROM lifetime"""

RFM_SEGMENTS = PRELUDE + "," + _LIFETIME + """,
vals AS (
  SELECT customer_id, CAST(date_diff('day', last_date, DATE '2022-12-31') AS INTEGER) AS recency_days,
    facts AS frequency, CAST(coalesce(revenue, 0) AS DECIMAL(20,2)) AS monetary FROM lifetime
),
ranks AS (
  SELECT *, count(*) OVER () AS n,
    rank() OVER (ORDER BY recency_days ASC) - 1 AS pr,
    rank() OVER (ORDER BY frequency DESC) - 1 AS pf,
    rank() OVER (ORDER BY monetary DESC) - 1 AS pm
  FROM vals
),
scored AS (
  SELECT customer_id, recency_days, frequency, monetary,
    CAST(5 - floor(5 * pr / n) AS INTEGER) AS r_score,
    CAST(5 - floor(5 * pf / n) AS INTEGER) AS f_score,
    CAST(5 - floor(5 * pm / n) AS INTEGER) AS m_score
  FROM ranks
)
SELECT *, CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS segment
FROM scored"""

SALES_CALENDAR_ROLLUP = PRELUDE + """
SELECT CAST(year(sale_date) AS INTEGER) AS year_actual, CAST(quarter(sale_date) AS INTEGER) AS quarter_actual,
  CAST(month(sale_date) AS INTEGER) AS month_actual, count(*) AS facts,
  CAST(sum(payment_amount) AS DECIMAL(20,2)) AS revenue
FROM facts GROUP BY ROLLUP (1, 2, 3)"""

WEEKEND_SALES_SHARE = PRELUDE + """,
monthly AS (
  SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month,
    CAST(coalesce(sum(payment_amount) FILTER (WHERE isodow(sale_date) IN (6, 7)), 0) AS DECIMAL(20,2))
      AS weekend_revenue,
    CAST(coalesce(sum(payment_amount) FILTER (WHERE isodow(sale_date) NOT IN (6, 7)), 0) AS DECIMAL(20,2))
      AS weekday_revenue
  FROM facts GROUP BY 1
)
SELECT *, CASE WHEN weekend_revenue + weekday_revenue <> 0
  THEN CAST(weekend_revenue AS DOUBLE) / CAST(weekend_revenue + weekday_revenue AS DOUBLE) END AS weekend_share
FROM monthly"""

WEEKLY_ACTIVE_CUSTOMERS = PRELUDE + f""",
buyers AS (SELECT DISTINCT {WEEK.format('sale_date')} AS week_start, customer_id FROM facts),
active AS (SELECT DISTINCT {WEEK.format('CAST(date_time AS DATE)')} AS week_start, customer_id
           FROM user_activity_log)
SELECT week_start, count(b.customer_id) AS buyers, count(a.customer_id) AS active,
  count(*) FILTER (WHERE a.customer_id IS NOT NULL AND b.customer_id IS NOT NULL) AS both
FROM buyers b FULL OUTER JOIN active a USING (week_start, customer_id)
GROUP BY week_start"""

_ORDER_CONTENT = ("date_time, city_id, city_name, customer_id, first_name, last_name, item_id, "
                  "item_name, quantity, payment_amount, status")

RESENT_LINES = f"""
WITH tagged AS (
  SELECT load_date, min(load_date) OVER (PARTITION BY {_ORDER_CONTENT}) AS first_load_date,
    row_number() OVER (PARTITION BY load_date, {_ORDER_CONTENT}) AS copy
  FROM user_orders_log
)
SELECT load_date, count(*) AS lines, count(*) FILTER (WHERE load_date > first_load_date) AS resent,
  count(*) FILTER (WHERE copy > 1) AS copies
FROM tagged GROUP BY load_date"""

ACTIVITY_RESENT_ROWS = """
WITH tagged AS (
  SELECT load_date, date_time, action_id, customer_id, quantity,
    min(load_date) OVER (PARTITION BY date_time, action_id, customer_id, quantity) AS first_load_date
  FROM user_activity_log
)
SELECT load_date, count(*) AS rows, count(*) FILTER (WHERE load_date > first_load_date) AS resent,
  count(DISTINCT (date_time, action_id, customer_id, quantity)) FILTER (WHERE load_date = first_load_date)
    AS new_contents
FROM tagged GROUP BY load_date"""

LATE_ARRIVALS = """
SELECT load_date, CAST(date_time AS DATE) AS order_date, count(*) AS lines,
  CAST(date_diff('day', CAST(date_time AS DATE), load_date) AS INTEGER) AS days_late
FROM user_orders_log
WHERE load_date > (SELECT min(load_date) FROM user_orders_log) AND date_time IS NOT NULL
  AND date_diff('day', CAST(date_time AS DATE), load_date) > 1
GROUP BY 1, 2"""

TOUCHED_PERIODS = """
SELECT load_date, CAST(date_trunc('week', CAST(date_time AS DATE)) AS DATE) AS start_date, count(*) AS lines,
  count(*) FILTER (WHERE isodow(date_time) = 1) AS monday_lines
FROM user_orders_log
WHERE date_time IS NOT NULL AND CAST(date_time AS DATE) BETWEEN DATE '1970-01-01' AND DATE '2049-12-31'
GROUP BY 1, 2"""

ITEM_NAME_HISTORY = """
SELECT item_id, item_name, min(date_time) AS first_seen, max(date_time) AS last_seen,
  min(load_date) AS first_load_date, max(load_date) AS last_load_date, count(*) AS lines
FROM user_orders_log WHERE item_name IS NOT NULL GROUP BY item_id, item_name"""

ACTIVITY_DAILY_ACTIONS = """
SELECT CAST(date_time AS DATE) AS activity_date, action_id, count(*) AS events,
  count(DISTINCT customer_id) AS customers, CAST(sum(quantity) AS BIGINT) AS units
FROM user_activity_log GROUP BY 1, 2"""

_OBSERVED = "SELECT * FROM price_log WHERE item_id IS NOT NULL AND price IS NOT NULL"

LATEST_PRICE_PER_ITEM = f"""
SELECT item_id, datetime AS observed_at, price, category_id FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id
      ORDER BY datetime DESC NULLS LAST, price DESC, category_id DESC NULLS LAST) AS rn
  FROM ({_OBSERVED}))
WHERE rn = 1"""

PRICE_CHANGES = f"""
WITH daily AS (
  SELECT item_id, CAST(datetime AS DATE) AS day, max(price) AS price
  FROM ({_OBSERVED}) WHERE datetime IS NOT NULL GROUP BY 1, 2
),
chained AS (
  SELECT *, lag(price) OVER (PARTITION BY item_id ORDER BY day) AS old_price,
    lag(day) OVER (PARTITION BY item_id ORDER BY day) AS old_day
  FROM daily
)
SELECT item_id, day AS change_date, old_price, price AS new_price,
  CAST(date_diff('day', old_day, day) AS INTEGER) AS days_since
FROM chained WHERE old_day IS NOT NULL AND old_price <> price"""

PRICE_ASOF_ORDERS = PRELUDE + f""",
obs AS ({_OBSERVED} AND datetime IS NOT NULL),
candidates AS (
  SELECT f.date_id, f.item_id, f.customer_id, f.city_id, f.quantity, f.payment_amount,
    o.price AS list_price, o.datetime AS observed_at,
    row_number() OVER (PARTITION BY f.date_id, f.item_id, f.customer_id, f.city_id, f.quantity,
                       f.payment_amount ORDER BY o.datetime DESC NULLS LAST, o.price DESC) AS rn
  FROM facts f LEFT JOIN obs o
    ON o.item_id = f.item_id AND o.datetime < CAST(f.sale_date + 1 AS TIMESTAMP)
)
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, list_price, observed_at
FROM candidates WHERE rn = 1"""

_RESEARCH_WEEKLY = """
research_weekly AS (
  SELECT CAST(date_trunc('week', CAST(date_id AS DATE)) AS DATE) AS week_start, category_id,
    count(DISTINCT geo_id) AS geos, CAST(sum(sales_qty) AS BIGINT) AS market_qty,
    CAST(sum(sales_amt) AS DECIMAL(24,2)) AS market_amt
  FROM (SELECT DISTINCT date_id, category_id, geo_id, sales_qty, sales_amt FROM customer_research)
  GROUP BY 1, 2
)"""

RESEARCH_WEEKLY_BY_CATEGORY = "WITH " + _RESEARCH_WEEKLY + " SELECT * FROM research_weekly"

RESEARCH_VS_SALES_SHARE = PRELUDE + "," + _RESEARCH_WEEKLY + f""",
categories AS ({LATEST_PRICE_PER_ITEM}),
ours AS (
  SELECT {WEEK.format('f.sale_date')} AS week_start, c.category_id, CAST(sum(f.quantity) AS BIGINT) AS our_units
  FROM facts f JOIN categories c USING (item_id) WHERE c.category_id IS NOT NULL GROUP BY 1, 2
)
SELECT week_start, category_id, o.our_units, r.market_qty,
  CASE WHEN r.market_qty <> 0 THEN CAST(o.our_units AS DOUBLE) / CAST(r.market_qty AS DOUBLE) END AS share
FROM ours o FULL OUTER JOIN research_weekly r USING (week_start, category_id)"""

ORPHAN_ROWS = PRELUDE + """
SELECT 'user_activity_log' AS table_name, customer_id AS key_value, count(*) AS rows
FROM user_activity_log WHERE customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'price_log', item_id, count(*) FROM price_log
WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM items) GROUP BY item_id"""

WRITE_CLUSTERED_FACTS = PRELUDE + """
SELECT CAST(date_trunc('month', sale_date) AS DATE) AS month, count(*) AS rows FROM facts GROUP BY 1"""

CUSTOMER_FACT_LOOKUP = PRELUDE + """
SELECT date_id, item_id, customer_id, city_id, quantity, payment_amount, status
FROM facts WHERE customer_id = 7000001"""

ACTIVITY_TO_PURCHASE = PRELUDE + f""",
acted AS (SELECT DISTINCT customer_id, CAST(date_time AS DATE) AS activity_date FROM user_activity_log),
converted AS (
  SELECT DISTINCT a.customer_id, a.activity_date FROM acted a JOIN facts f
    ON f.customer_id = a.customer_id AND f.sale_date BETWEEN a.activity_date AND a.activity_date + 7
)
SELECT {WEEK.format('a.activity_date')} AS week_start, count(DISTINCT a.customer_id) AS active_customers,
  count(DISTINCT c.customer_id) AS converted_customers,
  CAST(count(DISTINCT c.customer_id) AS DOUBLE) / count(DISTINCT a.customer_id) AS conversion_rate
FROM acted a LEFT JOIN converted c USING (customer_id, activity_date)
GROUP BY 1"""

ITEMS_BOUGHT_TOGETHER = PRELUDE + """,
bought AS (SELECT DISTINCT customer_id, item_id FROM facts),
everyone AS (SELECT count(DISTINCT customer_id) AS n FROM bought),
buyers AS (SELECT item_id, count(*) AS n FROM bought GROUP BY item_id),
pairs AS (
  SELECT a.item_id, b.item_id AS other_item_id, count(*) AS customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.item_id != b.item_id
  GROUP BY a.item_id, b.item_id
)
SELECT p.item_id, p.other_item_id, p.customers, p.customers / a.n AS confidence, p.customers / a.n / (b.n / e.n) AS lift
FROM pairs p JOIN buyers a USING (item_id) JOIN buyers b ON b.item_id = p.other_item_id CROSS JOIN everyone e
WHERE 100 * p.customers >= e.n"""

CUSTOMER_HISTORY = PRELUDE + """,
per_batch AS (
  SELECT customer_id, load_date, max(first_name) AS first_name, max(last_name) AS last_name, max(city_id) AS city_id
  FROM accepted GROUP BY customer_id, load_date
),
marked AS (
  SELECT *, lag(load_date) OVER w IS NULL OR first_name IS DISTINCT FROM lag(first_name) OVER w
    OR last_name IS DISTINCT FROM lag(last_name) OVER w OR city_id IS DISTINCT FROM lag(city_id) OVER w AS new
  FROM per_batch WINDOW w AS (PARTITION BY customer_id ORDER BY load_date)
)
SELECT customer_id, load_date AS valid_from, lead(load_date) OVER (PARTITION BY customer_id ORDER BY load_date) AS valid_to,
  first_name, last_name, city_id
FROM marked WHERE new"""

RECONCILE_MART = PRELUDE + """,
numbered AS (
  SELECT load_date, date_time, payment_amount, row_number() OVER k AS of_key, first_value(date_time) OVER k AS stored_time,
    row_number() OVER (PARTITION BY CAST(date_time AS DATE), item_id, customer_id, city_id, quantity, payment_amount, date_time
                       ORDER BY load_date) AS of_time
  FROM accepted
  WINDOW k AS (PARTITION BY CAST(date_time AS DATE), item_id, customer_id, city_id, quantity, payment_amount
               ORDER BY load_date, date_time)
),
outcomes AS (
  SELECT load_date, payment_amount, CASE WHEN of_key = 1 THEN 'stored' WHEN of_time = 1 AND date_time != stored_time THEN 'lost'
    ELSE 'repeat' END AS outcome
  FROM numbered
  UNION ALL
  SELECT load_date, payment_amount, 'rejected' FROM user_orders_log
  WHERE load_date IN (SELECT load_date FROM validation WHERE NOT accepted)
)
SELECT load_date, outcome, count(*) AS lines, CAST(sum(payment_amount) AS DECIMAL(22,2)) AS amount
FROM outcomes GROUP BY load_date, outcome"""

REPAIR_REJECTED_BATCHES = PRELUDE + """,
rejected AS (SELECT * FROM user_orders_log WHERE load_date IN (SELECT load_date FROM validation WHERE NOT accepted)),
marked AS (
  SELECT *, coalesce(date_time IS NULL OR city_id IS NULL OR customer_id IS NULL OR item_id IS NULL
      OR CAST(date_time AS DATE) NOT BETWEEN DATE '1970-01-01' AND DATE '2049-12-31', true)
    OR coalesce(length(first_name) > 15, false) OR coalesce(length(last_name) > 15, false)
    OR coalesce(length(city_name) > 50, false) OR coalesce(length(item_name) > 50, false)
    OR coalesce(length(status) > 20, false) OR coalesce(abs(payment_amount) >= 100000000, false)
    OR (load_date, customer_id) IN (
      SELECT (load_date, customer_id) FROM (SELECT DISTINCT load_date, customer_id, first_name, last_name FROM rejected)
      WHERE customer_id IS NOT NULL GROUP BY load_date, customer_id HAVING count(*) > 1)
    OR (load_date, city_id) IN (
      SELECT (load_date, city_id) FROM (SELECT DISTINCT load_date, city_id, city_name FROM rejected)
      WHERE city_id IS NOT NULL GROUP BY load_date, city_id HAVING count(*) > 1) AS faulty
  FROM rejected
),
saved AS (
  SELECT CAST(date_time AS DATE) AS sale_date, item_id, customer_id, city_id, quantity, payment_amount, min(load_date) AS load_date
  FROM marked WHERE NOT faulty GROUP BY ALL
),
inserted AS (
  SELECT * FROM saved s WHERE NOT EXISTS (
    SELECT 1 FROM facts f WHERE f.sale_date = s.sale_date AND f.item_id = s.item_id AND f.customer_id = s.customer_id
      AND f.city_id = s.city_id AND f.quantity IS NOT DISTINCT FROM s.quantity
      AND f.payment_amount IS NOT DISTINCT FROM s.payment_amount)
),
gains AS (SELECT load_date, count(*) AS n, sum(payment_amount) AS revenue FROM inserted GROUP BY load_date)
SELECT m.load_date, count(*) AS lines, count(*) FILTER (WHERE m.faulty) AS quarantined,
  coalesce(any_value(g.n), 0) AS facts_inserted, CAST(any_value(g.revenue) AS DECIMAL(20,2)) AS revenue
FROM marked m LEFT JOIN gains g USING (load_date) GROUP BY m.load_date"""
