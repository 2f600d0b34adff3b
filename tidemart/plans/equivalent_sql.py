"""The warehouse's results restated in plain SQL for DuckDB, used to test the Spark plans.

Each ``<QUERY>_SQL`` constant computes the same rows as the job of that name,
over views named after the raw tables (raw_customers, raw_orders, ...).  The
statements are written independently of the DataFrame code: silver tables are
common table expressions, rounding uses scaled integers, and means are exact sums
divided by counts.
"""

from __future__ import annotations

from tidemart.sources.schemas import FEEDS


def _ts(col: str) -> str:
    """Strict 'yyyy-MM-dd HH:mm:ss' parse; NULL for anything else."""
    return (
        f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
        f"THEN try_strptime({col}, '%Y-%m-%d %H:%M:%S') END)"
    )


def _money(col: str) -> str:
    return f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.[0-9]{{1,2}})?') THEN TRY_CAST({col} AS DECIMAL(10,2)) END)"


def _qty(col: str) -> str:
    return (
        f"(CASE WHEN regexp_full_match({col}, '-?[0-9]+(\\.0+)?') "
        f"THEN TRY_CAST(regexp_extract({col}, '^(-?[0-9]+)', 1) AS INTEGER) END)"
    )


def _pct(part: str, whole: str) -> str:
    """round(100*part/whole, 2), halves away from zero, for non-negative integers."""
    return (
        f"(CASE WHEN ({whole}) > 0 THEN CAST(CAST((20000 * CAST({part} AS HUGEINT) + ({whole})) // (2 * CAST({whole} AS HUGEINT)) "
        f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END)"
    )


def _ratio_pct(num: str, den: str) -> str:
    """round(100*num/den, 2) for decimal sums with six places, halves away from zero."""
    n = f"CAST(({num}) * 1000000 AS HUGEINT)"
    d = f"CAST(({den}) * 1000000 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} > 0 THEN CAST(CAST(sign({n}) * ((20000 * abs({n}) + {d}) // (2 * {d})) AS DECIMAL(18,0)) * 0.01 "
        f"AS DECIMAL(10,2)) END)"
    )


def _one_place(num: str, den: str) -> str:
    """round(num/den, 1) for integers, halves away from zero, as a double."""
    return (
        f"(CASE WHEN ({den}) > 0 THEN CAST(sign({num}) * ((20 * abs(CAST({num} AS HUGEINT)) + ({den})) // (2 * CAST({den} AS HUGEINT))) "
        f"AS DOUBLE) / 10 END)"
    )


def _mean(col: str) -> str:
    return f"(CAST(sum({col}) AS DOUBLE) / nullif(count({col}), 0))"


RATES_CTE = """rates AS (
  SELECT currency, CAST(rate AS DECIMAL(5,4)) AS rate FROM (VALUES
    ('USD', '1.0000'), ('EUR', '1.0850'), ('GBP', '1.2700'), ('CAD', '0.7400'),
    ('AUD', '0.6600'), ('JPY', '0.0068'), ('CNY', '0.1390'), ('INR', '0.0120')) t(currency, rate))"""

SILVER_CTES = f"""{RATES_CTE},
s_customers AS (
  SELECT customer_id, first_name, last_name, trim(first_name || ' ' || last_name) AS full_name,
         lower(trim(email)) AS email, trim(phone) AS phone, upper(trim(country)) AS country,
         {_ts('created_at')} AS customer_created_at,
         CASE WHEN upper(is_active) = 'TRUE' THEN true WHEN upper(is_active) = 'FALSE' THEN false END AS is_active,
         coalesce(trim(email) = '', true) AS is_email_missing,
         coalesce(trim(phone) = '', true) AS is_phone_missing
  FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {_ts('created_at')} DESC NULLS LAST,
               ingestion_ts DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
               email DESC NULLS LAST, phone DESC NULLS LAST, country DESC NULLS LAST,
               created_at DESC NULLS LAST, is_active DESC NULLS LAST) AS rn
        FROM raw_customers WHERE customer_id IS NOT NULL) WHERE rn = 1),
s_products AS (
  SELECT product_id, trim(product_name) AS product_name,
         coalesce(nullif(trim(category), ''), 'UNCATEGORIZED') AS category,
         CASE WHEN p >= 0 THEN p END AS price, upper(trim(currency)) AS currency,
         CASE WHEN upper(is_active) = 'FALSE' THEN false ELSE true END AS is_active,
         {_ts('created_at')} AS product_created_at,
         coalesce(p < 0, true) AS is_price_invalid,
         coalesce(trim(category) = '', true) AS is_category_missing
  FROM (SELECT *, {_money('price')} AS p,
               row_number() OVER (PARTITION BY product_id ORDER BY {_ts('created_at')} DESC NULLS LAST,
               ingestion_ts DESC NULLS LAST, product_name DESC NULLS LAST, category DESC NULLS LAST,
               price DESC NULLS LAST, currency DESC NULLS LAST, is_active DESC NULLS LAST,
               created_at DESC NULLS LAST) AS rn
        FROM raw_products WHERE product_id IS NOT NULL) WHERE rn = 1),
s_orders AS (
  SELECT o.order_id, o.customer_id, {_ts('o.order_date')} AS order_date, upper(trim(o.order_status)) AS order_status,
         CASE WHEN o.t >= 0 THEN o.t END AS order_total, upper(trim(o.currency)) AS currency,
         CAST({_ts('o.order_date')} AS DATE) AS order_date_key,
         o.customer_id IS NULL AS is_customer_missing,
         coalesce(o.t < 0, true) AS is_amount_invalid,
         o.customer_id NOT IN (SELECT customer_id FROM s_customers) OR o.customer_id IS NULL AS is_customer_orphaned
  FROM (SELECT *, {_money('total_amount')} AS t,
               row_number() OVER (PARTITION BY order_id ORDER BY {_ts('order_date')} DESC NULLS LAST,
               ingestion_ts DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST,
               order_status DESC NULLS LAST, total_amount DESC NULLS LAST, currency DESC NULLS LAST) AS rn
        FROM raw_orders WHERE order_id IS NOT NULL) o WHERE rn = 1),
s_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id,
         CASE WHEN q > 0 THEN q END AS quantity, CASE WHEN up >= 0 THEN up END AS unit_price,
         CAST(CASE WHEN q > 0 AND up >= 0 THEN q * up END AS DECIMAL(21,2)) AS line_total,
         coalesce(q <= 0, true) AS is_quantity_invalid, coalesce(up < 0, true) AS is_price_invalid,
         i.order_id IS NULL OR i.order_id NOT IN (SELECT order_id FROM s_orders) AS is_order_orphaned,
         i.product_id IS NULL OR i.product_id NOT IN (SELECT product_id FROM s_products) AS is_product_orphaned
  FROM (SELECT *, {_qty('quantity')} AS q, {_money('unit_price')} AS up,
               row_number() OVER (PARTITION BY order_item_id ORDER BY ingestion_ts DESC NULLS LAST,
               order_id DESC NULLS LAST, product_id DESC NULLS LAST, quantity DESC NULLS LAST,
               unit_price DESC NULLS LAST) AS rn
        FROM raw_order_items WHERE order_item_id IS NOT NULL) i WHERE rn = 1),
s_payments AS (
  SELECT p.payment_id, p.order_id, {_ts('p.payment_date')} AS payment_date,
         upper(trim(p.payment_method)) AS payment_method, CASE WHEN a >= 0 THEN a END AS amount,
         upper(trim(p.currency)) AS currency, upper(trim(p.payment_status)) AS payment_status,
         coalesce(upper(trim(p.payment_status)) = 'SUCCESS', false) AS is_payment_successful,
         coalesce(a < 0, true) AS is_amount_invalid,
         p.order_id IS NULL OR p.order_id NOT IN (SELECT order_id FROM s_orders) AS is_order_orphaned
  FROM (SELECT *, {_money('amount')} AS a,
               row_number() OVER (PARTITION BY payment_id ORDER BY {_ts('payment_date')} DESC NULLS LAST,
               ingestion_ts DESC NULLS LAST, order_id DESC NULLS LAST, payment_date DESC NULLS LAST,
               payment_method DESC NULLS LAST, amount DESC NULLS LAST, currency DESC NULLS LAST,
               payment_status DESC NULLS LAST) AS rn
        FROM raw_payments WHERE payment_id IS NOT NULL) p WHERE rn = 1),
s_shipments AS (
  SELECT shipment_id, order_id, sd AS shipment_date,
         CASE WHEN st IN ('IN_TRANSIT', 'CANCELLED', 'PENDING') THEN NULL ELSE dd END AS delivery_date,
         upper(trim(carrier)) AS carrier, st AS shipment_status,
         CASE WHEN st = 'DELIVERED' THEN date_diff('day', CAST(sd AS DATE), CAST(dd AS DATE)) END AS delivery_days,
         coalesce(st = 'DELIVERED', false) AND dd IS NOT NULL AS is_delivered,
         dd IS NULL AS is_delivery_date_missing,
         coalesce(st IN ('IN_TRANSIT', 'CANCELLED', 'PENDING'), false) AND dd IS NOT NULL AS is_delivery_date_illogical,
         coalesce(dd < sd, false) AS is_delivery_before_shipment,
         order_id IS NULL OR order_id NOT IN (SELECT order_id FROM s_orders) AS is_order_orphaned
  FROM (SELECT *, {_ts('shipment_date')} AS sd, {_ts('delivery_date')} AS dd, upper(trim(shipment_status)) AS st,
               row_number() OVER (PARTITION BY shipment_id ORDER BY {_ts('shipment_date')} DESC NULLS LAST,
               ingestion_ts DESC NULLS LAST, order_id DESC NULLS LAST, shipment_date DESC NULLS LAST,
               delivery_date DESC NULLS LAST, carrier DESC NULLS LAST, shipment_status DESC NULLS LAST) AS rn
        FROM raw_shipments WHERE shipment_id IS NOT NULL) WHERE rn = 1)"""

GOLD_CTES = f"""{SILVER_CTES},
g_dim_date AS (
  SELECT d AS date_key, year(d) AS year, quarter(d) AS quarter, month(d) AS month, strftime(d, '%b') AS month_name,
         weekofyear(d) AS week, dayofweek(d) AS day_of_week, strftime(d, '%a') AS day_name, day(d) AS day,
         dayofweek(d) IN (0, 6) AS is_weekend, CAST(date_trunc('month', d) AS DATE) AS month_start_date,
         CAST(last_day(d) AS DATE) AS month_end_date
  FROM (SELECT CAST(unnest(generate_series(min(order_date_key), max(order_date_key), INTERVAL 1 DAY)) AS DATE) AS d
        FROM s_orders HAVING min(order_date_key) IS NOT NULL)),
g_dim_customer AS (
  SELECT customer_id, first_name, last_name, full_name, email, phone, country, is_active, customer_created_at FROM s_customers),
g_dim_product AS (
  SELECT product_id, product_name, category, price, currency, is_active, product_created_at FROM s_products),
items_by_order AS (
  SELECT i.order_id, count(*) AS n, sum(i.quantity) AS qty, CAST(sum(i.line_total) AS DECIMAL(30,2)) AS lt,
         sum(CAST(p.price * i.quantity * r.rate AS DECIMAL(30,6))) AS list_usd,
         sum(CAST((p.price - i.unit_price) * i.quantity * r.rate AS DECIMAL(30,6))) AS disc_usd
  FROM s_order_items i LEFT JOIN s_products p ON p.product_id = i.product_id LEFT JOIN rates r ON r.currency = p.currency
  GROUP BY i.order_id),
pay_by_order AS (
  SELECT p.order_id, sum(CAST(p.amount * r.rate AS DECIMAL(30,6))) AS paid,
         max(CASE WHEN p.is_payment_successful THEN p.payment_method END) AS method,
         bool_or(p.is_payment_successful) AS any_ok
  FROM s_payments p LEFT JOIN rates r ON r.currency = p.currency WHERE NOT p.is_order_orphaned GROUP BY p.order_id),
ship_by_order AS (
  SELECT * FROM (SELECT order_id, shipment_status, shipment_date, delivery_date, delivery_days,
         row_number() OVER (PARTITION BY order_id ORDER BY shipment_date DESC NULLS LAST, shipment_id DESC) AS rn
         FROM s_shipments WHERE order_id IS NOT NULL) WHERE rn = 1),
g_fact_orders AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.order_date_key, o.order_status, o.currency AS original_currency,
         o.order_total AS order_total_original, CAST(o.order_total * r.rate AS DECIMAL(16,6)) AS order_total_usd,
         CAST(coalesce(i.n, 0) AS BIGINT) AS order_item_count, CAST(i.qty AS BIGINT) AS total_quantity,
         CAST(i.lt * r.rate AS DECIMAL(38,6)) AS order_revenue_usd,
         CAST(i.list_usd AS DECIMAL(38,6)) AS list_price_total_usd, CAST(i.disc_usd AS DECIMAL(38,6)) AS total_discount_usd,
         CAST(coalesce(p.paid, 0) AS DECIMAL(38,6)) AS payment_amount_usd,
         CASE WHEN coalesce(p.any_ok, false) THEN 'SUCCESS' END AS payment_status, p.method AS payment_method,
         CAST(coalesce(p.any_ok, false) AS INTEGER) AS is_paid,
         coalesce(s.shipment_status, 'NOT_SHIPPED') AS shipment_status, s.shipment_date, s.delivery_date, s.delivery_days,
         CAST(coalesce(s.shipment_status = 'DELIVERED' AND s.delivery_date IS NOT NULL, false) AS INTEGER) AS is_delivered,
         CAST(coalesce(o.order_status = 'COMPLETED', false) AND coalesce(p.any_ok, false)
              AND coalesce(s.shipment_status = 'DELIVERED', false) AS INTEGER) AS is_fulfilled
  FROM s_orders o LEFT JOIN rates r ON r.currency = o.currency
       LEFT JOIN items_by_order i ON i.order_id = o.order_id
       LEFT JOIN pay_by_order p ON p.order_id = o.order_id
       LEFT JOIN ship_by_order s ON s.order_id = o.order_id
  WHERE NOT o.is_customer_orphaned),
g_fact_order_items AS (
  SELECT i.order_item_id, i.order_id, i.product_id, o.customer_id, o.order_date, o.order_date_key,
         p.category AS product_category, p.currency AS original_currency, i.quantity,
         p.price AS list_price_original, CAST(p.price * r.rate AS DECIMAL(16,6)) AS list_price_usd,
         i.unit_price AS actual_price_original, CAST(i.unit_price * r.rate AS DECIMAL(16,6)) AS actual_price_usd,
         CAST(i.line_total * r.rate AS DECIMAL(27,6)) AS revenue_usd,
         CAST(p.price * i.quantity * r.rate AS DECIMAL(27,6)) AS list_total_usd,
         CAST((p.price - i.unit_price) * r.rate AS DECIMAL(17,6)) AS discount_per_unit_usd,
         CAST((p.price - i.unit_price) * r.rate * i.quantity AS DECIMAL(28,6)) AS total_discount_usd,
         CASE WHEN p.price > 0 THEN CAST(CAST(sign(p.price - i.unit_price) * ((20000 * abs(CAST((p.price - i.unit_price) * 100 AS BIGINT)) + CAST(p.price * 100 AS BIGINT))
              // (2 * CAST(p.price * 100 AS BIGINT))) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2))
              ELSE CAST(0 AS DECIMAL(10,2)) END AS discount_percentage,
         o.order_status
  FROM s_order_items i JOIN s_orders o ON o.order_id = i.order_id JOIN s_products p ON p.product_id = i.product_id
       LEFT JOIN rates r ON r.currency = p.currency
  WHERE NOT (i.is_order_orphaned OR i.is_product_orphaned OR i.is_quantity_invalid OR i.is_price_invalid)),
g_fact_payments AS (
  SELECT p.payment_id, p.order_id, o.customer_id, p.payment_date, CAST(p.payment_date AS DATE) AS payment_date_key,
         p.payment_method, p.payment_status, p.is_payment_successful, p.currency AS original_currency,
         p.amount AS payment_amount_original, CAST(p.amount * ry.rate AS DECIMAL(16,6)) AS payment_amount_usd,
         o.order_total AS order_total_original, CAST(o.order_total * ro.rate AS DECIMAL(16,6)) AS order_total_usd,
         CAST(CAST(p.amount * ry.rate AS DECIMAL(16,6)) - CAST(o.order_total * ro.rate AS DECIMAL(16,6)) AS DECIMAL(17,6)) AS payment_difference_usd
  FROM s_payments p JOIN s_orders o ON o.order_id = p.order_id
       LEFT JOIN rates ry ON ry.currency = p.currency LEFT JOIN rates ro ON ro.currency = o.currency
  WHERE NOT p.is_order_orphaned AND NOT p.is_amount_invalid),
g_fact_shipments AS (
  SELECT s.shipment_id, s.order_id, o.customer_id, s.shipment_date, CAST(s.shipment_date AS DATE) AS shipment_date_key,
         s.delivery_date, CAST(s.delivery_date AS DATE) AS delivery_date_key, s.carrier, s.shipment_status,
         s.delivery_days, s.is_delivered, o.order_date,
         CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(s.shipment_date AS DATE)) AS INTEGER) AS days_to_ship,
         CAST(date_diff('day', CAST(o.order_date AS DATE), CAST(s.delivery_date AS DATE)) AS INTEGER) AS days_to_deliver,
         o.currency AS original_currency, o.order_total AS order_total_original,
         CAST(o.order_total * r.rate AS DECIMAL(16,6)) AS order_total_usd
  FROM s_shipments s JOIN s_orders o ON o.order_id = s.order_id LEFT JOIN rates r ON r.currency = o.currency
  WHERE NOT s.is_order_orphaned)"""

_ORDER_MEASURES = f"""count(*) AS total_orders, CAST(sum(order_revenue_usd) AS DECIMAL(38,6)) AS total_revenue_usd,
         {_mean('order_revenue_usd')} AS avg_order_value_usd, CAST(sum(total_quantity) AS BIGINT) AS total_items_sold,
         CAST(sum(total_discount_usd) AS DECIMAL(38,6)) AS total_discounts_usd"""

_ORDER_STATES = """CAST(sum(is_paid) AS BIGINT) AS paid_orders, CAST(sum(is_delivered) AS BIGINT) AS delivered_orders,
         CAST(sum(is_fulfilled) AS BIGINT) AS fulfilled_orders"""

MART_CTES = f"""{GOLD_CTES},
m_daily_revenue AS (
  SELECT d.date_key, d.year, d.month, d.month_name, d.day, d.day_name, {_ORDER_MEASURES}, {_ORDER_STATES}
  FROM g_fact_orders f JOIN g_dim_date d ON d.date_key = f.order_date_key
  GROUP BY d.date_key, d.year, d.month, d.month_name, d.day, d.day_name),
m_monthly_revenue AS (
  SELECT d.year, d.month, d.month_name, {_ORDER_MEASURES},
         {_ratio_pct('sum(total_discount_usd)', 'sum(list_price_total_usd)')} AS avg_discount_percentage,
         count(DISTINCT customer_id) AS unique_customers,
         {_pct('sum(is_paid)', 'count(*)')} AS payment_success_rate,
         {_pct('sum(is_delivered)', 'count(*)')} AS delivery_rate,
         {_mean('delivery_days')} AS avg_delivery_days
  FROM g_fact_orders f JOIN g_dim_date d ON d.date_key = f.order_date_key
  GROUP BY d.year, d.month, d.month_name),
m_customer_lifetime_value AS (
  SELECT c.customer_id, c.full_name, c.email, c.country, c.is_active, count(*) AS total_orders,
         CAST(sum(f.order_revenue_usd) AS DECIMAL(38,6)) AS lifetime_revenue_usd,
         {_mean('f.order_revenue_usd')} AS avg_order_value_usd,
         CAST(sum(f.total_quantity) AS BIGINT) AS total_items_purchased,
         CAST(sum(f.total_discount_usd) AS DECIMAL(38,6)) AS total_discounts_received_usd,
         min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
         CAST(date_diff('day', CAST(min(f.order_date) AS DATE), CAST(max(f.order_date) AS DATE)) AS INTEGER) AS customer_lifetime_days,
         {_pct('sum(f.is_paid)', 'count(*)')} AS payment_success_rate
  FROM g_dim_customer c JOIN g_fact_orders f ON f.customer_id = c.customer_id
  GROUP BY c.customer_id, c.full_name, c.email, c.country, c.is_active),
m_product_performance AS (
  SELECT p.product_id, p.product_name, p.category, p.price AS list_price, p.currency, p.is_active,
         count(DISTINCT f.order_id) AS times_ordered, CAST(sum(f.quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(f.revenue_usd) AS DECIMAL(38,6)) AS total_revenue_usd,
         {_mean('f.actual_price_usd')} AS avg_selling_price_usd,
         CAST(sum(f.total_discount_usd) AS DECIMAL(38,6)) AS total_discounts_given_usd,
         {_mean('f.discount_percentage')} AS avg_discount_percentage,
         count(DISTINCT f.customer_id) AS unique_customers
  FROM g_dim_product p JOIN g_fact_order_items f ON f.product_id = p.product_id
  GROUP BY p.product_id, p.product_name, p.category, p.price, p.currency, p.is_active),
m_category_performance AS (
  SELECT product_category, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
         CAST(sum(revenue_usd) AS DECIMAL(38,6)) AS total_revenue_usd, {_mean('revenue_usd')} AS avg_line_value_usd,
         CAST(sum(total_discount_usd) AS DECIMAL(38,6)) AS total_discounts_usd,
         {_mean('discount_percentage')} AS avg_discount_percentage,
         count(DISTINCT customer_id) AS unique_customers, count(DISTINCT product_id) AS unique_products
  FROM g_fact_order_items GROUP BY product_category),
m_payment_analysis AS (
  SELECT payment_method, payment_status, original_currency, count(*) AS total_transactions,
         CAST(sum(payment_amount_usd) AS DECIMAL(38,6)) AS total_amount_usd,
         {_mean('payment_amount_usd')} AS avg_transaction_amount_usd,
         count(*) FILTER (WHERE is_payment_successful) AS successful_payments,
         {_pct('count(*) FILTER (WHERE is_payment_successful)', 'count(*)')} AS success_rate
  FROM g_fact_payments GROUP BY payment_method, payment_status, original_currency),
m_shipment_performance AS (
  SELECT carrier, shipment_status, count(*) AS total_shipments,
         count(*) FILTER (WHERE is_delivered) AS delivered_shipments,
         {_pct('count(*) FILTER (WHERE is_delivered)', 'count(*)')} AS delivery_rate,
         {_mean('delivery_days')} AS avg_delivery_days, min(delivery_days) AS min_delivery_days,
         max(delivery_days) AS max_delivery_days, {_mean('days_to_ship')} AS avg_days_to_ship,
         {_mean('days_to_deliver')} AS avg_days_to_deliver
  FROM g_fact_shipments GROUP BY carrier, shipment_status)"""


def _with(ctes: str, body: str) -> str:
    return f"WITH {ctes}\n{body}"


CLEAN_CUSTOMERS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.CUSTOMERS' AS source_table FROM s_customers")
CLEAN_PRODUCTS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.PRODUCTS' AS source_table FROM s_products")
CLEAN_ORDERS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.ORDERS' AS source_table FROM s_orders")
CLEAN_ORDER_ITEMS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.ORDER_ITEMS' AS source_table FROM s_order_items")
CLEAN_PAYMENTS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.PAYMENTS' AS source_table FROM s_payments")
CLEAN_SHIPMENTS_SQL = _with(SILVER_CTES, "SELECT *, 'BRONZE.SHIPMENTS' AS source_table FROM s_shipments")
DIM_DATE_SQL = _with(GOLD_CTES, "SELECT * FROM g_dim_date")
DIM_CUSTOMER_SQL = _with(GOLD_CTES, "SELECT * FROM g_dim_customer")
DIM_PRODUCT_SQL = _with(GOLD_CTES, "SELECT * FROM g_dim_product")
FACT_ORDERS_SQL = _with(GOLD_CTES, "SELECT * FROM g_fact_orders")
FACT_ORDER_ITEMS_SQL = _with(GOLD_CTES, "SELECT * FROM g_fact_order_items")
FACT_PAYMENTS_SQL = _with(GOLD_CTES, "SELECT * FROM g_fact_payments")
FACT_SHIPMENTS_SQL = _with(GOLD_CTES, "SELECT * FROM g_fact_shipments")
DAILY_REVENUE_SQL = _with(MART_CTES, "SELECT * FROM m_daily_revenue ORDER BY date_key DESC")
MONTHLY_REVENUE_SQL = _with(MART_CTES, "SELECT * FROM m_monthly_revenue ORDER BY year DESC, month DESC")
CUSTOMER_LIFETIME_VALUE_SQL = _with(MART_CTES, "SELECT * FROM m_customer_lifetime_value ORDER BY lifetime_revenue_usd DESC NULLS LAST")
PRODUCT_PERFORMANCE_SQL = _with(MART_CTES, "SELECT * FROM m_product_performance ORDER BY total_revenue_usd DESC NULLS LAST")
CATEGORY_PERFORMANCE_SQL = _with(MART_CTES, "SELECT * FROM m_category_performance ORDER BY total_revenue_usd DESC NULLS LAST")
PAYMENT_ANALYSIS_SQL = _with(MART_CTES, "SELECT * FROM m_payment_analysis ORDER BY total_amount_usd DESC NULLS LAST")
SHIPMENT_PERFORMANCE_SQL = _with(MART_CTES, "SELECT * FROM m_shipment_performance ORDER BY total_shipments DESC")

WEEKLY_REVENUE_SQL = _with(
    GOLD_CTES,
    f"""SELECT CAST(date_trunc('week', order_date_key) AS DATE) AS week_start, {_ORDER_MEASURES}, {_ORDER_STATES}
FROM g_fact_orders WHERE order_date_key IS NOT NULL GROUP BY 1 ORDER BY 1 DESC""",
)

ON_TIME_DELIVERY_SQL = _with(
    GOLD_CTES,
    f"""SELECT carrier, count(*) AS deliveries, count(*) FILTER (WHERE delivery_days <= 5) AS on_time,
       {_pct('count(*) FILTER (WHERE delivery_days <= 5)', 'count(*)')} AS on_time_rate
FROM g_fact_shipments WHERE delivery_days >= 0 GROUP BY carrier""",
)

ROW_COUNTS_SQL = _with(
    MART_CTES,
    """SELECT 'silver' AS layer, 'customers' AS table_name, count(*) AS row_count FROM s_customers
UNION ALL SELECT 'silver', 'products', count(*) FROM s_products
UNION ALL SELECT 'silver', 'orders', count(*) FROM s_orders
UNION ALL SELECT 'silver', 'order_items', count(*) FROM s_order_items
UNION ALL SELECT 'silver', 'payments', count(*) FROM s_payments
UNION ALL SELECT 'silver', 'shipments', count(*) FROM s_shipments
UNION ALL SELECT 'gold', 'dim_date', count(*) FROM g_dim_date
UNION ALL SELECT 'gold', 'dim_customer', count(*) FROM g_dim_customer
UNION ALL SELECT 'gold', 'dim_product', count(*) FROM g_dim_product
UNION ALL SELECT 'gold', 'fact_orders', count(*) FROM g_fact_orders
UNION ALL SELECT 'gold', 'fact_order_items', count(*) FROM g_fact_order_items
UNION ALL SELECT 'gold', 'fact_payments', count(*) FROM g_fact_payments
UNION ALL SELECT 'gold', 'fact_shipments', count(*) FROM g_fact_shipments
UNION ALL SELECT 'mart', 'daily_revenue', count(*) FROM m_daily_revenue
UNION ALL SELECT 'mart', 'customer_lifetime_value', count(*) FROM m_customer_lifetime_value
UNION ALL SELECT 'mart', 'product_performance', count(*) FROM m_product_performance""",
)

_INTEGRITY = """(SELECT count(*) FILTER (WHERE is_customer_orphaned) FROM s_orders) AS orphaned_orders,
       (SELECT count(*) FILTER (WHERE is_order_orphaned OR is_product_orphaned) FROM s_order_items) AS orphaned_items,
       (SELECT count(*) FILTER (WHERE is_order_orphaned) FROM s_payments) AS orphaned_payments,
       (SELECT count(*) FILTER (WHERE is_order_orphaned) FROM s_shipments) AS orphaned_shipments"""

INTEGRITY_REPORT_SQL = _with(
    SILVER_CTES,
    f"""SELECT *, orphaned_orders + orphaned_items + orphaned_payments + orphaned_shipments AS total_orphaned,
       CASE WHEN orphaned_orders + orphaned_items + orphaned_payments + orphaned_shipments = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM (SELECT {_INTEGRITY})""",
)

_ISSUES = """(SELECT count(*) FILTER (WHERE is_email_missing) FROM s_customers) AS missing_emails,
       (SELECT count(*) FILTER (WHERE is_price_invalid) FROM s_products) AS invalid_prices,
       (SELECT count(*) FILTER (WHERE is_quantity_invalid) FROM s_order_items) AS invalid_quantities,
       (SELECT count(*) FILTER (WHERE is_delivery_date_missing) FROM s_shipments) AS missing_delivery_dates,
       (SELECT count(*) FILTER (WHERE is_delivery_date_illogical) FROM s_shipments) AS illogical_delivery_dates"""

ISSUE_COUNTS_SQL = _with(SILVER_CTES, f"SELECT {_ISSUES}")

_TOTALS = """(SELECT count(*) FROM s_customers) + (SELECT count(*) FROM s_products) + (SELECT count(*) FROM s_orders)
       + (SELECT count(*) FROM s_order_items) + (SELECT count(*) FROM s_payments) + (SELECT count(*) FROM s_shipments)"""

QUALITY_SCORE_SQL = _with(
    SILVER_CTES,
    f"""SELECT total_records, total_issues,
       coalesce({_one_place('100 * (total_records - total_issues)', 'total_records')}, 0.0) AS quality_score
FROM (SELECT CAST({_TOTALS} AS BIGINT) AS total_records,
             CAST(missing_emails + invalid_prices + invalid_quantities + orphaned_orders + orphaned_items
                  + orphaned_payments + orphaned_shipments + illogical_delivery_dates AS BIGINT) AS total_issues
      FROM (SELECT {_ISSUES}, {_INTEGRITY}))""",
)

BUSINESS_METRICS_SQL = _with(
    SILVER_CTES,
    f"""SELECT coalesce({_one_place('100 * (n - failed)', 'n')}, 0.0) AS payment_success_rate,
       {_one_place('dd_sum', 'dd_n')} AS avg_delivery_days
FROM (SELECT (SELECT count(*) FROM s_payments) AS n,
             (SELECT count(*) FILTER (WHERE payment_status = 'FAILED') FROM s_payments) AS failed,
             (SELECT sum(delivery_days) FROM s_shipments) AS dd_sum,
             (SELECT count(delivery_days) FROM s_shipments) AS dd_n)""",
)

TOP_CUSTOMERS_SQL = _with(
    MART_CTES,
    """SELECT customer_id, full_name, lifetime_revenue_usd, total_orders, avg_order_value_usd
FROM m_customer_lifetime_value ORDER BY lifetime_revenue_usd DESC NULLS LAST, customer_id LIMIT 10""",
)

MONTHLY_TREND_SQL = _with(
    MART_CTES,
    """SELECT year, month_name, total_revenue_usd, total_orders, unique_customers, avg_discount_percentage
FROM m_monthly_revenue ORDER BY year DESC, month DESC""",
)

PRODUCT_DISCOUNTING_SQL = _with(
    MART_CTES,
    """SELECT product_name, category, CAST(list_price * r.rate AS DECIMAL(16,6)) AS list_price_usd, total_revenue_usd,
       total_quantity_sold, avg_discount_percentage, unique_customers
FROM m_product_performance p LEFT JOIN rates r ON r.currency = p.currency
WHERE total_quantity_sold > 10 ORDER BY total_revenue_usd DESC NULLS LAST""",
)

ORDERS_BY_CURRENCY_SQL = _with(
    GOLD_CTES, "SELECT original_currency, count(*) AS order_count FROM g_fact_orders GROUP BY original_currency"
)

MULTI_PAYMENT_ORDERS_SQL = _with(
    SILVER_CTES,
    """SELECT order_id, count(*) AS payment_count FROM s_payments GROUP BY order_id HAVING count(*) > 1
ORDER BY payment_count DESC, order_id""",
)

SHIPMENT_DATE_AUDIT_SQL = _with(
    SILVER_CTES,
    """SELECT shipment_status, count(*) AS total_shipments,
       count(*) FILTER (WHERE is_delivery_date_illogical) AS illogical_dates
FROM s_shipments GROUP BY shipment_status""",
)

PAYMENT_METHOD_SUCCESS_RATE_SQL = _with(
    GOLD_CTES,
    f"""SELECT payment_method, count(*) AS total_transactions,
       count(*) FILTER (WHERE is_payment_successful) AS successful_payments,
       {_pct('count(*) FILTER (WHERE is_payment_successful)', 'count(*)')} AS success_rate,
       CAST(sum(payment_amount_usd) AS DECIMAL(38,6)) AS total_amount_usd
FROM g_fact_payments GROUP BY payment_method""",
)

PAYMENT_RECONCILIATION_SQL = _with(
    GOLD_CTES,
    """SELECT order_id, customer_id, order_total_usd, paid_usd, difference_usd,
       CASE WHEN difference_usd IS NULL THEN 'UNKNOWN' WHEN difference_usd = 0 THEN 'MATCHED'
            WHEN difference_usd < 0 THEN 'UNDERPAID' ELSE 'OVERPAID' END AS status
FROM (SELECT o.order_id, o.customer_id, o.order_total_usd, CAST(coalesce(p.paid, 0) AS DECIMAL(38,6)) AS paid_usd,
             CAST(coalesce(p.paid, 0) - o.order_total_usd AS DECIMAL(38,6)) AS difference_usd
      FROM g_fact_orders o LEFT JOIN (SELECT order_id, sum(payment_amount_usd) AS paid FROM g_fact_payments
                                      WHERE is_payment_successful GROUP BY order_id) p ON p.order_id = o.order_id)""",
)



def _feed_sql(template) -> str:
    from tidemart.sources.schemas import FEEDS

    return "\nUNION ALL\n".join(template(f) for f in FEEDS.values())


def _key_audit(feed) -> str:
    cols = ", ".join(feed.columns)
    k = feed.key
    return f"""SELECT '{feed.table}' AS feed, count(*) AS total_rows, count(*) FILTER (WHERE {k} IS NULL) AS null_keys,
       count(DISTINCT {k}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {k} FROM {feed.table} WHERE {k} IS NOT NULL GROUP BY {k} HAVING count(*) > 1)) AS repeated_keys,
       count({k}) - count(DISTINCT {k}) AS extra_key_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {feed.table})) AS exact_copies,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT {cols} FROM {feed.table})) AS content_copies
FROM {feed.table}"""


KEY_DUPLICATE_AUDIT_SQL = _feed_sql(_key_audit)


def _load_audit(feed) -> str:
    cols = ", ".join(feed.columns)
    k = feed.key
    return f"""SELECT '{feed.table}' AS feed, l.ingestion_ts, l.rows_loaded, l.already_loaded, coalesce(nk.new_keys, 0) AS new_keys
FROM (SELECT ingestion_ts, count(*) AS rows_loaded, count(*) FILTER (WHERE ingestion_ts > first_seen) AS already_loaded
      FROM (SELECT ingestion_ts, min(ingestion_ts) OVER (PARTITION BY {cols}) AS first_seen FROM {feed.table})
      GROUP BY ingestion_ts) l
LEFT JOIN (SELECT m AS ingestion_ts, count(*) AS new_keys
           FROM (SELECT {k}, min(ingestion_ts) AS m FROM {feed.table} WHERE {k} IS NOT NULL GROUP BY {k}) GROUP BY m) nk
ON nk.ingestion_ts = l.ingestion_ts"""


REPEATED_LOAD_AUDIT_SQL = _feed_sql(_load_audit)

ORPHAN_PARENT_KEYS_SQL = _with(
    SILVER_CTES,
    """SELECT 'orders' AS child_table, 'customers' AS parent_table, customer_id AS missing_key, count(*) AS child_rows
FROM s_orders WHERE is_customer_orphaned GROUP BY customer_id
UNION ALL SELECT 'order_items', 'orders', order_id, count(*) FROM s_order_items WHERE is_order_orphaned GROUP BY order_id
UNION ALL SELECT 'order_items', 'products', product_id, count(*) FROM s_order_items WHERE is_product_orphaned GROUP BY product_id
UNION ALL SELECT 'payments', 'orders', order_id, count(*) FROM s_payments WHERE is_order_orphaned GROUP BY order_id
UNION ALL SELECT 'shipments', 'orders', order_id, count(*) FROM s_shipments WHERE is_order_orphaned GROUP BY order_id""",
)

UNKNOWN_CURRENCY_AUDIT_SQL = _with(
    SILVER_CTES,
    """SELECT 'products' AS table_name, currency, count(*) AS row_count, CAST(sum(price) AS DECIMAL(20,2)) AS amount_original
FROM s_products WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM rates) GROUP BY currency
UNION ALL SELECT 'orders', currency, count(*), CAST(sum(order_total) AS DECIMAL(20,2))
FROM s_orders WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM rates) GROUP BY currency
UNION ALL SELECT 'payments', currency, count(*), CAST(sum(amount) AS DECIMAL(20,2))
FROM s_payments WHERE currency IS NULL OR currency NOT IN (SELECT currency FROM rates) GROUP BY currency""",
)


def _lag(feed) -> str:
    if feed.business_time is None:
        return ""
    t = _ts(feed.business_time)
    return f"""SELECT '{feed.table}' AS feed,
       CAST(date_diff('day', CAST({t} AS DATE), CAST(timezone('UTC', ingestion_ts) AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS row_count
FROM {feed.table} WHERE {t} IS NOT NULL GROUP BY 2"""


LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(
    part for part in _feed_sql(_lag).split("\nUNION ALL\n") if part.strip()
)

SHIPMENT_REPEAT_AUDIT_SQL = _with(
    SILVER_CTES,
    """SELECT order_id, count(*) AS shipment_count, count(DISTINCT shipment_status) AS distinct_statuses
FROM s_shipments WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1""",
)

GOLD_REJECTS_SQL = _with(
    SILVER_CTES,
    """SELECT 'fact_orders' AS fact_name, order_id AS row_key, ['customer_orphaned'] AS reasons FROM s_orders WHERE is_customer_orphaned
UNION ALL SELECT 'fact_order_items', order_item_id, list_sort(list_filter([
    CASE WHEN is_order_orphaned THEN 'order_orphaned' END, CASE WHEN is_product_orphaned THEN 'product_orphaned' END,
    CASE WHEN is_quantity_invalid THEN 'quantity_invalid' END, CASE WHEN is_price_invalid THEN 'price_invalid' END], lambda x: x IS NOT NULL))
  FROM s_order_items WHERE is_order_orphaned OR is_product_orphaned OR is_quantity_invalid OR is_price_invalid
UNION ALL SELECT 'fact_payments', payment_id, list_sort(list_filter([
    CASE WHEN is_order_orphaned THEN 'order_orphaned' END, CASE WHEN is_amount_invalid THEN 'amount_invalid' END], lambda x: x IS NOT NULL))
  FROM s_payments WHERE is_order_orphaned OR is_amount_invalid
UNION ALL SELECT 'fact_shipments', shipment_id, ['order_orphaned'] FROM s_shipments WHERE is_order_orphaned""",
)

CUSTOMER_EMAIL_DUPLICATES_SQL = _with(
    SILVER_CTES,
    """SELECT email, count(DISTINCT customer_id) AS customer_count, list_sort(list(DISTINCT customer_id)) AS customer_ids
FROM s_customers WHERE NOT is_email_missing GROUP BY email HAVING count(DISTINCT customer_id) >= 2""",
)


def _versions(table: str, key: str, tracked_sql: str, tracked: list[str], number: str) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in tracked)
    same = " AND ".join(f"{c} IS NOT DISTINCT FROM lag({c}) OVER w" for c in tracked)
    cols = ", ".join(tracked)
    return f"""WITH t AS (SELECT {key}, ingestion_ts, {tracked_sql} FROM {table} WHERE {key} IS NOT NULL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key}, ingestion_ts ORDER BY {order}) AS pick FROM t) WHERE pick = 1),
c AS (SELECT *, row_number() OVER w AS k, {same} AS same FROM p WINDOW w AS (PARTITION BY {key} ORDER BY ingestion_ts)),
v AS (SELECT * FROM c WHERE k = 1 OR NOT same)
SELECT {key}, CAST(row_number() OVER w AS INTEGER) AS {number}, {cols}, ingestion_ts AS valid_from,
       lead(ingestion_ts) OVER w AS valid_to, lead(ingestion_ts) OVER w IS NULL AS is_current
FROM v WINDOW w AS (PARTITION BY {key} ORDER BY ingestion_ts)"""


CUSTOMER_HISTORY_SCD2_SQL = _versions(
    "raw_customers",
    "customer_id",
    """trim(first_name || ' ' || last_name) AS full_name, lower(trim(email)) AS email, trim(phone) AS phone,
       upper(trim(country)) AS country,
       CASE WHEN upper(is_active) = 'TRUE' THEN true WHEN upper(is_active) = 'FALSE' THEN false END AS is_active""",
    ["full_name", "email", "phone", "country", "is_active"],
    "version",
)

PRODUCT_PRICE_HISTORY_SQL = _versions(
    "raw_products",
    "product_id",
    f"""CASE WHEN {_money('price')} >= 0 THEN {_money('price')} END AS price, upper(trim(currency)) AS currency""",
    ["price", "currency"],
    "period",
)

RFM_SCORES_SQL = _with(
    MART_CTES + ",",
    """d AS (SELECT customer_id,
               CAST(date_diff('day', CAST(last_order_date AS DATE),
                    (SELECT max(CAST(last_order_date AS DATE)) FROM m_customer_lifetime_value)) AS INTEGER) AS recency_days,
               total_orders AS frequency, CAST(coalesce(lifetime_revenue_usd, 0) AS DECIMAL(38,6)) AS monetary
        FROM m_customer_lifetime_value WHERE last_order_date IS NOT NULL),
s AS (SELECT *, CAST(1 + (5 * (rank() OVER (ORDER BY recency_days DESC) - 1)) // count(*) OVER () AS INTEGER) AS r_score,
             CAST(1 + (5 * (rank() OVER (ORDER BY frequency ASC) - 1)) // count(*) OVER () AS INTEGER) AS f_score,
             CAST(1 + (5 * (rank() OVER (ORDER BY monetary ASC) - 1)) // count(*) OVER () AS INTEGER) AS m_score FROM d)
SELECT customer_id, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm FROM s""",
)


ORDER_STATUS_TRANSITIONS_SQL = """WITH t AS (SELECT order_id, ingestion_ts, upper(trim(order_status)) AS order_status
           FROM raw_orders WHERE order_id IS NOT NULL),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id, ingestion_ts ORDER BY order_status DESC NULLS LAST) AS pick
                     FROM t) WHERE pick = 1),
c AS (SELECT *, row_number() OVER w AS k, lag(order_status) OVER w AS prev,
             order_status IS NOT DISTINCT FROM lag(order_status) OVER w AS same
      FROM p WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_ts)),
v AS (SELECT * FROM c WHERE k = 1 OR NOT same),
x AS (SELECT order_id, lag(order_status) OVER w AS from_status, order_status AS to_status, ingestion_ts AS changed_at,
             row_number() OVER w AS version
      FROM v WINDOW w AS (PARTITION BY order_id ORDER BY ingestion_ts))
SELECT order_id, from_status, to_status, changed_at FROM x WHERE version > 1"""

CUSTOMER_COHORT_RETENTION_SQL = _with(
    GOLD_CTES + ",",
    f"""m AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date_key) AS DATE) AS order_month
      FROM g_fact_orders WHERE order_date_key IS NOT NULL AND customer_id IS NOT NULL),
f AS (SELECT customer_id, min(order_month) AS cohort_month FROM m GROUP BY customer_id),
a AS (SELECT f.cohort_month, CAST(date_diff('month', f.cohort_month, m.order_month) AS INTEGER) AS months_since,
             count(*) AS active_customers
      FROM m JOIN f USING (customer_id) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_customers FROM f GROUP BY cohort_month)
SELECT a.cohort_month, a.months_since, s.cohort_customers, a.active_customers,
       {_pct('a.active_customers', 's.cohort_customers')} AS retention_rate
FROM a JOIN s USING (cohort_month)""",
)

PAYMENT_ATTEMPT_SEQUENCES_SQL = _with(
    SILVER_CTES + ",",
    """d AS (SELECT * FROM s_payments WHERE order_id IS NOT NULL AND payment_date IS NOT NULL),
s AS (SELECT order_id, min(payment_date) AS first_success_at,
             arg_min_null(payment_method, (payment_date, payment_id)) AS success_method
      FROM d WHERE is_payment_successful GROUP BY order_id)
SELECT d.order_id, min(d.payment_date) AS first_attempt_at, s.first_success_at,
       count(*) FILTER (WHERE d.payment_date < s.first_success_at) AS attempts_before_success,
       count(*) FILTER (WHERE d.payment_date < s.first_success_at AND d.payment_status = 'FAILED') AS failed_before_success,
       CAST((epoch_us(s.first_success_at) - epoch_us(min(d.payment_date))) // 60000000 AS BIGINT) AS minutes_to_success,
       s.success_method
FROM d JOIN s USING (order_id) GROUP BY d.order_id, s.first_success_at, s.success_method""",
)

EXCHANGE_RATE_HISTORY_SQL = _with(
    GOLD_CTES + ",",
    """h AS (SELECT c AS currency, d AS rate_date, arg_max(r, (ingestion_ts, r)) AS usd_rate
      FROM (SELECT upper(trim(currency)) AS c, ingestion_ts,
                   CASE WHEN regexp_full_match(rate_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(rate_date AS DATE) END AS d,
                   CASE WHEN regexp_full_match(usd_rate, '[0-9]{1,6}([.][0-9]{1,6})?') THEN CAST(usd_rate AS DECIMAL(12,6)) END AS r
            FROM raw_exchange_rates)
      WHERE c <> '' AND c <> 'USD' AND d IS NOT NULL AND r > 0 GROUP BY c, d),
at_day AS (SELECT o.day, h.currency, max(h.rate_date) AS rate_date
           FROM (SELECT DISTINCT order_date_key AS day FROM s_orders) o JOIN h ON h.rate_date <= o.day GROUP BY o.day, h.currency),
rate_on AS (SELECT day, currency, rate_date, usd_rate FROM at_day JOIN h USING (currency, rate_date)
            UNION ALL SELECT DISTINCT order_date_key, 'USD', CAST(NULL AS DATE), CAST(1 AS DECIMAL(12,6)) FROM s_orders),
lines AS (SELECT i.order_id, sum(CAST(p.price * i.quantity * r.usd_rate AS DECIMAL(38,8))) AS listed,
                 sum(CAST((p.price - i.unit_price) * i.quantity * r.usd_rate AS DECIMAL(38,8))) AS discount
          FROM s_order_items i JOIN s_orders o USING (order_id) JOIN s_products p ON p.product_id = i.product_id
          JOIN rate_on r ON r.currency = p.currency AND r.day IS NOT DISTINCT FROM o.order_date_key GROUP BY i.order_id),
pays AS (SELECT p.order_id, sum(CAST(p.amount * r.usd_rate AS DECIMAL(38,8))) AS paid
         FROM s_payments p JOIN s_orders o USING (order_id)
         JOIN rate_on r ON r.currency = p.currency AND r.day IS NOT DISTINCT FROM o.order_date_key GROUP BY p.order_id)
SELECT f.order_id, f.order_date_key, f.original_currency, r.usd_rate, r.rate_date,
       CAST(f.order_total_original * r.usd_rate AS DECIMAL(38,8)) AS order_total_usd,
       CAST(CAST(i.lt AS DECIMAL(24,2)) * r.usd_rate AS DECIMAL(38,8)) AS order_revenue_usd,
       l.listed AS list_price_total_usd, l.discount AS total_discount_usd, coalesce(p.paid, 0) AS payment_amount_usd
FROM g_fact_orders f LEFT JOIN rate_on r ON r.currency = f.original_currency AND r.day IS NOT DISTINCT FROM f.order_date_key
LEFT JOIN items_by_order i USING (order_id) LEFT JOIN lines l USING (order_id) LEFT JOIN pays p USING (order_id)""",
)

OPEN_SHIPMENTS_BY_DAY_SQL = _with(
    GOLD_CTES + ",",
    """c AS (SELECT carrier, shipment_date_key AS s, delivery_date_key AS e FROM g_fact_shipments
      WHERE shipment_date_key IS NOT NULL
        AND (delivery_date_key >= shipment_date_key OR delivery_date_key IS NULL AND shipment_status IN ('IN_TRANSIT', 'PENDING'))),
d AS (SELECT CAST(unnest(generate_series(min(s), max(greatest(s, coalesce(e, s))), INTERVAL 1 DAY)) AS DATE) AS day FROM c HAVING count(*) > 0)
SELECT carrier, day AS date_key, count(*) FILTER (WHERE s = day) AS started, count(*) FILTER (WHERE e = day) AS ended,
       count(*) FILTER (WHERE s <= day AND (e IS NULL OR e > day)) AS under_way
FROM c, d GROUP BY carrier, day""",
)

CUSTOMER_ORDER_SESSIONS_SQL = _with(
    GOLD_CTES + ",",
    """o AS (SELECT *, lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS before
      FROM g_fact_orders WHERE order_date IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN before IS NULL OR order_date >= before + INTERVAL 30 DAY THEN 1 ELSE 0 END)
                OVER (PARTITION BY customer_id ORDER BY order_date) AS session FROM o)
SELECT customer_id, CAST(session AS INTEGER) AS session, min(order_date) AS started_at, max(order_date) AS ended_at,
       count(*) AS orders, CAST(sum(order_revenue_usd) AS DECIMAL(38,6)) AS revenue_usd
FROM s GROUP BY customer_id, session""",
)

DELIVERY_TIME_CURVES_SQL = _with(
    GOLD_CTES + ",",
    """t AS (SELECT carrier, shipment_status = 'DELIVERED' AS arrived,
             CASE WHEN shipment_status = 'DELIVERED' THEN delivery_days
                  WHEN shipment_status IN ('IN_TRANSIT', 'PENDING')
                  THEN date_diff('day', shipment_date_key, (SELECT CAST(max(ingestion_ts) AT TIME ZONE 'UTC' AS DATE) FROM raw_shipments)) END AS days
      FROM g_fact_shipments WHERE shipment_date IS NOT NULL),
a AS (SELECT x.carrier, x.days, x.delivered, count(*) AS at_risk
      FROM (SELECT carrier, days, count(*) AS delivered FROM t WHERE arrived AND days >= 0 GROUP BY carrier, days) x
      JOIN t ON t.carrier IS NOT DISTINCT FROM x.carrier AND t.days >= x.days GROUP BY x.carrier, x.days, x.delivered)
SELECT b.carrier, CAST(b.days AS INTEGER) AS days, b.at_risk, b.delivered, 1 - product(1 - a.delivered / a.at_risk) AS share_delivered
FROM a b JOIN a ON a.carrier IS NOT DISTINCT FROM b.carrier AND a.days <= b.days GROUP BY b.carrier, b.days, b.at_risk, b.delivered""",
)

REVENUE_BY_ANY_GROUPING_SQL = _with(
    GOLD_CTES + ",",
    """l AS (SELECT c.country, f.product_category, CAST(date_trunc('month', f.order_date_key) AS DATE) AS order_month,
             f.order_id, f.customer_id, f.quantity, f.revenue_usd
      FROM g_fact_order_items f LEFT JOIN g_dim_customer c ON c.customer_id = f.customer_id)
SELECT concat_ws(',', CASE WHEN grouping(country) = 0 THEN 'country' END, CASE WHEN grouping(product_category) = 0 THEN 'product_category' END,
                 CASE WHEN grouping(order_month) = 0 THEN 'order_month' END) AS grouped_by,
       country, product_category, order_month, count(DISTINCT order_id) AS total_orders, CAST(sum(quantity) AS BIGINT) AS total_quantity_sold,
       CAST(sum(revenue_usd) AS DECIMAL(38,6)) AS total_revenue_usd, count(DISTINCT customer_id) AS unique_customers
FROM l GROUP BY CUBE (country, product_category, order_month) HAVING count(*) > 0""",
)

RAW_FORMAT_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS feed, '{column}' AS column_name,
       regexp_replace(regexp_replace({column}, '[0-9]', '9', 'g'), '[\\p{{L}}\\p{{M}}]+', 'A', 'g') AS format, count(*) AS row_count,
       min(ingestion_ts) AS first_loaded, max(ingestion_ts) AS last_loaded FROM {table} GROUP BY ALL"""
    for table, columns in [*((f.table, f.columns) for f in FEEDS.values()), ("raw_exchange_rates", ("currency", "rate_date", "usd_rate"))]
    for column in columns
)

# Every statement above, keyed by the job it restates.
BY_QUERY: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in list(globals().items())
    if name.endswith("_SQL") and isinstance(value, str)
}
