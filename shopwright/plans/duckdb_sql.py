"""The warehouse rules restated as DuckDB SQL over the raw feed tables.

Each ``*_SQL`` constant is one self-contained statement over views named like
the landed tables (``customers_raw``, ``orders_raw``, ...). They state what the
Spark jobs return, independently of Spark, and the tests compare both. DuckDB
regular expressions have no look-behind or back-reference, so title case and
dates are written with other, equivalent patterns.
"""

from __future__ import annotations

# Unicode white space stripped from both ends of text.
_WS = r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _strip(e: str) -> str:
    return f"regexp_replace({e}, '^{_WS}+|{_WS}+$', '', 'g')"


def _tok(e: str) -> str:
    return f"CASE WHEN {e} IN ('', 'NA', 'N/A', 'NULL', 'NaN', 'None') THEN NULL ELSE {e} END"


def _blank(e: str) -> str:
    return f"nullif({_strip(e)}, '')"


def _title(e: str) -> str:
    return (
        f"array_to_string(list_transform(regexp_extract_all({_blank(e)}, '\\p{{L}}+|\\P{{L}}+'), "
        f"lambda p: CASE WHEN regexp_matches(p, '^\\p{{L}}') THEN upper(substr(p, 1, 1)) || lower(substr(p, 2)) "
        f"ELSE p END), '')"
    )


def _num(e: str, p: int, s: int) -> str:
    t = _strip(e)
    return (
        f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?') "
        f"THEN TRY_CAST({t} AS DECIMAL({p},{s})) END"
    )


def _mk(y: str, m: str, d: str) -> str:
    return (
        f"CASE WHEN {y} <> '0000' THEN CAST(try_strptime({y} || '-' || lpad({m}, 2, '0') || '-' || "
        f"lpad({d}, 2, '0'), '%Y-%m-%d') AS DATE) END"
    )


def _date(e: str, day_first: bool) -> str:
    t = _strip(e)
    dash = r"(?s)^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})([ T].*)?$"
    slash = r"(?s)^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})([ T].*)?$"
    last = r"(?s)^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})([ T].*)?$"

    def g(pat: str, i: int) -> str:
        return f"regexp_extract({t}, '{pat}', {i})"

    a, b, y = g(last, 1), g(last, 2), g(last, 3)
    first, second = (_mk(y, b, a), _mk(y, a, b)) if day_first else (_mk(y, a, b), _mk(y, b, a))
    return (
        f"CASE WHEN regexp_matches({t}, '{dash}') THEN {_mk(g(dash, 1), g(dash, 2), g(dash, 3))} "
        f"WHEN regexp_matches({t}, '{slash}') THEN {_mk(g(slash, 1), g(slash, 2), g(slash, 3))} "
        f"WHEN regexp_matches({t}, '{last}') THEN coalesce({first}, {second}) END"
    )


# Cleaned feeds, dimensions and fact, as common table expressions.
WAREHOUSE_CTES = f"""
WITH
cu_n AS (
  SELECT {_tok('customer_id')} AS customer_id, {_tok('full_name')} AS full_name, {_tok('email')} AS email,
         {_tok('country')} AS country, {_tok('segment')} AS segment, {_tok('signup_date')} AS signup_raw, line_no
  FROM customers_raw),
cu_t AS (
  SELECT *, line_no = min(line_no) OVER (PARTITION BY customer_id) AS is_first,
         {_date('signup_raw', True)} AS signup_date
  FROM cu_n),
clean_customers AS (
  SELECT customer_id, {_title('full_name')} AS full_name,
         CASE WHEN {_blank('email')} IS NULL THEN NULL ELSE email END AS email,
         {_title('country')} AS country, {_title('segment')} AS segment, signup_date,
         {_blank('email')} IS NULL AS email_missing, line_no
  FROM cu_t WHERE is_first AND signup_date IS NOT NULL),
rej_customers AS (
  SELECT 'customers' AS source, customer_id AS business_key,
         CASE WHEN NOT is_first THEN 'duplicate_key' ELSE 'invalid_date' END AS reason
  FROM cu_t WHERE NOT is_first OR signup_date IS NULL),
ch_t AS (
  SELECT {_tok('customer_id')} AS customer_id, {_date(_tok('change_date'), False)} AS change_date,
         {_title(_tok('new_segment'))} AS new_segment, line_no
  FROM customer_changes_raw),
clean_customer_changes AS (SELECT * FROM ch_t WHERE change_date IS NOT NULL),
rej_customer_changes AS (
  SELECT 'customer_changes' AS source, customer_id AS business_key, 'invalid_date' AS reason
  FROM ch_t WHERE change_date IS NULL),
pr_t AS (
  SELECT product_id, product_name, coalesce({_blank('category')}, 'Non categorise') AS category,
         {_num('unit_cost', 14, 4)} AS unit_cost, {_num('list_price', 14, 4)} AS list_price, line_no
  FROM products_raw),
clean_products AS (SELECT * FROM pr_t WHERE list_price IS NOT NULL),
rej_products AS (
  SELECT 'products' AS source, product_id AS business_key, 'missing_price' AS reason
  FROM pr_t WHERE list_price IS NULL),
or_n AS (
  SELECT {_tok('order_id')} AS order_id, {_tok('customer_id')} AS customer_id, {_tok('order_date')} AS date_raw,
         {_tok('status')} AS status_raw, {_tok('channel')} AS channel_raw, line_no, received_at
  FROM orders_raw),
or_t AS (
  SELECT order_id, customer_id, {_date('date_raw', False)} AS order_date, lower({_blank('status_raw')}) AS status,
         lower({_blank('channel_raw')}) AS channel, line_no, received_at,
         CASE WHEN order_id IS NULL OR {_strip('order_id')} = '' THEN 'missing_key'
              WHEN {_date('date_raw', False)} IS NULL THEN 'invalid_date' END AS reason
  FROM or_n),
clean_orders AS (
  SELECT order_id, customer_id, order_date, status, channel, line_no, received_at FROM or_t WHERE reason IS NULL),
rej_orders AS (SELECT 'orders' AS source, order_id AS business_key, reason FROM or_t WHERE reason IS NOT NULL),
catalogue AS (SELECT product_id, arg_max(list_price, line_no) AS catalogue_price FROM clean_products GROUP BY product_id),
it_t AS (
  SELECT i.order_item_id, i.order_id, i.product_id, {_num('i.quantity', 12, 3)} AS quantity,
         coalesce({_num('i.unit_price', 14, 4)}, k.catalogue_price) AS unit_price,
         coalesce({_num('i.discount_pct', 7, 4)}, CAST(0 AS DECIMAL(7,4))) AS discount_pct, i.line_no, i.received_at,
         CASE WHEN i.line_no <> min(i.line_no) OVER (PARTITION BY i.order_item_id) THEN 'duplicate_key'
              WHEN {_num('i.quantity', 12, 3)} IS NULL OR {_num('i.quantity', 12, 3)} <= 0 THEN 'invalid_quantity'
              WHEN k.product_id IS NULL THEN 'orphan_key' END AS reason
  FROM order_items_raw i LEFT JOIN catalogue k ON i.product_id = k.product_id),
clean_order_items AS (
  SELECT order_item_id, order_id, product_id, quantity, unit_price, discount_pct, line_no, received_at
  FROM it_t WHERE reason IS NULL),
rej_order_items AS (SELECT 'order_items' AS source, order_item_id AS business_key, reason FROM it_t WHERE reason IS NOT NULL),
known_items AS (SELECT DISTINCT order_item_id FROM clean_order_items),
re_t AS (
  SELECT r.return_id, r.order_item_id, {_num('r.qty_returned', 12, 3)} AS qty_returned,
         {_date('r.return_date', False)} AS return_date, r.line_no, r.received_at,
         CASE WHEN r.line_no <> min(r.line_no) OVER (PARTITION BY r.return_id) THEN 'duplicate_key'
              WHEN {_num('r.qty_returned', 12, 3)} IS NULL THEN 'invalid_quantity'
              WHEN k.order_item_id IS NULL THEN 'orphan_key'
              WHEN {_date('r.return_date', False)} IS NULL THEN 'invalid_date' END AS reason
  FROM returns_raw r LEFT JOIN known_items k ON r.order_item_id = k.order_item_id),
clean_returns AS (
  SELECT return_id, order_item_id, qty_returned, return_date, line_no, received_at FROM re_t WHERE reason IS NULL),
rej_returns AS (SELECT 'returns' AS source, return_id AS business_key, reason FROM re_t WHERE reason IS NOT NULL),
rejects AS (
  SELECT * FROM rej_customers UNION ALL SELECT * FROM rej_customer_changes UNION ALL SELECT * FROM rej_products
  UNION ALL SELECT * FROM rej_orders UNION ALL SELECT * FROM rej_order_items UNION ALL SELECT * FROM rej_returns),
versions AS (
  SELECT customer_id, full_name, email, country, signup_date, segment, DATE '1900-01-01' AS valid_from,
         line_no AS entity_pos, 0 AS kind, CAST(NULL AS BIGINT) AS change_pos
  FROM clean_customers
  UNION ALL
  SELECT c.customer_id, c.full_name, c.email, c.country, c.signup_date, h.new_segment, h.change_date,
         c.line_no, 1, h.line_no
  FROM clean_customer_changes h JOIN clean_customers c ON h.customer_id = c.customer_id),
dim_customer_scd AS (
  SELECT CAST(row_number() OVER (ORDER BY entity_pos, kind, valid_from, change_pos) AS BIGINT) AS customer_sk,
         customer_id, full_name, email, country, signup_date, segment, valid_from,
         coalesce(CAST(lead(valid_from) OVER w - 1 AS DATE), DATE '9999-12-31') AS valid_to,
         CASE WHEN lead(valid_from) OVER w IS NULL THEN 1 ELSE 0 END AS is_current,
         kind, change_pos
  FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY kind, valid_from, change_pos)),
dim_product AS (SELECT product_id, product_name, category, unit_cost, list_price FROM clean_products),
dim_date AS (
  SELECT CAST(d AS DATE) AS order_date, CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
         strftime(d, '%Y-%m') AS year_month, CAST(quarter(d) AS INTEGER) AS quarter
  FROM (SELECT unnest(generate_series(CAST(min(order_date) AS TIMESTAMP), CAST(max(order_date) AS TIMESTAMP),
                                      INTERVAL 1 DAY)) AS d FROM clean_orders)),
returned AS (SELECT order_item_id, sum(qty_returned) AS total, max(received_at) AS last_received
             FROM clean_returns GROUP BY order_item_id),
lines AS (
  SELECT i.order_item_id, o.order_id, o.customer_id, d.customer_sk, d.segment AS segment_at_order, i.product_id,
         o.order_date, o.channel, i.quantity,
         CAST(trunc(least(CAST(trunc(coalesce(r.total, 0)) AS DECIMAL(20,0)), i.quantity)) AS BIGINT) AS qty_returned,
         i.discount_pct, i.unit_price, coalesce(p.unit_cost, CAST(0 AS DECIMAL(14,4))) AS unit_cost,
         d.country AS cust_country, d.signup_date AS cust_signup,
         o.received_at AS order_received, i.received_at AS item_received, r.last_received AS returns_received
  FROM clean_order_items i
  JOIN clean_orders o ON i.order_id = o.order_id AND o.status = 'completed'
  LEFT JOIN clean_products p ON i.product_id = p.product_id
  LEFT JOIN returned r ON r.order_item_id = i.order_item_id
  LEFT JOIN dim_customer_scd d
    ON d.customer_id = o.customer_id AND o.order_date BETWEEN d.valid_from AND d.valid_to),
fct_sales AS (
  SELECT order_item_id, order_id, customer_id, customer_sk, segment_at_order, product_id, order_date, channel,
         quantity, qty_returned, discount_pct, unit_price, unit_cost,
         CAST(quantity * unit_price AS DECIMAL(38,11)) AS gross_amount,
         CAST(quantity * unit_price * (CAST(1 AS DECIMAL(1,0)) - discount_pct) AS DECIMAL(38,11)) AS net_amount,
         CAST(CAST(qty_returned AS DECIMAL(12,0)) * unit_price AS DECIMAL(38,11)) AS returned_amount,
         CAST(quantity * unit_price * (CAST(1 AS DECIMAL(1,0)) - discount_pct) - CAST(qty_returned AS DECIMAL(12,0)) * unit_price AS DECIMAL(38,11))
           AS net_after_returns,
         CAST(quantity * unit_cost AS DECIMAL(38,11)) AS total_cost,
         CAST(quantity * unit_price * (CAST(1 AS DECIMAL(1,0)) - discount_pct) - CAST(qty_returned AS DECIMAL(12,0)) * unit_price - quantity * unit_cost
              AS DECIMAL(38,11)) AS margin,
         cust_country, cust_signup, order_received, item_received, returns_received
  FROM lines),
sales_monthly AS (
  SELECT d.year_month, CAST(sum(f.net_after_returns) AS DECIMAL(38,11)) AS net_revenue,
         CAST(sum(f.margin) AS DECIMAL(38,11)) AS margin, CAST(sum(f.quantity) AS DECIMAL(38,3)) AS qty_sold,
         CAST(sum(f.qty_returned) AS BIGINT) AS qty_returned
  FROM fct_sales f JOIN dim_date d ON f.order_date = d.order_date GROUP BY d.year_month)
"""

_FACT_COLS = (
    "order_item_id, order_id, customer_id, customer_sk, segment_at_order, product_id, order_date, channel, "
    "quantity, qty_returned, discount_pct, unit_price, unit_cost, gross_amount, net_amount, returned_amount, "
    "net_after_returns, total_cost, margin"
)


def _pct(num: str, den: str, places: int) -> str:
    """Percentage rounded half away from zero, from exact decimals (DuckDB divides decimals as doubles)."""
    return (
        f"CASE WHEN {den} = 0 THEN NULL ELSE CAST(round(CAST({num} AS DOUBLE) * 100 / CAST({den} AS DOUBLE), "
        f"{places}) AS DECIMAL(38,{places})) END"
    )


CLEAN_CUSTOMERS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_customers"
CLEAN_CUSTOMER_CHANGES_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_customer_changes"
CLEAN_PRODUCTS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_products"
CLEAN_ORDERS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_orders"
CLEAN_ORDER_ITEMS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_order_items"
CLEAN_RETURNS_SQL = WAREHOUSE_CTES + "SELECT * FROM clean_returns"
REJECTS_SQL = WAREHOUSE_CTES + "SELECT source, business_key, reason FROM rejects"
REJECT_SUMMARY_SQL = WAREHOUSE_CTES + """,
sizes AS (
  SELECT 'customers' AS source, count(*) AS n FROM customers_raw
  UNION ALL SELECT 'customer_changes', count(*) FROM customer_changes_raw
  UNION ALL SELECT 'products', count(*) FROM products_raw
  UNION ALL SELECT 'orders', count(*) FROM orders_raw
  UNION ALL SELECT 'order_items', count(*) FROM order_items_raw
  UNION ALL SELECT 'returns', count(*) FROM returns_raw)
SELECT r.source, r.reason, count(*) AS rejected_rows, s.n AS input_rows,
       CAST(round(count(*) * 100.0 / s.n, 2) AS DECIMAL(7,2)) AS reject_pct
FROM rejects r JOIN sizes s USING (source) GROUP BY r.source, r.reason, s.n"""
DIM_CUSTOMER_SCD2_SQL = WAREHOUSE_CTES + (
    "SELECT customer_sk, customer_id, full_name, email, country, signup_date, segment, valid_from, valid_to, "
    "is_current FROM dim_customer_scd"
)
DIM_PRODUCT_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_product"
DIM_DATE_SQL = WAREHOUSE_CTES + "SELECT * FROM dim_date"
CUSTOMER_SNAPSHOT_SQL = WAREHOUSE_CTES + (
    "SELECT customer_sk, customer_id, segment, is_current FROM dim_customer_scd "
    "WHERE DATE '2025-01-01' BETWEEN valid_from AND valid_to"
)
FCT_SALES_SQL = WAREHOUSE_CTES + f"SELECT {_FACT_COLS} FROM fct_sales"
FACT_FOR_DAY_SQL = WAREHOUSE_CTES + f"SELECT {_FACT_COLS} FROM fct_sales WHERE order_date = DATE '2024-12-02'"
SALES_MONTHLY_SQL = WAREHOUSE_CTES + "SELECT * FROM sales_monthly"
MONTHLY_REVENUE_KPI_SQL = WAREHOUSE_CTES + f""",
m AS (SELECT *, lag(net_revenue) OVER (ORDER BY year_month) AS prev FROM sales_monthly)
SELECT year_month, CAST(round(net_revenue, 2) AS DECIMAL(38,2)) AS net_revenue,
       CAST(round(margin, 2) AS DECIMAL(38,2)) AS margin, {_pct('margin', 'net_revenue', 1)} AS margin_pct,
       {_pct('net_revenue - prev', 'prev', 1)} AS variation_pct
FROM m"""
RETURN_RATE_KPI_SQL = WAREHOUSE_CTES + f""",
c AS (
  SELECT p.category, CAST(sum(f.quantity) AS DECIMAL(38,3)) AS qty_sold, CAST(sum(f.qty_returned) AS BIGINT) AS qty_returned
  FROM fct_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.category)
SELECT category, qty_sold, qty_returned, {_pct('qty_returned', 'qty_sold', 2)} AS return_rate_pct FROM c"""
AVERAGE_BASKET_KPI_SQL = WAREHOUSE_CTES + """,
s AS (SELECT segment_at_order, count(DISTINCT order_id) AS order_count, sum(net_after_returns) AS revenue
      FROM fct_sales GROUP BY segment_at_order)
SELECT segment_at_order, order_count, CAST(round(revenue, 2) AS DECIMAL(38,2)) AS net_revenue,
       CASE WHEN order_count = 0 THEN NULL
            ELSE CAST(round(CAST(revenue AS DOUBLE) / order_count, 2) AS DECIMAL(38,2)) END AS avg_basket
FROM s"""
DAILY_SALES_SQL = WAREHOUSE_CTES + """
SELECT order_date, count(*) AS lines, count(DISTINCT order_id) AS orders, CAST(sum(quantity) AS DECIMAL(38,3)) AS qty_sold,
       CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue, CAST(sum(margin) AS DECIMAL(38,11)) AS margin
FROM fct_sales GROUP BY order_date"""
QUALITY_GATE_SQL = WAREHOUSE_CTES + """,
known AS (SELECT DISTINCT product_id FROM dim_product),
v AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE f.customer_sk IS NULL) AS no_sk,
         count(*) FILTER (WHERE k.product_id IS NULL) AS no_product,
         count(*) FILTER (WHERE f.net_after_returns < 0) AS negative
  FROM fct_sales f LEFT JOIN known k ON f.product_id = k.product_id)
SELECT position, "check", violations, violations = 0 AS passed FROM (
  SELECT 1 AS position, 'fact_exists' AS "check", CAST(0 AS BIGINT) AS violations FROM v
  UNION ALL SELECT 2, 'fact_not_empty', CASE WHEN n = 0 THEN 1 ELSE 0 END FROM v
  UNION ALL SELECT 3, 'customer_sk_not_null', no_sk FROM v
  UNION ALL SELECT 4, 'product_fk', no_product FROM v
  UNION ALL SELECT 5, 'net_after_returns_non_negative', negative FROM v)
"""
CUSTOMER_ORDER_SUMMARY_SQL = WAREHOUSE_CTES + """
SELECT customer_id, count(DISTINCT order_id) AS order_count, min(order_date) AS first_order_date,
       max(order_date) AS last_order_date, count(*) AS lines,
       CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue
FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
COUNTRY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT cust_country AS country, count(DISTINCT CASE WHEN customer_sk IS NOT NULL THEN customer_id END) AS customers,
       count(DISTINCT order_id) AS order_count, CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue
FROM fct_sales GROUP BY cust_country"""
LATE_ARRIVALS_SQL = WAREHOUSE_CTES + """,
c AS (SELECT order_date, CAST(CAST(timezone('UTC', received_at) AS DATE) - order_date AS INTEGER) AS delay
      FROM clean_orders WHERE status = 'completed')
SELECT order_date, count(*) AS orders, count(*) FILTER (WHERE delay > 1) AS late_orders,
       CAST(max(delay) AS INTEGER) AS max_delay_days
FROM c GROUP BY order_date"""
ORDER_STATUS_MIX_SQL = WAREHOUSE_CTES + (
    "SELECT order_date, status, count(*) AS orders FROM clean_orders GROUP BY order_date, status"
)
RETURNS_BY_RETURN_MONTH_SQL = WAREHOUSE_CTES + """
SELECT strftime(r.return_date, '%Y-%m') AS return_month, count(*) AS returns,
       CAST(sum(r.qty_returned) AS DECIMAL(38,3)) AS qty_returned,
       CAST(sum(r.qty_returned * i.unit_price) AS DECIMAL(38,7)) AS refund_value
FROM clean_returns r LEFT JOIN clean_order_items i ON r.order_item_id = i.order_item_id
GROUP BY 1"""
DISCOUNT_BAND_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT discount_pct, count(*) AS lines, CAST(sum(gross_amount) AS DECIMAL(38,11)) AS gross_amount,
       CAST(sum(net_amount) AS DECIMAL(38,11)) AS net_amount,
       CAST(sum(gross_amount) - sum(net_amount) AS DECIMAL(38,11)) AS discount_given
FROM fct_sales GROUP BY discount_pct"""
MONTHLY_ACTIVE_CUSTOMERS_SQL = WAREHOUSE_CTES + """
SELECT strftime(order_date, '%Y-%m') AS year_month, count(DISTINCT customer_id) AS active_customers,
       count(DISTINCT order_id) AS order_count
FROM fct_sales GROUP BY 1"""
BASKET_SIZE_DISTRIBUTION_SQL = WAREHOUSE_CTES + """
SELECT lines, count(*) AS orders FROM (SELECT order_id, count(*) AS lines FROM fct_sales GROUP BY order_id) GROUP BY lines"""
CURRENT_SEGMENT_COUNTS_SQL = WAREHOUSE_CTES + (
    "SELECT segment, count(*) AS customers FROM dim_customer_scd WHERE is_current = 1 GROUP BY segment"
)
SEGMENT_TRANSITIONS_SQL = WAREHOUSE_CTES + """,
p AS (SELECT lag(segment) OVER w AS from_segment, segment AS to_segment, lag(valid_from) OVER w AS prev_from,
             strftime(valid_from, '%Y-%m') AS month
      FROM dim_customer_scd WINDOW w AS (PARTITION BY customer_id ORDER BY kind, valid_from, change_pos))
SELECT month, from_segment, to_segment, count(*) AS transitions FROM p WHERE prev_from IS NOT NULL
GROUP BY month, from_segment, to_segment"""
PRODUCT_KEY_COLLISIONS_SQL = WAREHOUSE_CTES + """,
rep AS (SELECT product_id, count(*) AS copies, min(list_price) AS min_list_price, max(list_price) AS max_list_price
        FROM clean_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2)
SELECT r.*, (SELECT count(*) FROM clean_order_items i WHERE i.product_id = r.product_id) AS order_lines FROM rep r"""
ORPHAN_REPORT_SQL = WAREHOUSE_CTES + """
SELECT 'order_items.order_id' AS relation, count(*) AS child_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_orders p WHERE p.order_id = c.order_id)) AS orphan_rows
FROM clean_order_items c
UNION ALL
SELECT 'orders.customer_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_customers p WHERE p.customer_id = c.customer_id))
FROM clean_orders c
UNION ALL
SELECT 'customer_changes.customer_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean_customers p WHERE p.customer_id = c.customer_id))
FROM clean_customer_changes c"""
HAS_NEW_DATA_SQL = WAREHOUSE_CTES + """
SELECT d.order_date, EXISTS (SELECT 1 FROM clean_orders o WHERE o.order_date = d.order_date AND o.status = 'completed')
       AS has_new_data
FROM dim_date d"""
NORMALIZED_DATES_SQL = f"""
SELECT 'orders' AS source, line_no, order_date AS raw_text, {_date('order_date', False)} AS parsed FROM orders_raw
UNION ALL SELECT 'customers', line_no, signup_date, {_date('signup_date', True)} FROM customers_raw
UNION ALL SELECT 'customer_changes', line_no, change_date, {_date('change_date', False)} FROM customer_changes_raw
UNION ALL SELECT 'returns', line_no, return_date, {_date('return_date', False)} FROM returns_raw"""
TITLE_CASE_SQL = f"SELECT line_no, full_name AS full_name_raw, {_title('full_name')} AS full_name_clean FROM customers_raw"
PARSED_AMOUNTS_SQL = f"""
SELECT line_no, {_num('quantity', 12, 3)} AS quantity, {_num('unit_price', 14, 4)} AS unit_price,
       {_num('discount_pct', 7, 4)} AS discount_pct
FROM order_items_raw"""
FIRST_LINES_SQL = """
SELECT order_item_id, min(line_no) AS line_no, arg_min_null(quantity, line_no) AS quantity, count(*) AS copies
FROM order_items_raw GROUP BY order_item_id"""
RETURNS_PER_ITEM_SQL = WAREHOUSE_CTES + """
SELECT order_item_id, count(*) AS return_count, CAST(sum(qty_returned) AS DECIMAL(38,3)) AS qty_returned_total,
       min(return_date) AS first_return_date, max(return_date) AS last_return_date
FROM clean_returns GROUP BY order_item_id"""
CHANNEL_REVENUE_SQL = WAREHOUSE_CTES + """,
c AS (SELECT channel, count(DISTINCT order_id) AS order_count, CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue
      FROM fct_sales GROUP BY channel)
SELECT channel, order_count, net_revenue,
       CAST(round(CAST(net_revenue AS DOUBLE) / order_count, 2) AS DECIMAL(38,2)) AS avg_basket FROM c"""
CATEGORY_MONTHLY_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT strftime(f.order_date, '%Y-%m') AS year_month, p.category, count(*) AS lines,
       CAST(sum(f.net_after_returns) AS DECIMAL(38,11)) AS net_revenue, CAST(sum(f.margin) AS DECIMAL(38,11)) AS margin
FROM fct_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY 1, 2"""
SEGMENT_REVENUE_MONTHLY_SQL = WAREHOUSE_CTES + """
SELECT strftime(order_date, '%Y-%m') AS year_month, segment_at_order, count(DISTINCT order_id) AS order_count,
       CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue
FROM fct_sales GROUP BY 1, 2"""
COHORT_REVENUE_SQL = WAREHOUSE_CTES + """
SELECT strftime(cust_signup, '%Y-%m') AS cohort_month, strftime(order_date, '%Y-%m') AS order_month,
       count(DISTINCT customer_id) AS customers, CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue
FROM fct_sales WHERE customer_sk IS NOT NULL GROUP BY 1, 2"""
NEW_VS_RETURNING_SQL = WAREHOUSE_CTES + """,
a AS (SELECT DISTINCT customer_id, strftime(order_date, '%Y-%m') AS year_month FROM fct_sales WHERE customer_id IS NOT NULL),
f AS (SELECT customer_id, min(year_month) AS first_month FROM a GROUP BY customer_id)
SELECT a.year_month, count(*) AS active, count(*) FILTER (WHERE a.year_month = f.first_month) AS new_customers,
       count(*) - count(*) FILTER (WHERE a.year_month = f.first_month) AS returning_customers
FROM a JOIN f USING (customer_id) GROUP BY a.year_month"""
TOP_PRODUCTS_BY_MARGIN_SQL = WAREHOUSE_CTES + """,
p AS (SELECT product_id, CAST(sum(margin) AS DECIMAL(38,11)) AS margin, CAST(sum(quantity) AS DECIMAL(38,3)) AS qty_sold
      FROM fct_sales GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY margin DESC, product_id) AS INTEGER) AS rank, product_id, margin, qty_sold
FROM p ORDER BY margin DESC, product_id LIMIT 10"""
TOP_PRODUCTS_PER_CATEGORY_SQL = WAREHOUSE_CTES + """,
cat AS (SELECT product_id, arg_min(category, line_no) AS category FROM clean_products GROUP BY product_id),
p AS (SELECT f.product_id, CAST(sum(f.net_after_returns) AS DECIMAL(38,11)) AS net_revenue FROM fct_sales f GROUP BY 1),
r AS (SELECT c.category, p.product_id, p.net_revenue,
             row_number() OVER (PARTITION BY c.category ORDER BY p.net_revenue DESC, p.product_id) AS rank
      FROM p LEFT JOIN cat c ON p.product_id = c.product_id)
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, net_revenue FROM r WHERE rank <= 3"""
RETURN_LAG_BY_CATEGORY_SQL = WAREHOUSE_CTES + """,
cat AS (SELECT product_id, arg_min(category, line_no) AS category FROM clean_products GROUP BY product_id),
l AS (SELECT order_item_id, min(order_date) AS order_date, min(product_id) AS product_id FROM fct_sales GROUP BY 1),
g AS (SELECT c.category, CAST(r.return_date - l.order_date AS INTEGER) AS lag
      FROM clean_returns r JOIN l ON r.order_item_id = l.order_item_id LEFT JOIN cat c ON l.product_id = c.product_id)
SELECT category, count(*) AS returns, CAST(round(avg(CAST(lag AS DECIMAL(10,0))), 2) AS DECIMAL(10,2)) AS avg_lag_days,
       min(lag) AS min_lag_days, max(lag) AS max_lag_days
FROM g GROUP BY category"""
OVER_RETURNED_LINES_SQL = WAREHOUSE_CTES + """,
l AS (SELECT DISTINCT order_item_id, quantity, qty_returned FROM fct_sales),
t AS (SELECT order_item_id, CAST(sum(qty_returned) AS DECIMAL(38,3)) AS qty_returned_total FROM clean_returns GROUP BY 1)
SELECT l.order_item_id, l.quantity, t.qty_returned_total, l.qty_returned
FROM l JOIN t ON l.order_item_id = t.order_item_id WHERE t.qty_returned_total > l.quantity"""
MOST_RETURNED_CATEGORY_SQL = WAREHOUSE_CTES + f""",
c AS (
  SELECT p.category, CAST(sum(f.quantity) AS DECIMAL(38,3)) AS qty_sold, CAST(sum(f.qty_returned) AS BIGINT) AS qty_returned
  FROM fct_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.category)
SELECT category, {_pct('qty_returned', 'qty_sold', 2)} AS return_rate_pct, qty_sold, qty_returned
FROM c WHERE qty_sold <> 0
ORDER BY CAST(qty_returned AS DECIMAL(38,3)) * 1000000 / qty_sold DESC, category LIMIT 1"""
GATE_VIOLATIONS_SQL = WAREHOUSE_CTES + """,
known AS (SELECT DISTINCT product_id FROM dim_product),
f AS (SELECT f.*, k.product_id IS NULL AS unknown_product FROM fct_sales f LEFT JOIN known k ON f.product_id = k.product_id)
SELECT 'customer_sk_not_null' AS "check", order_item_id, order_id, customer_id, product_id, order_date, net_after_returns
FROM f WHERE customer_sk IS NULL
UNION ALL SELECT 'product_fk', order_item_id, order_id, customer_id, product_id, order_date, net_after_returns
FROM f WHERE unknown_product
UNION ALL SELECT 'net_after_returns_non_negative', order_item_id, order_id, customer_id, product_id, order_date,
       net_after_returns FROM f WHERE net_after_returns < 0"""
CHECKED_ORDERS_SQL = WAREHOUSE_CTES + """
SELECT order_id, count(*) AS fact_rows, count(*) FILTER (fails) AS failing_rows, NOT bool_or(fails) AS published
FROM (SELECT order_id, customer_sk IS NULL OR net_after_returns < 0
             OR NOT EXISTS (SELECT 1 FROM dim_product p WHERE p.product_id = f.product_id) AS fails FROM fct_sales f)
GROUP BY order_id"""
CUSTOMER_VERSION_AT_ORDER_SQL = WAREHOUSE_CTES + """
SELECT o.line_no, o.order_id, o.customer_id, o.order_date, d.customer_sk, d.segment AS segment_at_order
FROM clean_orders o LEFT JOIN dim_customer_scd d
  ON d.customer_id = o.customer_id AND o.order_date BETWEEN d.valid_from AND d.valid_to"""
HEAVY_HITTER_PRODUCTS_SQL = WAREHOUSE_CTES + """,
p AS (SELECT product_id, count(*) AS lines_est FROM fct_sales GROUP BY product_id)
SELECT product_id, lines_est FROM p
WHERE product_id IS NOT NULL AND lines_est >= 0.01 * (SELECT count(*) FROM fct_sales)"""
DAYS_TO_RELOAD_SQL = WAREHOUSE_CTES + """
SELECT order_date, count(DISTINCT order_item_id) AS touched_lines FROM fct_sales
WHERE order_date < DATE '2025-03-01'
  AND (order_received >= TIMESTAMPTZ '2025-03-01 00:00:00+00' OR item_received >= TIMESTAMPTZ '2025-03-01 00:00:00+00'
       OR returns_received >= TIMESTAMPTZ '2025-03-01 00:00:00+00')
GROUP BY order_date"""
UNSOLD_PRODUCTS_SQL = WAREHOUSE_CTES + """
SELECT p.product_id, p.product_name, p.category, p.list_price FROM clean_products p
WHERE NOT EXISTS (SELECT 1 FROM fct_sales f WHERE f.product_id = p.product_id)"""
CUSTOMER_LIFETIME_VALUE_SQL = WAREHOUSE_CTES + """
SELECT customer_id, count(DISTINCT order_id) AS order_count,
       CAST(sum(net_after_returns) AS DECIMAL(38,11)) AS net_revenue, CAST(sum(margin) AS DECIMAL(38,11)) AS margin,
       arg_min_null(segment_at_order, (order_date, order_id)) AS first_segment,
       arg_max_null(segment_at_order, (order_date, order_id)) AS latest_segment
FROM fct_sales WHERE customer_id IS NOT NULL GROUP BY customer_id"""
