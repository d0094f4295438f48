"""Reference SQL (DuckDB dialect) stating what the models compute.

Each constant is a complete query over the feed tables registered as views
(customer_feed, product_feed, order_feed, click_lines). Tests compare the
Spark jobs with these. Rounding is done in integers, because DuckDB divides
decimals as doubles; every ordering is spelled out as a total order.
"""

from __future__ import annotations

# Mixed time text -> TIMESTAMP (UTC): ISO local time (offset ignored),
# day-first dd/mm/yyyy [hh:mm], or epoch seconds; anything else NULL.
_ISO_FULL = r"^(\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,6})?)?)?)(Z|[+-]\d{2}(:?\d{2})?)?$"


def _mixed_time(s: str) -> str:
    return f"""(CASE
        WHEN regexp_matches({s}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
            THEN try_cast(nullif(regexp_extract({s}, '{_ISO_FULL}', 1), '') AS TIMESTAMP)
        WHEN regexp_matches({s}, '^\\d{{2}}/\\d{{2}}/\\d{{4}}')
            THEN try_strptime(regexp_replace({s}, '^(\\d{{2}}/\\d{{2}}/\\d{{4}})$', '\\1 00:00'), '%d/%m/%Y %H:%M')
        WHEN regexp_matches({s}, '^\\d+$')
            THEN CASE WHEN try_cast({s} AS BIGINT) BETWEEN -62135596800 AND 253402300799
                      THEN make_timestamp(try_cast({s} AS BIGINT) * 1000000) END
    END)"""


def _int(s: str, t: str = "INTEGER") -> str:
    return f"(CASE WHEN regexp_matches({s}, '^\\s*[+-]?\\d+\\s*$') THEN try_cast(trim({s}) AS {t}) END)"


def _title(s: str) -> str:
    return (
        f"(CASE WHEN {s} IS NOT NULL THEN array_to_string(list_transform("
        f"regexp_extract_all(trim({s}), '[\\p{{L}}\\p{{N}}]+|[^\\p{{L}}\\p{{N}}]+'), "
        f"lambda x: upper(substring(x, 1, 1)) || lower(substring(x, 2))), '') END)"
    )


def _strict_json(s: str) -> str:
    t = f"trim({s}, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))"
    return f"(CASE WHEN {t} <> '' AND json_valid({t}) THEN json({t}) END)"


# Round num/den half away from zero to `scale` places, in integers.
def _ratio(num_units: str, den: str, scale: int) -> str:
    f = 10**scale
    q = f"((2 * abs({num_units}) * {f} + abs({den})) // (2 * abs({den})))"
    return (
        f"(CASE WHEN {den} IS NULL OR {den} = 0 THEN NULL ELSE "
        f"CAST(CAST(sign({num_units}) * sign({den}) * {q} AS DECIMAL(38,0)) * CAST(1 AS DECIMAL(18,{scale})) / {f} "
        f"AS DECIMAL(18,{scale})) END)"
    )


STAGING_CTES = f"""
stg_customers AS (
    SELECT customer_id, full_name, email, phone, city, country, signup_at FROM (
        SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY coalesce(full_name, '') DESC,
            delivered_at DESC NULLS LAST, email ASC NULLS FIRST, phone ASC NULLS FIRST, city ASC NULLS FIRST,
            country ASC NULLS FIRST, signup_at ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
        FROM (
            SELECT {_int('customer_id')} AS customer_id, trim(full_name) AS full_name, lower(trim(email)) AS email,
                   nullif(trim(phone), '') AS phone, {_title('city')} AS city, upper(trim(country)) AS country,
                   {_mixed_time('signup_date')} AS signup_at, source_file, CAST(delivered_at AS TIMESTAMPTZ) AS delivered_at
            FROM customer_feed)
        WHERE customer_id IS NOT NULL AND signup_at IS NOT NULL)
    WHERE rn = 1
),
stg_products AS (
    SELECT product_id, product_name, category, unit_price, supplier FROM (
        SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY product_name ASC NULLS LAST,
            delivered_at DESC NULLS LAST, category ASC NULLS FIRST, unit_price ASC NULLS FIRST,
            supplier ASC NULLS FIRST, source_file ASC NULLS FIRST) AS rn
        FROM (
            SELECT {_int('product_id')} AS product_id, trim(product_name) AS product_name,
                   coalesce(nullif(trim(category), ''), 'Unknown') AS category,
                   CAST(nullif(try_cast(trim(price) AS DECIMAL(18,4)), 0) AS DECIMAL(18,4)) AS unit_price,
                   trim(supplier) AS supplier, source_file, delivered_at
            FROM product_feed)
        WHERE product_id IS NOT NULL)
    WHERE rn = 1
),
order_headers AS (
    SELECT *, (CASE WHEN items_json IS NOT NULL AND json_type(items_json) = 'ARRAY'
                     AND coalesce(list_bool_and(list_transform(json_extract(items_json, '$[*]'),
                                   lambda x: json_type(x) = 'OBJECT')), true)
                    THEN json_extract(items_json, '$[*]') END) AS items_list
    FROM (SELECT *, {_strict_json('items')} AS items_json FROM order_feed)
),
order_usable AS (
    SELECT {_int('order_id', 'BIGINT')} AS order_id, {_int('customer_id')} AS customer_id,
           {_mixed_time('created_at')} AS ordered_at, coalesce(lower(trim(status)), '') AS status,
           items_list, source_file, delivered_at
    FROM order_headers
    WHERE order_id IS NOT NULL
      AND {_int('order_id', 'BIGINT')} IS NOT NULL
      AND NOT (customer_id IS NOT NULL AND {_int('customer_id')} IS NULL)
      AND NOT ({_mixed_time('created_at')} IS NULL AND (regexp_matches(created_at, '^\\d{{4}}-\\d{{2}}-\\d{{2}}')
               OR regexp_matches(created_at, '^\\d{{2}}/\\d{{2}}/\\d{{4}}') OR regexp_matches(created_at, '^\\d+$')))
      AND NOT (items IS NOT NULL AND items_list IS NULL)
      AND NOT coalesce(list_bool_or(list_transform(items_list, lambda x:
            (json_extract_string(x, '$.product_id') IS NOT NULL AND {_int("json_extract_string(x, '$.product_id')")} IS NULL)
            OR (json_extract_string(x, '$.quantity') IS NOT NULL AND {_int("json_extract_string(x, '$.quantity')")} IS NULL))), false)
),
order_items AS (
    SELECT order_id, customer_id, ordered_at, status, source_file, delivered_at,
           CAST(generate_subscripts(items_list, 1) AS BIGINT) AS line_no, unnest(items_list) AS item
    FROM order_usable
),
order_lines AS (
    SELECT order_id, line_no, customer_id, ordered_at, product_id, quantity, unit_price,
           CAST(round(quantity * unit_price, 2) AS DECIMAL(20,2)) AS line_total, status,
           status <> 'test' AS is_real_order, (quantity > 0 AND unit_price > 0) AS is_valid_line,
           source_file, delivered_at
    FROM (SELECT *, {_int("json_extract_string(item, '$.product_id')")} AS product_id,
                 {_int("json_extract_string(item, '$.quantity')")} AS quantity,
                 try_cast(trim(json_extract_string(item, '$.unit_price')) AS DECIMAL(18,4)) AS unit_price
          FROM order_items)
),
stg_orders AS (
    SELECT order_id, line_no, customer_id, ordered_at, product_id, quantity, unit_price, line_total, status,
           is_real_order, is_valid_line FROM (
        SELECT *, row_number() OVER (PARTITION BY order_id, line_no ORDER BY ordered_at DESC NULLS FIRST,
            delivered_at DESC NULLS LAST, status ASC NULLS FIRST, customer_id ASC NULLS FIRST,
            product_id ASC NULLS FIRST, quantity ASC NULLS FIRST, unit_price ASC NULLS FIRST,
            source_file ASC NULLS FIRST) AS rn
        FROM order_lines)
    WHERE rn = 1
),
good_lines AS (
    SELECT source_file, line_no, received_at, {_strict_json('line')} AS payload FROM click_lines
),
typed_events AS (
    SELECT json_extract_string(payload, '$.event_id') AS event_id,
           nullif(json_extract_string(payload, '$.customer_id'), '') AS customer_text,
           nullif(json_extract_string(payload, '$.product_id'), '') AS product_text,
           json_extract_string(payload, '$.session_id') AS session_id,
           lower(trim(json_extract_string(payload, '$.event_type'))) AS event_type_text,
           json_extract_string(payload, '$.page_url') AS page_url,
           {_mixed_time("json_extract_string(payload, '$.created_at')")} AS event_at,
           source_file, line_no
    FROM good_lines WHERE payload IS NOT NULL
),
stg_events AS (
    SELECT event_id, customer_id, session_id, event_type, is_canonical, product_id, page_url, event_at FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY event_at ASC, customer_id ASC NULLS FIRST,
            session_id ASC NULLS FIRST, event_type ASC NULLS FIRST, product_id ASC NULLS FIRST,
            page_url ASC NULLS FIRST, source_file ASC NULLS FIRST, line_no ASC NULLS FIRST) AS rn
        FROM (
            SELECT event_id, {_int('customer_text')} AS customer_id, session_id,
                   CASE event_type_text WHEN 'pageview' THEN 'page_view' WHEN 'addtocart' THEN 'add_to_cart'
                        ELSE event_type_text END AS event_type,
                   event_type_text IN ('pageview', 'page_view', 'addtocart', 'add_to_cart', 'checkout', 'purchase')
                       AS is_canonical,
                   {_int('product_text')} AS product_id, page_url, event_at, source_file, line_no
            FROM typed_events
            WHERE event_id IS NOT NULL AND event_at IS NOT NULL
              AND NOT (customer_text IS NOT NULL AND {_int('customer_text')} IS NULL)
              AND NOT (product_text IS NOT NULL AND {_int('product_text')} IS NULL)))
    WHERE rn = 1
)"""

STAR_CTES = """
dim_customers AS (
    SELECT md5(CAST(c.customer_id AS VARCHAR)) AS customer_sk, c.customer_id, c.full_name, c.email, c.city,
           c.country, c.signup_at, f.first_order_at, f.first_order_at IS NULL AS is_registered_only
    FROM stg_customers c
    LEFT JOIN (SELECT customer_id, min(ordered_at) AS first_order_at FROM stg_orders
               WHERE is_real_order AND is_valid_line GROUP BY customer_id) f USING (customer_id)
),
dim_products AS (
    SELECT md5(CAST(product_id AS VARCHAR)) AS product_sk, product_id, product_name, category, unit_price, supplier
    FROM stg_products
),
fct_orders AS (
    SELECT c.customer_sk, p.product_sk, o.order_id, o.line_no, o.ordered_at, o.status, o.quantity, o.unit_price,
           o.line_total,
           CAST(CASE WHEN o.status = 'completed' THEN o.line_total ELSE 0 END AS DECIMAL(20,2)) AS revenue
    FROM stg_orders o
    JOIN dim_customers c ON o.customer_id = c.customer_id
    JOIN dim_products p ON o.product_id = p.product_id
    WHERE o.is_real_order AND o.is_valid_line
),
fct_events AS (
    SELECT md5(e.event_id) AS event_sk, c.customer_sk, p.product_sk, e.event_id, e.session_id, e.event_type,
           e.page_url, e.event_at
    FROM stg_events e
    JOIN dim_customers c ON e.customer_id = c.customer_id
    LEFT JOIN dim_products p ON e.product_id = p.product_id
    WHERE e.is_canonical
)"""


def _minutes(a: str, b: str) -> str:
    us = f"(epoch_us({b}) - epoch_us({a}))"
    tenths = f"((2 * abs({us}) + 6000000) // 12000000)"
    return f"CAST(CAST(sign({us}) * {tenths} AS DECIMAL(18,0)) * CAST(0.1 AS DECIMAL(2,1)) AS DECIMAL(18,1))"


FUNNEL_CTES = f"""
fct_funnel AS (
    SELECT md5(coalesce(session_id, '_dbt_utils_surrogate_key_null_')) AS session_sk, session_id, customer_sk,
           first_viewed_at, first_added_at, first_checkout_at, first_purchased_at,
           {_minutes('first_viewed_at', 'first_added_at')} AS mins_view_to_cart,
           {_minutes('first_added_at', 'first_checkout_at')} AS mins_cart_to_checkout,
           {_minutes('first_checkout_at', 'first_purchased_at')} AS mins_checkout_to_purchase
    FROM (
        SELECT session_id, customer_sk,
               min(CASE WHEN event_type = 'page_view' THEN event_at END) AS first_viewed_at,
               min(CASE WHEN event_type = 'add_to_cart' THEN event_at END) AS first_added_at,
               min(CASE WHEN event_type = 'checkout' THEN event_at END) AS first_checkout_at,
               min(CASE WHEN event_type = 'purchase' THEN event_at END) AS first_purchased_at
        FROM fct_events GROUP BY session_id, customer_sk)
    WHERE first_viewed_at IS NOT NULL
)"""

KPI_CTES = f"""
kpi_days AS (
    SELECT CAST(ordered_at AS DATE) AS order_date, count(DISTINCT order_id) AS orders,
           count(DISTINCT customer_sk) AS buying_customers, CAST(sum(quantity) AS BIGINT) AS units_sold,
           CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
    FROM fct_orders WHERE revenue > 0 GROUP BY 1
),
mart_kpi_daily AS (
    SELECT order_date, orders, buying_customers, units_sold, revenue,
           CAST({_ratio('CAST(revenue * 100 AS BIGINT)', 'orders', 0)} / 100 AS DECIMAL(20,2)) AS aov,
           CAST(revenue - lag(revenue) OVER (ORDER BY order_date) AS DECIMAL(20,2)) AS revenue_wow_change
    FROM kpi_days
)"""

COHORT_CTES = f"""
cohort_members AS (
    SELECT customer_sk, min(CAST(date_trunc('month', ordered_at) AS DATE)) AS cohort_month
    FROM fct_orders WHERE revenue > 0 GROUP BY customer_sk
),
cohort_active AS (
    SELECT DISTINCT f.customer_sk, m.cohort_month, CAST(date_trunc('month', f.ordered_at) AS DATE) AS active_month
    FROM fct_orders f JOIN cohort_members m USING (customer_sk) WHERE f.revenue > 0
),
mart_cohort_retention AS (
    SELECT a.cohort_month, a.months_since_first, a.active_customers, s.cohort_size,
           {_ratio('a.active_customers', 's.cohort_size', 4)} AS retention_rate
    FROM (SELECT cohort_month,
                 CAST(12 * (year(active_month) - year(cohort_month)) + month(active_month) - month(cohort_month)
                      AS INTEGER) AS months_since_first,
                 count(*) AS active_customers
          FROM cohort_active GROUP BY 1, 2) a
    JOIN (SELECT cohort_month, count(*) AS cohort_size FROM cohort_members GROUP BY 1) s USING (cohort_month)
)"""

FUNNEL_MART_CTES = f"""
funnel_counts AS (
    SELECT * FROM (VALUES (1, 'page_view'), (2, 'add_to_cart'), (3, 'checkout'), (4, 'purchase')) s(stage_order, stage_name)
    CROSS JOIN (SELECT count(first_viewed_at) AS c1, count(first_added_at) AS c2, count(first_checkout_at) AS c3,
                       count(first_purchased_at) AS c4 FROM fct_funnel) c
),
funnel_rows AS (
    SELECT CAST(stage_order AS INTEGER) AS stage_order, stage_name,
           CAST(CASE stage_order WHEN 1 THEN c1 WHEN 2 THEN c2 WHEN 3 THEN c3 ELSE c4 END AS BIGINT) AS stage_count
    FROM funnel_counts
),
mart_funnel_conversion AS (
    SELECT stage_order, stage_name, stage_count, prev_stage_count,
           {_ratio('stage_count', 'prev_stage_count', 4)} AS step_conversion_rate,
           {_ratio('stage_count', 'max_count', 4)} AS overall_conversion_rate
    FROM (SELECT *, lag(stage_count) OVER (ORDER BY stage_order) AS prev_stage_count,
                 max(stage_count) OVER () AS max_count FROM funnel_rows)
)"""


def _with(*ctes: str, final: str) -> str:
    return "WITH " + ",".join(ctes) + "\n" + final


STG_CUSTOMERS_SQL = _with(STAGING_CTES, final="SELECT * FROM stg_customers")
STG_PRODUCTS_SQL = _with(STAGING_CTES, final="SELECT * FROM stg_products")
STG_ORDERS_SQL = _with(STAGING_CTES, final="SELECT * FROM stg_orders")
STG_EVENTS_SQL = _with(STAGING_CTES, final="SELECT * FROM stg_events")
DIM_CUSTOMERS_SQL = _with(STAGING_CTES, STAR_CTES, final="SELECT * FROM dim_customers")
DIM_PRODUCTS_SQL = _with(STAGING_CTES, STAR_CTES, final="SELECT * FROM dim_products")
FCT_ORDERS_SQL = _with(STAGING_CTES, STAR_CTES, final="SELECT * FROM fct_orders")
FCT_EVENTS_SQL = _with(STAGING_CTES, STAR_CTES, final="SELECT * FROM fct_events")
FCT_FUNNEL_SQL = _with(STAGING_CTES, STAR_CTES, FUNNEL_CTES, final="SELECT * FROM fct_funnel")
MART_KPI_DAILY_SQL = _with(STAGING_CTES, STAR_CTES, KPI_CTES, final="SELECT * FROM mart_kpi_daily")
LATEST_KPI_DAYS_SQL = _with(
    STAGING_CTES, STAR_CTES, KPI_CTES, final="SELECT * FROM mart_kpi_daily ORDER BY order_date DESC LIMIT 10"
)
MART_COHORT_RETENTION_SQL = _with(STAGING_CTES, STAR_CTES, COHORT_CTES, final="SELECT * FROM mart_cohort_retention")
MART_FUNNEL_CONVERSION_SQL = _with(
    STAGING_CTES, STAR_CTES, FUNNEL_CTES, FUNNEL_MART_CTES, final="SELECT * FROM mart_funnel_conversion"
)
CATEGORY_DAILY_REVENUE_SQL = _with(
    STAGING_CTES,
    STAR_CTES,
    final="""SELECT CAST(f.ordered_at AS DATE) AS order_date, p.category, count(*) AS lines,
        CAST(sum(f.quantity) AS BIGINT) AS units, CAST(sum(f.revenue) AS DECIMAL(20,2)) AS revenue
    FROM fct_orders f JOIN dim_products p USING (product_sk) GROUP BY 1, 2""",
)
CUSTOMER_ORDER_SUMMARY_SQL = _with(
    STAGING_CTES,
    STAR_CTES,
    final="""SELECT d.customer_id, CAST(coalesce(s.orders, 0) AS BIGINT) AS orders,
        CAST(coalesce(s.revenue, 0) AS DECIMAL(20,2)) AS revenue, s.first_purchase_at, s.last_purchase_at
    FROM dim_customers d LEFT JOIN (
        SELECT customer_sk, count(DISTINCT order_id) AS orders, sum(revenue) AS revenue,
               min(CASE WHEN revenue > 0 THEN ordered_at END) AS first_purchase_at,
               max(CASE WHEN revenue > 0 THEN ordered_at END) AS last_purchase_at
        FROM fct_orders GROUP BY customer_sk) s USING (customer_sk)""",
)
TOP_PRODUCTS_MONTHLY_SQL = _with(
    STAGING_CTES,
    STAR_CTES,
    final="""SELECT month_start, CAST(rnk AS INTEGER) AS rank, product_id, product_name,
        CAST(revenue AS DECIMAL(20,2)) AS revenue, CAST(units AS BIGINT) AS units FROM (
        SELECT *, row_number() OVER (PARTITION BY month_start ORDER BY revenue DESC, product_id ASC) AS rnk FROM (
            SELECT CAST(date_trunc('month', f.ordered_at) AS DATE) AS month_start, p.product_id, p.product_name,
                   sum(f.revenue) AS revenue, sum(f.quantity) AS units
            FROM fct_orders f JOIN dim_products p USING (product_sk) GROUP BY 1, 2, 3))
    WHERE rnk <= 20""",
)
KPI_WEEKLY_SQL = _with(
    STAGING_CTES,
    STAR_CTES,
    final="""SELECT week_start, orders, buying_customers, revenue,
        CAST(CASE WHEN prev_week IS NULL THEN NULL
                  WHEN prev_week = week_start - INTERVAL 7 DAY THEN revenue - prev_revenue
                  ELSE revenue END AS DECIMAL(20,2)) AS revenue_change_prev_week
    FROM (SELECT *, lag(week_start) OVER (ORDER BY week_start) AS prev_week,
                 lag(revenue) OVER (ORDER BY week_start) AS prev_revenue
          FROM (SELECT CAST(date_trunc('week', ordered_at) AS DATE) AS week_start,
                       count(DISTINCT order_id) AS orders, count(DISTINCT customer_sk) AS buying_customers,
                       CAST(sum(revenue) AS DECIMAL(20,2)) AS revenue
                FROM fct_orders WHERE revenue > 0 GROUP BY 1))""",
)

KPI_DAILY_BY_DISCOUNT_SQL = _with(
    STAGING_CTES,
    STAR_CTES,
    f"""
order_codes AS (
    SELECT order_id, code AS discount_code FROM (
        SELECT {_int('order_id', 'BIGINT')} AS order_id,
               coalesce(nullif(upper(trim(discount_code)), ''), 'none') AS code, delivered_at
        FROM order_feed)
    WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY delivered_at DESC, code DESC) = 1
),
discount_days AS (
    SELECT p.order_date, coalesce(c.discount_code, 'none') AS discount_code,
           count(DISTINCT p.order_id) AS orders, count(DISTINCT p.customer_sk) AS buying_customers,
           CAST(sum(p.quantity) AS BIGINT) AS units_sold, CAST(sum(p.revenue) AS DECIMAL(20,2)) AS revenue
    FROM (SELECT CAST(ordered_at AS DATE) AS order_date, order_id, customer_sk,
                 sum(quantity) AS quantity, sum(revenue) AS revenue
          FROM fct_orders WHERE revenue > 0 GROUP BY 1, 2, 3) p
    LEFT JOIN order_codes c USING (order_id)
    GROUP BY 1, 2
)""",
    final=f"""SELECT order_date, discount_code, orders, buying_customers, units_sold, revenue,
        CAST({_ratio('CAST(revenue * 100 AS BIGINT)', 'orders', 0)} / 100 AS DECIMAL(20,2)) AS aov,
        {_ratio('CAST(revenue * 100 AS BIGINT)', 'CAST(day_revenue * 100 AS BIGINT)', 4)} AS revenue_share
    FROM (SELECT *, sum(revenue) OVER (PARTITION BY order_date) AS day_revenue FROM discount_days)""",
)


# ------------------------------------------------ messy feeds from clean tables

INJECT_MISSING_VALUES_SQL = """
SELECT c_custkey, c_name,
       CASE WHEN c_custkey % 33 = 0 THEN NULL ELSE c_mktsegment END AS c_mktsegment,
       CASE WHEN c_custkey % 33 = 1 THEN NULL ELSE c_acctbal END AS c_acctbal
FROM customer"""

INJECT_DATE_FORMATS_SQL = """
SELECT o_orderkey AS order_id,
       CASE o_orderkey % 3
           WHEN 0 THEN strftime(o_orderdate, '%Y-%m-%dT%H:%M:%S')
           WHEN 1 THEN strftime(o_orderdate, '%d/%m/%Y %H:%M')
           WHEN 2 THEN CAST(CAST(epoch(o_orderdate) AS BIGINT) AS VARCHAR)
       END AS created_at
FROM orders"""

INJECT_DUPLICATES_SQL = """
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM orders
UNION ALL
SELECT o_orderkey, o_custkey, o_orderstatus, o_totalprice, o_orderdate, o_orderpriority FROM orders
WHERE o_orderkey % 100 = 0"""

INJECT_KEY_COLLISIONS_SQL = """
SELECT CASE WHEN c_custkey % 50 = 0 AND c_custkey > 0 THEN c_custkey - 1 ELSE c_custkey END AS customer_id, c_name
FROM customer"""

INJECT_BAD_VALUES_SQL = """
SELECT l.l_orderkey, l.l_linenumber,
       CASE WHEN (l.l_orderkey + l.l_linenumber) % 200 = 0 THEN -CAST(trunc(l.l_quantity) AS INTEGER)
            ELSE CAST(trunc(l.l_quantity) AS INTEGER) END AS quantity,
       CASE WHEN (l.l_orderkey + l.l_linenumber) % 100 = 1 THEN CAST(0 AS DECIMAL(18,2))
            ELSE CAST(l.l_extendedprice AS DECIMAL(18,2)) END AS unit_price,
       CASE WHEN o.o_orderkey % 200 = 0 THEN 'test'
            WHEN o.o_orderstatus = 'F' THEN 'completed'
            WHEN o.o_orderstatus = 'O' THEN 'cancelled'
            WHEN o.o_orderstatus = 'P' THEN 'returned' END AS status
FROM lineitem l LEFT JOIN orders o ON l.l_orderkey = o.o_orderkey"""

INJECT_SPELLING_NOISE_SQL = f"""
SELECT event_id,
       CASE WHEN event_id % 20 BETWEEN 11 AND 14 THEN replace(t, '_', '')
            WHEN event_id % 20 BETWEEN 15 AND 17 THEN {_title('t')}
            WHEN event_id % 20 BETWEEN 18 AND 19 THEN '  ' || upper(t) || ' '
            ELSE t END AS event_type_text
FROM (SELECT event_id,
             CASE event_type WHEN 'view' THEN 'page_view' WHEN 'click' THEN 'add_to_cart'
                             WHEN 'signup' THEN 'checkout' WHEN 'purchase' THEN 'purchase'
                             ELSE event_type END AS t
      FROM events)"""


def _json_value(expr: str) -> str:
    return f"coalesce(CAST({expr} AS VARCHAR), 'null')"


NEST_ORDER_ITEMS_SQL = f"""
SELECT o.o_orderkey AS order_id, coalesce(i.items, '[]') AS items,
       CAST(round(greatest(coalesce(i.total, 0), 0), 2) AS DECIMAL(20,2)) AS total_amount
FROM orders o LEFT JOIN (
    SELECT l_orderkey,
           '[' || string_agg('{{"product_id":' || {_json_value('l_partkey')} || ',"quantity":' || {_json_value('q')}
                             || ',"unit_price":' || {_json_value('p')} || '}}', ','
                             ORDER BY l_linenumber NULLS FIRST, l_partkey NULLS FIRST, q NULLS FIRST, p NULLS FIRST)
               || ']' AS items,
           sum(q * p) AS total
    FROM (SELECT l_orderkey, l_linenumber, l_partkey, CAST(trunc(l_quantity) AS INTEGER) AS q,
                 CAST(l_extendedprice AS DECIMAL(18,2)) AS p FROM lineitem)
    GROUP BY l_orderkey) i ON o.o_orderkey = i.l_orderkey"""
