"""Reference DuckDB SQL defining the expected results of the sales queries over the input tables."""

from feedmill.plans.sql_terms import decimal_number

_TYPED_ORDERS = rf"""
SELECT *,
       CASE WHEN regexp_full_match(order_date, ' *\d{{4}}-\d\d-\d\d *')
             AND NOT contains(order_date, '0000')
            THEN try_cast(trim(order_date) AS DATE) END AS day,
       try_cast(round({decimal_number("quantity")}) AS INTEGER) AS pieces,
       order_date IS NOT NULL AND day IS NULL AS bad_date,
       quantity IS NOT NULL AND pieces IS NULL AS bad_quantity,
       bad_date OR bad_quantity AS rejected
FROM raw_orders
"""

STAGED_ORDERS = f"""
SELECT order_id, customer_id, product_id, day AS order_date, pieces AS quantity
FROM ({_TYPED_ORDERS}) WHERE NOT rejected
"""

CAST_FAILURES = f"""
SELECT order_id, loaded_at, 'order_date' AS column_name, order_date AS raw_value
FROM ({_TYPED_ORDERS}) WHERE bad_date
UNION ALL SELECT order_id, loaded_at, 'quantity', quantity FROM ({_TYPED_ORDERS}) WHERE bad_quantity
"""

CUSTOMER_DIMENSION = (
    "SELECT md5(customer_id::VARCHAR) AS customer_sk, * FROM raw_customers"
)

SALES = f"""
SELECT order_id, md5(customer_id::VARCHAR) AS customer_sk, product_id, order_date, quantity,
       quantity::BIGINT * price AS total_amount, customer_id
FROM ({STAGED_ORDERS}) JOIN raw_products USING (product_id)
"""

UNITS_AND_REVENUE = """
coalesce(sum(quantity), 0)::BIGINT AS units, coalesce(sum(total_amount), 0)::BIGINT AS revenue
"""

SALES_FACT = f"SELECT * EXCLUDE (customer_id) FROM ({SALES})"

CORRECTED_SALES_FACT = f"""
WITH latest AS (
    SELECT DISTINCT * FROM ({_TYPED_ORDERS}) WHERE NOT rejected AND order_id IS NOT NULL
    QUALIFY loaded_at = max(loaded_at) OVER (PARTITION BY order_id)
)
SELECT order_id, md5(customer_id::VARCHAR) AS customer_sk, product_id, day AS order_date,
       pieces AS quantity, pieces::BIGINT * price AS total_amount
FROM latest JOIN raw_products USING (product_id)
"""

REPEATED_KEYS = f"""
SELECT model, column_name, key_value, count(*) AS row_count FROM (
    SELECT 'dim_customers' AS model, 'customer_sk' AS column_name, customer_sk AS key_value
    FROM ({CUSTOMER_DIMENSION})
    UNION ALL SELECT 'fact_sales', 'order_id', order_id::VARCHAR FROM ({SALES})
) WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1
"""

MISSING_VALUES = f"""
WITH fact AS (SELECT *, NULL::VARCHAR AS customer_name, NULL::VARCHAR AS city FROM ({SALES_FACT}))
SELECT 'fact_sales' AS model, 'order_id' AS column_name, * FROM fact WHERE order_id IS NULL
UNION ALL SELECT 'fact_sales', 'customer_sk', * FROM fact WHERE customer_sk IS NULL
UNION ALL SELECT 'fact_sales', 'total_amount', * FROM fact WHERE total_amount IS NULL
UNION ALL
SELECT 'dim_customers', 'customer_sk', NULL, NULL, NULL, NULL, NULL, NULL, customer_name, city
FROM raw_customers WHERE customer_id IS NULL
"""

ORPHANED_SALES = f"""
SELECT order_id, customer_sk FROM ({SALES}) ANTI JOIN raw_customers USING (customer_id)
WHERE customer_id IS NOT NULL
"""

NON_POSITIVE_SALES = (
    f"SELECT order_id, total_amount FROM ({SALES}) WHERE total_amount <= 0"
)

CHECK_REPORT = f"""
WITH declared(model, column_name, check_kind) AS (
    VALUES ('dim_customers', 'customer_sk', 'unique'), ('dim_customers', 'customer_sk', 'not_null'),
           ('fact_sales', 'order_id', 'unique'), ('fact_sales', 'order_id', 'not_null'),
           ('fact_sales', 'customer_sk', 'not_null'),
           ('fact_sales', 'customer_sk', 'relationships'),
           ('fact_sales', 'total_amount', 'not_null'), ('fact_sales', 'total_amount', 'positive')
), found AS (
    SELECT model, column_name, 'unique' AS check_kind FROM ({REPEATED_KEYS})
    UNION ALL SELECT model, column_name, 'not_null' FROM ({MISSING_VALUES})
    UNION ALL SELECT 'fact_sales', 'customer_sk', 'relationships' FROM ({ORPHANED_SALES})
    UNION ALL SELECT 'fact_sales', 'total_amount', 'positive' FROM ({NON_POSITIVE_SALES})
)
SELECT declared.*, count(found.model) AS failures,
       CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status
FROM declared LEFT JOIN found USING (model, column_name, check_kind) GROUP BY 1, 2, 3
"""

ORDER_COUNT_RECONCILIATION = f"""
WITH orders AS (
    SELECT *, (SELECT count(*) FROM raw_products WHERE product_id = o.product_id) AS listings
    FROM ({_TYPED_ORDERS}) o
)
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS raw_rows,
       count(*) FILTER (rejected) AS rejected_rows,
       count(*) FILTER (NOT rejected AND listings = 0) AS unmatched_rows,
       count(*) FILTER (NOT rejected AND listings > 0) AS matched_rows,
       coalesce(sum(listings) FILTER (NOT rejected), 0)::BIGINT AS fact_rows
FROM orders GROUP BY load_month
"""

ARRIVAL_LAGS = f"""
SELECT date_trunc('month', loaded_at)::DATE AS load_month, count(*) AS orders,
       min(lag) AS min_lag_days, median(lag) AS median_lag_days, max(lag) AS max_lag_days
FROM (SELECT *, (loaded_at::DATE - day)::INTEGER AS lag FROM ({_TYPED_ORDERS}))
WHERE NOT rejected AND day IS NOT NULL GROUP BY load_month
"""

_SALES_WITH_CITY = f"""
SELECT *, (SELECT min(city) FROM raw_customers WHERE customer_id = s.customer_id) AS city
FROM ({SALES}) s
"""

MONTHLY_CITY_SALES = f"""
SELECT city, date_trunc('month', order_date)::DATE AS order_month, count(*) AS sale_count,
       count(DISTINCT customer_id) AS customers, {UNITS_AND_REVENUE}
FROM ({_SALES_WITH_CITY}) GROUP BY ALL
"""

TOP_PRODUCTS = f"""
SELECT city, product_id, sum(total_amount)::BIGINT AS revenue,
       dense_rank() OVER (PARTITION BY city ORDER BY revenue DESC) AS rank_in_city
FROM ({_SALES_WITH_CITY}) WHERE city IS NOT NULL AND total_amount IS NOT NULL
GROUP BY city, product_id QUALIFY rank_in_city <= 5
"""

CUSTOMER_TOTALS = f"""
SELECT customer_id, md5(customer_id::VARCHAR) AS customer_sk,
       count(DISTINCT order_id) AS order_count, coalesce(sum(total_amount), 0)::BIGINT AS revenue,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM (SELECT DISTINCT customer_id FROM raw_customers WHERE customer_id IS NOT NULL)
LEFT JOIN ({SALES}) USING (customer_id) GROUP BY customer_id
"""

PRODUCT_TOTALS = f"""
SELECT product_id, count(s.product_id) AS sale_count, count(DISTINCT customer_id) AS buyers,
       {UNITS_AND_REVENUE}, revenue / nullif(sum(revenue) OVER (), 0) AS revenue_share
FROM (SELECT DISTINCT product_id FROM raw_products WHERE product_id IS NOT NULL)
LEFT JOIN ({SALES}) s USING (product_id) GROUP BY product_id
"""
