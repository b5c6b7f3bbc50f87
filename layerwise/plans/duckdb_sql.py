"""Reference SQL, written for DuckDB, that states independently what each query returns.

Each constant is one SELECT over the six raw tables registered as views under
their own names; some also read the typed ``silver_customers`` and
``silver_products``. Tests run it in DuckDB and compare the rows with the Spark job.
Other building blocks (typed sales, dimensions, fact and flat sales) are common
table expressions.
"""

from __future__ import annotations


def _date(x: str) -> str:
    """DuckDB: date text in the accepted spellings, else NULL."""
    t = f"trim({x}, ' ')"
    return (
        "CASE "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}"
        f"([ T]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\\.[0-9]+)?)?)?') "
        f"THEN CAST(try_strptime(substr({t}, 1, 10), '%Y-%m-%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{8}}') THEN CAST(try_strptime({t}, '%Y%m%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{4}}/[0-9]{{1,2}}/[0-9]{{1,2}}') THEN CAST(try_strptime({t}, '%Y/%m/%d') AS DATE) "
        f"WHEN regexp_full_match({t}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') THEN CAST(try_strptime({t}, '%m/%d/%Y') AS DATE) "
        "END"
    )


def _int(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, ' *[+-]?[0-9]+ *') THEN TRY_CAST(trim({x}, ' ') AS INTEGER) END"


def _dec(x: str) -> str:
    return (
        f"CASE WHEN regexp_full_match({x}, ' *[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)? *') "
        f"THEN TRY_CAST(trim({x}, ' ') AS DECIMAL(12,2)) END"
    )


SILVER_SALES_CTE = f"""silver_sales AS (
  SELECT sls_ord_num AS order_number,
         sls_prd_key AS product_key,
         {_int('sls_cust_id')} AS customer_id,
         {_date('sls_order_dt')} AS order_date,
         {_date('sls_ship_dt')} AS ship_date,
         {_date('sls_due_dt')} AS due_date,
         {_dec('sls_sales')} AS sales_amount,
         {_int('sls_quantity')} AS quantity,
         {_dec('sls_price')} AS price
  FROM crm_sales_details_raw
)"""

SALES_DERIVED_CTE = """sales_derived AS (
  SELECT *,
         CAST(date_diff('day', order_date, ship_date) AS INTEGER) AS days_to_ship,
         ship_date > due_date AS is_late,
         coalesce(sales_amount, TRY_CAST(quantity * price AS DECIMAL(12,2))) AS revenue
  FROM silver_sales
)"""

DIM_CUSTOMERS_CTE = """dim_customers AS (
  SELECT customer_id, customer_key, first_name, last_name,
         coalesce(concat_ws(' ', first_name, last_name), '') AS full_name,
         gender, marital_status, birth_date, country, created_date
  FROM silver_customers
)"""

DIM_PRODUCTS_CTE = """dim_products AS (
  SELECT *,
         CASE WHEN row_number() OVER w = 1 THEN NULL
              ELSE coalesce(start_date, DATE '1900-01-01') END AS valid_from,
         lead(coalesce(start_date, DATE '1900-01-01')) OVER w AS valid_to,
         lead(coalesce(start_date, DATE '1900-01-01')) OVER w IS NULL AS is_current
  FROM silver_products
  WINDOW w AS (PARTITION BY product_key ORDER BY coalesce(start_date, DATE '1900-01-01'), product_id)
)"""

FACT_SALES_CTE = """fact_sales AS (
  SELECT s.order_number, s.product_key, p.product_id, s.customer_id, s.order_date, s.ship_date,
         s.due_date, s.sales_amount, s.quantity, s.price, s.days_to_ship, s.is_late, s.revenue
  FROM sales_derived s
  LEFT JOIN dim_products p
    ON s.product_key = p.product_key
   AND CASE WHEN s.order_date IS NULL THEN p.is_current
            ELSE (p.valid_from IS NULL OR p.valid_from <= s.order_date)
             AND (p.valid_to IS NULL OR s.order_date < p.valid_to) END
)"""

SALES_FLAT_CTE = """sales_flat AS (
  SELECT f.*, c.customer_key, c.full_name, c.gender, c.marital_status, c.birth_date, c.country,
         p.product_name, p.product_line, p.product_cost, p.category, p.subcategory,
         CAST(f.revenue - f.quantity * p.product_cost AS DECIMAL(18,2)) AS margin
  FROM fact_sales f
  LEFT JOIN dim_customers c ON f.customer_id = c.customer_id
  LEFT JOIN dim_products p ON f.product_id = p.product_id
)"""

GOLD_PRELUDE = ",\n".join([
    SILVER_SALES_CTE, SALES_DERIVED_CTE,
    DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FACT_SALES_CTE, SALES_FLAT_CTE,
])


def _over_flat(select: str) -> str:
    return f"WITH {GOLD_PRELUDE}\n{select}"


SILVER_SALES_SQL = f"WITH {SILVER_SALES_CTE}\nSELECT * FROM silver_sales"
SALES_DERIVED_COLUMNS_SQL = f"WITH {SILVER_SALES_CTE},\n{SALES_DERIVED_CTE}\nSELECT * FROM sales_derived"
DIM_CUSTOMERS_SQL = f"WITH {DIM_CUSTOMERS_CTE}\nSELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {DIM_PRODUCTS_CTE}\nSELECT * FROM dim_products"
FACT_SALES_SQL = _over_flat("SELECT * FROM fact_sales")
SALES_FLAT_SQL = _over_flat("SELECT * FROM sales_flat")

_MEASURES = """COUNT(*) AS lines, COUNT(DISTINCT order_number) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue,
       CAST(SUM(margin) AS DECIMAL(28,2)) AS margin"""

SALES_SUMMARY_SQL = _over_flat(f"""SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, country, category,
       {_MEASURES}
FROM sales_flat GROUP BY 1, 2, 3""")

CUSTOMER_REPORT_SQL = _over_flat(f"""SELECT customer_id, max(full_name) AS full_name, max(country) AS country,
       {_MEASURES}, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales_flat GROUP BY customer_id""")

PRODUCT_REPORT_SQL = _over_flat(f"""SELECT product_id,
       CASE WHEN product_id IS NOT NULL THEN max(product_key) END AS product_key,
       max(product_name) AS product_name, max(category) AS category,
       {_MEASURES}, min(order_date) AS first_order_date, max(order_date) AS last_order_date
FROM sales_flat GROUP BY product_id""")

SALES_ROLLUP_SQL = _over_flat("""SELECT CAST(3 - (grouping(order_year) + grouping(country) + grouping(category)) AS INTEGER) AS grouping_level,
       order_year, country, category, COUNT(*) AS lines,
       CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
FROM (SELECT CAST(year(order_date) AS INTEGER) AS order_year, * FROM sales_flat)
GROUP BY ROLLUP (order_year, country, category)""")


_MONTH = "CAST(date_trunc('month', order_date) AS DATE)"
_REV = "CAST(SUM(revenue) AS DECIMAL(22,2))"


def _age(birth: str, at: str) -> str:
    return (
        f"CAST(year({at}) - year({birth}) - CASE WHEN month({at}) * 100 + day({at}) "
        f"< month({birth}) * 100 + day({birth}) THEN 1 ELSE 0 END AS INTEGER)"
    )


MONTHLY_SALES_TREND_SQL = _over_flat(f"""SELECT {_MONTH} AS order_month, {_REV} AS revenue,
       COUNT(DISTINCT customer_id) AS customers, COUNT(DISTINCT order_number) AS orders,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1""")

RUNNING_TOTAL_SALES_SQL = _over_flat(f"""SELECT order_month, revenue,
       CAST(SUM(revenue) OVER w AS DECIMAL(22,2)) AS running_revenue,
       average_price, AVG(average_price) OVER w AS moving_average_price
FROM (SELECT {_MONTH} AS order_month, {_REV} AS revenue, CAST(AVG(price) AS DOUBLE) AS average_price
      FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1)
WINDOW w AS (PARTITION BY year(order_month) ORDER BY order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)""")

PRODUCT_YOY_PERFORMANCE_SQL = _over_flat(f"""SELECT y.product_id, y.order_year, y.product_name, y.revenue,
       CAST(a.avg_rev AS DOUBLE) AS average_revenue,
       CASE WHEN y.revenue IS NULL OR a.avg_rev IS NULL THEN NULL WHEN y.revenue > a.avg_rev THEN 'above'
            WHEN y.revenue < a.avg_rev THEN 'below' ELSE 'average' END AS vs_average,
       p.revenue AS previous_revenue,
       CASE WHEN y.revenue IS NULL OR p.revenue IS NULL THEN NULL WHEN y.revenue > p.revenue THEN 'increase'
            WHEN y.revenue < p.revenue THEN 'decrease' ELSE 'no change' END AS vs_previous
FROM (SELECT product_id, CAST(year(order_date) AS INTEGER) AS order_year, max(product_name) AS product_name,
             {_REV} AS revenue
      FROM sales_flat WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) y
JOIN (SELECT product_id, AVG(revenue) AS avg_rev FROM (
        SELECT product_id, year(order_date) AS yr, SUM(revenue) AS revenue FROM sales_flat
        WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) GROUP BY 1) a USING (product_id)
LEFT JOIN (SELECT product_id, CAST(year(order_date) AS INTEGER) + 1 AS order_year, {_REV} AS revenue
      FROM sales_flat WHERE order_date IS NOT NULL AND product_id IS NOT NULL GROUP BY 1, 2) p
  USING (product_id, order_year)""")

CATEGORY_SHARE_SQL = _over_flat(f"""SELECT category, {_REV} AS revenue,
       CASE WHEN (SELECT SUM(revenue) FROM sales_flat) <> 0
            THEN CAST(SUM(revenue) AS DOUBLE) * 100.0 / CAST((SELECT SUM(revenue) FROM sales_flat) AS DOUBLE) END AS share_pct
FROM sales_flat GROUP BY category""")

PRODUCT_COST_SEGMENTS_SQL = f"""WITH {DIM_PRODUCTS_CTE}
SELECT CASE WHEN product_cost < 100 THEN 'below 100' WHEN product_cost < 500 THEN '100-500'
            WHEN product_cost < 1000 THEN '500-1000' ELSE 'above 1000' END AS cost_band,
       COUNT(*) AS products
FROM dim_products WHERE is_current GROUP BY 1"""

CUSTOMER_SEGMENTS_SQL = _over_flat("""SELECT customer_id, total_revenue, lifespan_months,
       CASE WHEN lifespan_months >= 12 AND total_revenue > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 THEN 'Regular' ELSE 'New' END AS segment
FROM (SELECT customer_id, CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(22,2)) AS total_revenue,
             CAST(year(max(order_date)) * 12 + month(max(order_date))
                  - year(min(order_date)) * 12 - month(min(order_date)) AS INTEGER) AS lifespan_months
      FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)""")

TOP_PRODUCTS_SQL = _over_flat(f"""SELECT * FROM (
  SELECT product_id, product_name, revenue, CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank_no
  FROM (SELECT product_id, max(product_name) AS product_name, {_REV} AS revenue
        FROM sales_flat WHERE product_id IS NOT NULL GROUP BY 1)
  WHERE revenue IS NOT NULL) WHERE rank_no <= 10""")

TOP_CUSTOMERS_SQL = _over_flat(f"""SELECT * FROM (
  SELECT 'top_revenue' AS list_name, customer_id, revenue, orders,
         CAST(rank() OVER (ORDER BY revenue DESC) AS INTEGER) AS rank_no
  FROM (SELECT customer_id, {_REV} AS revenue, COUNT(DISTINCT order_number) AS orders
        FROM sales_flat WHERE customer_id IS NOT NULL GROUP BY 1) WHERE revenue IS NOT NULL)
WHERE rank_no <= 10
UNION ALL
SELECT * FROM (
  SELECT 'fewest_orders' AS list_name, customer_id, revenue, orders,
         CAST(rank() OVER (ORDER BY orders ASC) AS INTEGER) AS rank_no
  FROM (SELECT customer_id, {_REV} AS revenue, COUNT(DISTINCT order_number) AS orders
        FROM sales_flat WHERE customer_id IS NOT NULL GROUP BY 1))
WHERE rank_no <= 10""")

COUNTRY_SALES_SQL = _over_flat(f"""SELECT country, {_REV} AS revenue, COUNT(DISTINCT customer_id) AS customers,
       CAST(SUM(quantity) AS BIGINT) AS units
FROM sales_flat GROUP BY country""")

AGE_GROUP_SALES_SQL = _over_flat(f"""SELECT CASE WHEN age IS NULL OR age < 0 THEN 'unknown' WHEN age < 20 THEN 'under 20'
            WHEN age < 30 THEN '20-29' WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49'
            WHEN age < 60 THEN '50-59' ELSE '60 and over' END AS age_band,
       {_REV} AS revenue, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM (SELECT *, {_age('birth_date', 'order_date')} AS age FROM sales_flat) GROUP BY 1""")

GENDER_MARITAL_SALES_SQL = _over_flat(f"""SELECT gender, marital_status, {_REV} AS revenue,
       COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM sales_flat GROUP BY 1, 2""")

SHIPPING_PERFORMANCE_SQL = _over_flat(f"""SELECT {_MONTH} AS order_month, COUNT(*) AS lines,
       COUNT(*) FILTER (WHERE is_late) AS late_lines,
       CASE WHEN COUNT(is_late) > 0 THEN CAST(COUNT(*) FILTER (WHERE is_late) AS DOUBLE) / COUNT(is_late) END AS late_share,
       CAST(AVG(days_to_ship) AS DOUBLE) AS avg_days_to_ship, max(days_to_ship) AS max_days_to_ship
FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1""")

LATE_SALES_BY_PRODUCT_SQL = _over_flat("""SELECT category, product_line, COUNT(is_late) AS lines,
       COUNT(*) FILTER (WHERE is_late) AS late_lines,
       CASE WHEN COUNT(is_late) > 0 THEN CAST(COUNT(*) FILTER (WHERE is_late) AS DOUBLE) / COUNT(is_late) END AS late_share
FROM sales_flat GROUP BY 1, 2""")

ORDER_TOTALS_CTE = """order_totals AS (
  SELECT order_number, min(customer_id) AS customer_id, min(order_date) AS order_date,
         coalesce(min(customer_id) <> max(customer_id), false) OR coalesce(min(order_date) <> max(order_date), false) AS has_conflict,
         COUNT(*) AS lines, COUNT(DISTINCT product_key) AS distinct_products,
         CAST(SUM(quantity) AS BIGINT) AS units, CAST(SUM(revenue) AS DECIMAL(22,2)) AS revenue
  FROM fact_sales GROUP BY order_number
)"""

ORDER_TOTALS_SQL = _over_flat("SELECT * FROM order_totals").replace(
    "\nSELECT * FROM order_totals", ",\n" + ORDER_TOTALS_CTE + "\nSELECT * FROM order_totals"
)

REPURCHASE_INTERVALS_SQL = _over_flat("SELECT 1").replace("\nSELECT 1", ",\n" + ORDER_TOTALS_CTE + """
SELECT customer_id, COUNT(*) AS order_days, CAST(min(gap) AS INTEGER) AS min_gap_days,
       CAST(max(gap) AS INTEGER) AS max_gap_days,
       CAST(date_diff('day', min(order_date), max(order_date)) AS DOUBLE) / (COUNT(*) - 1) AS avg_gap_days
FROM (SELECT customer_id, order_date,
             date_diff('day', lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date), order_date) AS gap
      FROM (SELECT DISTINCT customer_id, order_date FROM order_totals
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
GROUP BY customer_id HAVING COUNT(*) >= 2""")

COHORT_RETENTION_SQL = _over_flat(f"""SELECT cohort_month,
       CAST(year(m) * 12 + month(m) - year(cohort_month) * 12 - month(cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS customers,
       max(COUNT(*)) FILTER (WHERE m = cohort_month) OVER (PARTITION BY cohort_month) AS cohort_size
FROM (SELECT customer_id, m, min(m) OVER (PARTITION BY customer_id) AS cohort_month
      FROM (SELECT DISTINCT customer_id, {_MONTH} AS m FROM sales_flat
            WHERE customer_id IS NOT NULL AND order_date IS NOT NULL))
GROUP BY cohort_month, m""")

PRODUCT_COST_HISTORY_SQL = f"""WITH {DIM_PRODUCTS_CTE}
SELECT product_id, product_key, valid_from, product_cost, previous_cost,
       CASE WHEN previous_cost <> 0 THEN CAST(product_cost - previous_cost AS DOUBLE) * 100.0 / CAST(previous_cost AS DOUBLE) END AS change_pct
FROM (SELECT *, lag(product_cost) OVER (PARTITION BY product_key
             ORDER BY coalesce(start_date, DATE '1900-01-01'), product_id) AS previous_cost FROM dim_products)
WHERE valid_from IS NOT NULL"""

FIRST_PURCHASE_PRODUCTS_SQL = _over_flat("""SELECT product_key, COUNT(DISTINCT customer_id) AS customers, COUNT(*) AS lines
FROM (SELECT *, min(order_date) OVER (PARTITION BY customer_id) AS first_date FROM fact_sales
      WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND product_key IS NOT NULL)
WHERE order_date = first_date GROUP BY product_key""")

CUSTOMER_PROFILE_REPORT_SQL = _over_flat(f"""SELECT d.customer_id, d.full_name,
       {_age('d.birth_date', '(SELECT max(order_date) FROM sales_flat)')} AS age,
       coalesce(a.orders, 0) AS orders, coalesce(a.revenue, CAST(0 AS DECIMAL(22,2))) AS revenue,
       a.last_order_date,
       CAST(year((SELECT max(order_date) FROM sales_flat)) * 12 + month((SELECT max(order_date) FROM sales_flat))
            - year(a.last_order_date) * 12 - month(a.last_order_date) AS INTEGER) AS recency_months,
       CASE WHEN coalesce(a.orders, 0) > 0 THEN CAST(a.revenue AS DOUBLE) / a.orders ELSE 0.0 END AS avg_order_value,
       s.segment
FROM dim_customers d
LEFT JOIN (SELECT customer_id, COUNT(DISTINCT order_number) AS orders,
                  CAST(SUM(coalesce(revenue, 0)) AS DECIMAL(22,2)) AS revenue, max(order_date) AS last_order_date
           FROM sales_flat WHERE customer_id IS NOT NULL GROUP BY 1) a USING (customer_id)
LEFT JOIN (SELECT customer_id,
                  CASE WHEN lifespan >= 12 AND total_revenue > 5000 THEN 'VIP'
                       WHEN lifespan >= 12 THEN 'Regular' ELSE 'New' END AS segment
           FROM (SELECT customer_id, SUM(coalesce(revenue, 0)) AS total_revenue,
                        year(max(order_date)) * 12 + month(max(order_date))
                        - year(min(order_date)) * 12 - month(min(order_date)) AS lifespan
                 FROM sales_flat WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY 1)) s
  USING (customer_id)""")



def _norm_cid(x: str, prefix: str | None) -> str:
    u = f"upper(trim({x}, ' '))"
    if not prefix:
        return u
    return f"CASE WHEN starts_with({u}, '{prefix}') THEN substr({u}, {len(prefix) + 1}) ELSE {u} END"


PRIMARY_KEY_VIOLATIONS_CUSTOMERS_SQL = f"""SELECT customer_id, COUNT(*) AS row_count FROM (
  SELECT {_int('c.cst_id')} AS customer_id FROM crm_cust_info_raw c
  LEFT JOIN erp_cust_az12_raw e ON c.cst_id = e.cid LEFT JOIN erp_loc_a101_raw l ON c.cst_id = l.cid)
GROUP BY customer_id HAVING COUNT(*) > 1 OR customer_id IS NULL"""

PRIMARY_KEY_VIOLATIONS_PRODUCTS_SQL = f"""SELECT product_id, COUNT(*) AS row_count FROM (
  SELECT {_int('p.prd_id')} AS product_id FROM crm_prd_info_raw p LEFT JOIN erp_px_cat_g1v2_raw e ON p.prd_key = e.id)
GROUP BY product_id HAVING COUNT(*) > 1 OR product_id IS NULL"""

FANOUT_KEYS_SQL = """WITH crm AS (SELECT 'c' AS t, cst_id AS k FROM crm_cust_info_raw WHERE cst_id IS NOT NULL
                  UNION SELECT 'p', prd_key FROM crm_prd_info_raw WHERE prd_key IS NOT NULL),
f AS (SELECT 'erp_cust_az12_raw' AS source_table, 'c' AS t, cid AS source_key, COUNT(*) AS row_count
        FROM erp_cust_az12_raw WHERE cid IS NOT NULL GROUP BY cid HAVING COUNT(*) > 1
      UNION ALL SELECT 'erp_loc_a101_raw', 'c', cid, COUNT(*) FROM erp_loc_a101_raw
        WHERE cid IS NOT NULL GROUP BY cid HAVING COUNT(*) > 1
      UNION ALL SELECT 'erp_px_cat_g1v2_raw', 'p', id, COUNT(*) FROM erp_px_cat_g1v2_raw
        WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1)
SELECT f.source_table, f.source_key, f.row_count, crm.k IS NOT NULL AS matches_crm
FROM f LEFT JOIN crm ON crm.t = f.t AND crm.k = f.source_key"""

NORMALIZE_KEYS_SQL = f"""WITH rows AS (
  SELECT 'crm_cust_info_raw' AS source_table, cst_id AS raw_key, {_norm_cid('cst_id', None)} AS normalized_key FROM crm_cust_info_raw
  UNION ALL SELECT 'erp_cust_az12_raw', cid, {_norm_cid('cid', 'AZ-')} FROM erp_cust_az12_raw
  UNION ALL SELECT 'erp_loc_a101_raw', cid, {_norm_cid('cid', 'LC-')} FROM erp_loc_a101_raw),
crm AS (SELECT DISTINCT {_norm_cid('cst_id', None)} AS k FROM crm_cust_info_raw WHERE cst_id IS NOT NULL)
SELECT r.source_table, r.raw_key, r.normalized_key,
       CASE WHEN r.normalized_key IS NOT NULL THEN crm.k IS NOT NULL END AS matches_crm
FROM rows r LEFT JOIN crm ON crm.k = r.normalized_key"""

STANDARDIZE_GENDER_SQL = """SELECT cst_gndr AS raw_code,
       CASE WHEN lower(cst_gndr) IN ('m', 'male') THEN 'Male' WHEN lower(cst_gndr) IN ('f', 'female') THEN 'Female'
            ELSE 'Unknown' END AS gender, COUNT(*) AS row_count
FROM crm_cust_info_raw GROUP BY cst_gndr"""

STANDARDIZE_MARITAL_STATUS_SQL = """SELECT cst_marital_status AS raw_code,
       CASE WHEN lower(cst_marital_status) = 'm' THEN 'Married' WHEN lower(cst_marital_status) = 's' THEN 'Single'
            ELSE 'Unknown' END AS marital_status, COUNT(*) AS row_count
FROM crm_cust_info_raw GROUP BY cst_marital_status"""

PARSE_FLAG_SQL = """SELECT maintenance AS raw_code,
       CASE WHEN lower(maintenance) IN ('y', 'yes', 'true', '1') THEN true
            WHEN lower(maintenance) IN ('n', 'no', 'false', '0') THEN false END AS maintenance_flag,
       COUNT(*) AS row_count
FROM erp_px_cat_g1v2_raw GROUP BY maintenance"""

CAST_DATE_FAILURES_SQL = f"""WITH cells AS (
  SELECT 'crm_cust_info_raw' AS table_name, 'cst_create_date' AS column_name, cst_create_date AS raw_value, true AS affects_load FROM crm_cust_info_raw
  UNION ALL SELECT 'erp_cust_az12_raw', 'bdate', bdate, cid IN (SELECT cst_id FROM crm_cust_info_raw WHERE cst_id IS NOT NULL)
    FROM erp_cust_az12_raw WHERE bdate <> ''
  UNION ALL SELECT 'crm_prd_info_raw', 'prd_start_dt', prd_start_dt, true FROM crm_prd_info_raw
  UNION ALL SELECT 'crm_prd_info_raw', 'prd_end_dt', prd_end_dt, true FROM crm_prd_info_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_order_dt', sls_order_dt, false FROM crm_sales_details_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_ship_dt', sls_ship_dt, false FROM crm_sales_details_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_due_dt', sls_due_dt, false FROM crm_sales_details_raw)
SELECT table_name, column_name, raw_value, COUNT(*) AS row_count, bool_or(coalesce(affects_load, false)) AS affects_load
FROM cells WHERE raw_value IS NOT NULL AND ({_date('raw_value')}) IS NULL
GROUP BY 1, 2, 3"""

CAST_DECIMAL_FAILURES_SQL = f"""WITH cells AS (
  SELECT 'crm_prd_info_raw' AS table_name, 'prd_id' AS column_name, prd_id AS raw_value, 'i' AS kind FROM crm_prd_info_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_cust_id', sls_cust_id, 'i' FROM crm_sales_details_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_quantity', sls_quantity, 'i' FROM crm_sales_details_raw
  UNION ALL SELECT 'crm_prd_info_raw', 'prd_cost', prd_cost, 'd' FROM crm_prd_info_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_sales', sls_sales, 'd' FROM crm_sales_details_raw
  UNION ALL SELECT 'crm_sales_details_raw', 'sls_price', sls_price, 'd' FROM crm_sales_details_raw)
SELECT table_name, column_name, raw_value, COUNT(*) AS row_count FROM cells
WHERE raw_value IS NOT NULL
  AND CASE WHEN kind = 'i' THEN ({_int('raw_value')}) IS NULL
           ELSE raw_value <> '' AND ({_dec('raw_value')}) IS NULL END
GROUP BY 1, 2, 3"""

_ERP_KEYS = f"""erp AS (
  SELECT 'erp_cust_az12_raw' AS table_name, 'c' AS t, cid AS k, {_norm_cid('cid', 'AZ-')} AS kn FROM erp_cust_az12_raw
  UNION ALL SELECT 'erp_loc_a101_raw', 'c', cid, {_norm_cid('cid', 'LC-')} FROM erp_loc_a101_raw
  UNION ALL SELECT 'erp_px_cat_g1v2_raw', 'p', id, upper(trim(id, ' ')) FROM erp_px_cat_g1v2_raw),
crm AS (
  SELECT 'c' AS t, cst_id AS k, {_norm_cid('cst_id', None)} AS kn FROM crm_cust_info_raw
  UNION ALL SELECT 'p', prd_key, upper(trim(prd_key, ' ')) FROM crm_prd_info_raw),
tables AS (SELECT DISTINCT table_name, t FROM erp)"""

ERP_MATCH_RATES_SQL = f"""WITH {_ERP_KEYS}
SELECT tb.table_name,
       (SELECT COUNT(*) FROM crm WHERE crm.t = tb.t) AS crm_rows,
       (SELECT COUNT(*) FROM crm WHERE crm.t = tb.t AND EXISTS (
          SELECT 1 FROM erp WHERE erp.table_name = tb.table_name AND erp.k = crm.k)) AS crm_matched_exact,
       (SELECT COUNT(*) FROM crm WHERE crm.t = tb.t AND EXISTS (
          SELECT 1 FROM erp WHERE erp.table_name = tb.table_name AND erp.kn = crm.kn)) AS crm_matched_normalized,
       (SELECT COUNT(*) FROM erp WHERE erp.table_name = tb.table_name) AS erp_rows,
       (SELECT COUNT(*) FROM erp WHERE erp.table_name = tb.table_name AND NOT EXISTS (
          SELECT 1 FROM crm WHERE crm.t = tb.t AND crm.kn = erp.kn)) AS erp_orphans
FROM tables tb"""

ERP_ORPHANS_SQL = f"""WITH {_ERP_KEYS}
SELECT table_name AS source_table, k AS source_key, COUNT(*) AS row_count,
       CASE WHEN k IS NOT NULL THEN max(kn) IN (SELECT crm.kn FROM crm WHERE crm.t = erp.t AND crm.kn IS NOT NULL) END AS normalized_match
FROM erp
WHERE k IS NULL OR k NOT IN (SELECT crm.k FROM crm WHERE crm.t = erp.t AND crm.k IS NOT NULL)
GROUP BY table_name, t, k"""

PRODUCT_CATEGORY_COVERAGE_SQL = """SELECT p.product_key, p.versions, coalesce(c.n, 0) AS category_rows,
       CASE WHEN coalesce(c.n, 0) = 0 THEN 'missing' WHEN c.n = 1 THEN 'ok' ELSE 'ambiguous' END AS status
FROM (SELECT prd_key AS product_key, COUNT(*) AS versions FROM crm_prd_info_raw GROUP BY prd_key) p
LEFT JOIN (SELECT id, COUNT(*) AS n FROM erp_px_cat_g1v2_raw WHERE id IS NOT NULL GROUP BY id) c ON c.id = p.product_key"""

SALES_ORPHANS_SQL = f"""SELECT 'unknown_product' AS problem, sls_prd_key AS raw_value, COUNT(*) AS line_count
FROM crm_sales_details_raw
WHERE sls_prd_key IS NULL OR sls_prd_key NOT IN (SELECT prd_key FROM crm_prd_info_raw WHERE prd_key IS NOT NULL)
GROUP BY sls_prd_key
UNION ALL
SELECT 'unknown_customer', sls_cust_id, COUNT(*) FROM crm_sales_details_raw
WHERE ({_int('sls_cust_id')}) IS NULL
   OR ({_int('sls_cust_id')}) NOT IN (SELECT {_int('cst_id')} FROM crm_cust_info_raw WHERE ({_int('cst_id')}) IS NOT NULL)
GROUP BY sls_cust_id"""

SALES_AMOUNT_MISMATCHES_SQL = f"""WITH {SILVER_SALES_CTE}
SELECT * FROM (
  SELECT order_number, product_key, sales_amount, quantity, price,
         CAST(quantity * abs(price) AS DECIMAL(23,2)) AS expected_amount,
         CASE WHEN sales_amount IS NULL THEN 'missing' WHEN sales_amount <= 0 THEN 'non_positive'
              WHEN quantity IS NOT NULL AND price IS NOT NULL AND sales_amount <> quantity * abs(price) THEN 'mismatch'
         END AS issue
  FROM silver_sales) WHERE issue IS NOT NULL"""

PRODUCT_VERSION_ANOMALIES_SQL = f"""WITH {DIM_PRODUCTS_CTE}
SELECT product_id, 'missing_start' AS issue, product_key FROM dim_products WHERE start_date IS NULL
UNION ALL SELECT product_id, 'end_before_start', product_key FROM dim_products WHERE end_date < start_date
UNION ALL SELECT product_id, 'overlaps_next', product_key FROM dim_products
  WHERE end_date IS NOT NULL AND NOT is_current AND end_date >= valid_to
UNION ALL SELECT product_id, 'open_not_last', product_key FROM dim_products WHERE end_date IS NULL AND NOT is_current"""

HOT_KEYS_SQL = """WITH n AS (SELECT COUNT(*) AS total FROM crm_sales_details_raw),
c AS (SELECT 'sls_prd_key' AS column_name, sls_prd_key AS key_value, COUNT(*) AS line_count
      FROM crm_sales_details_raw WHERE sls_prd_key IS NOT NULL GROUP BY 2
      UNION ALL SELECT 'sls_cust_id', sls_cust_id, COUNT(*) FROM crm_sales_details_raw WHERE sls_cust_id IS NOT NULL GROUP BY 2)
SELECT column_name, key_value, line_count, CAST(line_count AS DOUBLE) / total AS share
FROM c, n WHERE line_count >= total * 0.01"""

DUPLICATE_SALES_LINES_SQL = """SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       sls_sales, sls_quantity, sls_price, COUNT(*) AS copies
FROM crm_sales_details_raw GROUP BY ALL HAVING COUNT(*) > 1"""

COUNTRY_VARIANTS_SQL = """SELECT s.raw_country, s.location_rows, coalesce(m.customers, 0) AS customers,
       upper(trim(s.raw_country, ' ')) AS normalized
FROM (SELECT cntry AS raw_country, COUNT(*) AS location_rows FROM erp_loc_a101_raw GROUP BY cntry) s
LEFT JOIN (SELECT p.cntry AS raw_country, COUNT(*) AS customers
           FROM (SELECT DISTINCT cid, cntry FROM erp_loc_a101_raw WHERE cid IS NOT NULL) p
           JOIN crm_cust_info_raw c ON c.cst_id = p.cid GROUP BY p.cntry) m
  ON s.raw_country IS NOT DISTINCT FROM m.raw_country"""

CUSTOMER_ENRICHMENT_GAPS_SQL = f"""WITH judged AS (
  SELECT 'birth_date' AS attribute,
         CASE WHEN EXISTS (SELECT 1 FROM erp_cust_az12_raw e WHERE e.cid = c.cst_id)
              THEN CASE WHEN NOT EXISTS (SELECT 1 FROM erp_cust_az12_raw e WHERE e.cid = c.cst_id AND e.bdate <> '')
                        THEN 'empty_value' END
              WHEN EXISTS (SELECT 1 FROM erp_cust_az12_raw e WHERE {_norm_cid('e.cid', 'AZ-')} = {_norm_cid('c.cst_id', None)})
              THEN 'key_format' ELSE 'no_row' END AS reason
  FROM crm_cust_info_raw c
  UNION ALL
  SELECT 'country',
         CASE WHEN EXISTS (SELECT 1 FROM erp_loc_a101_raw l WHERE l.cid = c.cst_id)
              THEN CASE WHEN NOT EXISTS (SELECT 1 FROM erp_loc_a101_raw l WHERE l.cid = c.cst_id AND l.cntry <> '')
                        THEN 'empty_value' END
              WHEN EXISTS (SELECT 1 FROM erp_loc_a101_raw l WHERE {_norm_cid('l.cid', 'LC-')} = {_norm_cid('c.cst_id', None)})
              THEN 'key_format' ELSE 'no_row' END
  FROM crm_cust_info_raw c)
SELECT attribute, reason, COUNT(*) AS customers FROM judged WHERE reason IS NOT NULL GROUP BY 1, 2"""

COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, COUNT(*) AS row_count,
       COUNT(*) FILTER (WHERE {c} IS NULL) AS null_count, COUNT(*) FILTER (WHERE {c} = '') AS empty_count,
       COUNT(*) FILTER (WHERE {c} <> '' AND regexp_full_match({c}, ' +')) AS blank_count,
       COUNT(*) FILTER (WHERE NOT ({c} <> '' AND regexp_full_match({c}, ' +'))
                          AND (starts_with({c}, ' ') OR ends_with({c}, ' '))) AS padded_count,
       COUNT(DISTINCT {c}) AS distinct_count, CAST(min(length({c})) AS INTEGER) AS min_length,
       CAST(max(length({c})) AS INTEGER) AS max_length
FROM {t}"""
    for t, cols in (
        ("crm_cust_info_raw", ("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")),
        ("crm_prd_info_raw", ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")),
        ("crm_sales_details_raw", ("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
                                   "sls_due_dt", "sls_sales", "sls_quantity", "sls_price")),
        ("erp_cust_az12_raw", ("cid", "bdate", "gen")),
        ("erp_loc_a101_raw", ("cid", "cntry")),
        ("erp_px_cat_g1v2_raw", ("id", "cat", "subcat", "maintenance")),
    )
    for c in cols
)



def _cleanse_sql(table: str, cols: tuple[str, ...], id_col: str, pref_date: str, bad: str, rejected: bool) -> str:
    others = ", ".join(f"{c} DESC NULLS LAST" for c in cols if c != pref_date)
    col_list = ", ".join(cols)
    judged = f"""WITH judged AS (
  SELECT {col_list},
         CASE WHEN {bad} THEN 'bad_cast'
              WHEN {id_col} IS NULL THEN 'null_key'
              WHEN row_number() OVER (PARTITION BY {_int(id_col)}, ({bad}) OR {id_col} IS NULL
                   ORDER BY {_date(pref_date)} DESC NULLS LAST, {others}, {pref_date} DESC NULLS LAST) > 1
              THEN 'duplicate' END AS reason
  FROM {table})"""
    if rejected:
        return f"{judged}\nSELECT * FROM judged WHERE reason IS NOT NULL"
    return f"{judged}\nSELECT {col_list} FROM judged WHERE reason IS NULL"


_CUSTOMER_COLS = ("cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr", "cst_create_date")
_CUSTOMER_BAD = (
    f"(cst_id IS NOT NULL AND ({_int('cst_id')}) IS NULL) "
    f"OR (cst_create_date IS NOT NULL AND ({_date('cst_create_date')}) IS NULL)"
)
_PRODUCT_COLS = ("prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt")
_COST_TEXT = "nullif(prd_cost, '')"
_PRODUCT_BAD = (
    f"(prd_id IS NOT NULL AND ({_int('prd_id')}) IS NULL) "
    f"OR (nullif(prd_cost, '') IS NOT NULL AND ({_dec(_COST_TEXT)}) IS NULL) "
    f"OR (prd_start_dt IS NOT NULL AND ({_date('prd_start_dt')}) IS NULL) "
    f"OR (prd_end_dt IS NOT NULL AND ({_date('prd_end_dt')}) IS NULL)"
)
CLEANSE_CUSTOMERS_SQL = _cleanse_sql("crm_cust_info_raw", _CUSTOMER_COLS, "cst_id", "cst_create_date", _CUSTOMER_BAD, False)
CLEANSE_CUSTOMERS_REJECTED_SQL = _cleanse_sql("crm_cust_info_raw", _CUSTOMER_COLS, "cst_id", "cst_create_date", _CUSTOMER_BAD, True)
CLEANSE_PRODUCTS_SQL = _cleanse_sql("crm_prd_info_raw", _PRODUCT_COLS, "prd_id", "prd_start_dt", _PRODUCT_BAD, False)
CLEANSE_PRODUCTS_REJECTED_SQL = _cleanse_sql("crm_prd_info_raw", _PRODUCT_COLS, "prd_id", "prd_start_dt", _PRODUCT_BAD, True)


STREAM_LATE_LINES_SQL = f"""SELECT order_number, product_key, order_date, max_seen_date,
       CAST(date_diff('day', order_date, max_seen_date) AS INTEGER) AS days_behind
FROM (SELECT sls_ord_num AS order_number, sls_prd_key AS product_key, order_date,
             max(order_date) OVER (ORDER BY pos ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_date
      FROM (SELECT *, {_date('sls_order_dt')} AS order_date, row_number() OVER () AS pos FROM crm_sales_details_raw))
WHERE order_date IS NOT NULL AND date_diff('day', order_date, max_seen_date) > 30"""


JOIN_CUSTOMER_DEMOGRAPHICS_SQL = "SELECT c.*, e.* FROM crm_cust_info_raw c LEFT JOIN erp_cust_az12_raw e ON c.cst_id = e.cid"
JOIN_CUSTOMER_LOCATION_SQL = "SELECT c.*, l.* FROM crm_cust_info_raw c LEFT JOIN erp_loc_a101_raw l ON c.cst_id = l.cid"
JOIN_PRODUCT_CATEGORY_SQL = "SELECT p.*, e.* FROM crm_prd_info_raw p LEFT JOIN erp_px_cat_g1v2_raw e ON p.prd_key = e.id"


CUSTOMER_IDENTITY_GROUPS_SQL = f"""WITH RECURSIVE nodes AS (
  SELECT 'crm_cust_info_raw' AS source_table, row_number() OVER () - 1 AS row_position, cst_id AS raw_key,
         {_norm_cid('cst_id', None)} AS nid, upper(trim(cst_key, ' ')) AS bkey FROM crm_cust_info_raw
  UNION ALL SELECT 'erp_cust_az12_raw', row_number() OVER () - 1, cid, {_norm_cid('cid', 'AZ-')}, NULL FROM erp_cust_az12_raw
  UNION ALL SELECT 'erp_loc_a101_raw', row_number() OVER () - 1, cid, {_norm_cid('cid', 'LC-')}, NULL FROM erp_loc_a101_raw),
v AS (SELECT *, coalesce('I:' || nid, 'K:' || bkey) AS vertex FROM nodes),
edges AS (SELECT DISTINCT 'I:' || nid AS a, 'K:' || bkey AS b FROM nodes WHERE nid IS NOT NULL AND bkey IS NOT NULL),
links AS (SELECT a AS src, b AS dst FROM edges UNION SELECT b, a FROM edges),
seeds AS (SELECT vertex, vertex AS label FROM v WHERE vertex IS NOT NULL UNION SELECT b, b FROM edges),
cc(vertex, label) AS (
  SELECT vertex, label FROM seeds
  UNION
  SELECT l.dst, c.label FROM cc c JOIN links l ON c.vertex = l.src),
labels AS (SELECT vertex, min(label) AS label FROM cc GROUP BY vertex),
labelled AS (SELECT v.*, labels.label FROM v LEFT JOIN labels USING (vertex)),
sizes AS (SELECT label, COUNT(*) AS n FROM labelled WHERE label IS NOT NULL GROUP BY label)
SELECT source_table, CAST(row_position AS BIGINT) AS row_position, raw_key,
       CASE WHEN starts_with(labelled.label, 'I:') THEN substr(labelled.label, 3) END AS group_key,
       CAST(coalesce(sizes.n, 1) AS BIGINT) AS group_size
FROM labelled LEFT JOIN sizes ON labelled.label = sizes.label"""


ORDERS_IN_TRANSIT_SQL = f"""WITH {SILVER_SALES_CTE},
{SALES_DERIVED_CTE},
dated AS (SELECT * FROM sales_derived WHERE order_date IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(order_date), greatest(max(order_date), max(ship_date)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM dated)
SELECT d.day, COUNT(s.open) AS open_lines, COUNT(DISTINCT s.order_number) FILTER (s.open) AS open_orders,
       CAST(coalesce(SUM(s.revenue) FILTER (s.open), 0) AS DECIMAL(22,2)) AS open_revenue,
       COUNT(*) FILTER (s.open AND s.due_date < d.day) AS overdue_lines,
       (SELECT COUNT(*) FROM dated u WHERE u.ship_date IS NULL AND u.order_date <= d.day) AS unknown_lines
FROM days d LEFT JOIN (SELECT *, TRUE AS open FROM dated) s ON s.order_date <= d.day AND d.day < s.ship_date
GROUP BY d.day"""

BAD_DELIVERY_MONTHS_SQL = _over_flat(f"""SELECT {_MONTH} AS order_month, product_id, COUNT(*) AS lines,
       COUNT(*) FILTER (is_late) AS late_lines, CAST(SUM(quantity) AS BIGINT) AS units, {_REV} AS revenue,
       CAST(SUM(margin) AS DECIMAL(28,2)) AS margin
FROM sales_flat
WHERE {_MONTH} IN (
  SELECT {_MONTH} FROM sales_flat WHERE order_date IS NOT NULL GROUP BY 1
  HAVING COUNT(*) FILTER (is_late) > 0 AND 2 * COUNT(*) FILTER (is_late) * (SELECT COUNT(is_late) FROM sales_flat WHERE order_date IS NOT NULL)
         >= 3 * COUNT(is_late) * (SELECT COUNT(*) FILTER (is_late) FROM sales_flat WHERE order_date IS NOT NULL))
GROUP BY 1, 2""")

# Compares all pairs of rows.
CUSTOMERS_ENTERED_TWICE_SQL = """WITH texts AS (
  SELECT ml_id, trim(regexp_replace(lower(concat(coalesce(ml_name, ''), ' ', coalesce(ml_street, ''), ' ', coalesce(ml_city, ''))), ' +', ' ', 'g'), ' ') AS t
  FROM crm_mailing_raw WHERE ml_id IS NOT NULL),
pieces AS (SELECT ml_id, list_distinct(list_transform(range(1, length(t) - 1), lambda i: substring(t, i, 3))) AS p FROM texts WHERE length(t) >= 3)
SELECT id_a, id_b, max(shared / (size_a + size_b - shared)) AS similarity FROM (
  SELECT a.ml_id AS id_a, b.ml_id AS id_b, len(list_intersect(a.p, b.p)) AS shared, len(a.p) AS size_a, len(b.p) AS size_b
  FROM pieces a JOIN pieces b ON a.ml_id < b.ml_id AND 10 * len(a.p) >= 7 * len(b.p) AND 10 * len(b.p) >= 7 * len(a.p))
WHERE 10 * shared >= 7 * (size_a + size_b - shared)
GROUP BY id_a, id_b"""


def all_sql() -> dict[str, str]:
    """Every reference statement, keyed by the query it checks."""
    return {
        name[: -len("_SQL")].lower(): value
        for name, value in globals().items()
        if name.endswith("_SQL") and isinstance(value, str)
    }


def raw_sql() -> dict[str, str]:
    """The statements that read nothing but raw tables."""
    return {name: sql for name, sql in all_sql().items() if "silver_customers" not in sql and "silver_products" not in sql}
