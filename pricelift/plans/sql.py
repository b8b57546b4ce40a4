"""SQL building blocks that state the cleaning rules for DuckDB, used to
check the Spark jobs against an independent engine.  Tables are referred
to by name (sales_data, product_info, customer_info)."""

from pricelift.functions.text import MISSING_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in MISSING_TOKENS)


def tok(c: str) -> str:
    return f"(CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def label(c: str) -> str:
    return f"coalesce(lower({strip(tok(c))}), 'nan')"


def number(c: str) -> str:
    s = strip(f"replace({tok(c)}, ',', '.')")
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND NOT isinf(try_cast({s} AS DOUBLE)) THEN try_cast({s} AS DOUBLE) END)")


def quantity(c: str) -> str:
    return f"try_cast(round_even({number(c)}, 0) AS BIGINT)"


def date(c: str) -> str:
    s = tok(c)
    dmy = "^([0-9]{1,2})[-/.]([0-9]{1,2})[-/.]([0-9]+)$"
    y = f"cast(regexp_extract({s}, '{dmy}', 3) AS INTEGER)"
    y4 = (f"(CASE WHEN length(regexp_extract({s}, '{dmy}', 3)) = 2 THEN "
          f"(CASE WHEN {y} >= 69 THEN {y} + 1900 ELSE {y} + 2000 END) ELSE {y} END)")
    m = f"cast(regexp_extract({s}, '{dmy}', 2) AS INTEGER)"
    d = f"cast(regexp_extract({s}, '{dmy}', 1) AS INTEGER)"
    iso = "^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"
    iy = f"cast(regexp_extract({s}, '{iso}', 1) AS INTEGER)"
    im = f"cast(regexp_extract({s}, '{iso}', 2) AS INTEGER)"
    idd = f"cast(regexp_extract({s}, '{iso}', 3) AS INTEGER)"
    day_first = " OR ".join(
        f"regexp_full_match({s}, '[0-9]{{1,2}}{sep}[0-9]{{1,2}}{sep}([0-9]{{4}}|[0-9]{{2}})')"
        for sep in ("-", "/", "\\.")
    )
    return (f"(CASE WHEN {day_first} THEN try_cast(printf('%04d-%02d-%02d', {y4}, {m}, {d}) AS DATE) "
            f"WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') "
            f"THEN try_cast(printf('%04d-%02d-%02d', {iy}, {im}, {idd}) AS DATE) END)")


RAW_SALES_CTE = f"""raw_sales AS (
  SELECT order_id, line_no, {tok('customer_id')} AS customer_id, {tok('product_id')} AS product_id,
         {tok('order_date')} AS order_date, {tok('quantity')} AS quantity,
         {tok('unit_price')} AS unit_price, {tok('discount_applied')} AS discount_applied,
         {tok('delivery_status')} AS delivery_status, {tok('payment_method')} AS payment_method,
         {tok('region')} AS region, loaded_at
  FROM sales_data)"""

TYPED_SALES_CTE = f"""typed_sales AS (
  SELECT order_id, line_no, {tok('customer_id')} AS customer_id, {tok('product_id')} AS product_id,
         {date('order_date')} AS order_date, {quantity('quantity')} AS quantity,
         {number('unit_price')} AS unit_price,
         coalesce({number('discount_applied')}, 0.0) AS discount_applied,
         {label('delivery_status')} AS delivery_status, {label('payment_method')} AS payment_method,
         {label('region')} AS region, loaded_at
  FROM sales_data)"""

CLEAN_SALES_CTE = TYPED_SALES_CTE + """,
clean_sales AS (SELECT * FROM typed_sales WHERE quantity IS NOT NULL AND unit_price IS NOT NULL)"""

CLEAN_PRODUCTS_CTE = f"""clean_products AS (
  SELECT {tok('product_id')} AS product_id, {date('launch_date')} AS launch_date,
         {label('category')} AS category, {label('supplier_code')} AS supplier_code,
         {number('base_price')} AS base_price, {tok('product_name')} AS product_name
  FROM product_info)"""

CLEAN_CUSTOMERS_CTE = f"""clean_customers AS (
  SELECT {tok('customer_id')} AS customer_id, {date('signup_date')} AS signup_date,
         {label('gender')} AS gender, {label('region')} AS region,
         {label('loyalty_tier')} AS loyalty_tier
  FROM customer_info)"""

FEATURES_CTE = f"""WITH {CLEAN_SALES_CTE},
{CLEAN_PRODUCTS_CTE},
{CLEAN_CUSTOMERS_CTE},
features AS (
  SELECT s.order_id, s.line_no, s.customer_id, s.product_id, s.order_date, s.quantity,
         s.unit_price, s.discount_applied, s.delivery_status, s.payment_method, s.region,
         s.loaded_at, p.launch_date, p.category, p.supplier_code, p.base_price, p.product_name,
         c.signup_date, c.gender, c.loyalty_tier,
         s.quantity * s.unit_price AS revenue,
         s.unit_price - p.base_price AS price_diff,
         s.discount_applied > 0 AS discount_flag,
         CASE WHEN p.base_price <> 0 THEN s.discount_applied / p.base_price END
           AS discount_pct_vs_base,
         CAST(year(s.order_date) AS INTEGER) AS order_year,
         CAST(month(s.order_date) AS INTEGER) AS order_month,
         CAST(isodow(s.order_date) - 1 AS INTEGER) AS order_dow,
         s.delivery_status = 'delivered' AS is_delivered,
         s.delivery_status = 'delayed' AS is_delayed,
         s.delivery_status = 'cancelled' AS is_cancelled
  FROM clean_sales s
  LEFT JOIN clean_products p ON s.product_id IS NOT DISTINCT FROM p.product_id
  LEFT JOIN clean_customers c ON s.customer_id IS NOT DISTINCT FROM c.customer_id)
"""
