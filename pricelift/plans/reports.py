"""Descriptive report jobs over the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift.operators.cleaning import coerce_numeric
from pricelift.operators.features import FEATURE_SCHEMA
from pricelift.operators import reports as R
from pricelift.plans import sql
from pricelift.plans.features import features, store_features
from pricelift.session import run_dir
from pricelift.sources import tables

REPORTS = {
    "kpi_overall": lambda df: R.kpi_overall(df),
    "revenue_by_category": lambda df: R.revenue_by(df, "category"),
    "revenue_by_region": lambda df: R.revenue_by(df, "region"),
    "discount_usage_by_category": lambda df: R.discount_usage(df, "category"),
    "discount_vs_no_discount": lambda df: R.discount_comparison(df),
    "delivery_impact": lambda df: R.delivery_impact(df),
}


def descriptive_reports(spark: SparkSession, features_dir: str, out_dir: str) -> DataFrame:
    """Load the stored features (Parquet, else the CSV copy), check the
    required columns, re-derive the discount columns, write the KPI table and
    the five grouped reports as headed CSVs, and return the KPI table."""
    df = tables.load_features(spark, f"{features_dir}/features.parquet",
                              f"{features_dir}/features.csv", FEATURE_SCHEMA)
    tables.require_columns(df, R.REPORT_REQUIRED)
    df = R.recoerce(coerce_numeric(df, ("revenue", "unit_price", "base_price", "discount_applied")))
    for name, report in REPORTS.items():
        tables.write_csv(report(df), f"{out_dir}/{name}")
    return R.kpi_overall(df)


def descriptive_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Build and store the features, then run the report stage over them."""
    out = out_dir or run_dir(spark, "reports", tables_dir)
    store_features(spark, tables_dir, out)
    return descriptive_reports(spark, out, out)


def _saved(spark: SparkSession, tables_dir: str, out_dir: str | None, name: str) -> DataFrame:
    """One report, stored as a headed CSV in one file, which keeps its order, and read back."""
    rows = REPORTS[name](features(spark, tables_dir))
    path = f"{out_dir or run_dir(spark, 'reports', tables_dir)}/{name}"
    tables.write_csv(rows.coalesce(1), path)
    return tables.read_csv(spark, path, rows.schema)


def kpi_overall(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "kpi_overall")


def revenue_by_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "revenue_by_category")


def revenue_by_region(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "revenue_by_region")


def discount_usage_by_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "discount_usage_by_category")


def discount_vs_no_discount(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "discount_vs_no_discount")


def delivery_impact(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _saved(spark, tables_dir, out_dir, "delivery_impact")


def discount_usage_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_usage(features(spark, tables_dir), "region")


def discount_usage_by_loyalty_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_usage(features(spark, tables_dir), "loyalty_tier")


def top_categories_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_n(REPORTS["revenue_by_category"](features(spark, tables_dir)), 5)


def discount_rate_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_n(REPORTS["discount_usage_by_category"](features(spark, tables_dir)), 12, ("category", "discount_rate"))


def delivery_revenue_chart_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_n(REPORTS["delivery_impact"](features(spark, tables_dir)), 20, ("delivery_status", "total_revenue"))


def revenue_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lines_and_revenue_by(features(spark, tables_dir), "category", "region", "loyalty_tier")


def segment_revenue_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where revenue, and the revenue of discounted lines, comes from: each
    customer segment's share of both totals."""
    return R.revenue_share_by(features(spark, tables_dir), "category", "region", "loyalty_tier")


def revenue_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.revenue_by_month(features(spark, tables_dir))


def revenue_by_payment_method(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lines_and_revenue_by(features(spark, tables_dir), "payment_method")


def revenue_by_supplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.lines_and_revenue_by(features(spark, tables_dir), "supplier_code")


def top_products_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_products(features(spark, tables_dir), 20)


def top_customers_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.top_customers(features(spark, tables_dir), 20)


def category_discount_depth_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.discount_depth_response(features(spark, tables_dir))


def approx_price_quantiles_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.price_quantiles(features(spark, tables_dir))


_F = sql.FEATURES_CTE


def _round(x: str, d: int) -> str:
    return f"round_even(({x}) * {10 ** d}.0, 0) / {10 ** d}.0"


KPI_OVERALL_SQL = _F + f""", k AS (
  SELECT count(*)::DOUBLE AS total_orders, coalesce(sum(revenue), 0) AS total_revenue,
         avg(revenue) AS avg_order_revenue, avg(discount_flag::DOUBLE) AS discount_usage_rate,
         avg(CASE WHEN discount_flag THEN discount_applied END) AS avg_disc,
         avg(CASE WHEN discount_flag THEN discount_pct_vs_base END) AS avg_pct,
         avg(price_diff) AS avg_pd
  FROM features)
SELECT metric, value FROM (
  SELECT 0 AS pos, 'total_orders' AS metric, total_orders AS value FROM k UNION ALL
  SELECT 1, 'total_revenue', {_round('total_revenue', 2)} FROM k UNION ALL
  SELECT 2, 'avg_order_revenue', {_round('avg_order_revenue', 2)} FROM k UNION ALL
  SELECT 3, 'discount_usage_rate', {_round('discount_usage_rate', 4)} FROM k UNION ALL
  SELECT 4, 'avg_discount_value_when_discounted', {_round('avg_disc', 2)} FROM k UNION ALL
  SELECT 5, 'avg_discount_pct_vs_base_when_discounted', {_round('avg_pct', 4)} FROM k UNION ALL
  SELECT 6, 'avg_price_diff_unit_minus_base', {_round('avg_pd', 2)} FROM k) ORDER BY pos"""

REVENUE_BY_CATEGORY_SQL = _F + """SELECT category, coalesce(sum(revenue), 0) AS revenue
FROM features GROUP BY category ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST"""

REVENUE_BY_REGION_SQL = _F + """SELECT region, coalesce(sum(revenue), 0) AS revenue
FROM features GROUP BY region ORDER BY revenue DESC NULLS LAST, region ASC NULLS LAST"""


def _usage_sql(key: str) -> str:
    return _F + f"""SELECT {key}, count(*) AS orders, count_if(discount_flag) AS discounted_orders,
       avg(discount_applied) AS avg_discount_value,
       count_if(discount_flag)::DOUBLE / count(*) AS discount_rate
FROM features GROUP BY {key} ORDER BY discount_rate DESC NULLS LAST, {key} ASC NULLS LAST"""


DISCOUNT_USAGE_BY_CATEGORY_SQL = _usage_sql("category")
DISCOUNT_USAGE_BY_REGION_SQL = _usage_sql("region")
DISCOUNT_USAGE_BY_LOYALTY_TIER_SQL = _usage_sql("loyalty_tier")

DISCOUNT_VS_NO_DISCOUNT_SQL = _F + """SELECT
  CASE WHEN discount_flag THEN 'discounted' ELSE 'not_discounted' END AS discount_flag,
  count(*) AS orders, coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS avg_revenue,
  avg(price_diff) AS avg_price_diff
FROM features GROUP BY features.discount_flag ORDER BY features.discount_flag"""

DELIVERY_IMPACT_SQL = _F + """SELECT delivery_status, count(*) AS orders,
  coalesce(sum(revenue), 0) AS total_revenue, avg(revenue) AS avg_revenue,
  avg(discount_flag::DOUBLE) AS discount_rate
FROM features GROUP BY delivery_status
ORDER BY total_revenue DESC NULLS LAST, delivery_status ASC NULLS LAST"""

TOP_CATEGORIES_BY_REVENUE_SQL = REVENUE_BY_CATEGORY_SQL + " LIMIT 5"

DISCOUNT_RATE_CHART_DATA_SQL = ("SELECT category, discount_rate FROM ("
                                + DISCOUNT_USAGE_BY_CATEGORY_SQL + " LIMIT 12)")

DELIVERY_REVENUE_CHART_DATA_SQL = ("SELECT delivery_status, total_revenue FROM ("
                                   + DELIVERY_IMPACT_SQL + " LIMIT 20)")


def _lines_revenue_sql(*keys: str) -> str:
    k = ", ".join(keys)
    order = ", ".join(f"{x} ASC NULLS LAST" for x in keys)
    return _F + f"""SELECT {k}, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue
FROM features GROUP BY {k} ORDER BY revenue DESC NULLS LAST, {order}"""


REVENUE_BY_SEGMENT_SQL = _lines_revenue_sql("category", "region", "loyalty_tier")
REVENUE_BY_PAYMENT_METHOD_SQL = _lines_revenue_sql("payment_method")

SEGMENT_REVENUE_SHARE_SQL = _F + """, per_key AS (
  SELECT category, region, loyalty_tier, count(*) AS lines, coalesce(sum(revenue), 0) AS revenue,
         coalesce(sum(CASE WHEN discount_flag THEN revenue END), 0) AS discounted_revenue
  FROM features GROUP BY category, region, loyalty_tier)
SELECT *, CASE WHEN sum(revenue) OVER () = 0 THEN NULL
               ELSE revenue / sum(revenue) OVER () END AS revenue_share,
          CASE WHEN sum(discounted_revenue) OVER () = 0 THEN NULL
               ELSE discounted_revenue / sum(discounted_revenue) OVER () END AS discounted_revenue_share
FROM per_key
ORDER BY revenue DESC NULLS LAST, category ASC NULLS LAST, region ASC NULLS LAST,
         loyalty_tier ASC NULLS LAST"""
REVENUE_BY_SUPPLIER_SQL = _lines_revenue_sql("supplier_code")

REVENUE_BY_MONTH_SQL = _F + """SELECT order_year, order_month, count(*) AS lines,
  coalesce(sum(revenue), 0) AS revenue, avg(discount_flag::DOUBLE) AS discount_rate
FROM features GROUP BY order_year, order_month
ORDER BY order_year ASC NULLS LAST, order_month ASC NULLS LAST"""

TOP_PRODUCTS_BY_REVENUE_SQL = _F + """SELECT product_id, count(*) AS lines,
  sum(quantity)::BIGINT AS units, coalesce(sum(revenue), 0) AS revenue
FROM features GROUP BY product_id
ORDER BY revenue DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _F + """SELECT customer_id, count(DISTINCT order_id) AS orders,
  count(*) AS lines, coalesce(sum(revenue), 0) AS revenue
FROM features GROUP BY customer_id
ORDER BY revenue DESC NULLS LAST, customer_id ASC NULLS LAST LIMIT 20"""

CATEGORY_DISCOUNT_DEPTH_REVENUE_SQL = _F + f"""SELECT category,
  {_round('discount_pct_vs_base', 2)} AS depth, count(*) AS lines,
  avg(quantity) AS avg_quantity, avg(revenue) AS avg_revenue
FROM features GROUP BY 1, 2 ORDER BY category ASC NULLS LAST, depth ASC NULLS LAST"""
