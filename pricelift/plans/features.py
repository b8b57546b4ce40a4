"""Jobs that read the raw tables, clean them and build the feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelift.operators import cleaning
from pricelift.operators.features import build_features
from pricelift.plans import sql
from pricelift.session import run_dir
from pricelift.sources import tables

SALES_DATES = ("order_date",)
STRICT_DATE_COLUMNS = {"customer_info": ("signup_date",), "product_info": ("launch_date",),
                       "sales_data": ("order_date",)}


def raw_tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three raw tables with missing-value tokens as nulls."""
    return (tables.read_raw_sales(spark, tables_dir), tables.read_raw_products(spark, tables_dir),
            tables.read_raw_customers(spark, tables_dir))


def features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table as a lazy plan over the raw tables."""
    return build_features(*raw_tables(spark, tables_dir))


def read_raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales lines with their stored schema; missing-value tokens are null."""
    return tables.read_raw_sales(spark, tables_dir)


def clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed, priceable sales lines."""
    return cleaning.clean_sales(tables.read_raw_sales(spark, tables_dir))


def clean_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_products(tables.read_raw_products(spark, tables_dir))


def clean_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_customers(tables.read_raw_customers(spark, tables_dir))


def sales_rejects(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines that cannot be priced, with the reason; stored as a quarantine
    table next to the feature table and returned from there."""
    out_dir = out_dir or run_dir(spark, "features", tables_dir)
    rejects = cleaning.sales_rejects(tables.read_raw_sales(spark, tables_dir))
    tables.write_parquet(rejects, f"{out_dir}/sales_rejects")
    return spark.read.parquet(f"{out_dir}/sales_rejects")


def strict_clean_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Standalone strict check: every present date of the three tables must
    parse, else the job fails naming the column and a value.  On success the
    sales lines come back with a parsed order_date and lower-cased status and
    payment labels (no trimming)."""
    raw = {n: tables.read_raw(tables.read_table(spark, tables_dir, n)) for n in tables.RAW_TABLES}
    for name, cols in STRICT_DATE_COLUMNS.items():
        cleaning.assert_dates_parse(raw[name], cols)
    sales = cleaning.lowercase(cleaning.strict_dates(raw["sales_data"], SALES_DATES),
                               ("delivery_status", "payment_method"))
    return sales.select("order_id", "line_no", "customer_id", "product_id", "order_date",
                        "delivery_status", "payment_method")


def store_features(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Build the feature table and store it as Parquet and as a headed CSV
    copy (both replacing earlier versions); returns the stored Parquet rows."""
    return _stored(spark, features(spark, tables_dir), out_dir)


def _stored(spark: SparkSession, df: DataFrame, out_dir: str) -> DataFrame:
    tables.write_parquet(df, f"{out_dir}/features.parquet")
    stored = spark.read.parquet(f"{out_dir}/features.parquet")
    tables.write_csv(stored, f"{out_dir}/features.csv")
    return stored


def build_features_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The feature job; replaces the table it stored before and returns the new one."""
    return store_features(spark, tables_dir, out_dir or run_dir(spark, "features", tables_dir))


def features_from_csv(spark: SparkSession, exports_dir: str, out_dir: str) -> DataFrame:
    """The feature job over raw CSV exports: ``sales_data.csv``, ``product_info.csv`` and
    ``customer_info.csv``, each a headed file or a folder of them."""
    raw = [tables.read_csv_export(spark, f"{exports_dir.rstrip('/')}/{n}.csv") for n in tables.RAW_TABLES]
    return _stored(spark, build_features(*raw), out_dir)


def input_column_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Columns of each raw table in stored order, from the schemas alone."""
    return tables.column_inventory(
        spark, {n: tables.read_table(spark, tables_dir, n) for n in tables.RAW_TABLES})


READ_RAW_SALES_SQL = f"WITH {sql.RAW_SALES_CTE} SELECT * FROM raw_sales"

CLEAN_SALES_SQL = f"WITH {sql.CLEAN_SALES_CTE} SELECT * FROM clean_sales"

CLEAN_PRODUCTS_SQL = f"WITH {sql.CLEAN_PRODUCTS_CTE} SELECT * FROM clean_products"

CLEAN_CUSTOMERS_SQL = f"WITH {sql.CLEAN_CUSTOMERS_CTE} SELECT * FROM clean_customers"

SALES_REJECTS_SQL = f"""WITH {sql.RAW_SALES_CTE}
SELECT order_id, line_no, quantity, unit_price,
       CASE WHEN {sql.quantity('quantity')} IS NULL AND {sql.number('unit_price')} IS NULL THEN 'both'
            WHEN {sql.quantity('quantity')} IS NULL THEN 'quantity' ELSE 'unit_price' END AS reason,
       loaded_at
FROM raw_sales
WHERE {sql.quantity('quantity')} IS NULL OR {sql.number('unit_price')} IS NULL"""

FEATURES_SQL = sql.FEATURES_CTE + "SELECT * FROM features"
