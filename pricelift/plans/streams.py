"""Streaming jobs over the sales table: each returns the result table as it
stands once every available line has been processed.  A job that runs again
resumes where it stopped as long as the files it has read and the product and
customer rows are unchanged, and starts anew otherwise.  With an ``out_dir`` of
the caller's own it always resumes there."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift.operators.cleaning import clean_sales
from pricelift.plans import features as PF, reports as PR, sql
from pricelift.operators.features import FEATURE_COLUMNS
from pricelift.session import run_dir
from pricelift.sources import tables
from pricelift.sources.saved import fingerprint
from pricelift.streaming import sales as S


def _inputs(spark: SparkSession, tables_dir: str):
    path = f"{tables_dir.rstrip('/')}/sales_data.parquet"
    static = tables.read_table(spark, tables_dir, "sales_data")
    # Spread micro-batches only when the files are read in fewer tasks than
    # there are cores, as the batch jobs do.
    cores = spark.sparkContext.defaultParallelism
    spread_to = cores if static.rdd.getNumPartitions() < cores else None
    stream = S.sales_stream(spark, path, static.schema, spread_to=spread_to)
    return stream, tables.read_raw_products(spark, tables_dir), tables.read_raw_customers(spark, tables_dir)


FILES = "path string, size long, modified timestamp, lines long"


def progress_dir(spark: SparkSession, name: str, tables_dir: str) -> str:
    """The folder in which a stream over these tables goes on.

    A file source never reads a path twice, so a file replaced under its name would be
    missed. The files read so far are therefore recorded with size, time and line count; if
    one of them has changed or gone, or a dimension table differs, another folder starts empty."""
    base = run_dir(spark, name, tables_dir)
    seen = "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
    files = (tables.read_table(spark, tables_dir, "sales_data").select(*seen).groupBy("file_path", "file_size", "file_modification_time")
             .count().toDF("path", "size", "modified", "lines"))
    dims = fingerprint([tables.read_table(spark, tables_dir, n) for n in ("product_info", "customer_info")])
    log = tables.read_log(spark, f"{base}/_files", f"{FILES}, dimensions string, start long")
    start = log.agg(F.max("start")).first()[0]
    read = log.where(F.col("start") == F.lit(start))
    if (start is None or not read.where(F.col("dimensions") != dims).isEmpty()
            or not read.join(files, files.columns, "left_anti").isEmpty()):
        start, read = time.time_ns(), read.limit(0)
    new = files.join(read, files.columns, "left_anti").withColumns({"dimensions": F.lit(dims), "start": F.lit(start)})
    new.coalesce(1).write.mode("append").parquet(f"{base}/_files")
    return f"{base}/{start}"


def stream_features(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or progress_dir(spark, "stream-features", tables_dir)
    stream, products, customers = _inputs(spark, tables_dir)
    S.append_features(S.feature_stream(stream, products, customers), f"{out}/features",
                      f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/features").select(*FEATURE_COLUMNS)


def stream_revenue_by_category(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or progress_dir(spark, "stream-revenue", tables_dir)
    stream, products, customers = _inputs(spark, tables_dir)
    S.running_revenue_by(S.feature_stream(stream, products, customers), "category",
                         f"{out}/revenue_by_category", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/revenue_by_category").orderBy(
        F.col("revenue").desc(), F.col("category").asc_nulls_last())


def stream_kpis(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or progress_dir(spark, "stream-kpis", tables_dir)
    stream, products, customers = _inputs(spark, tables_dir)
    S.running_kpis(S.feature_stream(stream, products, customers), f"{out}/kpis",
                   f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/kpis")


def stream_daily_revenue(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or progress_dir(spark, "stream-daily", tables_dir)
    stream, products, customers = _inputs(spark, tables_dir)
    S.daily_revenue(S.feature_stream(stream, products, customers), f"{out}/daily_revenue",
                    f"{out}/late_lines", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/daily_revenue").orderBy("order_date")


def stream_dedup_sales_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or progress_dir(spark, "stream-dedup", tables_dir)
    stream, _, _ = _inputs(spark, tables_dir)
    S.deduplicated_lines(clean_sales(stream), f"{out}/sales_lines", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/sales_lines")


STREAM_DAILY_REVENUE_SQL = sql.FEATURES_CTE + f""", dated AS (
  SELECT *, loaded_at > timezone('UTC', (order_date + {S.GRACE_DAYS + 1})::TIMESTAMP) AS is_late
  FROM features WHERE order_date IS NOT NULL)
SELECT order_date, count_if(NOT is_late) AS lines,
       coalesce(sum(CASE WHEN NOT is_late THEN revenue END), 0) AS revenue,
       count_if(is_late) AS late_lines
FROM dated GROUP BY order_date ORDER BY order_date"""

STREAM_DEDUP_SALES_LINES_SQL = f"WITH {sql.CLEAN_SALES_CTE} SELECT DISTINCT * FROM clean_sales"

STREAM_FEATURES_SQL = PF.FEATURES_SQL
STREAM_REVENUE_BY_CATEGORY_SQL = PR.REVENUE_BY_CATEGORY_SQL
STREAM_KPIS_SQL = PR.KPI_OVERALL_SQL
