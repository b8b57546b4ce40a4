"""Summaries kept per load day beside the incrementally maintained feature table.

A load day's summary is made from its stored feature rows when the day was processed
again, so a new day costs its own rows only. Reports and trends read the summaries.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift.operators import summaries as S
from pricelift.plans import features as PF, sql
from pricelift.plans.incremental import DAY_LOG, LOAD_DAY, refresh_features
from pricelift.session import run_dir
from pricelift.sources import tables

RUNS = f"{LOAD_DAY} date, run long"


def refresh_summary(spark: SparkSession, out_dir: str, name: str,
                    summarise: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Bring ``<out_dir>/<name>`` up to date with the feature table there and return its current rows.

    ``summarise`` gets feature rows and the name of the load-day column to group by as well."""
    days = tables.read_log(spark, f"{out_dir}/_days", DAY_LOG).groupBy(LOAD_DAY).agg(F.max("run").alias("run"))
    done = tables.read_log(spark, f"{out_dir}/{name}_days", RUNS)
    open_days = days.join(done, [LOAD_DAY, "run"], "left_anti").collect()
    stored = spark.read.parquet(f"{out_dir}/features")
    summary = summarise(stored.where(F.col(LOAD_DAY).isin([r[LOAD_DAY] for r in open_days])
                                     & F.col("order_id").isNotNull()), LOAD_DAY).join(F.broadcast(days), LOAD_DAY)
    if open_days:
        summary.write.mode("append").parquet(f"{out_dir}/{name}")
        spark.createDataFrame(open_days, RUNS).coalesce(1).write.mode("append").parquet(f"{out_dir}/{name}_days")
    types = ", ".join(f"{c} {t}" for c, t in summary.dtypes)
    return tables.read_log(spark, f"{out_dir}/{name}", types).join(F.broadcast(days), [LOAD_DAY, "run"], "left_semi")


def _features_dir(spark: SparkSession, tables_dir: str, out_dir: str | None) -> str:
    out = out_dir or run_dir(spark, "incremental-features", tables_dir)
    refresh_features(spark, *PF.raw_tables(spark, tables_dir), out)
    return out


def monthly_report_sums(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Monthly sums behind all descriptive reports; the six reports are stored as headed CSVs from them."""
    out = _features_dir(spark, tables_dir, out_dir)
    sums = S.rolled_up(refresh_summary(spark, out, "report_sums", lambda f, day: S.report_sums(f, day)), *S.REPORT_KEYS)
    tables.write_parquet(sums.coalesce(1), f"{out}/monthly_report_sums")
    stored = spark.read.parquet(f"{out}/monthly_report_sums")
    for name, report in S.REPORTS.items():
        tables.write_csv(report(stored).coalesce(1), f"{out}/reports/{name}")
    return stored


def price_level_trend(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The typical price paid relative to the list price, per category over the trailing four weeks."""
    out = _features_dir(spark, tables_dir, out_dir)
    return S.trailing_price_levels(refresh_summary(spark, out, "price_levels", lambda f, day: S.price_level_sketches(f, day)))


MONTHLY_REPORT_SUMS_SQL = sql.FEATURES_CTE + f"""SELECT {', '.join(S.REPORT_KEYS)},
  count(*) AS lines, sum(revenue) AS revenue, sum(discount_applied) AS discount,
  coalesce(sum(price_diff), 0) AS price_diff, count(price_diff) AS price_diff_lines,
  coalesce(sum(discount_pct_vs_base), 0) AS discount_pct, count(discount_pct_vs_base) AS discount_pct_lines
FROM features GROUP BY ALL"""
