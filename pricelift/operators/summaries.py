"""Small tables from which reports follow for any period, without reading sales lines again.

Sums, counts and quantile sketches of different days add up, so a summary is kept per day
and merged for the period that a report asks for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelift.functions import safe_div
from pricelift.operators.reports import kpi_table, ranked

REPORT_KEYS = ("order_year", "order_month", "category", "region", "loyalty_tier", "delivery_status", "discount_flag")
SUMS = ("lines", "revenue", "discount", "price_diff", "price_diff_lines", "discount_pct", "discount_pct_lines")


def report_sums(features: DataFrame, *extra: str) -> DataFrame:
    """Counts and sums behind the descriptive reports, per :data:`REPORT_KEYS` and ``extra`` keys; nulls are groups."""
    total = lambda c: F.coalesce(F.sum(c), F.lit(0.0))
    return features.groupBy(*extra, *REPORT_KEYS).agg(
        F.count("order_id").alias("lines"), total("revenue").alias("revenue"), total("discount_applied").alias("discount"),
        total("price_diff").alias("price_diff"), F.count("price_diff").alias("price_diff_lines"),
        total("discount_pct_vs_base").alias("discount_pct"), F.count("discount_pct_vs_base").alias("discount_pct_lines"))


def rolled_up(sums: DataFrame, *keys: str) -> DataFrame:
    """Report sums added up over everything but ``keys``."""
    return sums.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in SUMS))


def _share(a: Column, b: Column) -> Column:
    return safe_div(a.cast("double"), b.cast("double"))


def _discounted(column: str) -> Column:
    return F.coalesce(F.sum(F.when(F.col("discount_flag"), F.col(column))), F.lit(0))


def kpi_overall(sums: DataFrame) -> DataFrame:
    """The seven headline metrics of :func:`pricelift.operators.reports.kpi_overall`."""
    all_, c = (lambda x: F.coalesce(F.sum(x), F.lit(0))), F.col
    row = sums.agg(*(all_(s).alias(s) for s in SUMS), *(_discounted(s).alias(f"d_{s}") for s in SUMS))
    return kpi_table(row.select(
        c("lines").alias("total_orders"), c("revenue").alias("total_revenue"),
        _share(c("revenue"), c("lines")).alias("avg_order_revenue"), _share(c("d_lines"), c("lines")).alias("discount_usage_rate"),
        _share(c("d_discount"), c("d_lines")).alias("avg_discount_value_when_discounted"),
        _share(c("d_discount_pct"), c("d_discount_pct_lines")).alias("avg_discount_pct_vs_base_when_discounted"),
        _share(c("price_diff"), c("price_diff_lines")).alias("avg_price_diff_unit_minus_base")))


def revenue_by(sums: DataFrame, key: str) -> DataFrame:
    return ranked(sums.groupBy(key).agg(F.sum("revenue").alias("revenue")), "revenue", (key,))


def discount_usage(sums: DataFrame, key: str) -> DataFrame:
    out = sums.groupBy(key).agg(F.sum("lines").alias("orders"), _discounted("lines").alias("discounted_orders"),
                                _share(F.sum("discount"), F.sum("lines")).alias("avg_discount_value"))
    return ranked(out.withColumn("discount_rate", _share(F.col("discounted_orders"), F.col("orders"))), "discount_rate", (key,))


def discount_comparison(sums: DataFrame) -> DataFrame:
    c = F.col
    return rolled_up(sums, "discount_flag").orderBy("discount_flag").select(
        F.when(c("discount_flag"), "discounted").otherwise("not_discounted").alias("discount_flag"),
        c("lines").alias("orders"), c("revenue").alias("total_revenue"), _share(c("revenue"), c("lines")).alias("avg_revenue"),
        _share(c("price_diff"), c("price_diff_lines")).alias("avg_price_diff"))


def delivery_impact(sums: DataFrame) -> DataFrame:
    out = sums.groupBy("delivery_status").agg(
        F.sum("lines").alias("orders"), F.sum("revenue").alias("total_revenue"),
        _share(F.sum("revenue"), F.sum("lines")).alias("avg_revenue"), _share(_discounted("lines"), F.sum("lines")).alias("discount_rate"))
    return ranked(out, "total_revenue", ("delivery_status",))


# The descriptive reports by name, each from report sums of any period.
REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "kpi_overall": kpi_overall,
    "revenue_by_category": lambda s: revenue_by(s, "category"),
    "revenue_by_region": lambda s: revenue_by(s, "region"),
    "discount_usage_by_category": lambda s: discount_usage(s, "category"),
    "discount_vs_no_discount": discount_comparison,
    "delivery_impact": delivery_impact,
}


def price_level_sketches(features: DataFrame, *extra: str, k: int = 1000) -> DataFrame:
    """A mergeable quantile sketch of price paid / list price, per category, order date and ``extra`` keys.

    With ``k`` = 1000 a rank is off by about 0.3 % of the lines; up to ``k`` lines it is exact."""
    priced = features.where("order_date IS NOT NULL AND base_price > 0 AND unit_price IS NOT NULL")
    return priced.groupBy(*extra, "category", "order_date").agg(
        F.kll_sketch_agg_double(F.col("unit_price") / F.col("base_price"), F.lit(k)).alias("sketch"))


def median_level(sketches: DataFrame, *keys: str) -> DataFrame:
    """``lines`` and approximate ``median_level`` over all sketches with the same ``keys``."""
    merged = sketches.groupBy(*keys).agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(*keys, F.kll_sketch_get_n_double("sketch").alias("lines"),
                         F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_level"))


def trailing_price_levels(sketches: DataFrame, days: int = 28) -> DataFrame:
    """For every category and day with sales, the median price level of the ``days`` days that end with it."""
    dates = sketches.select(F.col("category").alias("c"), F.col("order_date").alias("d")).distinct()
    ends = F.explode(F.sequence("order_date", F.date_add("order_date", days - 1)))
    spread = sketches.select("category", ends.alias("end"), "sketch")
    wanted = spread.join(dates, F.col("category").eqNullSafe(F.col("c")) & (F.col("end") == F.col("d")), "left_semi")
    return median_level(wanted.withColumnRenamed("end", "order_date"), "category", "order_date")
