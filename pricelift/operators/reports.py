"""Grouped revenue and discount reports over the feature table.

Null keys form their own group; ``orders`` and ``lines`` count rows, not
distinct orders, unless stated.  Every report is one ``groupBy().agg()``
whose partial aggregation runs before the shuffle, so a hot key costs one
partial row per partition, never a skewed task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelift.functions import round_half_even, safe_div

KPI_METRICS = (
    "total_orders", "total_revenue", "avg_order_revenue", "discount_usage_rate",
    "avg_discount_value_when_discounted", "avg_discount_pct_vs_base_when_discounted",
    "avg_price_diff_unit_minus_base",
)

REPORT_REQUIRED = (
    "revenue", "unit_price", "base_price", "discount_applied", "category", "region",
    "delivery_status",
)


def _flag_share() -> Column:
    return F.avg(F.col("discount_flag").cast("double"))


def _revenue_sum() -> Column:
    return F.coalesce(F.sum("revenue"), F.lit(0.0))


def ranked(df: DataFrame, by: str, keys: tuple[str, ...] | list[str]) -> DataFrame:
    """Descending report order on ``by`` (nulls last), ties by ascending keys (nulls last)."""
    return df.orderBy(F.col(by).desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys])


def top_n(df: DataFrame, n: int, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The first ``n`` rows of an ordered report, optionally narrowed to ``columns``."""
    out = df.limit(n)
    return out.select(*columns) if columns else out


def kpi_aggregates(features: DataFrame) -> list[Column]:
    flag = F.col("discount_flag")
    return [
        F.count(F.lit(1)).cast("double").alias("total_orders"),
        _revenue_sum().alias("total_revenue"),
        F.avg("revenue").alias("avg_order_revenue"),
        _flag_share().alias("discount_usage_rate"),
        F.avg(F.when(flag, F.col("discount_applied"))).alias("avg_discount_value_when_discounted"),
        F.avg(F.when(flag, F.col("discount_pct_vs_base")))
        .alias("avg_discount_pct_vs_base_when_discounted"),
        F.avg("price_diff").alias("avg_price_diff_unit_minus_base"),
    ]


# Decimals each headline metric is rounded to (half to even); None keeps it whole.
KPI_DECIMALS = {
    "total_orders": None,
    "total_revenue": 2,
    "avg_order_revenue": 2,
    "discount_usage_rate": 4,
    "avg_discount_value_when_discounted": 2,
    "avg_discount_pct_vs_base_when_discounted": 4,
    "avg_price_diff_unit_minus_base": 2,
}


def kpis(features: DataFrame) -> DataFrame:
    """The seven headline metrics as one unrounded row."""
    return features.agg(*kpi_aggregates(features))


def kpi_table(wide: DataFrame) -> DataFrame:
    """Round a one-row metric frame and reshape it into ``(metric, value)`` rows in order."""
    rows = []
    for i, m in enumerate(KPI_METRICS):
        d = KPI_DECIMALS[m]
        v = F.col(m) if d is None else round_half_even(F.col(m), d)
        rows.append(F.struct(F.lit(i).alias("pos"), F.lit(m).alias("metric"),
                             v.cast("double").alias("value")))
    return (wide.select(F.inline(F.array(*rows))).orderBy("pos").drop("pos"))


def kpi_overall(features: DataFrame) -> DataFrame:
    """Seven rounded headline metrics as a two-column table."""
    return kpi_table(kpis(features))


def revenue_by(features: DataFrame, *keys: str) -> DataFrame:
    """Total revenue per key, largest first."""
    out = features.groupBy(*keys).agg(_revenue_sum().alias("revenue"))
    return ranked(out, "revenue", keys)


def lines_and_revenue_by(features: DataFrame, *keys: str) -> DataFrame:
    """Line count and total revenue per key, largest revenue first."""
    out = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"),
                                      _revenue_sum().alias("revenue"))
    return ranked(out, "revenue", keys)


def revenue_share_by(features: DataFrame, *keys: str) -> DataFrame:
    """Per key: lines, revenue, revenue of discounted lines, and each as a
    share of its total over all keys; largest revenue first.

    The fact is aggregated once; the totals are summed over the grouped
    table, which holds one row per key (bounded by the number of levels),
    so only that small table meets in one partition.  A share is null
    when its total is zero."""
    per_key = features.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("lines"),
        _revenue_sum().alias("revenue"),
        F.coalesce(F.sum(F.when(F.col("discount_flag"), F.col("revenue"))), F.lit(0.0))
        .alias("discounted_revenue"))
    every_key = Window.partitionBy()
    out = per_key.withColumns({
        "revenue_share": safe_div(F.col("revenue"), F.sum("revenue").over(every_key)),
        "discounted_revenue_share": safe_div(F.col("discounted_revenue"),
                                             F.sum("discounted_revenue").over(every_key)),
    })
    return ranked(out, "revenue", keys)


def discount_response_slope(split_features: DataFrame, by: str = "category",
                            x: str = "discount_pct_vs_base", y: str = "quantity") -> DataFrame:
    """Per key, the least-squares line of ``y`` on ``x`` fitted on training
    rows (``is_test`` false), with the holdout rows' root mean squared error.

    One grouped pass: the fit comes from population covariance and variance
    of the training rows, the holdout error from the holdout rows' sums of
    y, x, y*y, x*x and x*y, expanded around the fitted line, so nothing is
    joined back.  Rows lacking x or y are left out; the slope is null where
    the training rows hold a single x value."""
    train, test = ~F.col("is_test"), F.col("is_test")
    xv, yv = F.col(x).cast("double"), F.col(y).cast("double")
    both = xv.isNotNull() & yv.isNotNull()

    def tsum(e: Column) -> Column:
        return F.sum(F.when(test & both, e))

    stats = split_features.where(both).groupBy(by).agg(
        F.count_if(train).alias("train_lines"),
        F.covar_pop(F.when(train, xv), F.when(train, yv)).alias("__cov"),
        F.var_pop(F.when(train, xv)).alias("__var"),
        F.avg(F.when(train, xv)).alias("__mx"),
        F.avg(F.when(train, yv)).alias("__my"),
        F.count_if(test).alias("test_lines"),
        tsum(yv).alias("__sy"), tsum(xv).alias("__sx"), tsum(yv * yv).alias("__syy"),
        tsum(xv * xv).alias("__sxx"), tsum(xv * yv).alias("__sxy"))
    b = safe_div(F.col("__cov"), F.when(F.col("__var") != 0, F.col("__var")))
    a = F.col("__my") - F.col("slope") * F.col("__mx")
    c = F.col
    sse = (c("__syy") - 2 * c("intercept") * c("__sy") - 2 * c("slope") * c("__sxy")
           + c("test_lines") * c("intercept") * c("intercept")
           + 2 * c("intercept") * c("slope") * c("__sx") + c("slope") * c("slope") * c("__sxx"))
    out = (stats.withColumn("slope", b).withColumn("intercept", a)
           .withColumn("test_rmse", F.when(c("slope").isNotNull(), F.sqrt(safe_div(
               F.greatest(sse, F.lit(0.0)), c("test_lines").cast("double"))))))
    return out.select(by, "train_lines", "slope", "intercept", "test_lines", "test_rmse") \
        .orderBy(F.col(by).asc_nulls_last())


def discount_usage(features: DataFrame, by: str = "category") -> DataFrame:
    """Rows, discounted rows, mean discount including zeros and discounted share per key."""
    out = (features.groupBy(by)
           .agg(F.count(F.lit(1)).alias("orders"),
                F.count_if(F.col("discount_flag")).alias("discounted_orders"),
                F.avg("discount_applied").alias("avg_discount_value"))
           .withColumn("discount_rate",
                       safe_div(F.col("discounted_orders").cast("double"),
                                F.col("orders").cast("double"))))
    return ranked(out, "discount_rate", (by,))


def discount_comparison(features: DataFrame) -> DataFrame:
    """Undiscounted versus discounted lines: counts, revenue and price deviation."""
    out = (features.groupBy("discount_flag")
           .agg(F.count(F.lit(1)).alias("orders"),
                _revenue_sum().alias("total_revenue"),
                F.avg("revenue").alias("avg_revenue"),
                F.avg("price_diff").alias("avg_price_diff")))
    return (out.orderBy(F.col("discount_flag").asc_nulls_last())
            .select(F.when(F.col("discount_flag"), "discounted")
                    .when(~F.col("discount_flag"), "not_discounted").alias("discount_flag"),
                    "orders", "total_revenue", "avg_revenue", "avg_price_diff"))


def delivery_impact(features: DataFrame) -> DataFrame:
    """Counts, revenue and discounted share per delivery status, largest revenue first."""
    out = (features.groupBy("delivery_status")
           .agg(F.count(F.lit(1)).alias("orders"),
                _revenue_sum().alias("total_revenue"),
                F.avg("revenue").alias("avg_revenue"),
                _flag_share().alias("discount_rate")))
    return ranked(out, "total_revenue", ("delivery_status",))


def revenue_by_month(features: DataFrame) -> DataFrame:
    """Lines, revenue and discounted share per order year and month, in calendar order."""
    out = (features.groupBy("order_year", "order_month")
           .agg(F.count(F.lit(1)).alias("lines"), _revenue_sum().alias("revenue"),
                _flag_share().alias("discount_rate")))
    return out.orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def top_products(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with the most revenue: lines, units and revenue."""
    out = (features.groupBy("product_id")
           .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("units"),
                _revenue_sum().alias("revenue")))
    return top_n(ranked(out, "revenue", ("product_id",)), n)


def top_customers(features: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with the most revenue: distinct orders, lines and revenue.

    Lines are first combined per (customer, order), so the distinct-order
    count of a wholesale account is a sum of partial counts rather than one
    task holding all its order ids.
    """
    per_order = (features.groupBy("customer_id", "order_id")
                 .agg(F.count(F.lit(1)).alias("lines"), F.sum("revenue").alias("revenue")))
    out = (per_order.groupBy("customer_id")
           .agg(F.count(F.lit(1)).alias("orders"), F.sum("lines").alias("lines"),
                F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue")))
    return top_n(ranked(out, "revenue", ("customer_id",)), n)


def discount_depth_response(features: DataFrame, decimals: int = 2) -> DataFrame:
    """Mean units and revenue per line at each observed discount depth of each category."""
    out = (features.withColumn("depth", round_half_even(F.col("discount_pct_vs_base"), decimals))
           .groupBy("category", "depth")
           .agg(F.count(F.lit(1)).alias("lines"), F.avg("quantity").alias("avg_quantity"),
                F.avg("revenue").alias("avg_revenue")))
    return out.orderBy(F.col("category").asc_nulls_last(), F.col("depth").asc_nulls_last())


def price_quantiles(features: DataFrame, by: str = "category",
                    quantiles: tuple[float, ...] = (0.1, 0.5, 0.9),
                    accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of unit price and discount per key; bounded memory per group."""
    q = F.array(*[F.lit(x) for x in quantiles])
    up = F.percentile_approx("unit_price", q, accuracy)
    dc = F.percentile_approx("discount_applied", q, accuracy)
    tags = [f"p{int(round(x * 100))}" for x in quantiles]
    out = features.groupBy(by).agg(F.count(F.lit(1)).alias("lines"), up.alias("__u"),
                                   dc.alias("__d"))
    cols = [by, "lines"]
    cols += [F.col("__u")[i].alias(f"unit_price_{t}") for i, t in enumerate(tags)]
    cols += [F.col("__d")[i].alias(f"discount_{t}") for i, t in enumerate(tags)]
    return out.select(*cols).orderBy(F.col(by).asc_nulls_last())


def recoerce(features: DataFrame) -> DataFrame:
    """Re-derive discount flag, price deviation and discount depth from the stored
    money columns, as the report stage does before any report."""
    c = F.col
    return features.withColumns({
        "discount_flag": F.coalesce(c("discount_applied"), F.lit(0.0)) > 0,
        "price_diff": c("unit_price") - c("base_price"),
        "discount_pct_vs_base": safe_div(c("discount_applied"), c("base_price")),
    })
