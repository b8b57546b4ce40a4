"""What-if scoring of holdout lines under a grid of discount depths, and
uplift per customer segment.

A scorer is any function from a DataFrame to the same DataFrame with a
``prediction`` column added; a fitted model and a fixed formula are
interchangeable.  Each line is scored once at depth 0 (its baseline) and
once per other depth, all in one pipelined stage: rows are expanded with
``explode``, never joined back to their baseline.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelift import DISCOUNT_GRID, SEGMENT

Scorer = Callable[[DataFrame], DataFrame]

SCENARIO_COLUMNS = ("order_id", "line_no", "discount_rate", "discount_applied", "unit_price",
                    "base_price", "category", "region", "loyalty_tier", "order_month")

UPLIFT_COLUMNS = (*SEGMENT, "discount_rate", "avg_pred_rev", "avg_base", "uplift_abs",
                  "uplift_pct", "n")


def _check_grid(rates) -> tuple[float, ...]:
    rates = tuple(float(r) for r in rates)
    if 0.0 not in rates:
        raise ValueError("the discount grid must contain 0, the baseline depth")
    return rates


def apply_depth(df: DataFrame, rate_col: str = "discount_rate") -> DataFrame:
    """Set discount = base_price * d and unit_price = base_price * (1 - d)."""
    d = F.col(rate_col)
    return df.withColumns({"discount_applied": F.col("base_price") * d,
                           "unit_price": F.col("base_price") * (F.lit(1.0) - d)})


def discount_scenarios(test_rows: DataFrame, rates=DISCOUNT_GRID,
                       columns: tuple[str, ...] = SCENARIO_COLUMNS) -> DataFrame:
    """One copy of each holdout line per depth, with the implied discount and price."""
    rates = _check_grid(rates)
    grid = F.array(*[F.lit(r) for r in rates])
    out = apply_depth(test_rows.withColumn("discount_rate", F.explode(grid)))
    return out.select(*columns)


def score_with_baseline(test_rows: DataFrame, scorer: Scorer, rates=DISCOUNT_GRID) -> DataFrame:
    """Scenario rows with ``prediction`` (p) and the same line's depth-0
    prediction ``baseline`` (b).

    One narrow pipeline: each line is scored at depth 0, then expanded over
    the grid and scored per depth, so the input is read once and nothing is
    joined or unioned back to its baseline."""
    rates = _check_grid(rates)
    base = scorer(apply_depth(test_rows.withColumn("discount_rate", F.lit(0.0))))
    base = base.withColumnRenamed("prediction", "baseline")
    grid = F.array(*[F.lit(r) for r in rates])
    moved = scorer(apply_depth(base.withColumn("discount_rate", F.explode(grid))))
    return moved.withColumn("prediction", F.when(F.col("discount_rate") == 0.0, F.col("baseline"))
                            .otherwise(F.col("prediction")))


def uplift_by_segment(scored: DataFrame, pairing: str = "segment",
                      segment: tuple[str, ...] = SEGMENT) -> DataFrame:
    """Mean predicted revenue and uplift per segment and depth.

    ``pairing="segment"`` compares every scenario line with every baseline
    line of its segment, as averaging over all m*m pairs does, in closed form:
    uplift_abs = mean(p) - mean(b), uplift_pct = mean(p) * mean(1/b over
    b != 0) - 1, n = m*m.  Spread alone can make uplift_pct positive at
    depth 0.  ``pairing="row"`` compares each line with its own baseline and
    gives n = m; use it for pricing decisions.  Segments with a null part are
    dropped; the text 'nan' is an ordinary value.
    """
    s = scored.dropna(subset=list(segment))
    p, b = F.col("prediction"), F.col("baseline")
    if pairing == "segment":
        agg = s.groupBy(*segment, "discount_rate").agg(
            F.avg(p).alias("avg_pred_rev"), F.avg(b).alias("avg_base"),
            F.avg(F.when(b != 0, F.lit(1.0) / b)).alias("__inv_b"),
            F.count(F.lit(1)).alias("__m"))
        out = agg.select(
            *segment, "discount_rate", "avg_pred_rev", "avg_base",
            (F.col("avg_pred_rev") - F.col("avg_base")).alias("uplift_abs"),
            (F.col("avg_pred_rev") * F.col("__inv_b") - F.lit(1.0)).alias("uplift_pct"),
            (F.col("__m") * F.col("__m")).alias("n"))
    elif pairing == "row":
        out = s.groupBy(*segment, "discount_rate").agg(
            F.avg(p).alias("avg_pred_rev"), F.avg(b).alias("avg_base"),
            F.avg(p - b).alias("uplift_abs"),
            F.avg(F.when(b != 0, (p - b) / b)).alias("uplift_pct"),
            F.count(F.lit(1)).alias("n"))
    else:
        raise ValueError("pairing must be 'segment' or 'row'")
    return order_uplift(out.select(*UPLIFT_COLUMNS), segment)


def order_uplift(df: DataFrame, segment: tuple[str, ...] = SEGMENT) -> DataFrame:
    """Largest absolute uplift first; ties by depth, then segment keys."""
    return df.orderBy(F.col("uplift_abs").desc_nulls_last(), F.col("discount_rate").asc(),
                      *[F.col(k).asc_nulls_last() for k in segment])


def segment_sizes(test_rows: DataFrame, segment: tuple[str, ...] = SEGMENT) -> DataFrame:
    """Holdout lines per segment (m) and the pair count m*m the segment pairing reports."""
    out = (test_rows.dropna(subset=list(segment)).groupBy(*segment)
           .agg(F.count(F.lit(1)).alias("m"))
           .withColumn("pairs", F.col("m") * F.col("m")))
    return out.orderBy(F.col("m").desc(), *[F.col(k).asc_nulls_last() for k in segment])
