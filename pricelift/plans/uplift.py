"""Discount simulation jobs: the boosted revenue model, what-if scores of
holdout lines, segment uplift and guardrailed recommendations."""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift import DISCOUNT_GRID, SEGMENT
from pricelift.operators import boosting, confidence, linear, recommend, scenarios
from pricelift.operators.split import holdout_flag
from pricelift.plans.models import SPLIT_SQL, cohort_frame
from pricelift.plans import sql
from pricelift.session import run_dir, saved_dir
from pricelift.sources import tables
from pricelift.sources.saved import SavedResults, fingerprint

log = logging.getLogger(__name__)

UPLIFT_SCHEMA = ("category string, region string, loyalty_tier string, discount_rate double, "
                 "avg_pred_rev double, avg_base double, uplift_abs double, uplift_pct double, "
                 "n bigint")

def uplift_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The uplift population (revenue >= 0 with unit and base price) with its split flag."""
    return cohort_frame(spark, tables_dir, "uplift")


def holdout_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uplift_frame(spark, tables_dir).where(F.col("is_test"))


SPLIT_SEED = 42


def input_fingerprint(spark: SparkSession, tables_dir: str, *parameters: object) -> str:
    """What the raw rows behind the feature table, and the parameters, are known by."""
    return fingerprint([tables.spread(tables.read_table(spark, tables_dir, n)) for n in tables.RAW_TABLES], *parameters)


def uplift_model(spark: SparkSession, tables_dir: str, params: boosting.BoostingParams = boosting.BoostingParams(),
                 seed: int = SPLIT_SEED, frame: DataFrame | None = None) -> boosting.BoostedFit:
    """The boosted revenue model of the uplift population, fitted on all training rows of a split.

    It is fitted once for the same raw rows, parameters and split seed, and loaded by every
    later job. ``frame`` holds the population's rows where the caller has them already."""
    def fit(path: str) -> None:
        rows = uplift_frame(spark, tables_dir) if frame is None else frame
        train = rows.where(~holdout_flag(seed=seed)).persist(StorageLevel.MEMORY_AND_DISK)
        boosting.fit_boosted(train, "revenue", params).save(spark, path)
        train.unpersist()

    saved = SavedResults(spark, saved_dir(spark, "uplift-models"))
    return boosting.load_boosted(spark, saved.get(input_fingerprint(spark, tables_dir, params, seed), fit))


def uplift_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout error of the boosted revenue model."""
    fit = uplift_model(spark, tables_dir)
    return linear.regression_metrics(fit.score(holdout_rows(spark, tables_dir)), "revenue")


def discount_scenarios(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five what-if copies of every holdout line."""
    return scenarios.discount_scenarios(holdout_rows(spark, tables_dir), DISCOUNT_GRID)


def holdout_segment_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.segment_sizes(holdout_rows(spark, tables_dir))


def scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every holdout line at every discount depth, with its prediction and its own baseline."""
    return scenarios.score_with_baseline(holdout_rows(spark, tables_dir), uplift_model(spark, tables_dir).score,
                                         DISCOUNT_GRID)


def saved_uplift(spark: SparkSession, tables_dir: str, seed: int = SPLIT_SEED,
                 frame: DataFrame | None = None) -> DataFrame:
    """The segment uplift table of these raw rows and split seed, scored when a job first asks for it."""
    def score(path: str) -> None:
        rows = uplift_frame(spark, tables_dir) if frame is None else frame
        fit = uplift_model(spark, tables_dir, seed=seed, frame=frame)
        scored = scenarios.score_with_baseline(rows.where(holdout_flag(seed=seed)), fit.score, DISCOUNT_GRID)
        tables.write_csv(scenarios.uplift_by_segment(scored, "segment"), path)

    saved = SavedResults(spark, saved_dir(spark, "segment-uplift"))
    key = input_fingerprint(spark, tables_dir, boosting.BoostingParams(), DISCOUNT_GRID, seed)
    return tables.read_csv(spark, saved.get(key, score), UPLIFT_SCHEMA)


def discount_uplift_by_segment(spark: SparkSession, tables_dir: str,
                               out_dir: str | None = None) -> DataFrame:
    """Predicted revenue uplift per segment and discount depth, stored as a headed CSV
    beside the model's holdout metrics."""
    out = out_dir or run_dir(spark, "uplift", tables_dir)
    uplift = saved_uplift(spark, tables_dir)
    metrics = uplift_model_metrics(spark, tables_dir).first()
    log.info("uplift model holdout: rows=%s rmse=%s r2=%s", *metrics)
    tables.write_csv(spark.createDataFrame([tuple(metrics)], "test_rows long, rmse double, r2 double"),
                     f"{out}/uplift_model_metrics")
    tables.write_csv(uplift, f"{out}/discount_uplift_by_segment")
    return scenarios.order_uplift(tables.read_csv(spark, f"{out}/discount_uplift_by_segment", UPLIFT_SCHEMA))


def uplift_by_segment_row_paired(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scenarios.uplift_by_segment(scored_holdout(spark, tables_dir), "row")


def uplift_confidence_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 95 % interval of the row-paired uplift per segment and depth, drawn over customers."""
    return confidence.uplift_confidence(scored_holdout(spark, tables_dir)).select(
        *SEGMENT, "discount_rate", "n", "customers", "uplift_pct", "lower", "upper")


def uplift_stability_by_seed(spark: SparkSession, tables_dir: str,
                             seeds: tuple[int, ...] = (42, 43, 44, 45, 46)) -> DataFrame:
    """How many split seeds recommend each discount depth for a segment; null: no recommendation.

    The population's predictors are prepared once and read by all fits, which run side by
    side, as one fit on its own leaves most cores idle between its many small steps."""
    frame = uplift_frame(spark, tables_dir).persist(StorageLevel.MEMORY_AND_DISK)
    segments = frame.select(*SEGMENT).distinct().where(" AND ".join(f"{k} != 'nan'" for k in SEGMENT))
    job = inheritable_thread_target(spark)(lambda seed: saved_uplift(spark, tables_dir, seed, frame))
    with ThreadPoolExecutor(len(seeds)) as pool:
        uplifts = list(pool.map(job, seeds))
    outcomes = None
    for uplift in uplifts:
        best = recommend.recommend(uplift).select(*SEGMENT, "discount_rate")
        one = segments.join(best, list(SEGMENT), "left")
        outcomes = one if outcomes is None else outcomes.unionByName(one)
    counts = outcomes.groupBy(*SEGMENT, "discount_rate").agg(F.count("*").alias("seeds"))
    out = spark.createDataFrame(counts.collect(), counts.schema)  # a few rows a segment
    frame.unpersist()
    return out


def pricing_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                            **guardrails: float) -> DataFrame:
    """The best discount depth per segment within the ``guardrails`` of :func:`recommend.eligible`,
    from the saved uplift table; stored as a headed CSV. Trying other guardrails fits and scores nothing."""
    out = out_dir or run_dir(spark, "recommendations", tables_dir)
    recs = recommend.recommend(saved_uplift(spark, tables_dir), **guardrails)
    tables.write_csv(recs, f"{out}/pricing_recommendations")
    return recommend.rank_offers(
        tables.read_csv(spark, f"{out}/pricing_recommendations", UPLIFT_SCHEMA))


HOLDOUT_CTE = (sql.FEATURES_CTE + ", test AS (SELECT * FROM features WHERE revenue >= 0 AND "
               "unit_price IS NOT NULL AND base_price IS NOT NULL AND " + SPLIT_SQL + ")")

SCENARIOS_CTE = HOLDOUT_CTE + """, scen AS (
  SELECT order_id, line_no, d AS discount_rate, base_price * d AS discount_applied,
         base_price * (1 - d) AS unit_price, base_price, category, region, loyalty_tier, order_month
  FROM test, (VALUES (0.0::DOUBLE), (0.05::DOUBLE), (0.10::DOUBLE), (0.15::DOUBLE),
                     (0.20::DOUBLE)) g(d))"""

DISCOUNT_SCENARIOS_SQL = SCENARIOS_CTE + " SELECT * FROM scen"

HOLDOUT_SEGMENT_SIZES_SQL = HOLDOUT_CTE + """ SELECT category, region, loyalty_tier, count(*) AS m,
  count(*) * count(*) AS pairs FROM test
WHERE category IS NOT NULL AND region IS NOT NULL AND loyalty_tier IS NOT NULL
GROUP BY ALL ORDER BY m DESC, category, region, loyalty_tier"""
