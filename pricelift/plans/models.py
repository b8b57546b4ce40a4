"""Model jobs: split, populations, learned fills and vocabularies, the two
linear models with their coefficients, holdout metrics and predictions."""

from __future__ import annotations

import logging

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelift import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from pricelift.operators import backtest, linear, preprocess
from pricelift.operators import reports as R
from pricelift.operators.split import with_split
from pricelift.plans import sql
from pricelift.plans.features import features
from pricelift.session import run_dir
from pricelift.sources import tables

log = logging.getLogger(__name__)

MODEL_COLUMNS = ("order_id", "line_no", "customer_id", "quantity", "revenue", *NUMERIC_PREDICTORS,
                 *CATEGORICAL_PREDICTORS)


def split_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return with_split(features(spark, tables_dir))


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feature row with its repeatable holdout flag."""
    return split_features(spark, tables_dir).select("order_id", "line_no", "is_test")


def model_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each model population on each side of the split, in one pass."""
    df = split_features(spark, tables_dir)
    aggs = []
    for name in preprocess.COHORT_TARGETS:
        cond = preprocess.cohort_condition(name)
        for side, test in (("train", False), ("test", True)):
            aggs.append(F.count_if(F.coalesce(cond, F.lit(False)) & (F.col("is_test") == test))
                        .alias(f"{name}|{side}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(a.split("|")[0]).alias("cohort"), F.lit(a.split("|")[1]).alias("side"),
                     F.col(f"`{a}`").alias("rows"))
            for a in wide.columns]
    return wide.select(F.inline(F.array(*rows)))


def discount_depth_elasticity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category, how many more units a line sells per unit of discount
    depth (the least-squares slope of quantity on discount / list price),
    fitted on the training side of the split and checked on the holdout."""
    return R.discount_response_slope(split_features(spark, tables_dir), "category")


def cohort_frame(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One population with its split flag, narrowed to the model columns."""
    return preprocess.cohort(split_features(spark, tables_dir), name).select(
        *MODEL_COLUMNS, "is_test")


def fit_cohort_preprocessor(frame: DataFrame) -> preprocess.Preprocessor:
    return preprocess.fit_preprocessor(frame.where(~F.col("is_test")))


def _all_preprocessors(spark: SparkSession, tables_dir: str) -> dict:
    rows = split_features(spark, tables_dir).select(*MODEL_COLUMNS, "is_test").persist(StorageLevel.MEMORY_AND_DISK)
    fitted = preprocess.fit_cohort_preprocessors(rows, tuple(preprocess.COHORT_TARGETS))
    rows.unpersist()
    return fitted


def impute_fill_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every population's learned fills, from one pass over the features."""
    rows = []
    for name, pre in _all_preprocessors(spark, tables_dir).items():
        rows += [(name, c, v) for c, v in pre.fill_table_rows()]
    return spark.createDataFrame(rows, "cohort string, column_name string, fill_value string")


def approx_fill_medians(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate training medians of every population, from one pass."""
    df = split_features(spark, tables_dir)
    names = tuple(preprocess.COHORT_TARGETS)
    aggs = []
    for name in names:
        keep = F.coalesce(preprocess.cohort_condition(name), F.lit(False)) & ~F.col("is_test")
        aggs += [F.percentile_approx(F.when(keep, F.col(c).cast("double")), 0.5, 100_000)
                 .alias(f"{name}|{c}") for c in NUMERIC_PREDICTORS]
    med = df.agg(*aggs).first().asDict()
    rows = [(name, c, med[f"{name}|{c}"]) for name in names for c in NUMERIC_PREDICTORS]
    return spark.createDataFrame(rows, "cohort string, column_name string, approx_median double")


def one_hot_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = []
    for name, pre in _all_preprocessors(spark, tables_dir).items():
        rows += [(name, *r) for r in pre.vocabulary_rows()]
    return spark.createDataFrame(
        rows, "cohort string, column_name string, level string, position int, indicator string")


class CohortModel:
    """A linear model of one population: its frame, preprocessor and fit."""

    def __init__(self, spark: SparkSession, tables_dir: str, name: str):
        self.name = name
        self.target = preprocess.cohort_target(name)
        self.frame = cohort_frame(spark, tables_dir, name).persist(StorageLevel.MEMORY_AND_DISK)
        self.pre = fit_cohort_preprocessor(self.frame)
        train = self.pre.filled(self.frame.where(~F.col("is_test")))
        self.fit = linear.fit_linear(train, self.pre, self.target)

    def test_scores(self) -> DataFrame:
        return self.fit.score(self.frame.where(F.col("is_test")))

    def metrics(self) -> DataFrame:
        return linear.regression_metrics(self.test_scores(), self.target)

    def release(self) -> None:
        """Drop the cached frame once every result taken from it is stored or collected."""
        self.frame.unpersist()


def _model_job(spark: SparkSession, tables_dir: str, name: str, out_dir: str | None) -> DataFrame:
    """Fit, store metrics, coefficients and the ten strongest and weakest drivers as
    CSV, and return the stored coefficients by descending magnitude."""
    m = CohortModel(spark, tables_dir, name)
    out = out_dir or run_dir(spark, f"{name}-model", tables_dir)
    metrics = m.metrics().first()
    log.info("%s model holdout: rows=%s rmse=%s r2=%s", name, *metrics)
    coef = m.fit.coefficient_table(spark)
    tables.write_csv(coef, f"{out}/{name}_model_coefficients")
    tables.write_csv(spark.createDataFrame([tuple(metrics)], "test_rows long, rmse double, r2 double"),
                     f"{out}/{name}_model_metrics")
    rows = m.fit.coefficient_rows()
    ends = [("strongest", *r) for r in rows[:10]] + [("weakest", *r) for r in rows[-10:]]
    tables.write_csv(spark.createDataFrame([(e, f, float(c)) for e, f, c in ends],
                                           "drivers string, feature string, coefficient double"),
                     f"{out}/{name}_model_drivers")
    m.release()
    stored = tables.read_csv(spark, f"{out}/{name}_model_coefficients", "feature string, coefficient double")
    return stored.orderBy(F.abs("coefficient").desc(), "feature")


def quantity_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _model_job(spark, tables_dir, "quantity", out_dir)


def revenue_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    return _model_job(spark, tables_dir, "revenue", out_dir)


def _metrics(spark, tables_dir, name):
    m = CohortModel(spark, tables_dir, name)
    row = tuple(m.metrics().first())
    m.release()
    return spark.createDataFrame([row], "test_rows bigint, rmse double, r2 double")


def quantity_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "quantity")


def revenue_model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(spark, tables_dir, "revenue")


def revenue_model_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the revenue model, trained on all earlier years, misses in each month of a year."""
    frame = preprocess.cohort(features(spark, tables_dir), "revenue").where("order_date IS NOT NULL").select(
        "revenue", "order_year", *NUMERIC_PREDICTORS, *CATEGORICAL_PREDICTORS).persist(StorageLevel.MEMORY_AND_DISK)
    months = backtest.yearly_backtest(frame, "revenue")
    out = spark.createDataFrame(months.collect(), months.schema)  # one row a month
    frame.unpersist()
    return out


def _drivers(spark, tables_dir, name, end):
    m = CohortModel(spark, tables_dir, name)
    m.release()
    rows = m.fit.coefficient_rows()
    rows = rows[:10] if end == "head" else rows[-10:]
    return spark.createDataFrame([(f, float(c), i) for i, (f, c) in enumerate(rows)],
                                 "feature string, coefficient double, pos int").orderBy("pos").drop("pos")


def revenue_drivers_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drivers(spark, tables_dir, "revenue", "head")


def revenue_drivers_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drivers(spark, tables_dir, "revenue", "tail")


def quantity_drivers_head(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drivers(spark, tables_dir, "quantity", "head")


def quantity_drivers_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _drivers(spark, tables_dir, "quantity", "tail")


def revenue_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = CohortModel(spark, tables_dir, "revenue")
    return m.test_scores().select("order_id", "line_no", "revenue", "prediction")


def quantity_test_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    m = CohortModel(spark, tables_dir, "quantity")
    return m.test_scores().select("order_id", "line_no", "quantity", "prediction")


def revenue_design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The filled, encoded predictor vector of every revenue-population row."""
    frame = cohort_frame(spark, tables_dir, "revenue").persist(StorageLevel.MEMORY_AND_DISK)
    pre = fit_cohort_preprocessor(frame)
    return pre.filled(frame).select("order_id", "line_no", "is_test",
                                    F.col("revenue").alias("label"),
                                    pre.design_array().alias("features"))


def design_collinearity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per linear model: design rank against the rank expected once the
    indicator sets are accounted for, and the predictors that take part in
    any further exact collinearity."""
    rows = []
    for name in ("quantity", "revenue"):
        model = CohortModel(spark, tables_dir, name)
        model.release()
        fit, extra = model.fit, []
        for direction in fit.null_directions:
            numeric = {k: v for k, v in direction.items() if k in fit.pre.numeric and abs(v) > 1e-6}
            if numeric:
                extra.append(" + ".join(f"{v:.6g}*{k}" for k, v in sorted(numeric.items())))
        rows.append((name, len(fit.coefficients), fit.rank, fit.expected_rank, fit.collinear,
                     "; ".join(extra) if extra else None))
    return spark.createDataFrame(
        rows, "model string, predictors int, rank int, expected_rank int, collinear boolean, "
              "collinear_combination string")


SPLIT_SQL = ("((('0x' || substr(md5('42|' || order_id || '|' || line_no), 1, 8))::UBIGINT % 100) < 20)")

TRAIN_TEST_SPLIT_SQL = sql.FEATURES_CTE + f"SELECT order_id, line_no, {SPLIT_SQL} AS is_test FROM features"

DISCOUNT_DEPTH_ELASTICITY_SQL = sql.FEATURES_CTE + f""", d AS (
  SELECT category, discount_pct_vs_base AS x, quantity::DOUBLE AS y, {SPLIT_SQL} AS is_test
  FROM features WHERE quantity IS NOT NULL AND discount_pct_vs_base IS NOT NULL),
fit AS (
  SELECT category, count(*) FILTER (WHERE NOT is_test) AS train_lines,
         regr_slope(y, x) FILTER (WHERE NOT is_test) AS slope,
         regr_intercept(y, x) FILTER (WHERE NOT is_test) AS intercept
  FROM d GROUP BY category)
SELECT f.category, f.train_lines, f.slope, f.intercept,
       count(*) FILTER (WHERE d.is_test) AS test_lines,
       sqrt(avg(power(d.y - f.intercept - f.slope * d.x, 2)) FILTER (WHERE d.is_test)) AS test_rmse
FROM fit f JOIN d ON f.category IS NOT DISTINCT FROM d.category
GROUP BY f.category, f.train_lines, f.slope, f.intercept
ORDER BY f.category ASC NULLS LAST"""

_COHORT_WHERE = {
    "quantity": "quantity IS NOT NULL AND unit_price IS NOT NULL AND base_price IS NOT NULL",
    "revenue": "revenue >= 0",
    "uplift": "revenue >= 0 AND unit_price IS NOT NULL AND base_price IS NOT NULL",
}

MODEL_COHORT_COUNTS_SQL = sql.FEATURES_CTE + ", s AS (SELECT *, " + SPLIT_SQL + " AS is_test FROM features)\n" + \
    " UNION ALL ".join(
        f"SELECT '{c}' AS cohort, '{side}' AS side, count(*) AS rows FROM s WHERE ({w}) AND "
        f"{'' if side == 'test' else 'NOT '}is_test"
        for c, w in _COHORT_WHERE.items() for side in ("train", "test"))


def _train_cte(cohort: str) -> str:
    return (f"train_{cohort} AS (SELECT * FROM features WHERE ({_COHORT_WHERE[cohort]}) "
            f"AND NOT {SPLIT_SQL})")


_TRAIN = sql.FEATURES_CTE + ", " + ", ".join(_train_cte(c) for c in _COHORT_WHERE) + "\n"


def _mode(col: str, src: str) -> str:
    return (f"(SELECT {col} FROM {src} WHERE {col} IS NOT NULL GROUP BY {col} "
            f"ORDER BY count(*) DESC, {col} LIMIT 1)")


IMPUTE_FILL_VALUES_SQL = _TRAIN + " UNION ALL ".join(
    [f"SELECT '{c}' AS cohort, '{n}' AS column_name, "
     f"CAST((SELECT median({n}::DOUBLE) FROM train_{c}) AS VARCHAR) AS fill_value"
     for c in _COHORT_WHERE for n in NUMERIC_PREDICTORS]
    + [f"SELECT '{c}', '{n}', {_mode(n, f'train_{c}')}"
       for c in _COHORT_WHERE for n in CATEGORICAL_PREDICTORS])

ONE_HOT_VOCABULARY_SQL = _TRAIN + " UNION ALL ".join(
    f"SELECT '{c}' AS cohort, '{n}' AS column_name, level, "
    f"CAST(row_number() OVER (ORDER BY level) AS INTEGER) AS position, "
    f"'{n}_' || level AS indicator FROM (SELECT DISTINCT {n} AS level FROM train_{c} "
    f"WHERE {n} IS NOT NULL)"
    for c in _COHORT_WHERE for n in CATEGORICAL_PREDICTORS)
