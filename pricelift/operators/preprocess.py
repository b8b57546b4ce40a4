"""Model populations, fill values, indicator vocabularies and design columns.

Fill values and vocabularies are learned from training rows only, each in
one distributed aggregation; only the learned values reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelift import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS

# The three model populations and their targets; they differ, so each model
# learns its own fills.
COHORT_TARGETS = {"quantity": "quantity", "revenue": "revenue", "uplift": "revenue"}


def cohort_condition(name: str) -> Column:
    c = F.col
    if name == "quantity":
        return c("quantity").isNotNull() & c("unit_price").isNotNull() & c("base_price").isNotNull()
    if name == "revenue":
        return c("revenue") >= 0
    if name == "uplift":
        return (c("revenue") >= 0) & c("unit_price").isNotNull() & c("base_price").isNotNull()
    raise ValueError(f"unknown cohort {name!r}")


def cohort(features: DataFrame, name: str) -> DataFrame:
    """Rows of one model population (``quantity``, ``revenue`` or ``uplift``)."""
    return features.where(cohort_condition(name))


def cohort_target(name: str) -> str:
    return COHORT_TARGETS[name]


@dataclass
class Preprocessor:
    """Learned fills and vocabularies for a set of predictors."""

    numeric: tuple[str, ...]
    categorical: tuple[str, ...]
    fills: dict = field(default_factory=dict)
    vocabulary: dict = field(default_factory=dict)

    def fill_columns(self) -> dict[str, Column]:
        """Numerics as doubles with nulls replaced by training medians; categorical
        nulls replaced by the training mode."""
        cols = {n: F.coalesce(F.col(n).cast("double"), F.lit(float(self.fills[n])))
                for n in self.numeric}
        return cols | {n: F.coalesce(F.col(n), F.lit(self.fills[n])) for n in self.categorical}

    def filled(self, df: DataFrame) -> DataFrame:
        """``df`` with the predictors of :meth:`fill_columns`."""
        return df.withColumns(self.fill_columns())

    def indicator_names(self) -> list[str]:
        return [f"{c}_{lvl}" for c in self.categorical for lvl in self.vocabulary[c]]

    def feature_names(self) -> list[str]:
        return list(self.numeric) + self.indicator_names()

    def design_columns(self) -> list[Column]:
        """Predictor columns in model order, over already filled rows: the
        numerics, then one 0/1 indicator per training level."""
        cols = [F.col(n) for n in self.numeric]
        for c in self.categorical:
            cols += [(F.col(c) == F.lit(lvl)).cast("double") for lvl in self.vocabulary[c]]
        return cols

    def design_array(self) -> Column:
        return F.array(*self.design_columns())

    def filled_code_columns(self) -> list[Column]:
        """The numerics, then one column per categorical with its level's place in the
        vocabulary from 1 on, 0 for an unseen level.  Nulls are filled inline, so that the
        raw predictor columns stay untouched (the segment columns keep their nulls)."""
        filled = self.fill_columns()
        return [filled[n] for n in self.numeric] + [
            F.array_position(F.array(*map(F.lit, self.vocabulary[c])), filled[c]).cast("double")
            for c in self.categorical]

    def fill_table_rows(self) -> list[tuple[str, str]]:
        out = [(n, repr(float(self.fills[n]))) for n in self.numeric]
        return out + [(n, self.fills[n]) for n in self.categorical]

    def vocabulary_rows(self) -> list[tuple[str, str, int, str]]:
        return [(c, lvl, i + 1, f"{c}_{lvl}")
                for c in self.categorical for i, lvl in enumerate(self.vocabulary[c])]


def exact_medians(rows: DataFrame, columns: dict[str, Column], accuracy: int = 10_000) -> dict:
    """The exact median of each column (mean of the middle two for an even count), None if all null.

    Approximate quantiles bracket each median first; then only the distinct values
    inside the bracket are counted, so no task holds all values of a column. A bracket
    of one value is the median already, and its column is not read again."""
    names, values = list(columns), [c.cast("double") for c in columns.values()]
    if not names:
        return {}
    near = [0.5 - 2 / accuracy, 0.5 + 2 / accuracy]
    found = rows.agg(*[F.struct(F.count(v).alias("n"), F.percentile_approx(v, near, accuracy).alias("q"))
                       .alias(f"c{i}") for i, v in enumerate(values)]).first()
    known = {i: (found[i]["n"], *found[i]["q"]) for i in range(len(names)) if found[i]["n"]}
    if not known:
        return dict.fromkeys(names)
    out = dict.fromkeys(names) | {names[i]: lo for i, (_, lo, hi) in known.items() if lo == hi}
    if not (known := {i: k for i, k in known.items() if k[1] != k[2]}):
        return out
    # Values below the bracket become null and are only counted.
    inside = rows.select(F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), F.when(values[i] >= lo, values[i]).alias("x"), (values[i] <= hi).alias("use"),
                 F.lit((n - 1) // 2).cast("long").alias("first"), F.lit(n // 2).cast("long").alias("last"))
        for i, (n, lo, hi) in known.items()]))).where("use")
    ends = F.sum("count").over(Window.partitionBy("i").orderBy(F.col("x").asc_nulls_first()))
    middle = (inside.groupBy("i", "x", "first", "last").count().withColumn("end", ends)
              .where((F.col("end") > F.col("first")) & (F.col("end") - F.col("count") <= F.col("last"))).collect())
    for i in known:
        own = sorted(r.x for r in middle if r.i == i)
        out[names[i]] = (own[0] + own[-1]) / 2
    return out


def level_counts(rows: DataFrame, columns: dict[str, Column]) -> dict[str, dict[str, int]]:
    """How often each non-null level of each column occurs."""
    long = rows.select(F.inline(F.array(*[F.struct(F.lit(n).alias("name"), c.alias("level"))
                                          for n, c in columns.items()]))).where("level IS NOT NULL")
    out: dict[str, dict[str, int]] = {n: {} for n in columns}
    for r in long.groupBy("name", "level").agg(F.count("*").alias("n")).collect():
        out[r.name][r.level] = r.n
    return out


def learn_fills(train: DataFrame, numeric: dict[str, Column],
                categorical: dict[str, Column]) -> tuple[dict, dict]:
    """Fill values and vocabularies of named columns.

    Numerics get their exact median; categoricals their most frequent value
    (ties to the smallest) and their distinct levels in ascending code-point
    order.  An all-null column is an error.  Since the mode is itself a training
    level, the levels seen after filling are exactly the distinct non-null levels."""
    levels = level_counts(train, categorical)
    fills = exact_medians(train, numeric) | {
        n: min(seen, key=lambda v: (-seen[v], v), default=None) for n, seen in levels.items()}
    if empty := [n for n, v in fills.items() if v is None]:
        raise ValueError(f"no training values to learn a fill from in columns {empty}")
    return fills, {n: sorted(seen) for n, seen in levels.items()}


def fit_cohort_preprocessors(split_rows: DataFrame, cohorts: tuple[str, ...],
                             numeric: tuple[str, ...] = NUMERIC_PREDICTORS,
                             categorical: tuple[str, ...] = CATEGORICAL_PREDICTORS) -> dict:
    """Fills and vocabularies of several populations together: each column only
    sees the training rows of its own population.  ``split_rows`` are read three times."""
    def columns(names: tuple[str, ...]) -> dict[str, Column]:
        keep = {c: F.coalesce(cohort_condition(c), F.lit(False)) & ~F.col("is_test") for c in cohorts}
        return {f"{c}|{n}": F.when(keep[c], F.col(n)) for c in cohorts for n in names}

    fills, vocabulary = learn_fills(split_rows, columns(numeric), columns(categorical))
    out = {}
    for c in cohorts:
        out[c] = pre = Preprocessor(tuple(numeric), tuple(categorical))
        pre.fills = {n: fills[f"{c}|{n}"] for n in (*numeric, *categorical)}
        pre.vocabulary = {n: vocabulary[f"{c}|{n}"] for n in categorical}
    return out


def fit_preprocessor(train: DataFrame, numeric: tuple[str, ...] = NUMERIC_PREDICTORS,
                     categorical: tuple[str, ...] = CATEGORICAL_PREDICTORS) -> Preprocessor:
    pre = Preprocessor(tuple(numeric), tuple(categorical))
    pre.fills, pre.vocabulary = learn_fills(
        train, {n: F.col(n) for n in numeric}, {n: F.col(n) for n in categorical})
    return pre
