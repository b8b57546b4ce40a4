"""Would a linear model have held up? Train on past years, measure the error in the next.

All years' fits come from sums of products kept per year: the sums of earlier years are
added up, and each fit's own fill values are put in afterwards. However many years there
are, the rows are read once for their years and means, twice for the medians, once for the
sums and once for the errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelift import CATEGORICAL_PREDICTORS, NUMERIC_PREDICTORS
from pricelift.operators.linear import ONE, LinearFit, Moments, collect_moments, regression_metrics, solve
from pricelift.operators.preprocess import Preprocessor, exact_medians


def fits_by_year(rows: DataFrame, target: str, year: str = "order_year",
                 numeric: tuple[str, ...] = NUMERIC_PREDICTORS,
                 categorical: tuple[str, ...] = CATEGORICAL_PREDICTORS) -> dict[int, LinearFit]:
    """For every year with earlier years, the least-squares fit of ``target`` on all rows before it.

    Fill values and levels are learned from the same earlier rows; a predictor without any
    value there is left out of that fit."""
    means = rows.groupBy(year).agg(*(F.avg(n).alias(n) for n in numeric)).orderBy(year).collect()
    years = [r[year] for r in means]
    shift = {n: next((float(r[n]) for r in means if r[n] is not None), 0.0) for n in numeric}
    medians = exact_medians(rows, {f"{y}|{n}": F.when(F.col(year) < y, F.col(n)) for y in years[1:] for n in numeric})
    columns = {n: F.coalesce(F.col(n).cast("double") - shift[n], F.lit(0.0)) for n in numeric}
    gaps = {f"{n} missing": F.col(n).isNull().cast("double") for n in numeric}
    sums = collect_moments(rows, columns | gaps, categorical, target, by=year)
    out = {}
    for i, y in enumerate(years[1:], 1):
        past = Moments.total(sums[x] for x in years[:i])
        counts = {c: {} for c in categorical}
        for a, b in past:
            for name, level in (x for x, other in ((a, b), (b, a)) if other == ONE and isinstance(x, tuple)):
                if level is not None:
                    counts[name][level] = past.of((name, level), ONE)
        fills = {n: medians[f"{y}|{n}"] for n in numeric} | {
            c: min(seen, key=lambda v: (-seen[v], v), default=None) for c, seen in counts.items()}
        pre = Preprocessor(tuple(n for n in numeric if fills[n] is not None),
                           tuple(c for c in categorical if fills[c] is not None),
                           fills, {c: sorted(seen) for c, seen in counts.items()})
        filled = past.replaced({f"{n} missing": {n: fills[n] - shift[n]} for n in pre.numeric}
                               | {(c, None): {(c, fills[c]): 1.0} for c in pre.categorical})
        out[y] = solve(pre, filled, shift, target)
    return out


def yearly_backtest(rows: DataFrame, target: str, year: str = "order_year", month: str = "order_month",
                    numeric: tuple[str, ...] = NUMERIC_PREDICTORS,
                    categorical: tuple[str, ...] = CATEGORICAL_PREDICTORS) -> DataFrame:
    """``test_rows``, ``rmse``, ``r2`` and ``bias`` (mean of prediction - target) of every month of a tested year.

    ``rows`` need a year and a target; they are read several times, so cache them."""
    fits = fits_by_year(rows, target, year, numeric, categorical)
    guesses = [F.when(F.col(year) == y, fit.prediction(fit.pre.fill_columns())) for y, fit in fits.items()]
    scored = rows.select(year, month, target, F.coalesce(*guesses, F.lit(None).cast("double")).alias("prediction"))
    return regression_metrics(scored.where(F.col(year).isin(*fits)), target, by=(year, month))
