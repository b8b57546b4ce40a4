import random
from statistics import median

import numpy as np
import pytest

from pricelift.operators.backtest import yearly_backtest

NUMERIC, CATEGORICAL = ("x1", "x2", "order_month"), ("c", "d")
SCHEMA = "order_year int, order_month int, x1 double, x2 double, c string, d string, y double"


def made_up_rows(n=900):
    """Sales of five years with gaps; x2 and d start in 2023, and each year brings levels never seen before."""
    rng = random.Random(4)
    rows = []
    for _ in range(n):
        year = rng.choice([2020, 2022, 2023, 2024, 2025])
        x1 = rng.choice([None, round(rng.uniform(900, 1000), 2)])
        x2 = rng.choice([None, rng.uniform(-5, 5)]) if year > 2022 else None
        c = rng.choice([None, "a", "b", "c", f"new{year}"])
        d = rng.choice([None, "u", "v"]) if year > 2022 else None
        rows.append((year, rng.randint(1, 3), x1, x2, c, d,
                     (x1 or 950) * 0.3 + (x2 or 0) * 4 + 7 * (c == "b") - 3 * (d == "u") + rng.gauss(0, 2)))
    return rows + [(2025, 12, 950.0, 1.0, "a", "u", 5.0)] * 2  # a month with constant revenue


def plain_backtest(rows):
    """Every year fitted by itself on filled rows, as a minimum-norm solution."""
    out, at = {}, {n: i for i, n in enumerate(SCHEMA.replace(",", "").split()[::2])}
    for year in sorted({r[0] for r in rows})[1:]:
        train, test = [r for r in rows if r[0] < year], [r for r in rows if r[0] == year]
        fills, columns = {}, []
        for n in (*NUMERIC, *CATEGORICAL):
            seen = [r[at[n]] for r in train if r[at[n]] is not None]
            if not seen:
                continue
            fills[n] = median(seen) if n in NUMERIC else min(set(seen), key=lambda v: (-seen.count(v), v))
            columns += [(n, None)] if n in NUMERIC else [(n, v) for v in sorted(set(seen))]

        def design(some):
            value = lambda r, n: fills[n] if r[at[n]] is None else r[at[n]]
            return np.array([[float(value(r, n)) if v is None else float(value(r, n) == v) for n, v in columns]
                             for r in some])

        x, y = design(train), np.array([r[-1] for r in train])
        beta = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
        guess = y.mean() + (design(test) - x.mean(0)) @ beta
        for month in {r[1] for r in test}:
            own = np.array([r[1] == month for r in test])
            truth, off = np.array([r[-1] for r in test])[own], (guess - np.array([r[-1] for r in test]))[own]
            mse, var = (off ** 2).mean(), truth.var()
            out[year, month] = (own.sum(), mse ** 0.5, 1 - mse / var if var else 0.0, off.mean())
    return out


def test_backtest_equals_one_plain_fit_per_year(spark):
    rows = made_up_rows()
    expected = plain_backtest(rows)
    found = yearly_backtest(spark.createDataFrame(rows, SCHEMA).cache(), "y", numeric=NUMERIC, categorical=CATEGORICAL)
    got = {(r.order_year, r.order_month): (r.test_rows, r.rmse, r.r2, r.bias) for r in found.collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-6), k


def test_later_years_never_change_earlier_ones(spark):
    rows = made_up_rows()
    run = lambda some: {(r.order_year, r.order_month): r.rmse for r in yearly_backtest(
        spark.createDataFrame(some, SCHEMA), "y", numeric=NUMERIC, categorical=CATEGORICAL).collect()}
    every = run(rows)
    assert run([r for r in rows if r[0] < 2024]) == pytest.approx({k: v for k, v in every.items() if k[0] < 2024})


def test_one_year_or_no_rows_give_no_result(spark):
    for rows in ([], [(2024, 1, 1.0, 1.0, "a", "b", 1.0)]):
        assert yearly_backtest(spark.createDataFrame(rows, SCHEMA), "y", numeric=NUMERIC,
                               categorical=CATEGORICAL).count() == 0
