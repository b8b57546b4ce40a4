import datetime as dt
import random

import pytest

from pricelift.operators import summaries as S
from pricelift.plans import features as PF, reports as PR, summaries as PS
from tests.frames import assert_same_rows


def test_stored_sums_match_sql_and_give_every_report(spark, small_dir, duck_small, tmp_path):
    sums = PS.monthly_report_sums(spark, small_dir, str(tmp_path))
    assert_same_rows(sums.toPandas(), duck_small.sql(PS.MONTHLY_REPORT_SUMS_SQL).df())
    features = PF.features(spark, small_dir).cache()
    for name, report in S.REPORTS.items():
        assert_same_rows(report(sums).toPandas(), PR.REPORTS[name](features).toPandas(), ordered=True)
    year = S.REPORTS["revenue_by_region"](sums.where("order_year = 2024")).toPandas()
    assert_same_rows(year, PR.REPORTS["revenue_by_region"](features.where("order_year = 2024")).toPandas())


def test_a_new_load_day_is_added_from_its_own_rows(spark, tmp_path, monkeypatch):
    from pricelift.plans import incremental
    from pricelift.sources import read_raw
    from tests.dirty import SALES, SALES_SCHEMA, raw_frames

    _, products, customers = raw_frames(spark)
    rows = [r[:-1] + (dt.datetime(2025, 7, 14 + i // 2, 8),) for i, r in enumerate(SALES)]
    summarised = []

    def sums(features, day):
        summarised.append({r[0] for r in features.select(day).distinct().collect()})
        return S.report_sums(features, day)

    for some in (rows[:4], rows, rows[2:]):  # a day arrives, then one goes
        sales = read_raw(spark.createDataFrame(some, SALES_SCHEMA))
        incremental.refresh_features(spark, sales, products, customers, str(tmp_path))
        found = S.rolled_up(PS.refresh_summary(spark, str(tmp_path), "sums", sums), *S.REPORT_KEYS)
        want = S.report_sums(incremental.features_from_clean(
            incremental.clean_sales(sales), incremental.clean_products(products), incremental.clean_customers(customers)))
        assert sorted(map(str, found.collect())) == sorted(map(str, want.collect()))
    day = lambda i: dt.date(2025, 7, 14 + i)
    assert summarised == [{day(0), day(1)}, {day(2)}, set()]


@pytest.mark.parametrize("lines", [3, 40_000])
def test_trailing_median_is_within_the_stated_rank_error(spark, lines):
    rng, start = random.Random(1), dt.date(2025, 1, 1)
    rows = [(rng.choice(["a", None]), start + dt.timedelta(rng.choice([0, 1, 27, 28, 60])), rng.choice([rng.random(), 0.5]) * 4, 4.0)
            for _ in range(lines)] + [("a", None, 1.0, 1.0), ("a", start, 1.0, 0.0), ("a", start, 1.0, None)]
    frame = spark.createDataFrame(rows, "category string, order_date date, unit_price double, base_price double").repartition(5)
    found = S.trailing_price_levels(S.price_level_sketches(frame)).collect()
    assert {(r.category, r.order_date) for r in found} == {r[:2] for r in rows if r[1] and r[3]}
    for r in found:
        own = sorted(p / b for c, d, p, b in rows if c == r.category and d and b and 0 <= (r.order_date - d).days < 28)
        assert r.lines == len(own) and r.median_level in own
        first, last = own.index(r.median_level) + 1, len(own) - own[::-1].index(r.median_level)
        assert first - 1 - 0.01 * len(own) <= len(own) / 2 <= last + 1 + 0.01 * len(own)
